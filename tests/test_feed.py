"""Feed operators against a direct Python reading of the same rules."""

import json
import math
import os

import pyarrow.parquet as pq
import pytest

from frames import DATA_ROOT
from roadlens.plans import jobs

SCALES = ["sf0.01", "odd"]


def _load(scale, table):
    return pq.read_table(os.path.join(DATA_ROOT, scale, f"{table}.parquet")).to_pylist()


def _responses(scale):
    out = {}
    for row in _load(scale, "capture_log"):
        try:
            msg = json.loads(row["message"])["message"]
            url = msg["params"]["response"]["url"]
            rid = msg["params"]["requestId"]
            method = msg["method"]
        except Exception:
            continue
        if method == "Network.responseReceived" and isinstance(url, str) and "live-map/api/georss" in url \
                and rid is not None:
            out[(row["capture_id"], row["entry_seq"])] = (str(rid), url)
    return out


def _bodies(scale):
    resp = _responses(scale)
    seen = set()
    bodies = []
    for p in _load(scale, "payloads"):
        key = tuple(p.values())
        if key in seen:
            continue
        seen.add(key)
        r = resp.get((p["capture_id"], p["entry_seq"]))
        if r and r[0] == p["request_id"]:
            bodies.append(p)
    return bodies


def _parse(body):
    try:
        doc = json.loads(body)
    except Exception:
        return None
    return doc if isinstance(doc, dict) else None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v) if isinstance(v, (dict, list)) else str(v)


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _normalize(item):
    if "location" in item:
        loc = item["location"]
        lon = _num(loc.get("x")) if isinstance(loc, dict) else None
        lat = _num(loc.get("y")) if isinstance(loc, dict) else None
    elif "line" in item:
        line = item["line"]
        first = line[0] if isinstance(line, list) and line else None
        lon = _num(first.get("x")) if isinstance(first, dict) else None
        lat = _num(first.get("y")) if isinstance(first, dict) else None
    else:
        return None
    return {
        "source_id": _text(item["uuid"]) if "uuid" in item else (_text(item["id"]) if "id" in item else "no-id"),
        "lon": lon, "lat": lat,
        "type": "JAM" if "speed" in item else (_text(item["type"]) if "type" in item else "UNKNOWN"),
        "subtype": _text(item["subType"]) if "subType" in item else "",
        "description": _text(item["reportDescription"]) if "reportDescription" in item
        else (_text(item["street"]) if "street" in item else ""),
        "street": _text(item["street"]) if "street" in item else "",
        "city": _text(item["city"]) if "city" in item else "Santiago",
    }


def _items(scale):
    for b in _bodies(scale):
        doc = _parse(b["body"])
        if doc is None:
            continue
        pos = 0
        for kind in ("alerts", "jams"):
            arr = doc.get(kind)
            for it in arr if isinstance(arr, list) else []:
                yield b, pos, kind[:-1], it
                pos += 1


def _reason(ev):
    for c in ("lon", "lat"):
        x = ev[c]
        if x is None or math.isnan(x) or math.isinf(x):
            return "no_point"
    for name, limit in (("source_id", 100), ("type", 50), ("subtype", 50), ("street", 200), ("city", 100)):
        if ev[name] is not None and len(ev[name]) > limit:
            return f"{name}_too_long"
    return None


@pytest.mark.parametrize("scale", SCALES)
def test_capture_log_scan(spark, scale):
    got = {(r["capture_id"], r["entry_seq"]): (r["request_id"], r["url"])
           for r in jobs.capture_log_scan(spark, os.path.join(DATA_ROOT, scale)).collect()}
    assert got == _responses(scale)


@pytest.mark.parametrize("scale", SCALES)
def test_feed_scan(spark, scale):
    want = {}
    for p in _load(scale, "payloads"):
        doc = _parse(p["body"])
        if doc is None:
            want[(p["capture_id"], p["entry_seq"])] = (False, None, None, None, None)
            continue
        states, sizes = [], []
        for k in ("alerts", "jams"):
            v = doc.get(k, ...)
            states.append("absent" if v is ... else "null" if v is None else "array" if isinstance(v, list) else "other")
            sizes.append(len(v) if isinstance(v, list) else 0)
        want[(p["capture_id"], p["entry_seq"])] = (True, states[0], states[1], sizes[0], sizes[1])
    rows = jobs.feed_scan(spark, os.path.join(DATA_ROOT, scale)).collect()
    got = {(r["capture_id"], r["entry_seq"]): (r["valid"], r["alerts_state"], r["jams_state"], r["n_alerts"],
                                               r["n_jams"]) for r in rows}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_union_and_normalize(spark, scale):
    d = os.path.join(DATA_ROOT, scale)
    items = list(_items(scale))
    union = {(r["capture_id"], r["entry_seq"], r["item_pos"]): (r["kind"], json.loads(r["item"]))
             for r in jobs.union_feed_items(spark, d).collect()}
    assert union == {(b["capture_id"], b["entry_seq"], pos): (kind, it) for b, pos, kind, it in items}

    want = {}
    for b, pos, _, it in items:
        ev = _normalize(it)
        if ev is not None:
            want[(b["capture_id"], b["entry_seq"], pos)] = {**ev, "observed_at": b["captured_at"]}
    got = {}
    for r in jobs.normalize_events(spark, d).collect():
        row = r.asDict()
        key = (row.pop("capture_id"), row.pop("entry_seq"), row.pop("item_pos"))
        row.pop("event_uuid")
        got[key] = row
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k], (k, got[k], want[k])

    rejected = {(r["capture_id"], r["entry_seq"], r["item_pos"]): r["reason"]
                for r in jobs.validate_events(spark, d).collect()}
    assert rejected == {k: _reason(v) for k, v in want.items() if _reason(v)}


def test_event_uuid_unique_and_stable(spark, sf):
    a = [r["event_uuid"] for r in jobs.normalize_events(spark, sf).orderBy("capture_id", "entry_seq", "item_pos")
         .collect()]
    b = [r["event_uuid"] for r in jobs.normalize_events(spark, sf).orderBy("capture_id", "entry_seq", "item_pos")
         .collect()]
    assert a == b and len(set(a)) == len(a)
