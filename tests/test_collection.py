"""Collection visits, jams, start times, forecasts and publishing, against plain
Python readings of the tables or rows made up for the test."""

import json
import math
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, duck
from roadlens.operators import events, feed, incidents
from roadlens.operators.lookups import live_entries, report_lookup
from roadlens.plans import jobs
from roadlens.session import new_run_folder
from roadlens.sources.tables import keyed_entries, read_table


def _rows(spark, sf, name):
    return [r.asDict() for r in read_table(spark, sf, name).collect()]


def _feed_requests(spark, sf):
    found = {}
    for r in _rows(spark, sf, "capture_log"):
        try:
            m = json.loads(r["message"])["message"]
        except ValueError:
            continue
        url = m.get("params", {}).get("response", {}).get("url") or ""
        if m.get("method") == feed.FEED_METHOD and feed.FEED_URL_PART in url:
            found[r["capture_id"], r["entry_seq"]] = m["params"]["requestId"]
    return found


def _bodies(spark, sf):
    """{fetch key: parsed body, or None if it isn't a JSON object} of all attached bodies."""
    requests, found = _feed_requests(spark, sf), {}
    for r in _rows(spark, sf, "payloads"):
        key = r["capture_id"], r["entry_seq"]
        if requests.get(key) == r["request_id"]:
            try:
                body = json.loads(r["body"])
            except ValueError:
                body = None
            found[key] = body if isinstance(body, dict) else None
    return found


def test_collection_reports_equal_a_plain_reading(spark, sf):
    bodies = _bodies(spark, sf)
    fetched = {(r["capture_id"], r["entry_seq"]): r for r in _rows(spark, sf, "payloads")}
    by_zone, by_day = defaultdict(list), defaultdict(lambda: [0, 0, 0, 0])
    for key, body in bodies.items():
        row = fetched[key]
        items = [i for k in ("alerts", "jams") for i in (body or {}).get(k) or []]
        by_zone[row["zone"]].append((key[0], len(items), row["captured_at"]))
        day = by_day[row["zone"], row["captured_at"].date()]
        unlocated = sum("location" not in i and "line" not in i for i in items)
        for place, n in enumerate((1, body is None, len(items), unlocated)):
            day[place] += n
    coverage = {r["zone"]: tuple(r)[1:] for r in jobs.zone_coverage(spark, sf).collect()}
    assert coverage == {z["zone"]: (len({c for c, _, _ in seen}), len(seen), sum(n for _, n, _ in seen),
                                    min((t for *_, t in seen), default=None), max((t for *_, t in seen), default=None))
                        for z in _rows(spark, sf, "zones") for seen in [by_zone[z["zone"]]]}
    quality = jobs.feed_quality_report(spark, sf).collect()
    assert {(r["zone"], r["day"]): list(r)[2:6] for r in quality} == dict(by_day)
    assert sum(r["rejected"] for r in quality) == jobs.validate_events(spark, sf).count()


def test_visit_outcomes(spark, sf):
    logged = {r["capture_id"] for r in _rows(spark, sf, "capture_log")}
    answered = {c for c, _ in _feed_requests(spark, sf)}
    bodies = defaultdict(list)
    for (capture, _), body in _bodies(spark, sf).items():
        bodies[capture].append(body)
    want, last, last_items = {}, {}, {}
    for v in sorted(_rows(spark, sf, "captures"), key=lambda r: (r["started_at"], r["capture_id"])):
        c, zone, at = v["capture_id"], v["zone"], v["started_at"]
        valid = [b for b in bodies[c] if b is not None]
        items = sum(len(b.get(k) or []) for b in valid for k in ("alerts", "jams"))
        outcome = ("no_log" if c not in logged else "no_feed" if c not in answered else "no_body" if not bodies[c]
                   else "malformed" if not valid else "items" if items else "empty")
        minutes = [None if zone not in seen else (at - seen[zone]) / timedelta(minutes=1) for seen in (last, last_items)]
        want[c] = (outcome, items, *minutes)
        last[zone] = at
        if outcome == "items":
            last_items[zone] = at
    got = {r.capture_id: (r.outcome, r["items"], r.gap_min, r.stale_min) for r in jobs.visit_outcomes(spark, sf).collect()}
    assert got.keys() == want.keys()
    for c, row in want.items():
        assert got[c] == pytest.approx(row), c


def test_jams_by_street(spark):
    def jam(**item):
        return (1, 1, datetime(2026, 3, 2), json.dumps({"alerts": [{"street": "A"}], "jams": [item]}))

    north = [{"x": 0, "y": 0}, {"x": None, "y": 5}, {"x": 0, "y": 0.01}]  # the middle vertex has no point
    rows = [jam(street=" A ", uuid=7, line=north, speedKMH=10), jam(street="A", uuid=7, line=north + [{"x": 0, "y": 0.03}], speedKMH=40),
            jam(street="A", id=8, line=[], speedKMH=99), jam(street="A", uuid=None, line=north), jam(street=None, uuid=1),
            jam(street=" ", line=north, speedKMH="5")]
    bodies = spark.createDataFrame(rows, "capture_id long, entry_seq long, captured_at timestamp_ntz, body string")
    got = {r.calle: r for r in feed.jam_severity(feed.raw_items(bodies)).collect()}
    hundredth = math.radians(0.01) * 6371008.8
    assert set(got) == {"A", "SIN NOMBRE", ""}
    assert (got["A"].sightings, got["A"].jams) == (4, 2)
    assert got["A"].max_queue_m == pytest.approx(3 * hundredth)
    assert got["A"].mean_speed_kmh == pytest.approx((10 + 3 * 40) / 4)
    assert tuple(got["SIN NOMBRE"])[1:] == (1, 1, 0.0, None)
    assert got[""].mean_speed_kmh is None and got[""].jams == 1


def test_start_time_report(spark, sf):
    assert_same_rows(jobs.start_time_report(spark, sf), duck(sf).execute(incidents.START_TIME_REPORT_SQL).df())


def test_forecasts_use_earlier_days_only_and_beat_the_day_before(spark, sf):
    temporal = jobs.report_temporal(spark, sf).cache()
    rows = incidents.district_forecast(temporal).collect()
    totals = defaultdict(int)
    for r in temporal.collect():
        totals[r.comuna, r.fecha] += r.total
    last = max(day for _, day in totals)
    assert len(rows) == 8 * len({c for c, _ in totals})
    ours = naive = 0
    for r in rows:
        assert r.forecast == pytest.approx(sum(totals.get((r.comuna, r.fecha - timedelta(n)), 0) for n in range(1, 8)) / 7)
        if r.fecha > last:
            assert r.actual is None
        else:
            assert r.actual == totals.get((r.comuna, r.fecha), 0)
            ours += (r.forecast - r.actual) ** 2
            naive += (totals.get((r.comuna, r.fecha - timedelta(1)), 0) - r.actual) ** 2
    assert ours <= naive


def test_live_entries(spark):
    at = [datetime(2026, 3, 2, 0, m) for m in range(6)]
    rows = [("a", "old", at[0], None), ("a", "new", at[1], at[5]), ("b", "gone", at[1], at[3]), ("c", "later", at[4], None),
            ("d", "short", at[1], at[4]), ("d", "long", at[1], None)]
    entries = spark.createDataFrame(rows, "key string, value string, written_at timestamp, expires_at timestamp")
    assert {r.key: r.value for r in live_entries(entries, F.lit(at[3])).collect()} == {"a": "new", "d": "long"}


def test_publish_to_store(spark, sf_small):
    got = {r.key: r for r in jobs.publish_to_store(spark, sf_small).collect()}
    new = {k: r for k, r in got.items() if r.published}
    assert set(new) == {"analytics:by_type", "analytics:by_comuna", "analytics:temporal"}
    assert all(len(json.loads(r.value)) == r.rows and r.expires_at is None for r in new.values())
    landed = _rows(spark, sf_small, "keyed_entries")
    now = max(r["written_at"] for r in landed)
    latest = {}
    for r in sorted(landed, key=lambda r: r["written_at"]):
        latest[r["key"]] = r
    alive = {k for k, r in latest.items() if r["expires_at"] is None or r["expires_at"] > now}
    assert set(got) == alive | set(new) and {r.written_at for r in new.values()} == {now}


def test_published_entries_win_and_stay_single(spark, sf_small):
    store = f"{new_run_folder(spark, 'published-twice')}/entries"
    for _ in range(2):
        got = jobs.publish_to_store(spark, sf_small, store).collect()
        assert len(got) == len({r.key for r in got})
    new = {r.key: r for r in got if r.published}
    state = {r.key: r.rows for r in jobs.published_report_state(spark, sf_small, store).collect()}
    assert all(state[key] == r.rows for key, r in new.items())
    late = spark.createDataFrame([("r", 1, "by_comuna", max(r.written_at for r in new.values()))],
                                 "run string, seq long, key string, ts timestamp")
    served = report_lookup(late, keyed_entries(spark, sf_small, store)).orderBy("row_pos").collect()
    assert [r.cells for r in served] == json.loads(new["analytics:by_comuna"].value)


def test_stored_ids_are_those_of_the_stored_events(spark, sf):
    observations = read_table(spark, sf, "observations")
    ids, stored = events.stored_ids(observations), events.dedup_source_id(observations).select("source_id")
    assert ids.count() == stored.count() and ids.exceptAll(stored).count() == 0


def test_known_ids_are_not_ordered(spark, sf):
    plan = jobs.insert_if_absent(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    for job in (jobs.hot_keys, jobs.latency_summary, jobs.running_metrics):
        assert "SortAggregate" not in job(spark, sf)._jdf.queryExecution().executedPlan().toString(), job
