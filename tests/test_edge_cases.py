"""Single-rule checks on small made-up inputs."""

import datetime as dt
import json


from roadlens.operators import events as ev
from roadlens.operators import feed as fd
from roadlens.operators import incidents as inc
from roadlens.session import new_run_folder
from roadlens.sources import csv_io

LOC = {"x": -70.6, "y": -33.4}
T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def _bodies(spark, items_per_body):
    rows = [(1, i, f"r{i}", "Zona", T0, json.dumps({"alerts": items})) for i, items in enumerate(items_per_body)]
    return spark.createDataFrame(rows, "capture_id long, entry_seq long, request_id string, zone string, "
                                       "captured_at timestamp_ntz, body string")


def _normalized(spark, items):
    norm = fd.normalize_events(fd.raw_items(_bodies(spark, [items])))
    return {r["item_pos"]: r for r in fd.with_reject_reason(norm).collect()}


def test_feed_item_rules(spark):
    items = [
        {"type": "ACCIDENT", "speed": 0, "location": LOC, "uuid": "a"},
        {"type": "ACCIDENT", "speed": None, "location": LOC, "uuid": "b"},
        {"location": LOC, "uuid": "c"},
        {"type": None, "location": LOC, "uuid": "d"},
        {"type": "HAZARD", "subtype": "lower", "location": LOC, "uuid": "e"},
        {"location": {"x": 1.0, "y": 2.0}, "line": [{"x": 3.0, "y": 4.0}], "uuid": "f"},
        {"line": [{"x": 5.0, "y": 6.0}, {"x": 7.0, "y": 8.0}, {"x": 9.0, "y": 1.0}], "uuid": "g"},
        {"type": "JAM", "uuid": "h"},
        {"location": None, "uuid": "i"},
        {"line": [], "uuid": "j"},
        {"location": {"x": None, "y": None}, "uuid": "k"},
        {"location": LOC, "uuid": 123},
        {"location": LOC, "uuid": None, "id": "a"},
        {"location": LOC},
        {"location": LOC, "city": None, "street": "A"},
    ]
    got = _normalized(spark, items)
    assert got[0]["type"] == "JAM" and got[1]["type"] == "JAM"
    assert got[2]["type"] == "UNKNOWN" and got[3]["type"] is None
    assert got[4]["subtype"] == ""
    assert (got[5]["lon"], got[5]["lat"]) == (1.0, 2.0) and (got[6]["lon"], got[6]["lat"]) == (5.0, 6.0)
    assert 7 not in got
    assert got[8]["reason"] == "no_point" and got[9]["reason"] == "no_point" and got[10]["reason"] == "no_point"
    assert got[11]["source_id"] == "123" and got[12]["source_id"] is None and got[13]["source_id"] == "no-id"
    assert got[13]["city"] == "Santiago" and got[14]["city"] is None
    assert got[14]["description"] == "A" and got[14]["street"] == "A"


def _obs(spark, rows):
    return spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)],
        "ingest_seq long, source_id string, observed_at timestamp_ntz, lon double, lat double, type string, "
        "subtype string, description string, street string, city string")


def test_cleaning_rules(spark):
    day = dt.datetime(2026, 3, 2, 10, 0, 0)
    rows = [
        ("a", day, -70.6, -33.4, "jam", None, "", None, None),
        ("b", day, -70.61, -33.41, " JAM", "", "", "", ""),
        ("c", day, -70.62, -33.42, "", "", "", "", ""),
        ("d", day, -70.63, -33.43, "HAZARD", " x ", "", " Ruta 5, km 12 ", " Ñuñoa\t"),
        ("e", day, -70.63, -33.43, "WEATHERHAZARD", "", "", "", "other city"),
        ("f", dt.datetime(2026, 3, 2, 23, 59, 59), -70.64, -33.44, "POLICE", "", "", "", "  "),
        ("g", dt.datetime(2026, 3, 3, 0, 0, 0), -70.64, -33.44, "POLICE", "", "", "", "  "),
        ("h", day, -70.65, -33.44849, "ACCIDENT", "", "", "", ""),
        ("i", day, -70.65, -33.44851, "ACCIDENT", "", "", "", ""),
        ("j", day, 0.0, 0.0, "ROAD_CLOSED", "", "", "", ""),
        ("k", day, -0.0004, 0.0, "ROAD_CLOSED", "", "", "", ""),
    ]
    got = {r["id"]: r for r in inc.homogenize(ev.dedup_source_id(_obs(spark, rows))).collect()}
    assert got["a"]["tipo_incidente"] == "CONGESTION" and got["b"]["tipo_incidente"] == "OTRO"
    assert "c" not in got and "e" not in got
    assert got["a"]["comuna"] == "DESCONOCIDA" and got["a"]["calle"] == "SIN NOMBRE"
    assert got["a"]["subtipo"] == "NO_ESPECIFICADO"
    assert got["d"]["comuna"] == "ÑUÑOA" and got["d"]["subtipo"] == " x " and got["d"]["calle"] == "Ruta 5, km 12"
    assert got["f"]["comuna"] == "" and "g" in got
    assert "h" in got and "i" in got
    assert "j" in got and "k" not in got  # -0.0004 rounds to -0.0, the same cell as 0.0


def test_incident_csv_round_trip_keeps_commas_quotes_and_empties(spark):
    # Made-up incidents with separators, quotes, line breaks, empty text and nulls.
    rows = [("x,1", dt.date(2026, 3, 2), "OTRO", "", "A \"B\"", "Ruta 5, km 12", -33.1, -70.2),
            (None, dt.date(2026, 3, 2), "OTRO", " s ", "", "two\nlines", 0.0, -0.0),
            ("", None, "OTRO", "NO_ESPECIFICADO", "C", "SIN NOMBRE", 1e-5, 123.45678)]
    df = spark.createDataFrame(rows, inc.INCIDENT_DDL)
    path = f"{new_run_folder(spark, 'csv-test')}/incidents"
    csv_io.write_csv(df, path)
    back = csv_io.read_csv(spark, path, inc.INCIDENT_DDL).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_dedup_does_not_depend_on_partitioning(spark):
    rows = [(f"id{i % 7}" if i % 5 else None, T0 + dt.timedelta(minutes=i), -70.6, -33.4, "JAM", "", "", "", "")
            for i in range(200)]
    obs = _obs(spark, rows)
    one = sorted(r["ingest_seq"] for r in ev.dedup_source_id(obs.coalesce(1)).collect())
    many = sorted(r["ingest_seq"] for r in ev.dedup_source_id(obs.repartition(13)).collect())
    again = sorted(r["ingest_seq"] for r in ev.dedup_source_id(ev.dedup_source_id(obs)).collect())
    assert one == many == again
    assert len(one) == 7 + 40
