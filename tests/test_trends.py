"""Street-hour hotspots, weekly trends, jam persistence and key reuse gaps."""

import datetime as dt
import json
import math
import os
import random
import statistics

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, duck, tables_dir
from roadlens.operators import events as ev
from roadlens.operators import feed as fd
from roadlens.operators import incidents as inc
from roadlens.operators import lookups as lk
from roadlens.plans import jobs
from roadlens.sources import tables as tb

ORACLES = [
    ("street_hotspots_by_hour", inc.STREET_HOTSPOTS_BY_HOUR_SQL),
    ("district_category_trend", inc.DISTRICT_CATEGORY_TREND_SQL),
    ("jam_persistence", ev.JAM_PERSISTENCE_SQL),
    ("cache_key_reuse_gaps", lk.KEY_REUSE_GAPS_SQL),
    ("landing_delay", ev.LANDING_DELAY_SQL),
    ("alert_lifetimes", ev.ALERT_LIFETIMES_SQL),
    ("sweep_cadence", fd.SWEEP_CADENCE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
def test_matches_reference_sql(spark, scale, name, sql):
    folder = tables_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), duck(folder).sql(sql).df())


def _obs(spark, rows):
    return spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)],
        "ingest_seq long, source_id string, observed_at timestamp_ntz, lon double, lat double, type string, "
        "subtype string, description string, street string, city string")


def test_trend_fills_weeks_that_fall_to_zero(spark):
    monday = dt.datetime(2026, 3, 2, 8, 0, 0)
    week = dt.timedelta(days=7)
    rows = [
        ("a", monday, -70.6, -33.4, "JAM", None, "", "Calle 1", "Centro"),
        ("b", monday + dt.timedelta(hours=1), -70.7, -33.5, "JAM", None, "", "Calle 2", "Centro"),
        ("c", monday + 2 * week, -70.6, -33.4, "JAM", None, "", "Calle 1", "Centro"),
        ("d", monday + 3 * week, -70.6, -33.4, "ACCIDENT", None, "", "Calle 1", "Norte"),
    ]
    stored = ev.dedup_source_id(_obs(spark, rows))
    got = {(r["semana"], r["comuna"], r["tipo"]): (r["total"], r["total_previo"], r["cambio"], r["cambio_pct"])
           for r in inc.district_category_trend(inc.homogenize(stored)).collect()}
    d = monday.date()
    assert got == {
        (d, "CENTRO", "CONGESTION"): (2, None, None, None),
        (d + week, "CENTRO", "CONGESTION"): (0, 2, -2, -100.0),
        (d + 2 * week, "CENTRO", "CONGESTION"): (1, 0, 1, None),
        (d + 3 * week, "CENTRO", "CONGESTION"): (0, 1, -1, -100.0),
        (d + 3 * week, "NORTE", "ACCIDENTE"): (1, 0, 1, None),
    }


def test_hotspots_count_days_per_street_hour(spark):
    base = dt.datetime(2026, 3, 2, 8, 15, 0)
    day = dt.timedelta(days=1)
    rows = [
        ("a", base, -70.6, -33.4, "JAM", None, "", "Alameda", "Centro"),
        ("b", base + day, -70.6, -33.4, "JAM", None, "", " Alameda\t", "Centro"),
        ("c", base + day, -70.61, -33.4, "HAZARD", None, "", "Alameda", "Centro"),
        ("d", base + dt.timedelta(hours=1), -70.62, -33.4, "JAM", None, "", "Alameda", "Centro"),
        ("e", base, -70.5, -33.3, "JAM", None, "", None, "Centro"),
    ]
    stored = ev.dedup_source_id(_obs(spark, rows))
    got = {(r["calle"], r["hora"]): (r["total"], r["dias"])
           for r in inc.street_hotspots_by_hour(inc.incidents_with_time(stored)).collect()}
    assert got == {("Alameda", 8): (3, 2), ("Alameda", 9): (1, 1)}


def test_jam_persistence_counts_sweeps_not_copies(spark):
    t0 = dt.datetime(2026, 3, 5, 12, 0, 0)
    rows = [
        ("j1", t0, -70.6, -33.4, "JAM", None, "", "Ruta 5", None),
        ("j1", t0, -70.6, -33.4, "JAM", None, "", "Ruta 5", None),  # replayed copy
        ("j1", t0 + dt.timedelta(minutes=3), -70.6001, -33.4, "jam", None, "", "Ruta 5 Sur", "Sur"),
        ("j1", t0 + dt.timedelta(minutes=9), -70.6002, -33.4, "JAM", None, "", "Ruta 5", "Sur"),
        ("j2", t0, -70.6, -33.4, " JAM", None, "", "Ruta 68", "Oeste"),  # padded: not the jam category
        (None, t0, -70.6, -33.4, "JAM", None, "", "x", "y"),
        ("no-id", t0, -70.6, -33.4, "JAM", None, "", "x", "y"),
        ("a1", t0, -70.6, -33.4, "ACCIDENT", None, "", "x", "y"),
    ]
    got = [r.asDict() for r in ev.jam_persistence(_obs(spark, rows)).collect()]
    assert got == [{"source_id": "j1", "comuna": "DESCONOCIDA", "calle": "Ruta 5", "first_seen": t0,
                    "last_seen": t0 + dt.timedelta(minutes=9), "sweeps": 3, "minutes_seen": 9.0}]


def _reads(spark, rows):
    return spark.createDataFrame(rows, "run string, seq long, key string, ts timestamp, outcome string")


def test_key_reuse_gaps_bins(spark):
    t0 = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=dt.timezone.utc)
    sec = dt.timedelta(seconds=1)
    rows = [
        ("r1", 1, "k", t0, "miss"),
        ("r1", 3, "k", t0 + 0.5 * sec, "hit"),   # gap 0.5 s
        ("r1", 2, "k", t0 + 70 * sec, "hit"),    # gap 69.5 s, out of request order
        ("r1", 4, "k", t0 + 70 * sec, "hit"),    # gap 0 s, same time
        ("r1", 5, "k", t0 + 5000 * sec, "hit"),  # gap 4930 s
        ("r2", 1, "k", t0 + 1 * sec, "miss"),    # other run: no gap with r1
        ("r1", 6, "solo", t0, "miss"),
    ]
    got = sorted((r["key"], r["bin_lower_s"], r["bin_upper_s"], r["gaps"], r["share"], r["cumulative_share"])
                 for r in lk.key_reuse_gaps(_reads(spark, rows), bucket_seconds=60).collect())
    assert got == [("k", 0, 1, 2, 0.5, 0.5), ("k", 60, 120, 1, 0.25, 0.75), ("k", 3600, None, 1, 0.25, 1.0)]


def _decoded_rows(value):
    try:
        table = json.loads(value)
    except ValueError:
        return False, None
    ok = isinstance(table, list) and all(isinstance(r, list) and all(isinstance(c, str) for c in r) for r in table)
    return (True, len(table)) if ok else (False, None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_serving_view_matches_direct_lookup(spark, scale):
    folder = tables_dir(scale)
    log = pq.read_table(os.path.join(folder, "access_log.parquet")).to_pylist()
    entries = [e for e in pq.read_table(os.path.join(folder, "keyed_entries.parquet")).to_pylist()
               if e["key"].startswith("analytics:")]
    by_key = {}
    for e in entries:
        by_key.setdefault(e["key"], []).append((e["written_at"], e["value"]))
    want = {}
    for r in log:
        if r["workload"] != "analytical" or (r["run"], r["seq"]) in want:
            continue
        seen = [w for w in by_key.get("analytics:" + r["key"], []) if r["ts"] is not None and w[0] <= r["ts"]]
        if not seen:
            want[(r["run"], r["seq"])] = (None, None, None)
            continue
        latest = max(w[0] for w in seen)
        # Entries logged twice at one time are copies, so any of them will do.
        value = next(v for t, v in seen if t == latest)
        want[(r["run"], r["seq"])] = (latest.replace(tzinfo=None), *_decoded_rows(value))
    got = {(r["run"], r["seq"]): (r["written_at"], r["decodes"], r["rows"])
           for r in jobs.report_serving_view(spark, folder).collect()}
    assert got == want


def test_report_serving_view_agrees_with_report_lookup(spark, sf):
    view = jobs.report_serving_view(spark, sf).select("run", "seq", F.coalesce("rows", F.lit(0)).alias("n"))
    served = (jobs.report_lookup(spark, sf).groupBy("run", "seq")
              .agg(F.count("cells").alias("n")))
    assert view.exceptAll(served).count() == 0 and served.exceptAll(view).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_peak_anomalies_match_full_grid(spark, scale):
    folder = tables_dir(scale)
    temporal = [r.asDict() for r in jobs.report_temporal(spark, folder).collect()]
    daily = {}
    for r in temporal:
        daily[(r["comuna"], r["fecha"])] = daily.get((r["comuna"], r["fecha"]), 0) + r["total"]
    lo, hi = min(d for _, d in daily), max(d for _, d in daily)
    dates = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
    want = {}
    for comuna in {c for c, _ in daily}:
        series = [daily.get((comuna, d), 0) for d in dates]
        mean, sd = statistics.fmean(series), statistics.pstdev(series)
        for d, total in zip(dates, series):
            if sd > 0 and total > mean + 3.0 * sd:
                want[(comuna, d)] = (total, mean, sd)
    got = {(r["comuna"], r["fecha"]): (r["total"], r["mean"], r["sd"])
           for r in jobs.daily_peak_anomalies(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (total, mean, sd) in want.items():
        assert got[k][0] == total
        assert math.isclose(got[k][1], mean, rel_tol=1e-9) and math.isclose(got[k][2], sd, rel_tol=1e-9)


def test_landing_delay_carries_the_front_across_buckets(spark):
    t0 = dt.datetime(2026, 3, 2, 23, 0, 0)
    m = dt.timedelta(minutes=1)
    rows = [
        ("a", t0, -70.6, -33.4, "JAM", None, "", "x", "y"),
        ("b", t0 + 90 * m, -70.6, -33.4, "JAM", None, "", "x", "y"),        # next day, sets the front
        ("c", t0 + 30 * m, -70.6, -33.4, "JAM", None, "", "x", "y"),        # 60 min late
        ("b", t0 + 90 * m, -70.6, -33.4, "JAM", None, "", "x", "y"),        # replayed copy, on time
        ("d", t0 + 89 * m, -70.6, -33.4, "JAM", None, "", "x", "y"),        # 1 min late
        ("e", t0 - 1500 * m, -70.6, -33.4, "JAM", None, "", "x", "y"),      # 26.5 h late
        ("f", t0 + 100 * m, -70.6, -33.4, "JAM", None, "", "x", "y"),
    ]
    # Width 2: nearly every row takes its front from earlier buckets.
    got = {r["day"]: r.asDict() for r in ev.landing_delay(_obs(spark, rows), bucket_width=2).collect()}
    d = t0.date()
    assert got[d] == {"day": d, "rows": 2, "late_rows": 1, "max_delay_s": 60 * 60.0,
                      "late_over_1m": 1, "late_over_1h": 0, "late_over_1d": 0}
    assert got[d + dt.timedelta(days=1)] == {"day": d + dt.timedelta(days=1), "rows": 4, "late_rows": 1,
                                             "max_delay_s": 60.0, "late_over_1m": 0, "late_over_1h": 0,
                                             "late_over_1d": 0}
    assert got[d - dt.timedelta(days=1)]["late_over_1d"] == 1


def test_alert_lifetimes_per_category(spark):
    t0 = dt.datetime(2026, 3, 5, 12, 0, 0)
    m = dt.timedelta(minutes=1)
    rows = [
        ("c1", t0, -70.6, -33.4, "ROAD_CLOSED", None, "", "x", "y"),
        ("c1", t0 + 30 * m, -70.6, -33.4, "ROAD_CLOSED", None, "", "x", "y"),
        ("c1", t0 + 30 * m, -70.6, -33.4, "ROAD_CLOSED", None, "", "x", "y"),  # replayed copy
        ("c2", t0, -70.6, -33.4, "road_closed", None, "", "x", "y"),
        ("a1", t0, -70.6, -33.4, "ACCIDENT", None, "", "x", "y"),
        ("a1", t0 + 10 * m, -70.6, -33.4, "ACCIDENT", None, "", "x", "y"),
        ("a1", t0 + 20 * m, -70.6, -33.4, "ACCIDENT", None, "", "x", "y"),
        (None, t0, -70.6, -33.4, "ACCIDENT", None, "", "x", "y"),
        ("no-id", t0 + 5 * m, -70.6, -33.4, "ACCIDENT", None, "", "x", "y"),
    ]
    got = {r["tipo"]: r.asDict() for r in ev.alert_lifetimes(_obs(spark, rows)).collect()}
    assert got == {
        "CORTE_RUTA": {"tipo": "CORTE_RUTA", "ids": 2, "single_sweep_ids": 1, "mean_sweeps": 1.5,
                       "mean_minutes": 15.0, "max_minutes": 30.0},
        "ACCIDENTE": {"tipo": "ACCIDENTE", "ids": 1, "single_sweep_ids": 0, "mean_sweeps": 3.0,
                      "mean_minutes": 20.0, "max_minutes": 20.0},
    }


def test_small_buckets_change_no_gap_or_delay(spark, sf):
    """Bucket widths are an execution detail: tiny buckets give the same rows."""
    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    reads = tb.access_log(spark, sf, where=F.col("workload") == "operational").select("run", "seq", "key", "ts")
    assert rows(lk.key_reuse_gaps(reads, bucket_seconds=5)) == rows(lk.key_reuse_gaps(reads))
    obs = spark.read.parquet(os.path.join(sf, "observations.parquet"))
    assert rows(ev.landing_delay(obs, bucket_width=7)) == rows(ev.landing_delay(obs))


def test_sweep_cadence_gaps_across_buckets(spark):
    t0 = dt.datetime(2026, 3, 2, 6, 0, 0)
    h = dt.timedelta(hours=1)
    zones = spark.createDataFrame([("Norte", "-33.4", "-70.6"), ("Sur", "-33.5", "-70.6")],
                                  "zone string, lat string, lon string")
    payloads = spark.createDataFrame([
        (1, 1, "r1", "Norte", t0, "{}"),
        (1, 1, "r1", "Norte", t0, "{}"),                # fetch landed twice
        (1, 2, "r2", "Norte", t0 + 0.1 * h, "{}"),      # same visit, later fetch
        (2, 1, "r1", "Norte", t0 + 9 * h, "{}"),        # two 6-hour buckets later
        (3, 1, "r1", "Norte", t0 + 10 * h, "{}"),
    ], "capture_id long, entry_seq long, request_id string, zone string, captured_at timestamp_ntz, body string")
    got = {r["zone"]: r.asDict() for r in fd.sweep_cadence(zones, payloads).collect()}
    assert got["Norte"] == {"zone": "Norte", "visits": 3, "first_visit": t0, "last_visit": t0 + 10 * h,
                            "mean_gap_min": 300.0, "max_gap_min": 540.0}
    assert got["Sur"] == {"zone": "Sur", "visits": 0, "first_visit": None, "last_visit": None,
                          "mean_gap_min": None, "max_gap_min": None}
