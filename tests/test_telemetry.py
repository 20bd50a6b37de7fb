import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, duck, tables_dir
from roadlens.operators import lookups as lk
from roadlens.operators import telemetry as tm
from roadlens.plans import jobs
from roadlens.sources import tables as tb

ORACLES = [
    ("hit_rate_summary", tm.HIT_RATE_SUMMARY_SQL),
    ("latency_summary", tm.LATENCY_SUMMARY_SQL),
    ("run_throughput", tm.RUN_THROUGHPUT_SQL),
    ("hot_keys", tm.HOT_KEYS_SQL),
    ("backend_latency_comparison", tm.BACKEND_LATENCY_COMPARISON_SQL),
    ("burst_vs_normal_latency", tm.BURST_VS_NORMAL_LATENCY_SQL),
    ("running_metrics", tm.RUNNING_METRICS_SQL),
    ("run_log_from_access_log", tm.RUN_LOG_FROM_ACCESS_LOG_SQL),
    ("unexpired_lookup", lk.UNEXPIRED_LOOKUP_SQL),
    ("ttl_hit_rate", lk.TTL_HIT_RATE_SQL),
]


# The odd tables hold nulls, repeated rows and repeated keys.
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
def test_matches_reference_sql(spark, scale, name, sql):
    folder = tables_dir(scale)
    got = getattr(jobs, name)(spark, folder)
    assert_same_rows(got, duck(folder).sql(sql).df())


def test_small_buckets_change_nothing(spark, sf):
    """Bucket boundaries are an execution detail: tiny buckets give the same rows."""
    log = tb.access_log(spark, sf)
    assert_same_rows(tm.running_metrics(log, bucket_width=7), duck(sf).sql(tm.RUNNING_METRICS_SQL).df())
    assert_same_rows(tm.run_log_from_access_log(log, bucket_width=3),
                     duck(sf).sql(tm.RUN_LOG_FROM_ACCESS_LOG_SQL).df())
    reads = log.filter(F.col("workload") == "operational").select("run", "seq", "key", "ts")
    served = lk.unexpired_lookup(reads, tb.keyed_entries(spark, sf), bucket_seconds=2)
    assert_same_rows(served, duck(sf).sql(lk.UNEXPIRED_LOOKUP_SQL).df())


def test_hit_rate_text_rounds_exactly(spark):
    # 142 hits and 58 misses give exactly 71.0 %.
    log = spark.createDataFrame([("r", "hit")] * 142 + [("r", "miss")] * 58 + [("e", "error")],
                                "run string, outcome string")
    rows = {r["run"]: r for r in tm.hit_rate_summary(log).collect()}
    assert rows["r"]["summary"] == "Hits: 142 | Misses: 58 | Hit Rate: 71.0%"
    assert rows["e"]["hit_rate"] is None and rows["e"]["summary"] == "Sin datos (0 consultas)"


def test_published_report_state_decoding(spark):
    # Made-up report entries: a good table, a number cell, truncated JSON.
    entries = spark.createDataFrame([
        ("analytics:a", '[["X", "3"], ["Y", "1"]]', "2026-01-01 00:00:00"),
        ("analytics:a", '[["X", 3]]', "2025-01-01 00:00:00"),
        ("analytics:b", '[["X", 3]]', "2026-01-01 00:00:00"),
        ("analytics:c", '[["X", "3"', "2026-01-01 00:00:00"),
        ("other", '[]', "2026-01-01 00:00:00"),
    ], "key string, value string, written_at string").withColumn("written_at", F.to_timestamp("written_at"))
    rows = {r["report"]: r for r in lk.published_report_state(entries).collect()}
    assert set(rows) == {"a", "b", "c"}
    assert rows["a"]["decodes"] and rows["a"]["rows"] == 2 and rows["a"]["writes"] == 2
    assert not rows["b"]["decodes"] and rows["b"]["rows"] is None
    assert not rows["c"]["decodes"]


def test_latency_percentiles_ranks(spark, sf):
    log = tb.access_log(spark, sf)
    got = {(r["run"], r["backend"]): r for r in tm.latency_percentiles(log).collect()}
    pdf = log.filter(F.col("latency_us").isNotNull()).select("run", "backend", "latency_us").toPandas()
    for (run, backend), grp in pdf.groupby(["run", "backend"]):
        vals = sorted(grp["latency_us"].tolist())
        n = len(vals)
        row = got[(run, backend)]
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
