"""Seeds, WKT points, approximate distinct sources, the metrics document and tiered lookups."""

import os

import pyarrow.parquet as pq
import pytest

from frames import assert_same_rows, duck, tables_dir
from roadlens.operators import events as ev
from roadlens.operators import lookups as lk
from roadlens.plans import jobs

# The odd tables hold nulls, repeated rows and repeated keys.
SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_tiered_lookup_matches_reference_sql(spark, scale):
    folder = tables_dir(scale)
    assert_same_rows(jobs.tiered_lookup(spark, folder), duck(folder).sql(lk.TIERED_LOOKUP_SQL).df())


@pytest.mark.parametrize("scale", SCALES)
def test_points_round_trip_exactly(spark, scale):
    folder = tables_dir(scale)
    rows = jobs.convert_points(spark, folder).collect()
    stored = {r["ingest_seq"]: r for r in duck(folder).sql(ev.STORED_EVENTS_SQL).df().to_dict("records")}
    assert len(rows) == len(stored)
    for r in rows:
        s = stored[r["ingest_seq"]]
        if s["lon"] != s["lon"] or s["lat"] != s["lat"] or s["lon"] is None or s["lat"] is None:
            assert r["wkt"] is None
            continue
        assert r["wkt"].startswith("POINT(") and r["wkt"].endswith(")") and r["wkt"].count(" ") == 1
        assert r["lon_back"] == s["lon"] and r["lat_back"] == s["lat"]


def test_sample_is_without_replacement_and_repeatable(spark, sf, sf_small):
    stored = {r["ingest_seq"] for r in jobs.dedup_source_id(spark, sf).select("ingest_seq").collect()}
    first = [r["ingest_seq"] for r in jobs.sample_events(spark, sf, n=100, seed=1).collect()]
    again = [r["ingest_seq"] for r in jobs.sample_events(spark, sf, n=100, seed=1).collect()]
    other = [r["ingest_seq"] for r in jobs.sample_events(spark, sf, n=100, seed=2).collect()]
    assert len(first) == 100 and len(set(first)) == 100 and set(first) <= stored
    assert sorted(first) == sorted(again)
    assert set(first) != set(other)
    small = jobs.dedup_source_id(spark, sf_small).count()
    assert jobs.sample_events(spark, sf_small, n=small + 50).count() == small


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_sources_within_error(spark, scale):
    folder = tables_dir(scale)
    exact = {day: (sources, rows) for day, sources, rows in duck(folder).sql(
        "SELECT CAST(observed_at AS DATE) AS day, count(DISTINCT source_id) AS sources, count(*) AS rows "
        "FROM observations GROUP BY 1").fetchall()}
    got = {r["day"]: (r["sources"], r["rows"]) for r in jobs.approx_distinct_sources(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, (sources, rows) in got.items():
        want_sources, want_rows = exact[day]
        assert rows == want_rows
        # The sketch's relative standard deviation is 1%; allow four of them.
        assert abs(sources - want_sources) <= 0.04 * want_sources + 1


@pytest.mark.parametrize("scale", SCALES)
def test_metrics_document_counts_cache_rows(spark, scale):
    folder = tables_dir(scale)
    log = pq.read_table(os.path.join(folder, "access_log.parquet")).to_pylist()
    seen, hits, misses, us = set(), 0, 0, 0
    for r in log:
        if r["backend"] != "redis" or (r["run"], r["seq"]) in seen:
            continue
        seen.add((r["run"], r["seq"]))
        hits += r["outcome"] == "hit"
        misses += r["outcome"] == "miss"
        if r["workload"] == "operational" and r["latency_us"] is not None:
            us += r["latency_us"]
    [doc] = jobs.metrics_document(spark, folder).collect()
    assert (doc["hits"], doc["misses"]) == (hits, misses)
    assert doc["total_time"] == pytest.approx(us / 1000.0, rel=1e-12)
    assert doc["hit_rate"] == pytest.approx(100.0 * hits / (hits + misses) if hits + misses else 0.0, rel=1e-12)
