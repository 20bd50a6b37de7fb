"""Physical plans keep the properties the jobs rely on at scale."""

import pytest

from roadlens.plans import jobs

# Jobs whose plan is built without writing anything.
READ_ONLY = [
    "dedup_source_id", "count_events", "raw_by_type", "raw_by_city", "raw_temporal", "sample_events",
    "within_bounds", "convert_points", "approx_distinct_sources", "report_by_type", "report_by_comuna",
    "report_temporal", "bounded_report_temporal", "cleaning_funnel", "report_rollup_check", "top_streets",
    "congestion_zones", "hit_rate_summary", "latency_summary", "run_throughput", "hot_keys",
    "backend_latency_comparison", "burst_vs_normal_latency", "latency_percentiles", "running_metrics",
    "unexpired_lookup", "tiered_lookup", "ttl_hit_rate", "published_report_state", "report_lookup",
    "zone_catalog", "capture_log_scan", "attach_bodies", "feed_scan", "union_feed_items", "normalize_events",
    "feed_quality_report", "zone_coverage", "run_log_scan", "run_final_metrics", "latency_chart_series",
    "within_radius", "zone_radius_report",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_pair_products_or_python(spark, sf, name):
    plan = _plan(getattr(jobs, name)(spark, sf))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas"):
        assert bad not in plan, (name, bad)


def test_report_scan_reads_only_needed_columns(spark, sf):
    plan = _plan(jobs.report_temporal(spark, sf))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "description" not in scan


def test_dedup_limits_groups_before_the_shuffle(spark, sf):
    plan = _plan(jobs.report_temporal(spark, sf))
    assert plan.count("WindowGroupLimit") >= 4  # partial and final, for ids and for cells


def test_workload_filter_is_pushed_to_the_scan(spark, sf):
    from pyspark.sql import functions as F
    from roadlens.sources import tables as tb
    df = tb.access_log(spark, sf, where=F.col("workload") == "operational")
    assert "PushedFilters: [IsNotNull(workload), EqualTo(workload,operational)]" in _plan(df)
    plan = _plan(jobs.unexpired_lookup(spark, sf))
    assert "EqualTo(workload,operational)" in plan
