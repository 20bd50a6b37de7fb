"""Stream jobs over the landed tables.

Each job reads its table as a file stream, runs until every file present has
been consumed (``availableNow``), and returns the result as committed by the
stream's sink. Run the same ``start_*`` functions with a processing-time
trigger to keep results current as files keep landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import telemetry as tm
from roadlens.plans import jobs
from roadlens.session import new_run_folder
from roadlens.sources import tables as tb
from roadlens.streaming import streams as st
from roadlens.streaming.sources import table_stream

UNTIL_CONSUMED = {"availableNow": True}


def stream_hit_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_folder(spark, "stream_hit_metrics")
    st.start_hit_metrics(table_stream(spark, tables_dir, tb.ACCESS_LOG), root, UNTIL_CONSUMED).awaitTermination()
    return st.read_hit_metrics(spark, root)


def stream_ttl_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_folder(spark, "stream_ttl_dedup")
    lookups = table_stream(spark, tables_dir, tb.ACCESS_LOG).filter(F.col("workload") == F.lit(tm.OPERATIONAL))
    st.start_ttl_dedup(lookups, root, UNTIL_CONSUMED).awaitTermination()
    return st.read_ttl_passes(spark, root)


def stream_report_temporal(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_folder(spark, "stream_report_temporal")
    st.start_report_temporal(table_stream(spark, tables_dir, tb.OBSERVATIONS), root,
                             UNTIL_CONSUMED).awaitTermination()
    return st.read_report_temporal(spark, root)


def stream_surge_alerts(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    root = new_run_folder(spark, "stream_surge_alerts")
    st.start_surge_alerts(table_stream(spark, tables_dir, tb.OBSERVATIONS), root, UNTIL_CONSUMED, k).awaitTermination()
    return st.read_surge_alerts(spark, root)


def feed_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_folder(spark, "feed_ingest_stream")
    query = st.start_feed_ingest(table_stream(spark, tables_dir, tb.PAYLOADS),
                                 tb.read_table(spark, tables_dir, tb.CAPTURE_LOG),
                                 jobs.stored_events(spark, tables_dir), root, UNTIL_CONSUMED)
    query.awaitTermination()
    return st.read_appended_events(spark, root)
