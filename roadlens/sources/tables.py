"""Readers for the landed tables.

Every table is one Parquet dataset named after the table inside a base
folder (``<base>/<name>.parquet``). Reads are lazy, so Catalyst prunes columns
and pushes filters into the Parquet scan of whatever the job needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OBSERVATIONS = "observations"
ZONES = "zones"
ITEM_STARTS = "item_starts"
CAPTURES = "captures"
CAPTURE_LOG = "capture_log"
PAYLOADS = "payloads"
ACCESS_LOG = "access_log"
KEYED_ENTRIES = "keyed_entries"
RUN_LOG_LINES = "run_log_lines"

# Columns of the stored event table, in order.
EVENT_COLUMNS = ["ingest_seq", "source_id", "observed_at", "lon", "lat", "type",
                 "subtype", "description", "street", "city"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, OBSERVATIONS)


def access_log(spark: SparkSession, base_dir: str, *columns: str, where: Column | None = None) -> DataFrame:
    """Lookups of the load tests, each request once: run, seq and ``columns`` (by default all).

    Rows equal in (run, seq) are shipped copies of one request, so distinct rows
    are requests, whatever columns are read; the hash aggregation runs map-side
    first. Because copies are whole-row equal, ``where`` is applied before the dedup, where
    it reaches the Parquet scan as a pushed filter.
    """
    log = read_table(spark, base_dir, ACCESS_LOG)
    if where is not None:
        log = log.filter(where)
    return (log.select("run", "seq", *columns) if columns else log).distinct()


def keyed_entries(spark: SparkSession, base_dir: str, published: str | None = None) -> DataFrame:
    """Writes to the key/value store; with those published to the table at
    ``published``, whose ``write_no`` puts them after landed writes of the same time."""
    landed = read_table(spark, base_dir, KEYED_ENTRIES).withColumn("write_no", F.lit(0).cast("long"))
    return landed if published is None else landed.unionByName(spark.read.parquet(published))


def zone_catalog(zones: DataFrame) -> DataFrame:
    """Collection centres with numeric coordinates; unparseable text gives null."""
    return zones.select(
        "zone",
        F.col("lat").try_cast("double").alias("lat"),
        F.col("lon").try_cast("double").alias("lon"),
    )
