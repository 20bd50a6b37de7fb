"""Run-log CSV files of the load tests, read from their raw lines.

Three layouts occur: a five-column file with a header, an older four-column
file without latency, and five columns with no header. Lines are parsed by
position rather than with a CSV header option, which would swallow the first
data line of a headerless file. A file may hold a second run appended after
the first; a repeated header or a drop in elapsed seconds starts a new
segment.

Ordering within a file needs the file's lines together, so the windows here
partition by file: a run-log file is a natural unit of work, written by one
load-test process.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HEADER_PREFIX = "timestamp,"
DB_LABEL = "PostgreSQL (Cálculo al Vuelo)"
CACHE_LABEL = "Redis (Caché Analítico)"


def _to_long(text: Column) -> Column:
    return F.coalesce(text.try_cast("bigint"), text.try_cast("double").cast("bigint"))


def run_log_scan(lines: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    staged = lines.select("file_name", "line_no", text.alias("text"))
    is_header = F.col("text").startswith(HEADER_PREFIX)
    is_empty = F.col("text") == F.lit("")
    by_file = Window.partitionBy("file_name")
    in_order = by_file.orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    marked = staged.select(
        "*",
        is_header.alias("_hdr"),
        is_empty.alias("_empty"),
        F.sum(F.when(is_header & (F.col("line_no") != F.min("line_no").over(by_file)), F.lit(1))
              .otherwise(F.lit(0))).over(in_order).alias("_headers_so_far"),
    )
    data = marked.filter(~F.col("_hdr") & ~F.col("_empty"))
    fields = F.split(F.col("text"), ",")
    parsed = data.select(
        "file_name", "line_no", "_headers_so_far",
        F.size(fields).alias("_n"),
        F.get(fields, 0).alias("clock"),
        F.get(fields, 1).try_cast("double").alias("seconds_elapsed"),
        _to_long(F.get(fields, 2)).alias("total_queries"),
        F.get(fields, 3).try_cast("double").alias("hit_rate"),
        F.when(F.size(fields) >= 5, F.get(fields, 4).try_cast("double")).alias("avg_latency_ms"),
    )
    data_order = Window.partitionBy("file_name").orderBy("line_no")
    prev_sec = F.lag("seconds_elapsed").over(data_order)
    prev_hdr = F.lag("_headers_so_far").over(data_order)
    # A first data line after a repeated header belongs to a second run; the first logged nothing.
    starts = F.when((F.col("_headers_so_far") > F.coalesce(prev_hdr, F.lit(0))) | (F.col("seconds_elapsed") < prev_sec),
                    F.lit(1)).otherwise(F.lit(0))
    segmented = parsed.withColumn("_start", starts).withColumn(
        "segment", (F.lit(1) + F.sum("_start").over(data_order.rowsBetween(Window.unboundedPreceding, 0)))
        .cast("int"))
    stem = F.regexp_extract(F.col("file_name"), r"([^/]*?)(\.csv)?$", 1)
    layout = F.when(F.col("_n") == 5, F.lit("five")).when(F.col("_n") == 4, F.lit("four"))
    return segmented.select("file_name", "line_no", stem.alias("stem"), layout.alias("layout"), "segment", "clock",
                            "seconds_elapsed", "total_queries", "hit_rate", "avg_latency_ms")


def read_run_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``*.csv`` file under ``folder`` (recursively) as numbered raw lines.

    Files are read whole, one row per file, and split into lines there; a run
    log is one process's output, small enough for one task, and reading it
    whole keeps exact line numbers. A final line break ends the last line
    rather than starting an empty one.
    """
    files = (spark.read.option("wholetext", "true").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.csv").text(folder)
             .select(F.col("_metadata.file_path").alias("file_name"), "value"))
    body = F.regexp_replace(F.col("value"), r"\n$", "")
    lines = files.select("file_name", F.posexplode(F.split(body, "\n")).alias("_pos", "line"))
    return lines.select("file_name", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line")


def run_label(name: Column) -> Column:
    """Database label if the upper-cased name mentions POSTGRES, cache label
    if it mentions REDIS, else the upper-cased name."""
    upper = F.upper(name)
    return (F.when(upper.contains("POSTGRES"), F.lit(DB_LABEL))
            .when(upper.contains("REDIS"), F.lit(CACHE_LABEL)).otherwise(upper))


def run_final_metrics(scanned: DataFrame) -> DataFrame:
    """Last logged figures of each (file, segment): largest seconds_elapsed,
    ties to the later line."""
    final = scanned.groupBy("file_name", "segment").agg(
        F.first("stem").alias("stem"),
        F.count(F.lit(1)).alias("lines"),
        F.max_by(F.struct("seconds_elapsed", "total_queries", "hit_rate", "avg_latency_ms"),
                 F.struct(F.col("seconds_elapsed"), F.col("line_no"))).alias("_last"),
    )
    return final.select(
        "file_name", "segment", run_label(F.col("stem")).alias("label"), "lines",
        F.col("_last.seconds_elapsed").alias("duration_s"), F.col("_last.total_queries").alias("total_queries"),
        F.col("_last.hit_rate").alias("hit_rate"), F.col("_last.avg_latency_ms").alias("avg_latency_ms"))


def latency_chart_series(scanned: DataFrame, window_rows: int = 10) -> DataFrame:
    """Five-column files only; each segment's latency smoothed by a rolling
    mean over the current and up to ``window_rows - 1`` previous lines.

    A file has the layout of its first data line. A line cut off later on is
    left out alone.
    """
    first = scanned.groupBy("file_name").agg(F.min_by("layout", "line_no").alias("_layout"))
    five_column_files = first.filter(F.col("_layout") == F.lit("five")).select("file_name")
    five = scanned.join(five_column_files, "file_name", "left_semi").filter(F.col("layout") == F.lit("five"))
    w = (Window.partitionBy("file_name", "segment").orderBy("seconds_elapsed", "line_no")
         .rowsBetween(-(window_rows - 1), 0))
    run = F.upper(F.col("stem"))
    return five.select(
        "file_name", "line_no", run.alias("run"), run_label(F.col("stem")).alias("label"),
        (F.col("seconds_elapsed") / 60.0).alias("minutes"), "avg_latency_ms",
        F.avg("avg_latency_ms").over(w).alias("smoothed_latency"))
