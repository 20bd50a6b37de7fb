"""Load-test telemetry from the lookup access log.

The input is the access log with each request once (see
``roadlens.sources.tables.access_log``). Outcomes are 'hit', 'miss' or
'error'; latencies are integer microseconds, null when lost, and summed as
integers so results cannot depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.numeric import percent, round_exact
from roadlens.functions.timefmt import utc_clock
from roadlens.functions.windows import running_totals

OPERATIONAL = "operational"
ANALYTICAL = "analytical"
CACHE_BACKEND = "redis"
DB_BACKEND = "postgres"
NO_DATA_SUMMARY = "Sin datos (0 consultas)"


def _is(outcome: str) -> Column:
    return F.when(F.col("outcome") == F.lit(outcome), F.lit(1)).otherwise(F.lit(0))


def _latency_ms(total_us: Column, hits_misses: Column, requests: Column, workload: Column) -> Column:
    """Mean latency by the load test's definition: over hits + misses for
    operational lookups, over all requests for analytical ones; 0 if none."""
    divisor = F.when(workload == F.lit(OPERATIONAL), hits_misses).otherwise(requests)
    return F.when(divisor == 0, F.lit(0.0)).otherwise(total_us.cast("double") / 1000.0 / divisor)


def hit_rate_summary(log: DataFrame) -> DataFrame:
    per_run = log.groupBy("run").agg(F.sum(_is("hit")).alias("hits"), F.sum(_is("miss")).alias("misses"))
    answered = F.col("hits") + F.col("misses")
    rate = percent(F.col("hits"), answered, default=None)
    shown = F.format_string("%.1f", round_exact(F.col("hit_rate"), 1))
    return per_run.withColumn("hit_rate", rate).withColumn(
        "summary",
        F.when(answered == 0, F.lit(NO_DATA_SUMMARY)).otherwise(
            F.concat(F.lit("Hits: "), F.col("hits").cast("string"), F.lit(" | Misses: "),
                     F.col("misses").cast("string"), F.lit(" | Hit Rate: "), shown, F.lit("%"))),
    ).select("run", F.col("hits").cast("bigint"), F.col("misses").cast("bigint"), "hit_rate", "summary")


def latency_summary(log: DataFrame) -> DataFrame:
    agg = log.groupBy("run", "workload", "backend").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(_is("hit")).cast("bigint").alias("hits"),
        F.sum(_is("miss")).cast("bigint").alias("misses"),
        F.coalesce(F.sum("latency_us"), F.lit(0)).cast("bigint").alias("total_latency_us"),
    )
    return agg.withColumn("mean_latency_ms", _latency_ms(
        F.col("total_latency_us"), F.col("hits") + F.col("misses"), F.col("requests"), F.col("workload")))


def metrics_document(log: DataFrame, loaded_at) -> DataFrame:
    """The cache's counters over the whole log: only cache-backend rows count,
    and only event lookups add time (report fetches are not timed)."""
    cache = log.filter(F.col("backend") == F.lit(CACHE_BACKEND))
    agg = cache.agg(
        F.sum(_is("hit")).cast("bigint").alias("hits"),
        F.sum(_is("miss")).cast("bigint").alias("misses"),
        F.sum(F.when(F.col("workload") == F.lit(OPERATIONAL), F.col("latency_us"))).alias("_us"),
    )
    return agg.select(
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        F.coalesce("misses", F.lit(0)).cast("bigint").alias("misses"),
        (F.coalesce(F.col("_us"), F.lit(0)).cast("double") / 1000.0).alias("total_time"),
        percent(F.coalesce("hits", F.lit(0)), F.coalesce("hits", F.lit(0)) + F.coalesce("misses", F.lit(0))
                ).alias("hit_rate"),
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
    )


def run_throughput(log: DataFrame) -> DataFrame:
    agg = log.groupBy("run").agg(
        F.first("workload", ignorenulls=True).alias("workload"),
        F.first("backend", ignorenulls=True).alias("backend"),
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("ts").alias("started"),
        F.max("ts").alias("ended"),
    )
    duration = (F.unix_micros("ended") - F.unix_micros("started")).cast("double") / 1e6
    return agg.withColumn("duration_s", duration).withColumn(
        "rate_per_s", F.when(F.col("duration_s") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("requests") / F.col("duration_s"))
    ).select("run", "workload", "backend", "requests", "batches", "started", "ended", "duration_s", "rate_per_s")


def hot_keys(log: DataFrame, n: int = 10) -> DataFrame:
    """Per run, the n most requested keys and their share of the run's requests."""
    per_key = log.groupBy("run", "key").agg(F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("run").orderBy(F.col("requests").desc(), F.col("key").asc())
    top = per_key.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    totals = per_key.groupBy("run").agg(F.sum("requests").alias("_run_total"))
    return top.join(totals, "run").select(
        "run", F.col("rank").cast("int"), "key", "requests",
        (F.col("requests") / F.col("_run_total")).alias("share"))


def backend_latency_comparison(log: DataFrame) -> DataFrame:
    agg = log.groupBy("workload", "backend").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("latency_us").alias("timed"),
        (F.avg("latency_us") / 1000.0).alias("mean_latency_ms"),
    )
    # One row per (workload, backend): a handful of rows.
    db_mean = F.max(F.when(F.col("backend") == F.lit(DB_BACKEND), F.col("mean_latency_ms"))).over(
        Window.partitionBy("workload"))
    return agg.withColumn("_db", db_mean).withColumn(
        "ratio_to_db", F.when((F.col("_db").isNull()) | (F.col("_db") == 0), F.lit(None).cast("double"))
        .otherwise(F.col("mean_latency_ms") / F.col("_db"))).drop("_db")


def burst_vs_normal_latency(log: DataFrame, burst_size: int = 50, normal_size: int = 20) -> DataFrame:
    batches = log.groupBy("run", "batch_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("latency_us").alias("lat_sum"),
        F.count("latency_us").alias("lat_n"),
        ((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))).cast("double") / 1e6).alias("span"),
    )
    mode = (F.when(F.col("n") == burst_size, F.lit("burst"))
            .when(F.col("n") == normal_size, F.lit("normal")).otherwise(F.lit("other")))
    per_mode = batches.withColumn("mode", mode).groupBy("run", "mode").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("n").alias("requests"),
        F.sum("lat_sum").alias("_lat_sum"),
        F.sum("lat_n").alias("_lat_n"),
        F.sum("span").alias("span_s"),
    )
    return per_mode.select(
        "run", "mode", "batches", F.col("requests").cast("bigint"),
        F.when(F.col("_lat_n") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("_lat_sum").cast("double") / F.col("_lat_n") / 1000.0).alias("mean_latency_ms"),
        "span_s")


def latency_percentiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50/p95/p99 per (run, backend) from mergeable quantile sketches
    (rank error at most n/accuracy); each value occurs in the data."""
    timed = log.filter(F.col("latency_us").isNotNull())
    agg = timed.groupBy("run", "backend").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("latency_us", [0.5, 0.95, 0.99], accuracy).alias("_p"),
    )
    return agg.select("run", "backend", "n",
                      F.col("_p")[0].cast("bigint").alias("p50"),
                      F.col("_p")[1].cast("bigint").alias("p95"),
                      F.col("_p")[2].cast("bigint").alias("p99"))


def _run_start(log: DataFrame) -> DataFrame:
    return log.groupBy("run").agg(F.min("ts").alias("_run_start"))


def running_metrics(log: DataFrame, bucket_width: int = 65536) -> DataFrame:
    """Cumulative query count, hit rate and mean latency at every request,
    taking each run's requests in seq order."""
    counted = running_totals(
        log, ["run"], "seq",
        sums={"queries": F.lit(1).cast("bigint"), "_hits": _is("hit").cast("bigint"),
              "_misses": _is("miss").cast("bigint"),
              "_lat": F.coalesce(F.col("latency_us"), F.lit(0)).cast("bigint")},
        bucket_width=bucket_width,
    )
    with_start = counted.join(_run_start(log), "run")
    answered = F.col("_hits") + F.col("_misses")
    return with_start.select(
        "run", "seq", "queries",
        ((F.unix_micros("ts") - F.unix_micros("_run_start")).cast("double") / 1e6).alias("elapsed_s"),
        percent(F.col("_hits"), answered).alias("hit_rate"),
        _latency_ms(F.col("_lat"), answered, F.col("queries"), F.col("workload")).alias("avg_latency_ms"),
    )


def run_log_from_access_log(log: DataFrame, every: int = 100, bucket_width: int = 65536) -> DataFrame:
    """The run log a load test writes: a checkpoint after each batch whose
    cumulative request count is a multiple of ``every``. Requests are first
    folded into one row per batch, then accumulated over batches."""
    batches = log.groupBy("run", "batch_id").agg(
        F.first("workload", ignorenulls=True).alias("workload"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(_is("hit")).cast("bigint").alias("_h"),
        F.sum(_is("miss")).cast("bigint").alias("_m"),
        F.coalesce(F.sum("latency_us"), F.lit(0)).cast("bigint").alias("_l"),
        F.max("ts").alias("_last_ts"),
    )
    cum = running_totals(
        batches, ["run"], "batch_id",
        sums={"total_queries": F.col("_n"), "_hits": F.col("_h"), "_misses": F.col("_m"), "_lat": F.col("_l")},
        maxes={"_upto_ts": F.col("_last_ts")},
        bucket_width=bucket_width,
    ).filter(F.col("total_queries") % every == 0)
    with_start = cum.join(_run_start(log), "run")
    answered = F.col("_hits") + F.col("_misses")
    elapsed = (F.unix_micros("_upto_ts") - F.unix_micros("_run_start")).cast("double") / 1e6
    return with_start.select(
        "run",
        utc_clock(F.col("_upto_ts")).alias("clock"),
        round_exact(elapsed, 2).alias("seconds_elapsed"),
        F.col("total_queries").cast("bigint"),
        round_exact(percent(F.col("_hits"), answered), 2).alias("hit_rate"),
        round_exact(_latency_ms(F.col("_lat"), answered, F.col("total_queries"), F.col("workload")), 2)
        .alias("avg_latency_ms"),
    )


def write_run_logs(run_log: DataFrame, path: str) -> None:
    """One CSV file with a header per run (``<path>/run=<name>/part-*.csv``).

    A run's checkpoints are one per hundred requests, so a file stays small
    even for the largest run. Rows are sorted by (run, total_queries): the
    partitioned writer needs the run first, and with that order already in
    place it adds no sort of its own that could reorder a run's lines.
    """
    (run_log.select(F.col("clock").alias("timestamp"), "seconds_elapsed", "total_queries", "hit_rate",
                    "avg_latency_ms", "run")
     .repartition("run").sortWithinPartitions("run", "total_queries")
     .write.mode("errorifexists").option("header", "true").partitionBy("run").csv(path))


# Reference SQL (DuckDB dialect) used by the tests. ``ACCESS_LOG_SQL`` keeps
# one row per (run, seq); printf('%.nf') rounds the exact binary value.
ACCESS_LOG_SQL = "SELECT * FROM access_log QUALIFY row_number() OVER (PARTITION BY run, seq) = 1"

HIT_RATE_SUMMARY_SQL = f"""
SELECT run, hits, misses, hit_rate,
  CASE WHEN hits + misses = 0 THEN 'Sin datos (0 consultas)'
       ELSE 'Hits: ' || hits || ' | Misses: ' || misses || ' | Hit Rate: ' || printf('%.1f', hit_rate) || '%' END
    AS summary
FROM (SELECT run, count(*) FILTER (outcome = 'hit') AS hits, count(*) FILTER (outcome = 'miss') AS misses,
        CASE WHEN count(*) FILTER (outcome IN ('hit', 'miss')) = 0 THEN NULL
             ELSE 100.0 * count(*) FILTER (outcome = 'hit') / count(*) FILTER (outcome IN ('hit', 'miss')) END
          AS hit_rate
      FROM ({ACCESS_LOG_SQL}) GROUP BY run)
"""

LATENCY_SUMMARY_SQL = f"""
SELECT run, workload, backend, requests, hits, misses, total_latency_us,
  CASE WHEN (CASE WHEN workload = 'operational' THEN hits + misses ELSE requests END) = 0 THEN 0.0
       ELSE total_latency_us / 1000.0 / (CASE WHEN workload = 'operational' THEN hits + misses ELSE requests END)
  END AS mean_latency_ms
FROM (SELECT run, workload, backend, count(*) AS requests,
        count(*) FILTER (outcome = 'hit') AS hits, count(*) FILTER (outcome = 'miss') AS misses,
        coalesce(sum(latency_us), 0) AS total_latency_us
      FROM ({ACCESS_LOG_SQL}) GROUP BY run, workload, backend)
"""

RUN_THROUGHPUT_SQL = f"""
SELECT run, workload, backend, requests, batches, started, ended, duration_s,
  CASE WHEN duration_s = 0 THEN NULL ELSE requests / duration_s END AS rate_per_s
FROM (SELECT run, any_value(workload) AS workload, any_value(backend) AS backend, count(*) AS requests,
        count(DISTINCT batch_id) AS batches, min(ts) AS started, max(ts) AS ended,
        (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_s
      FROM ({ACCESS_LOG_SQL}) GROUP BY run)
"""

HOT_KEYS_SQL = f"""
SELECT run, CAST(rank AS INTEGER) AS rank, key, requests, requests / run_total AS share
FROM (SELECT run, key, count(*) AS requests,
        row_number() OVER (PARTITION BY run ORDER BY count(*) DESC, key) AS rank,
        sum(count(*)) OVER (PARTITION BY run) AS run_total
      FROM ({ACCESS_LOG_SQL}) GROUP BY run, key)
WHERE rank <= 10
"""

BACKEND_LATENCY_COMPARISON_SQL = f"""
SELECT workload, backend, requests, timed, mean_latency_ms,
  CASE WHEN db IS NULL OR db = 0 THEN NULL ELSE mean_latency_ms / db END AS ratio_to_db
FROM (SELECT workload, backend, count(*) AS requests, count(latency_us) AS timed,
        avg(latency_us) / 1000.0 AS mean_latency_ms,
        max(CASE WHEN backend = 'postgres' THEN avg(latency_us) / 1000.0 END) OVER (PARTITION BY workload) AS db
      FROM ({ACCESS_LOG_SQL}) GROUP BY workload, backend)
"""

BURST_VS_NORMAL_LATENCY_SQL = f"""
SELECT run, mode, count(*) AS batches, sum(n) AS requests,
  sum(lat_sum) / nullif(sum(lat_n), 0) / 1000.0 AS mean_latency_ms, sum(span) AS span_s
FROM (SELECT run, batch_id, count(*) AS n, sum(latency_us) AS lat_sum, count(latency_us) AS lat_n,
        (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS span,
        CASE count(*) WHEN 50 THEN 'burst' WHEN 20 THEN 'normal' ELSE 'other' END AS mode
      FROM ({ACCESS_LOG_SQL}) GROUP BY run, batch_id)
GROUP BY run, mode
"""

RUNNING_METRICS_SQL = f"""
SELECT run, seq, queries, elapsed_s,
  CASE WHEN hits + misses = 0 THEN 0.0 ELSE 100.0 * hits / (hits + misses) END AS hit_rate,
  CASE WHEN (CASE WHEN workload = 'operational' THEN hits + misses ELSE queries END) = 0 THEN 0.0
       ELSE lat / 1000.0 / (CASE WHEN workload = 'operational' THEN hits + misses ELSE queries END) END
    AS avg_latency_ms
FROM (SELECT run, seq, workload,
        count(*) OVER w AS queries,
        (epoch_us(ts) - epoch_us(min(ts) OVER (PARTITION BY run))) / 1e6 AS elapsed_s,
        count(*) FILTER (outcome = 'hit') OVER w AS hits,
        count(*) FILTER (outcome = 'miss') OVER w AS misses,
        coalesce(sum(latency_us) OVER w, 0) AS lat
      FROM ({ACCESS_LOG_SQL})
      WINDOW w AS (PARTITION BY run ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

RUN_LOG_FROM_ACCESS_LOG_SQL = f"""
WITH b AS (
  SELECT run, batch_id, any_value(workload) AS workload, count(*) AS n,
    count(*) FILTER (outcome = 'hit') AS h, count(*) FILTER (outcome = 'miss') AS m,
    coalesce(sum(latency_us), 0) AS l, max(ts) AS last_ts
  FROM ({ACCESS_LOG_SQL}) GROUP BY run, batch_id),
c AS (
  SELECT run, batch_id, workload,
    sum(n) OVER w AS total_queries, sum(h) OVER w AS hits, sum(m) OVER w AS misses,
    sum(l) OVER w AS lat, max(last_ts) OVER w AS upto
  FROM b WINDOW w AS (PARTITION BY run ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
s AS (SELECT run, min(ts) AS start FROM ({ACCESS_LOG_SQL}) GROUP BY run)
SELECT c.run, strftime(upto, '%H:%M:%S') AS clock,
  printf('%.2f', (epoch_us(upto) - epoch_us(start)) / 1e6)::DOUBLE AS seconds_elapsed,
  CAST(total_queries AS BIGINT) AS total_queries,
  printf('%.2f', CASE WHEN hits + misses = 0 THEN 0.0 ELSE 100.0 * hits / (hits + misses) END)::DOUBLE
    AS hit_rate,
  printf('%.2f', CASE WHEN (CASE WHEN workload = 'operational' THEN hits + misses ELSE total_queries END) = 0
    THEN 0.0 ELSE lat / 1000.0 / (CASE WHEN workload = 'operational' THEN hits + misses ELSE total_queries END)
    END)::DOUBLE AS avg_latency_ms
FROM c JOIN s USING (run)
WHERE total_queries % 100 = 0
"""
