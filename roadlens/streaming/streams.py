"""Continuous versions of the hit-metrics, TTL-dedup, incident-report and
feed-ingest jobs.

Each ``start_*`` function takes a streaming DataFrame, a state folder in
shared storage and a trigger, and starts the query with its checkpoint under
that folder, so a restart resumes where the last run stopped. Each
``read_*`` function gives the current result from the committed output.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from roadlens.functions.numeric import percent, positive_zero, round_exact
from roadlens.operators import feed as fd
from roadlens.operators import incidents as inc
from roadlens.operators import ingest as ig
from roadlens.operators.events import first_per_key, fits_event_table
from roadlens.operators.suppression import first_per_period
from roadlens.streaming.batchlog import BatchLog

log = logging.getLogger(__name__)


def _start(df_writer, state_root: str, trigger: dict) -> StreamingQuery:
    return df_writer.option("checkpointLocation", f"{state_root}/_checkpoint").trigger(**trigger).start()


# -- hit metrics -------------------------------------------------------------

def start_hit_metrics(lookups: DataFrame, state_root: str, trigger: dict) -> StreamingQuery:
    """Per-run request, hit, miss and error counts and total latency.

    Repeats of a (run, seq) are removed by Spark's streaming deduplication,
    whose state lives in the checkpoint, so a copy arriving in a later
    micro-batch or after a restart is still recognised. Updated run totals
    are written per batch, exactly once.
    """
    totals = lookups.dropDuplicates(["run", "seq"]).groupBy("run").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("outcome") == "hit", F.lit(1))).alias("hits"),
        F.count(F.when(F.col("outcome") == "miss", F.lit(1))).alias("misses"),
        F.count(F.when(F.col("outcome") == "error", F.lit(1))).alias("errors"),
        F.coalesce(F.sum("latency_us"), F.lit(0)).alias("total_latency_us"),
    )
    sink = BatchLog(lookups.sparkSession, state_root)
    writer = totals.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: sink.write_once("totals", df, batch_id))
    return _start(writer, state_root, trigger)


def read_hit_metrics(spark, state_root: str) -> DataFrame:
    rows = BatchLog(spark, state_root).read(
        "totals", "run STRING, requests BIGINT, hits BIGINT, misses BIGINT, errors BIGINT, total_latency_us BIGINT")
    latest = rows.groupBy("run").agg(F.max_by(F.struct(*[c for c in rows.columns if c not in ("run", "batch")]),
                                              "batch").alias("t")).select("run", "t.*")
    return latest.withColumn("hit_rate", percent(F.col("hits"), F.col("hits") + F.col("misses")))


# -- TTL dedup ---------------------------------------------------------------

TTL_OUTPUT_DDL = "run STRING, seq LONG, key STRING, ts TIMESTAMP, passed BOOLEAN"
# How far the clock may step back between micro-batches, as after a restart elsewhere.
CLOCK_STEP = "1 hour"
_TTL_STEP_DDL = "run STRING, seq LONG, key STRING, ts_us LONG, passed BOOLEAN"


def _pass_on_arrival(period_us: int):
    """Per-key state function: let a request through unless one that is less
    than ``period_us`` older, or later, went through before it arrived.

    The state is one number, however busy the key is, and goes once the key has
    been quiet for a period.
    """

    def step(key, batches, state):
        if state.hasTimedOut:
            state.remove()
            return
        last = state.get[0] if state.exists else None
        for pdf in batches:
            pdf = pdf.sort_values(["ts_us", "run", "seq"])
            passed = []
            for t in pdf["ts_us"]:
                passed.append(last is None or t >= last + period_us)
                if passed[-1]:
                    last = int(t)
            yield pdf.assign(key=key[0], passed=passed)[["run", "seq", "key", "ts_us", "passed"]]
        state.update((last,))
        now_ms = max(state.getCurrentProcessingTimeMs(), state.getCurrentWatermarkMs())
        state.setTimeoutTimestamp(now_ms + period_us // 1000 + 1)

    return step


def start_ttl_dedup(lookups: DataFrame, state_root: str, trigger: dict, period_s: int = 60) -> StreamingQuery:
    """Decide on arrival, per key, which requests pass a ``period_s`` suppression
    period, and keep every request with its decision.

    The watermark that lets state expire follows the time of arrival, not the
    request's own, so no request is too late. One that arrives out of order gets
    a provisional answer; ``read_ttl_passes`` settles it.
    """
    requests = lookups.filter(F.col("ts").isNotNull()).select(
        "run", "seq", "key", F.unix_micros(F.col("ts").cast("timestamp")).alias("ts_us"),
        F.current_timestamp().alias("arrived")).withWatermark("arrived", CLOCK_STEP)
    steps = requests.groupBy("key").applyInPandasWithState(
        _pass_on_arrival(period_s * 1_000_000), _TTL_STEP_DDL, "last_us LONG", "append",
        GroupStateTimeout.EventTimeTimeout)
    decided = steps.select("run", "seq", "key", F.timestamp_micros("ts_us").alias("ts"), "passed")
    sink = BatchLog(lookups.sparkSession, state_root)
    writer = decided.writeStream.outputMode("append").foreachBatch(
        lambda df, batch_id: sink.write_once("decisions", df, batch_id))
    return _start(writer, state_root, trigger)


def read_ttl_arrivals(spark, state_root: str) -> DataFrame:
    """Every request so far with the decision it got on arrival."""
    return BatchLog(spark, state_root).read("decisions", TTL_OUTPUT_DDL).drop("batch")


def read_ttl_passes(spark, state_root: str, period_s: int = 60) -> DataFrame:
    """The requests that pass by time order, however late or split they arrived."""
    return first_per_period(read_ttl_arrivals(spark, state_root), period_s)


# -- incident report ---------------------------------------------------------

def first_sightings(observations: DataFrame) -> DataFrame:
    """(first, last) of every source id that a micro-batch holds rows of: the event
    stored for it, and its latest ``ingest_seq``.

    The stream's state store keeps the first event of each id, so no micro-batch reads
    what earlier ones stored. Events without an id are each their own.
    """
    event = F.struct(*(c for c in observations.columns if c != "description"))
    own = F.when(F.col("source_id").isNull(), F.col("ingest_seq"))
    return observations.filter(fits_event_table(observations)).groupBy("source_id", own.alias("_own")).agg(
        F.min_by(event, "ingest_seq").alias("first"), F.max("ingest_seq").alias("last"))


def _new_events(touched: DataFrame, sink: BatchLog, batch_id: int, attempt: str) -> tuple[DataFrame, int | None]:
    """The events that this micro-batch stores, written first as several results come
    from them, and its latest ``ingest_seq``.

    Rows arrive in ``ingest_seq`` order, so ids first seen earlier have an event from
    before the last committed row.
    """
    sink.write("touched", touched.select("first.*", "last"), batch_id, attempt)
    rows = sink.spark.read.parquet(sink.attempt_path("touched", batch_id, attempt))
    before, latest = sink.high_seq(), rows.agg(F.max("last")).first()[0]
    new = rows if before is None else rows.filter(F.col("ingest_seq") > F.lit(before))
    return new, before if latest is None else latest


def _held_on(sink: BatchLog, table: str, ddl: str, day: str, days_of: DataFrame) -> DataFrame:
    """Committed rows of the days that ``days_of`` holds; ``table`` is partitioned by ``day``."""
    days = [r[0] for r in days_of.select(day).distinct().collect()]
    return sink.read(table, ddl, f"{day} DATE").filter(F.col(day).isin(days))


CELL_DDL = "tipo_incidente STRING, _cell_lat DOUBLE, _cell_lon DOUBLE"
REPORT_DELTA_DDL = "fecha DATE, comuna STRING, tipo STRING, total BIGINT"


def _report_batch(sink: BatchLog):
    """One micro-batch of ``first_sightings``: takes the first complete event per new
    incident cell, and writes the report counts of its new incidents. Of the cells
    already taken, only those of the batch's days are read."""

    def process(touched: DataFrame, batch_id: int) -> None:
        if sink.is_committed(batch_id):
            return
        attempt = sink.new_attempt()
        events, high = _new_events(touched, sink, batch_id, attempt)
        first_cells = first_per_key(inc.incident_keys(events), inc.CELL_KEY, ["ingest_seq"]).persist()
        seen_cells = _held_on(sink, "cells", CELL_DDL, "fecha", first_cells)
        fresh = ig.absent_from(first_cells, seen_cells, inc.CELL_KEY).persist()
        # The cells are written after everything computed from them.
        sink.write("report_deltas", inc.report_temporal(inc.project_incidents(fresh)), batch_id, attempt)
        sink.write("cells", fresh.select(*inc.CELL_KEY), batch_id, attempt, partition_by=["fecha"])
        sink.commit(batch_id, attempt, high)
        for df in (fresh, first_cells):
            df.unpersist()

    return process


def start_report_temporal(observations: DataFrame, state_root: str, trigger: dict) -> StreamingQuery:
    process = _report_batch(BatchLog(observations.sparkSession, state_root))
    return _start(first_sightings(observations).writeStream.outputMode("update").foreachBatch(process), state_root, trigger)


def read_report_temporal(spark, state_root: str) -> DataFrame:
    deltas = BatchLog(spark, state_root).read("report_deltas", REPORT_DELTA_DDL)
    return deltas.groupBy("fecha", "comuna", "tipo").agg(F.sum("total").cast("bigint").alias("total"))


# -- surge alerts ------------------------------------------------------------

SURGE_KEY = ["hour", "cell_lat", "cell_lon"]
SURGE_DDL = "hour TIMESTAMP_NTZ, cell_lat DOUBLE, cell_lon DOUBLE, events BIGINT"
ALERT_DDL = "hour TIMESTAMP_NTZ, cell_lat DOUBLE, cell_lon DOUBLE, raised_by BIGINT"


def _surge_batch(sink: BatchLog, k: int, places: int):
    """One micro-batch of ``first_sightings``: new events are counted on from what
    their hour and cell already held, and the one that makes ``k`` raises the alert."""

    def process(touched: DataFrame, batch_id: int) -> None:
        if sink.is_committed(batch_id):
            return
        attempt = sink.new_attempt()
        events, high = _new_events(touched, sink, batch_id, attempt)
        placed = events.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("type") != "")).select(
            "ingest_seq", F.date_trunc("hour", "observed_at").cast("timestamp_ntz").alias("hour"),
            positive_zero(round_exact(F.col("lat"), places)).alias("cell_lat"),
            positive_zero(round_exact(F.col("lon"), places)).alias("cell_lon"))
        fresh = placed.groupBy(*SURGE_KEY).agg(
            F.count(F.lit(1)).alias("events"), F.sort_array(F.collect_list("ingest_seq")).alias("_arrived")).withColumn(
            "day", F.to_date("hour")).persist()
        held = _held_on(sink, "surges", SURGE_DDL, "day", fresh).join(fresh.select(*SURGE_KEY), SURGE_KEY, "left_semi").groupBy(
            *SURGE_KEY).agg(F.sum("events").alias("_held"))
        raised_by = F.get("_arrived", (k - 1 - F.coalesce("_held", F.lit(0))).cast("int"))
        alerts = fresh.join(held, SURGE_KEY, "left").select(*SURGE_KEY, raised_by.alias("raised_by"))
        sink.write("alerts", alerts.filter(F.col("raised_by").isNotNull()), batch_id, attempt)
        sink.write("surges", fresh.drop("_arrived"), batch_id, attempt, partition_by=["day"])
        sink.commit(batch_id, attempt, high)
        fresh.unpersist()

    return process


def start_surge_alerts(observations: DataFrame, state_root: str, trigger: dict, k: int = 3,
                       places: int = 2) -> StreamingQuery:
    """Alert once when a cell (degrees rounded to ``places``) collects ``k`` new
    events within one clock hour, however late they land."""
    sink = BatchLog(observations.sparkSession, state_root)
    return _start(first_sightings(observations).writeStream.outputMode("update").foreachBatch(_surge_batch(sink, k, places)),
                  state_root, trigger)


def read_surge_alerts(spark, state_root: str) -> DataFrame:
    """Every alert raised so far, with its group's events up to now."""
    sink = BatchLog(spark, state_root)
    events = sink.read("surges", SURGE_DDL, "day DATE").groupBy(*SURGE_KEY).agg(F.sum("events").cast("bigint").alias("events"))
    return sink.read("alerts", ALERT_DDL).join(events, SURGE_KEY).select(*SURGE_KEY, "events", "raised_by")


# -- feed ingest -------------------------------------------------------------

EVENT_DDL = ("ingest_seq BIGINT, source_id STRING, event_uuid STRING, observed_at TIMESTAMP_NTZ, lon DOUBLE, "
             "lat DOUBLE, type STRING, subtype STRING, description STRING, street STRING, city STRING")
PAYLOAD_SEEN_DDL = "payload_hash STRING"


def _payload_hash() -> F.Column:
    cols = ["capture_id", "entry_seq", "request_id", "zone", "captured_at", "body"]
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def seed_event_table(sink: BatchLog, stored: DataFrame) -> None:
    """Start the event table from already stored events (once)."""
    if sink.is_committed(-1):
        return
    attempt = sink.new_attempt()
    rows = stored.select(*[F.col(c) if c in stored.columns else F.lit(None).cast("string").alias(c)
                           for c in ig.TABLE_COLUMNS])
    sink.write("events", rows.repartitionByRange(F.col("observed_at"), F.col("ingest_seq"))
               .withColumn("day", F.to_date("observed_at")), -1, attempt, partition_by=["day"])
    sink.commit(-1, attempt, ig.max_ingest_seq(stored))


def _ingest_batch(sink: BatchLog, responses: DataFrame):
    """One micro-batch of fetched bodies: attach, normalize, quarantine
    rejects, then append events whose id is new, numbered after all stored
    rows in arrival order."""

    def process(payloads: DataFrame, batch_id: int) -> None:
        if sink.is_committed(batch_id):
            return
        attempt = sink.new_attempt()
        hashed = payloads.distinct().withColumn("payload_hash", _payload_hash())
        seen = sink.read("payloads_seen", PAYLOAD_SEEN_DDL).select("payload_hash")
        fresh_bodies = ig.absent_from(hashed, seen, ["payload_hash"]).persist()
        bodies = fd.attach_bodies(responses, fresh_bodies.drop("payload_hash"))
        normalized = fd.with_reject_reason(fd.normalize_events(fd.raw_items(bodies))).persist()
        sink.write("quarantine", normalized.filter(F.col("reason").isNotNull()).select(
            "capture_id", "entry_seq", "item_pos", "source_id", "reason"), batch_id, attempt)
        accepted = normalized.filter(F.col("reason").isNull()).drop("reason")
        stored_ids = sink.read("events", EVENT_DDL, "day DATE").select("source_id")
        high = sink.high_seq() or 0
        fresh_events = first_per_key(
            ig.absent_from(accepted, stored_ids, ["source_id"]),
            ["source_id"], ig.FEED_ORDER, keep_null_key="source_id")
        numbered = ig.assign_ingest_seq(fresh_events, high)
        sink.write("events", numbered.select(*ig.TABLE_COLUMNS).withColumn("day", F.to_date("observed_at")),
                   batch_id, attempt, partition_by=["day"])
        sink.write("payloads_seen", fresh_bodies.select("payload_hash"), batch_id, attempt)
        written = sink.spark.read.schema(EVENT_DDL + ", day DATE").parquet(
            sink.attempt_path("events", batch_id, attempt))
        new_high = ig.max_ingest_seq(written) or high
        sink.commit(batch_id, attempt, max(new_high, high))
        for df in (normalized, fresh_bodies):
            df.unpersist()

    return process


def start_feed_ingest(payloads: DataFrame, capture_log: DataFrame, stored: DataFrame, state_root: str,
                      trigger: dict) -> StreamingQuery:
    sink = BatchLog(payloads.sparkSession, state_root)
    seed_event_table(sink, stored)
    responses = fd.capture_log_scan(capture_log).persist()
    writer = payloads.writeStream.foreachBatch(_ingest_batch(sink, responses))
    return _start(writer, state_root, trigger)


def read_event_table(spark, state_root: str) -> DataFrame:
    return BatchLog(spark, state_root).read("events", EVENT_DDL, "day DATE")


def read_appended_events(spark, state_root: str) -> DataFrame:
    return read_event_table(spark, state_root).filter(F.col("batch") >= 0).select(*ig.TABLE_COLUMNS)
