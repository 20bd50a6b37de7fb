"""Runnable jobs: each takes a session and the folder holding the landed
tables (``<tables_dir>/<table>.parquet``) and returns its result DataFrame.

Jobs that must leave files behind (exports, report folders, event tables)
write them under a fresh folder in the application's checkpoint directory
(see ``roadlens.session``); nothing is ever deleted or overwritten in place.
"""

from __future__ import annotations

import logging
import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.timefmt import utc_iso
from roadlens.operators import cache_size as cs
from roadlens.operators import events as ev
from roadlens.operators import feed as fd
from roadlens.operators import history as hs
from roadlens.operators import incidents as inc
from roadlens.operators import ingest as ig
from roadlens.operators import lookups as lk
from roadlens.operators import publish as pb
from roadlens.operators import runlogs as rl
from roadlens.operators import spatial as sp
from roadlens.operators import telemetry as tm
from roadlens.session import new_run_folder
from roadlens.sources import csv_io
from roadlens.sources import tables as tb

log = logging.getLogger(__name__)


# -- stored events -----------------------------------------------------------

def stored_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.dedup_source_id(tb.observations(spark, tables_dir))


def dedup_source_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_events(spark, tables_dir).select(*tb.EVENT_COLUMNS)


def count_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.count_events(stored_events(spark, tables_dir))


def raw_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.raw_by_type(stored_events(spark, tables_dir))


def raw_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.raw_by_city(stored_events(spark, tables_dir))


def raw_temporal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.raw_temporal(stored_events(spark, tables_dir))


def sample_events(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = 0) -> DataFrame:
    return ev.sample_events(stored_events(spark, tables_dir), n=n, seed=seed)


def within_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.within_bounds(stored_events(spark, tables_dir))


def convert_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.convert_points(stored_events(spark, tables_dir))


def approx_distinct_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.approx_distinct_sources(tb.observations(spark, tables_dir))


# -- incidents and reports ---------------------------------------------------

def incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.homogenize(stored_events(spark, tables_dir))


def export_incidents(stored: DataFrame, path: str) -> dict[str, int]:
    """Clean ``stored`` into incidents and write them as the incident CSV.

    Returns the row counts before and after cleaning, gathered while the
    export runs (no extra pass over the data).
    """
    before, after = Observation("stored_events"), Observation("incidents")
    observed = stored.observe(before, F.count(F.lit(1)).alias("rows"))
    out = inc.homogenize(observed).observe(after, F.count(F.lit(1)).alias("rows"))
    csv_io.write_csv(out, path)
    counts = {"stored": before.get["rows"], "incidents": after.get["rows"]}
    log.info("incident export %s: %s", path, counts)
    return counts


def homogenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the incident CSV and return the incidents as read back from it."""
    path = f"{new_run_folder(spark, 'homogenize')}/incidents_csv"
    export_incidents(stored_events(spark, tables_dir), path)
    return csv_io.read_csv(spark, path, inc.INCIDENT_DDL)


def report_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.report_by_type(incidents(spark, tables_dir))


def report_by_comuna(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.report_by_comuna(incidents(spark, tables_dir))


def report_temporal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.report_temporal(incidents(spark, tables_dir))


def bounded_report_temporal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.report_temporal(inc.bounded_incidents(incidents(spark, tables_dir)))


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.cleaning_funnel(stored_events(spark, tables_dir))


def report_rollup_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = incidents(spark, tables_dir)
    return inc.report_rollup_check(inc.report_by_type(found), inc.report_by_comuna(found),
                                   inc.report_temporal(found))


def top_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.top_streets(incidents(spark, tables_dir))


def congestion_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.congestion_zones(incidents(spark, tables_dir))


def street_hotspots_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.street_hotspots_by_hour(inc.incidents_with_time(stored_events(spark, tables_dir)))


def district_category_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.district_category_trend(incidents(spark, tables_dir))


def jam_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.jam_persistence(tb.observations(spark, tables_dir))


def item_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each feed item said over time, with the period each version held."""
    return hs.item_history(tb.observations(spark, tables_dir))


def peak_open_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most incidents open at the same moment, per district and day."""
    stored = inc.incidents_with_seq(stored_events(spark, tables_dir)).select("ingest_seq", "id")
    placed = conform_districts(spark, tables_dir).select("ingest_seq", "district").join(stored, "ingest_seq")
    return hs.peak_open_incidents(placed, tb.observations(spark, tables_dir))


def alert_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.alert_lifetimes(tb.observations(spark, tables_dir))


def landing_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.landing_delay(tb.observations(spark, tables_dir))


def start_time_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.start_time_report(inc.incidents_with_time(stored_events(spark, tables_dir)),
                                 tb.read_table(spark, tables_dir, tb.ITEM_STARTS))


def district_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.district_forecast(report_temporal(spark, tables_dir))


def daily_peak_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.daily_peak_anomalies(inc.report_temporal(incidents(spark, tables_dir)))


# -- load-test telemetry -----------------------------------------------------

def hit_rate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tm.hit_rate_summary(tb.access_log(spark, tables_dir, "outcome"))


def latency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tm.latency_summary(tb.access_log(spark, tables_dir, "workload", "backend", "outcome", "latency_us"))


def metrics_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics document, also written as one JSON line for the index."""
    cache_rows = tb.access_log(spark, tables_dir, "backend", "workload", "outcome", "latency_us",
                               where=F.col("backend") == F.lit(tm.CACHE_BACKEND))
    doc = tm.metrics_document(cache_rows, datetime.now(timezone.utc))
    path = f"{new_run_folder(spark, 'metrics_document')}/metrics_json"
    doc.select(F.to_json(F.struct(
        "hits", "misses", "total_time", "hit_rate",
        utc_iso(F.col("loaded_at")).alias("@timestamp"))).alias("value")
    ).coalesce(1).write.mode("errorifexists").text(path)
    return spark.read.schema("value STRING").text(path).select(
        F.from_json("value", "hits BIGINT, misses BIGINT, total_time DOUBLE, hit_rate DOUBLE").alias("d"),
        F.to_timestamp(F.get_json_object("value", "$['@timestamp']")).alias("loaded_at"),
    ).select("d.*", "loaded_at")


def run_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tm.run_throughput(tb.access_log(spark, tables_dir, "workload", "backend", "batch_id", "ts"))


def hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tm.hot_keys(tb.access_log(spark, tables_dir, "key"))


def backend_latency_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tm.backend_latency_comparison(tb.access_log(spark, tables_dir, "workload", "backend", "latency_us"))


def burst_vs_normal_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tm.burst_vs_normal_latency(tb.access_log(spark, tables_dir, "batch_id", "ts", "latency_us"))


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tm.latency_percentiles(tb.access_log(spark, tables_dir, "backend", "latency_us"))


def running_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tm.running_metrics(tb.access_log(spark, tables_dir, "workload", "ts", "outcome", "latency_us"))


def run_log_from_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkpoint rows per run, also written as one CSV file per run."""
    run_log = tm.run_log_from_access_log(tb.access_log(spark, tables_dir, "batch_id", "workload", "ts", "outcome", "latency_us"))
    path = f"{new_run_folder(spark, 'run_log_from_access_log')}/run_logs"
    tm.write_run_logs(run_log, path)
    back = spark.read.option("header", "true").schema(
        "clock STRING, seconds_elapsed DOUBLE, total_queries BIGINT, hit_rate DOUBLE, avg_latency_ms DOUBLE, "
        "run STRING").csv(path)
    return back.select("run", "clock", "seconds_elapsed", "total_queries", "hit_rate", "avg_latency_ms")


# -- lookups -----------------------------------------------------------------

def _operational_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.access_log(spark, tables_dir, "key", "ts", "outcome", where=F.col("workload") == F.lit(tm.OPERATIONAL))


def lru_hit_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit rate of a least-recently-used cache at every size, per load test."""
    return cs.lru_hit_curve(tb.access_log(spark, tables_dir, "key", where=F.col("workload") == F.lit(tm.OPERATIONAL)))


def cache_key_reuse_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.key_reuse_gaps(_operational_reads(spark, tables_dir))


def unexpired_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    served = lk.unexpired_lookup(_operational_reads(spark, tables_dir), tb.keyed_entries(spark, tables_dir))
    return served.select("run", "seq", "key", "ts", "value", "written_at")


def tiered_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    served = lk.unexpired_lookup(_operational_reads(spark, tables_dir), tb.keyed_entries(spark, tables_dir))
    return lk.tiered_lookup(served, stored_events(spark, tables_dir))


def ttl_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    served = lk.unexpired_lookup(_operational_reads(spark, tables_dir), tb.keyed_entries(spark, tables_dir))
    return lk.ttl_hit_rate(served)


def published_report_state(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    return lk.published_report_state(tb.keyed_entries(spark, tables_dir, published))


def report_lookup(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    requests = tb.access_log(spark, tables_dir, "key", "ts", where=F.col("workload") == F.lit(tm.ANALYTICAL))
    return lk.report_lookup(requests, tb.keyed_entries(spark, tables_dir, published))


def report_serving_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = tb.access_log(spark, tables_dir, "key", "ts", where=F.col("workload") == F.lit(tm.ANALYTICAL))
    return lk.report_serving_view(requests, tb.keyed_entries(spark, tables_dir))


# -- feed capture and ingest ---------------------------------------------------

def zone_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.zone_catalog(tb.read_table(spark, tables_dir, tb.ZONES))


def capture_log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.capture_log_scan(tb.read_table(spark, tables_dir, tb.CAPTURE_LOG))


def attach_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    responses = capture_log_scan(spark, tables_dir)
    return fd.attach_bodies(responses, tb.read_table(spark, tables_dir, tb.PAYLOADS))


def feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.feed_scan(tb.read_table(spark, tables_dir, tb.PAYLOADS))


def union_feed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.union_feed_items(attach_bodies(spark, tables_dir))


def normalize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.normalize_events(fd.raw_items(attach_bodies(spark, tables_dir)))


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed events with their reason, also written to a quarantine table."""
    rejected = fd.validate_events(normalize_events(spark, tables_dir))
    path = f"{new_run_folder(spark, 'validate_events')}/quarantine"
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.feed_quality_report(attach_bodies(spark, tables_dir))


def zone_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    zones = tb.read_table(spark, tables_dir, tb.ZONES)
    return fd.zone_coverage(zones, attach_bodies(spark, tables_dir))


def sweep_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.sweep_cadence(tb.read_table(spark, tables_dir, tb.ZONES), tb.read_table(spark, tables_dir, tb.PAYLOADS))


def visit_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.visit_outcomes(*[tb.read_table(spark, tables_dir, t) for t in (tb.CAPTURES, tb.CAPTURE_LOG, tb.PAYLOADS)])


def jam_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.jam_severity(fd.raw_items(attach_bodies(spark, tables_dir)))


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted = fd.accepted_events(normalize_events(spark, tables_dir))
    admitted = ig.insert_if_absent(accepted, ev.stored_ids(tb.observations(spark, tables_dir)))
    return admitted.select(*[c for c in fd.NORMALIZED_COLUMNS if c != "event_uuid"])


def ingest_feed(spark: SparkSession, event_table: str | list[str], quarantine: str, capture_log: DataFrame,
                payloads: DataFrame, capture_counts: str | None = None, into: str | None = None) -> DataFrame:
    """Append the new events of archived captures to the event table.

    Where the table's folders must stay as they are, name them all and write ``into``
    another one.

    Rejected items go to ``quarantine`` with their reason before any id is
    claimed. When ``capture_counts`` is given, the number of events each
    capture newly stored is appended there. Returns the appended rows, read
    back from the table.
    """
    bodies = fd.attach_bodies(fd.capture_log_scan(capture_log), payloads)
    # Parsed once and kept for the few actions of this job (quarantine,
    # id count, anti-join, ordered numbering); released after the append.
    normalized = fd.with_reject_reason(fd.normalize_events(fd.raw_items(bodies))).persist()
    normalized.filter(F.col("reason").isNotNull()).select(
        "capture_id", "entry_seq", "item_pos", "source_id", "reason").write.mode("append").parquet(quarantine)
    accepted = normalized.filter(F.col("reason").isNull()).drop("reason")
    folders = [event_table] if isinstance(event_table, str) else event_table
    into = into or folders[0]
    table = ig.read_event_table(spark, *folders)
    after = ig.max_ingest_seq(table)
    # ``fresh`` reads the event table, and Spark refreshes plans that read a
    # path once it is written, so everything derived from it is written
    # before the append.
    fresh = ig.new_feed_events(accepted, table).persist()
    if capture_counts is not None:
        fresh.groupBy("capture_id").agg(F.count(F.lit(1)).alias("new_events")).write.mode("append").parquet(
            capture_counts)
    ig.write_event_table(ig.assign_ingest_seq(fresh, after), into)
    fresh.unpersist()
    normalized.unpersist()
    return ig.read_event_table(spark, into).filter(F.col("ingest_seq") > F.lit(after)).select(
        *ig.TABLE_COLUMNS)


def feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start an event table from the stored observations, then ingest the captures."""
    run = new_run_folder(spark, "feed_ingest")
    event_table = f"{run}/event_table"
    ig.seed_event_table(stored_events(spark, tables_dir), event_table)
    appended = ingest_feed(spark, event_table, f"{run}/quarantine",
                           tb.read_table(spark, tables_dir, tb.CAPTURE_LOG),
                           tb.read_table(spark, tables_dir, tb.PAYLOADS), f"{run}/capture_counts")
    log.info("feed ingest into %s; per-capture counts in %s/capture_counts", event_table, run)
    return appended


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    capture_log = tb.read_table(spark, tables_dir, tb.CAPTURE_LOG)
    payloads = tb.read_table(spark, tables_dir, tb.PAYLOADS)
    stored = ev.stored_ids(tb.observations(spark, tables_dir))
    bodies = fd.attach_bodies(fd.capture_log_scan(capture_log), payloads)
    accepted = fd.accepted_events(fd.normalize_events(fd.raw_items(bodies)))
    fresh = ig.new_feed_events(accepted, stored)
    return ig.ingest_summary(capture_log, payloads, fresh, stored)


# -- run-log files -----------------------------------------------------------

def run_log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.run_log_scan(tb.read_table(spark, tables_dir, tb.RUN_LOG_LINES))


def run_final_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.run_final_metrics(run_log_scan(spark, tables_dir))


def latency_chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.latency_chart_series(run_log_scan(spark, tables_dir))


# -- spatial -----------------------------------------------------------------

def within_radius(spark: SparkSession, tables_dir: str, radius_m: float = 500.0) -> DataFrame:
    return sp.within_radius(zone_catalog(spark, tables_dir), stored_events(spark, tables_dir), radius_m)


def zone_radius_report(spark: SparkSession, tables_dir: str, radius_m: float = 1000.0) -> DataFrame:
    return sp.zone_radius_report(zone_catalog(spark, tables_dir), incidents(spark, tables_dir), radius_m)


def conform_districts(spark: SparkSession, tables_dir: str, max_km: float = 25.0) -> DataFrame:
    return sp.conform_districts(inc.incidents_with_seq(stored_events(spark, tables_dir)), zone_catalog(spark, tables_dir), max_km)


def incident_clusters(spark: SparkSession, tables_dir: str, distance_m: float = 300.0,
                      min_size: int = 3) -> DataFrame:
    found = inc.incidents_with_seq(stored_events(spark, tables_dir))
    return sp.incident_clusters(found, distance_m, min_size)


# -- batch pipeline: reports, published entries, search export --------------

INCIDENT_TEXT_DDL = ", ".join(f"{c} STRING" for c in inc.INCIDENT_COLUMNS)


def _exported_incidents(spark: SparkSession, tables_dir: str, run: str) -> str:
    path = f"{run}/incidents_csv"
    export_incidents(stored_events(spark, tables_dir), path)
    return path


def store_reports(spark: SparkSession, incidents_csv: str, reports_root: str) -> dict[str, DataFrame]:
    """Count the incident CSV into the three reports, write them, read them back."""
    found = csv_io.read_csv(spark, incidents_csv, inc.INCIDENT_DDL)
    pb.write_reports(pb.build_reports(found), reports_root)
    return pb.read_reports(spark, reports_root)


def incident_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_folder(spark, "incident_reports")
    reports = store_reports(spark, _exported_incidents(spark, tables_dir, run), f"{run}/reports")
    return pb.ranked_reports(reports)


def publish_stored_reports(spark: SparkSession, reports_root: str, store: str, written_at=None) -> DataFrame:
    """Publish every stored, non-empty report, by default as of the current time;
    returns the entries written."""
    values = pb.published_values(pb.read_reports(spark, reports_root))
    started = datetime.now(timezone.utc)
    write_no = time.time_ns() // 1000
    pb.publish_reports(values, store, started if written_at is None else written_at, write_no)
    written = spark.read.parquet(store).filter(F.col("write_no") == write_no)
    return written.select("key", "value").join(values.select("key", "rows"), "key")


def report_publish(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Publish the three reports to the key/value table at ``store`` (by default
    a new one). Lookups that are given the same ``store`` see them at once."""
    run = new_run_folder(spark, "report_publish")
    store_reports(spark, _exported_incidents(spark, tables_dir, run), f"{run}/reports")
    return publish_stored_reports(spark, f"{run}/reports", store or f"{run}/keyed_entries")


def publish_to_store(spark: SparkSession, tables_dir: str, store: str | None = None,
                     now: datetime | None = None) -> DataFrame:
    """Publish fresh reports at ``now`` into the key/value table at ``store`` and
    return every entry that is then alive, the landed ones included.

    ``now`` is by default the time of the latest landed write. Published entries
    never expire and replace all earlier entries of their keys.
    """
    run = new_run_folder(spark, "publish_to_store")
    store = store or f"{run}/keyed_entries"
    if now is None:
        latest = tb.keyed_entries(spark, tables_dir).agg(F.unix_micros(F.max("written_at"))).first()[0]
        at = F.lit(datetime.now(timezone.utc)) if latest is None else F.timestamp_micros(F.lit(latest))
    else:
        at = F.lit(now).cast("timestamp")
    store_reports(spark, _exported_incidents(spark, tables_dir, run), f"{run}/reports")
    published = publish_stored_reports(spark, f"{run}/reports", store, at)
    others = lk.live_entries(tb.keyed_entries(spark, tables_dir, store), at).join(published, "key", "left_anti")
    never = F.lit(None).cast("timestamp")
    return others.select("*", F.lit(False).alias("published"), F.lit(None).cast("bigint").alias("rows")).unionByName(
        published.select("key", "value", at.alias("written_at"), never.alias("expires_at"), F.lit(True).alias("published"),
                         "rows"))


def export_search_documents(spark: SparkSession, incidents_csv: str, out: str) -> DataFrame:
    """Write bulk files, the index mapping and rejected rows; return the documents."""
    text = csv_io.read_csv(spark, incidents_csv, INCIDENT_TEXT_DDL)
    docs, rejected = pb.search_documents(text, datetime.now(timezone.utc))
    pb.write_bulk(docs, f"{out}/bulk")
    pb.write_mapping(spark, f"{out}/mapping")
    rejected.write.mode("errorifexists").parquet(f"{out}/rejected")
    return docs


def search_bulk_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_folder(spark, "search_bulk_export")
    return export_search_documents(spark, _exported_incidents(spark, tables_dir, run), f"{run}/search")


def incident_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch in one application: incidents are computed once (the
    CSV export) and every later output reads that export."""
    run = new_run_folder(spark, "incident_batch")
    path = f"{run}/incidents_csv"
    counts = export_incidents(stored_events(spark, tables_dir), path)
    reports = store_reports(spark, path, f"{run}/reports")
    outputs = [("incidents", counts["incidents"])]
    outputs += [(f"report_{name}", df.count()) for name, df in reports.items()]
    published = publish_stored_reports(spark, f"{run}/reports", f"{run}/keyed_entries")
    outputs.append(("published_reports", published.count()))
    export_search_documents(spark, path, f"{run}/search")
    n_docs = spark.read.text(f"{run}/search/bulk").count() // 2
    outputs.append(("search_documents", n_docs))
    log.info("incident batch %s: %s", run, outputs)
    return spark.createDataFrame(outputs, "output STRING, rows BIGINT")
