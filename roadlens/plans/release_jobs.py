"""Jobs that keep their outputs current at a path the caller names (``root``).

Where no ``root`` is given, they start with a new one, so nothing is stored yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import events as ev
from roadlens.operators import incidents as inc
from roadlens.operators import ingest as ig
from roadlens.plans import jobs
from roadlens.session import new_run_folder
from roadlens.sources import tables as tb
from roadlens.sources.releases import Outputs, Releases

REPORT_KEY = ["fecha", "comuna", "tipo"]


def feed_to_reports(spark: SparkSession, tables_dir: str, root: str | None = None, store: str | None = None) -> DataFrame:
    """From archived captures to published reports: the day, district and category
    report over all stored events, with each total that landed observations alone give.

    The first run stores the landed observations. Every run adds the events of the
    captures that are not stored yet and quarantines rejected items with a reason, then
    rebuilds the incident CSV and the three reports. All of it becomes current together
    (``events``, ``quarantine``, ``incidents`` and ``reports`` of the newest release below
    ``root``). Last, the reports are published to the key/value table ``store``, by
    default ``<root>/keyed_entries``, where lookups find them.
    """
    root = root or new_run_folder(spark, "feed_to_reports")
    releases = Releases(spark, root)
    run, outputs = releases.new_folder(), releases.latest()[1]
    events = outputs.get("events", {})
    if not events:
        events = {"landed": "events/run=landed-" + run.rsplit("/", 1)[1]}
        ig.seed_event_table(jobs.stored_events(spark, tables_dir), releases.path(events["landed"]))
    captured = "events/run=" + run.rsplit("/", 1)[1]
    jobs.ingest_feed(spark, [releases.path(p) for p in events.values()], releases.path(f"{run}/quarantine"),
                     tb.read_table(spark, tables_dir, tb.CAPTURE_LOG), tb.read_table(spark, tables_dir, tb.PAYLOADS),
                     into=releases.path(captured))
    events = {**events, run: captured}
    incidents_csv, reports = (releases.path(f"{run}/{name}") for name in ("incidents", "reports"))
    jobs.export_incidents(ig.read_event_table(spark, *(releases.path(p) for p in events.values())), incidents_csv)
    rebuilt = jobs.store_reports(spark, incidents_csv, reports)["temporal"]
    releases.publish({"events": events, "quarantine": {**outputs.get("quarantine", {}), run: f"{run}/quarantine"},
                      "incidents": {"all": f"{run}/incidents"}, "reports": {"all": f"{run}/reports"}})
    jobs.publish_stored_reports(spark, reports, store or releases.path("keyed_entries"))
    return _with_previous(rebuilt, jobs.report_temporal(spark, tables_dir))


def _with_previous(report: DataFrame, earlier: DataFrame) -> DataFrame:
    """The report's rows with their totals in an earlier one, null if it lacks them."""
    new, old = report.alias("new"), earlier.alias("old")
    same = [F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in REPORT_KEY]
    return new.join(old, same, "left").select(*(f"new.{k}" for k in REPORT_KEY), "new.total", F.col("old.total").alias("previous"))


IDS_DDL = "source_id string"
KEYED_INCIDENTS_DDL = f"{inc.INCIDENT_DDL}, ingest_seq long, _cell_lat double, _cell_lon double"
REPORT_DDL = "fecha date, comuna string, tipo string, total long"


def _write_days(rows: DataFrame, releases: Releases, folder: str, days: list[str]) -> dict[str, str]:
    """Write ``rows`` by their ``fecha``, which takes all of ``days``; returns each day's folder."""
    rows.withColumn("day", F.col("fecha")).write.partitionBy("day").parquet(releases.path(folder))
    return {day: f"{folder}/day={day}" for day in days}


def _days_of(incidents: DataFrame) -> list[str]:
    return [r.day for r in incidents.select(F.col("fecha").cast("string").alias("day")).distinct().collect()]


def add_observations(releases: Releases, batch: DataFrame) -> tuple[list[str], Outputs, Outputs]:
    """Bring incidents and the daily report up to date after ``batch`` landed.

    Only days that gain incidents are rebuilt; a new release takes all others over as
    they are. Returns the changed days and the outputs before and after.
    """
    spark, before = releases.spark, releases.latest()[1]
    ids, incidents, report = (before.get(name, {}) for name in ("source_ids", "incidents", "report"))
    run = releases.new_folder()
    fresh = ig.insert_if_absent(ev.dedup_source_id(batch), releases.read(ids, IDS_DDL))
    fresh.write.parquet(releases.path(f"{run}/events"))
    events = spark.read.schema(fresh.schema).parquet(releases.path(f"{run}/events"))

    found = ev.first_per_key(inc.incident_keys(events), inc.CELL_KEY, ["ingest_seq"])
    keyed = inc.project_incidents(found, extra=("_cell_lat", "_cell_lon"))
    touched = releases.read({day: incidents[day] for day in _days_of(keyed) if day in incidents}, KEYED_INCIDENTS_DDL)
    ig.absent_from(keyed, touched, inc.CELL_KEY).write.parquet(releases.path(f"{run}/added"))
    added = spark.read.schema(KEYED_INCIDENTS_DDL).parquet(releases.path(f"{run}/added"))
    changed = _days_of(added)

    after = {**before, "source_ids": {**ids, run: f"{run}/events"}}
    if changed:
        whole = releases.read({day: incidents[day] for day in changed if day in incidents}, KEYED_INCIDENTS_DDL).unionByName(added)
        incidents = {**incidents, **_write_days(whole, releases, f"{run}/incidents", changed)}
        counted = inc.report_temporal(releases.read({day: incidents[day] for day in changed}, KEYED_INCIDENTS_DDL))
        after |= {"incidents": incidents, "report": {**report, **_write_days(counted, releases, f"{run}/report", changed)}}
    releases.publish(after)
    return changed, before, after


def incremental_reports(spark: SparkSession, tables_dir: str, since: int | None = None, root: str | None = None) -> DataFrame:
    """The rows of the day, district and category report that are new or change once
    the observations from ``since`` on are added, with their totals before.

    ``since`` is an ``ingest_seq``, by default the lowest of the latest day. What landed
    earlier is taken from the newest release below ``root``; without one, it is
    processed first.
    """
    observations = tb.observations(spark, tables_dir)
    if since is None:
        day = F.to_date("observed_at")
        lowest = observations.groupBy(day.alias("day")).agg(F.min("ingest_seq").alias("first")).agg(F.max_by("first", "day")).first()[0]
        since = 0 if lowest is None else lowest
    releases = Releases(spark, root or new_run_folder(spark, "incremental_reports"))
    if not releases.latest()[0]:
        add_observations(releases, observations.filter(F.col("ingest_seq") < since))
    changed, before, after = add_observations(releases, observations.filter(F.col("ingest_seq") >= since))

    def report_of(outputs: Outputs) -> DataFrame:
        days = outputs.get("report", {})
        return releases.read({day: days[day] for day in changed if day in days}, REPORT_DDL)

    return _with_previous(report_of(after), report_of(before)).filter("previous is null or previous != total")
