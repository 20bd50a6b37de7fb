import pytest
from frames import tables_dir
from pyspark.sql import functions as F

from roadlens.operators import events as ev
from roadlens.operators import incidents as inc
from roadlens.operators import lookups as lk
from roadlens.operators import publish as pb
from roadlens.plans import jobs, release_jobs
from roadlens.session import new_run_folder
from roadlens.sources import tables as tb
from roadlens.sources.releases import Releases


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_readers_see_whole_releases(spark):
    releases = Releases(spark, new_run_folder(spark, "releases"))
    assert releases.latest() == (0, {})
    for number in (1, 2):
        folder = releases.new_folder()
        spark.range(number).write.parquet(releases.path(folder))
        if number == 2:  # written, but not released yet
            assert releases.latest()[0] == 1
        assert releases.publish({"ids": {"all": folder}}) == number
        assert releases.read(releases.latest()[1]["ids"], "id long").count() == number
    assert releases.read({}, "id long").count() == 0


def test_feed_to_reports(spark):
    tables, root = tables_dir("sf0.001"), new_run_folder(spark, "feed-to-reports")
    got = release_jobs.feed_to_reports(spark, tables, root)
    assert got.columns == ["fecha", "comuna", "tipo", "total", "previous"]
    earlier = {r[:3]: r[3] for r in rows(jobs.report_temporal(spark, tables))}
    first = rows(got)
    assert {r[:3]: r[4] for r in first if r[4] is not None} == earlier
    assert all(r[3] >= (r[4] or 0) for r in first) and any(r[4] is None or r[3] > r[4] for r in first)

    releases = Releases(spark, root)
    outputs = releases.latest()[1]
    events = jobs.ig.read_event_table(spark, *map(releases.path, outputs["events"].values()))
    assert rows(inc.report_temporal(inc.homogenize(events))) == [r[:4] for r in first]
    assert events.filter("event_uuid is not null").count() == jobs.feed_ingest(spark, tables).count()
    reports = pb.read_reports(spark, releases.path(outputs["reports"]["all"]))
    assert rows(reports["temporal"]) == [r[:4] for r in first]
    entries = tb.keyed_entries(spark, tables, f"{root}/keyed_entries")
    published = {r.report: r.rows for r in lk.published_report_state(entries).collect()}
    assert published["temporal"] == len(first)

    assert rows(release_jobs.feed_to_reports(spark, tables, root)) == first
    assert releases.latest()[0] == 2 and set(outputs["events"]) < set(releases.latest()[1]["events"])


def test_a_failed_run_leaves_the_last_release(spark, monkeypatch):
    tables, root = tables_dir("sf0.001"), new_run_folder(spark, "feed-to-reports")
    release_jobs.feed_to_reports(spark, tables, root)
    before = Releases(spark, root).latest()

    def fail(*_):
        raise OSError("no space left")

    monkeypatch.setattr(jobs, "store_reports", fail)
    with pytest.raises(OSError):
        release_jobs.feed_to_reports(spark, tables, root)
    assert Releases(spark, root).latest() == before


def test_incremental_reports_equal_a_full_run(spark):
    tables, root = tables_dir("sf0.001"), new_run_folder(spark, "incremental")
    observations = tb.observations(spark, tables)
    n = observations.agg(F.max("ingest_seq")).first()[0]

    def full(until):
        return {r[:3]: r[3] for r in rows(inc.report_temporal(inc.homogenize(
            ev.dedup_source_id(observations.filter(F.col("ingest_seq") < until)))))}

    got = rows(release_jobs.incremental_reports(spark, tables, since=n // 2, root=root))
    old, new = full(n // 2), full(n + 1)
    assert got == sorted(((*k, v, old.get(k)) for k, v in new.items() if v != old.get(k)), key=repr)

    releases = Releases(spark, root)
    outputs = releases.latest()[1]
    assert {r[:3]: r[3] for r in rows(releases.read(outputs["report"], release_jobs.REPORT_DDL))} == new
    assert rows(releases.read(outputs["incidents"], inc.INCIDENT_DDL)) == rows(jobs.incidents(spark, tables))
    # Nothing new: no day is rebuilt.
    assert release_jobs.incremental_reports(spark, tables, since=n + 1, root=root).count() == 0
    assert releases.latest()[1]["incidents"] == outputs["incidents"]


def test_days_without_new_incidents_stay_as_they_are(spark):
    ddl = tb.observations(spark, tables_dir("sf0.001")).schema
    day = "2024-05-0{} 10:00:00"

    def batch(*events):  # made up for the test
        made = spark.createDataFrame([(s, i, day.format(d), -70.6, lat, "ACCIDENT", None, None, None, "Centro") for s, i, d, lat in events],
                                     "ingest_seq long, source_id string, at string, lon double, lat double, type string, "
                                     "subtype string, description string, street string, city string")
        return made.withColumn("observed_at", F.col("at").cast("timestamp_ntz")).select(*ddl.names)

    releases = Releases(spark, new_run_folder(spark, "days"))
    assert release_jobs.add_observations(releases, batch())[0] == []
    changed, _, first = release_jobs.add_observations(releases, batch((1, "a", 1, 1.0), (2, "b", 2, 1.0), (3, None, 3, 1.0)))
    assert sorted(changed) == ["2024-05-01", "2024-05-02", "2024-05-03"]
    # A known id, a known cell, and a new cell on an earlier day.
    changed, _, second = release_jobs.add_observations(releases, batch((4, "a", 2, 5.0), (5, "c", 2, 1.0), (6, "d", 1, 2.0)))
    assert changed == ["2024-05-01"]
    assert {d for d in first["incidents"] if first["incidents"][d] != second["incidents"][d]} == {"2024-05-01"}
    report = releases.read(second["report"], release_jobs.REPORT_DDL)
    assert [r[3] for r in rows(report)] == [2, 1, 0]
