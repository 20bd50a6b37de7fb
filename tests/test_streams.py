"""Streams split into micro-batches, stopped and restarted, equal the batch answers."""

import os
import random
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from frames import DATA_ROOT, assert_same_rows, duck
from roadlens.operators import incidents as inc
from roadlens.operators.suppression import first_per_period
from roadlens.plans import jobs
from roadlens.session import new_run_folder
from roadlens.sources import tables as tb
from roadlens.streaming import streams as st
from roadlens.streaming.sources import folder_stream

SCALE = "sf0.01"
ONE_FILE = {"availableNow": True}


def _split(table: str, order: list[str], parts: int):
    """Write the table as ``parts`` files in ``order``; returns (folder, files)."""
    t = pq.read_table(os.path.join(DATA_ROOT, SCALE, f"{table}.parquet"))
    t = t.sort_by([(c, "ascending") for c in order])
    out = tempfile.mkdtemp(prefix=f"stream-{table}-")
    step = -(-t.num_rows // parts)
    files = []
    for i in range(parts):
        chunk = t.slice(i * step, step)
        path = os.path.join(out, f"part-{i:04d}.parquet")
        files.append((path, chunk))
    return out, files


def _land(files):
    for path, chunk in files:
        pq.write_table(chunk, path)
        time.sleep(0.05)


def _run_in_two_sessions(spark, table, order, start, parts=6):
    folder, files = _split(table, order, parts)
    schema = spark.read.parquet(os.path.join(DATA_ROOT, SCALE, f"{table}.parquet")).schema
    root = new_run_folder(spark, f"test-{table}")
    _land(files[: parts // 2])
    start(folder_stream(spark, folder, schema, max_files_per_trigger=1), root).awaitTermination()
    _land(files[parts // 2:])
    start(folder_stream(spark, folder, schema, max_files_per_trigger=1), root).awaitTermination()
    return root


def test_report_stream_equals_batch(spark):
    root = _run_in_two_sessions(spark, "observations", ["ingest_seq"],
                                lambda s, r: st.start_report_temporal(s, r, ONE_FILE))
    sf = os.path.join(DATA_ROOT, SCALE)
    assert_same_rows(st.read_report_temporal(spark, root), duck(sf).sql(inc.REPORT_TEMPORAL_SQL).df())


def test_surge_alerts_are_raised_once_across_restarts(spark):
    root = _run_in_two_sessions(spark, "observations", ["ingest_seq"], lambda s, r: st.start_surge_alerts(s, r, ONE_FILE))
    stored = jobs.stored_events(spark, os.path.join(DATA_ROOT, SCALE)).select("ingest_seq", "observed_at", "lat", "lon", "type")
    groups = {}
    for r in sorted(stored.collect()):
        if r["lat"] is not None and r["lon"] is not None and r["type"]:
            hour = r["observed_at"].replace(minute=0, second=0, microsecond=0)
            groups.setdefault((hour, round(r["lat"], 2), round(r["lon"], 2)), []).append(r["ingest_seq"])
    want = sorted((*group, len(seqs), seqs[2]) for group, seqs in groups.items() if len(seqs) >= 3)
    assert want and sorted(map(tuple, st.read_surge_alerts(spark, root).collect())) == want


def test_hit_metrics_stream_counts_copies_once(spark):
    root = _run_in_two_sessions(spark, "access_log", ["run", "seq"],
                                lambda s, r: st.start_hit_metrics(s, r, ONE_FILE))
    sf = os.path.join(DATA_ROOT, SCALE)
    log = tb.access_log(spark, sf)
    want = log.groupBy("run").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("outcome") == "hit", 1)).alias("hits"),
        F.count(F.when(F.col("outcome") == "miss", 1)).alias("misses"),
        F.count(F.when(F.col("outcome") == "error", 1)).alias("errors"),
        F.coalesce(F.sum("latency_us"), F.lit(0)).alias("total_latency_us")).toPandas()
    got = st.read_hit_metrics(spark, root).drop("hit_rate")
    assert_same_rows(got, want)


def _ttl_brute(rows, period=60.0):
    by_key = {}
    for r in rows:
        by_key.setdefault(r["key"], []).append(r)
    out = set()
    for items in by_key.values():
        last = None
        for r in sorted(items, key=lambda r: (r["ts"], r["run"], r["seq"])):
            if last is None or (r["ts"] - last).total_seconds() >= period:
                out.add((r["run"], r["seq"]))
                last = r["ts"]
    return out


def test_ttl_stream_equals_greedy_passes(spark):
    # Files in time order; the stream sees operational lookups only.
    root = _run_in_two_sessions(
        spark, "access_log", ["ts", "run", "seq"],
        lambda s, r: st.start_ttl_dedup(s.filter(F.col("workload") == "operational"), r, ONE_FILE))
    sf = os.path.join(DATA_ROOT, SCALE)
    reads = tb.access_log(spark, sf).filter(F.col("workload") == "operational").select(
        "run", "seq", "key", "ts").collect()
    got = {(r["run"], r["seq"]) for r in st.read_ttl_passes(spark, root).collect()}
    assert got == _ttl_brute(reads)


def test_ttl_example_sequence(spark):
    # Made-up requests for one key at 0, 30, 61, 100 and 125 seconds.
    rows = [("r", i, "k", t) for i, t in enumerate([0, 30, 61, 100, 125])]
    df = spark.createDataFrame(rows, "run string, seq long, key string, t long").select(
        "run", "seq", "key", F.timestamp_seconds(F.col("t") + 1_700_000_000).alias("ts"))
    folder = tempfile.mkdtemp(prefix="ttl-")
    df.write.mode("append").parquet(folder)
    root = new_run_folder(spark, "ttl-example")
    st.start_ttl_dedup(folder_stream(spark, folder, df.schema), root, ONE_FILE).awaitTermination()
    assert sorted(r["seq"] for r in st.read_ttl_passes(spark, root).collect()) == [0, 2, 4]


def _ttl_seconds(spark, arrivals):
    """Seconds that pass when ``arrivals``, lists of (key, seconds) made up for
    the test, land one after the other, each in a stream run of its own."""
    folder, root = tempfile.mkdtemp(prefix="ttl-"), new_run_folder(spark, "ttl-late")
    seq = 0
    for rows in arrivals:
        df = spark.createDataFrame([("r", seq + i, k, t) for i, (k, t) in enumerate(rows)],
                                   "run string, seq long, key string, t long").select(
            "run", "seq", "key", F.timestamp_seconds(F.col("t") + 1_700_000_000).alias("ts"))
        seq += len(rows)
        df.coalesce(1).write.mode("append").parquet(folder)
        st.start_ttl_dedup(folder_stream(spark, folder, df.schema), root, ONE_FILE).awaitTermination()
    return sorted((r["key"], int(r["ts"].timestamp()) - 1_700_000_000) for r in st.read_ttl_passes(spark, root).collect())


def test_ttl_late_requests_count_in_time_order(spark):
    # Three hours late: a new key passes; an earlier request changes later decisions.
    got = _ttl_seconds(spark, [[("a", 20_000), ("a", 20_050), ("a", 20_070)], [("b", 9_000), ("a", 19_990)]])
    assert got == [("a", 19_990), ("a", 20_050), ("b", 9_000)]


def test_first_per_period_across_spans(spark):
    rng = random.Random(3)
    rows = [("r", i, rng.choice(["hot", "hot", "hot", "cold", None]), rng.randrange(3000)) for i in range(1500)]
    rows += rows[:50]  # exact repeats
    df = spark.createDataFrame(rows, "run string, seq long, key string, t long").select(
        "run", "seq", "key", F.timestamp_seconds("t").alias("ts"))
    want = _ttl_brute(df.distinct().collect())
    for span_s in (7, 100, 3600):
        assert {(r["run"], r["seq"]) for r in first_per_period(df, span_s=span_s).collect()} == want
    assert first_per_period(df.limit(0)).count() == 0


def test_feed_ingest_stream_equals_batch(spark):
    sf = os.path.join(DATA_ROOT, SCALE)
    capture_log = tb.read_table(spark, sf, tb.CAPTURE_LOG)
    stored = jobs.stored_events(spark, sf)
    root = _run_in_two_sessions(
        spark, "payloads", ["capture_id", "entry_seq"],
        lambda s, r: st.start_feed_ingest(s, capture_log, stored, r, ONE_FILE), parts=5)
    streamed = st.read_appended_events(spark, root)
    batch = jobs.feed_ingest(spark, sf)
    cols = [c for c in batch.columns if c != "ingest_seq"]
    assert sorted(map(tuple, streamed.select(*cols).collect()), key=str) == sorted(
        map(tuple, batch.select(*cols).collect()), key=str)
    # Arrival order is feed order: numbering follows (capture_id, entry_seq, item_pos).
    stored_max = stored.agg(F.max("ingest_seq")).first()[0]
    assert streamed.agg(F.min("ingest_seq")).first()[0] > stored_max
    table = st.read_event_table(spark, root)
    assert table.filter(F.col("source_id").isNotNull()).groupBy("source_id").count().filter("count > 1").count() == 0


def test_replayed_batch_adds_nothing(spark):
    sf = os.path.join(DATA_ROOT, SCALE)
    root = new_run_folder(spark, "replay")
    sink = st.BatchLog(spark, root)
    batch = st.first_sightings(tb.observations(spark, sf).filter(F.col("ingest_seq") < 500))
    process = st._report_batch(sink)
    process(batch, 0)
    before = st.read_report_temporal(spark, root).collect()
    process(batch, 0)
    assert sorted(st.read_report_temporal(spark, root).collect()) == sorted(before)


def test_report_batches_read_only_their_own_days(spark):
    observations = tb.observations(spark, os.path.join(DATA_ROOT, SCALE))
    sink = st.BatchLog(spark, new_run_folder(spark, "days"))
    day = F.to_date("observed_at")
    first, second = [r[0] for r in observations.select(day.alias("d")).distinct().orderBy("d").limit(2).collect()]
    process = st._report_batch(sink)
    process(st.first_sightings(observations.filter(day == F.lit(first))), 0)
    later = observations.filter(day == F.lit(second))
    held = st._held_on(sink, "cells", st.CELL_DDL, "fecha", later.select(day.alias("fecha")))
    assert held.count() == 0 and sink.read("cells", st.CELL_DDL, "fecha DATE").count() > 0
