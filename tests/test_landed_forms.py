"""Forms that landed data may take: tables in parts, line breaks in texts,
cut-off run logs, invalid JSON, and reports published next to landed entries."""

import json
import os

from roadlens.operators import feed, runlogs
from roadlens.plans import jobs, stream_jobs
from roadlens.session import new_run_folder
from roadlens.sources import csv_io


def test_streams_read_tables_in_parts(spark, sf_small, tmp_path):
    for name in os.listdir(sf_small):
        os.symlink(os.path.join(sf_small, name), tmp_path / name)
    for table in ("observations", "access_log", "payloads"):
        os.unlink(tmp_path / f"{table}.parquet")
        spark.read.parquet(f"{sf_small}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (stream_jobs.stream_report_temporal, stream_jobs.stream_hit_metrics, stream_jobs.feed_ingest_stream):
        whole, parts = job(spark, sf_small), job(spark, str(tmp_path))
        keys = [c for c in whole.columns if c != "ingest_seq" and c != "batch"]
        assert whole.count() > 0
        if job is not stream_jobs.stream_report_temporal:  # that report depends on which sighting comes first
            assert sorted(map(str, whole.select(keys).collect())) == sorted(map(str, parts.select(keys).collect()))
        else:
            assert parts.count() > 0


def test_csv_keeps_every_kind_of_line_break(spark):
    texts = ["a\rb", "c\nd", "e\r\nf", "\r", "plain", '"q"\r,', None, ""]
    rows = [(i, t) for i, t in enumerate(texts)]
    path = f"{new_run_folder(spark, 'csv-breaks')}/out"
    csv_io.write_csv(spark.createDataFrame(rows, "id int, text string").coalesce(1), path)
    assert sorted(map(tuple, csv_io.read_csv(spark, path, "id int, text string").collect())) == rows


def test_cut_off_run_log_keeps_its_other_lines(spark):
    lines = ["timestamp,seconds_elapsed,total_queries,hit_rate,avg_latency_ms", "10:00:00,1.0,10,50.0,2.0",
             "10:00:01,2.0,20,50.0,4.0", "10:00"]
    scanned = runlogs.run_log_scan(spark.createDataFrame(
        [("runs/redis_1.csv", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no long, line string"))
    assert scanned.count() == 3
    final = runlogs.run_final_metrics(scanned).first()
    assert (final.duration_s, final.total_queries) == (2.0, 20)
    assert sorted(r.smoothed_latency for r in runlogs.latency_chart_series(scanned).collect()) == [2.0, 3.0]


def test_only_valid_json_counts(spark):
    bodies = ['{"alerts": []}', ' {"alerts": [1]}\n', '{"alerts": []} trailing', "{'alerts': []}", "[]", '{"a":1},{"b":2}', "", "{"]
    got = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "id int, body string")
    assert [r.valid for r in feed.with_body_shape(got).orderBy("id").collect()] == [True, True] + [False] * 6
    entry = json.dumps({"message": {"method": feed.FEED_METHOD, "params": {
        "requestId": "r", "response": {"url": f"https://x/{feed.FEED_URL_PART}"}}}})
    log = spark.createDataFrame([(1, 1, entry), (1, 2, entry + " x"), (1, 3, entry.replace('"', "'"))],
                                "capture_id long, entry_seq long, message string")
    assert [r.entry_seq for r in feed.capture_log_scan(log).collect()] == [1]


def test_published_reports_replace_landed_entries(spark, sf_small):
    store = f"{new_run_folder(spark, 'published')}/entries"
    before = {r.key: r for r in jobs.published_report_state(spark, sf_small).collect()}
    new = {r.key: r.rows for r in jobs.report_publish(spark, sf_small, store).collect()}
    after = {r.key: r for r in jobs.published_report_state(spark, sf_small, store).collect()}
    assert len(new) == 3 and set(after) == set(before) | set(new)
    assert all(after[k].rows == n and after[k].written_at > before[k].written_at for k, n in new.items() if k in before)
    assert all(after[k] == before[k] for k in set(before) - set(new))
