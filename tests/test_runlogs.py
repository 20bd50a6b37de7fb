"""Run-log parsing against a line-by-line Python reading of the files."""

import os

import pyarrow.parquet as pq
import pytest

from frames import DATA_ROOT
from roadlens.operators.runlogs import run_log_scan
from roadlens.plans import jobs

DB, CACHE = "PostgreSQL (Cálculo al Vuelo)", "Redis (Caché Analítico)"


def _expected(scale):
    rows = pq.read_table(os.path.join(DATA_ROOT, scale, "run_log_lines.parquet")).to_pylist()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append(r)
    out = {}
    for name, lines in by_file.items():
        lines.sort(key=lambda r: r["line_no"])
        first = lines[0]["line_no"]
        seg, prev, header_seen = 1, None, False
        for r in lines:
            text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            if text.startswith("timestamp,"):
                header_seen = header_seen or r["line_no"] != first
                continue
            if text == "":
                continue
            f = text.split(",")
            sec = float(f[1])
            if header_seen or (prev is not None and sec < prev):
                seg += 1
            header_seen = False
            prev = sec
            stem = name.rsplit("/", 1)[-1]
            stem = stem[:-4] if stem.endswith(".csv") else stem
            out[(name, r["line_no"])] = dict(stem=stem, layout={5: "five", 4: "four"}.get(len(f)), segment=seg,
                                             clock=f[0], seconds_elapsed=sec, total_queries=int(float(f[2])),
                                             hit_rate=float(f[3]),
                                             avg_latency_ms=float(f[4]) if len(f) >= 5 else None)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_run_log_scan(spark, scale):
    want = _expected(scale)
    got = {}
    for r in jobs.run_log_scan(spark, os.path.join(DATA_ROOT, scale)).collect():
        d = r.asDict()
        got[(d.pop("file_name"), d.pop("line_no"))] = d
    assert got == want


def test_first_segment_after_repeated_headers(spark):
    header, data = "timestamp,seconds_elapsed,total_queries,hit_rate,avg_latency_ms", "10:00:00,{},100,50.0,0.4"
    files = {"two-headers.csv": ([header, header, data.format(1), data.format(2)], [2, 2]),
             "empty-line-first.csv": (["", header, data.format(1), header, data.format(2)], [2, 3]),
             "plain.csv": ([header, "", data.format(1), data.format(0)], [1, 2])}
    lines = spark.createDataFrame([(name, i + 1, line) for name, (text, _) in files.items() for i, line in enumerate(text)],
                                  "file_name string, line_no long, line string")
    got = {}
    for r in sorted(run_log_scan(lines).collect()):
        got.setdefault(r.file_name, []).append(r.segment)
    assert got == {name: segments for name, (_, segments) in files.items()}


def _label(stem):
    u = stem.upper()
    return DB if "POSTGRES" in u else CACHE if "REDIS" in u else u


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_final_metrics_and_chart(spark, scale):
    want = _expected(scale)
    segs = {}
    for (f, ln), d in want.items():
        segs.setdefault((f, d["segment"]), []).append((d["seconds_elapsed"], ln, d))
    got = {(r["file_name"], r["segment"]): r for r in jobs.run_final_metrics(
        spark, os.path.join(DATA_ROOT, scale)).collect()}
    assert set(got) == set(segs)
    for k, items in segs.items():
        sec, ln, d = max(items, key=lambda t: (t[0], t[1]))
        assert got[k]["lines"] == len(items)
        assert got[k]["duration_s"] == sec and got[k]["total_queries"] == d["total_queries"]
        assert got[k]["label"] == _label(d["stem"])

    chart = {(r["file_name"], r["line_no"]): r for r in jobs.latency_chart_series(
        spark, os.path.join(DATA_ROOT, scale)).collect()}
    bad_files = {f for (f, _), d in want.items() if d["layout"] != "five"}
    for k, items in segs.items():
        if k[0] in bad_files:
            continue
        ordered = sorted(items, key=lambda t: (t[0], t[1]))
        for i, (_, ln, d) in enumerate(ordered):
            window = [x[2]["avg_latency_ms"] for x in ordered[max(0, i - 9): i + 1]]
            assert abs(chart[(k[0], ln)]["smoothed_latency"] - sum(window) / len(window)) < 1e-9
    assert {f for f, _ in chart} == {f for f, _ in want} - bad_files


def test_written_run_logs_read_back(spark, sf):
    from pyspark.sql import functions as F

    from roadlens.operators import runlogs as rl
    from roadlens.operators import telemetry as tm
    from roadlens.session import new_run_folder
    from roadlens.sources import tables as tb

    run_log = tm.run_log_from_access_log(tb.access_log(spark, sf))
    path = f"{new_run_folder(spark, 'runlog-files')}/logs"
    tm.write_run_logs(run_log, path)
    scanned = rl.run_log_scan(rl.read_run_log_files(spark, path))
    assert scanned.filter(F.col("layout") != "five").count() == 0
    assert scanned.select("segment").distinct().collect() == [(1,)]
    got = sorted((r["total_queries"], r["seconds_elapsed"], r["hit_rate"], r["avg_latency_ms"], r["clock"])
                 for r in scanned.collect())
    want = sorted((r["total_queries"], r["seconds_elapsed"], r["hit_rate"], r["avg_latency_ms"], r["clock"])
                  for r in run_log.collect())
    assert got == want
