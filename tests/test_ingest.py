from roadlens.plans import jobs
from roadlens.sources import tables as tb


def test_ingest_summary_totals(spark, sf):
    rows = jobs.ingest_summary(spark, sf).orderBy("capture_id").collect()
    stored = jobs.stored_events(spark, sf).count()
    running = stored
    for r in rows:
        running += r["new_events"]
        assert r["table_total"] == running
    captures = tb.read_table(spark, sf, tb.CAPTURE_LOG).select("capture_id").distinct().count()
    assert len(rows) == captures
