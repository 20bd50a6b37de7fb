import json

from frames import assert_same_rows, duck
from roadlens.operators import incidents as inc
from roadlens.plans import jobs


def test_incident_reports_match_reference_sql(spark, sf):
    assert_same_rows(jobs.incident_reports(spark, sf), duck(sf).sql(inc.INCIDENT_REPORTS_SQL).df())


def test_published_values_decode_to_sorted_reports(spark, sf):
    entries = {r["key"]: r for r in jobs.report_publish(spark, sf).collect()}
    assert set(entries) == {"analytics:by_type", "analytics:by_comuna", "analytics:temporal"}
    con = duck(sf)
    expected = {
        "analytics:by_type": inc.REPORT_BY_TYPE_SQL,
        "analytics:by_comuna": inc.REPORT_BY_COMUNA_SQL,
        "analytics:temporal": inc.REPORT_TEMPORAL_SQL,
    }
    for key, sql in expected.items():
        table = json.loads(entries[key]["value"])
        totals = [int(row[-1]) for row in table]
        assert totals == sorted(totals, reverse=True)
        assert all(isinstance(c, str) for row in table for c in row)
        want = sorted(tuple(str(v) for v in row) for row in con.sql(sql).fetchall())
        assert sorted(tuple(row) for row in table) == want
        assert entries[key]["rows"] == len(want)


def test_search_export_ids_stable_across_reruns(spark, sf):
    first = {r["doc_id"] for r in jobs.search_bulk_export(spark, sf).collect()}
    second = {r["doc_id"] for r in jobs.search_bulk_export(spark, sf).collect()}
    assert first == second and len(first) == jobs.incidents(spark, sf).count()


def test_batch_counts_equal_queries(spark, sf):
    rows = {r["output"]: r["rows"] for r in jobs.incident_batch(spark, sf).collect()}
    assert rows["incidents"] == jobs.incidents(spark, sf).count()
    assert rows["report_by_type"] == jobs.report_by_type(spark, sf).count()
    assert rows["report_by_comuna"] == jobs.report_by_comuna(spark, sf).count()
    assert rows["report_temporal"] == jobs.report_temporal(spark, sf).count()
    assert rows["published_reports"] == 3
    assert rows["search_documents"] == rows["incidents"]
