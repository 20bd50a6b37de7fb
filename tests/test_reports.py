import pytest

from frames import assert_same_rows, duck, tables_dir
from roadlens.operators import events as ev
from roadlens.operators import incidents as inc
from roadlens.plans import jobs

ORACLES = [
    ("count_events", ev.COUNT_EVENTS_SQL),
    ("raw_by_type", ev.RAW_BY_TYPE_SQL),
    ("raw_by_city", ev.RAW_BY_CITY_SQL),
    ("raw_temporal", ev.RAW_TEMPORAL_SQL),
    ("within_bounds", ev.WITHIN_BOUNDS_SQL),
    ("report_by_type", inc.REPORT_BY_TYPE_SQL),
    ("report_by_comuna", inc.REPORT_BY_COMUNA_SQL),
    ("report_temporal", inc.REPORT_TEMPORAL_SQL),
    ("bounded_report_temporal", inc.BOUNDED_REPORT_TEMPORAL_SQL),
    ("cleaning_funnel", inc.CLEANING_FUNNEL_SQL),
    ("top_streets", inc.TOP_STREETS_SQL),
    ("congestion_zones", inc.CONGESTION_ZONES_SQL),
]


# The odd tables hold nulls, repeated rows and repeated keys.
SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
def test_matches_reference_sql(spark, scale, name, sql):
    folder = tables_dir(scale)
    got = getattr(jobs, name)(spark, folder)
    assert_same_rows(got, duck(folder).sql(sql).df())


@pytest.mark.parametrize("scale", SCALES)
def test_incidents_match_reference_sql(spark, scale):
    folder = tables_dir(scale)
    assert_same_rows(jobs.incidents(spark, folder), duck(folder).sql(inc.INCIDENTS_SQL).df())


@pytest.mark.parametrize("scale", SCALES)
def test_dedup_matches_reference_sql(spark, scale):
    folder = tables_dir(scale)
    assert_same_rows(jobs.dedup_source_id(spark, folder), duck(folder).sql(ev.STORED_EVENTS_SQL).df())


def test_rollup_check_all_ok(spark, sf):
    rows = jobs.report_rollup_check(spark, sf).collect()
    assert {r["check"] for r in rows} == {"sums_equal", "temporal_to_type", "temporal_to_comuna"}
    assert all(r["ok"] for r in rows)


def test_homogenize_csv_round_trip(spark, sf):
    direct = jobs.incidents(spark, sf)
    back = jobs.homogenize(spark, sf)
    assert sorted(map(tuple, direct.collect()), key=str) == sorted(map(tuple, back.collect()), key=str)
