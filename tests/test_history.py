from datetime import datetime, timedelta

import numpy as np
from frames import tables_dir

from roadlens.operators.history import item_history, peak_open_incidents
from roadlens.plans import jobs
from roadlens.sources import tables as tb

START = datetime(2024, 5, 1, 22, 0)
DDL = ("ingest_seq long, source_id string, observed_at timestamp_ntz, lon double, lat double, type string, "
       "subtype string, description string, street string, city string")


def test_versions_of_an_item(spark):
    # Made-up sightings: (hours, type, subtype, street, city).
    told = [(0, "JAM", None, " ", "centro "), (1, "JAM", "HEAVY", None, None), (2, "JAM", "", "A", "CENTRO"), (30, "JAM", "HEAVY", " A", "Centro"),
            (31, "ACCIDENT", "HEAVY", "A", "Centro"), (40, "JAM", "HEAVY", "A", "Sur")]
    rows = [(i, "x", START + timedelta(hours=h), -70.6, -33.4, t, s, None, street, city) for i, (h, t, s, street, city) in enumerate(told)]
    rows += [(90 + i, *r[1:]) for i, r in enumerate(rows)]  # landed again
    rows += [(70, "x", START, -70.6, -33.4, "ACCIDENT", "LATER", None, "B", "Norte"), (71, "no-id", START, -70.6, -33.4, "JAM", None, None, None, None),
             (72, None, START, -70.6, -33.4, "JAM", None, None, None, None), (73, "y", START, None, -33.4, "JAM", None, None, None, None)]
    got = item_history(spark.createDataFrame(rows, DDL).repartition(3)).orderBy("source_id", "version").collect()
    hours = [0, 1, 2, 31, 40]
    assert [(r.valid_from - START) // timedelta(hours=1) for r in got] == hours
    assert [r.valid_to and (r.valid_to - START) // timedelta(hours=1) for r in got] == [*hours[1:], None]
    assert [r.version for r in got] == [1, 2, 3, 4, 5] and [r.sightings for r in got] == [1, 1, 2, 1, 1]
    assert [r.comuna for r in got] == ["CENTRO"] * 4 + ["SUR"] and [r.subtipo for r in got][1:] == ["HEAVY"] * 4
    assert got[2].calle == got[4].calle == "A" and got[0].calle == got[1].calle == "SIN NOMBRE"


def test_histories_start_like_the_stored_events(spark):
    tables = tables_dir("sf0.001")
    got = jobs.item_history(spark, tables).collect()
    ids = {r.source_id for r in got}
    assert len({(r.source_id, r.version) for r in got}) == len(got) and all(r.valid_to is None or r.valid_from < r.valid_to for r in got)
    assert sum(r.version == 1 for r in got) == sum(r.valid_to is None for r in got) == len(ids)
    incidents = {r.id for r in jobs.incidents(spark, tables).collect()} - {None, "", "no-id"}
    assert incidents <= ids
    assert item_history(tb.observations(spark, tables).limit(0)).count() == 0


def test_peaks_equal_counting_every_minute(spark):
    rng = np.random.default_rng(4)
    spans = [(f"i{k}", "north" if k % 3 else "south", int(a), int(a + rng.integers(0, 2000) * (k % 4 > 0)))
             for k, a in enumerate(rng.integers(0, 4000, 60))]
    seen = [(i, START + timedelta(minutes=m)) for i, _, a, b in spans for m in (a, b, (a + b) // 2)]
    incidents = spark.createDataFrame([(i, d) for i, d, _, _ in spans] + [("i1x", None), ("no-id", "north"), (None, "north")], "id string, district string")
    observations = spark.createDataFrame(seen + [("no-id", START), ("i1x", START)], "source_id string, observed_at timestamp_ntz")
    want = {}
    for district in ("north", "south"):
        own = [(a, b) for _, d, a, b in spans if d == district]
        for minute in range(-1320, 6001):
            at = START + timedelta(minutes=minute)
            n = sum(a <= minute <= b for a, b in own)
            if n > want.get((district, at.date()), (0,))[0]:
                want[district, at.date()] = (n, at)
    got = {(r.district, r.day): r for r in peak_open_incidents(incidents, observations).collect()}
    assert {k: (r.peak, r.peak_at) for k, r in got.items()} == want
    for (district, day), r in got.items():
        assert r.incidents == sum(d == district and (START + timedelta(minutes=a)).date() <= day <= (START + timedelta(minutes=b)).date()
                                  for _, d, a, b in spans)
    assert jobs.peak_open_incidents(spark, tables_dir("sf0.001")).filter("peak > incidents or peak < 1").count() == 0
