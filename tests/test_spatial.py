"""Spatial joins against testing every pair in Python."""

import datetime
import math
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, duck, tables_dir
from roadlens.functions.geo import EARTH_RADIUS_M
from roadlens.operators import incidents as inc
from roadlens.operators import spatial as sp
from roadlens.plans import jobs


def _dist(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(a)))


def test_within_radius_equals_all_pairs(spark, sf):
    zones = jobs.zone_catalog(spark, sf).collect()
    events = jobs.stored_events(spark, sf).select("ingest_seq", "lat", "lon").collect()
    want = set()
    for z in zones:
        for e in events:
            if e["lat"] is not None and e["lon"] is not None and _dist(z["lat"], z["lon"], e["lat"], e["lon"]) <= 500:
                want.add((z["zone"], e["ingest_seq"]))
    got = {(r["zone"], r["ingest_seq"]) for r in jobs.within_radius(spark, sf).collect()}
    assert want and got == want


def test_radius_search_near_poles_and_dateline(spark):
    # Made-up centres at the edges of the coordinate space.
    centres = spark.createDataFrame([("pole", 89.999, 10.0), ("line", 0.0, 179.9999), ("south", -89.9, -179.0)],
                                    "zone string, _zlat double, _zlon double")
    pts = [(i, lat, lon) for i, (lat, lon) in enumerate(
        [(89.9995, -170.0), (89.99, 10.0), (0.0, -179.9999), (0.001, 179.999), (-89.905, 1.0), (10.0, 10.0)])]
    points = spark.createDataFrame(pts, "ingest_seq long, lat double, lon double")
    got = {(r["zone"], r["ingest_seq"]) for r in sp.pairs_within(
        centres, points, 2000.0, ("_zlat", "_zlon"), ("lat", "lon")).collect()}
    want = {(z, i) for z, zl, zo in centres.collect() for i, la, lo in pts if _dist(zl, zo, la, lo) <= 2000.0}
    assert got == want


def test_zone_radius_report_counts(spark, sf):
    zones = jobs.zone_catalog(spark, sf).collect()
    found = jobs.incidents(spark, sf).select("tipo_incidente", "latitud", "longitud").collect()
    want = {}
    for z in zones:
        for i in found:
            if _dist(z["lat"], z["lon"], i["latitud"], i["longitud"]) <= 1000:
                k = (z["zone"], i["tipo_incidente"])
                want[k] = want.get(k, 0) + 1
    got = {(r["zone"], r["tipo"]): r["incidents"] for r in jobs.zone_radius_report(spark, sf).collect()}
    assert got == want


def _clusters_brute(rows, d, min_size):
    parent = {r["ingest_seq"]: r["ingest_seq"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_day = {}
    for r in rows:
        by_day.setdefault(r["fecha"], []).append(r)
    for day_rows in by_day.values():
        for i, a in enumerate(day_rows):
            for b in day_rows[i + 1:]:
                if _dist(a["latitud"], a["longitud"], b["latitud"], b["longitud"]) <= d:
                    parent[find(a["ingest_seq"])] = find(b["ingest_seq"])
    groups = {}
    for r in rows:
        groups.setdefault(find(r["ingest_seq"]), []).append(r)
    out = set()
    for members in groups.values():
        if len(members) >= min_size:
            rep = min(members, key=lambda m: (m["latitud"], m["longitud"], m["tipo_incidente"]))
            out.add((rep["fecha"], rep["latitud"], rep["longitud"], rep["tipo_incidente"], len(members),
                     len({m["tipo_incidente"] for m in members})))
    return out


@pytest.mark.parametrize("d,min_size", [(300.0, 3), (900.0, 2)])
def test_clusters_equal_union_find(spark, sf, d, min_size):
    found = inc.incidents_with_seq(jobs.stored_events(spark, sf))
    rows = found.select("ingest_seq", "fecha", "latitud", "longitud", "tipo_incidente").collect()
    want = _clusters_brute(rows, d, min_size)
    got = {(r["fecha"], r["rep_lat"], r["rep_lon"], r["rep_tipo"], r["size"], r["categories"])
           for r in sp.incident_clusters(found, d, min_size).collect()}
    assert want and got == want


INCIDENT = "ingest_seq long, fecha date, tipo_incidente string, latitud double, longitud double"


@pytest.mark.parametrize("d", [0.01, 300.0, 3_000_000.0])
def test_clusters_anywhere_on_the_sphere_equal_union_find(spark, d):
    # Made-up incidents around the poles, the date line, the equator and a city, spread by about the distance.
    rng, day, step = random.Random(7), datetime.date(2026, 3, 2), max(math.degrees(d / EARTH_RADIUS_M), 1e-5)
    centres = [(90.0, 0.0), (-89.99, 50.0), (0.0, 180.0), (60.0, -180.0), (0.0, 0.0), (-33.45, -70.65)]
    rows = []
    for lat, lon in centres:
        for _ in range(60):
            y = max(-90.0, min(90.0, lat + rng.uniform(-3, 3) * step))
            x = rng.uniform(-180, 180) if abs(lat) > 89 else (lon + rng.uniform(-5, 5) * step + 180) % 360 - 180
            rows.append((len(rows), day + datetime.timedelta(rng.randrange(2)), rng.choice("AB"), y, x))
    rows += [(len(rows) + k, *r[1:]) for k, r in enumerate(rows[::9])]
    found = spark.createDataFrame(rows, INCIDENT)
    got = {(r["fecha"], r["rep_lat"], r["rep_lon"], r["rep_tipo"], r["size"], r["categories"])
           for r in sp.incident_clusters(found, d, 2).collect()}
    assert got and got == _clusters_brute(found.collect(), d, 2)


def test_unplaced_incidents_are_clusters_of_one(spark):
    # Made-up incidents without a day or a finite place; the last two share a place off the sphere.
    day, nan, inf = datetime.date(2026, 3, 2), math.nan, math.inf
    rows = [(1, None, "A", 1.0, 1.0), (2, None, "A", 1.0, 1.0), (3, day, "A", nan, 1.0), (4, day, "A", nan, 1.0),
            (5, day, "A", 1.0, inf), (6, day, "A", 1.0, inf), (7, day, "A", None, 1.0), (8, day, "A", 1.0, 1.0), (9, day, "A", 1.0, 1.0),
            (10, day, "A", 1e300, 1.0), (11, day, "A", 1e300, 1.0)]
    got = sorted(r["size"] for r in sp.incident_clusters(spark.createDataFrame(rows, INCIDENT), 300.0, 1).collect())
    assert got == [1] * 7 + [2, 2]


def test_links_of_a_crowded_place_grow_with_its_cells(spark, tmp_path):
    # Made-up incidents: 900 within some 300 m, which would be over 300,000 pairs.
    day = datetime.date(2026, 3, 2)
    found = spark.createDataFrame([(30 * i + j, day, "A", -33.45 + i * 1e-4, -70.65 + j * 1e-4) for i in range(30) for j in range(30)], INCIDENT)
    assert [r["size"] for r in sp.incident_clusters(found, work_dir=str(tmp_path / "work")).collect()] == [900]
    assert spark.read.parquet(str(tmp_path / "work/components/edges")).count() <= 900


def test_components_of_a_long_chain(spark):
    n = 200
    edges = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(1000, 1001)], "src long, dst long")
    labels = {r["v"]: r["label"] for r in sp.connected_components(edges).collect()}
    assert all(labels[i] == 0 for i in range(n + 1)) and labels[1001] == 1000


# The odd tables hold nulls, repeated rows and repeated keys.
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [("within_radius", sp.WITHIN_RADIUS_SQL),
                                      ("zone_radius_report", sp.ZONE_RADIUS_REPORT_SQL)])
def test_radius_queries_match_every_pair_sql(spark, scale, name, sql):
    folder = tables_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), duck(folder).sql(sql).df(), float_tol=1e-6)


def _plain(name):
    return "".join(c for c in unicodedata.normalize("NFD", name.strip()) if not unicodedata.combining(c)).casefold()


def test_conformed_districts_equal_a_plain_search(spark, sf):
    # Made-up places beside the landed ones: no name, far away, and a name in other case and accents.
    zones = jobs.zone_catalog(spark, sf)
    events = inc.incidents_with_seq(jobs.stored_events(spark, sf)).select("ingest_seq", "comuna", "latitud", "longitud")
    odd = spark.createDataFrame([(-1, "", -33.45, -70.65), (-2, "X", 10.0, 10.0), (-3, " nunoa", 10.0, 10.0)], events.schema)
    rows = events.unionByName(odd)
    places = zones.collect()
    want = {}
    for r in rows.collect():
        named = sorted(z["zone"] for z in places if _plain(r["comuna"]) and _plain(z["zone"]) == _plain(r["comuna"]))
        near = min((_dist(r["latitud"], r["longitud"], z["lat"], z["lon"]), z["zone"]) for z in places)
        want[r["ingest_seq"]] = (named[0], "name", None) if named else (
            (near[1], "nearest", pytest.approx(near[0], abs=1e-5)) if near[0] <= 25_000 else (None, "none", None))
    got = {r["ingest_seq"]: (r["district"], r["method"], r["distance_m"]) for r in sp.conform_districts(rows, zones).collect()}
    assert got == want and {m for _, m, _ in got.values()} == {"name", "nearest", "none"}
