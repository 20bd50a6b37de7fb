"""Radius search and proximity clustering on a sphere.

Pairs within r metres are found with a grid equi-join: each search circle is
expanded into the grid cells its bounding box touches, each point falls in
one cell, and only rows meeting in a cell are compared with the exact
great-circle distance. No query forms all pairs. Clusters chain grid cells
small enough that the incidents in one are always linked.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.geo import EARTH_RADIUS_M, Grid, LinkedGrid, haversine_m
from roadlens.functions.text import strip_unicode
from roadlens.operators.events import STORED_EVENTS_SQL
from roadlens.operators.incidents import INCIDENTS_SQL
from roadlens.session import new_run_folder

log = logging.getLogger(__name__)


def _centre_cells(centres: DataFrame, grid: Grid, lat: str, lon: str) -> DataFrame:
    lat_cells, lon_cells = grid.covering_cells(F.col(lat), F.col(lon))
    located = centres.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    return (located.withColumn("_clat", F.explode(lat_cells))
            .withColumn("_clon", F.explode(lon_cells)))


def _point_cells(points: DataFrame, grid: Grid, lat: str, lon: str) -> DataFrame:
    located = points.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull()
                            & ~F.isnan(F.col(lat)) & ~F.isnan(F.col(lon)))
    return located.withColumn("_clat", grid.lat_cell(F.col(lat))).withColumn("_clon", grid.lon_cell(F.col(lon)))


def pairs_within(centres: DataFrame, points: DataFrame, radius_m: float,
                 centre_coords: tuple[str, str], point_coords: tuple[str, str],
                 extra_keys: list[str] | None = None) -> DataFrame:
    """All (centre, point) pairs at most ``radius_m`` apart, with ``distance_m``.

    Column names of the two sides must not clash (apart from
    ``extra_keys``, which must also be equal for a pair, e.g. a day).
    The planner picks the join by the measured sizes of both sides.
    """
    grid = Grid(radius_m)
    keys = ["_clat", "_clon", *(extra_keys or [])]
    c = _centre_cells(centres, grid, *centre_coords)
    p = _point_cells(points, grid, *point_coords)
    joined = p.join(c, keys, "inner")
    dist = haversine_m(F.col(centre_coords[0]), F.col(centre_coords[1]),
                       F.col(point_coords[0]), F.col(point_coords[1]))
    return joined.withColumn("distance_m", dist).filter(F.col("distance_m") <= F.lit(float(radius_m))).drop(
        "_clat", "_clon")


def within_radius(zones: DataFrame, stored: DataFrame, radius_m: float = 500.0) -> DataFrame:
    centres = zones.select("zone", F.col("lat").alias("_zlat"), F.col("lon").alias("_zlon"))
    points = stored.select("ingest_seq", "lat", "lon")
    pairs = pairs_within(centres, points, radius_m, ("_zlat", "_zlon"), ("lat", "lon"))
    return pairs.select("zone", "ingest_seq", "distance_m")


def zone_radius_report(zones: DataFrame, incidents: DataFrame, radius_m: float = 1000.0) -> DataFrame:
    centres = zones.select("zone", F.col("lat").alias("_zlat"), F.col("lon").alias("_zlon"))
    points = incidents.select(F.col("tipo_incidente").alias("tipo"), "latitud", "longitud")
    pairs = pairs_within(centres, points, radius_m, ("_zlat", "_zlon"), ("latitud", "longitud"))
    return pairs.groupBy("zone", "tipo").agg(F.count(F.lit(1)).alias("incidents"))


def _same_name(name: str) -> Column:
    """Text that compares equal whatever its case, accents and outer white space."""
    return F.collate(strip_unicode(F.col(name)), "UNICODE_CI_AI")


def conform_districts(incidents: DataFrame, zones: DataFrame, max_km: float = 25.0) -> DataFrame:
    """One catalogued district for every incident: the zone its district text
    names, else the zone with the nearest centre within ``max_km``, else none.

    Each grid cell carries the few centres that can reach it, so an incident
    meets them as one row and the incidents are read once.
    """
    grid = Grid(max_km * 1000)
    known = zones.filter(F.col("zone").isNotNull())
    names = (known.filter(strip_unicode(F.col("zone")) != "").groupBy(_same_name("zone").alias("_name"))
             .agg(F.min("zone").alias("_named")))
    centres = (_centre_cells(known, grid, "lat", "lon").groupBy("_clat", "_clon")
               .agg(F.collect_set(F.struct("zone", "lat", "lon")).alias("_centres")))
    reach = F.transform("_centres", lambda z: F.struct(
        haversine_m(F.col("latitud"), F.col("longitud"), z["lat"], z["lon"]).alias("distance_m"), z["zone"].alias("zone")))
    nearest = F.array_min(F.filter(reach, lambda z: z["distance_m"] <= max_km * 1000))
    placed = (incidents.select("ingest_seq", "comuna", "latitud", "longitud", _same_name("comuna").alias("_name"),
                               grid.lat_cell(F.col("latitud")).alias("_clat"), grid.lon_cell(F.col("longitud")).alias("_clon"))
              .join(names, "_name", "left").join(centres, ["_clat", "_clon"], "left")
              .withColumn("_nearest", F.when(F.col("_named").isNull(), nearest)))
    return placed.select(
        "ingest_seq", "comuna", F.coalesce("_named", "_nearest.zone").alias("district"),
        F.when(F.col("_named").isNotNull(), "name").when(F.col("_nearest").isNotNull(), "nearest").otherwise("none").alias("method"),
        F.col("_nearest.distance_m").alias("distance_m"))


def _linked_cells(incidents: DataFrame, distance_m: float) -> DataFrame:
    """Incidents with the row and column (``_row``, ``_column``) of their ``LinkedGrid``
    cell, null for those that no distance links: without a day or a finite place."""
    grid = LinkedGrid(distance_m)
    placed = (F.col("fecha").isNotNull() & (F.abs("latitud") < F.lit(math.inf)) & (F.abs("longitud") < F.lit(math.inf)))
    return (incidents.withColumn("_row", F.when(placed, grid.row(F.col("latitud"))))
            .withColumn("_column", F.when(placed, grid.column(F.col("_row"), F.col("longitud")))))


def cell_links(cells: DataFrame, distance_m: float) -> DataFrame:
    """Pairs (src, dst) of same-day cells that hold incidents at most ``distance_m`` apart.

    ``cells`` has one row per day and ``LinkedGrid`` cell: its id ``cell`` and the
    distinct ``places`` (latitud, longitud) in it. A cell meets the few cells in
    reach once each, so the links grow with the cells, however many incidents they hold.
    """
    grid = LinkedGrid(distance_m)
    # Cells above and to the right are enough: reach is mutual.
    near = (cells.withColumn("_to_row", F.explode(F.sequence(F.col("_row"), F.col("_row") + grid.rows)))
            .withColumn("_to_column", F.explode(grid.columns_in_reach(F.col("_row"), F.col("_column"), F.col("_to_row"))))
            .filter((F.col("_to_row") > F.col("_row")) | (F.col("_to_column") > F.col("_column")))
            .select("fecha", F.col("_to_row").alias("_row"), F.col("_to_column").alias("_column"),
                    F.col("cell").alias("src"), F.col("places").alias("_places")))
    close = F.exists("_places", lambda a: F.exists("places", lambda b: haversine_m(
        a["latitud"], a["longitud"], b["latitud"], b["longitud"]) <= F.lit(float(distance_m))))
    return near.join(cells, ["fecha", "_row", "_column"]).filter(close).select("src", F.col("cell").alias("dst"))


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back, which cuts the
    plan (and everything Catalyst would infer from it) at this point."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(edges: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Label every vertex of ``edges`` (src, dst) with the smallest vertex id of
    its connected component.

    Parent-pointer hooking after FastSV (Zhang, Azad and Hu, 2020): with f the
    current label and gf = f[f], every edge (u, v) offers gf[v] both to u
    (aggressive hooking) and to u's parent f[u] (stochastic hooking), and every
    vertex also takes gf[u] (shortcutting). Labels only decrease, trees of
    parent pointers collapse quickly, and rounds repeat until nothing changes,
    typically a few for chains of any length. Each round's labels are written
    to a new folder under ``work_dir`` (by default a fresh folder in the shared
    checkpoint directory) and read back, so the plan stays one round long and
    a lost executor costs at most the current round.
    """
    if work_dir is None:
        work_dir = new_run_folder(edges.sparkSession, "components")
    both = _materialize(
        edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
        .unionByName(edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))), f"{work_dir}/edges")
    labels = _materialize(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("f"))
                          .withColumnRenamed("u", "x"), f"{work_dir}/labels-0")
    rounds = 0
    while True:
        rounds += 1
        parent = labels.select(F.col("x").alias("_p"), F.col("f").alias("_pf"))
        grand = labels.join(parent, F.col("f") == F.col("_p")).select("x", "f", F.col("_pf").alias("gf"))
        offers = (both.join(grand.select(F.col("x").alias("v"), F.col("gf").alias("gfv")), "v")
                  .join(labels.select(F.col("x").alias("u"), F.col("f").alias("fu")), "u"))
        to_self = offers.select(F.col("u").alias("x"), F.col("gfv").alias("c"))
        to_parent = offers.select(F.col("fu").alias("x"), F.col("gfv").alias("c"))
        shortcut = grand.select("x", F.col("gf").alias("c"))
        current = labels.select("x", F.col("f").alias("c"))
        best = (current.unionByName(shortcut).unionByName(to_self).unionByName(to_parent)
                .groupBy("x").agg(F.min("c").alias("f")))
        moved = _materialize(
            best.join(labels.select("x", F.col("f").alias("_old")), "x").withColumn(
                "_changed", F.col("f") != F.col("_old")).drop("_old"),
            f"{work_dir}/labels-{rounds}")
        changed = moved.filter(F.col("_changed")).count()
        labels = moved.drop("_changed")
        if changed == 0:
            break
    log.info("connected components converged after %d rounds", rounds)
    return labels.select(F.col("x").alias("v"), F.col("f").alias("label"))


def incident_clusters(incidents: DataFrame, distance_m: float = 300.0, min_size: int = 3,
                      work_dir: str | None = None) -> DataFrame:
    """Clusters of same-day incidents chained by links of at most ``distance_m``.

    ``incidents`` must carry a unique ``ingest_seq``. Incidents without any
    link are clusters of one. Incidents of one ``LinkedGrid`` cell are always
    linked, so whole cells are chained instead of single incidents. Incidents and
    cells are written once to ``work_dir``, so all steps read the same stored rows.
    """
    if work_dir is None:
        work_dir = new_run_folder(incidents.sparkSession, "clusters")
    found = _materialize(_linked_cells(incidents.select("ingest_seq", "fecha", "tipo_incidente", "latitud", "longitud"),
                                       distance_m), f"{work_dir}/incidents")
    key = ["fecha", "_row", "_column"]
    cells = _materialize(found.filter(F.col("_row").isNotNull()).groupBy(*key).agg(
        F.min("ingest_seq").alias("cell"), F.collect_set(F.struct("latitud", "longitud")).alias("places")), f"{work_dir}/cells")
    labels = connected_components(cell_links(cells, distance_m), f"{work_dir}/components")
    labelled = cells.join(labels, cells["cell"] == labels["v"], "left").select(*key, F.coalesce("label", "cell").alias("label"))
    members = found.join(labelled, key, "left").withColumn("label", F.coalesce(F.col("label"), F.col("ingest_seq")))
    clusters = members.groupBy("fecha", "label").agg(
        F.min(F.struct("latitud", "longitud", "tipo_incidente")).alias("_rep"),
        F.count(F.lit(1)).alias("size"),
        F.avg("latitud").alias("center_lat"),
        F.avg("longitud").alias("center_lon"),
        F.count_distinct("tipo_incidente").alias("categories"),
    ).filter(F.col("size") >= min_size)
    return clusters.select(
        "fecha", F.col("_rep.latitud").alias("rep_lat"), F.col("_rep.longitud").alias("rep_lon"),
        F.col("_rep.tipo_incidente").alias("rep_tipo"), "size", "center_lat", "center_lon", "categories")


# Reference SQL (DuckDB dialect) used by the tests: the same great-circle
# distance, tested against every (zone, point) pair of the small test tables.
def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"{2 * EARTH_RADIUS_M} * asin(least(1.0, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) "
            f"+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))")


_ZONES_SQL = "SELECT zone, TRY_CAST(lat AS DOUBLE) AS zlat, TRY_CAST(lon AS DOUBLE) AS zlon FROM zones"
WITHIN_RADIUS_SQL = f"""
SELECT zone, ingest_seq, distance_m FROM (
  SELECT z.zone, s.ingest_seq, {_haversine_sql("z.zlat", "z.zlon", "s.lat", "s.lon")} AS distance_m
  FROM ({_ZONES_SQL}) z, ({STORED_EVENTS_SQL}) s
  WHERE z.zlat IS NOT NULL AND z.zlon IS NOT NULL AND s.lat IS NOT NULL AND s.lon IS NOT NULL
    AND NOT isnan(s.lat) AND NOT isnan(s.lon))
WHERE distance_m <= 500.0
"""
ZONE_RADIUS_REPORT_SQL = f"""
SELECT zone, tipo, count(*) AS incidents FROM (
  SELECT z.zone, i.tipo_incidente AS tipo, {_haversine_sql("z.zlat", "z.zlon", "i.latitud", "i.longitud")} AS d
  FROM ({_ZONES_SQL}) z, ({INCIDENTS_SQL}) i
  WHERE z.zlat IS NOT NULL AND z.zlon IS NOT NULL AND i.latitud IS NOT NULL AND i.longitud IS NOT NULL)
WHERE d <= 1000.0
GROUP BY ALL
"""
