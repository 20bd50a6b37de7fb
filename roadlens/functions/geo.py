"""Great-circle distance and grid cells for spatial joins."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres (IUGG), the sphere all distances use.
EARTH_RADIUS_M = 6371008.8


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    half_dphi = F.radians(lat2 - lat1) / 2
    half_dlam = F.radians(lon2 - lon1) / 2
    a = F.pow(F.sin(half_dphi), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(half_dlam), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


class Grid:
    """A regular lon/lat grid whose cells are about ``radius_m`` wide in latitude.

    Points get one cell; a search circle gets every cell its bounding box
    touches, so an equi-join on the cell followed by an exact distance test
    finds every pair within the radius without comparing all pairs. The
    bounding box follows Matuschek's method: the latitude span is r/R and the
    longitude half-width is asin(sin(r/R) / cos(lat)), widened to the whole
    circle of longitude when the box reaches a pole.
    """

    def __init__(self, radius_m: float, min_cell_deg: float = 1e-4):
        cell = max(math.degrees(radius_m / EARTH_RADIUS_M), min_cell_deg)
        self.n_lat = max(1, math.ceil(180.0 / cell))
        self.n_lon = max(1, math.ceil(360.0 / cell))
        self.radius_m = float(radius_m)

    def lat_cell(self, lat: Column) -> Column:
        idx = F.floor((lat + F.lit(90.0)) * F.lit(self.n_lat / 180.0))
        return F.least(F.greatest(idx, F.lit(0)), F.lit(self.n_lat - 1)).cast("int")

    def lon_cell(self, lon: Column) -> Column:
        idx = F.floor((lon + F.lit(180.0)) * F.lit(self.n_lon / 360.0))
        return F.pmod(idx, F.lit(self.n_lon)).cast("int")

    def covering_cells(self, lat: Column, lon: Column) -> tuple[Column, Column]:
        """Arrays of lat and lon cells touched by the circle's bounding box."""
        delta = self.radius_m / EARTH_RADIUS_M
        eps = 1e-9
        dlat = F.lit(math.degrees(delta) + eps)
        lat_lo = F.greatest(lat - dlat, F.lit(-90.0))
        lat_hi = F.least(lat + dlat, F.lit(90.0))
        reaches_pole = (F.abs(lat) + dlat) >= F.lit(90.0)
        ratio = F.lit(math.sin(delta)) / F.cos(F.radians(lat))
        dlon = F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) + F.lit(eps)
        whole_circle = reaches_pole | (ratio >= F.lit(1.0)) | (dlon * 2 >= F.lit(360.0))
        lat_cells = F.sequence(self.lat_cell(lat_lo), self.lat_cell(lat_hi))
        raw_lo = F.floor((lon - dlon + F.lit(180.0)) * F.lit(self.n_lon / 360.0))
        raw_hi = F.floor((lon + dlon + F.lit(180.0)) * F.lit(self.n_lon / 360.0))
        wrapped = F.transform(F.sequence(raw_lo, raw_hi), lambda i: F.pmod(i, F.lit(self.n_lon)).cast("int"))
        lon_cells = F.when(whole_circle, F.sequence(F.lit(0), F.lit(self.n_lon - 1))).otherwise(
            F.array_distinct(wrapped))
        return lat_cells, lon_cells


class LinkedGrid:
    """A grid in whose cells any two points are at most ``distance_m`` apart.

    By the haversine formula this holds for cells whose sides are
    sqrt(2) * sin(angle / 2) for the angle that ``distance_m`` spans. Each row of
    latitude is cut into as many columns as its length needs, so cells are about
    square everywhere and few near the poles. An even number of rows puts a row's
    longest parallel on its edge.
    """

    def __init__(self, distance_m: float, least_m: float = 1e-6):
        self.angle = min(max(float(distance_m), least_m) / EARTH_RADIUS_M, math.pi)
        self.side = math.degrees(math.sqrt(2) * math.sin(self.angle / 2))
        self.height = 90.0 / math.ceil(90.0 / self.side)
        # Rows above and below a cell that hold points within the distance.
        self.rows = math.ceil(math.degrees(self.angle) / self.height + 1e-9)

    def _edges(self, row: Column) -> tuple[Column, Column]:
        return row * F.lit(self.height), (row + 1) * F.lit(self.height)

    def _columns(self, row: Column) -> Column:
        low, high = (F.abs(F.cos(F.radians(lat))) for lat in self._edges(row))
        return F.ceil(F.greatest(low, high) * F.lit(360.0 / self.side))

    def row(self, lat: Column) -> Column:
        return F.floor(lat % F.lit(360.0) / F.lit(self.height))

    def column(self, row: Column, lon: Column) -> Column:
        n = self._columns(row)
        return F.pmod(F.floor(lon % F.lit(360.0) / F.lit(360.0) * n), n)

    def columns_in_reach(self, row: Column, column: Column, other_row: Column) -> Column:
        """Array of the columns of ``other_row`` that can hold points within the distance of a cell's."""
        top = F.greatest(*[F.abs(lat) for lat in self._edges(row)])
        ratio = F.lit(math.sin(self.angle)) / F.cos(F.radians(top))
        reach = F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) / F.lit(360.0) + F.lit(1e-12)
        n, there = self._columns(row), self._columns(other_row)
        first, last = F.floor((column / n - reach) * there), F.floor(((column + 1) / n + reach) * there)
        around_pole = top + F.lit(math.degrees(self.angle) + 1e-9) >= F.lit(90.0)
        return F.when(around_pole | (last - first + 1 >= there), F.sequence(F.lit(0).cast("long"), there - 1)).otherwise(
            F.transform(F.sequence(first, last), lambda c: F.pmod(c, there)))
