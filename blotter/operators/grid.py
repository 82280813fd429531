"""Exact distance-bounded searches between point sets as equi-joins on grid cells.

Both point sets are keyed by square cells. A searching point with a radius ``r`` km is copied
into every cell of a box that provably contains its whole disc of radius ``r`` (great-circle
distance on a sphere of radius 6371 km), so joining on the cell key yields a superset of the
pairs within ``r``, which a distance filter then makes exact.

Cells come in sizes that double from ``cell_deg`` up to the whole globe. Each searching point
uses the size that fits its own box, so it takes 25 cells at most whatever its radius; the
other points are keyed once in every size.

Box bounds, for a point at latitude φ and radius r (angular radius a = r / R):

* latitude: any point within r lies within a radians of latitude, since distance is at
  least R·|Δφ|;
* longitude: with φmax the largest |latitude| in the box, every point within r has
  |Δλ| ≤ 2·asin(min(1, sin(a/2) / cos φmax)), from h ≥ cos φ1 · cos φ2 · sin²(Δλ/2). A box
  that crosses ±180° goes on at the other side.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import EARTH_RADIUS_KM, haversine_km

DEFAULT_CELL_DEG = 0.02


#: Added to boxes, in degrees, so that rounding cannot put a point into a cell beside them.
MARGIN_DEG = 1e-9


def _size(level: Column, cell_deg: float) -> Column:
    return F.lit(cell_deg) * F.pow(F.lit(2.0), level)


def _in_range(lon: Column) -> Column:
    """The longitude between -180 and 180 degrees."""
    return F.pmod(lon + 180.0, F.lit(360.0)) - 180.0


def _cell(level: Column, cy: Column, cx: Column) -> Column:
    return F.struct(level.cast("int").alias("level"), cy.alias("cy"), cx.alias("cx"))


def cells_of(lat: Column, lon: Column, cell_deg: float) -> Column:
    """Array of the cells that hold a point, one of each size."""
    levels = range(math.ceil(math.log2(360.0 / cell_deg)) + 1)
    return F.array(*[_cell(F.lit(level), F.floor(lat / (cell_deg * 2.0 ** level)),
                           F.floor(_in_range(lon) / (cell_deg * 2.0 ** level)))
                     for level in levels])


def disc_cells(lat: Column, lon: Column, radius_km: Column, cell_deg: float) -> Column:
    """Array of the cells of a box containing the disc of ``radius_km`` around the point."""
    a = F.least(radius_km / F.lit(EARTH_RADIUS_KM), F.lit(math.pi))
    dlat = F.degrees(a) + MARGIN_DEG
    phi_max = F.least(F.abs(lat) + dlat, F.lit(89.999999))
    ratio = F.sin(a / 2) / F.cos(F.radians(phi_max))
    dlon = F.when((ratio >= 1) | (a >= math.pi / 2), F.lit(180.0)).otherwise(
        F.degrees(2 * F.asin(ratio)) + MARGIN_DEG)
    level = F.greatest(F.lit(0.0), F.ceil(F.log2(F.greatest(dlat, dlon) / (2 * cell_deg))) + F.lit(0.0))
    size = _size(level, cell_deg)

    def steps(low: Column, high: Column) -> Column:
        return F.when(low <= high, F.sequence(F.floor(low / size), F.floor(high / size))
                      ).otherwise(F.array().cast("array<bigint>"))

    columns = F.array_distinct(F.concat(*[
        steps(F.greatest(_in_range(lon) - dlon + turn, F.lit(-180.0)),
              F.least(_in_range(lon) + dlon + turn, F.lit(180.0))) for turn in (-360.0, 0.0, 360.0)]))
    return F.flatten(F.transform(steps(lat - dlat, lat + dlat), lambda y: F.transform(
        columns, lambda x: _cell(level, y, x))))


def pairs_within(searchers: DataFrame, targets: DataFrame, radius_col: str,
                 cell_deg: float = DEFAULT_CELL_DEG, s_prefix: str = "s_",
                 t_prefix: str = "t_") -> DataFrame:
    """All (searcher, target) pairs at distance strictly below the searcher's radius.

    ``searchers`` has ``lat, lon, <radius_col>`` and any other columns; ``targets`` has
    ``lat, lon`` and any other columns. Output columns are prefixed by side, plus
    ``distance_km``.
    """
    s = searchers.select(*[F.col(c).alias(s_prefix + c) for c in searchers.columns])
    t = targets.select(*[F.col(c).alias(t_prefix + c) for c in targets.columns])
    s_lat, s_lon = F.col(s_prefix + "lat"), F.col(s_prefix + "lon")
    t_lat, t_lon = F.col(t_prefix + "lat"), F.col(t_prefix + "lon")
    s = s.withColumn("_cell", F.explode(disc_cells(s_lat, s_lon,
                                                    F.col(s_prefix + radius_col), cell_deg)))
    t = t.withColumn("_cell", F.explode(cells_of(t_lat, t_lon, cell_deg)))
    joined = s.join(t, "_cell").drop("_cell")
    dist = haversine_km(s_lat, s_lon, t_lat, t_lon)
    return (joined.withColumn("distance_km", dist)
            .where(F.col("distance_km") < F.col(s_prefix + radius_col)))


def nearest_site_by_grid(points: DataFrame, sites: DataFrame, key: str = "precinct",
                         carry=(), prefix: str = "nearest_", lat: str = "lat",
                         lon: str = "lon", cell_deg: float = DEFAULT_CELL_DEG,
                         first_radius_km: float = 2.0) -> DataFrame:
    """Nearest site per point for site lists too large to inline, by widening searches.

    Distinct points search within a radius; those that find a site there have found their
    nearest (anything outside is farther), the rest search again with twice the radius, up
    to half the Earth's circumference. Ties go to the lower ``key``. The result is joined
    back to ``points`` by coordinates, so each distinct point is searched once.
    """
    carry = tuple(carry)
    distinct_points = (points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
                       .select(F.col(lat).alias("lat"), F.col(lon).alias("lon")).distinct())
    targets = (sites.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
               .select("lat", "lon", key, *carry))
    pending = distinct_points.checkpoint(eager=True)
    found = None
    radius = first_radius_km
    limit = math.pi * EARTH_RADIUS_KM
    while True:
        searching = pending.withColumn("radius_km", F.lit(float(radius)))
        pairs = pairs_within(searching, targets, "radius_km", cell_deg)
        best = pairs.groupBy("s_lat", "s_lon").agg(F.min(F.struct(
            F.col("distance_km"), F.col("t_" + key).alias(key),
            *[F.col("t_" + c).alias(c) for c in carry])).alias("_best"))
        best = best.select(F.col("s_lat").alias("lat"), F.col("s_lon").alias("lon"),
                           "_best").checkpoint(eager=True)
        found = best if found is None else found.unionByName(best)
        pending = pending.join(best.select("lat", "lon"), ["lat", "lon"], "left_anti") \
            .checkpoint(eager=True)
        if radius > limit or pending.isEmpty():
            break
        radius *= 2
    renamed = found.select(
        F.col("lat").alias("_nlat"), F.col("lon").alias("_nlon"),
        F.col("_best")[key].alias(f"{prefix}{key}"),
        *[F.col("_best")[c].alias(f"{prefix}{c}") for c in carry],
        F.col("_best")["distance_km"].alias(f"{prefix}distance_km"))
    joined = points.join(renamed, (F.col(lat) == F.col("_nlat")) & (F.col(lon) == F.col("_nlon")),
                         "left")
    return joined.drop("_nlat", "_nlon")
