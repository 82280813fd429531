"""Searches among very many points by cells of a grid: neighbours in reach, and nearest points.

Cells are squares in degrees. No two points of a cell are farther apart than its diagonal has
degrees of arc, since degrees of longitude only shrink towards the poles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geo import EARTH_RADIUS_KM, haversine_km
from blotter.sources.sinks import stored

KM_PER_DEGREE = math.pi * EARTH_RADIUS_KM / 180
#: Cell sizes of the search for nearest points, from one cell for the globe to about 150 m.
NEAREST_SIZES = [360 / 8 ** level for level in range(7)]


def columns_of(radius_km: float) -> int:
    """How many cells go round the globe so that all points of a cell lie in reach of each other."""
    return math.ceil(360 / (0.7 * radius_km / KM_PER_DEGREE))


def cell(radius_km: float, lat: str = "lat", lon: str = "lon") -> Column:
    """The cell of a point; all points of it are within ``radius_km`` of each other."""
    n = columns_of(radius_km)
    return F.struct(F.floor(F.col(lat) * n / 360).alias("y"), F.pmod(F.floor(F.col(lon) * n / 360), F.lit(n)).alias("x"))


def cells_in_reach(radius_km: float, lat: str = "lat", lon: str = "lon", cell_km: float | None = None) -> Column:
    """An array of all cells that may hold points within ``radius_km`` of a point.

    The cells are those of :func:`cell` for ``cell_km``, by default the radius. Larger cells are fewer.
    Points in reach are at most as many degrees of latitude away as the radius has, and by
    ``sin(d / 2) >= cos(highest latitude) * sin(difference in longitude / 2)`` not farther in longitude.
    """
    n, reach = columns_of(cell_km or radius_km), radius_km / KM_PER_DEGREE * (1 + 1e-9)
    highest = F.least(F.abs(F.col(lat)) + reach, F.lit(90.0))
    ratio = math.sin(math.radians(reach) / 2) / F.cos(F.radians(highest))
    aside = F.when(ratio < 1, F.degrees(2 * F.asin(ratio)) * (1 + 1e-9)).otherwise(180.0)

    def steps(at: str, by: Column) -> Column:
        return F.sequence(F.floor((F.col(at) - by) * n / 360), F.floor((F.col(at) + by) * n / 360))
    across = F.array_distinct(F.transform(steps(lon, aside), lambda x: F.pmod(x, F.lit(n))))
    return F.flatten(F.transform(steps(lat, F.lit(reach)), lambda y: F.transform(
        across, lambda x: F.struct(y.alias("y"), x.alias("x")))))


def _square(size: float, lat: str, lon: str) -> Column:
    return F.struct(F.floor(F.col(lat) / size).alias("y"), F.floor(F.col(lon) / size).alias("x"))


def nearest_points(points: DataFrame, known: DataFrame, tolerance_km: float = 0.0) -> DataFrame:
    """For each point all known points that are nearest, or at most ``tolerance_km`` farther than that.

    ``points`` has distinct lat and lon; ``known`` has lat, lon and other columns, which the result has
    with distance_km. Points stay without a row only if no point is known. Nulls are left out.

    The search descends from large cells to small ones. Each cell is known by one of its points. A
    cell whose point is farther away than the nearest such point, by more than the cell's diagonal,
    can't hold a nearest point and is dropped with all cells in it. So few known points are compared
    with a point, wherever it lies and however dense they are.
    """
    lat, lon = F.col("lat"), F.col("lon")
    located = known.where("lat IS NOT NULL AND lon IS NOT NULL")
    places = stored(located.select("lat", "lon").distinct(), "known-points")
    found = (points.where("lat IS NOT NULL AND lon IS NOT NULL").select(lat.alias("p_lat"), lon.alias("p_lon"))
             .withColumn("cell", F.struct(F.lit(None).cast("long").alias("y"), F.lit(None).cast("long").alias("x"))))
    own = Window.partitionBy("p_lat", "p_lon")
    distance = haversine_km("p_lat", "p_lon", "lat", "lon")
    outer = F.struct(F.lit(None).cast("long").alias("y"), F.lit(None).cast("long").alias("x"))
    for size in [*NEAREST_SIZES, None]:
        if size:
            level = (places.groupBy(outer.alias("outer"), _square(size, "lat", "lon").alias("inner"))
                     .agg(F.min(F.struct("lat", "lon")).alias("one"))
                     .select("outer", "inner", "one.lat", "one.lon"))
            slack = tolerance_km + size * math.sqrt(2) * KM_PER_DEGREE * (1 + 1e-9)
        else:
            level, slack = places.withColumn("outer", outer).withColumn("inner", outer), tolerance_km
        near = (found.join(level, F.col("cell").eqNullSafe(F.col("outer")))
                .withColumn("distance_km", distance)
                .withColumn("least", F.min("distance_km").over(own))
                .where(F.col("distance_km") <= F.col("least") + slack))
        found = near.select("p_lat", "p_lon", F.col("inner").alias("cell"), "lat", "lon", "distance_km")
        if size:
            found = found.drop("lat", "lon", "distance_km")
            outer = _square(size, "lat", "lon")
    return (found.drop("cell").join(located, ["lat", "lon"]).drop("lat", "lon")
            .withColumnsRenamed({"p_lat": "lat", "p_lon": "lon"}))
