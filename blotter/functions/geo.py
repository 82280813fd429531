"""Great-circle distance and point predicates as native expressions."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_term(lat1: Column | str, lon1: Column | str, lat2: Column | str,
                   lon2: Column | str) -> Column:
    """h = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2) for two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    l1, l2 = F.radians(_col(lon1)), F.radians(_col(lon2))
    return (F.pow(F.sin((p2 - p1) / 2), 2)
            + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2))


def distance_from_term(h: Column | str, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance 2R·atan2(√h, √(1−h)) from a haversine term.

    Rounding can push h a hair outside [0, 1], so it is clamped. The clamp uses ``least``
    and ``greatest``, which keep the generated code small (a ``CASE`` per distance makes
    wide expressions too large for the JVM to compile); since both skip NULLs, a NULL term
    is kept NULL explicitly rather than turned into a made-up distance.
    """
    h = _col(h)
    clamped = F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))
    distance = F.lit(2.0 * radius_km) * F.atan2(F.sqrt(clamped), F.sqrt(F.lit(1.0) - clamped))
    return F.when(h.isNotNull(), distance)


def haversine_km(lat1: Column | str, lon1: Column | str, lat2: Column | str,
                 lon2: Column | str, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees.

    With h = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2), the distance is 2R·atan2(√h, √(1−h)).
    A NULL coordinate gives NULL.
    """
    return distance_from_term(haversine_term(lat1, lon1, lat2, lon2), radius_km)


def is_located(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """True for a usable point: both coordinates present and neither is the 0 placeholder."""
    la, lo = _col(lat), _col(lon)
    return F.coalesce(la.isNotNull() & lo.isNotNull() & (la != 0) & (lo != 0), F.lit(False))


# SQL functions whose bodies are native expressions: Spark inlines them into the plan, so they
# run in generated code like built-ins, with no Python worker involved.
HAVERSINE_SQL = [
    """CREATE OR REPLACE TEMPORARY FUNCTION haversine_term(lat1 DOUBLE, lon1 DOUBLE,
                                                          lat2 DOUBLE, lon2 DOUBLE)
       RETURNS DOUBLE
       RETURN pow(sin((radians(lat2) - radians(lat1)) / 2), 2)
              + cos(radians(lat1)) * cos(radians(lat2))
                * pow(sin((radians(lon2) - radians(lon1)) / 2), 2)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION unit_clamp(x DOUBLE)
       RETURNS DOUBLE
       RETURN CASE WHEN x > 1.0 THEN 1.0 WHEN x < 0.0 THEN 0.0 ELSE x END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION haversine_km(lat1 DOUBLE, lon1 DOUBLE,
                                                        lat2 DOUBLE, lon2 DOUBLE)
       RETURNS DOUBLE
       RETURN 2.0 * {radius} * atan2(
           sqrt(unit_clamp(haversine_term(lat1, lon1, lat2, lon2))),
           sqrt(1.0 - unit_clamp(haversine_term(lat1, lon1, lat2, lon2))))""",
]


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``haversine_km(lat1, lon1, lat2, lon2)`` callable from SQL in this session."""
    for statement in HAVERSINE_SQL:
        spark.sql(statement.format(radius=EARTH_RADIUS_KM))
