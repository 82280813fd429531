"""How far incidents lie from police stations: the assigned one and the nearest one.

The assigned station joins on the area number against a broadcast station list whose size
is checked first. The nearest station needs no join at all: the checked station list
becomes literals in the plan and every point takes the closest entry
(:mod:`blotter.operators.nearest`), so incidents are never shuffled to meet stations and
never paired with all of them in a join. Aggregate analyses first count incidents per
distinct point, so the search runs once per point rather than once per incident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import year_of
from blotter.functions.geo import haversine_km
from blotter.functions.text import whole_number
from blotter.operators.joins import bounded_broadcast, join_anti, join_assigned_site
from blotter.operators.nearest import nearest_site
from blotter.plans.common import (HAVERSINE_SQL, LOCATED_SQL, count_as, is_firearm,
                                  located, reference_sql)
from blotter.sources.ingest import incidents, typed_stations
from blotter.sources.readers import RawTables

POPULATIONS = ("firearm", "weapon", "all")


def station_sites(stations: DataFrame) -> DataFrame:
    """Typed stations reduced to what a distance needs: precinct, division and the point."""
    return stations.select("precinct", "division", "lat", "lon")


def with_assigned_station(df: DataFrame, stations: DataFrame, how: str = "inner") -> DataFrame:
    """Rows with ``assigned_precinct``, ``assigned_division`` and ``assigned_distance_km``.

    With ``how="inner"`` a row whose area matches no station drops.
    """
    sites = station_sites(stations).select(
        F.col("precinct").alias("assigned_precinct"),
        F.col("division").alias("assigned_division"),
        F.col("lat").alias("_site_lat"), F.col("lon").alias("_site_lon"))
    joined = join_assigned_site(df, sites, site_key="assigned_precinct", how=how)
    return (joined.withColumn("assigned_distance_km",
                              haversine_km("lat", "lon", "_site_lat", "_site_lon"))
            .drop("_site_lat", "_site_lon"))


def with_nearest_station(df: DataFrame, stations: DataFrame,
                         distinct_points: bool = False) -> DataFrame:
    """Rows with ``nearest_precinct``, ``nearest_division`` and ``nearest_distance_km``;
    ties go to the lower precinct, stations without coordinates are ignored.

    ``distinct_points`` says the rows are already one per point (and key), so few that the
    compact search formulation is cheaper than compiling the per-site one.
    """
    return nearest_site(df, station_sites(stations), key="precinct", carry=("division",),
                        prefix="nearest_", unrolled=False if distinct_points else None)


def _population(df: DataFrame, population: str) -> DataFrame:
    if population not in POPULATIONS:
        raise ValueError(f"population must be one of {POPULATIONS}")
    df = located(df)
    if population == "firearm":
        return df.where(is_firearm())
    if population == "weapon":
        return df.where(F.col("weapon_used_cd").isNotNull())
    return df


def points_with_counts(rows: DataFrame, keys=()) -> DataFrame:
    """Rows counted per exact point and ``keys``: ``lat, lon, *keys, n``.

    Every incident at a point has the same nearest station and distance, so the nearest
    search runs once per distinct point (and key) instead of once per incident. Partial
    aggregation collapses repeated points on the map side, which also turns a point that
    holds a large share of all incidents into one row per task.
    """
    return rows.groupBy("lat", "lon", *keys).agg(count_as("n"))


def weighted_mean(value: str, weight: str = "n"):
    return F.sum(F.col(value) * F.col(weight)) / F.sum(weight)


def distance_summary(incidents_df: DataFrame, stations: DataFrame, population: str,
                     station: str, by: str) -> DataFrame:
    """Mean distance (rounded half-up to 3 decimals) and incident count.

    ``population``: ``firearm`` (codes 100-199), ``weapon`` (any code) or ``all`` located
    incidents. ``station``: ``assigned`` (by area number; unmatched areas drop) or
    ``nearest``. ``by``: ``year`` of occurrence or station ``division``.

    The assigned distance is one haversine per incident after a broadcast join. The nearest
    station is searched once per distinct point (and year), and the mean is the
    count-weighted mean over points, which equals the mean over incidents.
    """
    if by not in ("year", "division"):
        raise ValueError("by must be 'year' or 'division'")
    rows = _population(incidents_df, population)
    if station == "assigned":
        rows = with_assigned_station(rows, stations)
        key = (year_of("date_occ").alias("year") if by == "year"
               else F.col("assigned_division").alias("division"))
        out = rows.groupBy(key).agg(
            F.round(F.avg("assigned_distance_km"), 3).alias("avg_distance_km"), count_as())
    elif station == "nearest":
        keys = [year_of("date_occ").alias("year")] if by == "year" else []
        points = with_nearest_station(points_with_counts(rows, keys), stations,
                                      distinct_points=True).where(
            F.col("nearest_distance_km").isNotNull())
        key = F.col("year") if by == "year" else F.col("nearest_division").alias("division")
        out = points.groupBy(key).agg(
            F.round(weighted_mean("nearest_distance_km"), 3).alias("avg_distance_km"),
            F.sum("n").cast("bigint").alias("incident_count"))
    else:
        raise ValueError("station must be 'assigned' or 'nearest'")
    order = ([F.col("year")] if by == "year"
             else [F.col("incident_count").desc(), F.col("division")])
    return out.orderBy(*order)


_COLUMNS = ["date_occ", "area", "weapon_used_cd", "lat", "lon"]


def _inputs(spark: SparkSession, folder: str, columns=_COLUMNS):
    raw = RawTables(spark, folder)
    return incidents(raw, columns), typed_stations(raw.stations)


def run_assigned_distance_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, firearm incidents and their mean distance to the station of their area."""
    return distance_summary(*_inputs(spark, folder), "firearm", "assigned", "year")


def run_assigned_distance_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """Per assigned station, incidents with any weapon and their mean distance to it."""
    return distance_summary(*_inputs(spark, folder), "weapon", "assigned", "division")


def run_nearest_distance_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, firearm incidents and their mean distance to the nearest station."""
    return distance_summary(*_inputs(spark, folder), "firearm", "nearest", "year")


def run_nearest_distance_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """Per nearest station, incidents with any weapon and their mean distance to it."""
    return distance_summary(*_inputs(spark, folder), "weapon", "nearest", "division")


_AREA_NUMBER_SQL = ("CASE WHEN regexp_full_match(trim(i.area), '[+-]?[0-9]+') "
                    "THEN TRY_CAST(trim(i.area) AS BIGINT) END")
_DIST_SQL = HAVERSINE_SQL.format(lat1="i.lat", lon1="i.lon", lat2="s.lat", lon2="s.lon")
_LOCATED_I = LOCATED_SQL.format(t="i.")

_ASSIGNED_ROWS_SQL = f"""
, rows AS (
    SELECT i.*, s.division, {_DIST_SQL} AS distance_km
    FROM incidents i JOIN stations s ON {_AREA_NUMBER_SQL} = s.precinct
    WHERE {_LOCATED_I} AND {{population}})"""

_NEAREST_ROWS_SQL = f"""
, pairs AS (
    SELECT i.dr_no, s.precinct, s.division, {_DIST_SQL} AS distance_km
    FROM incidents i CROSS JOIN stations s
    WHERE {_LOCATED_I} AND s.lat IS NOT NULL AND s.lon IS NOT NULL AND {{population}}),
nearest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dr_no
                                                ORDER BY distance_km, precinct) AS pick
                   FROM pairs) WHERE pick = 1),
rows AS (SELECT i.*, n.precinct AS nearest_precinct, n.division, n.distance_km
         FROM incidents i JOIN nearest n USING (dr_no))"""

_FIREARM_SQL = "i.weapon_used_cd BETWEEN 100 AND 199"
_WEAPON_SQL = "i.weapon_used_cd IS NOT NULL"
_BY_YEAR_SQL = """
SELECT CAST(year(date_occ) AS BIGINT) AS year, round(avg(distance_km), 3) AS avg_distance_km,
       count(*) AS incident_count
FROM rows GROUP BY 1 ORDER BY 1"""
_BY_DIVISION_SQL = """
SELECT division, round(avg(distance_km), 3) AS avg_distance_km, count(*) AS incident_count
FROM rows GROUP BY 1 ORDER BY incident_count DESC, division"""

ASSIGNED_DISTANCE_BY_YEAR_SQL = reference_sql(
    _ASSIGNED_ROWS_SQL.format(population=_FIREARM_SQL) + _BY_YEAR_SQL)
ASSIGNED_DISTANCE_BY_DIVISION_SQL = reference_sql(
    _ASSIGNED_ROWS_SQL.format(population=_WEAPON_SQL) + _BY_DIVISION_SQL)
NEAREST_DISTANCE_BY_YEAR_SQL = reference_sql(
    _NEAREST_ROWS_SQL.format(population=_FIREARM_SQL) + _BY_YEAR_SQL)
NEAREST_DISTANCE_BY_DIVISION_SQL = reference_sql(
    _NEAREST_ROWS_SQL.format(population=_WEAPON_SQL) + _BY_DIVISION_SQL)


def station_workload_by_year(incidents_df: DataFrame, stations: DataFrame) -> DataFrame:
    """Per assigned station and year: all located incidents and their mean distance."""
    rows = with_assigned_station(located(incidents_df), stations)
    return (rows.groupBy(F.col("assigned_division").alias("division"),
                         year_of("date_occ").alias("year"))
            .agg(count_as(),
                 F.round(F.avg("assigned_distance_km"), 3).alias("avg_distance_km"))
            .orderBy("division", "year"))


def run_station_workload_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return station_workload_by_year(*_inputs(spark, folder, ["date_occ", "area", "lat", "lon"]))


STATION_WORKLOAD_BY_YEAR_SQL = reference_sql(
    _ASSIGNED_ROWS_SQL.format(population="TRUE") + """
SELECT division, CAST(year(date_occ) AS BIGINT) AS year, count(*) AS incident_count,
       round(avg(distance_km), 3) AS avg_distance_km
FROM rows GROUP BY 1, 2 ORDER BY 1, 2""")


def station_mismatch_by_division(incidents_df: DataFrame, stations: DataFrame) -> DataFrame:
    """Per assigned station: located incidents, how many lie nearer to another station, and
    that share. Incidents are counted per area and point before the station lookups."""
    points = located(incidents_df).groupBy("area", "lat", "lon").agg(count_as("n"))
    rows = with_nearest_station(with_assigned_station(points, stations), stations,
                                distinct_points=True)
    mismatch = F.coalesce(F.col("nearest_precinct") != F.col("assigned_precinct"),
                          F.lit(False))
    out = (rows.groupBy(F.col("assigned_division").alias("division"))
           .agg(F.sum("n").cast("bigint").alias("incident_count"),
                F.coalesce(F.sum(F.when(mismatch, F.col("n"))), F.lit(0)).cast("bigint")
                .alias("mismatch_count"))
           .withColumn("mismatch_share",
                       (F.col("mismatch_count") / F.col("incident_count")).cast("double")))
    return out.orderBy(F.col("mismatch_share").desc(), F.col("division"))


def run_station_mismatch_by_division(spark: SparkSession, folder: str) -> DataFrame:
    return station_mismatch_by_division(*_inputs(spark, folder, ["area", "lat", "lon"]))


STATION_MISMATCH_BY_DIVISION_SQL = reference_sql(
    _NEAREST_ROWS_SQL.format(population="TRUE") + f"""
, assigned AS (SELECT r.*, s.precinct AS assigned_precinct, s.division AS assigned_division
               FROM rows r JOIN stations s
                 ON {_AREA_NUMBER_SQL.replace('i.area', 'r.area')} = s.precinct)
SELECT assigned_division AS division, count(*) AS incident_count,
       count(*) FILTER (WHERE nearest_precinct <> assigned_precinct) AS mismatch_count,
       (count(*) FILTER (WHERE nearest_precinct <> assigned_precinct))::DOUBLE / count(*)
           AS mismatch_share
FROM assigned GROUP BY 1 ORDER BY mismatch_share DESC, division""")


def far_from_station_incidents(incidents_df: DataFrame, stations: DataFrame,
                               radius_km: float = 5.0) -> DataFrame:
    """Located incidents whose nearest station is more than ``radius_km`` away.

    The nearest station is searched once per distinct point; only the far points are then
    joined back to the incidents standing on them.
    """
    rows = located(incidents_df).select("dr_no", "lat", "lon")
    points = rows.select("lat", "lon").distinct()
    far = (with_nearest_station(points, stations, distinct_points=True)
           .where(F.col("nearest_distance_km") > radius_km)
           .select("lat", "lon", "nearest_precinct",
                   F.col("nearest_distance_km").alias("distance_km")))
    return rows.join(far, ["lat", "lon"]).select("dr_no", "nearest_precinct", "distance_km")


def run_far_from_station_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return far_from_station_incidents(*_inputs(spark, folder, ["dr_no", "lat", "lon"]))


FAR_FROM_STATION_INCIDENTS_SQL = reference_sql(
    _NEAREST_ROWS_SQL.format(population="TRUE") + """
SELECT dr_no, nearest_precinct, distance_km FROM rows WHERE distance_km > 5.0""")


def nearest_distance_histogram(incidents_df: DataFrame, stations: DataFrame,
                               band_km: float = 0.5) -> DataFrame:
    """Per nearest station, located incidents counted in distance bands of ``band_km``."""
    points = with_nearest_station(points_with_counts(located(incidents_df)), stations,
                                  distinct_points=True).where(
        F.col("nearest_distance_km").isNotNull())
    band = (F.floor(F.col("nearest_distance_km") / band_km) * band_km).cast("double")
    return (points.groupBy(F.col("nearest_division").alias("division"),
                           band.alias("bin_start_km"))
            .agg(F.sum("n").cast("bigint").alias("incident_count"))
            .orderBy("division", "bin_start_km"))


def run_nearest_distance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_distance_histogram(*_inputs(spark, folder, ["lat", "lon"]))


NEAREST_DISTANCE_HISTOGRAM_SQL = reference_sql(
    _NEAREST_ROWS_SQL.format(population="TRUE") + """
SELECT division, CAST(floor(distance_km / 0.5) * 0.5 AS DOUBLE) AS bin_start_km,
       count(*) AS incident_count
FROM rows GROUP BY 1, 2 ORDER BY 1, 2""")


def areas_without_station(incidents_df: DataFrame, stations: DataFrame) -> DataFrame:
    """Areas of incidents that match no station by number, with their incident counts.

    Incidents are counted per area first, so the anti join sees one row per area.
    """
    per_area = incidents_df.groupBy("area").agg(count_as())
    keyed = per_area.withColumn("_area_number", whole_number("area"))
    precincts = bounded_broadcast(
        stations.where(F.col("precinct").isNotNull())
        .select(F.col("precinct").alias("_area_number")).distinct())
    return (join_anti(keyed, precincts, "_area_number").drop("_area_number")
            .orderBy(F.col("incident_count").desc(), F.col("area")))


def run_areas_without_station(spark: SparkSession, folder: str) -> DataFrame:
    return areas_without_station(*_inputs(spark, folder, ["area"]))


AREAS_WITHOUT_STATION_SQL = reference_sql(f"""
SELECT i.area, count(*) AS incident_count FROM incidents i
WHERE {_AREA_NUMBER_SQL} IS NULL
   OR {_AREA_NUMBER_SQL} NOT IN (SELECT precinct FROM stations WHERE precinct IS NOT NULL)
GROUP BY 1 ORDER BY incident_count DESC, area""")


def approx_distance_quantiles_by_division(incidents_df: DataFrame, stations: DataFrame,
                                          accuracy: int = 10_000) -> DataFrame:
    """Per nearest station: exact count and approximate median and 90th percentile distance.

    ``percentile_approx`` keeps a mergeable sketch per group, so each division's quantiles
    come from partial sketches rather than from its distances gathered in one place. The
    rank error is at most ``1 / accuracy`` of the group size, and each result is one of the
    group's own distances.
    """
    rows = with_nearest_station(_population(incidents_df, "weapon"), stations).where(
        F.col("nearest_distance_km").isNotNull())
    q = F.percentile_approx("nearest_distance_km", [0.5, 0.9], accuracy)
    return (rows.groupBy(F.col("nearest_division").alias("division"))
            .agg(count_as(), q.alias("_q"))
            .select("division", "incident_count", F.col("_q")[0].alias("p50_km"),
                    F.col("_q")[1].alias("p90_km"))
            .orderBy("division"))


def run_approx_distance_quantiles_by_division(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distance_quantiles_by_division(
        *_inputs(spark, folder, ["weapon_used_cd", "lat", "lon"]))
