"""Questions answered as SQL text over named DataFrames.

Teams that prefer SQL can name the typed tables and query them with chained CTEs; Spark
parses the text into the same logical plan the DataFrame versions build, so the physical
plans and their pushdowns are the same. DataFrames are passed by name to ``spark.sql``
rather than registered as session-wide views, so concurrent jobs cannot clash on names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.geo import register_sql_functions
from blotter.operators.joins import bounded_broadcast
from blotter.sources.ingest import incidents, typed_stations
from blotter.sources.readers import RawTables

PEAK_MONTHS_TEXT = """
WITH counts AS (
    SELECT CAST(year(date_occ) AS BIGINT) AS year, CAST(month(date_occ) AS BIGINT) AS month,
           count(*) AS incident_count
    FROM {incidents}
    GROUP BY 1, 2),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY year ORDER BY incident_count DESC) AS month_rank
    FROM counts)
SELECT year, month, incident_count, CAST(month_rank AS BIGINT) AS month_rank
FROM ranked
WHERE month_rank <= {n}
ORDER BY year, month_rank, month
"""

ASSIGNED_DISTANCE_BY_YEAR_TEXT = """
WITH located AS (
    SELECT date_occ, lat, lon,
           CASE WHEN trim(area) RLIKE '^[+-]?[0-9]+$' THEN TRY_CAST(trim(area) AS BIGINT) END
               AS area_number
    FROM {incidents}
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0
      AND weapon_used_cd BETWEEN 100 AND 199)
SELECT CAST(year(l.date_occ) AS BIGINT) AS year,
       round(avg(haversine_km(l.lat, l.lon, s.lat, s.lon)), 3) AS avg_distance_km,
       count(*) AS incident_count
FROM located l JOIN {stations} s ON l.area_number = s.precinct
GROUP BY 1
ORDER BY 1
"""


def peak_months_sql(spark: SparkSession, incidents_df: DataFrame, n: int = 3) -> DataFrame:
    """Busiest months per year, ties kept, written as SQL over the incident table."""
    return spark.sql(PEAK_MONTHS_TEXT, incidents=incidents_df, n=int(n))


def assigned_distance_by_year_sql(spark: SparkSession, incidents_df: DataFrame,
                                  stations: DataFrame) -> DataFrame:
    """Firearm incidents per year and their mean distance to the station of their area,
    written as SQL calling the session function ``haversine_km``."""
    register_sql_functions(spark)
    return spark.sql(ASSIGNED_DISTANCE_BY_YEAR_TEXT, incidents=incidents_df,
                     stations=bounded_broadcast(stations))


def run_peak_months_sql(spark: SparkSession, folder: str) -> DataFrame:
    return peak_months_sql(spark, incidents(RawTables(spark, folder), ["date_occ"]))


def run_assigned_distance_by_year_sql(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return assigned_distance_by_year_sql(
        spark, incidents(raw, ["date_occ", "area", "weapon_used_cd", "lat", "lon"]),
        typed_stations(raw.stations))
