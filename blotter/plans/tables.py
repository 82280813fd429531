"""Jobs that store tables: the typed inputs, the merged incident table, its in-place update
from a newer extract, and the enriched incident fact table.

Each ``run_*`` job writes under a fresh folder of the session's checkpoint directory and
returns the stored table read back, so the result is what a later job would read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.clock import day_segment
from blotter.functions.dates import month_of, year_of
from blotter.functions.geo import is_located
from blotter.functions.labels import descent_label
from blotter.operators.joins import bounded_broadcast
from blotter.plans.common import (DAY_SEGMENT_SQL, DESCENT_SQL, HAVERSINE_SQL, LOCATED_SQL,
                                  reference_sql)
from blotter.plans.income import MAX_ZIPS
from blotter.plans.stations import with_assigned_station, with_nearest_station
from blotter.session import scratch_path
from blotter.sources import schemas as S
from blotter.sources.batches import next_batch
from blotter.sources.ingest import (SOURCE_RANK, add_incidents, incidents, ingest_incidents, ingest_lookup,
                                    merge_extracts, merged_batches, typed_geocodes, typed_income,
                                    typed_stations, zip_incomes)
from blotter.sources.readers import RawTables
from blotter.sources.sinks import write_new_table


def run_ingest_incidents(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    target = scratch_path(spark, "incidents")
    ingest_incidents(raw.history, raw.recent, target)
    return spark.read.parquet(target)


INGEST_INCIDENTS_SQL = reference_sql("SELECT * FROM incidents")


def _ingest(spark: SparkSession, typed: DataFrame, label: str) -> DataFrame:
    target = scratch_path(spark, label)
    ingest_lookup(typed, target)
    return spark.read.parquet(target)


def run_ingest_geocodes(spark: SparkSession, folder: str) -> DataFrame:
    """Store the typed reverse-geocoding table (fails if the target exists)."""
    return _ingest(spark, typed_geocodes(RawTables(spark, folder).geocodes), "geocodes")


def run_ingest_income(spark: SparkSession, folder: str) -> DataFrame:
    """Store the typed ZIP income table with incomes parsed from currency text."""
    return _ingest(spark, typed_income(RawTables(spark, folder).income), "income")


def run_ingest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Store the typed police station table."""
    return _ingest(spark, typed_stations(RawTables(spark, folder).stations), "stations")


INGEST_GEOCODES_SQL = reference_sql("SELECT lat, lon, zipcode FROM geocodes")
INGEST_INCOME_SQL = reference_sql("SELECT zip_code, community, income_text, income FROM income")
INGEST_STATIONS_SQL = reference_sql(
    "SELECT fid, precinct, division, lat, lon, location FROM stations")


def merge_incidents(target: str, updates: DataFrame) -> None:
    """Merge ``updates`` (one row per report number, dates parsed) into the stored table: each
    report number they hold replaces the stored row, new ones are inserted.

    Only the updates are written; the later of two writes wins by its lower rank. A stop at any
    moment leaves the table before or after the merge, and merging the same updates again
    leaves the same rows.
    """
    spark, added = updates.sparkSession, False
    if not next_batch(spark, target):
        raise ValueError(f"{target} holds no stored incident table")
    while not added:  # another writer may take the number first
        number = next_batch(spark, target)
        added = add_incidents(updates.withColumn(SOURCE_RANK, F.lit(-number)), target, number)


def incident_upsert(history: DataFrame, recent: DataFrame, target: str) -> DataFrame:
    """Store the table of the older extract (once) and merge the newer extract into it.

    Rerunning the job, or restarting it after a stop, leaves the same table: the base is
    written only if absent and the merge can be repeated.
    """
    spark = history.sparkSession
    if not next_batch(spark, target):
        add_incidents(merge_extracts(history, history.limit(0)).withColumn(SOURCE_RANK, F.lit(0)), target, 0)
    merge_incidents(target, merge_extracts(recent, recent.limit(0)))
    return merged_batches(spark, target).select(*S.INCIDENT_COLUMNS)


def run_incident_upsert(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return incident_upsert(raw.history, raw.recent, scratch_path(spark, "upsert"))


INCIDENT_UPSERT_SQL = INGEST_INCIDENTS_SQL


FACT_COLUMNS = ["dr_no", "occurred_on", "year", "month", "day_segment", "descent", "zipcode",
                "income", "assigned_precinct", "assigned_distance_km", "nearest_precinct",
                "nearest_distance_km"]


def incident_facts(incidents_df: DataFrame, geocodes: DataFrame, income: DataFrame,
                   stations: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One enriched row per incident: time parts, labels, ZIP and its income, and the
    assigned and nearest stations with distances. The incidents' columns in ``keep`` follow.

    Everything that depends only on the point is computed once per distinct incident point
    and attached with one join: the ZIP (the lowest ZIP text listed at the exact point, so
    the geocode table cannot multiply incidents) and the nearest station (searched per
    point rather than per incident). Stations are reduced to one per precinct for the
    assigned lookup. Distances and the nearest station are NULL for incidents without a
    usable point.
    """
    point_zip = (geocodes.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
                 .groupBy("lat", "lon").agg(F.min("zipcode").alias("zipcode")))
    incomes = bounded_broadcast(zip_incomes(income), MAX_ZIPS)
    one_per_precinct = (stations.where(F.col("precinct").isNotNull())
                        .groupBy("precinct")
                        .agg(F.min(F.struct("fid", "division", "lat", "lon")).alias("s"))
                        .select("precinct", "s.division", "s.lat", "s.lon"))
    own = ("dr_no", "date_occ", "time_occ", "area", "vict_descent", "lat", "lon")
    rows = incidents_df.select(*own, *(c for c in keep if c not in own))
    points = (rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
              .select("lat", "lon").distinct())
    per_point = with_nearest_station(points.join(point_zip, ["lat", "lon"], "left"), stations,
                                     distinct_points=True)
    # No explicit broadcast: the per-point table comes from the same incidents, and letting
    # adaptive execution pick the strategy keeps the merge behind them computed once.
    rows = rows.join(per_point.drop("nearest_division"), ["lat", "lon"], "left")
    rows = rows.join(incomes, rows["zipcode"] == incomes["zip_code"], "left").drop("zip_code")
    rows = with_assigned_station(rows, one_per_precinct, how="left")
    usable = is_located("lat", "lon")
    return rows.select(
        "dr_no",
        F.col("date_occ").alias("occurred_on"),
        year_of("date_occ").alias("year"),
        month_of("date_occ").alias("month"),
        day_segment("time_occ").alias("day_segment"),
        descent_label("vict_descent").alias("descent"),
        "zipcode", "income",
        "assigned_precinct",
        F.when(usable, F.col("assigned_distance_km")).alias("assigned_distance_km"),
        F.when(usable, F.col("nearest_precinct")).alias("nearest_precinct"),
        F.when(usable, F.col("nearest_distance_km")).alias("nearest_distance_km"), *keep)


def incident_fact_table(incidents_df: DataFrame, geocodes: DataFrame, income: DataFrame,
                        stations: DataFrame, target: str) -> DataFrame:
    """Write the enriched incident table as Parquet at ``target`` and return it."""
    write_new_table(incident_facts(incidents_df, geocodes, income, stations), target)
    return incidents_df.sparkSession.read.parquet(target)


def run_incident_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    columns = ["dr_no", "date_occ", "time_occ", "area", "vict_descent", "lat", "lon"]
    return incident_fact_table(incidents(raw, columns), typed_geocodes(raw.geocodes),
                               typed_income(raw.income), typed_stations(raw.stations),
                               scratch_path(spark, "facts"))


_NEAREST_ANY_SQL = HAVERSINE_SQL.format(lat1="i.lat", lon1="i.lon", lat2="s.lat", lon2="s.lon")
INCIDENT_FACT_TABLE_SQL = reference_sql(f"""
, point_zip AS (SELECT lat, lon, min(zipcode) AS zipcode FROM geocodes
                WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY lat, lon),
zip_income AS (SELECT zip_code, max(income) AS income FROM income
               WHERE income IS NOT NULL GROUP BY zip_code),
one_station AS (SELECT precinct, arg_min(division, fid) AS division, arg_min(lat, fid) AS lat,
                       arg_min(lon, fid) AS lon
                FROM stations WHERE precinct IS NOT NULL GROUP BY precinct),
nearest AS (
    SELECT dr_no, precinct, distance_km FROM (
        SELECT i.dr_no, s.precinct, {_NEAREST_ANY_SQL} AS distance_km,
               row_number() OVER (PARTITION BY i.dr_no ORDER BY {_NEAREST_ANY_SQL}, s.precinct) AS pick
        FROM incidents i CROSS JOIN stations s
        WHERE {LOCATED_SQL.format(t='i.')} AND s.lat IS NOT NULL AND s.lon IS NOT NULL)
    WHERE pick = 1)
SELECT i.dr_no, i.date_occ AS occurred_on, CAST(year(i.date_occ) AS BIGINT) AS year,
       CAST(month(i.date_occ) AS BIGINT) AS month,
       {DAY_SEGMENT_SQL.format(c='i.time_occ')} AS day_segment,
       {DESCENT_SQL.format(c='i.vict_descent')} AS descent,
       pz.zipcode, zi.income, a.precinct AS assigned_precinct,
       CASE WHEN {LOCATED_SQL.format(t='i.')}
            THEN {HAVERSINE_SQL.format(lat1='i.lat', lon1='i.lon', lat2='a.lat', lon2='a.lon')}
       END AS assigned_distance_km,
       n.precinct AS nearest_precinct, n.distance_km AS nearest_distance_km
FROM incidents i
LEFT JOIN point_zip pz ON i.lat = pz.lat AND i.lon = pz.lon
LEFT JOIN zip_income zi ON pz.zipcode = zi.zip_code
LEFT JOIN one_station a ON (CASE WHEN regexp_full_match(trim(i.area), '[+-]?[0-9]+')
                                 THEN TRY_CAST(trim(i.area) AS BIGINT) END) = a.precinct
LEFT JOIN nearest n ON i.dr_no = n.dr_no""")
