"""Places of incidents: blocks of a street, missing points and missing ZIP codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geo import is_located
from blotter.functions.text import stripped, whole_number
from blotter.operators.cells import nearest_points
from blotter.plans.common import HAVERSINE_SQL, LOCATED_SQL, count_as, located, reference_sql
from blotter.sources.ingest import incidents, typed_geocodes
from blotter.sources.readers import RawTables
from blotter.sources.sinks import stored

TIE_KM = 0.000001


def address(location: str = "location") -> Column:
    """An address in upper case, without white space at its ends and with single spaces inside."""
    return F.upper(F.regexp_replace(stripped(location), r"\s+", " "))


def incidents_by_street_block(incidents_df: DataFrame) -> DataFrame:
    """Incidents per area, street and block number.

    The block number is the one to nine digits that an address starts with, and the street is what
    follows. Other addresses, such as street corners, are streets without a block number.
    """
    numbered = r"^([0-9]{1,9}) (.*)$"
    placed = incidents_df.select("area", address().alias("address"))
    number = whole_number(F.regexp_extract("address", numbered, 1))
    street = F.when(number.isNull(), F.col("address")).otherwise(F.regexp_extract("address", numbered, 2))
    return (placed.groupBy("area", street.alias("street"), number.alias("block_number")).agg(count_as())
            .orderBy(F.desc("incident_count"), "area", "street", "block_number"))


def run_incidents_by_street_block(spark: SparkSession, folder: str) -> DataFrame:
    return incidents_by_street_block(incidents(RawTables(spark, folder), ["area", "location"]))


ADDRESS_SQL = "upper(trim(regexp_replace(location, '\\s+', ' ', 'g')))"
INCIDENTS_BY_STREET_BLOCK_SQL = reference_sql(f"""
, addresses AS (SELECT area, {ADDRESS_SQL} AS address FROM incidents),
split AS (SELECT area, address, regexp_matches(address, '^[0-9]{{1,9}} ') AS numbered FROM addresses)
SELECT area, CASE WHEN numbered THEN substr(address, instr(address, ' ') + 1) ELSE address END AS street,
       CASE WHEN numbered THEN CAST(split_part(address, ' ', 1) AS BIGINT) END AS block_number,
       count(*) AS incident_count
FROM split GROUP BY ALL ORDER BY incident_count DESC, area, street, block_number""")


def recover_missing_points(incidents_df: DataFrame) -> DataFrame:
    """Incidents without a usable point, with the point that most others at their address have.

    An address is an area and a location, spelt alike but for case and spaces. Ties go to the lower
    latitude, then longitude. Without another incident there the point is null and match_count 0.
    """
    placed = incidents_df.select("dr_no", "area", address().alias("address"), "lat", "lon")
    usual = (located(placed).groupBy("area", "address", "lat", "lon").agg(F.count("*").alias("n"))
             .groupBy("area", "address").agg(F.min(F.struct((-F.col("n")).alias("order"), "lat", "lon")).alias("best")))
    return (placed.where(~is_located()).join(usual, ["area", "address"], "left")
            .select("dr_no", "best.lat", "best.lon",
                    F.coalesce(-F.col("best.order"), F.lit(0)).cast("long").alias("match_count")))


def run_recover_missing_points(spark: SparkSession, folder: str) -> DataFrame:
    return recover_missing_points(incidents(RawTables(spark, folder), ["dr_no", "area", "location", "lat", "lon"]))


RECOVER_MISSING_POINTS_SQL = reference_sql(f"""
, placed AS (SELECT dr_no, area, {ADDRESS_SQL} AS address, lat, lon,
                    COALESCE({LOCATED_SQL.format(t='')}, false) AS located FROM incidents),
points AS (SELECT area, address, lat, lon, count(*) AS n FROM placed WHERE located GROUP BY ALL),
usual AS (SELECT *, row_number() OVER (PARTITION BY area, address ORDER BY n DESC, lat, lon) AS pick FROM points)
SELECT dr_no, u.lat, u.lon, COALESCE(n, 0) AS match_count
FROM placed p LEFT JOIN usual u ON p.area = u.area AND p.address = u.address AND pick = 1
WHERE NOT located""")


def fill_zip_gaps(incidents_df: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Incident points that the geocode table doesn't list, with the ZIP code of the nearest one it does.

    One row per distinct point. Listed points that are farther than the nearest by a millimetre at most
    count as nearest too, and the lowest ZIP text of all these is taken. Without any listed point
    ZIP code and distance are null.
    """
    known = located(geocodes).where("zipcode IS NOT NULL").groupBy("lat", "lon").agg(F.min("zipcode").alias("zipcode"))
    gaps = stored(located(incidents_df).groupBy("lat", "lon").agg(count_as())
                  .join(known.select("lat", "lon"), ["lat", "lon"], "left_anti"), "zip-gaps")
    nearest = (nearest_points(gaps, known, TIE_KM).groupBy("lat", "lon")
               .agg(F.min("zipcode").alias("zipcode"), F.min("distance_km").alias("distance_km")))
    return (gaps.join(nearest, ["lat", "lon"], "left")
            .select("lat", "lon", "incident_count", "zipcode", "distance_km"))


def run_fill_zip_gaps(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return fill_zip_gaps(incidents(raw, ["lat", "lon"]), typed_geocodes(raw.geocodes))


FILL_ZIP_GAPS_SQL = reference_sql(f"""
, known AS (SELECT lat, lon, min(zipcode) AS zipcode FROM geocodes
            WHERE zipcode IS NOT NULL AND {LOCATED_SQL.format(t='')} GROUP BY ALL),
gaps AS (SELECT lat, lon, count(*) AS incident_count FROM incidents
         WHERE {LOCATED_SQL.format(t='')} AND (lat, lon) NOT IN (SELECT (lat, lon) FROM known) GROUP BY ALL),
pairs AS (SELECT g.*, k.zipcode, {HAVERSINE_SQL.format(lat1='g.lat', lon1='g.lon', lat2='k.lat', lon2='k.lon')} AS km
          FROM gaps g LEFT JOIN known k ON true),
nearest AS (SELECT *, min(km) OVER (PARTITION BY lat, lon) AS distance_km FROM pairs)
SELECT lat, lon, incident_count, min(zipcode) AS zipcode, distance_km FROM nearest
WHERE km IS NULL OR km <= distance_km + {TIE_KM:.7f} GROUP BY ALL""")
