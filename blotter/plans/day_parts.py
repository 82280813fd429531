"""Incidents by part of the day, optionally by premise or by ZIP code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.clock import DAY_SEGMENTS, day_segment
from blotter.plans.common import DAY_SEGMENT_SQL, count_as, reference_sql
from blotter.plans.income import counts_per_zip
from blotter.sources.ingest import incidents, typed_geocodes
from blotter.sources.readers import RawTables


def day_segment_counts(incidents_df: DataFrame, premise: str = "STREET") -> DataFrame:
    """Incidents at one premise (exact, case-sensitive text) by part of the day."""
    rows = incidents_df.where(F.col("premis_desc") == premise)
    return (rows.groupBy(day_segment("time_occ").alias("day_segment")).agg(count_as())
            .orderBy(F.col("incident_count").desc(), F.col("day_segment")))


def run_day_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return day_segment_counts(incidents(RawTables(spark, folder), ["premis_desc", "time_occ"]))


DAY_SEGMENT_COUNTS_SQL = reference_sql(f"""
SELECT {DAY_SEGMENT_SQL.format(c='time_occ')} AS day_segment, count(*) AS incident_count
FROM incidents WHERE premis_desc = 'STREET'
GROUP BY 1 ORDER BY incident_count DESC, day_segment""")


def day_segment_counts_by_premise(incidents_df: DataFrame) -> DataFrame:
    """Incidents by premise text (as stored; NULL is a group) and part of the day."""
    return (incidents_df
            .groupBy(F.col("premis_desc").alias("premise"),
                     day_segment("time_occ").alias("day_segment"))
            .agg(count_as())
            .orderBy(F.col("premise"), F.col("incident_count").desc(), F.col("day_segment")))


def run_day_segment_counts_by_premise(spark: SparkSession, folder: str) -> DataFrame:
    return day_segment_counts_by_premise(
        incidents(RawTables(spark, folder), ["premis_desc", "time_occ"]))


DAY_SEGMENT_COUNTS_BY_PREMISE_SQL = reference_sql(f"""
SELECT premis_desc AS premise, {DAY_SEGMENT_SQL.format(c='time_occ')} AS day_segment,
       count(*) AS incident_count
FROM incidents GROUP BY 1, 2 ORDER BY premise, incident_count DESC, day_segment""")


def zip_day_segment_matrix(incidents_df: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Per ZIP code, geocoded incidents in one column per part of the day, and the total.

    Incidents are counted per point and segment before the geocode join; the segments are a
    fixed list, so the pivot is one aggregation with no extra pass to find its values.
    """
    rows = incidents_df.select("lat", "lon", day_segment("time_occ").alias("day_segment"))
    per_zip = counts_per_zip(rows, geocodes, ["day_segment"])
    wide = (per_zip.groupBy("zipcode").pivot("day_segment", list(DAY_SEGMENTS))
            .agg(F.sum("n")))
    cols = {s.lower(): F.coalesce(F.col(s), F.lit(0)).cast("bigint") for s in DAY_SEGMENTS}
    out = wide.select("zipcode", *[c.alias(name) for name, c in cols.items()])
    total = sum((F.col(name) for name in cols), F.lit(0)).cast("bigint")
    return out.withColumn("total", total).orderBy("zipcode")


def run_zip_day_segment_matrix(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return zip_day_segment_matrix(incidents(raw, ["time_occ", "lat", "lon"]),
                                  typed_geocodes(raw.geocodes))


ZIP_DAY_SEGMENT_MATRIX_SQL = reference_sql(f"""
, rows AS (SELECT g.zipcode, {DAY_SEGMENT_SQL.format(c='i.time_occ')} AS seg
           FROM incidents i JOIN geocodes g ON i.lat = g.lat AND i.lon = g.lon)
SELECT zipcode,
       count(*) FILTER (WHERE seg = 'Morning') AS morning,
       count(*) FILTER (WHERE seg = 'Afternoon') AS afternoon,
       count(*) FILTER (WHERE seg = 'Evening') AS evening,
       count(*) FILTER (WHERE seg = 'Night') AS night,
       count(*) FILTER (WHERE seg = 'Unknown') AS unknown,
       count(*) AS total
FROM rows GROUP BY zipcode ORDER BY zipcode""")
