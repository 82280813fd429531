"""Reverse geocoding of incident points: the ZIP enrichment, its join strategies, coverage
and points the geocoding table cannot place unambiguously."""

from __future__ import annotations

import contextlib
import io
import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators.joins import JOIN_STRATEGIES, bounded_broadcast, join_geocode
from blotter.plans.common import LOCATED_SQL, count_as, located, reference_sql
from blotter.sources.ingest import incidents, typed_geocodes
from blotter.sources.readers import RawTables


def incident_zip_enrichment(incidents_df: DataFrame, geocodes: DataFrame,
                            strategy: str | None = None) -> DataFrame:
    """Each incident with the ZIP code of its exact point, once per geocode row at that point.

    Unmatched incidents drop; placeholder points join only if they are listed. ``strategy``
    forces a join strategy (``broadcast``, ``merge``, ``shuffle_hash`` or
    ``grouped``); by default Spark chooses, and adaptive execution splits a
    partition made large by a hot point.
    """
    points = incidents_df.select("dr_no", "lat", "lon")
    return join_geocode(points, geocodes.select("lat", "lon", "zipcode"), strategy).select(
        "dr_no", "lat", "lon", "zipcode")


def _raw_inputs(spark: SparkSession, folder: str, columns):
    raw = RawTables(spark, folder)
    return incidents(raw, columns), typed_geocodes(raw.geocodes)


def run_incident_zip_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    return incident_zip_enrichment(*_raw_inputs(spark, folder, ["dr_no", "lat", "lon"]))


def run_enrichment_by_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """The ZIP enrichment with the geocode table broadcast to every task."""
    return incident_zip_enrichment(*_raw_inputs(spark, folder, ["dr_no", "lat", "lon"]),
                                   strategy="broadcast")


def run_enrichment_by_sort_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The ZIP enrichment as a sort-merge join: both sides shuffled and sorted by point."""
    return incident_zip_enrichment(*_raw_inputs(spark, folder, ["dr_no", "lat", "lon"]),
                                   strategy="merge")


def run_enrichment_by_shuffled_hash(spark: SparkSession, folder: str) -> DataFrame:
    """The ZIP enrichment as a shuffled hash join: both sides shuffled by point, the
    geocode side hashed per partition."""
    return incident_zip_enrichment(*_raw_inputs(spark, folder, ["dr_no", "lat", "lon"]),
                                   strategy="shuffle_hash")


INCIDENT_ZIP_ENRICHMENT_SQL = reference_sql("""
SELECT i.dr_no, i.lat, i.lon, g.zipcode
FROM incidents i JOIN geocodes g ON i.lat = g.lat AND i.lon = g.lon""")


def _plan_summary(df: DataFrame) -> tuple[str, int]:
    """The join operator in the physical plan of ``df`` and its number of exchanges."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="simple")
    text = buffer.getvalue()
    found = re.findall(r"(BroadcastHashJoin|SortMergeJoin|ShuffledHashJoin|CartesianProduct|"
                       r"BroadcastNestedLoopJoin)", text)
    exchanges = len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|"
                               r"SinglePartition|RoundRobinPartitioning)", text))
    return (found[0] if found else "unknown"), exchanges


STRATEGY_SCHEMA = T.StructType([
    T.StructField("strategy", T.StringType()),
    T.StructField("join_operator", T.StringType()),
    T.StructField("shuffle_exchanges", T.IntegerType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("row_checksum", T.LongType()),
    T.StructField("elapsed_sec", T.DoubleType()),
])


def geocode_join_strategies(incidents_df: DataFrame, geocodes: DataFrame,
                            strategies=JOIN_STRATEGIES) -> DataFrame:
    """Run the ZIP enrichment under each forced join strategy and report what it cost.

    Per strategy: the physical join operator Spark planned and how many shuffle exchanges
    its plan holds, the output row count, an
    order-insensitive checksum of the rows (equal for every strategy) and the wall time of
    computing both. All strategies run at every size.
    """
    spark = incidents_df.sparkSession
    points = incidents_df.select("dr_no", "lat", "lon")
    geo = geocodes.select("lat", "lon", "zipcode")
    results = []
    for strategy in strategies:
        joined = incident_zip_enrichment(points, geo, strategy)
        operator, exchanges = _plan_summary(joined)
        start = time.perf_counter()
        row = joined.agg(count_as("n"),
                         F.sum(F.xxhash64("dr_no", "lat", "lon", "zipcode")
                               .cast("decimal(38,0)")).alias("h")).first()
        elapsed = time.perf_counter() - start
        checksum = int(row["h"] % (1 << 63)) if row["h"] is not None else 0
        results.append((strategy, operator, exchanges, int(row["n"]), checksum, elapsed))
    return spark.createDataFrame(results, STRATEGY_SCHEMA)


def run_geocode_join_strategies(spark: SparkSession, folder: str) -> DataFrame:
    return geocode_join_strategies(*_raw_inputs(spark, folder, ["dr_no", "lat", "lon"]))


def ambiguous_geocodes(geocodes: DataFrame) -> DataFrame:
    """Points the geocoding table maps to two or more distinct ZIP codes, with those codes.

    Points compare as numbers, so ``34.05`` and ``34.0500`` are one point; repeated rows
    never make a point ambiguous on their own.
    """
    rows = geocodes.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    per_point = rows.groupBy("lat", "lon").agg(
        F.countDistinct("zipcode").alias("zip_count"),
        F.sort_array(F.collect_set("zipcode")).alias("zipcodes"))
    return per_point.where(F.col("zip_count") >= 2).orderBy("lat", "lon")


def run_ambiguous_geocodes(spark: SparkSession, folder: str) -> DataFrame:
    return ambiguous_geocodes(typed_geocodes(RawTables(spark, folder).geocodes))


AMBIGUOUS_GEOCODES_SQL = reference_sql("""
SELECT lat, lon, count(DISTINCT zipcode) AS zip_count,
       list_sort(list(DISTINCT zipcode) FILTER (WHERE zipcode IS NOT NULL)) AS zipcodes
FROM geocodes WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY lat, lon HAVING count(DISTINCT zipcode) >= 2 ORDER BY lat, lon""")


def geocode_coverage_by_area(incidents_df: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Per area, the share of located incidents whose point has a ZIP in the geocode table.

    Incidents are counted per area and point first; the geocoded points are reduced to one
    row each, so an incident counts once however often its point is listed.
    """
    per_point = located(incidents_df).groupBy("area", "lat", "lon").agg(count_as("n"))
    coded = (geocodes.where(F.col("zipcode").isNotNull()).select("lat", "lon").distinct()
             .withColumn("_coded", F.lit(True)))
    joined = per_point.join(bounded_broadcast(coded), ["lat", "lon"], "left")
    out = joined.groupBy("area").agg(
        F.sum("n").cast("bigint").alias("located_count"),
        F.coalesce(F.sum(F.when(F.col("_coded"), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("geocoded_count"))
    return (out.withColumn("geocoded_share",
                           (F.col("geocoded_count") / F.col("located_count")).cast("double"))
            .orderBy("area"))


def run_geocode_coverage_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return geocode_coverage_by_area(*_raw_inputs(spark, folder, ["area", "lat", "lon"]))


GEOCODE_COVERAGE_BY_AREA_SQL = reference_sql(f"""
, coded AS (SELECT DISTINCT lat, lon FROM geocodes WHERE zipcode IS NOT NULL),
flags AS (SELECT i.area, (c.lat IS NOT NULL) AS is_coded
          FROM incidents i LEFT JOIN coded c ON i.lat = c.lat AND i.lon = c.lon
          WHERE {LOCATED_SQL.format(t='i.')})
SELECT area, count(*) AS located_count, count(*) FILTER (WHERE is_coded) AS geocoded_count,
       (count(*) FILTER (WHERE is_coded))::DOUBLE / count(*) AS geocoded_share
FROM flags GROUP BY area ORDER BY area""")
