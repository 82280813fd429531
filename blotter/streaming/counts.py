"""Streaming versions of the incident table and of three counts over it.

Each job watches the two extracts, adds arriving rows to the stored incident table and
keeps rollups over it current (:mod:`blotter.streaming.incidents`). The ``run_*`` jobs
process everything available and stop (``availableNow``); the same tables and checkpoint
can serve a continuously running query, or a later run that picks up new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.clock import day_segment
from blotter.functions.dates import month_of, year_of
from blotter.operators.ranking import rank_top_n
from blotter.plans.common import reference_sql
from blotter.session import scratch_path
from blotter.sources import schemas as S
from blotter.streaming.incidents import IncidentTable, Rollup, both_extracts

PEAK_MONTH_KEYS = {"year": lambda: year_of("date_occ"), "month": lambda: month_of("date_occ")}
DAILY_AREA_KEYS = {"area": lambda: F.col("area"), "day": lambda: F.col("date_occ")}
DAY_SEGMENT_KEYS = {"day_segment": lambda: day_segment("time_occ")}


def maintain(spark: SparkSession, history_path: str, recent_path: str, base: str,
             rollups: dict[str, dict] | None = None,
             max_files_per_trigger: int | None = 1000) -> IncidentTable:
    """Run the incident stream to completion over the files present now.

    ``base`` holds the table, its rollups and the stream checkpoint; calling again with the same
    ``base`` resumes from the checkpoint and processes only new files. A batch takes up to
    ``max_files_per_trigger`` files of each extract.
    """
    table = IncidentTable(
        path=f"{base}/incidents",
        rollups={name: Rollup(path=f"{base}/rollup_{name}", **spec)
                 for name, spec in (rollups or {}).items()})
    stream = both_extracts(spark, history_path, recent_path,
                           max_files_per_trigger=max_files_per_trigger)
    query = table.start(stream, checkpoint=f"{base}/_checkpoint")
    query.awaitTermination()
    return table


def _paths(folder: str):
    return f"{folder.rstrip('/')}/{S.HISTORY}.parquet", f"{folder.rstrip('/')}/{S.RECENT}.parquet"


def run_streaming_incident_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the merged incident table current from both extracts read as file streams."""
    table = maintain(spark, *_paths(folder), scratch_path(spark, "stream-ingest"))
    return table.read(spark)


def streaming_peak_months(spark: SparkSession, history_path: str, recent_path: str,
                          base: str, n: int = 3) -> DataFrame:
    """Busiest months per year over the streamed incident table, ties kept."""
    table = maintain(spark, history_path, recent_path, base,
                     {"peak_months": {"keys": PEAK_MONTH_KEYS}})
    counts = table.rollups["peak_months"].totals(spark)
    return peak_months_from_counts(counts.select("year", "month", "incident_count"), n)


def peak_months_from_counts(counts: DataFrame, n: int = 3) -> DataFrame:
    """Rank (year, month) totals within each year, ties kept, and keep ranks up to ``n``."""
    ranked = rank_top_n(counts, ["year"], [F.col("incident_count").desc()], n, "month_rank")
    return (ranked.select("year", "month", "incident_count", "month_rank")
            .orderBy("year", "month_rank", "month"))


def run_streaming_peak_months(spark: SparkSession, folder: str) -> DataFrame:
    return streaming_peak_months(spark, *_paths(folder), scratch_path(spark, "stream-peak"))


def streaming_daily_area_counts(spark: SparkSession, history_path: str, recent_path: str,
                                base: str) -> DataFrame:
    """Incidents per area and occurrence day over the streamed incident table."""
    table = maintain(spark, history_path, recent_path, base,
                     {"daily_area": {"keys": DAILY_AREA_KEYS}})
    return table.rollups["daily_area"].totals(spark).orderBy("area", "day")


def run_streaming_daily_area_counts(spark: SparkSession, folder: str) -> DataFrame:
    return streaming_daily_area_counts(spark, *_paths(folder),
                                       scratch_path(spark, "stream-daily"))


def streaming_day_segment_counts(spark: SparkSession, history_path: str, recent_path: str,
                                 base: str, premise: str = "STREET") -> DataFrame:
    """Incidents at one premise by part of the day over the streamed incident table."""
    table = maintain(spark, history_path, recent_path, base,
                     {"day_segments": {"keys": DAY_SEGMENT_KEYS,
                                       "where": lambda: F.col("premis_desc") == premise}})
    return (table.rollups["day_segments"].totals(spark)
            .orderBy(F.col("incident_count").desc(), F.col("day_segment")))


def run_streaming_day_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return streaming_day_segment_counts(spark, *_paths(folder),
                                        scratch_path(spark, "stream-segments"))



# Reference SQL (DuckDB) of the final per-area daily counts: a batch count over the merged
# incident table, which the streamed result must equal once every row has arrived.
DAILY_AREA_COUNTS_SQL = reference_sql("""
SELECT area, date_occ AS day, count(*) AS incident_count FROM incidents
GROUP BY ALL ORDER BY area, day""")
