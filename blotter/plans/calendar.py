"""When incidents happen: months, days, hours, reporting delays and trends.

Every analysis takes the merged incident table (see :func:`blotter.sources.incidents`) and
returns a small aggregate. Counting happens in one partial-then-final aggregation; windows
run only over already aggregated rows (per area and day at most), so a hot area never sends
its raw rows through a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.clock import clock_hour
from blotter.functions.dates import iso_weekday, month_of, year_of
from blotter.operators.ranking import rank_top_n
from blotter.plans.common import count_as, reference_sql
from blotter.sources.ingest import incidents
from blotter.sources.readers import RawTables


def peak_months(incidents_df: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` busiest months of each year by occurrence date, ties kept.

    A NULL occurrence date forms one group with year and month NULL.
    """
    counts = (incidents_df
              .select(year_of("date_occ").alias("year"), month_of("date_occ").alias("month"))
              .groupBy("year", "month").agg(count_as()))
    ranked = rank_top_n(counts, ["year"], [F.col("incident_count").desc()], n, "month_rank")
    return (ranked.select("year", "month", "incident_count", "month_rank")
            .orderBy("year", "month_rank", "month"))


def run_peak_months(spark: SparkSession, folder: str) -> DataFrame:
    return peak_months(incidents(RawTables(spark, folder), ["date_occ"]))


PEAK_MONTHS_SQL = reference_sql("""
, counts AS (
    SELECT CAST(year(date_occ) AS BIGINT) AS year, CAST(month(date_occ) AS BIGINT) AS month,
           count(*) AS incident_count
    FROM incidents GROUP BY ALL)
SELECT year, month, incident_count, month_rank
FROM (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY incident_count DESC) AS BIGINT)
                AS month_rank
      FROM counts)
WHERE month_rank <= 3
ORDER BY year, month_rank, month""")


def peak_months_by_area(incidents_df: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` busiest months of each year within each patrol area, ties kept."""
    counts = (incidents_df
              .select("area", year_of("date_occ").alias("year"),
                      month_of("date_occ").alias("month"))
              .groupBy("area", "year", "month").agg(count_as()))
    ranked = rank_top_n(counts, ["area", "year"], [F.col("incident_count").desc()], n,
                        "month_rank")
    return (ranked.select("area", "year", "month", "incident_count", "month_rank")
            .orderBy("area", "year", "month_rank", "month"))


def run_peak_months_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return peak_months_by_area(incidents(RawTables(spark, folder), ["area", "date_occ"]))


PEAK_MONTHS_BY_AREA_SQL = reference_sql("""
, counts AS (
    SELECT area, CAST(year(date_occ) AS BIGINT) AS year, CAST(month(date_occ) AS BIGINT) AS month,
           count(*) AS incident_count
    FROM incidents GROUP BY ALL)
SELECT area, year, month, incident_count, month_rank
FROM (SELECT *, CAST(rank() OVER (PARTITION BY area, year ORDER BY incident_count DESC) AS BIGINT)
                AS month_rank
      FROM counts)
WHERE month_rank <= 3
ORDER BY area, year, month_rank, month""")


def monthly_incident_counts(incidents_df: DataFrame) -> DataFrame:
    """Incidents per year and month of occurrence; a NULL date forms one NULL row."""
    return (incidents_df
            .select(year_of("date_occ").alias("year"), month_of("date_occ").alias("month"))
            .groupBy("year", "month").agg(count_as())
            .orderBy("year", "month"))


def run_monthly_incident_counts(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_incident_counts(incidents(RawTables(spark, folder), ["date_occ"]))


MONTHLY_INCIDENT_COUNTS_SQL = reference_sql("""
SELECT CAST(year(date_occ) AS BIGINT) AS year, CAST(month(date_occ) AS BIGINT) AS month,
       count(*) AS incident_count
FROM incidents GROUP BY ALL ORDER BY year, month""")


def incident_rollup(incidents_df: DataFrame) -> DataFrame:
    """Counts at four levels: year-month-area, year-month, year and total.

    One ``rollup`` computes all levels in a single aggregation; ``grouping_id`` tells a
    rolled-up column apart from a NULL area that is a group of its own.
    """
    dated = (incidents_df.where(F.col("date_occ").isNotNull())
             .select(year_of("date_occ").alias("year"), month_of("date_occ").alias("month"),
                     "area"))
    rolled = dated.rollup("year", "month", "area").agg(
        count_as(), F.grouping_id("year", "month", "area").alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "year_month_area")
             .when(F.col("_gid") == 1, "year_month")
             .when(F.col("_gid") == 3, "year")
             .otherwise("total"))
    return (rolled.select(level.alias("level"), "year", "month", "area", "incident_count")
            .orderBy("level", "year", "month", "area"))


def run_incident_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return incident_rollup(incidents(RawTables(spark, folder), ["area", "date_occ"]))


INCIDENT_ROLLUP_SQL = reference_sql("""
, dated AS (SELECT CAST(year(date_occ) AS BIGINT) AS year, CAST(month(date_occ) AS BIGINT) AS month,
                   area FROM incidents WHERE date_occ IS NOT NULL)
SELECT 'year_month_area' AS level, year, month, area, count(*) AS incident_count
FROM dated GROUP BY year, month, area
UNION ALL
SELECT 'year_month', year, month, NULL, count(*) FROM dated GROUP BY year, month
UNION ALL
SELECT 'year', year, NULL, NULL, count(*) FROM dated GROUP BY year
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*) FROM dated""")


def rolling_30_day_counts_by_area(incidents_df: DataFrame, days: int = 30) -> DataFrame:
    """Per area and day: that day's incidents and those of the ``days`` days ending that day.

    The window is a range over calendar days, so days without incidents still count as
    days. It runs over daily counts, at most one row per area and day.
    """
    daily = (incidents_df.where(F.col("date_occ").isNotNull())
             .groupBy("area", F.col("date_occ").alias("day")).agg(count_as("day_count")))
    w = (Window.partitionBy("area").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    return (daily.withColumn("rolling_30_count", F.sum("day_count").over(w).cast("bigint"))
            .select("area", "day", "day_count", "rolling_30_count")
            .orderBy("area", "day"))


def run_rolling_30_day_counts_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_30_day_counts_by_area(
        incidents(RawTables(spark, folder), ["area", "date_occ"]))


ROLLING_30_DAY_COUNTS_BY_AREA_SQL = reference_sql("""
, daily AS (SELECT area, date_occ AS day, count(*) AS day_count FROM incidents
            WHERE date_occ IS NOT NULL GROUP BY ALL)
SELECT a.area, a.day, a.day_count,
       (SELECT sum(b.day_count) FROM daily b
        WHERE b.area IS NOT DISTINCT FROM a.area AND b.day BETWEEN a.day - 29 AND a.day)::BIGINT
           AS rolling_30_count
FROM daily a ORDER BY a.area, a.day""")


def year_over_year_change_by_area(incidents_df: DataFrame) -> DataFrame:
    """Per area and year: incidents, the count of the year before (0 if none), the change."""
    yearly = (incidents_df.where(F.col("date_occ").isNotNull())
              .groupBy("area", year_of("date_occ").alias("year")).agg(count_as()))
    w = Window.partitionBy("area").orderBy("year").rangeBetween(-1, -1)
    prev = F.coalesce(F.sum("incident_count").over(w), F.lit(0)).cast("bigint")
    return (yearly.withColumn("previous_count", prev)
            .withColumn("change", F.col("incident_count") - F.col("previous_count"))
            .select("area", "year", "incident_count", "previous_count", "change")
            .orderBy("area", "year"))


def run_year_over_year_change_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return year_over_year_change_by_area(
        incidents(RawTables(spark, folder), ["area", "date_occ"]))


YEAR_OVER_YEAR_CHANGE_BY_AREA_SQL = reference_sql("""
, yearly AS (SELECT area, CAST(year(date_occ) AS BIGINT) AS year, count(*) AS incident_count
             FROM incidents WHERE date_occ IS NOT NULL GROUP BY ALL)
SELECT a.area, a.year, a.incident_count, COALESCE(b.incident_count, 0) AS previous_count,
       a.incident_count - COALESCE(b.incident_count, 0) AS change
FROM yearly a LEFT JOIN yearly b
  ON a.area IS NOT DISTINCT FROM b.area AND b.year = a.year - 1
ORDER BY a.area, a.year""")


def weekday_hour_heatmap(incidents_df: DataFrame) -> DataFrame:
    """Incidents by ISO weekday (1 Monday) and clock hour of occurrence."""
    cells = (incidents_df
             .select(iso_weekday("date_occ").alias("weekday"),
                     clock_hour("time_occ").alias("hour"))
             .where(F.col("weekday").isNotNull() & F.col("hour").isNotNull()))
    return cells.groupBy("weekday", "hour").agg(count_as()).orderBy("weekday", "hour")


def run_weekday_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_hour_heatmap(incidents(RawTables(spark, folder), ["date_occ", "time_occ"]))


_CLOCK_HOUR_SQL = """CASE WHEN regexp_full_match(trim(time_occ), '[0-9]{1,4}')
          AND CAST(trim(time_occ) AS INTEGER) // 100 <= 23
          AND CAST(trim(time_occ) AS INTEGER) % 100 <= 59
     THEN CAST(CAST(trim(time_occ) AS INTEGER) // 100 AS BIGINT) END"""

WEEKDAY_HOUR_HEATMAP_SQL = reference_sql(f"""
, cells AS (SELECT CAST(isodow(date_occ) AS BIGINT) AS weekday, {_CLOCK_HOUR_SQL} AS hour
            FROM incidents)
SELECT weekday, hour, count(*) AS incident_count FROM cells
WHERE weekday IS NOT NULL AND hour IS NOT NULL GROUP BY ALL ORDER BY weekday, hour""")


def hourly_incident_profile(incidents_df: DataFrame) -> DataFrame:
    """Incidents per clock hour of occurrence; an unreadable time forms the NULL hour."""
    return (incidents_df.select(clock_hour("time_occ").alias("hour"))
            .groupBy("hour").agg(count_as())
            .orderBy(F.col("hour").asc_nulls_last()))


def run_hourly_incident_profile(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_incident_profile(incidents(RawTables(spark, folder), ["time_occ"]))


HOURLY_INCIDENT_PROFILE_SQL = reference_sql(f"""
SELECT {_CLOCK_HOUR_SQL} AS hour, count(*) AS incident_count
FROM incidents GROUP BY ALL ORDER BY hour NULLS LAST""")


def reporting_delay_by_year(incidents_df: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per year of occurrence: incidents, mean and longest delay to the report (days, may be
    negative), and the share reported more than ``late_after_days`` days late."""
    delays = (incidents_df
              .where(F.col("date_occ").isNotNull() & F.col("date_rptd").isNotNull())
              .select(year_of("date_occ").alias("year"),
                      F.datediff("date_rptd", "date_occ").alias("delay")))
    return (delays.groupBy("year").agg(
        count_as(),
        F.avg("delay").cast("double").alias("avg_delay_days"),
        F.max("delay").cast("bigint").alias("max_delay_days"),
        F.avg(F.when(F.col("delay") > late_after_days, 1.0).otherwise(0.0))
        .alias("late_share"))
        .orderBy("year"))


def run_reporting_delay_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reporting_delay_by_year(
        incidents(RawTables(spark, folder), ["date_occ", "date_rptd"]))


REPORTING_DELAY_BY_YEAR_SQL = reference_sql("""
, delays AS (SELECT CAST(year(date_occ) AS BIGINT) AS year, date_rptd - date_occ AS delay
             FROM incidents WHERE date_occ IS NOT NULL AND date_rptd IS NOT NULL)
SELECT year, count(*) AS incident_count, avg(delay)::DOUBLE AS avg_delay_days,
       max(delay)::BIGINT AS max_delay_days,
       avg(CASE WHEN delay > 30 THEN 1.0 ELSE 0.0 END)::DOUBLE AS late_share
FROM delays GROUP BY year ORDER BY year""")


def late_reports(incidents_df: DataFrame, min_delay_days: int = 365) -> DataFrame:
    """Incidents reported at least ``min_delay_days`` days after they occurred."""
    delay = F.datediff("date_rptd", "date_occ").cast("bigint")
    return (incidents_df
            .where(F.col("date_occ").isNotNull() & F.col("date_rptd").isNotNull())
            .select("dr_no", "area", "date_occ", "date_rptd", delay.alias("delay_days"))
            .where(F.col("delay_days") >= min_delay_days))


def run_late_reports(spark: SparkSession, folder: str) -> DataFrame:
    return late_reports(incidents(RawTables(spark, folder),
                                  ["dr_no", "area", "date_occ", "date_rptd"]))


LATE_REPORTS_SQL = reference_sql("""
SELECT dr_no, area, date_occ, date_rptd, CAST(date_rptd - date_occ AS BIGINT) AS delay_days
FROM incidents
WHERE date_occ IS NOT NULL AND date_rptd IS NOT NULL AND date_rptd - date_occ >= 365""")


def offence_class_trend(incidents_df: DataFrame) -> DataFrame:
    """Per year of occurrence, incidents by offence class (part 1 or 2); NULLs are groups."""
    return (incidents_df.select(year_of("date_occ").alias("year"), "part_1_2")
            .groupBy("year", "part_1_2").agg(count_as())
            .orderBy("year", "part_1_2"))


def run_offence_class_trend(spark: SparkSession, folder: str) -> DataFrame:
    return offence_class_trend(incidents(RawTables(spark, folder), ["date_occ", "part_1_2"]))


OFFENCE_CLASS_TREND_SQL = reference_sql("""
SELECT CAST(year(date_occ) AS BIGINT) AS year, part_1_2, count(*) AS incident_count
FROM incidents GROUP BY ALL ORDER BY year, part_1_2""")
