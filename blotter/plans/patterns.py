"""Patterns in time and place: sudden surges of an offence, and offences that follow each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.geo import haversine_km
from blotter.operators.cells import cell, cells_in_reach
from blotter.plans.common import HAVERSINE_SQL, LOCATED_SQL, count_as, located, reference_sql
from blotter.sources.ingest import incidents
from blotter.sources.readers import RawTables
from blotter.sources.sinks import stored

#: A Monday. Weeks are counted from it.
FIRST_MONDAY = "1970-01-05"
#: Cells of a search around a point are made for so many times its radius: then up to four cover it.
WIDER = 4


def weekly_surge_alerts(incidents_df: DataFrame, baseline_weeks: int = 52, deviations: float = 3,
                        min_count: int = 3) -> DataFrame:
    """Weeks (Monday to Sunday) in which an offence was far more frequent in an area than before.

    A week's count is compared with the mean and the population standard deviation of the counts in
    the ``baseline_weeks`` weeks before it, of which those without incidents count 0. It must exceed the
    mean by more than ``deviations`` deviations and be at least ``min_count``. Weeks without a full
    baseline since the first incident of all are left out.
    """
    week = F.floor(F.datediff("date_occ", F.lit(FIRST_MONDAY)) / 7)
    counts = (incidents_df.where("date_occ IS NOT NULL").groupBy("area", "crm_cd", week.alias("week"))
              .agg(count_as()))
    start = counts.agg(F.min("week")).scalar()
    before = Window.partitionBy("area", "crm_cd").orderBy("week").rangeBetween(-baseline_weeks, -1)
    # Sums of whole numbers, so that a steady baseline has a deviation of exactly 0.
    total = F.coalesce(F.sum("incident_count").over(before), F.lit(0))
    squares = F.coalesce(F.sum(F.col("incident_count") * F.col("incident_count")).over(before), F.lit(0))
    judged = counts.select(
        "area", "crm_cd", "week", "incident_count", (total / baseline_weeks).alias("mean_count"),
        (F.sqrt(baseline_weeks * squares - total * total) / baseline_weeks).alias("stddev_count"))
    surge = F.col("incident_count") - F.col("mean_count") - deviations * F.col("stddev_count") > 1e-9
    return (judged.where((F.col("incident_count") >= min_count) & surge & (F.col("week") - baseline_weeks >= start))
            .select("area", "crm_cd", F.date_add(F.lit(FIRST_MONDAY), (F.col("week") * 7).cast("int")).alias("week_start"),
                    "incident_count", "mean_count", "stddev_count")
            .orderBy("week_start", "area", "crm_cd"))


def run_weekly_surge_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_surge_alerts(incidents(RawTables(spark, folder), ["area", "crm_cd", "date_occ"]))


WEEKLY_SURGE_ALERTS_SQL = reference_sql("""
, counts AS (SELECT area, crm_cd, CAST(date_trunc('week', date_occ) AS DATE) AS week_start, count(*) AS n
             FROM incidents WHERE date_occ IS NOT NULL GROUP BY ALL),
judged AS (SELECT *, COALESCE(sum(n) OVER year, 0) / 52 AS mean_count,
                  COALESCE(sum(n * n) OVER year, 0) / 52 AS mean_square
           FROM counts WINDOW year AS (PARTITION BY area, crm_cd ORDER BY week_start
               RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING)),
spread AS (SELECT *, sqrt(greatest(mean_square - mean_count * mean_count, 0)) AS stddev_count FROM judged)
SELECT area, crm_cd, week_start, n AS incident_count, mean_count, stddev_count FROM spread
WHERE n >= 3 AND n > mean_count + 3 * stddev_count + 0.000000001
      AND week_start - INTERVAL 364 DAY >= (SELECT min(week_start) FROM counts)
ORDER BY week_start, area, crm_cd""")


def near_repeat_by_offence(incidents_df: DataFrame, radius_km: float = 0.4, window_days: int = 14) -> DataFrame:
    """Per offence, how many located incidents follow another one of its kind at the same place or near it.

    A forerunner happened 1 to ``window_days`` days before. repeat_count has the incidents with one at
    exactly the same point, near_repeat_count the others with one at most ``radius_km`` away, and
    follow_share both as a share of all.

    Incidents of one offence, point and day are one row with a count. For most, the latest earlier day
    at their point or in their cell, where all points are in reach, tells that they have a forerunner.
    Only the others are compared with the points around, by larger cells, of which few are in reach. The
    search for a row stops at its first match.
    """
    keys = ["crm_cd", "cell", "lat", "lon"]
    days = (located(incidents_df).where("date_occ IS NOT NULL")
            .select("crm_cd", "lat", "lon", cell(radius_km).alias("cell"), F.unix_date("date_occ").alias("day"))
            .groupBy(*keys, "day").agg(F.count("*").alias("n")))

    def follows(*place: str) -> Column:
        earlier = (Window.partitionBy(*place).orderBy("day")
                   .rangeBetween(Window.unboundedPreceding, -1))
        return F.coalesce(F.col("day") - F.max("day").over(earlier) <= window_days, F.lit(False))
    marked = stored(days.withColumns({"near": follows("crm_cd", "cell"), "repeat": follows(*keys)}), "incident-days")

    period = F.floor(F.col("day") / window_days)
    active = (marked.groupBy(*keys, period.alias("period")).agg(F.collect_list("day").alias("days"))
              .select(F.col("crm_cd").alias("other_cd"), cell(WIDER * radius_km).alias("cell"), "period", F.col("lat").alias("other_lat"),
                      F.col("lon").alias("other_lon"), "days"))
    alone = (marked.where("NOT near")
             .withColumn("cell", F.explode(cells_in_reach(radius_km, cell_km=WIDER * radius_km)))
             .withColumn("period", F.explode(F.array(period, period - 1))))
    before = F.exists("days", lambda d: d.between(F.col("day") - window_days, F.col("day") - 1))
    found = (alone.join(active, F.col("crm_cd").eqNullSafe(F.col("other_cd")) & (alone.cell == active.cell)
                        & (alone.period == active.period) & before
                        & (haversine_km("lat", "lon", "other_lat", "other_lon") <= radius_km), "left_semi")
             .select("crm_cd", "lat", "lon", "day", "n").distinct())
    counts = marked.select("crm_cd", "n", F.when(F.col("repeat"), F.col("n")).otherwise(0).alias("same"),
                           F.when(F.expr("near AND NOT repeat"), F.col("n")).otherwise(0).alias("close"))
    near = found.select("crm_cd", F.lit(0).alias("n"), F.lit(0).alias("same"), F.col("n").alias("close"))
    return (counts.union(near).groupBy("crm_cd")
            .agg(F.sum("n").alias("incident_count"), F.sum("same").alias("repeat_count"),
                 F.sum("close").alias("near_repeat_count"))
            .withColumn("follow_share", (F.col("repeat_count") + F.col("near_repeat_count")) / F.col("incident_count"))
            .orderBy(F.desc("follow_share"), "crm_cd"))


def run_near_repeat_by_offence(spark: SparkSession, folder: str) -> DataFrame:
    return near_repeat_by_offence(incidents(RawTables(spark, folder), ["crm_cd", "date_occ", "lat", "lon"]))


NEAR_REPEAT_BY_OFFENCE_SQL = reference_sql(f"""
, placed AS (SELECT dr_no, crm_cd, date_occ, lat, lon FROM incidents
             WHERE date_occ IS NOT NULL AND {LOCATED_SQL.format(t='')}),
followed AS (
    SELECT i.dr_no, max(i.lat = f.lat AND i.lon = f.lon) AS same
    FROM placed i JOIN placed f ON i.crm_cd IS NOT DISTINCT FROM f.crm_cd
         AND f.date_occ BETWEEN i.date_occ - INTERVAL 14 DAY AND i.date_occ - INTERVAL 1 DAY
         AND abs(i.lat - f.lat) < 0.01
    WHERE (i.lat = f.lat AND i.lon = f.lon)
          OR {HAVERSINE_SQL.format(lat1='i.lat', lon1='i.lon', lat2='f.lat', lon2='f.lon')} <= 0.4
    GROUP BY i.dr_no)
SELECT crm_cd, count(*) AS incident_count, count(*) FILTER (WHERE same) AS repeat_count,
       count(*) FILTER (WHERE NOT same) AS near_repeat_count, count(same) / count(*) AS follow_share
FROM placed LEFT JOIN followed USING (dr_no) GROUP BY crm_cd ORDER BY follow_share DESC, crm_cd""")
