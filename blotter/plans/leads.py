"""Leads for investigators: solved cases that resemble open ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.labels import is_arrest
from blotter.functions.text import tokens
from blotter.operators.similarity import similar_sets
from blotter.plans.common import reference_sql
from blotter.sources.ingest import incidents
from blotter.sources.readers import RawTables
from blotter.sources.sinks import stored


def similar_cleared_cases(incidents_df: DataFrame, window_days: int = 90,
                          min_similarity: float = 0.5) -> DataFrame:
    """For each open case, the case with an arrest whose modus operandi is most alike.

    Only cases of the same offence at most ``window_days`` days apart are compared. Similarity is
    the number of modus-operandi codes that both share over the codes of either. Ties go to the fewest
    days between them, then to the lower report number. Open cases without a match of at least
    ``min_similarity``, or without codes, have no row.

    Cases of one offence, with the same codes and date, have the same answer. So the search joins
    sets of codes, each with the days on which it occurs within a period of the window's length,
    and never pairs single cases.
    """
    day, length = F.unix_date("date_occ"), max(1, window_days)
    cases = stored(
        incidents_df.where("date_occ IS NOT NULL AND crm_cd IS NOT NULL")
        .select("dr_no", "crm_cd", day.alias("day"), F.array_sort(F.array_distinct(tokens("mocodes"))).alias("codes"),
                (F.col("status") == "IC").alias("open"), is_arrest("status").alias("cleared"))
        .where("size(codes) > 0 AND (open OR cleared)"), "cases")
    period = F.floor(F.col("day") / length)
    # Cleared cases are far fewer than open ones, so these are listed in the periods around their own.
    cleared = (cases.where("cleared").groupBy("crm_cd", "codes", "day").agg(F.min("dr_no").alias("cleared_dr_no"))
               .withColumn("period", F.explode(F.sequence(period - 1, period + 1)))
               .groupBy("crm_cd", "codes", "period")
               .agg(F.collect_list(F.struct("day", "cleared_dr_no")).alias("solved")))
    wanted = (cases.where("open").groupBy("crm_cd", "codes", period.alias("period"))
              .agg(F.collect_set("day").alias("days")))
    alike = similar_sets(wanted, cleared, ["crm_cd", "period"], min_similarity)
    nearest = F.array_min(F.transform("solved", lambda s: F.struct(
        F.abs(s["day"] - F.col("day")).alias("apart"), s["cleared_dr_no"].alias("cleared_dr_no"))))
    best = (alike.withColumn("day", F.explode("days")).withColumn("nearest", nearest)
            .where(F.col("nearest.apart") <= window_days)
            .groupBy("crm_cd", "codes", "day")
            .agg(F.min(F.struct((-F.col("similarity")).alias("order"), "nearest", "shared_codes")).alias("best")))
    return (cases.where("open").join(best, ["crm_cd", "codes", "day"])
            .select("dr_no", F.col("best.nearest.cleared_dr_no").alias("cleared_dr_no"),
                    F.col("best.shared_codes").alias("shared_codes"), (-F.col("best.order")).alias("similarity")))


def run_similar_cleared_cases(spark: SparkSession, folder: str) -> DataFrame:
    return similar_cleared_cases(incidents(RawTables(spark, folder),
                                           ["dr_no", "crm_cd", "date_occ", "mocodes", "status"]))


SIMILAR_CLEARED_CASES_SQL = reference_sql("""
, cases AS (
    SELECT dr_no, crm_cd, date_occ, status,
           list_distinct(list_filter(regexp_split_to_array(trim(mocodes), '\\s+'), lambda x: x <> '')) AS codes
    FROM incidents WHERE date_occ IS NOT NULL AND mocodes IS NOT NULL),
pairs AS (
    SELECT o.dr_no, c.dr_no AS cleared_dr_no, abs(date_diff('day', o.date_occ, c.date_occ)) AS apart,
           len(list_intersect(o.codes, c.codes)) AS shared_codes,
           shared_codes / (len(o.codes) + len(c.codes) - shared_codes) AS similarity
    FROM cases o JOIN cases c ON o.crm_cd = c.crm_cd
         AND c.date_occ BETWEEN o.date_occ - INTERVAL 90 DAY AND o.date_occ + INTERVAL 90 DAY
    WHERE o.status = 'IC' AND c.status IN ('AA', 'JA') AND len(o.codes) > 0 AND len(c.codes) > 0)
SELECT dr_no, cleared_dr_no, CAST(shared_codes AS BIGINT) AS shared_codes, CAST(similarity AS DOUBLE) AS similarity
FROM (SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY similarity DESC, apart, cleared_dr_no) AS pick
      FROM pairs WHERE similarity >= 0.5)
WHERE pick = 1""")
