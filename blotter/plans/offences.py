"""What happens: offences, weapons, arrests, premises, victims and modus-operandi codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.clock import minute_of_day
from blotter.functions.dates import year_of
from blotter.functions.labels import age_band, code_block, descent_label, is_arrest
from blotter.functions.text import tokens
from blotter.operators.ranking import last_per_group, rank_top_n
from blotter.plans.common import (DESCENT_SQL, LOCATED_SQL, count_as, is_firearm, located,
                                  reference_sql)
from blotter.sources.ingest import incidents
from blotter.sources.readers import RawTables


def _raw_incidents(spark: SparkSession, folder: str, columns) -> DataFrame:
    return incidents(RawTables(spark, folder), columns)


def top_offences_by_area(incidents_df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most frequent offence codes in each area, ties kept."""
    counts = incidents_df.groupBy("area", "crm_cd").agg(count_as())
    ranked = rank_top_n(counts, ["area"], [F.col("incident_count").desc()], n, "offence_rank")
    return (ranked.select("area", "crm_cd", "incident_count", "offence_rank")
            .orderBy("area", "offence_rank", "crm_cd"))


def run_top_offences_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return top_offences_by_area(_raw_incidents(spark, folder, ["area", "crm_cd"]))


TOP_OFFENCES_BY_AREA_SQL = reference_sql("""
, counts AS (SELECT area, crm_cd, count(*) AS incident_count FROM incidents GROUP BY ALL)
SELECT area, crm_cd, incident_count, offence_rank FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY incident_count DESC) AS BIGINT)
              AS offence_rank FROM counts)
WHERE offence_rank <= 5 ORDER BY area, offence_rank, crm_cd""")


def mo_code_tokens(incidents_df: DataFrame) -> DataFrame:
    """One row per incident and distinct modus-operandi code it carries."""
    return incidents_df.select(
        F.explode(F.array_distinct(tokens("mocodes"))).alias("mo_code"))


def mo_code_frequency(incidents_df: DataFrame) -> DataFrame:
    """How many incidents carry each modus-operandi code (text tokens; once per incident)."""
    return (mo_code_tokens(incidents_df).groupBy("mo_code").agg(count_as())
            .orderBy(F.col("incident_count").desc(), F.col("mo_code")))


def run_mo_code_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return mo_code_frequency(_raw_incidents(spark, folder, ["mocodes"]))


MO_CODE_FREQUENCY_SQL = reference_sql("""
, toks AS (SELECT DISTINCT dr_no, unnest(regexp_split_to_array(trim(mocodes), '\\s+')) AS mo_code
           FROM incidents WHERE mocodes IS NOT NULL)
SELECT mo_code, count(*) AS incident_count FROM toks WHERE mo_code <> ''
GROUP BY 1 ORDER BY incident_count DESC, mo_code""")


def approx_top_mo_codes(incidents_df: DataFrame, k: int = 10,
                        max_items_tracked: int = 10_000) -> DataFrame:
    """Approximately the ``k`` codes carried by most incidents, with estimated counts.

    One ``approx_top_k`` frequent-items sketch is built per task and merged, so the answer
    never needs all tokens in one place; with ``max_items_tracked`` above the number of
    distinct codes the counts are exact.
    """
    top = mo_code_tokens(incidents_df).agg(
        F.expr(f"approx_top_k(mo_code, {int(k)}, {int(max_items_tracked)})").alias("top"))
    return (top.select(F.inline("top"))
            .select(F.col("item").alias("mo_code"),
                    F.col("count").cast("bigint").alias("estimated_count"))
            .orderBy(F.col("estimated_count").desc(), F.col("mo_code")))


def run_approx_top_mo_codes(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_mo_codes(_raw_incidents(spark, folder, ["mocodes"]))


def weapon_class_counts_by_year(incidents_df: DataFrame) -> DataFrame:
    """Per year, incidents by block of a hundred weapon codes; NULL block means no weapon."""
    return (incidents_df
            .groupBy(year_of("date_occ").alias("year"),
                     code_block("weapon_used_cd").alias("weapon_block"))
            .agg(count_as())
            .orderBy(F.col("year").asc_nulls_first(), F.col("weapon_block").asc_nulls_first()))


def run_weapon_class_counts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return weapon_class_counts_by_year(
        _raw_incidents(spark, folder, ["date_occ", "weapon_used_cd"]))


WEAPON_CLASS_COUNTS_BY_YEAR_SQL = reference_sql("""
SELECT CAST(year(date_occ) AS BIGINT) AS year, CAST(floor(weapon_used_cd / 100) AS BIGINT)
       AS weapon_block, count(*) AS incident_count
FROM incidents GROUP BY 1, 2 ORDER BY year NULLS FIRST, weapon_block NULLS FIRST""")


def _share_by_area_year(incidents_df: DataFrame, flag, count_name: str,
                        share_name: str) -> DataFrame:
    rows = incidents_df.where(F.col("date_occ").isNotNull())
    return (rows.groupBy("area", year_of("date_occ").alias("year"))
            .agg(count_as(), F.count(F.when(flag, 1)).alias(count_name))
            .withColumn(share_name,
                        (F.col(count_name) / F.col("incident_count")).cast("double"))
            .orderBy("area", "year"))


def firearm_share_by_area_year(incidents_df: DataFrame) -> DataFrame:
    """Per area and year, the share of incidents with a firearm (codes 100-199)."""
    return _share_by_area_year(incidents_df, is_firearm(), "firearm_count", "firearm_share")


def run_firearm_share_by_area_year(spark: SparkSession, folder: str) -> DataFrame:
    return firearm_share_by_area_year(
        _raw_incidents(spark, folder, ["area", "date_occ", "weapon_used_cd"]))


FIREARM_SHARE_BY_AREA_YEAR_SQL = reference_sql("""
SELECT area, CAST(year(date_occ) AS BIGINT) AS year, count(*) AS incident_count,
       count(*) FILTER (WHERE weapon_used_cd BETWEEN 100 AND 199) AS firearm_count,
       (count(*) FILTER (WHERE weapon_used_cd BETWEEN 100 AND 199))::DOUBLE / count(*)
           AS firearm_share
FROM incidents WHERE date_occ IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2""")


def arrest_rate_by_area_year(incidents_df: DataFrame) -> DataFrame:
    """Per area and year, the share of incidents whose status is an arrest (AA or JA)."""
    return _share_by_area_year(incidents_df, is_arrest("status"), "arrest_count",
                               "arrest_share")


def run_arrest_rate_by_area_year(spark: SparkSession, folder: str) -> DataFrame:
    return arrest_rate_by_area_year(
        _raw_incidents(spark, folder, ["area", "date_occ", "status"]))


ARREST_RATE_BY_AREA_YEAR_SQL = reference_sql("""
SELECT area, CAST(year(date_occ) AS BIGINT) AS year, count(*) AS incident_count,
       count(*) FILTER (WHERE status IN ('AA', 'JA')) AS arrest_count,
       (count(*) FILTER (WHERE status IN ('AA', 'JA')))::DOUBLE / count(*) AS arrest_share
FROM incidents WHERE date_occ IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2""")


def premise_rank_by_year(incidents_df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most frequent premises of each year, ties kept."""
    rows = incidents_df.where(F.col("premis_desc").isNotNull() & F.col("date_occ").isNotNull())
    counts = (rows.groupBy(year_of("date_occ").alias("year"),
                           F.col("premis_desc").alias("premise")).agg(count_as()))
    ranked = rank_top_n(counts, ["year"], [F.col("incident_count").desc()], n, "premise_rank")
    return (ranked.select("year", "premise", "incident_count", "premise_rank")
            .orderBy("year", "premise_rank", "premise"))


def run_premise_rank_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return premise_rank_by_year(_raw_incidents(spark, folder, ["date_occ", "premis_desc"]))


PREMISE_RANK_BY_YEAR_SQL = reference_sql("""
, counts AS (SELECT CAST(year(date_occ) AS BIGINT) AS year, premis_desc AS premise,
                    count(*) AS incident_count
             FROM incidents WHERE premis_desc IS NOT NULL AND date_occ IS NOT NULL GROUP BY 1, 2)
SELECT year, premise, incident_count, premise_rank FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY incident_count DESC) AS BIGINT)
              AS premise_rank FROM counts)
WHERE premise_rank <= 5 ORDER BY year, premise_rank, premise""")


def weapon_code_prefix_count(incidents_df: DataFrame, prefix: str = "1") -> DataFrame:
    """Per year, located incidents whose weapon code's decimal digits start with ``prefix``
    (for ``1``: codes 1, 15, 100-199 and 1000 match, 200 does not)."""
    rows = located(incidents_df).where(
        F.col("weapon_used_cd").cast("string").startswith(prefix))
    return (rows.groupBy(year_of("date_occ").alias("year")).agg(count_as())
            .orderBy("year"))


def run_weapon_code_prefix_count(spark: SparkSession, folder: str) -> DataFrame:
    return weapon_code_prefix_count(
        _raw_incidents(spark, folder, ["date_occ", "weapon_used_cd", "lat", "lon"]))


WEAPON_CODE_PREFIX_COUNT_SQL = reference_sql(f"""
SELECT CAST(year(date_occ) AS BIGINT) AS year, count(*) AS incident_count
FROM incidents
WHERE {LOCATED_SQL.format(t='')} AND starts_with(CAST(weapon_used_cd AS VARCHAR), '1')
GROUP BY 1 ORDER BY 1""")


def victim_sex_by_offence(incidents_df: DataFrame) -> DataFrame:
    """Incidents by offence code and victim sex (text as stored; NULLs are groups)."""
    return (incidents_df.groupBy("crm_cd", "vict_sex").agg(count_as())
            .orderBy("crm_cd", "vict_sex"))


def run_victim_sex_by_offence(spark: SparkSession, folder: str) -> DataFrame:
    return victim_sex_by_offence(_raw_incidents(spark, folder, ["crm_cd", "vict_sex"]))


VICTIM_SEX_BY_OFFENCE_SQL = reference_sql("""
SELECT crm_cd, vict_sex, count(*) AS incident_count FROM incidents
GROUP BY 1, 2 ORDER BY 1, 2""")


def victim_age_profile_by_descent(incidents_df: DataFrame) -> DataFrame:
    """Incidents by victim descent label and victim age band."""
    return (incidents_df
            .groupBy(descent_label("vict_descent").alias("descent"),
                     age_band("vict_age").alias("age_band"))
            .agg(count_as()).orderBy("descent", "age_band"))


def run_victim_age_profile_by_descent(spark: SparkSession, folder: str) -> DataFrame:
    return victim_age_profile_by_descent(
        _raw_incidents(spark, folder, ["vict_age", "vict_descent"]))


VICTIM_AGE_PROFILE_BY_DESCENT_SQL = reference_sql(f"""
SELECT {DESCENT_SQL.format(c='vict_descent')} AS descent,
       CASE WHEN vict_age BETWEEN 1 AND 17 THEN '0-17'
            WHEN vict_age BETWEEN 18 AND 24 THEN '18-24'
            WHEN vict_age BETWEEN 25 AND 34 THEN '25-34'
            WHEN vict_age BETWEEN 35 AND 44 THEN '35-44'
            WHEN vict_age BETWEEN 45 AND 54 THEN '45-54'
            WHEN vict_age BETWEEN 55 AND 64 THEN '55-64'
            WHEN vict_age BETWEEN 65 AND 110 THEN '65+'
            ELSE 'unknown' END AS age_band,
       count(*) AS incident_count
FROM incidents GROUP BY 1, 2 ORDER BY 1, 2""")


OFFENCE_CODE_COLUMNS = ("crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4")


def co_reported_offences(incidents_df: DataFrame) -> DataFrame:
    """Pairs of offence codes reported together on one incident, with how many incidents
    carry both.

    An incident lists up to four offence codes; its distinct non-NULL codes form at most six
    pairs (lower code first), so the pairs per incident are bounded by construction.
    Order: incident_count descending, then the codes.
    """
    codes = F.array_sort(F.array_distinct(F.filter(
        F.array(*[F.col(c) for c in OFFENCE_CODE_COLUMNS]), lambda x: x.isNotNull())))
    slots = len(OFFENCE_CODE_COLUMNS)
    # Every position pair (i < j) of the sorted codes; positions past the end read NULL.
    pairs = F.array(*[F.struct(F.get(codes, i).alias("code_a"), F.get(codes, j).alias("code_b"))
                      for i in range(slots) for j in range(i + 1, slots)])
    exploded = (incidents_df.select(F.explode(pairs).alias("pair")).select("pair.*")
                .where(F.col("code_b").isNotNull()))
    return (exploded.groupBy("code_a", "code_b").agg(count_as())
            .orderBy(F.col("incident_count").desc(), F.col("code_a"), F.col("code_b")))


def run_co_reported_offences(spark: SparkSession, folder: str) -> DataFrame:
    return co_reported_offences(_raw_incidents(spark, folder, list(OFFENCE_CODE_COLUMNS)))


CO_REPORTED_OFFENCES_SQL = reference_sql("""
, codes AS (SELECT dr_no, code FROM incidents,
            unnest([crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4]) AS t(code)
            WHERE code IS NOT NULL GROUP BY dr_no, code),
pairs AS (SELECT a.dr_no, a.code AS code_a, b.code AS code_b
          FROM codes a JOIN codes b ON a.dr_no = b.dr_no AND a.code < b.code)
SELECT code_a, code_b, count(*) AS incident_count FROM pairs
GROUP BY code_a, code_b ORDER BY incident_count DESC, code_a, code_b""")


def latest_incident_by_area_offence(incidents_df: DataFrame) -> DataFrame:
    """The most recent incident of each offence in each area.

    On one day the later clock time counts as more recent, unreadable times as the earliest, then
    the higher report number.
    """
    columns = ["area", "crm_cd", "dr_no", "date_occ", "time_occ", "location", "status"]
    order = [F.col("date_occ"), F.coalesce(minute_of_day("time_occ"), F.lit(-1)), F.col("dr_no")]
    return (last_per_group(incidents_df.where("date_occ IS NOT NULL").select(*columns), ["area", "crm_cd"], order)
            .select(*columns).orderBy("area", "crm_cd"))


def run_latest_incident_by_area_offence(spark: SparkSession, folder: str) -> DataFrame:
    return latest_incident_by_area_offence(_raw_incidents(
        spark, folder, ["area", "crm_cd", "dr_no", "date_occ", "time_occ", "location", "status"]))


LATEST_INCIDENT_BY_AREA_OFFENCE_SQL = reference_sql("""
, timed AS (SELECT *, CASE WHEN regexp_full_match(trim(time_occ), '[0-9]{1,4}')
                           THEN CAST(trim(time_occ) AS INTEGER) END AS hhmm
            FROM incidents WHERE date_occ IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (
               PARTITION BY area, crm_cd
               ORDER BY date_occ DESC, CASE WHEN hhmm < 2400 AND hhmm % 100 < 60 THEN hhmm ELSE -1 END DESC,
                        dr_no DESC) AS pick FROM timed)
SELECT area, crm_cd, dr_no, date_occ, time_occ, location, status FROM ranked WHERE pick = 1
ORDER BY area, crm_cd""")
