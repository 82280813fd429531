"""Data quality of the raw extracts and of the merged incident table.

Rows whose report number may occur several times are grouped by their full content (which also
collapses exact repeats on the map side), then by report number, then into totals. All other rows
are counted where they are. Nothing is collected to the driver and no group needs all its rows in
one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.clock import is_hhmm
from blotter.functions.dates import parse_report_date
from blotter.operators.repeats import split_repeated
from blotter.plans.common import count_as, reference_sql
from blotter.sources import schemas as S
from blotter.sources.ingest import incidents, merge_extracts
from blotter.sources.readers import RawTables
from blotter.sources.sinks import stored, write_table_once


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: position, name, Spark SQL type name and the table's
    row count (repeated rows counted each time)."""
    parts = []
    for name, df in tables.items():
        columns = F.array(*[
            F.struct(F.lit(i + 1).cast("bigint").alias("column_position"),
                     F.lit(field.name).alias("column_name"),
                     F.lit(field.dataType.simpleString()).alias("data_type"))
            for i, field in enumerate(df.schema.fields)])
        counted = df.agg(count_as("row_count"))
        parts.append(counted.select(F.lit(name).alias("table_name"), F.inline(columns),
                                    "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", "column_position")


def run_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return table_profile({name: raw.stored(name) for name in S.RAW_TABLES})


QUALITY_RULES = ("repeated_row", "repeated_dr_no", "date_occ_unparsable",
                 "date_rptd_unparsable", "reported_before_occurred", "time_not_hhmm",
                 "point_missing", "point_placeholder", "age_out_of_range")


def _row_flags() -> dict:
    occ, rptd = parse_report_date("date_occ"), parse_report_date("date_rptd")
    lat, lon = F.col("lat"), F.col("lon")
    return {
        "date_occ_unparsable": occ.isNull(),
        "date_rptd_unparsable": rptd.isNull(),
        "reported_before_occurred": F.coalesce(rptd < occ, F.lit(False)),
        "time_not_hhmm": ~is_hhmm("time_occ"),
        "point_missing": lat.isNull() | lon.isNull(),
        "point_placeholder": F.coalesce(lat.isNotNull() & lon.isNotNull()
                                        & ((lat == 0) | (lon == 0)), F.lit(False)),
        "age_out_of_range": F.coalesce((F.col("vict_age") < 0) | (F.col("vict_age") > 110),
                                       F.lit(False)),
    }


def extract_quality(extract: DataFrame, table_name: str) -> DataFrame:
    """Rule violation counts of one raw extract: ``table_name, rule, row_count``."""
    versions = split_repeated(extract, "dr_no")[1].groupBy(*S.INCIDENT_COLUMNS).agg(count_as("n"))
    per_id = versions.groupBy("dr_no").agg(F.sum("n").alias("n"), count_as("versions"))
    repeats = per_id.agg(F.sum(F.col("n") - F.col("versions")).alias("repeated_row"),
                         F.sum(F.col("n") - 1).alias("repeated_dr_no"))
    violations = extract.agg(*[F.count_if(cond).alias(name) for name, cond in _row_flags().items()])

    def long(measures: DataFrame) -> DataFrame:
        return (measures.select(*[F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias(r) for r in measures.columns])
                .unpivot([], measures.columns, "rule", "row_count")
                .select(F.lit(table_name).alias("table_name"), "rule", "row_count"))
    return long(repeats).unionByName(long(violations))


def data_quality_report(history: DataFrame, recent: DataFrame) -> DataFrame:
    """Rule violation counts for both raw extracts (zero counts included)."""
    return (extract_quality(history, S.HISTORY)
            .unionByName(extract_quality(recent, S.RECENT))
            .orderBy("table_name", "rule"))


def run_data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return data_quality_report(raw.history, raw.recent)


_RAW_DATE = ("TRY_CAST(try_strptime(regexp_extract({c}, "
             "'^\\s*([0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}})([^0-9]|$)', 1), '%m/%d/%Y') AS DATE)")
_QUALITY_ONE_SQL = """
SELECT '{t}' AS table_name, rule, row_count FROM (
  SELECT
    (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_row,
    (SELECT count(*) FROM {t}) - (SELECT count(DISTINCT dr_no) + max(CASE WHEN dr_no IS NULL THEN 1 ELSE 0 END) FROM {t}) AS repeated_dr_no,
    (SELECT count(*) FROM {t} WHERE {occ} IS NULL) AS date_occ_unparsable,
    (SELECT count(*) FROM {t} WHERE {rptd} IS NULL) AS date_rptd_unparsable,
    (SELECT count(*) FROM {t} WHERE {rptd} < {occ}) AS reported_before_occurred,
    (SELECT count(*) FROM {t} WHERE NOT COALESCE(regexp_full_match(time_occ, '[0-9]{{4}}')
        AND TRY_CAST(substr(time_occ, 1, 2) AS INTEGER) <= 23
        AND TRY_CAST(substr(time_occ, 3, 2) AS INTEGER) <= 59, FALSE)) AS time_not_hhmm,
    (SELECT count(*) FROM {t} WHERE lat IS NULL OR lon IS NULL) AS point_missing,
    (SELECT count(*) FROM {t} WHERE lat IS NOT NULL AND lon IS NOT NULL
        AND (lat = 0 OR lon = 0)) AS point_placeholder,
    (SELECT count(*) FROM {t} WHERE vict_age < 0 OR vict_age > 110) AS age_out_of_range
) UNPIVOT (row_count FOR rule IN (repeated_row, repeated_dr_no, date_occ_unparsable,
    date_rptd_unparsable, reported_before_occurred, time_not_hhmm, point_missing,
    point_placeholder, age_out_of_range))"""

DATA_QUALITY_REPORT_SQL = reference_sql(
    "SELECT * FROM (" + _QUALITY_ONE_SQL.format(
        t="crime_history", occ=_RAW_DATE.format(c="date_occ"),
        rptd=_RAW_DATE.format(c="date_rptd"))
    + "\nUNION ALL\n" + _QUALITY_ONE_SQL.format(
        t="crime_recent", occ=_RAW_DATE.format(c="date_occ"),
        rptd=_RAW_DATE.format(c="date_rptd"))
    + ") ORDER BY table_name, rule")


def duplicate_report_audit(history: DataFrame, recent: DataFrame) -> DataFrame:
    """Report numbers with more than one raw row across both extracts: rows per extract,
    distinct versions (all 28 columns, NULL equal to NULL) and whether versions conflict."""
    tagged = (history.withColumn("_older", F.lit(1))
              .unionByName(recent.withColumn("_older", F.lit(0))))
    versions = split_repeated(tagged, "dr_no")[1].groupBy(*S.INCIDENT_COLUMNS).agg(
        F.sum("_older").alias("h"), F.sum(1 - F.col("_older")).alias("r"))
    per_id = versions.groupBy("dr_no").agg(
        F.sum("h").cast("bigint").alias("history_rows"),
        F.sum("r").cast("bigint").alias("recent_rows"),
        count_as("versions"))
    return (per_id.where(F.col("history_rows") + F.col("recent_rows") > 1)
            .withColumn("conflicting", F.col("versions") > 1)
            .orderBy("dr_no"))


def run_duplicate_report_audit(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return duplicate_report_audit(raw.history, raw.recent)


DUPLICATE_REPORT_AUDIT_SQL = reference_sql("""
, tagged AS (SELECT *, 1 AS older FROM crime_history UNION ALL SELECT *, 0 FROM crime_recent),
versions AS (SELECT dr_no, sum(older) AS h, sum(1 - older) AS r
             FROM tagged
             GROUP BY dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no,
                      part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent,
                      premis_cd, premis_desc, weapon_used_cd, weapon_desc, status, status_desc,
                      crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, location, cross_street, lat, lon)
SELECT dr_no, sum(h)::BIGINT AS history_rows, sum(r)::BIGINT AS recent_rows,
       count(*) AS versions, count(*) > 1 AS conflicting
FROM versions GROUP BY dr_no HAVING sum(h) + sum(r) > 1 ORDER BY dr_no""")


def status_changes_between_extracts(history: DataFrame, recent: DataFrame) -> DataFrame:
    """For report numbers in both extracts: each (older status, newer status) pair with the
    number of report numbers showing it. Statuses are deduplicated per report number and
    extract before the join, so the pairs per report number are bounded by the few status
    codes rather than by the number of copies."""
    old = history.select("dr_no", F.col("status").alias("old_status")).distinct()
    new = recent.select("dr_no", F.col("status").alias("new_status")).distinct()
    pairs = old.join(new, "dr_no")
    return (pairs.groupBy("old_status", "new_status").agg(count_as("report_count"))
            .orderBy(F.col("report_count").desc(), F.col("old_status"), F.col("new_status")))


def run_status_changes_between_extracts(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return status_changes_between_extracts(raw.history, raw.recent)


STATUS_CHANGES_BETWEEN_EXTRACTS_SQL = reference_sql("""
, old AS (SELECT DISTINCT dr_no, status AS old_status FROM crime_history),
new AS (SELECT DISTINCT dr_no, status AS new_status FROM crime_recent)
SELECT old_status, new_status, count(DISTINCT o.dr_no) AS report_count
FROM old o JOIN new n ON o.dr_no = n.dr_no
GROUP BY 1, 2 ORDER BY report_count DESC, old_status, new_status""")


CONTROL_MEASURES = ("history_rows", "recent_rows", "history_ids", "recent_ids", "shared_ids",
                    "merged_rows")


def ingest_control_totals(history: DataFrame, recent: DataFrame) -> DataFrame:
    """Control totals reconciling the raw extracts with the merged table.

    ``merged_rows`` counts the table that the merge gives; all else comes from the extracts. The
    merge is right if ``merged_rows = history_ids + recent_ids - shared_ids``.
    """
    tagged = (history.select("dr_no", F.lit(1).alias("_older"))
              .unionByName(recent.select("dr_no", F.lit(0).alias("_older"))))
    per_id = tagged.groupBy("dr_no").agg(F.sum("_older").alias("h"),
                                        F.sum(1 - F.col("_older")).alias("r"))
    totals = per_id.agg(
        F.sum("h").alias("history_rows"), F.sum("r").alias("recent_rows"),
        F.count(F.when(F.col("h") > 0, 1)).alias("history_ids"),
        F.count(F.when(F.col("r") > 0, 1)).alias("recent_ids"),
        F.count(F.when((F.col("h") > 0) & (F.col("r") > 0), 1)).alias("shared_ids"))
    merged = merge_extracts(history, recent, ["dr_no"]).agg(count_as("merged_rows"))
    typed = totals.join(F.broadcast(merged)).select(*[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m)
                            for m in CONTROL_MEASURES])
    return typed.unpivot([], list(CONTROL_MEASURES), "measure", "value")


def run_ingest_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return ingest_control_totals(raw.history, raw.recent)


INGEST_CONTROL_TOTALS_SQL = reference_sql("""
SELECT * FROM (SELECT
    (SELECT count(*) FROM crime_history) AS history_rows,
    (SELECT count(*) FROM crime_recent) AS recent_rows,
    (SELECT count(*) FROM (SELECT DISTINCT dr_no FROM crime_history)) AS history_ids,
    (SELECT count(*) FROM (SELECT DISTINCT dr_no FROM crime_recent)) AS recent_ids,
    (SELECT count(*) FROM (SELECT DISTINCT dr_no FROM crime_history
                           INTERSECT SELECT DISTINCT dr_no FROM crime_recent)) AS shared_ids,
    (SELECT count(*) FROM incidents) AS merged_rows)
UNPIVOT (value FOR measure IN (history_rows, recent_rows, history_ids, recent_ids, shared_ids,
                              merged_rows))""")


VALIDATION_RULES = ("date_occ_missing", "reported_before_occurred", "time_not_hhmm",
                    "point_missing")


def with_failed_rules(incidents_df: DataFrame) -> DataFrame:
    """Incidents with ``reasons``: the names of the validation rules each one fails."""
    lat, lon = F.col("lat"), F.col("lon")
    checks = {
        "date_occ_missing": F.col("date_occ").isNull(),
        "reported_before_occurred": F.coalesce(F.col("date_rptd") < F.col("date_occ"),
                                               F.lit(False)),
        "time_not_hhmm": ~is_hhmm("time_occ"),
        "point_missing": lat.isNull() | lon.isNull() | (lat == 0) | (lon == 0),
    }
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]),
                       lambda r: r.isNotNull())
    return incidents_df.withColumn("reasons", reasons)


def quarantine_invalid_incidents(incidents_df: DataFrame, valid_target: str,
                                 quarantine_target: str) -> DataFrame:
    """Write valid incidents and quarantined incidents (with all their reasons) as two
    tables; return one row per quarantined incident and failed rule.

    The classified table is stored once, so both writes read the same rows and the
    merge behind ``incidents_df`` runs once; every incident lands in exactly one table.
    Each table is written only if it is not already complete, so a rerun after a stop
    between the two writes finishes the missing one.
    """
    classified = stored(with_failed_rules(incidents_df), "classified")
    write_table_once(classified.where(F.size("reasons") == 0).drop("reasons"), valid_target)
    write_table_once(classified.where(F.size("reasons") > 0), quarantine_target)
    quarantined = incidents_df.sparkSession.read.parquet(quarantine_target)
    return quarantined.select("dr_no", F.explode("reasons").alias("reason"))


def run_quarantine_invalid_incidents(spark: SparkSession, folder: str) -> DataFrame:
    from blotter.session import scratch_path
    base = scratch_path(spark, "quarantine")
    return quarantine_invalid_incidents(incidents(RawTables(spark, folder)),
                                        f"{base}/valid", f"{base}/quarantined")


QUARANTINE_INVALID_INCIDENTS_SQL = reference_sql("""
SELECT dr_no, 'date_occ_missing' AS reason FROM incidents WHERE date_occ IS NULL
UNION ALL
SELECT dr_no, 'reported_before_occurred' FROM incidents WHERE date_rptd < date_occ
UNION ALL
SELECT dr_no, 'time_not_hhmm' FROM incidents
WHERE NOT COALESCE(regexp_full_match(time_occ, '[0-9]{4}')
                   AND TRY_CAST(substr(time_occ, 1, 2) AS INTEGER) <= 23
                   AND TRY_CAST(substr(time_occ, 3, 2) AS INTEGER) <= 59, FALSE)
UNION ALL
SELECT dr_no, 'point_missing' FROM incidents
WHERE lat IS NULL OR lon IS NULL OR lat = 0 OR lon = 0""")
