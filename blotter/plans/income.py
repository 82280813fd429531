"""Victim demographics by ZIP code and ZIP income.

Incidents reach ZIP codes through the reverse-geocoding table by exact point equality. The
join is done after counting incidents per point (and per the keys a query needs), so the
fact side shrinks to distinct points before it is shuffled, and a point holding a large
share of all incidents arrives as one partially aggregated row per map task rather than as
millions of rows. Counts are then multiplied through the join exactly as the row-level join
would multiply them: a point listed n times contributes its count n times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import in_year, year_of
from blotter.functions.labels import descent_label
from blotter.operators.joins import bounded_broadcast, join_geocode
from blotter.operators.ranking import extreme_keys
from blotter.plans.common import DESCENT_SQL, count_as, reference_sql
from blotter.sources.ingest import incidents, typed_geocodes, typed_income, zip_incomes
from blotter.sources.readers import RawTables

# ZIP code tables are bounded by the number of ZIP codes in a country (tens of thousands),
# so the per-ZIP income lookup is broadcast behind this checked bound.
MAX_ZIPS = 100_000


def counts_per_zip(rows: DataFrame, geocodes: DataFrame, keys) -> DataFrame:
    """Count ``rows`` per point and ``keys``, join to ZIP codes, and sum per ZIP and keys.

    Returns ``zipcode, *keys, n``. Unmatched points drop; a point listed n times counts n
    times, as a row-level inner join would.
    """
    per_point = rows.groupBy("lat", "lon", *keys).agg(count_as("n"))
    joined = join_geocode(per_point, geocodes.select("lat", "lon", "zipcode"))
    return joined.groupBy("zipcode", *keys).agg(F.sum("n").alias("n"))


def _descent_in_extremes(rows: DataFrame, geocodes: DataFrame, income: DataFrame,
                         k: int) -> DataFrame:
    """Core of the descent-in-income-extremes analyses for rows carrying a ``year`` key."""
    per_zip = counts_per_zip(rows, geocodes, ["year", "vict_descent"])
    incomes = bounded_broadcast(zip_incomes(income), MAX_ZIPS)
    with_income = per_zip.join(incomes, per_zip["zipcode"] == incomes["zip_code"])
    # Rows are per (year, ZIP, descent code); ordering them by income and then ZIP text makes
    # dense_rank the position of the ZIP among the year's distinct ZIPs, so the k highest and
    # k lowest are chosen on the same rows, without a second pass to list the candidates.
    high = Window.partitionBy("year").orderBy(F.col("income").desc(), F.col("zip_code"))
    low = Window.partitionBy("year").orderBy(F.col("income").asc(), F.col("zip_code"))
    picked = (with_income
              .withColumn("_high", F.dense_rank().over(high))
              .withColumn("_low", F.dense_rank().over(low))
              .where((F.col("_high") <= k) | (F.col("_low") <= k)))
    return (picked.groupBy("year", descent_label("vict_descent").alias("descent"))
            .agg(F.sum("n").cast("bigint").alias("incident_count")))


def descent_in_income_extremes(incidents_df: DataFrame, geocodes: DataFrame,
                               income: DataFrame, year: int = 2015, k: int = 3) -> DataFrame:
    """Victim descent of one year's incidents in the ``k`` richest and ``k`` poorest ZIPs.

    Only ZIPs with a qualifying incident (victim descent known, point geocoded, ZIP with an
    income) are ranked; ties go to the lower ZIP text; both ends are pooled so a ZIP counts
    once. Counts are by label, so ``X`` and unknown codes merge into ``Unknown``.
    """
    rows = (incidents_df
            .where(in_year("date_occ", year) & F.col("vict_descent").isNotNull())
            .select(F.lit(year).cast("bigint").alias("year"), "lat", "lon", "vict_descent"))
    out = _descent_in_extremes(rows, geocodes, income, k)
    return (out.select("descent", "incident_count")
            .orderBy(F.col("incident_count").desc(), F.col("descent")))


def descent_in_income_extremes_by_year(incidents_df: DataFrame, geocodes: DataFrame,
                                       income: DataFrame, k: int = 3) -> DataFrame:
    """The same for every year of occurrence, with the ZIPs chosen separately per year."""
    rows = (incidents_df
            .where(F.col("date_occ").isNotNull() & F.col("vict_descent").isNotNull())
            .select(year_of("date_occ").alias("year"), "lat", "lon", "vict_descent"))
    out = _descent_in_extremes(rows, geocodes, income, k)
    return out.orderBy(F.col("year"), F.col("incident_count").desc(), F.col("descent"))


def _inputs(spark: SparkSession, folder: str, columns):
    raw = RawTables(spark, folder)
    return (incidents(raw, columns), typed_geocodes(raw.geocodes), typed_income(raw.income))


_Q3_COLUMNS = ["date_occ", "vict_descent", "lat", "lon"]


def run_descent_in_income_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return descent_in_income_extremes(*_inputs(spark, folder, _Q3_COLUMNS))


def run_descent_in_income_extremes_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return descent_in_income_extremes_by_year(*_inputs(spark, folder, _Q3_COLUMNS))


_EXTREMES_SQL = """
, zip_income AS (SELECT zip_code, max(income) AS income FROM income
                 WHERE income IS NOT NULL GROUP BY zip_code),
qualifying AS (
    SELECT CAST(year(i.date_occ) AS BIGINT) AS year, i.vict_descent, g.zipcode, z.income
    FROM incidents i
    JOIN geocodes g ON i.lat = g.lat AND i.lon = g.lon
    JOIN zip_income z ON g.zipcode = z.zip_code
    WHERE i.vict_descent IS NOT NULL AND i.date_occ IS NOT NULL {year_filter}),
candidates AS (SELECT DISTINCT year, zipcode, income FROM qualifying),
chosen AS (
    SELECT year, zipcode FROM (
        SELECT *, row_number() OVER (PARTITION BY year ORDER BY income DESC, zipcode) AS hi,
                  row_number() OVER (PARTITION BY year ORDER BY income ASC, zipcode) AS lo
        FROM candidates) WHERE hi <= 3 OR lo <= 3),
labelled AS (
    SELECT q.year, """ + DESCENT_SQL.format(c="q.vict_descent") + """ AS descent
    FROM qualifying q SEMI JOIN chosen c ON q.year = c.year AND q.zipcode = c.zipcode)
"""

DESCENT_IN_INCOME_EXTREMES_SQL = reference_sql(
    _EXTREMES_SQL.format(year_filter="AND i.date_occ >= DATE '2015-01-01' "
                                     "AND i.date_occ < DATE '2016-01-01'") + """
SELECT descent, count(*) AS incident_count FROM labelled GROUP BY 1
ORDER BY incident_count DESC, descent""")

DESCENT_IN_INCOME_EXTREMES_BY_YEAR_SQL = reference_sql(
    _EXTREMES_SQL.format(year_filter="") + """
SELECT year, descent, count(*) AS incident_count FROM labelled GROUP BY 1, 2
ORDER BY year, incident_count DESC, descent""")


def descent_counts_by_zip(incidents_df: DataFrame, geocodes: DataFrame,
                          year: int = 2015) -> DataFrame:
    """Per ZIP code, one year's geocoded incidents counted by victim descent label."""
    rows = (incidents_df.where(in_year("date_occ", year))
            .select("lat", "lon", descent_label("vict_descent").alias("descent")))
    per_zip = counts_per_zip(rows, geocodes, ["descent"])
    return (per_zip.select("zipcode", "descent",
                           F.col("n").cast("bigint").alias("incident_count"))
            .orderBy(F.col("zipcode"), F.col("incident_count").desc(), F.col("descent")))


def run_descent_counts_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    inc, geo, _ = _inputs(spark, folder, _Q3_COLUMNS)
    return descent_counts_by_zip(inc, geo)


DESCENT_COUNTS_BY_ZIP_SQL = reference_sql("""
SELECT g.zipcode, """ + DESCENT_SQL.format(c="i.vict_descent") + """ AS descent,
       count(*) AS incident_count
FROM incidents i JOIN geocodes g ON i.lat = g.lat AND i.lon = g.lon
WHERE i.date_occ >= DATE '2015-01-01' AND i.date_occ < DATE '2016-01-01'
GROUP BY 1, 2 ORDER BY zipcode, incident_count DESC, descent""")


def income_extreme_zips(income: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` ZIPs with the highest and the ``k`` with the lowest income, incidents or not;
    ties go to the lower ZIP text."""
    chosen = extreme_keys(zip_incomes(income), "zip_code", "income", k)
    return chosen.select("zip_code", "income", "side").orderBy("side", "income", "zip_code")


def run_income_extreme_zips(spark: SparkSession, folder: str) -> DataFrame:
    return income_extreme_zips(typed_income(RawTables(spark, folder).income))


INCOME_EXTREME_ZIPS_SQL = reference_sql("""
, zip_income AS (SELECT zip_code, max(income) AS income FROM income
                 WHERE income IS NOT NULL GROUP BY zip_code)
SELECT zip_code, income, 'high' AS side FROM (
    SELECT * FROM zip_income ORDER BY income DESC, zip_code LIMIT 3)
UNION ALL
SELECT zip_code, income, 'low' AS side FROM (
    SELECT * FROM zip_income ORDER BY income ASC, zip_code LIMIT 3)""")


def income_parse_report(income: DataFrame) -> DataFrame:
    """Per ZIP text of the income file: rows, parsed rows, distinct incomes, the chosen
    (largest) income and whether the rows disagree."""
    return (income.groupBy("zip_code").agg(
        count_as("row_count"),
        F.count("income").alias("parsed_count"),
        F.countDistinct("income").alias("distinct_incomes"),
        F.max("income").alias("chosen_income"))
        .withColumn("conflicting", F.col("distinct_incomes") > 1)
        .orderBy("zip_code"))


def run_income_parse_report(spark: SparkSession, folder: str) -> DataFrame:
    return income_parse_report(typed_income(RawTables(spark, folder).income))


INCOME_PARSE_REPORT_SQL = reference_sql("""
SELECT zip_code, count(*) AS row_count, count(income) AS parsed_count,
       count(DISTINCT income) AS distinct_incomes, max(income) AS chosen_income,
       count(DISTINCT income) > 1 AS conflicting
FROM income GROUP BY zip_code ORDER BY zip_code""")


def zip_income_incident_counts(incidents_df: DataFrame, geocodes: DataFrame,
                               income: DataFrame, year: int = 2015) -> DataFrame:
    """Every ZIP with an income: its income rank (highest first, with gaps) and its number of
    geocoded incidents in ``year`` (0 when none).

    The rank is a window over the per-ZIP income table, which is bounded by the number of
    ZIP codes and does not grow with the incidents.
    """
    rows = incidents_df.where(in_year("date_occ", year)).select("lat", "lon")
    per_zip = counts_per_zip(rows, geocodes, [])
    zips = zip_incomes(income)
    ranked = zips.withColumn("income_rank",
                             F.rank().over(Window.orderBy(F.col("income").desc()))
                             .cast("bigint"))
    out = ranked.join(per_zip, ranked["zip_code"] == per_zip["zipcode"], "left")
    return (out.select("zip_code", "income", "income_rank",
                       F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("incident_count"))
            .orderBy("income_rank", "zip_code"))


def run_zip_income_incident_counts(spark: SparkSession, folder: str) -> DataFrame:
    return zip_income_incident_counts(*_inputs(spark, folder, ["date_occ", "lat", "lon"]))


ZIP_INCOME_INCIDENT_COUNTS_SQL = reference_sql("""
, zip_income AS (SELECT zip_code, max(income) AS income FROM income
                 WHERE income IS NOT NULL GROUP BY zip_code),
per_zip AS (SELECT g.zipcode, count(*) AS n
            FROM incidents i JOIN geocodes g ON i.lat = g.lat AND i.lon = g.lon
            WHERE i.date_occ >= DATE '2015-01-01' AND i.date_occ < DATE '2016-01-01'
            GROUP BY 1)
SELECT z.zip_code, z.income, CAST(rank() OVER (ORDER BY z.income DESC) AS BIGINT) AS income_rank,
       COALESCE(p.n, 0) AS incident_count
FROM zip_income z LEFT JOIN per_zip p ON z.zip_code = p.zipcode
ORDER BY income_rank, zip_code""")


def incidents_by_income_band(incidents_df: DataFrame, geocodes: DataFrame, income: DataFrame,
                             bands: int = 5) -> DataFrame:
    """Per year of occurrence and income band of the ZIP code (1 lowest to ``bands``
    highest, equal-count bands of the ZIPs with an income, ties ordered by ZIP text): the
    ZIPs in the band, the geocoded incidents in them and incidents per ZIP.

    Bands are assigned over the per-ZIP income table, which is bounded by the number of ZIP
    codes; incidents reach ZIPs through per-point counts as in the other ZIP analyses.
    """
    zips = zip_incomes(income)
    banded = bounded_broadcast(
        zips.withColumn("income_band", F.ntile(bands).over(
            Window.orderBy(F.col("income"), F.col("zip_code"))).cast("bigint")), MAX_ZIPS)
    zips_per_band = banded.groupBy("income_band").agg(F.count(F.lit(1)).alias("zip_count"))
    rows = (incidents_df.where(F.col("date_occ").isNotNull())
            .select(year_of("date_occ").alias("year"), "lat", "lon"))
    per_zip = counts_per_zip(rows, geocodes, ["year"])
    joined = per_zip.join(banded, per_zip["zipcode"] == banded["zip_code"])
    per_band = joined.groupBy("year", "income_band").agg(
        F.sum("n").cast("bigint").alias("incident_count"))
    return (per_band.join(zips_per_band, "income_band")
            .select("year", "income_band", "zip_count", "incident_count",
                    (F.col("incident_count") / F.col("zip_count")).alias("incidents_per_zip"))
            .orderBy("year", "income_band"))


def run_incidents_by_income_band(spark: SparkSession, folder: str) -> DataFrame:
    return incidents_by_income_band(*_inputs(spark, folder, ["date_occ", "lat", "lon"]))


INCIDENTS_BY_INCOME_BAND_SQL = reference_sql("""
, zip_income AS (SELECT zip_code, max(income) AS income FROM income
                 WHERE income IS NOT NULL GROUP BY zip_code),
banded AS (SELECT zip_code, CAST(ntile(5) OVER (ORDER BY income, zip_code) AS BIGINT)
                  AS income_band FROM zip_income),
zips_per_band AS (SELECT income_band, count(*) AS zip_count FROM banded GROUP BY 1),
joined AS (SELECT CAST(year(i.date_occ) AS BIGINT) AS year, b.income_band
           FROM incidents i JOIN geocodes g ON i.lat = g.lat AND i.lon = g.lon
           JOIN banded b ON g.zipcode = b.zip_code
           WHERE i.date_occ IS NOT NULL)
SELECT j.year, j.income_band, z.zip_count, count(*) AS incident_count,
       count(*)::DOUBLE / z.zip_count AS incidents_per_zip
FROM joined j JOIN zips_per_band z USING (income_band)
GROUP BY j.year, j.income_band, z.zip_count ORDER BY j.year, j.income_band""")
