"""Pieces shared by the analyses: populations, counts and the reference SQL base."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import is_located

# Firearms are weapon codes 100-199.
FIREARM_LOW, FIREARM_HIGH = 100, 199


def located(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Rows whose point is usable: both coordinates present and non-zero."""
    return df.where(is_located(lat, lon))


def is_firearm(code: str = "weapon_used_cd") -> Column:
    return F.col(code).between(FIREARM_LOW, FIREARM_HIGH)


def count_as(name: str = "incident_count") -> Column:
    return F.count(F.lit(1)).alias(name)


def share(numerator: str, denominator: str) -> Column:
    return (F.col(numerator) / F.col(denominator)).cast("double")


# Reference SQL (DuckDB dialect) for the merged incident table, used by the tests of the
# analyses: one row per dr_no, the newer extract preferred, dates parsed from their leading
# month/day/four-digit-year part. Each analysis's reference SQL starts with this block.
_DATE = ("TRY_CAST(try_strptime(regexp_extract({c}, "
         "'^\\s*([0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}})([^0-9]|$)', 1), '%m/%d/%Y') AS DATE)")
MERGED_INCIDENTS_CTE = f"""
WITH incidents AS (
    SELECT dr_no, {_DATE.format(c='date_rptd')} AS date_rptd,
           {_DATE.format(c='date_occ')} AS date_occ,
           time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes,
           vict_age, vict_sex, vict_descent, premis_cd, premis_desc, weapon_used_cd,
           weapon_desc, status, status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4,
           location, cross_street, lat, lon
    FROM (
        SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY source_rank) AS copy_number
        FROM (SELECT *, 0 AS source_rank FROM crime_recent
              UNION ALL
              SELECT *, 1 AS source_rank FROM crime_history)
    )
    WHERE copy_number = 1
),
geocodes AS (
    SELECT CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(lat) AS DOUBLE) END AS lat,
           CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(lon) AS DOUBLE) END AS lon,
           zipcode
    FROM revgeocoding
),
income AS (
    SELECT zip_code, community, estimated_median_income AS income_text,
           CASE WHEN regexp_full_match(trim(replace(replace(estimated_median_income, '$', ''), ',', '')),
                                       '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(replace(replace(estimated_median_income, '$', ''), ',', '')) AS DOUBLE)
           END AS income
    FROM income_2015
),
stations AS (
    SELECT fid,
           CASE WHEN regexp_full_match(trim(prec), '[+-]?[0-9]+') THEN TRY_CAST(trim(prec) AS BIGINT) END
               AS precinct,
           division,
           CASE WHEN regexp_full_match(trim(y), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(y) AS DOUBLE) END AS lat,
           CASE WHEN regexp_full_match(trim(x), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(x) AS DOUBLE) END AS lon,
           location
    FROM police_stations
)"""

# Day segment of the leading two characters of time_occ, in the reference SQL.
DAY_SEGMENT_SQL = """CASE
        WHEN NOT regexp_full_match(trim(substr({c}, 1, 2)), '[+-]?[0-9]+') OR {c} IS NULL THEN 'Unknown'
        WHEN CAST(trim(substr({c}, 1, 2)) AS INTEGER) BETWEEN 5 AND 11 THEN 'Morning'
        WHEN CAST(trim(substr({c}, 1, 2)) AS INTEGER) BETWEEN 12 AND 16 THEN 'Afternoon'
        WHEN CAST(trim(substr({c}, 1, 2)) AS INTEGER) BETWEEN 17 AND 20 THEN 'Evening'
        ELSE 'Night' END"""

# Located point, in the reference SQL.
LOCATED_SQL = "({t}lat IS NOT NULL AND {t}lon IS NOT NULL AND {t}lat <> 0 AND {t}lon <> 0)"

# Haversine distance in km, in the reference SQL.
HAVERSINE_SQL = """(2 * 6371.0 * atan2(
        sqrt(least(greatest(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)
             + cos(radians({lat1})) * cos(radians({lat2}))
               * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2), 0), 1)),
        sqrt(1 - least(greatest(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)
             + cos(radians({lat1})) * cos(radians({lat2}))
               * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2), 0), 1))))"""

# Descent label of a code, in the reference SQL.
DESCENT_SQL = """COALESCE(CASE {c}
        WHEN 'A' THEN 'Asian' WHEN 'B' THEN 'Black' WHEN 'C' THEN 'Caucasian'
        WHEN 'D' THEN 'Indian' WHEN 'F' THEN 'Filipino' WHEN 'G' THEN 'German'
        WHEN 'H' THEN 'Hispanic' WHEN 'I' THEN 'Italian' WHEN 'J' THEN 'Japanese'
        WHEN 'K' THEN 'Korean' WHEN 'L' THEN 'Laotian' WHEN 'O' THEN 'Other'
        WHEN 'P' THEN 'Pacific Islander' WHEN 'S' THEN 'Samoan' WHEN 'U' THEN 'Hawaiian'
        WHEN 'V' THEN 'Vietnamese' WHEN 'W' THEN 'White' WHEN 'X' THEN 'Unknown'
        WHEN 'Z' THEN 'Asian Indian' WHEN '-' THEN 'Not Specified' END, 'Unknown')"""


def reference_sql(body: str) -> str:
    """A complete reference query: the shared base followed by ``body``."""
    return MERGED_INCIDENTS_CTE + "\n" + body
