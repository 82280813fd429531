"""Schemas of the raw inputs and of the typed tables built from them."""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 columns of an incident extract, by position. The two dates arrive as text such as
# ``08/30/2011 12:00:00 AM`` and are parsed at ingest; everything else keeps its stored type.
INCIDENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("dr_no", T.StringType()),
    ("date_rptd", T.StringType()),
    ("date_occ", T.StringType()),
    ("time_occ", T.StringType()),
    ("area", T.StringType()),
    ("area_name", T.StringType()),
    ("rpt_dist_no", T.StringType()),
    ("part_1_2", T.LongType()),
    ("crm_cd", T.LongType()),
    ("crm_cd_desc", T.StringType()),
    ("mocodes", T.StringType()),
    ("vict_age", T.IntegerType()),
    ("vict_sex", T.StringType()),
    ("vict_descent", T.StringType()),
    ("premis_cd", T.LongType()),
    ("premis_desc", T.StringType()),
    ("weapon_used_cd", T.LongType()),
    ("weapon_desc", T.StringType()),
    ("status", T.StringType()),
    ("status_desc", T.StringType()),
    ("crm_cd_1", T.LongType()),
    ("crm_cd_2", T.LongType()),
    ("crm_cd_3", T.LongType()),
    ("crm_cd_4", T.LongType()),
    ("location", T.StringType()),
    ("cross_street", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
]

INCIDENT_COLUMNS = [name for name, _ in INCIDENT_FIELDS]
DATE_COLUMNS = ("date_rptd", "date_occ")

# Raw extract schema: positional, with the dates still text.
RAW_INCIDENT_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in INCIDENT_FIELDS])

# Stored incident table schema: the same columns with parsed dates.
INCIDENT_SCHEMA = T.StructType(
    [T.StructField(name, T.DateType() if name in DATE_COLUMNS else dtype, True)
     for name, dtype in INCIDENT_FIELDS])

# Lookup files arrive as headed text; only these columns are used, selected by name.
GEOCODE_SOURCE_COLUMNS = ("lat", "lon", "zipcode")
INCOME_SOURCE_COLUMNS = ("zip_code", "community", "estimated_median_income")
STATION_SOURCE_COLUMNS = ("fid", "x", "y", "division", "location", "prec")

GEOCODE_SCHEMA = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("zipcode", T.StringType()),
])

INCOME_SCHEMA = T.StructType([
    T.StructField("zip_code", T.StringType()),
    T.StructField("community", T.StringType()),
    T.StructField("income_text", T.StringType()),
    T.StructField("income", T.DoubleType()),
])

STATION_SCHEMA = T.StructType([
    T.StructField("fid", T.StringType()),
    T.StructField("precinct", T.LongType()),
    T.StructField("division", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("location", T.StringType()),
])

# Names of the raw tables in an input folder.
HISTORY = "crime_history"
RECENT = "crime_recent"
GEOCODES = "revgeocoding"
INCOME = "income_2015"
STATIONS = "police_stations"
RAW_TABLES = (HISTORY, RECENT, GEOCODES, INCOME, STATIONS)
