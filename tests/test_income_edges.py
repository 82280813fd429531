"""Edge cases of choosing the richest and poorest ZIP codes, on small hand-built tables.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from blotter.plans.income import descent_in_income_extremes, zip_income_incident_counts

INCIDENT_SCHEMA = "dr_no string, date_occ date, vict_descent string, lat double, lon double"
GEO_SCHEMA = "lat double, lon double, zipcode string"
INCOME_SCHEMA = "zip_code string, community string, income_text string, income double"


def incidents(spark, rows):
    return spark.createDataFrame(rows, INCIDENT_SCHEMA)


def day(year=2015):
    return dt.date(year, 6, 1)


def test_overlapping_ends_count_each_incident_once(spark):
    # Four ZIPs with k = 3: every ZIP is among both the three richest and the three poorest.
    rows = [(f"r{i}", day(), "B", 34.0 + i / 100, -118.0) for i in range(4)]
    geo = [(34.0 + i / 100, -118.0, f"9000{i}") for i in range(4)]
    income = [(f"9000{i}", "c", None, 1000.0 * (i + 1)) for i in range(4)]
    out = descent_in_income_extremes(incidents(spark, rows), spark.createDataFrame(geo, GEO_SCHEMA),
                                     spark.createDataFrame(income, INCOME_SCHEMA), 2015, 3)
    assert [(r.descent, r.incident_count) for r in out.collect()] == [("Black", 4)]


def test_null_income_never_chosen_and_repeated_zip_not_multiplied(spark):
    rows = [("a", day(), "W", 34.0, -118.0), ("b", day(), "H", 34.1, -118.0),
            ("c", day(), "H", 34.2, -118.0), ("d", day(2014), "H", 34.2, -118.0),
            ("e", day(), None, 34.2, -118.0)]
    geo = [(34.0, -118.0, "90001"), (34.1, -118.0, "90002"), (34.2, -118.0, "90003")]
    income = [("90001", "x", "n/a", None), ("90002", "y", "$5", 5.0), ("90002", "y2", "$7", 7.0),
              ("90003", "z", "$9", 9.0), ("90099", "rich", "$99", 99.0)]
    out = descent_in_income_extremes(incidents(spark, rows), spark.createDataFrame(geo, GEO_SCHEMA),
                                     spark.createDataFrame(income, INCOME_SCHEMA), 2015, 1)
    # 90099 has no incidents and 90001 no income: the ends are 90003 (high) and 90002 (low).
    assert sorted((r.descent, r.incident_count) for r in out.collect()) == [("Hispanic", 2)]


def test_zip_rank_counts_zero_for_zips_without_incidents(spark):
    rows = [("a", day(), "W", 34.0, -118.0), ("b", day(), "W", 34.0, -118.0)]
    geo = [(34.0, -118.0, "90001"), (34.0, -118.0, "90001")]
    income = [("90001", "x", "$5", 5.0), ("90002", "y", "$5", 5.0), ("90003", "z", "$9", 9.0)]
    out = zip_income_incident_counts(incidents(spark, rows), spark.createDataFrame(geo, GEO_SCHEMA),
                                     spark.createDataFrame(income, INCOME_SCHEMA), 2015)
    got = [(r.zip_code, r.income_rank, r.incident_count) for r in out.collect()]
    # A point listed twice doubles its incidents, as the row-level join would.
    assert got == [("90003", 1, 0), ("90001", 2, 4), ("90002", 2, 0)]
    assert out.where(F.col("incident_count") < 0).count() == 0
