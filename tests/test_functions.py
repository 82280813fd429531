"""Column expressions on small hand-built rows, including malformed values."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from blotter.functions import (age_band, clock_hour, code_block, currency_amount, day_segment,
                               decimal_number, descent_label, haversine_km, is_hhmm,
                               is_located, leading_number, parse_report_date, tokens,
                               whole_number)
from blotter.functions.dates import in_year, iso_weekday


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def evaluate(spark, values, expr, dtype="string"):
    return [r[0] for r in one_column(spark, values, dtype).select(expr(F.col("v"))).collect()]


def test_report_dates(spark):
    got = evaluate(spark, ["01/08/2020 12:00:00 AM", "1/8/2020", "12/31/2019", "02/30/2020",
                           "01/08/20", "junk", None, "01/08/20201", " 03/04/2021 x"],
                   parse_report_date)
    assert got == [dt.date(2020, 1, 8), dt.date(2020, 1, 8), dt.date(2019, 12, 31), None,
                   None, None, None, None, dt.date(2021, 3, 4)]


def test_day_segments_by_leading_hour(spark):
    values = ["0459", "0500", "1159", "1200", "1659", "1700", "2059", "2100", "2400", "930",
              "ab00", None, "7", "-100"]
    got = evaluate(spark, values, day_segment)
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening",
                   "Evening", "Night", "Night", "Night", "Unknown", "Unknown", "Morning",
                   "Night"]


def test_clock_hour_reads_clock_times(spark):
    got = evaluate(spark, ["0730", "730", "0001", "2359", "2400", "1260", " 815 ", "12345",
                           "x", None], clock_hour)
    assert got == [7, 7, 0, 23, None, None, 8, None, None, None]


def test_hhmm_validity(spark):
    got = evaluate(spark, ["0000", "2359", "2400", "0760", "730", "07:30", None], is_hhmm)
    assert got == [True, True, False, False, False, False, False]


def test_descent_labels(spark):
    got = evaluate(spark, ["-", "X", "Q", "h", None, "B", "Z"], descent_label)
    assert got == ["Not Specified", "Unknown", "Unknown", "Unknown", "Unknown", "Black",
                   "Asian Indian"]


def test_age_bands(spark):
    got = evaluate(spark, [0, 1, 17, 18, 64, 65, 110, 111, -1, None], age_band, "int")
    assert got == ["unknown", "0-17", "0-17", "18-24", "55-64", "65+", "65+", "unknown",
                   "unknown", "unknown"]


def test_code_blocks(spark):
    got = evaluate(spark, [15, 99, 100, 199, 200, 1000, None], code_block, "bigint")
    assert got == [0, 0, 1, 1, 2, 10, None]


def test_number_parsing(spark):
    assert evaluate(spark, ["$52,806", "52,806", "n/a", None, "$ 1,000.50", "1e3", "--1"],
                    currency_amount) == [52806.0, 52806.0, None, None, 1000.5, 1000.0, None]
    assert evaluate(spark, ["$52,806"], leading_number) == [52.0]
    assert evaluate(spark, ["34.05", " 34.0500 ", "x", "Infinity", "1.5d"],
                    decimal_number) == [34.05, 34.05, None, None, None]
    assert evaluate(spark, [" 01", "7", "1.0", "x", None, "+3"],
                    whole_number) == [1, 7, None, None, None, 3]


def test_tokens(spark):
    got = evaluate(spark, ["0416  1822 ", None, "", "0416 0416"], tokens)
    assert got == [["0416", "1822"], [], [], ["0416", "0416"]]


def test_haversine_known_distances(spark):
    rows = [(0.0, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 180.0),
            (None, 0.0, 0.0, 1.0), (34.05, -118.25, 34.05, -118.25)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == 0.0
    assert math.isclose(got[1], 111.195, abs_tol=1e-3)
    assert math.isclose(got[2], 20015.087, abs_tol=1e-3)
    assert got[3] is None
    assert got[4] == 0.0


def test_located_points(spark):
    rows = [(0.0, 0.0), (34.0, 0.0), (0.0, -118.0), (None, -118.0), (34.0, -118.0)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    assert [r[0] for r in df.select(is_located()).collect()] == [False, False, False, False,
                                                                 True]


def test_year_range_and_weekday(spark):
    df = spark.createDataFrame([(dt.date(2015, 1, 1),), (dt.date(2015, 12, 31),),
                                (dt.date(2016, 1, 1),), (None,)], "d date")
    assert [r[0] for r in df.select(in_year("d", 2015)).collect()] == [True, True, False, None]
    monday = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 7),)], "d date")
    assert [r[0] for r in monday.select(iso_weekday("d")).collect()] == [1, 7]


@pytest.mark.parametrize("sql_first", [True])
def test_sql_function_matches_column_function(spark, sql_first):
    from blotter.functions import register_sql_functions
    register_sql_functions(spark)
    df = spark.createDataFrame([(34.0, -118.0, 34.1, -118.3), (None, 1.0, 2.0, 3.0)],
                               "a double, b double, c double, d double")
    df.createOrReplaceTempView("pairs")
    via_sql = [r[0] for r in spark.sql("SELECT haversine_km(a, b, c, d) FROM pairs").collect()]
    via_col = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert via_sql == via_col


def test_white_space_of_any_kind_around_numbers_and_times(spark):
    row = spark.createDataFrame([("\t34.05\r\n", "\n 7\t", "\t730 ")], "a string, b string, c string").select(
        decimal_number("a"), whole_number("b"), clock_hour("c")).first()
    assert tuple(row) == (34.05, 7, 7)
