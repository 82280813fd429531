"""Column parsers against plain-Python statements of the same rules, on generated text.

Each example is a whole list of values evaluated in one Spark pass, so that hypothesis can
explore many odd strings without one Spark job per string.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions import (clock_hour, currency_amount, day_segment, decimal_number,
                               parse_report_date, tokens, whole_number)

SETTINGS = dict(max_examples=25, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])

digits = st.text(alphabet="0123456789", min_size=0, max_size=6)
noise = st.text(alphabet="0123456789 /:-+.,$abAPM\t", min_size=0, max_size=26)
dates = st.builds(lambda m, d, y, tail: f"{m}/{d}/{y}{tail}",
                  st.integers(0, 13).map(str), st.integers(0, 32).map(str),
                  st.integers(1, 99999).map(str),
                  st.sampled_from(["", " 12:00:00 AM", "x", "1", " "]))


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def python_date(text):
    if text is None:
        return None
    m = re.match(r"^\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?![0-9])", text)
    if not m:
        return None
    month, day, year = (int(g) for g in m.groups())
    try:
        return dt.date(year, month, day) if year >= 1 else None
    except ValueError:
        return None


@settings(**SETTINGS)
@given(st.lists(st.one_of(dates, noise, st.none()), min_size=1, max_size=40))
def test_report_dates(spark, values):
    assert evaluate(spark, values, parse_report_date) == [python_date(v) for v in values]


def python_clock_hour(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[0-9]{1,4}", t):
        return None
    v = int(t)
    return v // 100 if v // 100 <= 23 and v % 100 <= 59 else None


def python_segment(text):
    if text is None:
        return "Unknown"
    head = text[:2].strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", head):
        return "Unknown"
    hour = int(head)
    if 5 <= hour <= 11:
        return "Morning"
    if 12 <= hour <= 16:
        return "Afternoon"
    if 17 <= hour <= 20:
        return "Evening"
    return "Night"


@settings(**SETTINGS)
@given(st.lists(st.one_of(digits, noise, st.none()), min_size=1, max_size=40))
def test_clock_hours_and_segments(spark, values):
    assert evaluate(spark, values, clock_hour) == [python_clock_hour(v) for v in values]
    assert evaluate(spark, values, day_segment) == [python_segment(v) for v in values]


DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_decimal(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if DECIMAL.fullmatch(t) else None


@settings(**SETTINGS)
@given(st.lists(st.one_of(noise, st.none(), st.floats(-1e6, 1e6).map(repr)),
                min_size=1, max_size=40))
def test_numbers(spark, values):
    assert evaluate(spark, values, decimal_number) == [python_decimal(v) for v in values]
    money = [None if v is None else v.replace("$", "").replace(",", "") for v in values]
    assert evaluate(spark, values, currency_amount) == [python_decimal(v) for v in money]
    whole = [None if v is None or not re.fullmatch(r"[+-]?[0-9]+", v.strip(" "))
             or abs(int(v.strip(" "))) >= 2 ** 63 else int(v.strip(" ")) for v in values]
    assert evaluate(spark, values, whole_number) == whole


@settings(**SETTINGS)
@given(st.lists(st.one_of(st.text(alphabet="0123 \t", max_size=20), st.none()),
                min_size=1, max_size=30))
def test_tokens(spark, values):
    want = [[] if v is None else [t for t in re.split(r"\s+", v.strip(" ")) if t]
            for v in values]
    assert evaluate(spark, values, tokens) == want


coordinate = st.one_of(st.none(), st.floats(-89.9, 89.9), st.just(0.0))
longitude = st.one_of(st.none(), st.floats(-179.9, 179.9), st.just(0.0))


@settings(**SETTINGS)
@given(st.lists(st.tuples(coordinate, longitude, coordinate, longitude), min_size=1,
                max_size=40))
def test_haversine(spark, rows):
    import math
    from blotter.functions import haversine_km
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    for (a, b, c, d), value in zip(rows, got):
        if None in (a, b, c, d):
            assert value is None
            continue
        p1, p2, l1, l2 = map(math.radians, (a, c, b, d))
        h = (math.sin((p2 - p1) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2)
        h = min(max(h, 0.0), 1.0)
        want = 2 * 6371.0 * math.atan2(math.sqrt(h), math.sqrt(1 - h))
        assert math.isclose(value, want, rel_tol=1e-9, abs_tol=1e-9)
