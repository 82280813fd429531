"""Shared fixtures: one local Spark session, the test-data folders and a SQL comparison."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from blotter.sources.schemas import RAW_TABLES


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def odd_settled(odd, tmp_path_factory) -> str:
    """The odd tables without report numbers whose copies differ inside one extract.

    The merge may keep any one of such copies, so exact comparisons use this copy; exact
    repeats, cross-extract copies, NULLs and junk values all stay in.
    """
    import duckdb
    target = str(tmp_path_factory.mktemp("odd_settled"))
    con = duckdb.connect()
    for name in RAW_TABLES:
        src = os.path.join(odd, f"{name}.parquet")
        dst = os.path.join(target, f"{name}.parquet")
        if name.startswith("crime_"):
            query = (f"SELECT * FROM read_parquet('{src}') WHERE dr_no NOT IN ("
                     f"SELECT dr_no FROM (SELECT DISTINCT * FROM read_parquet('{src}')) "
                     f"GROUP BY dr_no HAVING count(*) > 1)")
        else:
            query = f"SELECT * FROM read_parquet('{src}')"
        con.execute(f"COPY ({query}) TO '{dst}' (FORMAT parquet)")
    return target


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]")
               .appName("blotter-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="blotter-test-")


def duckdb_rows(folder: str, sql: str):
    import duckdb
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return [tuple(r) for r in rel.fetchall()], rel.columns


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, expected_rows, expected_columns=None, ordered=False):
    """Compare a Spark result with reference rows; floats compared to 1e-6."""
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    want = [tuple(_norm(x) for x in r) for r in expected_rows]
    if expected_columns is not None:
        assert list(spark_df.columns) == list(expected_columns)
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"


@pytest.fixture()
def matches_sql():
    def check(spark_df, folder, sql, ordered=False):
        rows, cols = duckdb_rows(folder, sql)
        assert_same_rows(spark_df, rows, cols, ordered=ordered)
    return check
