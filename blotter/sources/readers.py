"""Reading raw extracts and lookups.

Incident extracts are read by position against the fixed 28-column schema, whatever their
header says. Lookups are read as text with names from the header, normalised to snake case
(``Zip Code`` becomes ``zip_code``), and typed later at ingest.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources import schemas as S


def snake_case(name: str) -> str:
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def conform_positional(df: DataFrame, fields=S.INCIDENT_FIELDS) -> DataFrame:
    """Rename the first ``len(fields)`` columns by position and convert them to the declared
    types; a value that does not convert becomes NULL."""
    if len(df.columns) < len(fields):
        raise ValueError(f"expected at least {len(fields)} columns, got {len(df.columns)}")
    exprs = []
    for source, (name, dtype) in zip(df.columns, fields):
        c = F.col(f"`{source}`")
        if df.schema[source].dataType != dtype:
            c = c.try_cast(dtype)
        exprs.append(c.alias(name))
    return df.select(*exprs)


def read_incident_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Headed CSV extracts read by position; unparsable fields become NULL."""
    return (spark.read
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .schema(S.RAW_INCIDENT_SCHEMA)
            .csv(paths))


def read_text_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Headed CSV read as all strings, with snake-case column names."""
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return df.toDF(*[snake_case(c) for c in df.columns])


def select_named(df: DataFrame, columns) -> DataFrame:
    """Select lookup columns by their snake-case names, whatever their order in the file."""
    by_name = {snake_case(c): c for c in df.columns}
    missing = [c for c in columns if c not in by_name]
    if missing:
        raise ValueError(f"missing columns {missing}; found {df.columns}")
    return df.select(*[F.col(f"`{by_name[c]}`").cast("string").alias(c) for c in columns])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# Session setting naming a stored, already merged incident table (see ``ingest_incidents``).
INCIDENTS_TABLE_SETTING = "blotter.incidents.table"


@dataclass
class RawTables:
    """The five raw inputs of one folder, read lazily.

    ``fmt`` is ``parquet`` (one ``<name>.parquet`` per table) or ``csv`` (one ``<name>.csv``
    file or folder per table, as the source systems deliver them).

    ``incidents_table`` names a stored incident table written by ``ingest_incidents``; when
    it is set (directly or through the session setting ``blotter.incidents.table``), jobs
    read incidents from it instead of merging the two extracts again, which saves the
    merge's shuffle on every job.
    """

    spark: SparkSession
    folder: str
    fmt: str = "parquet"
    incidents_table: str | None = None

    def __post_init__(self):
        if self.incidents_table is None:
            self.incidents_table = self.spark.conf.get(INCIDENTS_TABLE_SETTING, None) or None

    def _path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.{self.fmt}"

    def _incidents(self, name: str) -> DataFrame:
        if self.fmt == "csv":
            return read_incident_csv(self.spark, self._path(name))
        return conform_positional(self.spark.read.parquet(self._path(name)))

    def _lookup(self, name: str, columns) -> DataFrame:
        if self.fmt == "csv":
            return select_named(read_text_csv(self.spark, self._path(name)), columns)
        return select_named(self.spark.read.parquet(self._path(name)), columns)

    @cached_property
    def history(self) -> DataFrame:
        return self._incidents(S.HISTORY)

    @cached_property
    def recent(self) -> DataFrame:
        return self._incidents(S.RECENT)

    @cached_property
    def geocodes(self) -> DataFrame:
        return self._lookup(S.GEOCODES, S.GEOCODE_SOURCE_COLUMNS)

    @cached_property
    def income(self) -> DataFrame:
        return self._lookup(S.INCOME, S.INCOME_SOURCE_COLUMNS)

    @cached_property
    def stations(self) -> DataFrame:
        return self._lookup(S.STATIONS, S.STATION_SOURCE_COLUMNS)

    def stored(self, name: str) -> DataFrame:
        """A raw table exactly as stored, with its own column names and types."""
        if self.fmt == "csv":
            return read_text_csv(self.spark, self._path(name))
        return self.spark.read.parquet(self._path(name))
