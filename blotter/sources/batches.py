"""Tables that grow by whole batches: a Parquet folder for each, merged when the table is read.

A batch appears complete in one file-system call and is never changed afterwards. So a stop before
that leaves the table as it was, a rerun writes only what is missing, and readers never see half a
batch. Spark reads the folders as partitions of one table with the column ``batch_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.sinks import SUCCESS_MARKER, fs_path, is_complete_table, write_table_once

BATCH = "batch_id"


def add_batch(rows: DataFrame, path: str, batch_id: int) -> bool:
    """Write ``rows`` as a batch of the table at ``path`` unless it is there; True if this call wrote it."""
    if is_complete_table(rows.sparkSession, path):
        raise ValueError(f"{path} holds another table")
    return write_table_once(rows, f"{path.rstrip('/')}/{BATCH}={batch_id}")


def batch_numbers(spark: SparkSession, path: str) -> list[int]:
    """The numbers of the batches that are there."""
    fs, pattern = fs_path(spark, f"{path.rstrip('/')}/{BATCH}=*/{SUCCESS_MARKER}")
    names = [status.getPath().getParent().getName() for status in fs.globStatus(pattern) or []]
    return [int(name.partition("=")[2]) for name in names]


def next_batch(spark: SparkSession, path: str) -> int:
    """The number after the last batch; 0 for a table without any."""
    return max(batch_numbers(spark, path), default=-1) + 1


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of all batches with their batch_id; None if there are none."""
    if not next_batch(spark, path):
        return None
    return spark.read.parquet(path).withColumn(BATCH, F.col(BATCH).cast("long"))
