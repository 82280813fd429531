"""Writing Parquet tables so that a reader never sees half a table.

Each writer writes into a fresh staging folder beside the target and then renames it onto the
target in one file-system call. If the job dies before the rename, the target does not exist
and a rerun starts over; if it dies after, the target is complete. A staging folder left by a
killed run is not removed by later runs (it was not made by them); it never shadows a table.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from blotter.session import scratch_path

SUCCESS_MARKER = "_SUCCESS"


def fs_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete_table(spark: SparkSession, path: str) -> bool:
    """True when the folder holds a table whose write job committed."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def _write_and_publish(df: DataFrame, path: str, partition_by=None) -> bool:
    spark = df.sparkSession
    target = path.rstrip("/")
    # A name that readers of the folder around it skip.
    staging = f"{target.rpartition('/')[0]}/_staging-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    fs, src = fs_path(spark, staging)
    _, dst = fs_path(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    # A plain rename would move the folder into a target that appeared meanwhile; this one fails.
    files = spark._jvm.org.apache.hadoop.fs
    context = files.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(
        getattr(files, "Options$Rename"), 0)
    try:
        context.rename(src, dst, no_options)
        published = True
    except Py4JJavaError:
        if not fs.exists(dst):
            raise
        published = False
    if not published:
        # Another writer published first; the staging folder is ours, made in this call.
        fs.delete(src, True)
    return published


def write_new_table(df: DataFrame, path: str, partition_by=None) -> None:
    """Write ``df`` as a Parquet table at ``path``; fail, changing nothing, if it exists."""
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"table already exists: {path}")
    if not _write_and_publish(df, path, partition_by):
        raise FileExistsError(f"table appeared while writing: {path}")


def write_table_once(df: DataFrame, path: str, partition_by=None) -> bool:
    """Write ``df`` at ``path`` unless a complete table is already there.

    Returns True when this call wrote the table, False when it was skipped. A folder at
    ``path`` that is not a committed table is not ours to remove, so it is reported.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        if is_complete_table(spark, path):
            return False
        raise RuntimeError(f"{path} exists but is not a committed table; inspect it")
    return _write_and_publish(df, path, partition_by)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and return the table.

    Jobs that read an intermediate result several times use it: the work isn't repeated, and a lost
    executor costs only the tasks that were running. The folder is removed when the session ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    fs, folder = fs_path(spark, path)
    fs.deleteOnExit(folder)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
