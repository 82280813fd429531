"""Keep the merged incident table, and counts over it, current as extract files arrive.

Arriving rows are read as file streams with the fixed 28-column schema, each tagged with its
extract's rank. Every micro-batch adds its own rows to a table kept in batches
(:mod:`blotter.sources.batches`): for each report number the kept row is the smallest
``(source rank, columns...)`` of all that arrived. That choice does not depend on the order in
which rows arrive, so the table equals the batch merge, a newer-extract copy replacing an older
one whenever either arrives; no row is dropped as late, since no watermark is involved.

Rollups store what each batch changed in the counts by some keys. The change follows from the
batch and the batches before it alone, and a batch that is there is not written again. Together
with Spark's checkpointed source offsets this loses and repeats no row across stops and restarts,
change log included.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.sources import schemas as S
from blotter.sources.batches import BATCH, add_batch, batch_numbers, read_batches
from blotter.sources.ingest import (NEWER, OLDER, SOURCE_RANK, add_incidents, collapse_copies,
                                    merged_batches, parse_dates)


def stream_location(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a glob of its name alone."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def extract_stream(spark: SparkSession, path: str, rank: int, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of one extract as they arrive, tagged with the extract's source rank."""
    # Files may land in nested folders (one per delivery), so the watch is recursive.
    reader = (spark.readStream.schema(S.RAW_INCIDENT_SCHEMA)
              .option("recursiveFileLookup", True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    location = stream_location(spark, path)
    if fmt == "csv":
        stream = reader.option("header", True).option("mode", "PERMISSIVE").csv(location)
    else:
        stream = reader.parquet(location)
    return stream.withColumn(SOURCE_RANK, F.lit(rank))


def both_extracts(spark: SparkSession, history_path: str, recent_path: str,
                  fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    return (extract_stream(spark, history_path, OLDER, fmt, max_files_per_trigger)
            .unionByName(extract_stream(spark, recent_path, NEWER, fmt,
                                        max_files_per_trigger)))


@dataclass
class Rollup:
    """Counts of merged incidents by ``keys`` (name -> expression over the merged rows),
    optionally of the rows matching ``where``, stored at ``path`` as what each batch changed."""

    path: str
    keys: dict[str, Callable[[], Column]]
    where: Callable[[], Column] | None = None

    def changes_by(self, versions: DataFrame) -> DataFrame:
        """Count changes per key from incident versions that came (1) or went (-1). A key that
        a batch touched without changing its count stays, with a change of 0."""
        if self.where is not None:
            versions = versions.where(self.where())
        return (versions.groupBy(*[f().alias(n) for n, f in self.keys.items()])
                .agg(F.sum("change").alias("change")))

    def changes(self, spark: SparkSession) -> DataFrame:
        """All changes so far, each with its batch_id."""
        stored = read_batches(spark, self.path)
        if stored is None:
            none = spark.createDataFrame([], S.INCIDENT_SCHEMA).withColumn("change", F.lit(0))
            return self.changes_by(none).withColumn(BATCH, F.lit(0).cast("long"))
        return stored

    def totals(self, spark: SparkSession) -> DataFrame:
        """Incidents per key now; keys without any are left out."""
        return (self.changes(spark).groupBy(*self.keys).agg(F.sum("change").alias("incident_count"))
                .where(F.col("incident_count") > 0))

    def change_log(self, spark: SparkSession) -> DataFrame:
        """For each batch the keys it touched and their counts after it (0 for a key that lost
        its last incident)."""
        so_far = Window.partitionBy(*self.keys).orderBy(BATCH)
        return self.changes(spark).select(BATCH, *self.keys,
                                          F.sum("change").over(so_far).alias("incident_count"))


@dataclass
class IncidentTable:
    """A stored incident table maintained from streamed extract rows, by one stream."""

    path: str
    rollups: dict[str, Rollup] = field(default_factory=dict)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add one micro-batch of tagged raw rows to the table and its changes to the rollups."""
        spark = batch.sparkSession
        add_incidents(collapse_copies(batch, keep_rank=True), self.path, batch_id)
        if not self.rollups:
            return
        versions = parse_dates(self._versions(spark, batch_id))
        if len(self.rollups) > 1:
            versions.persist()
        for rollup in self.rollups.values():
            add_batch(rollup.changes_by(versions), rollup.path, batch_id)
        versions.unpersist()

    def _versions(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Rows that a batch put into the merged table (change 1) or removed from it (-1)."""
        rows = read_batches(spark, self.path)
        arrived = rows.where(F.col(BATCH) == batch_id).drop(BATCH)
        if batch_id <= min(batch_numbers(spark, self.path)):
            return arrived.withColumn("change", F.lit(1))
        numbers = arrived.select(F.col("dr_no").alias("_arrived"))
        # What earlier batches left of the report numbers in this one. The range of the numbers lets the
        # scan skip files and row groups that only hold those of other years.
        low, high = numbers.agg(F.min("_arrived"), F.max("_arrived")).first()
        earlier = rows.where((F.col(BATCH) < batch_id) & (F.col("dr_no").between(low, high) | F.col("dr_no").isNull()))
        before = collapse_copies(earlier.drop(BATCH).join(
            numbers, F.col("dr_no").eqNullSafe(F.col("_arrived")), "left_semi"), keep_rank=True)
        return (collapse_copies(before.unionByName(arrived), keep_rank=True).withColumn("change", F.lit(1))
                .unionByName(before.withColumn("change", F.lit(-1))))

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None):
        """Start maintaining the table from ``stream``; returns the streaming query."""
        writer = (stream.writeStream.foreachBatch(self.apply_batch)
                  .option("checkpointLocation", checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def read(self, spark: SparkSession) -> DataFrame:
        """The table in the incident schema, dates parsed; empty before the first batch."""
        stored = merged_batches(spark, self.path)
        if stored is None:
            return spark.createDataFrame([], S.INCIDENT_SCHEMA)
        return parse_dates(stored).select(*S.INCIDENT_COLUMNS)
