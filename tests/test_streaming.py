"""Streaming maintenance of the incident table: files arriving over several runs, restarts
from the checkpoint, and counts equal to the batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from blotter.sources import schemas as S
from blotter.sources.readers import RawTables
from blotter.streaming.counts import DAILY_AREA_KEYS


def land(df, folder, name):
    df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, name))


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def tagged(raw):
    return (raw.history.withColumn("source_rank", F.lit(1))
            .unionByName(raw.recent.withColumn("source_rank", F.lit(0))))


def test_any_stop_is_repaired_by_a_replay(spark, small, scratch, monkeypatch):
    from blotter.sources import batches
    from blotter.streaming.incidents import IncidentTable, Rollup
    rows = tagged(RawTables(spark, small)).withColumn("part", F.abs(F.hash("dr_no", "status")) % 4)
    deliveries = [rows.where(F.col("part") == i).drop("part") for i in range(4)]

    def table(name):
        base = os.path.join(scratch, name)
        return IncidentTable(f"{base}/t", {"daily": Rollup(f"{base}/r", DAILY_AREA_KEYS)})

    def apply(kept):
        for number, batch in enumerate(deliveries):
            kept.apply_batch(batch, number)
        return [as_set(kept.read(spark)), sorted(map(str, kept.rollups["daily"].totals(spark).collect())),
                sorted(map(str, kept.rollups["daily"].change_log(spark).collect()))]

    want = apply(table("whole"))
    write, stops = batches.write_table_once, 0
    # Before the first rows and the last ones, and before a rollup's first and last changes.
    for stop_at in (0, 1, 6, 7):
        kept, calls = table(f"stopped-{stop_at}"), []

        def stopping(df, path):
            calls.append(path)
            if len(calls) == stop_at + 1:
                raise InterruptedError(path)
            return write(df, path)

        monkeypatch.setattr(batches, "write_table_once", stopping)
        try:
            apply(kept)
        except InterruptedError:
            stops += 1
        monkeypatch.setattr(batches, "write_table_once", write)
        assert apply(kept) == want
    assert stops == 4


def test_a_first_batch_is_neither_sorted_nor_merged_again(spark, scratch, capsys):
    from blotter.streaming.incidents import IncidentTable, Rollup
    numbers = ["3", "1", None, "2"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.RAW_INCIDENT_SCHEMA)
    rows = spark.createDataFrame([(n, *[None] * (len(S.INCIDENT_COLUMNS) - 1), 0) for n in numbers],
                                 f"{schema}, source_rank int").coalesce(1)
    table = IncidentTable(os.path.join(scratch, "t"), {"daily": Rollup(os.path.join(scratch, "r"), DAILY_AREA_KEYS)})
    table.apply_batch(rows, 0)
    assert [r.dr_no for r in table.read(spark).collect()] == numbers
    assert [r.incident_count for r in table.rollups["daily"].totals(spark).collect()] == [4]
    table.read(spark).explain()
    assert "Exchange" not in capsys.readouterr().out
