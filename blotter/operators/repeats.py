"""Telling rows whose key occurs once from those that may have copies, without moving whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that repeated keys can mark. At 64 bits a row, all marks together stay below 100 MB.
SLOTS = 1 << 26


def split_repeated(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` surely occurs once, and all others.

    Only hashes of the keys are shuffled to find those that occur several times. Each of them marks one
    of SLOTS bits, and every task gets the marks. The others hold each row of a repeated key, and the few
    rows whose key shares its bit with one; so they need grouping, but the rest doesn't. ``rows`` is read
    three times, once for the key alone. A null key counts as a value.
    """
    hashed = F.xxhash64(key)
    slot = F.pmod(hashed, F.lit(SLOTS))
    word, bit = F.shiftright(slot, 6), F.expr("shiftleft(1L, CAST(_slot % 64 AS INT))")
    marks = (rows.select(hashed.alias("_hash")).groupBy("_hash").agg(F.count("*").alias("_n")).where("_n > 1")
             .select(F.pmod("_hash", F.lit(SLOTS)).alias("_slot"))
             .groupBy(F.shiftright("_slot", 6).alias("_word")).agg(F.bit_or(bit).alias("_marks")))
    marked = rows.withColumn("_slot", slot).join(F.broadcast(marks), word == F.col("_word"), "left")
    repeated = F.coalesce(F.col("_marks").bitwiseAND(bit) != 0, F.lit(False))
    return marked.where(~repeated).select(*rows.columns), marked.where(repeated).select(*rows.columns)
