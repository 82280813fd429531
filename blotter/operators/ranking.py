"""Ranking, top-k and one-row-per-group operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_top_n(df: DataFrame, partition_by, order_by, n: int,
               rank_col: str = "rank") -> DataFrame:
    """Rows whose rank within their group is at most ``n``, ties kept (ranks have gaps).

    The filter sits right on the rank, so Spark plans a ``WindowGroupLimit`` that drops rows
    beyond rank ``n`` before the shuffle for the window, per map partition.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return (df.withColumn(rank_col, F.rank().over(w))
            .where(F.col(rank_col) <= n)
            .withColumn(rank_col, F.col(rank_col).cast("bigint")))


def first_per_group(df: DataFrame, partition_by, order_by) -> DataFrame:
    """Exactly one row per group: the first in the given order."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return (df.withColumn("_row_number", F.row_number().over(w))
            .where(F.col("_row_number") == 1).drop("_row_number"))


def last_per_group(df: DataFrame, keys: list[str], by: list[Column]) -> DataFrame:
    """One row per group: the one with the largest values of ``by``, the first counting most.

    An aggregation, so each task sends one row per group, however large the groups are. Nulls come
    before all values. ``by`` should tell the rows of a group apart.
    """
    row = F.struct(*(F.col(c) for c in df.columns if c not in keys))
    return df.groupBy(*keys).agg(F.max_by(row, F.struct(*by)).alias("_row")).select(*keys, "_row.*")


def top_k(df: DataFrame, order_by, k: int) -> DataFrame:
    """The first ``k`` rows in the given order; ties beyond ``k`` are cut.

    Spark runs this as ``TakeOrderedAndProject``: each task keeps its own best ``k`` and only
    those reach the final merge, so no full sort happens.
    """
    return df.orderBy(*order_by).limit(k)


def extreme_keys(df: DataFrame, key: str, measure: str, k: int,
                 side_col: str = "side") -> DataFrame:
    """The ``k`` keys with the highest and the ``k`` with the lowest measure.

    Ties go to the lower key. Rows with a NULL measure are never chosen. A key can be chosen
    at both ends when there are fewer than ``2k`` keys; it then has one row per side.
    """
    valid = df.where(F.col(measure).isNotNull())
    high = top_k(valid, [F.col(measure).desc(), F.col(key).asc()], k)
    low = top_k(valid, [F.col(measure).asc(), F.col(key).asc()], k)
    return (high.withColumn(side_col, F.lit("high"))
            .unionByName(low.withColumn(side_col, F.lit("low"))))
