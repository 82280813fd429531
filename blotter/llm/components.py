"""Connected components of a large graph of near-duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.store import stored


def _stars(edges: DataFrame, upward: bool) -> DataFrame:
    """Re-hang neighbours on the smallest node near them.

    ``upward``: each node hangs its larger neighbours on the smallest of its neighbours and
    itself; otherwise each node hangs itself and its smaller neighbours on the smallest one.
    Both keep the components and shrink their depth.
    """
    if upward:
        edges = edges.union(edges.select("low", "high"))
    hung = (edges.alias("e").join(edges.groupBy("high").agg(F.min("low").alias("root")).alias("m"),
                                  "high"))
    if upward:
        return (hung.where("low > high")
                .select(F.col("low").alias("high"), F.least("root", "high").alias("low")).distinct())
    rest = hung.where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return rest.union(hung.select("high", F.col("root").alias("low"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that its links reach: columns node, root.

    ``links`` has two columns of one sortable type, in any order and with repeats; links with
    a null or from a node to itself say nothing. Every pass writes the remaining links, whose
    number does not grow, and passes end when every node hangs on its root directly; their
    number grows with the logarithm of the longest path.
    """
    a, b = links.columns
    edges = stored(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
                   "links")
    while True:
        edges = stored(_stars(_stars(edges, upward=True), upward=False), "links")
        # Finished once no root hangs on another node and no node hangs on two.
        unfinished = edges.join(edges.select(F.col("high").alias("low")), "low", "left_semi")
        if unfinished.isEmpty() and edges.count() == edges.select("high").distinct().count():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
