"""Joining rows whose sets of codes are alike, without comparing all rows.

Two sets are alike when the number of codes they share is a given part of the codes in either
(Jaccard similarity). In small sets one shared code can be enough; the join on single codes is only
for pairs of such sizes. All others share two codes at least, so the join is on pairs of codes, which few
sets have in common. Of ``a`` codes an alike set shares ``t * a`` at least, ``t`` being the
similarity, so in any order that is the same for all sets, the first two shared codes come before the
last ``t * a - 2`` codes. With the rarest codes first, common codes hardly take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: So many of the commonest codes are put last, by frequency; all others count as rare.
COMMON_CODES = 200


def _rarest_first(codes: str, common: list) -> Column:
    """The codes with the common ones at the end; ``common`` lists these from rare to common."""
    if not common:
        return F.array_sort(codes)
    known = F.array(*map(F.lit, common))
    placed = F.transform(codes, lambda c: F.struct(F.array_position(known, c).alias("place"), c.alias("code")))
    return F.transform(F.array_sort(placed), lambda p: p["code"])


def _keys(codes: str, common: list, min_similarity: float, left: bool) -> Column:
    """Hashes of single codes and pairs of codes; alike sets of the left and right side have one in common."""
    size, enough = F.size(codes), int(1 / min_similarity + 1e-9) + 1
    # Sets with up to ``enough`` codes in all are alike if they share one.
    others = F.when(size < enough, F.sequence(F.lit(1), enough - size)).otherwise(F.array().cast("array<int>"))
    single = F.flatten(F.transform(others, lambda other: F.transform(
        codes, lambda c: F.xxhash64(*((size, other) if left else (other, size)), c))))
    shared = F.ceil(size * min_similarity - 1e-9).cast("int")
    first = F.when(shared > 2, F.slice(_rarest_first(codes, common), F.lit(1), size - shared + 2)).otherwise(F.col(codes))
    # The outer array has one element, so that the first codes are found once and not for each code.
    double = F.flatten(F.flatten(F.transform(F.array(first), lambda some: F.transform(
        some, lambda c, i: F.transform(F.slice(some, i + 2, F.size(some)),
                                       lambda d: F.xxhash64(F.least(c, d), F.greatest(c, d)))))))
    return F.array_distinct(F.concat(single, double))


def similar_sets(left: DataFrame, right: DataFrame, on: list[str], min_similarity: float) -> DataFrame:
    """Pairs of rows that agree in the columns ``on`` and whose ``codes`` are alike.

    Both sides have a sorted array ``codes`` without repeats; their other columns have different names.
    Returns the columns of both, ``codes`` being the left one's, with shared_codes and similarity.
    Each pair comes once. A row with a null in ``on``, or without codes, matches nothing. Rows that
    agree in all that matters should be gathered into one before.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    common = (right.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count("*").alias("n"))
              .orderBy(F.desc("n"), "code").limit(COMMON_CODES).collect())
    order = [row.code for row in reversed(common)]
    theirs = right.withColumnRenamed("codes", "_theirs")
    our_keys = _keys("codes", order, min_similarity, True)
    their_keys = _keys("_theirs", order, min_similarity, False)
    shared = F.size(F.array_intersect("codes", "_theirs")).cast("long")
    alike = (left.withColumn("_key", F.explode(our_keys))
             .join(theirs.withColumn("_key", F.explode(their_keys)), [*on, "_key"])
             .withColumn("shared_codes", shared)
             .withColumn("similarity", shared / (F.size("codes") + F.size("_theirs") - shared))
             .where(F.col("similarity") >= min_similarity)
             # A pair meets at each key that both have; only the first of these counts.
             .where(F.array_intersect(our_keys, their_keys)[0] == F.col("_key")))
    return alike.select(*left.columns, *(c for c in right.columns if c not in (*on, "codes")),
                        "shared_codes", "similarity")
