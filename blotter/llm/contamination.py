"""Passages of benchmark items in training documents, by a positional inverted index.

An occurrence of an item's window (a run of its words) holds the window's rarest word. So only
words that are the rarest of some window need postings: where each of them stands in the
documents. A posting lists the document, the position and the words around it, which are the
entries that the other words' lists have at the adjusted positions; intersecting the lists then
takes no further shuffle. The run of equal words around the posting and the item's own position
tells exactly which part of the item stands there. Rare words come first, so common words, which
make up most of a corpus, are never listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.store import stored, unused_name

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str | Column) -> Column:
    """The words of a text with A-Z in lower case: runs of letters, digits and characters beyond ASCII."""
    folded = F.translate(text, UPPER, LOWER)
    return F.array_remove(F.split(folded, BETWEEN_WORDS), "")


def _around(words: str, place: str, reach: int) -> Column:
    """The words from ``reach`` before to ``reach`` after a place; null beyond either end."""
    return F.transform(F.sequence(F.lit(-reach), F.lit(reach)),
                       lambda k: F.get(words, F.col(place) + k))


def benchmark_cells(items: DataFrame, frequencies: DataFrame, window: int) -> DataFrame:
    """Per window of each item the position of its rarest word: term, around, least and item_ids.

    ``least`` is the run of equal words that counts: ``window``, or all of a shorter item. Windows
    with a word that no document has are left out. Equal surroundings are listed once.
    """
    placed = (items.select("item", "item_id", "words", F.posexplode("words").alias("place", "term"))
              .join(frequencies, "term", "left"))
    starts = F.sequence(F.greatest(F.lit(0), F.col("place") - window + 1),
                        F.greatest(F.lit(0), F.least("place", F.size("words") - window)))
    rarest = Window.partitionBy("item", "start").orderBy(F.coalesce("n", F.lit(0)), "place")
    return (placed.withColumn("start", F.explode(starts))
            .withColumn("order", F.row_number().over(rarest)).where("order = 1 AND n > 0")
            .select("item_id", "term", _around("words", "place", window - 1).alias("around"),
                    F.least(F.lit(window), F.size("words")).alias("least")).distinct()
            .groupBy("term", "around", "least").agg(F.collect_set("item_id").alias("item_ids")))


def postings(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """The inverted index of some terms: term, key (of the document), place and words around it."""
    # The outer form keeps Spark from splitting each text twice to check for words.
    return (docs.select("key", words_of("text").alias("words"))
            .select("key", "words", F.posexplode_outer("words").alias("place", "term"))
            .join(terms, "term", "left_semi")
            .select("term", "key", "place", _around("words", "place", reach).alias("near")))


def find_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                 near_words: int | None = None) -> DataFrame:
    """Where items occur in documents: key, start, length, exact and item_ids.

    ``docs`` has key and text, ``benchmark`` item_id and text. Exact matches are runs of
    ``window`` or more equal words, or a whole shorter item, cut ``window`` - 1 words from the
    rarest word that led there. With ``near_words``, places where at least so many of the words
    around it stand near the rarest word, in any order, follow as inexact matches.
    """
    items = stored(benchmark.select(
        "item_id", words_of("text").alias("words")).where("size(words) > 0").distinct()
        .withColumn("item", F.xxhash64("item_id", "words")), "items")
    terms = stored(items.select(F.explode("words").alias("term")).distinct(), "terms")
    frequencies = stored(
        docs.select(F.explode_outer(words_of("text")).alias("term")).join(terms, "term", "left_semi")
        .groupBy("term").agg(F.count("*").alias("n")), "frequencies")
    cells = stored(benchmark_cells(items, frequencies, window), "cells")
    index = stored(postings(docs, stored(cells.select("term").distinct(), "terms"), window - 1),
                   "postings")
    equal = F.zip_with("near", "around", lambda a, b: F.coalesce(a == b, F.lit(False)))

    def run(flags: Column) -> Column:
        stop = F.array_position(flags, False).cast("int")
        return F.when(stop == 0, window - 1).otherwise(stop - 1)

    if window == 1:
        before, after = F.lit(0), F.lit(0)
    else:
        before = run(F.reverse(F.slice("equal", 1, window - 1)))
        after = run(F.slice("equal", window + 1, window - 1))
    shared = F.size(F.array_intersect(F.array_compact("near"), F.array_compact("around")))
    exact = F.col("before") + F.col("after") + 1 >= F.col("least")
    matches = (index.join(cells, "term").withColumn("equal", equal)
               .withColumns({"before": before, "after": after}).withColumn("exact", exact))
    wanted = F.col("exact") if near_words is None else F.col("exact") | (shared >= near_words)
    return matches.where(wanted).select(
        "key", (F.col("place") - F.col("before")).alias("start"),
        (F.col("before") + F.col("after") + 1).alias("length"), "exact", "item_ids")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit (words inside matches) and the sorted item_ids.

    A null text has no words, and neither has an item with a null text. Words of items without an
    item_id are hit like others, but such items are not listed. Repeated rows get the same result each.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    hits = (find_matches(keyed, benchmark, window).groupBy("key").agg(
        F.collect_set(F.struct("start", "length")).alias("runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(
            F.transform("item_ids", lambda x: x.cast("string")))))).alias("item_ids")))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "runs", lambda r: F.sequence(r["start"], r["start"] + r["length"] - 1)))))
    counted = keyed.select("doc_id", "key", F.coalesce(F.size(words_of("text")), F.lit(0)).alias("n_words"))
    return counted.join(hits, "key", "left").select(
        "doc_id", F.greatest("n_words", F.lit(0)).cast("long").alias("n_words"),
        F.when(F.col("runs").isNull(), 0).otherwise(covered).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` in which no window of a benchmark item occurs."""
    own = unused_name(docs, "key")
    keyed = docs.withColumn(own, F.xxhash64("doc_id", "text"))
    found = stored(find_matches(keyed.select("text", F.col(own).alias("key")), benchmark, window)
                   .select(F.col("key").alias(own)).distinct(), "contaminated")
    return keyed.join(found, own, "left_anti").drop(own)
