"""Selecting documents that resemble good ones, by importance resampling.

Two generative models of hashed n-grams, one of good documents and one of all documents, give
each n-gram a log ratio; the sum over a text's n-grams is its log importance weight. N-grams are
single words (A-Z in lower case), runs of symbols, and a word that follows itself. The good model is
sparse: it differs from that of all documents only where the counts clearly do. Otherwise small
differences, such as a language that is a little rarer among the labelled documents, would add up over
a text and hide the words that matter. Documents are drawn without replacement in proportion to their weights: add Gumbel noise to the log weights and
keep the k largest. Sums grow with the length of a text, so documents compete with those of similar
length. The noise of a document depends on its doc_id alone, so reruns keep the same documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm import words as w
from blotter.llm.store import stored

#: The model of good documents learns from this many labelled ones at most, chosen by a hash of their
#: ids; every fourth of them sets how many documents resemble good ones.
LABELLED_SAMPLE = 40_000
BUCKETS = 1 << 20
SYMBOLS = ~(w.ALPHANUMERIC | ~w.NOT_SPACE)
#: Both models count every n-gram this often before any text.
PSEUDO_COUNT = 2.0
#: The models differ in n-grams whose log ratio and whose standard deviations from chance reach these.
CLEAR_RATIO, CLEAR_DEVIATIONS = 1.0, 4.0
#: Lengths are grouped by powers of two; a group has this many good documents to set its number by.
GOOD_IN_GROUP = 50
LENGTHS = 40
#: A lost good document counts as much as this many caught bad ones.
LOSS_WEIGHT = 5
REPEATED_WORD = np.uint64(1)
BINS = 4096


class Selection(NamedTuple):
    """What decides about a text: log ratios by n-gram bucket, and the key it must reach by length."""

    ratios: np.ndarray
    least_keys: np.ndarray


def ngram_buckets(texts: w.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash bucket of every n-gram."""
    words, symbols = w.find_words(texts, w.ALPHANUMERIC), w.find_words(texts, SYMBOLS)
    hashes = w.hash_words(texts.data, words, w.FOLDED_VALUES)
    again = (hashes[1:] == hashes[:-1]) & (words.row[1:] == words.row[:-1])
    rows = np.concatenate([words.row, symbols.row, words.row[1:][again]])
    keys = np.concatenate([hashes, w.hash_words(texts.data, symbols),
                           np.full(int(again.sum()), REPEATED_WORD)])
    return rows, (keys % np.uint64(BUCKETS)).astype(np.int64)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for _, texts in w.blocks(batches):
        counts += np.bincount(ngram_buckets(texts)[1], minlength=BUCKETS)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"bucket": seen, "n": counts[seen]})


def ngram_counts(docs: DataFrame) -> np.ndarray:
    """How often each n-gram bucket occurs in all texts."""
    found = (docs.select("text").mapInArrow(_count, "bucket bigint, n bigint")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(BUCKETS)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def log_ratios(every: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Log ratio of the good model to the model of all texts.

    The good model has its own probability for n-grams that are clearly rarer or more frequent in good
    texts. It shares what is left among the others as all texts do.
    """
    expected = every * (good.sum() / max(1, every.sum()))
    ratio = np.log((good + PSEUDO_COUNT) / (expected + PSEUDO_COUNT))
    clear = ((np.abs(ratio) >= CLEAR_RATIO)
             & (np.abs(good - expected) >= CLEAR_DEVIATIONS * np.sqrt(expected + 1)))
    rest = ~clear & (expected > 0)
    left = max(1.0, (expected[clear] * (1 - np.exp(ratio[clear]))).sum() + expected[rest].sum())
    return np.where(clear, ratio, np.log(left / max(1.0, expected[rest].sum())))


def _log_weights(texts: w.Texts, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log weight of each text, and the power of two that its number of n-grams reaches."""
    rows, buckets = ngram_buckets(texts)
    n = len(texts.offsets) - 1
    sizes = np.bincount(rows, minlength=n)
    return (np.bincount(rows, ratios[buckets], minlength=n),
            np.minimum(np.frexp(sizes)[1], LENGTHS - 1).astype(np.int64))


#: Gumbel noise from a hash of the doc_id.
NOISE = "-ln(-ln((pmod(xxhash64(doc_id, 'noise'), 1073741824) + 0.5D) / 1073741824D))"


def cutoff(weights: np.ndarray, good: np.ndarray) -> float:
    """The log weight that parts good texts from others, with few good ones on the wrong side."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights)
    weights, good = weights[order], good[order]
    lost = np.concatenate([[0], np.cumsum(good)]) / good.sum()
    caught = np.concatenate([[0], np.cumsum(~good)]) / (~good).sum()
    ends = np.concatenate([[-np.inf], weights])
    # Between equal weights nothing can be parted.
    possible = np.concatenate([[True], weights[1:] > weights[:-1], [False]])
    best = int(np.argmax(np.where(possible, caught - LOSS_WEIGHT * lost, -np.inf)))
    return -np.inf if best == 0 else float((ends[best] + weights[best]) / 2)


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a numeric column, from counts in ever narrower ranges."""
    value = F.col(column)
    low, high = df.agg(F.min(value), F.max(value)).first()
    while high > low:
        width = (high - low) / BINS
        place = F.least(F.floor((value - low) / width), F.lit(BINS - 1))
        counts = (df.where(value.between(low, high)).groupBy(place.alias("place"))
                  .agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
                  .orderBy(F.desc("place")).collect())
        for row in counts:
            if k <= row.n:
                low, high = row.low, row.high
                break
            k -= row.n
    return low


def score(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """doc_id, log_weight, key (the log weight with noise) and length (a power of two) of each document."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in w.blocks(batches):
            weights, lengths = _log_weights(texts, model.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(weights),
                 pa.array(weights + batch.column("noise").to_numpy()), pa.array(lengths)],
                ["doc_id", "log_weight", "key", "length"])
    model = docs.sparkSession.sparkContext.broadcast(ratios)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.expr(NOISE).alias("noise")).mapInArrow(
        run, f"doc_id {kind}, log_weight double, key double, length long")


def length_groups(lengths: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of lengths, from the shortest on, that hold enough of the given good documents each."""
    counts, groups, start = np.bincount(lengths, minlength=LENGTHS), [], 0
    for end in range(1, LENGTHS + 1):
        if counts[start:end].sum() >= GOOD_IN_GROUP and counts[end:].sum() >= GOOD_IN_GROUP or end == LENGTHS:
            groups.append((start, end))
            start = end
    return groups


def fit(docs: DataFrame, labels: DataFrame) -> tuple[Selection, DataFrame]:
    """Learn what to keep; also returns every document's scores.

    Good documents have quality 1 and are not toxic; a document labelled both ways is not
    good. The number k of documents to draw from those of similar length is the number whose weight
    lies on the good side of the cutoff that parts the held-out labelled ones among them best. Without
    good labels, or with nothing else, all documents are kept.
    """
    sample = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
              .agg((F.min("quality") > 0).alias("fine"), F.max(F.coalesce("toxic", F.lit(0))).alias("toxic"))
              .select("doc_id", F.expr("fine AND toxic = 0").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_SAMPLE))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(4)) == 0
    labelled = stored(docs.select("doc_id", F.xxhash64("text").alias("same")).join(F.broadcast(sample), "doc_id")
                      .withColumn("held_out", held_out), "labelled")
    # Both models count copies as often as they come, so that these don't tell them apart.
    good = ngram_counts(docs.select("doc_id", "text").join(
        F.broadcast(labelled.where("good AND NOT held_out").select("doc_id").distinct()), "doc_id"))
    # Texts that the model hasn't seen set the cutoffs, each once.
    unseen = (labelled.groupBy("same").agg(F.min("held_out").alias("unseen"), F.min("doc_id").alias("doc_id"),
                                           F.min("good").alias("good")).where("unseen").select("doc_id", "good"))
    ratios = log_ratios(ngram_counts(docs), good) if good.any() else np.zeros(BUCKETS)
    scored = stored(score(docs, ratios), "weights")
    tested = scored.join(F.broadcast(unseen), "doc_id").select("log_weight", "length", "good").toArrow()
    weights, lengths = tested["log_weight"].to_numpy(), tested["length"].to_numpy()
    is_good = tested["good"].to_numpy().astype(bool)
    least_keys = np.full(LENGTHS, -np.inf)
    for start, end in length_groups(lengths[is_good]):
        own = (lengths >= start) & (lengths < end)
        least = cutoff(weights[own], is_good[own])
        if least > -np.inf:
            group = scored.where((F.col("length") >= start) & (F.col("length") < end))
            k = group.where(F.col("log_weight") >= least).count()
            least_keys[start:end] = kth_largest(group, "key", k) if k else np.inf
    return Selection(ratios, least_keys), scored


def resample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, log_weight, key and kept (among the k largest keys of its length).

    An empty or null text has weight 0. Repeated rows share their key and fate.
    """
    selection, scored = fit(docs, labels)
    least = F.array(*(F.lit(float(key)) for key in selection.least_keys))
    return scored.select("doc_id", "log_weight", "key",
                         (F.col("key") >= F.get(least, F.col("length").cast("int"))).alias("kept"))


def keep_selected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the resampling keeps, with all their columns."""
    selection, _ = fit(docs, labels)
    model = docs.sparkSession.sparkContext.broadcast(selection)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Columns are taken by place, since their names may repeat.
        for batch, texts in w.blocks(batches, text):
            weights, lengths = _log_weights(texts, model.value.ratios)
            keys = weights + batch.column(noise).to_numpy()
            kept = batch.filter(pa.array(keys >= model.value.least_keys[lengths]))
            yield pa.RecordBatch.from_arrays(kept.columns[:noise], names)

    names, text, noise = docs.columns, docs.columns.index("text"), len(docs.columns)
    return docs.select("*", F.expr(NOISE).alias("_noise")).mapInArrow(run, docs.schema)
