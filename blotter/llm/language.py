"""Language of texts from word frequencies, with character n-grams for unseen words.

A known word adds its log frequency in each language. An unseen word is scored by its character
n-grams: the mean log frequency of those of the greatest length of which any is known, from
LONGEST characters down to one. Texts are read in lower case; digits and ASCII marks part words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm import words as w
from blotter.llm.store import stored

LONGEST = 5
#: Bounds of the model: documents it learns from, and words or n-grams of one length, each per
#: language. Documents are chosen by a hash of their ids, words by frequency.
DOCUMENTS_PER_LANGUAGE = 4000
ENTRIES_PER_LENGTH = 50_000
LETTERS = w.byte_table(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
CHARACTER_STARTS = w.byte_table(bytes(range(128, 192)), False)


class Model(NamedTuple):
    """Log frequencies: row i of ``scores`` belongs to the word or n-gram with hash keys[i]."""

    languages: list[str]
    keys: np.ndarray
    scores: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each hash's row, and whether it is known."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return at, self.keys[at] == hashes


def _ngrams(data: np.ndarray, words: w.Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The word (by index) and the hash of each run of ``length`` characters within a word."""
    starts = np.append(np.flatnonzero(CHARACTER_STARTS[data]), len(data))
    first, last = np.searchsorted(starts, words.start), np.searchsorted(starts, words.end)
    count = np.maximum(0, last - first - length + 1)
    owner = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[owner]
    grams = w.Words(owner, starts[at], starts[at + length])
    # Not a word's hash, even if the word is as short.
    return owner, w.mixed(w.hash_words(data, grams) + np.uint64(length))


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words (length 0) and n-grams of each block's texts, counted by language."""
    for batch, texts in w.blocks(batches):
        words = w.find_words(texts, LETTERS)
        hashes = w.hash_words(texts.data, words)
        language = batch.column("language").to_numpy()[words.row]
        for code in np.unique(language):
            own = np.flatnonzero(language == code)
            keys, first, times = np.unique(hashes[own], return_index=True, return_counts=True)
            own = own[first][np.argsort(first)]
            found = [(0, keys, times)]
            times = times[np.argsort(first)]
            for length in range(1, LONGEST + 1):
                owner, grams = _ngrams(texts.data, w.Words(*(x[own] for x in words)), length)
                grams, place = np.unique(grams, return_inverse=True)
                found.append((length, grams, np.bincount(place, times[owner]).astype(np.int64)))
            for length, keys, n in found:
                yield pa.RecordBatch.from_pydict({
                    "language": np.full(len(keys), code), "length": np.full(len(keys), length),
                    "hash": keys.view(np.int64), "n": n})


def fit(docs: DataFrame) -> Model | None:
    """Learn from documents with columns doc_id, text and lang; None without any text in a language."""
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = stored(known.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
                    .where(F.col("place") <= DOCUMENTS_PER_LANGUAGE).drop("place"), "chosen")
    languages = sorted(r.lang for r in chosen.select("lang").distinct().collect())
    if not languages:
        return None
    code = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1
    counts = (known.select("doc_id", F.lower("text").alias("text"), code.alias("language"))
              .join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
              .mapInArrow(_count, "language bigint, length bigint, hash bigint, n bigint")
              .groupBy("language", "length", "hash").agg(F.sum("n").alias("n")))
    most = Window.partitionBy("language", "length").orderBy(F.desc("n"), "hash")
    table = (counts.where("n > 1 OR length = 1").withColumn("place", F.row_number().over(most))
             .where(F.col("place") <= ENTRIES_PER_LENGTH).drop("place").toArrow())
    if not len(table):
        return None
    language, length, n = (table[x].to_numpy() for x in ("language", "length", "n"))
    keys, place = np.unique(table["hash"].to_numpy().view(np.uint64), return_inverse=True)
    times = np.zeros((len(keys), len(languages)))
    times[place, language] = n
    lengths = np.zeros(len(keys), np.int64)
    lengths[place] = length
    totals = np.zeros((LONGEST + 1, len(languages)))
    np.add.at(totals, (length, language), n)
    entries = np.bincount(lengths, minlength=LONGEST + 1)[:, None]
    return Model(languages, keys, np.log((times + 0.5) / (totals + 0.5 * entries + 1)[lengths]))


def log_likelihoods(texts: w.Texts, model: Model) -> np.ndarray:
    """The summed score of each text's words in each language."""
    words = w.find_words(texts, LETTERS)
    distinct, first, place = np.unique(w.hash_words(texts.data, words), return_index=True,
                                       return_inverse=True)
    at, known = model.find(distinct)
    scores = np.where(known[:, None], model.scores[at], 0.0)
    # Unseen words in text order, with their place among the distinct words.
    rest = np.flatnonzero(~known)
    rest = rest[np.argsort(first[rest])]
    for length in range(LONGEST, 0, -1):
        own = w.Words(*(x[first[rest]] for x in words))
        owner, grams = _ngrams(texts.data, own, length)
        at, known = model.find(grams)
        owner, at = owner[known], at[known]
        count = np.bincount(owner, minlength=len(rest))
        for i in range(len(model.languages)):
            total = np.bincount(owner, model.scores[at, i], minlength=len(rest))
            scores[rest, i] = total / np.maximum(1, count)
        rest = rest[count == 0]
    n = len(texts.offsets) - 1
    return np.stack([np.bincount(words.row, scores[place, i], minlength=n)
                     for i in range(len(model.languages))], axis=1)


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """One row per document: doc_id, lang_pred and score, the language's share of the likelihood.

    ``und`` with score 0 stands for a null text, a text without a letter, or no model. Texts
    whose letters are all unknown get the first language with an even share.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*learned.value.languages, "und"], object)
        for batch, texts in w.blocks(batches):
            scores = log_likelihoods(texts, learned.value)
            shares = np.exp(scores - scores.max(axis=1, keepdims=True))
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
            best = np.where(lettered, scores.argmax(axis=1), len(names) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()),
                 pa.array(np.where(lettered, 1 / shares.sum(axis=1), 0.0))],
                ["doc_id", "lang_pred", "score"])

    if model is None:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    learned = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()
    lettered = F.coalesce(F.expr(r"text RLIKE r'\p{L}'"), F.lit(False))
    return docs.select("doc_id", F.lower("text").alias("text"), lettered.alias("lettered")).mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double")
