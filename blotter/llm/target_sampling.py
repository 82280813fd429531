"""Drawing documents so that their words come to resemble a target collection's.

Importance resampling: an array holds, for each hash bucket of words or word runs, the gain in
log likelihood of the target over all documents; a document's weight is the sum over its features.
Gumbel noise on the weights and a cut after the highest scores draw without replacement. The cut
is found exactly by weighted medians of medians: every partition names the median of its remaining
rows, the median of these weighted by the rows behind them parts all rows, and each pass discards
the side without the cut, a guaranteed share of all rows. Only the winners are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from blotter.llm.store import stored

#: Letters, digits and bytes beyond ASCII, A-Z in lower case; all other bytes become spaces.
FOLDED = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())
#: The search for the cut ends by sorting, once no more rows than this remain.
SORTED_AT_ONCE = 1000
ORDER = [("score", "descending"), ("doc_id", "ascending"), ("row", "ascending")]


def text_features(text: bytes | None, buckets: int, longest_run: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of up to ``longest_run`` words."""
    words = (text or b"").translate(FOLDED).split()
    runs = words + [b" ".join(words[i:i + size]) for size in range(2, longest_run + 1)
                    for i in range(len(words) - size + 1)]
    return len(words), np.fromiter(map(zlib.crc32, runs), np.int64, len(runs)) % buckets


def feature_counts(docs: DataFrame, buckets: int, longest_run: int) -> np.ndarray:
    """How often each bucket occurs in all texts."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(text_features(text.as_py(), buckets, longest_run)[1],
                                     minlength=buckets)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(buckets), "n": total})
    found = (docs.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(buckets)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(every: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between the two models' probabilities, rounded down."""
    size = len(every)
    return np.floor(1000 * np.log((target + 1) * (every.sum() + size)
                                  / ((every + 1) * (target.sum() + size)))).astype(np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, longest_run: int) -> DataFrame:
    """doc_id, n_words, n_features and weight of each document."""
    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            rows = []
            for text in batch.column(1):
                n_words, found = text_features(text.as_py(), len(own), longest_run)
                rows.append((n_words, len(found), int(own[found].sum())))
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                ["doc_id", "n_words", "n_features", "weight"])
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def _up_to(pivot: Row) -> Column:
    """Is a row the pivot or ahead of it: a higher score, then a lower doc_id (null last), then row."""
    lower = (F.col("doc_id").isNotNull() if pivot.doc_id is None
             else F.coalesce(F.col("doc_id") < pivot.doc_id, F.lit(False)))
    same = F.col("doc_id").eqNullSafe(F.lit(pivot.doc_id)) & (F.col("row") <= pivot.row)
    return (F.col("score") > pivot.score) | ((F.col("score") == pivot.score) & (lower | same))


def _medians(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The size and median row of a partition's rows on each side of the last pivot."""
    batches = list(batches)
    if batches:
        rows = pa.Table.from_batches(batches)
        for ahead in (True, False):
            side = rows.filter(pc.equal(rows["ahead"], ahead))
            if len(side):
                middle = pc.sort_indices(side, sort_keys=ORDER)[(len(side) - 1) // 2].as_py()
                yield from (side.slice(middle, 1).append_column("n", pa.array([len(side)]))
                            .combine_chunks().to_batches())


def _place(row: Row) -> tuple:
    return -row.score, row.doc_id is None, row.doc_id, row.row


def last_winner(rows: DataFrame, k: int) -> Row:
    """The k-th row (from 1) of score, doc_id and row in falling order of score.

    Every pass goes over what remains between two pivots and leaves three quarters of it at most.
    """
    rows, pivot = rows.select("score", "doc_id", "row"), None
    schema = f"score long, doc_id {rows.schema['doc_id'].dataType.simpleString()}, row long"
    while True:
        ahead = F.lit(True) if pivot is None else _up_to(pivot)
        medians = rows.withColumn("ahead", ahead).mapInArrow(
            _medians, f"{schema}, ahead boolean, n long").collect()
        n_ahead = sum(m.n for m in medians if m.ahead)
        within = k <= n_ahead
        if pivot is not None:
            rows = rows.where(ahead if within else ~ahead)
        k -= 0 if within else n_ahead
        side = sorted((m for m in medians if m.ahead == within), key=_place)
        if sum(m.n for m in side) <= SORTED_AT_ONCE:
            return sorted(rows.collect(), key=_place)[k - 1]
        behind = np.cumsum([m.n for m in side])
        pivot = side[int(np.searchsorted(behind, behind[-1] / 2))]


def ranked(winners: DataFrame) -> DataFrame:
    """The rows with their rank from 1 in falling order of score, without sorting in one task."""
    sorted_rows = stored(winners.orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "row")
                         .withColumn("at", F.monotonically_increasing_id()), "winners")
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = sorted_rows.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    return (sorted_rows.withColumn("part", part).join(F.broadcast(starts), "part")
            .withColumn("rank", F.col("start") + place + 1))


def resample_to_target(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
                       buckets: int = 10_000, longest_run: int = 1, seed: int = 2024) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score and rank (null if not drawn).

    ``percent`` of the documents with at least ``min_words`` words are drawn, those of the highest
    scores; ties go to the smaller doc_id, a null one last. A document's noise depends on the seed
    and its doc_id alone. A null text has no words. Repeated rows are drawn one by one.
    """
    counts = [feature_counts(table, buckets, longest_run) for table in (docs, target)]
    chance = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"),
                                                                        F.lit(""))), 256), F.lit(8)),
                    16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / 4294967296)))
    scored = stored(document_weights(docs, bucket_gains(*counts), longest_run)
                    .withColumn("score", F.col("weight") + noise)
                    .withColumn("row", F.monotonically_increasing_id()), "weights")
    candidates = scored.where(F.col("n_words") >= min_words)
    k = candidates.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not k:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = (F.col("n_words") >= min_words) & _up_to(last_winner(candidates, k))
    return (ranked(scored.where(drawn)).select(*columns, "rank")
            .union(scored.where(~drawn).select(*columns, F.lit(None).cast("long"))))
