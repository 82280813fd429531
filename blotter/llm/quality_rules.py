"""Quality rules whose cutoffs are chosen under a proven limit on false rejections.

Texts are measured once. A rule rejects a text when one of its signals (share of symbols, of
repeated lines, of capitals, ...) lies above a cutoff. Cutoffs come from labelled documents, in
two halves. The first half's good documents give a ladder of cutoff sets, from lenient to
strict: step s puts each cutoff at the level that a share LEVELS[s] of them exceeds. Signals that
catch hardly any of that half's bad documents are left out. The other half tests the steps in that order: a step holds if seeing so few rejected good documents would
have a chance of at most ``error`` / (number of strata), by the exact binomial distribution,
were the true share of rejected good documents above ``max_false_rejection``. Testing stops at
the first step that fails, so no further correction is needed within a stratum, and all strata
hold together with probability 1 - ``error``. Of the steps that hold, the first one that rejects
most bad documents is used. A stratum with too few labels gets no cutoffs: nothing is rejected
there beyond the fixed rules.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm import words as w
from blotter.llm.store import stored

SYMBOLS = w.byte_table(b"#*$%&|<>")
CAPITALS = w.byte_table(bytes(range(65, 91)))
MARKS = w.byte_table(b"!\"'(),-./:;?@[\\]^_`{}~+=")
LETTER_STARTS = w.byte_table(bytes(range(128, 192)), False)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_capitals", "n_marks")
#: Signals of poor text, as quotients of measures; a higher value is worse.
SIGNALS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "word_shortness": ("n_words", "word_chars"),
}
#: A signal takes part if its most lenient cutoff catches this share of the first half's bad texts.
USEFUL = 0.02
LEVELS = (0.0, 0.0005, 0.001, 0.002, 0.004, 0.008)


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in w.blocks(batches):
        n, data = batch.num_rows, texts.data
        words = w.find_words(texts)
        hashes = w.hash_words(data, words)
        count = lambda rows: np.bincount(rows, minlength=n)
        lines = w.find_words(texts, w.NOT_NEWLINE)
        worded = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
        lines = w.Words(*(x[worded] for x in lines))
        first, keys = w.windows(words.row, hashes, 3)
        first = first[w.repeated(words.row[first], keys)[0]]
        in_repeat = np.zeros(len(hashes), bool)
        for i in range(3):
            in_repeat[first + i] = True
        found = {
            "n_words": count(words.row),
            "word_chars": texts.per_text(w.NOT_SPACE[data] & LETTER_STARTS[data]),
            "n_symbols": texts.per_text(SYMBOLS[data]),
            "n_lines": count(lines.row),
            "n_dup_lines": count(lines.row[w.repeated(lines.row, w.hash_words(data, lines))[1]]),
            "n_repeat_words": count(words.row[in_repeat]),
            "n_capitals": texts.per_text(CAPITALS[data]),
            "n_marks": texts.per_text(MARKS[data]),
        }
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("stratum")]
            + [pa.array(found[name].astype(np.int64)) for name in MEASURES],
            ["doc_id", "stratum", *MEASURES])


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """One row per document with its stratum and the counts named in MEASURES.

    Words are what ASCII white space separates; lines count if they hold a word; a word is
    repeated if it lies in three consecutive words that the text holds twice. A null text has
    no words.
    """
    source = docs.select("doc_id", F.col(stratum).cast("string").alias("stratum"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(_measure, f"doc_id {kind}, stratum string, "
                             + ", ".join(f"{name} bigint" for name in MEASURES))


def signals() -> Column:
    """The signals of a measured row as one array, in the order of SIGNALS."""
    return F.array(*(F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
                     for part, whole in SIGNALS.values()))


def holds(rejected: int, good: int, limit: float, error: float) -> bool:
    """Is a false-rejection share above ``limit`` refuted at level ``error``?

    True if at most ``rejected`` of ``good`` independent documents would be rejected with
    probability ``error`` or less at a share of exactly ``limit``.
    """
    i = np.arange(rejected + 1)
    chosen = np.array([math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
                       for k in i])
    return float(np.exp(chosen + i * math.log(limit) + (good - i) * math.log1p(-limit)).sum()) <= error


def choose_step(good: int, false_rejections: list[int], caught: list[int], limit: float,
                error: float) -> int | None:
    """The step to use: the first to catch most among those before the first that fails."""
    steps = []
    for step, rejected in enumerate(false_rejections):
        if rejected > 2 * limit * good or not holds(rejected, good, limit, error):
            break
        steps.append(step)
    return max(steps, key=lambda s: (caught[s], -s), default=None)


def fit_cutoffs(measured: DataFrame, labels: DataFrame, max_false_rejection: float = 0.05,
                error: float = 0.05) -> DataFrame:
    """Cutoffs per stratum: columns stratum and one array ``cutoffs`` in the order of SIGNALS
    (null: the signal is not used).

    ``labels`` has doc_id and quality (1 good, 0 bad; null is ignored; a document labelled both
    ways is bad). Strata whose good labels are too few for any step are left out.
    """
    label = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
             .groupBy("doc_id").agg((F.min("quality") > 0).alias("good")))
    labelled = stored(measured.where("n_words > 0").withColumn("signals", signals())
                      .join(label, "doc_id")
                      .select("stratum", "signals", "good",
                              (F.crc32(F.col("doc_id").cast("string")) % 2 == 0).alias("fits")),
                      "labelled")
    levels = labelled.where("fits AND good").groupBy("stratum").agg(F.array(*(
        F.percentile_approx(F.col("signals")[i], [1 - x for x in LEVELS], 100_000)
        for i in range(len(SIGNALS)))).alias("levels"))
    catches = F.array(*(F.avg((F.col("signals")[i] > F.col("levels")[i][0]).cast("double"))
                        for i in range(len(SIGNALS))))
    ladder = stored(
        labelled.where("fits AND NOT good").alias("l")
        .join(levels.alias("r"), F.col("l.stratum").eqNullSafe(F.col("r.stratum")))
        .groupBy("r.stratum", "levels").agg(catches.alias("catches"))
        .select("stratum", F.transform("levels", lambda steps, i: F.when(
            F.col("catches")[i] >= USEFUL, steps)).alias("ladder")), "ladder")
    strata = max(1, ladder.count())

    def rejected_at(step: int) -> Column:
        return F.exists(F.arrays_zip("signals", "ladder"),
                        lambda x: F.coalesce(x["signals"] > x["ladder"][step], F.lit(False)))

    rejected = [rejected_at(step) for step in range(len(LEVELS))]
    tested = (labelled.where("NOT fits").alias("l")
              .join(ladder.alias("r"), F.col("l.stratum").eqNullSafe(F.col("r.stratum")))
              .groupBy("r.stratum", "ladder")
              .agg(F.count_if("good").alias("n"),
                   F.array(*(F.count_if(F.col("good") & x) for x in rejected)).alias("wrong"),
                   F.array(*(F.count_if(~F.col("good") & x) for x in rejected)).alias("right")))
    step = F.udf(lambda n, wrong, right: choose_step(n, wrong, right, max_false_rejection,
                                                     error / strata), "int")
    return (tested.withColumn("step", step("n", "wrong", "right")).where("step IS NOT NULL")
            .select("stratum", F.transform("ladder", lambda x: x[F.col("step")]).alias("cutoffs")))


def judge(measured: DataFrame, cutoffs: DataFrame, min_words: int = 50,
          max_repeated_percent: int = 50) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated_percent`` of
    them repeated. ``kept``: passed that, and no signal lies above its stratum's cutoff.
    """
    base_failed = ((F.col("n_words") < min_words)
                   | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    above = F.exists(F.arrays_zip(signals().alias("value"), F.col("cutoffs")),
                     lambda x: F.coalesce(x["value"] > x["cutoffs"], F.lit(False)))
    return (measured.alias("m")
            .join(cutoffs.alias("c"), F.col("m.stratum").eqNullSafe(F.col("c.stratum")), "left")
            .select("m.*", base_failed.alias("base_failed"),
                    (~base_failed & ~F.coalesce(above, F.lit(False))).alias("kept")))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang",
                        max_false_rejection: float = 0.05, error: float = 0.05,
                        min_words: int = 50, max_repeated_percent: int = 50) -> DataFrame:
    """One row per document: doc_id, stratum, its measures, base_failed and kept.

    Labels of documents that fail the fixed rules take no part in choosing cutoffs. Empty
    texts fail. Without labels, the fixed rules alone decide. Repeated rows are judged alike.
    """
    measured = stored(measure(docs, stratum), "measured")
    passed = measured.where((F.col("n_words") >= min_words) & (
        100 * F.col("n_repeat_words") <= max_repeated_percent * F.col("n_words")))
    cutoffs = stored(fit_cutoffs(passed, labels, max_false_rejection, error), "cutoffs")
    return judge(measured, cutoffs, min_words, max_repeated_percent)
