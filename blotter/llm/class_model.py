"""Text probabilities under a class-based bigram model.

Words belong to classes. A word's probability is that of its class after the class of the word
before it, times that of the word within its class. The classes are learned in two steps. Exchange
clustering finds the first ones: it moves one unit at a time to the class that raises the likelihood
of the training text most. The units are the most frequent words, each on its own, and all other words
by their ending. Then every other word moves to the class that fits its own neighbours best. A word
that occurs few times leans on the neighbours that words with its ending have.

Every word of the training documents is counted and has its class. Those of frequent words go to all
tasks; a document's rarer words are looked up by a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm import words as w
from blotter.llm.store import stored

UNIT_WORDS, ENDINGS, CLASSES = 500, 100, 60
EXCHANGE_ROUNDS = 6
#: A word's ending counts as much for its class as so many of its occurrences.
ENDING_WEIGHT = 4
#: Words whose counts and classes every task gets, at most.
FREQUENT = 1 << 18
#: The hash of the end token. It is also what stands before the first word.
END = np.uint64(0x9E6C63D0876A9A47)


class Tokens(NamedTuple):
    """All tokens of some texts in order; each text's last one is END."""

    row: np.ndarray
    hash: np.ndarray
    ending: np.ndarray


def read_tokens(texts: w.Texts) -> Tokens:
    words = w.find_words(texts)
    n = len(texts.offsets) - 1
    last = texts.data[words.end - 1].astype(np.int64)
    before = np.where(words.end - words.start > 1, texts.data[np.maximum(words.end - 2, 0)], 0)
    last += 32 * ((last >= 65) & (last <= 90))
    before = before.astype(np.int64) + 32 * ((before >= 65) & (before <= 90))
    row = np.concatenate([words.row, np.arange(n)])
    order = np.argsort(row, kind="stable")
    hashes = np.append(w.hash_words(texts.data, words, w.FOLDED_VALUES), np.full(n, END))
    return Tokens(row[order], hashes[order],
                  np.append((last * 31 + before * 17) % ENDINGS, np.zeros(n, np.int64))[order])


def _merged(found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Counts (hash, code, n) with one row for each hash and code."""
    hashes, codes, n = (np.concatenate(x) for x in zip(*found))
    words, place = np.unique(hashes, return_inverse=True)
    width = int(codes.max(initial=0)) + 1
    keys, place = np.unique(place * width + codes, return_inverse=True)
    return words[keys // width], keys % width, np.bincount(place, n, len(keys)).astype(np.int64)


def _count(codes):
    """Count words by hash and by what ``codes`` gives: token indexes and a code for each."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, ...]] = []

        def batches_of(counts: tuple[np.ndarray, ...]) -> Iterator[pa.RecordBatch]:
            for i in range(0, len(counts[0]), 100_000):
                hashes, code, n = (x[i:i + 100_000] for x in counts)
                yield pa.RecordBatch.from_pydict({"hash": hashes.view(np.int64), "code": code, "n": n})

        for _, texts in w.blocks(batches):
            tokens = read_tokens(texts)
            at, code = codes(tokens)
            found.append(_merged([(tokens.hash[at], code, np.ones(len(at), np.int64))]))
            if len(found) == 32:
                yield from batches_of(_merged(found))
                found = []
        if found:
            yield from batches_of(_merged(found))
    return count


class Units(NamedTuple):
    """The units of clustering: frequent words (sorted hashes), then endings."""

    words: np.ndarray

    def of(self, tokens: Tokens) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, tokens.hash), len(self.words) - 1)
        return np.where(self.words[at] == tokens.hash, at, len(self.words) + tokens.ending)

    def __len__(self) -> int:
        return len(self.words) + ENDINGS


def previous(tokens: Tokens, values: np.ndarray, at_start: int) -> np.ndarray:
    """The value of the token before each one; ``at_start`` for the first of a text."""
    before = np.append(at_start, values[:-1])[:len(values)]
    return np.where(np.append(True, tokens.row[1:] != tokens.row[:-1])[:len(values)], at_start, before)


def _count_pairs(units: Units, end: int):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(units) ** 2, np.int64)
        for _, texts in w.blocks(batches):
            tokens = read_tokens(texts)
            own = units.of(tokens)
            total += np.bincount(previous(tokens, own, end) * len(units) + own, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": seen, "n": total[seen]})
    return count


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, classes: int, rounds: int = EXCHANGE_ROUNDS) -> np.ndarray:
    """A class for each unit, given how often each unit follows each other one."""
    units = len(pairs)
    order = np.argsort(-pairs.sum(0), kind="stable")
    own = np.empty(units, np.int64)
    own[order] = np.arange(units) % classes
    member = np.eye(classes)[own]
    between = member.T @ pairs @ member
    for _ in range(rounds):
        moved = 0
        for unit in order:
            member[unit] = 0
            after, before, twice = pairs[unit] @ member, pairs[:, unit] @ member, pairs[unit, unit]
            old = own[unit]
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= twice
            # Gain of each class: its row, its column and its totals change.
            rows = _xlogx(between + after) - _xlogx(between)
            columns = _xlogx(between + before[:, None]) - _xlogx(between)
            here = between.diagonal()
            corner = (_xlogx(here + after + before + twice) - _xlogx(here)
                      - rows.diagonal() - columns.diagonal())
            left, right = between.sum(1) + before, between.sum(0) + after
            gain = (rows.sum(1) + columns.sum(0) + corner
                    - _xlogx(left + after.sum() + twice) + _xlogx(left)
                    - _xlogx(right + before.sum() + twice) + _xlogx(right))
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = int(old)
            moved += new != old
            own[unit], member[unit, new] = new, 1
            between[new] += after
            between[:, new] += before
            between[new, new] += twice
        if not moved:
            break
    return own


class Lexicon(NamedTuple):
    """The first classes by unit, and the counts and classes of frequent words by sorted hash."""

    units: Units
    classes: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    own: np.ndarray


class Model(NamedTuple):
    """What scoring needs; ``words`` has every word of the training texts: hash, n and class."""

    lexicon: object
    words: DataFrame
    transitions: np.ndarray
    class_totals: np.ndarray
    total: float
    train_tokens: int


def _transitions(between: np.ndarray) -> np.ndarray:
    return np.log10((between + 0.5) / (between.sum(1, keepdims=True) + 0.5 * CLASSES))


def _first_classes(texts: DataFrame) -> tuple[Units, np.ndarray, np.ndarray]:
    """The units, a class for each, and how often each unit follows each other one."""
    counts = (texts.mapInArrow(_count(lambda t: (np.arange(len(t.hash)), np.zeros(len(t.hash), np.int64))),
                               "hash bigint, code bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n")))
    top = counts.orderBy(F.desc("n"), "hash").limit(UNIT_WORDS).toArrow()
    units = Units(np.unique(np.append(top["hash"].to_numpy().view(np.uint64), END)))
    end = int(np.searchsorted(units.words, END))
    found = (texts.mapInArrow(_count_pairs(units, end), "pair bigint, n bigint")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    pairs = np.zeros(len(units) ** 2)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    pairs = pairs.reshape(len(units), -1)
    return units, exchange(pairs, CLASSES), pairs


def _neighbours(units: Units, classes: np.ndarray):
    """Codes of a word's ending with the class before it, and with CLASSES + the class after it."""
    end = classes[np.searchsorted(units.words, END)]

    def codes(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        own = classes[units.of(tokens)]
        inner = np.flatnonzero(tokens.hash != END)
        return (np.append(np.arange(len(own)), inner),
                np.append(tokens.ending, tokens.ending[inner]) * (2 * CLASSES)
                + np.append(previous(tokens, own, end), CLASSES + own[inner + 1]))
    return codes


def _choose(units: Units, classes: np.ndarray, pairs: np.ndarray):
    """Give each word the class under which its neighbours are likeliest; units keep theirs."""
    member = np.eye(CLASSES)[classes]
    between = member.T @ pairs @ member
    steps = _transitions(between)
    # What each neighbour adds for each class that the word may have.
    gain = np.concatenate([steps - np.log10(between.sum(0) + 1), steps.T])
    endings = slice(len(units.words), None)
    around = np.concatenate([member.T @ pairs[:, endings], (pairs[endings] @ member).T]).T
    usual = ENDING_WEIGHT * (around / np.maximum(pairs[:, endings].sum(0), 1)[:, None]) @ gain

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = batch.column("found"), batch.num_rows
            row = np.repeat(np.arange(rows), found.value_lengths().to_numpy())
            code, n = (x.to_numpy() for x in found.flatten().flatten())
            ending = np.zeros(rows, np.int64)
            ending[row] = code // (2 * CLASSES)
            seen = np.bincount(row * (2 * CLASSES) + code % (2 * CLASSES), n,
                               rows * 2 * CLASSES).reshape(rows, -1)
            hashes = batch.column("hash").to_numpy().view(np.uint64)
            at = np.minimum(np.searchsorted(units.words, hashes), len(units.words) - 1)
            own = np.where(units.words[at] == hashes, classes[at], np.argmax(seen @ gain + usual[ending], axis=1))
            yield pa.RecordBatch.from_pydict({"hash": batch.column("hash"), "class": own,
                                              "n": seen[:, :CLASSES].sum(1).astype(np.int64)})
    return choose


def fit(docs: DataFrame) -> Model:
    """Learn from all texts of ``docs``."""
    texts = docs.select("text")
    units, classes, pairs = _first_classes(texts)
    words = stored(texts.mapInArrow(_count(_neighbours(units, classes)), "hash bigint, code bigint, n bigint")
                   .repartition("hash").groupBy("hash").agg(F.collect_list(F.struct("code", "n")).alias("found"))
                   .mapInArrow(_choose(units, classes, pairs), "hash bigint, class bigint, n bigint"), "words")
    size = F.floor(F.log2("n") * 8)
    bins = words.groupBy(size.alias("size")).agg(
        F.count("*").alias("words"), F.min("n").alias("least")).orderBy(F.desc("size")).collect()
    least, kept = 1 << 62, 0
    for b in bins:
        kept += b.words
        if kept > FREQUENT:
            break
        least = b.least
    frequent = words.where(F.col("n") >= least).toArrow()
    hashes = frequent["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    lexicon = docs.sparkSession.sparkContext.broadcast(Lexicon(
        units, classes, hashes[order], frequent["n"].to_numpy()[order], frequent["class"].to_numpy()[order]))
    # Tokens and distinct words of each class.
    sizes = np.zeros((2, CLASSES))
    for row in words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        sizes[:, row["class"]] = row.n, row.words
    tokens, distinct = (int(x) for x in sizes.sum(1))
    found = (_in_classes(texts.withColumn("doc_id", F.lit(None).cast("long")), lexicon, words)
             .mapInArrow(_count_steps(lexicon), "step bigint, n bigint")
             .groupBy("step").agg(F.sum("n").alias("n")).toArrow())
    between = np.zeros(CLASSES ** 2)
    between[found["step"].to_numpy()] = found["n"].to_numpy()
    return Model(lexicon, words, _transitions(between.reshape(CLASSES, -1)),
                 np.log10(sizes[0] + 0.5 * (sizes[1] + 1)), math.log10(tokens + 0.5 * (distinct + 1)), tokens)


def _read_classes(lexicon):
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per document with a class for each token, and a row for each of its rarer words."""
        m, next_key = lexicon.value, TaskContext.get().partitionId() << 33
        for batch, texts in w.blocks(batches):
            tokens, n = read_tokens(texts), batch.num_rows
            own = m.classes[m.units.of(tokens)]
            at = np.minimum(np.searchsorted(m.hashes, tokens.hash), max(0, len(m.hashes) - 1))
            known = m.hashes[at] == tokens.hash if len(m.hashes) else np.zeros(len(own), bool)
            seen = np.full(len(own), math.log10(0.5))
            seen[known] = np.log10(m.counts[at[known]] + 0.5)
            own[known] = m.own[at[known]]
            offsets = np.searchsorted(tokens.row, np.arange(n + 1))
            keys = next_key + np.arange(n)
            next_key += n
            classes = pa.Array.from_buffers(pa.large_binary(), n, [
                None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(own.astype(np.uint8))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), batch.column("doc_id"), classes.cast(pa.binary()),
                 pa.array(np.bincount(tokens.row[known], minlength=n)),
                 pa.array(np.bincount(tokens.row, seen, n)), *[pa.nulls(n, pa.int64())] * 2], names)
            rare = np.flatnonzero(~known)
            if len(rare):
                k = len(rare)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[tokens.row[rare]]), pa.nulls(k, batch.schema.field("doc_id").type),
                     pa.nulls(k, pa.binary()), pa.nulls(k, pa.int64()), pa.nulls(k, pa.float64()),
                     pa.array(tokens.hash[rare].view(np.int64)),
                     pa.array(rare - offsets[tokens.row[rare]])], names)
    names = ["key", "doc_id", "classes", "n_known", "seen", "hash", "place"]
    return read


def _in_classes(docs: DataFrame, lexicon, words: DataFrame) -> DataFrame:
    """The documents as sequences of classes, one byte for each token, with the places, classes and
    counts of their rarer words, which that sequence has under the class of their ending."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = stored(docs.select("doc_id", "text").mapInArrow(
        _read_classes(lexicon), f"key bigint, doc_id {kind}, classes binary, n_known bigint, seen double, "
        "hash bigint, place bigint"), "classes")
    rare = (found.where("hash IS NOT NULL").select("key", "hash", "place").join(words, "hash")
            .groupBy("key").agg(F.collect_list(F.struct("place", "class", "n")).alias("rare")))
    return found.where("hash IS NULL").drop("hash", "place").join(rare, "key", "left")


def _steps(batch: pa.RecordBatch, end: int) -> tuple[np.ndarray, ...]:
    """Row, class before and class of each token, then row and count of the rarer words."""
    _, texts = next(w.blocks([batch], "classes", 1 << 62))
    own, length = texts.data.astype(np.int64), np.diff(texts.offsets)
    row = np.repeat(np.arange(len(length)), length)
    rare = batch.column("rare")
    rare_row = np.repeat(np.arange(len(length)), rare.value_lengths().fill_null(0).to_numpy())
    place, new, n = (x.to_numpy() for x in rare.flatten().flatten())
    own[texts.offsets[rare_row] + place] = new
    return row, previous(Tokens(row, own, own), own, end), own, rare_row, n


def _end_class(lexicon) -> int:
    m = lexicon.value
    return int(m.classes[np.searchsorted(m.units.words, END)])


def _count_steps(lexicon):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, end = np.zeros(CLASSES ** 2, np.int64), _end_class(lexicon)
        for batch in batches:
            if batch.num_rows:
                _, before, own, _, _ = _steps(batch, end)
                total += np.bincount(before * CLASSES + own, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"step": seen, "n": total[seen]})
    return count


def _score(lexicon, transitions: np.ndarray, class_totals: np.ndarray, total: float):
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = _end_class(lexicon)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch.num_rows
            row, before, own, rare_row, n = _steps(batch, end)
            length = np.bincount(row, minlength=rows)
            seen = (batch.column("seen").to_numpy()
                    + np.bincount(rare_row, np.log10(n + 0.5) - math.log10(0.5), rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(length),
                 pa.array(batch.column("n_known").to_numpy() + np.bincount(rare_row, minlength=rows)),
                 pa.array(seen - length * total),
                 pa.array(seen + np.bincount(row, transitions[before, own] - class_totals[own], rows))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])
    return score


def score_texts(docs: DataFrame, train: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words that ASCII white space separates, with A-Z in lower case, and one end.
    ``base_score`` is the log10 probability under word frequencies alone, ``score`` under the
    class model; a word that training lacks has half a count in both. A null text is empty: its
    end token alone. Repeated rows get the same result each.
    """
    model = fit(train)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (_in_classes(docs, model.lexicon, model.words)
            .mapInArrow(_score(model.lexicon, model.transitions, model.class_totals, model.total),
                        f"doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
            .select("doc_id", "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"),
                    "base_score", "score"))
