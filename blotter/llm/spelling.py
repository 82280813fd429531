"""Spelling variants of a vocabulary, found with a bidirectional FM-index.

Two words one edit apart agree up to the middle of the one or from its middle on: the edit lies
in one half only. So a search matches one half exactly and extends across the other allowing one
error. Words are indexed in both directions: read forwards for matches that extend to the left,
and read backwards for those that extend to the right. The index holds the words in order, with a
delimiter around each; a match is an interval of suffix ranks, and the rank of a suffix that starts
with a delimiter is the number of the word behind it.

Spark deals the vocabulary into many small indexes by the half that must match, so that a word
meets only words that share a half with it. Halves that very many words share are dealt to
several indexes, and the searches for them to each of these.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.contamination import LOWER, UPPER
from blotter.llm.store import stored

NOT_LETTERS = r"[^a-zÀ-ÿ]+"
#: Words of one index, about; a half that more words share is dealt to several indexes.
INDEX_WORDS = 20_000


def text_words(docs: DataFrame) -> DataFrame:
    """doc_id and word of every word in all texts: runs of Latin letters, A-Z in lower case."""
    words = F.split(F.translate("text", UPPER, LOWER), NOT_LETTERS)
    return docs.select("doc_id", F.explode(words).alias("word")).where("word != ''")


def vocabulary(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """word and n, its occurrences, of words long and frequent enough to tell variants apart."""
    return (words.where(F.length("word") >= min_length).groupBy("word")
            .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


class Symbols(NamedTuple):
    """Words as numbers from 1, one after the other; word i ends before ends[i]."""

    codes: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray


def as_symbols(words: list[str], alphabet: np.ndarray) -> Symbols:
    """The words' code points as places in a sorted alphabet that has them all."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return Symbols(np.searchsorted(alphabet, points) + 1, np.cumsum(lengths), lengths)


class SuffixIndex:
    """FM-index over sorted distinct words, each between delimiters (symbol 0)."""

    def __init__(self, words: Symbols):
        count, size = len(words.ends), len(words.codes) + len(words.ends) + 1
        at = np.concatenate([[0], words.ends + np.arange(1, count + 1)])
        text = np.zeros(size, np.int64)
        inside = np.ones(size, bool)
        inside[at] = False
        text[inside] = words.codes
        # The words are sorted, so delimiters rank like the words behind them; the last comes first.
        rank = text + count
        rank[at] = np.concatenate([np.arange(1, count + 1), [0]])
        reach = 1
        while True:
            following = np.concatenate([rank[reach:], np.zeros(min(reach, size), np.int64)])[:size]
            distinct, rank = np.unique(rank * (rank.max() + size + 1) + following, return_inverse=True)
            if len(distinct) == size:
                break
            reach *= 2
        order = np.empty(size, np.int64)
        order[rank] = np.arange(size)
        self.size, self.words, self.symbols = size, count, int(text.max()) + 1
        self.before = text[order - 1]
        self.places = np.sort(self.before * size + np.arange(size))
        # Where the symbol before a suffix was seen last among the suffixes ranked lower.
        place = self.places % size
        same = np.concatenate([[False], self.before[place[1:]] == self.before[place[:-1]]])
        self.seen = np.full(size, -1)
        self.seen[place[same]] = place[np.flatnonzero(same) - 1]

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray):
        """The intervals of the matches with one more symbol in front of them."""
        return (np.searchsorted(self.places, symbol * self.size + low),
                np.searchsorted(self.places, symbol * self.size + high))

    def possible(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each interval's number with each symbol, but delimiters, that stands before its matches."""
        wide = np.flatnonzero(high - low > self.symbols)
        item, symbol = np.repeat(wide, self.symbols), np.tile(np.arange(self.symbols), len(wide))
        few = np.flatnonzero(high - low <= self.symbols)
        sizes = (high - low)[few]
        own = np.repeat(few, sizes)
        place = low[own] + np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        first = self.seen[place] < low[own]
        item, symbol = np.append(item, own[first]), np.append(symbol, self.before[place[first]])
        return item[symbol > 0], symbol[symbol > 0]


def one_edit_matches(index: SuffixIndex, patterns: Symbols, exact: np.ndarray) -> Iterator[tuple]:
    """Pairs (pattern, indexed word) one edit apart whose last ``exact`` symbols are equal.

    A state is an interval of matches of a pattern's last symbols. All patterns move to the left
    together; states with the error spent go on by themselves. A pair may come more than once.
    """
    def symbol(pattern: np.ndarray, step: np.ndarray | int) -> np.ndarray:
        """The pattern's symbol so many steps from its end; the delimiter before its start."""
        left = step < patterns.lengths[pattern]
        return np.where(left, patterns.codes[np.where(left, patterns.ends[pattern] - 1 - step, 0)], 0)

    who = np.arange(len(patterns.ends))
    low, high = np.zeros(len(who), np.int64), np.full(len(who), index.words + 1)
    spent, step = np.zeros((4, 0), np.int64), 0
    while len(who) or spent.shape[1]:
        # One error here: another symbol for the pattern's, one more symbol, or one symbol less.
        free = np.flatnonzero(exact[who] <= step)
        item, other = index.possible(low[free], high[free])
        item = free[item]
        a, b = index.extend(low[item], high[item], other)
        steps = np.full(len(item), step)
        replaced = (step < patterns.lengths[who[item]]) & (other != symbol(who[item], step))
        shorter = free[step < patterns.lengths[who[free]]]
        changed = np.array([who[item], a, b, steps + 1])[:, replaced]
        longer = np.array([who[item], a, b, steps])
        less = np.array([who[shorter], low[shorter], high[shorter], np.full(len(shorter), step + 1)])
        spent = np.hstack([spent, changed, longer, less])
        # All go on by the pattern's next symbol; those at its start must meet a delimiter.
        pattern, a, b, steps = spent
        a, b = index.extend(a, b, symbol(pattern, steps))
        # Rank 0 is the end of the index; only an empty word would lead there.
        done = (steps == patterns.lengths[pattern]) & (a < b) & (a > 0)
        yield pattern[done], a[done] - 1
        more = (steps < patterns.lengths[pattern]) & (a < b)
        spent = np.array([pattern, a, b, steps + 1])[:, more]
        low, high = index.extend(low, high, symbol(who, step))
        on = (step < patterns.lengths[who]) & (low < high)
        who, low, high = who[on], low[on], high[on]
        step += 1


def _search(group: pd.DataFrame) -> pd.DataFrame:
    """Search one index: rows with ``sought`` are patterns, the others indexed words."""
    forwards = bool(group["ending"].iloc[0])
    turn = (lambda word: word) if forwards else (lambda word: word[::-1])
    counts = dict(zip(map(turn, group["word"]), group["n"]))
    sought = sorted(set(map(turn, group["word"][group["sought"]])))
    indexed = sorted(set(map(turn, group["word"][~group["sought"]])))
    if not sought or not indexed:
        return pd.DataFrame({"word": [], "near": [], "near_n": []}, dtype=object)
    alphabet = np.unique(np.frombuffer("".join(counts).encode("utf-32-le"), "<u4"))
    patterns = as_symbols(sought, alphabet)
    exact = patterns.lengths - patterns.lengths // 2 if forwards else patterns.lengths // 2
    found = one_edit_matches(SuffixIndex(as_symbols(indexed, alphabet)), patterns, exact)
    pairs = {pair for some in found for pair in zip(*(x.tolist() for x in some))}
    return pd.DataFrame([(turn(sought[a]), turn(indexed[b]), counts[indexed[b]]) for a, b in pairs],
                        columns=["word", "near", "near_n"], dtype=object)


def near_words(words: DataFrame) -> DataFrame:
    """word, near and near_n of all ordered pairs one inserted, deleted or replaced letter apart.

    ``words`` has distinct values of word, and n.
    """
    size = F.length("word")

    def half(ending: bool, of: Column, sought: bool) -> Column:
        """The half that a word of length ``of`` must share with this word."""
        part = F.right("word", of - F.floor(of / 2)) if ending else F.left("word", F.floor(of / 2))
        return F.struct(F.lit(ending).alias("ending"), F.xxhash64(F.lit(ending), part).alias("half"),
                        F.lit(sought).alias("sought"))

    places = F.array_distinct(F.array(*(half(ending, size + more, False)
                                        for ending in (True, False) for more in (-1, 0, 1)),
                                      *(half(ending, size, True) for ending in (True, False))))
    dealt = stored(words.select("word", "n", F.explode(places).alias("x")).select("word", "n", "x.*"),
                   "halves")
    shared = stored(dealt.where("NOT sought").groupBy("half").agg(F.count("*").alias("m"))
                    .where(F.col("m") > INDEX_WORDS)
                    .select("half", F.ceil(F.col("m") / INDEX_WORDS).cast("int").alias("parts")),
                    "shared-halves")
    indexes = max(1, dealt.where("NOT sought").count() // INDEX_WORDS)
    own = F.pmod(F.hash("word"), "parts")
    parts = F.when(F.col("sought"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own))
    return (dealt.join(shared, "half", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("part", F.explode(parts))
            .withColumn("index", F.pmod(F.xxhash64("half", "part"), F.lit(indexes)))
            .select("index", "ending", "sought", "word", "n").groupBy("index", "ending")
            .applyInPandas(_search, "word string, near string, near_n long").distinct())


def _roots(forms: DataFrame) -> DataFrame:
    """word and root, the last word that following ``form`` from word to word leads to.

    Every pass doubles the steps taken.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(onward, "root", "left_semi").isEmpty():
            return reached
        reached = stored(reached.join(onward, "root", "left")
                         .select("word", F.coalesce("next", "root").alias("root")), "forms")


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """One row per word of a vocabulary: word, form, root, n, n_near and form_n.

    ``words`` has word (distinct) and n; ``vocabulary`` makes it. A word's form is the most
    frequent word one edit away, the first in code-point order among equals, if it is at least
    ``ratio`` times as frequent; else null. The root is where following forms ends, the word itself
    if it has no form. n_near counts the words one edit away. Rows with a null word are left out;
    a table without rows gives none.
    """
    words = stored(words.where("word IS NOT NULL").select("word", "n"), "vocabulary")
    best = (near_words(words).groupBy("word")
            .agg(F.count("*").alias("n_near"),
                 F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")))
    usual = -F.col("best.order") >= ratio * F.col("n")
    formed = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.order")).alias("form_n")), "forms")
    roots = _roots(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
