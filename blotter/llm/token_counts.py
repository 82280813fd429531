"""Token counts of documents without tokenizing each document.

A byte-level tokenizer first splits a text into pre-tokens and then each pre-token into pieces,
whatever stands around it. So each distinct pre-token is split into pieces once, and a document's
count is the sum over its pre-tokens. Frequent pre-tokens, found in a sample of the documents,
are few, and their piece counts go to all tasks. All others are shuffled by pre-token, counted
once where they meet, and summed per document. The sample only decides which way a pre-token
takes; every way gives the same count.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level tokenizers of this kind split text.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SAMPLE_SHARE = 0.05
FREQUENT = 1 << 18


@lru_cache(maxsize=2)
def load(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the other cores have tasks of their own
    return Tokenizer.from_str(definition)


def read_definition(path: str) -> str:
    """The tokenizer file's text, which tasks receive instead of the path."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def check_byte_level(definition: str) -> list[str]:
    """The special strings of a tokenizer; raises if it doesn't split as PRE_TOKEN does."""
    parts = json.loads(definition)
    splitter = parts["pre_tokenizer"] or {}
    if (parts["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"]
            or not splitter["use_regex"]
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"])):
        raise ValueError("only byte-level tokenizers with the usual split pattern are supported")
    return sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)


def pre_tokens(text: str, special: re.Pattern) -> Counter:
    """How often each pre-token occurs; special strings in the text are pre-tokens themselves."""
    found: Counter = Counter()
    for part in special.split(text):
        found.update((part,) if special.fullmatch(part) else PRE_TOKEN.findall(part))
    return found


def count_pieces(tokens: list[str], definition: str) -> list[int]:
    return list(map(len, load(definition).encode_batch_fast(tokens, add_special_tokens=False)))


def _special_pattern(special: list[str]) -> re.Pattern:
    return re.compile("(" + "|".join(map(re.escape, special)) + ")" if special else r"((?!))")


def _frequent(texts: DataFrame, special: re.Pattern, definition: str) -> dict[str, int]:
    """Piece counts of the sample's most frequent pre-tokens, FREQUENT at most."""
    def count(batches):
        for batch in batches:
            found: Counter = Counter()
            for text in batch.column("text").to_pylist():
                found.update(pre_tokens(text or "", special))
            yield pa.RecordBatch.from_pydict({"token": pa.array(found.keys(), pa.string()),
                                              "n": pa.array(found.values(), pa.int64())})

    def pieces(batches):
        for batch in batches:
            counts = count_pieces(batch.column("token").to_pylist(), definition)
            yield pa.RecordBatch.from_arrays([batch.column("token"), pa.array(counts, pa.int64())],
                                             ["token", "n"])

    kind = "token string, n bigint"
    top = (texts.sample(SAMPLE_SHARE, seed=1).mapInArrow(count, kind)
           .groupBy("token").agg(F.sum("n").alias("n")).where("n > 2")
           .orderBy(F.desc("n"), "token").limit(FREQUENT))
    found = top.repartition(8).mapInArrow(pieces, kind).toArrow()
    return dict(zip(found["token"].to_pylist(), found["n"].to_pylist()))


def token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8) and n_tokens of the whole text.

    The counts are those of the tokenizer itself without added special tokens, truncation or
    padding. A null text is empty and has none. Repeated rows return as often as they come.
    """
    definition = read_definition(tokenizer_path)
    special = _special_pattern(check_byte_level(definition))
    texts = docs.select("doc_id", "text")
    known = docs.sparkSession.sparkContext.broadcast(_frequent(texts, special, definition))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document with what is known, and one for each other pre-token."""
        pieces = known.value.get
        for batch in batches:
            own, rest, owner, times = [], [], [], []
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                n = 0
                for token, k in pre_tokens(text or "", special).items():
                    p = pieces(token)
                    if p is None:
                        rest.append(token)
                        owner.append(key)
                        times.append(k)
                    else:
                        n += p * k
                own.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("doc_id"), batch.column("n_bytes"),
                 pa.nulls(len(own), pa.string()), pa.array(own, pa.int64())], names)
            for i in range(0, len(rest), 100_000):
                part = slice(i, i + 100_000)
                n = len(rest[part])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owner[part], pa.int64()), pa.nulls(n, batch.schema.field("doc_id").type),
                     pa.nulls(n, pa.int64()), pa.array(rest[part], pa.string()),
                     pa.array(times[part], pa.int64())], names)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Turn times into tokens; each pre-token lies in one partition and is counted once."""
        pieces = {None: 1}
        for batch in batches:
            tokens = batch.column("token").to_pylist()
            new = list({t for t in tokens if t not in pieces})
            pieces.update(zip(new, count_pieces(new, definition)))
            n = [pieces[t] * k for t, k in zip(tokens, batch.column("n").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in names[:3]] + [pa.array(n, pa.int64())],
                [*names[:3], "n"])

    names = ["key", "doc_id", "n_bytes", "token", "n"]
    columns = f"key bigint, doc_id {kind}, n_bytes bigint"
    keyed = texts.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"),
                         F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (keyed.mapInArrow(split, f"{columns}, token string, n bigint")
            .repartition(F.coalesce("token", F.col("key").cast("string")))
            .mapInArrow(count, f"{columns}, n bigint")
            .groupBy("key").agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"),
                                F.sum("n").alias("n"), F.count("n_bytes").alias("copies"))
            .select("doc_id", "n_bytes", F.expr("n div copies").alias("n_tokens"),
                    F.explode(F.expr("array_repeat(0, int(copies))")).alias("copy")).drop("copy"))
