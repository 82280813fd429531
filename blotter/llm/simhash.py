"""Near-duplicate documents by SimHash fingerprints, found with a self-join of binary tries.

Fingerprints hang in a binary trie by their bits. The join walks pairs of trie nodes from the
root down, adds up the bits in which their paths differ and drops a pair as soon as it exceeds
the error budget. Walking one trie with the whole budget would keep nearly all pairs near the
root, so there is one trie per part of the fingerprint, each starting with its own part: two
fingerprints within ``max_bits`` agree up to ``max_bits // PARTS`` bits in one part at least, and
that trie allows no more in its first levels.

Spark deals the top levels: a work item is a pair of nodes, and every fingerprint goes to the
items of its node and the nodes within budget of it. An item with too many fingerprints is dealt
again by pairs of nodes further down, so no item is large however alike the documents are. A
task walks the rest of its item's pairs and returns one link for each fingerprint that is near
another one, which keeps groups connected without listing all their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm import words as w
from blotter.llm.components import components
from blotter.llm.store import stored

PARTS = 3
STARTS = (0, 22, 43)
#: Fingerprints of a work item; more are dealt again further down the trie.
ITEM_SIZE = 16_384
PAIRS_AT_ONCE = 1 << 20
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(float)


def _fingerprints(shingle: int):
    def fingerprint(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch, texts in w.blocks(batches):
            hashes, sizes = [], []
            for start, end in zip(texts.offsets[:-1], texts.offsets[1:]):
                words = texts.data[start:end].tobytes().lower().split()
                line = b" ".join(words)
                ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
                starts = np.concatenate([[0], ends[:-1] + 1])
                ends = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
                hashes += [digest(line[a:b], 42) for a, b in zip(starts.tolist(), ends.tolist())]
                sizes.append(len(ends))
            row = np.repeat(np.arange(len(sizes)), sizes) * 256
            octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
            counts = [np.bincount(row + octets[:, i], minlength=256 * len(sizes)).reshape(-1, 256) @ BITS
                      for i in range(8)]
            bits = np.hstack(counts) * 2 > np.array(sizes)[:, None]
            found = np.packbits(bits, axis=1, bitorder="little").view("<i8")[:, 0]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)],
                                             ["doc_id", "fingerprint"])
    return fingerprint


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and the 64-bit SimHash of each text, as a signed integer.

    Words are what ASCII white space separates, with A-Z in lower case. A bit is set if more
    than half of the text's word shingles have it set in their XXH64 with seed 42. A text with
    fewer words is one shingle; a null text or one without words has fingerprint 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_fingerprints(shingle),
                                                    f"doc_id {kind}, fingerprint bigint")


def budget(depth: int, part: int, max_bits: int) -> int:
    """Bits in which two paths may differ at a depth of the trie that starts with ``part``."""
    end = (*STARTS[1:], 64)[part] - STARTS[part]
    return max_bits // PARTS if depth <= end else max_bits


def _split(low: np.ndarray, high: np.ndarray, keys: np.ndarray, depth: int) -> np.ndarray:
    """Where in keys[low:high], which share their first ``depth`` bits, the next bit is set."""
    path, bit = np.uint64((1 << 64) - (1 << 64 - depth)), np.uint64(1 << 63 - depth)
    return np.clip(np.searchsorted(keys, (keys[low] & path) | bit), low, high)


def near_pairs(keys: np.ndarray, part: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted keys within ``max_bits`` bits, some of them from several parts.

    A trie node is a range of the sorted keys. Pairs of small nodes are compared key by key.
    """
    stack = [(0, np.array([[0], [len(keys)], [0], [len(keys)], [0]]))]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE // 16:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a0, a1, b0, b1, differing = pairs
        small = ((a1 - a0) * (b1 - b0) <= 16) | (depth == 64)
        if small.any():
            a, n, b, m = a0[small], (a1 - a0)[small], b0[small], (b1 - b0)[small]
            item = np.repeat(np.arange(len(n)), n * m)
            place = np.arange(len(item)) - np.repeat(np.cumsum(n * m) - n * m, n * m)
            x, y = a[item] + place // m[item], b[item] + place % m[item]
            near = (x < y) & (np.bitwise_count(keys[x] ^ keys[y]) <= max_bits)
            yield x[near], y[near]
            a0, a1, b0, b1, differing = pairs[:, ~small]
        if not len(a0):
            continue
        a, b, same = _split(a0, a1, keys, depth), _split(b0, b1, keys, depth), a0 == b0
        children = np.hstack([
            np.array([a0, a, b0, b, differing]), np.array([a, a1, b, b1, differing]),
            np.array([a0, a, b, b1, differing + 1]),
            np.array([a, a1, b0, b, differing + 1])[:, ~same]])
        full = (children[0] < children[1]) & (children[2] < children[3])
        full &= children[4] <= budget(depth + 1, part, max_bits)
        stack.append((depth + 1, children[:, full]))


def spanning_links(keys: np.ndarray, part: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Link every key that is near another one to the first key of its group."""
    root = np.arange(len(keys))
    for x, y in near_pairs(keys, part, max_bits):
        while True:
            a, b = root[x], root[y]
            apart = a != b
            if not apart.any():
                break
            x, y, a, b = x[apart], y[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(len(keys)))
    return linked, root[linked]


def _deal(rows: DataFrame, depth: int, more: int, max_bits: int) -> DataFrame:
    """Send each fingerprint to the pairs of its node and the nodes near it, ``more`` bits down.

    A row's ``flips`` are the bits in which the other node's path differs from its own.
    """
    masks = [m for m in range(1 << more) if m.bit_count() <= max_bits]
    most = F.lit(0)
    for part in range(PARTS):
        most = F.when(F.col("part") == part, budget(depth + more, part, max_bits)).otherwise(most)
    own = F.shiftrightunsigned("key", 64 - depth - more) if depth + more else F.lit(0).cast("long")
    other = own.bitwiseXOR(F.col("flips"))
    dealt = (rows.withColumn("mask", F.explode(F.array(*map(F.lit, masks))))
             .withColumn("flips", F.shiftleft("flips", more).bitwiseOR(F.col("mask").cast("long")))
             .where(F.bit_count("flips") <= most))
    return dealt.select("part", "key", "flips", F.least(own, other).alias("node"),
                        F.greatest(own, other).alias("other"))


def _join(max_bits: int):
    def join(group: pd.DataFrame) -> pd.DataFrame:
        part = int(group["part"].iloc[0])
        keys = np.unique(group["key"].to_numpy().view(np.uint64))
        a, b = spanning_links(keys, part, max_bits)
        back, rest = np.uint64(STARTS[part]), np.uint64((64 - STARTS[part]) % 64)
        keys = keys if part == 0 else (keys >> back) | (keys << rest)
        return pd.DataFrame({"a": keys[a].view(np.int64), "b": keys[b].view(np.int64)})
    return join


def near_fingerprints(found: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other."""
    count = found.count()
    depth = min(12, max(0, math.ceil(math.log2(max(1, count) / (ITEM_SIZE / 4)))))
    rows = found.select(
        F.explode(F.array(*(F.struct(F.lit(part).alias("part"),
                                     F.expr(f"shiftleft(fingerprint, {start}) | "
                                            f"shiftrightunsigned(fingerprint, {64 - start})"
                                            if start else "fingerprint").alias("key"))
                            for part, start in enumerate(STARTS)))).alias("x")
    ).select("x.*", F.lit(0).cast("long").alias("flips"))
    item, links, at = ["part", "node", "other"], None, 0
    while True:
        rows = stored(_deal(rows, at, depth, max_bits), "trie")
        at += depth
        large = stored(rows.groupBy(item).count().where(F.col("count") > ITEM_SIZE), "large")
        more = not large.isEmpty() and at < 64
        small = rows.join(large, item, "left_anti") if more else rows
        own = stored(small.groupBy(item).applyInPandas(_join(max_bits), "a bigint, b bigint"), "near")
        links = own if links is None else links.union(own)
        if not more:
            return links
        rows, depth = rows.join(large, item, "left_semi").select("part", "key", "flips"), min(6, 64 - at)


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; component_id
    is the smallest doc_id that links reach, the document's own included. Texts without words
    share fingerprint 0 and are linked like others. Repeated rows return as often as they
    come; a row without a doc_id takes part, and gets its group's id or null.
    """
    hashed = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = components(near_fingerprints(distinct.select("fingerprint"), max_bits))
    grouped = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
               .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    first = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(grouped.join(first, "root").select("fingerprint", "component_id"), "components")
    return hashed.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
