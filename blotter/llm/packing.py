"""Packing tokenized documents into training sequences of one length with little waste.

Every document ends with an end token. Longer documents are cut into full sequences and a
remainder. A task packs the pieces of its own partition, longest first, each into the fullest
sequence with room for it. Sequences that are nearly full are done. The others become items
themselves: fewer tasks gather them from all partitions and pack them into each other the same
way, and so on up to a single task. What travels between rounds is one row per sequence with
room left, not its pieces.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm import words as w
from blotter.llm.store import stored
from blotter.llm.token_counts import load, read_definition

END_TOKEN = 0
#: Sequences with at most this share of their length free are not packed again.
NEARLY_FULL = 1 / 256
ITEMS_PER_TASK = 100_000
#: All tasks get the ids of this many frequent words, found in a sample of the documents. Others are
#: looked up where they occur; the sample changes no id.
FREQUENT_WORDS = 1 << 17
SAMPLE_ONE_IN = 20
#: A task forgets all but the frequent words once it knows more than this many.
KNOWN_WORDS = 600_000
WORDS_AT_ONCE = 5000
#: White space between words, the same as where Python splits bytes.
SPACE = r"[ \t\n\x0B\f\r]+"


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the fullest bin with room for it.

    Bins are listed by their free space, and one integer has a bit for each free space that
    some bin has, so the fullest fitting bin is the lowest bit from the item's length on.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, own, count = capacity, count, count + 1
        bins[i], offsets[i] = own, capacity - room
        left = room - length
        if left:
            by_room[left].append(own)
            rooms |= 1 << left
    return bins, offsets


def check_splits_words(definition: str) -> None:
    """Raise unless the tokenizer gives a word the same ids alone as between others."""
    tokenizer = load(definition)
    for text in ("one  two,\tThree\n\n it's 12 ", " \u00c9t\u00e9 -- x\u00a0y\r\nend"):
        parts = [i for word in text.encode().split() for i in tokenizer.encode(word.decode(), add_special_tokens=False).ids]
        if tokenizer.encode(text, add_special_tokens=False).ids != parts:
            raise ValueError("the tokenizer must drop white space and split there")


def word_ids(words: list[bytes], definition: str) -> dict[bytes, bytes]:
    """The ids of each word as little-endian 32-bit integers."""
    ids = {}
    for start in range(0, len(words), WORDS_AT_ONCE):
        some = words[start:start + WORDS_AT_ONCE]
        found = load(definition).encode_batch_fast([word.decode("utf-8", "replace") for word in some],
                                                   add_special_tokens=False)
        ids.update((word, np.array(x.ids, "<u4").tobytes()) for word, x in zip(some, found))
    return ids


def frequent_words(docs: DataFrame) -> list[bytes]:
    """The most frequent words of a sample of the documents."""
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_ONE_IN)) == 0)
    words = sample.select(F.explode(F.split("text", SPACE)).alias("word")).groupBy("word").count()
    top = words.where("count > 1").orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS)
    return [row.word.encode() for row in top.select("word").collect()]


def _first_sequence() -> int:
    """Sequence numbers of a task start here, so those of two tasks never meet."""
    return TaskContext.get().partitionId() << 33


def _cut_and_pack(definition: str, capacity: int, frequent: Broadcast):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, full = np.array([END_TOKEN], "<u4").tobytes(), 4 * capacity
        ids, rows, known = [], [], dict(frequent.value)
        for batch, texts in w.blocks(batches):
            split = [texts.data[start:stop].tobytes().split()
                     for start, stop in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())]
            if len(known) > KNOWN_WORDS:
                known = dict(frequent.value)
            known |= word_ids(list(set().union(*split).difference(known)), definition)
            for number, words in enumerate(split, len(ids)):
                tokens = b"".join(map(known.__getitem__, words)) + end
                rows += [(number, i, at // 4, min(full, len(tokens) - at) // 4,
                          zlib.crc32(tokens[at:at + full]))
                         for i, at in enumerate(range(0, len(tokens), full))]
            ids += batch.column("doc_id").to_pylist()
        if not rows:
            return
        row, piece, start, length, checksum = np.array(rows, np.int64).T
        bins, offsets = best_fit(length, capacity)
        used = np.bincount(bins, length).astype(np.int64)[bins]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
             pa.array(length), pa.array(checksum), pa.array(bins + _first_sequence()),
             pa.array(offsets), pa.array(used)],
            ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "used"])
    return pack


def _merge(capacity: int, first: int):
    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        lengths = table["used"].to_numpy()
        bins, offsets = best_fit(lengths, capacity)
        used = np.bincount(bins, lengths).astype(np.int64)[bins]
        yield pa.RecordBatch.from_arrays(
            [table["sequence_id"].combine_chunks(), pa.array(bins + first + _first_sequence()),
             pa.array(offsets), pa.array(used)], ["sequence_id", "target", "shift", "used"])
    return merge


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of ``capacity`` tokens.

    Columns: doc_id, piece (from 0), start (tokens of the document before it), length, ids_crc32
    (of its ids as little-endian 32-bit integers), sequence_id and offset. Sequences are filled
    from 0 without gaps. The tokenizer must drop white space and split there, so that a word's
    tokens don't depend on its neighbours. A null or empty text is its end token alone. Rows
    that repeat are packed as often as they come.
    """
    definition = read_definition(tokenizer_path)
    check_splits_words(definition)
    frequent = docs.sparkSession.sparkContext.broadcast(word_ids(frequent_words(docs), definition))
    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = stored(docs.select("doc_id", "text").mapInArrow(
        _cut_and_pack(definition, capacity, frequent),
        f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, "
        "sequence_id bigint, offset bigint, used bigint"), "pieces")
    room_left = F.col("used") < capacity - math.ceil(capacity * NEARLY_FULL)
    open_bins = pieces.where((F.col("offset") == 0) & room_left).select("sequence_id", "used")
    moves, count, level = None, open_bins.count(), 0
    while count > 1:
        level += 1
        tasks = math.ceil(count / ITEMS_PER_TASK)
        moved = stored(open_bins.repartition(tasks).mapInArrow(
            _merge(capacity, level << 58),
            "sequence_id bigint, target bigint, shift bigint, used bigint"), "moves")
        own = moved.select("sequence_id", "target", "shift")
        if moves is not None:
            before = moves.withColumnRenamed("shift", "before").withColumnRenamed("target", "middle")
            after = own.withColumnRenamed("sequence_id", "middle")
            own = stored(before.join(after, "middle", "left").select(
                "sequence_id", F.coalesce("target", "middle").alias("target"),
                (F.col("before") + F.coalesce("shift", F.lit(0))).alias("shift")), "moves")
        moves = own
        open_bins = moved.where((F.col("shift") == 0) & room_left).select(
            F.col("target").alias("sequence_id"), "used")
        before_round, count = count, open_bins.count()
        # Without any merge among so many, none are left that fit together.
        if tasks == 1 or count == before_round:
            break
    placed = pieces.drop("used")
    if moves is None:
        return placed
    return placed.join(moves, "sequence_id", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.coalesce("target", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))
