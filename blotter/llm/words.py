"""Words of many texts at once, as numpy arrays over an Arrow column.

Python code that touches every word of a corpus one by one is slow. The functions here find
the words of a block of texts, and a 64-bit hash of each, with a few array operations per
block. Two different words share a hash with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_table(listed: bytes, value: bool = True) -> np.ndarray:
    """A table over the 256 byte values that holds ``value`` for those listed."""
    table = np.full(256, not value)
    table[list(listed)] = value
    return table


#: Bytes of words that white space separates.
NOT_SPACE = byte_table(b" \t\n\v\f\r", False)
#: Bytes of words made of ASCII letters, digits and any character beyond ASCII.
ALPHANUMERIC = byte_table(bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123))
                          + bytes(range(128, 256)))
NOT_NEWLINE = byte_table(b"\n", False)
#: Byte values for hashing with A-Z read as a-z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]


class Texts(NamedTuple):
    """The bytes of some texts, one after the other; text i lies at offsets[i]:offsets[i+1]."""

    data: np.ndarray
    offsets: np.ndarray

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum a value per byte over each text."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


class Words(NamedTuple):
    """Words in order: the text each lies in and its bytes data[start:end]."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut Arrow batches into runs of rows with at most ``limit`` bytes of text.

    A longer text is a block of its own. A null text is empty.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
            own = offsets[first:last + 1]
            yield (batch.slice(first, last - first),
                   Texts(data[own[0]:own[-1]], own - own[0]))
            first = last


def find_words(texts: Texts, members: np.ndarray = NOT_SPACE) -> Words:
    """Longest runs of member bytes; no word reaches from one text into the next."""
    data, offsets = texts
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = members[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys so that all their bits look random."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def hash_words(data: np.ndarray, words: Words, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each word that depends on its bytes only.

    A word's hash is the polynomial of its bytes in BASE modulo 2**64, taken as the difference
    of two running sums and shifted back to the word's start.
    """
    _, start, end = words
    out, first = np.empty(len(start), np.uint64), 0
    while first < len(start):
        base = start[first]
        last = max(first + 1, int(np.searchsorted(end, base + BLOCK_BYTES, "right")))
        piece = values[data[base:end[last - 1]]]
        if len(_powers[0]) <= len(piece):
            for i, factor in enumerate((BASE, INVERSE)):
                grown = np.full(max(len(piece) + 1, BLOCK_BYTES + 1), factor, np.uint64)
                grown[0] = 1
                _powers[i] = np.multiply.accumulate(grown)
        piece *= _powers[0][:len(piece)]
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece, out=total[1:])
        own = slice(first, last)
        out[own] = (total[end[own] - base] - total[start[own] - base]) * _powers[1][start[own] - base]
        first = last
    return mixed(out)


def windows(row: np.ndarray, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``length`` consecutive words of one text, and the first word's index of each."""
    n = max(0, len(row) - length + 1)
    keys = np.zeros(n, np.uint64)
    for i in range(length):
        keys = keys * np.uint64(BASE) + hashes[i:i + n]
    first = np.flatnonzero(row[:n] == row[length - 1:][:n])
    return first, mixed(keys[first])


def repeated(row: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags: does the key occur in the same row again, and did it occur there before."""
    own = keys + mixed(row.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    again, before = np.zeros(len(own), bool), np.zeros(len(own), bool)
    before[order[1:]] = same
    again[order[:-1]] = same
    return again | before, before
