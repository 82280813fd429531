"""Array word functions against plain Python."""

from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import words as w

TEXTS = st.lists(st.none() | st.text("aAbB é\n\t.#0 ", max_size=40), max_size=8)


def found(texts, members, values=w.BYTE_VALUES, limit=w.BLOCK_BYTES):
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    out, hashes, base = [], [], 0
    for part, block in w.blocks([batch], limit=limit):
        words = w.find_words(block, members)
        out += [(base + r, block.data[s:e].tobytes().decode()) for r, s, e in zip(*words)]
        hashes += w.hash_words(block.data, words, values).tolist()
        base += part.num_rows
    return out, hashes


@settings(max_examples=60, deadline=None)
@given(TEXTS, st.sampled_from([1, 7, 1 << 21]))
def test_words_equal_a_regular_expression(texts, limit):
    for members, pattern in ((w.NOT_SPACE, r"[^\x20\x09-\x0D]+"),
                             (w.ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")):
        want = [(i, x) for i, t in enumerate(texts) for x in re.findall(pattern, t or "")]
        got, hashes = found(texts, members, limit=limit)
        assert got == want
        assert len(set(hashes)) == len({x for _, x in want})
        assert len(dict(zip(hashes, (x for _, x in want)))) == len({x for _, x in want})


def test_folded_hashes_ignore_ascii_case_only():
    _, (a, b, c, d) = found(["Word wORD É é"], w.NOT_SPACE, w.FOLDED_VALUES)
    assert a == b and c != d


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = " ".join(["ab", "cd", "x" * 100] * 50)
    _, whole = found([text], w.NOT_SPACE)
    monkeypatch.setattr(w, "BLOCK_BYTES", 64)
    _, pieces = found([text], w.NOT_SPACE)
    assert whole == pieces and len(set(whole)) == 3


def test_windows_and_repeats_stay_in_their_text():
    batch = pa.RecordBatch.from_pydict({"text": ["a b c a b c", "a b", None, "a b c"]})
    _, block = next(w.blocks([batch]))
    words = w.find_words(block)
    first, keys = w.windows(words.row, w.hash_words(block.data, words), 3)
    assert first.tolist() == [0, 1, 2, 3, 8]
    again, before = w.repeated(words.row[first], keys)
    assert again.tolist() == [True, False, False, True, False]
    assert before.tolist() == [False, False, False, True, False]
