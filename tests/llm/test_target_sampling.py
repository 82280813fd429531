"""Drawing documents that resemble a target, against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from blotter.llm import target_sampling
from tests.llm.conftest import corpus

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 500 for run in runs]


def expected(docs, target, percent, min_words, longest):
    every, wanted = Counter(), Counter()
    for count, texts in ((every, [t for _, t in docs]), (wanted, target)):
        for text in texts:
            count.update(features(text, longest)[1])
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (every.total() + 500)
                                       / ((every[b] + 1) * (wanted.total() + 500)))) for b in range(500)]
    rows = []
    for doc_id, text in docs:
        digest = hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        noise = math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2 ** 32)))
        n_words, found = features(text, longest)
        weight = sum(gain[b] for b in found)
        rows.append([doc_id, len(found), weight, weight + noise, None, n_words])
    able = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[4] = rank
    return sorted(str(tuple(r[:5])) for r in rows)


@pytest.mark.parametrize("at_once", [1000, 5])
def test_resampling_equals_plain_python(spark, odd_docs, monkeypatch, at_once):
    monkeypatch.setattr(target_sampling, "SORTED_AT_ONCE", at_once)
    draw = random.Random(3)
    texts = [" ".join(draw.choices(["Apple", "pear", "plum!", "42", "größe"], k=draw.randint(1, 40)))
             for _ in range(300)]
    docs = odd_docs.union(corpus(spark, texts + texts[:20], 50)).repartition(7)
    target = corpus(spark, ["apple apple größe", None, ""])
    given = [(r.doc_id, r.text) for r in docs.collect()]
    for percent, min_words, longest in ((10, 20, 1), (35, 0, 2), (100, 1, 1), (0, 1, 1)):
        got = target_sampling.resample_to_target(docs, target, percent, min_words, 500, longest)
        assert sorted(str(tuple(r)) for r in got.collect()) == expected(
            given, ["apple apple größe", None, ""], percent, min_words, longest)


def test_empty_tables(spark, odd_docs):
    assert target_sampling.resample_to_target(odd_docs.limit(0), odd_docs).count() == 0
    assert target_sampling.resample_to_target(odd_docs, odd_docs.limit(0), min_words=1).count() == 13


def test_documents_like_the_target_are_drawn_more_often(spark):
    docs = corpus(spark, ["rain and snow tomorrow", "goals in extra time"] * 100)
    got = target_sampling.resample_to_target(docs, corpus(spark, ["snow rain wind"]), 30, 1)
    drawn = [r.doc_id % 2 for r in got.where("rank IS NOT NULL").collect()]
    assert len(drawn) == 60 and drawn.count(0) > 40
