"""Spelling variants against a search through all pairs of words."""

from __future__ import annotations

import random

from blotter.llm import spelling
from tests.llm.conftest import corpus


def one_edit(a, b):
    """Do two words differ by exactly one inserted, deleted or replaced letter?"""
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]


def expected(counts, ratio=5):
    rows, forms = [], {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        if near and -near[0][0] >= ratio * n:
            forms[word] = near[0][1]
        rows.append((word, n, len(near)))
    def root(word):
        return root(forms[word]) if word in forms else word
    return {(w, forms.get(w), root(w), n, near, counts.get(forms.get(w))) for w, n, near in rows}


def found(words):
    return {tuple(r) for r in spelling.spelling_variants(words).collect()}


def test_variants_equal_a_search_through_all_pairs(spark, monkeypatch):
    draw = random.Random(4)
    counts = {"".join(draw.choices("abé", k=draw.randint(1, 8))): draw.choice([1, 2, 9, 60, 400])
              for _ in range(700)} | {"ü" * 300: 2, "ü" * 301: 30, "ü" * 302: 500}
    words = spark.createDataFrame(list(counts.items()) + [(None, 7)], "word string, n long")
    want = expected(counts)
    assert any(root != form for _, form, root, *_ in want if form)
    assert found(words) == want
    # Halves that more words share than an index takes go to several indexes.
    monkeypatch.setattr(spelling, "INDEX_WORDS", 30)
    assert found(words) == want


def test_words_and_their_counts(spark, odd_docs):
    docs = odd_docs.union(corpus(spark, ["Straße, STRASSE! 1straße2 Éclair éclair", "straße"], 50))
    words = spelling.vocabulary(spelling.text_words(docs), min_length=6, min_count=1)
    assert {tuple(r) for r in words.collect()} == {
        ("straße", 3), ("strasse", 1), ("Éclair", 1), ("éclair", 1), ("without", 1), ("number", 1)}
    assert found(words.limit(0)) == set()
