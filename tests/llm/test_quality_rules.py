"""Quality measures against regular expressions; cutoffs on a made-up corpus."""

from __future__ import annotations

import re
from collections import Counter
from math import comb

from blotter.llm import quality_rules as q
from tests.llm.conftest import corpus

WORD = r"[^\x20\x09-\x0D]+"


def by_hand(text):
    words = re.findall(WORD, text or "")
    triples = list(zip(words, words[1:], words[2:]))
    often = {t for t, n in Counter(triples).items() if n > 1}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)),
            len({i + k for i, t in enumerate(triples) if t in often for k in range(3)}))


def test_measures_equal_regular_expressions(spark, odd_docs):
    docs = odd_docs.union(corpus(spark, ["a b c\na b c\n\n a b\nx #a é", "a a a a", "A a\nA a"], 50))
    want = sorted(str((r.doc_id, *by_hand(r.text))) for r in docs.collect())
    got = q.measure(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                 "n_repeat_words").collect()
    assert sorted(str(tuple(r)) for r in got) == want


def test_a_step_holds_by_the_exact_binomial_tail():
    for rejected, good, limit in ((0, 58, 0.05), (0, 59, 0.05), (3, 200, 0.04), (9, 200, 0.05)):
        tail = sum(comb(good, i) * limit**i * (1 - limit) ** (good - i)
                   for i in range(rejected + 1))
        assert q.holds(rejected, good, limit, 0.05) == (tail <= 0.05)
    assert q.choose_step(1000, [0, 2, 500, 0], [5, 9, 90, 99], 0.05, 0.01) == 1
    assert q.choose_step(10, [0, 0], [5, 9], 0.05, 0.01) is None


def sentence(i, mark=""):
    return " ".join(f"word{(i * 7 + k) % 97}x{k}{mark}" for k in range(60))


def test_symbol_junk_is_rejected_where_labels_prove_it(spark):
    texts = [(sentence(i, "$$" if i % 4 == 0 else ""), "en" if i < 800 else "fr")
             for i in range(830)]
    docs = corpus(spark, texts)
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 > 0) AS quality").union(
        spark.createDataFrame([(None, 1), (3, None), (5000, 0)], "doc_id long, quality int"))
    kept = {r.doc_id: r.kept for r in q.apply_quality_rules(docs, labels).collect()}
    assert len(kept) == 830
    assert all(kept[i] == (i % 4 > 0) for i in range(800))
    assert all(kept[i] for i in range(800, 830)), "30 labels prove nothing"


def test_odd_and_empty_tables(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert q.apply_quality_rules(odd_docs, none).count() == 13
    assert q.apply_quality_rules(odd_docs.limit(0), none).count() == 0
