"""SimHash fingerprints, the trie join and components against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import simhash
from blotter.llm.components import components
from tests.llm.conftest import ODD_TEXTS, corpus


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def groups(keys, max_bits=4):
    """The smallest member that links reach, for each key."""
    root = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a in keys:
            for b in keys:
                if (a ^ b).bit_count() <= max_bits and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def clustered(seed, size):
    """Made-up fingerprints: random ones, each with relatives a few bits away."""
    draw, keys = random.Random(seed), set()
    while len(keys) < size:
        key = draw.getrandbits(64)
        for _ in range(draw.choice([1, 1, 3, 9])):
            keys.add(key)
            for _ in range(draw.randint(1, 5)):
                key ^= 1 << draw.randrange(64)
    return sorted(keys)


@settings(max_examples=25, deadline=None)
@given(st.integers(0, 10**6))
def test_tries_find_all_near_pairs(seed):
    keys = clustered(seed, 120)
    want = {frozenset((a, b)) for a in keys for b in keys if a < b and (a ^ b).bit_count() <= 4}
    got = set()
    for part, start in enumerate(simhash.STARTS):
        turned = np.array(sorted(((k << start) | (k >> (64 - start))) & (1 << 64) - 1
                                 for k in keys), np.uint64)
        for x, y in simhash.near_pairs(turned, part, 4):
            got |= {frozenset(((int(turned[i]) >> start) | (int(turned[i]) << (64 - start)))
                              & (1 << 64) - 1 for i in pair) for pair in zip(x, y)}
    assert got == want


def test_large_items_are_dealt_again_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "ITEM_SIZE", 20)
    keys = clustered(5, 300)
    signed = [(int(np.uint64(k).view(np.int64)),) for k in keys]
    links = simhash.near_fingerprints(spark.createDataFrame(signed, "fingerprint long"))
    found = {int(np.int64(r.node).view(np.uint64)): r.root for r in components(links).collect()}
    want = groups(keys)
    same = lambda of: {frozenset(k for k in keys if of(k) == of(r)) for r in keys}
    assert same(lambda k: found.get(k, int(np.uint64(k).view(np.int64)))) == same(want.get)


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    random.Random(1).shuffle(links)
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def test_documents_group_as_by_hand(spark, odd_docs):
    base = " ".join(f"w{i}" for i in range(400))
    docs = odd_docs.union(corpus(spark, [base, base.upper(), base.replace("w77 ", ""), "b " * 9], 100))
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    texts = dict(enumerate(ODD_TEXTS)) | {r.doc_id: r.text for r in docs.where("doc_id >= 100").collect()}
    prints = {i: fingerprint(t) for i, t in texts.items()}
    root = groups(sorted(set(prints.values())))
    for r in rows:
        if r.doc_id is not None:
            assert int(r.fingerprint, 16) == prints[r.doc_id]
            assert r.component_id == min(i for i, p in prints.items() if root[p] == root[prints[r.doc_id]])
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
