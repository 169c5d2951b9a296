"""Near copies against comparing all pairs of n-gram sets."""

from __future__ import annotations

import random

from made_up import ODD_TEXTS, documents, prose

from adtally.llm import ngram_join
from adtally.llm.ngram_join import near_copies


def brute(texts, n=5):
    """Set size and smallest reachable row of each text."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + n]) for k in range(len(words) - n + 1)} or ({tuple(words)} if words else set()))
    root = list(range(len(texts)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return [(k, len(s), find(k)) for k, s in enumerate(sets)]


def changed(text, every, seed):
    """The text with one word in ``every`` replaced."""
    rand = random.Random(seed)
    return " ".join(f"new{rand.randrange(10**6)}" if rand.randrange(every) == 0 else word for word in text.split())


def family(size, seed):
    base = prose("north", 120, seed)
    return [changed(base, rate, f"{seed}{k}") for k in range(size) for rate in (400, 60, 25)]


def test_components_equal_brute_force(spark):
    texts = family(12, 1) + ODD_TEXTS + family(3, 2) + [prose("south", 40, k) for k in range(20)]
    rows = near_copies(documents(spark, texts)).collect()
    assert sorted(map(tuple, rows)) == brute(texts)


def test_large_family_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 10)
    texts = family(15, 3)
    assert sorted(map(tuple, near_copies(documents(spark, texts)).collect())) == brute(texts)


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, [prose("north", 30, 1), "ka"])
    assert sorted(map(tuple, near_copies(docs.union(docs)).collect())) == [(0, 26, 0)] * 2 + [(1, 1, 1)] * 2
    assert near_copies(docs.limit(0)).count() == 0
