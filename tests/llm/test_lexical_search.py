"""Ranked search against scoring every document by the formula."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from hypothesis import given, strategies as st
from made_up import ODD_TEXTS, documents, prose

from adtally.llm import lexical_search
from adtally.llm.lexical_search import rank_documents, shared_parts


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute(docs, items, k):
    """Documents and items are lists of (id, text)."""
    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    held = Counter(term for _, own in counted for term in own)
    number, length = sum(bool(own) for _, own in counted), sum(sum(own.values()) for _, own in counted)
    out = []
    for item, text in items:
        scores = []
        for doc, own in counted:
            m = 50 + 50 * sum(own.values()) * number // length
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * m))
                        for t in set(terms(text)) if own[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").selectExpr("*", "'x' as score", "1 as doc_id")


def made_up_case():
    rand = random.Random(1)
    texts = ODD_TEXTS + [prose(rand.choice(["north", "south"]), rand.randint(1, 80), k) for k in range(150)]
    texts += texts[20:40]                  # ties
    base = [prose("north", 12, 900 + k) for k in range(4)]
    wanted = [" ".join(rand.sample(base, 2)) + " " + prose("south", 5, k) for k in range(15)]
    return texts, list(enumerate([*wanted, "", None, "KA lo,ka", "unheard-of"]))


def test_equals_scoring_everything(spark):
    texts, wanted = made_up_case()
    found = rank_documents(documents(spark, texts), items(spark, wanted), k=7)
    assert sorted(map(tuple, found.collect())) == brute(list(enumerate(texts)), wanted, 7)


def test_several_passes_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 60)
    monkeypatch.setattr(lexical_search, "CELLS", 1000)
    texts, wanted = made_up_case()
    found = rank_documents(documents(spark, texts[:60]), items(spark, wanted), k=3)
    assert sorted(map(tuple, found.collect())) == brute(list(enumerate(texts[:60])), wanted, 3)


def test_missing_ids_repeated_items_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "ka lo"), (1, "ka"), (2, "mi mi"), (3, None)], "doc_id long, text string")
    wanted = items(spark, [(5, "ka"), (5, "mi"), (None, "ka")])
    assert sorted(map(tuple, rank_documents(docs, wanted).collect())) == brute([(None, "ka lo"), (1, "ka"), (2, "mi mi")], [(5, "ka mi")], 50)
    assert rank_documents(docs.limit(0), wanted).count() == 0
    assert rank_documents(docs, wanted.limit(0)).count() == 0


@given(st.lists(st.lists(st.integers(0, 30), max_size=15), max_size=12))
def test_parts_make_up_their_sets(sets):
    plan = shared_parts(sets)

    def whole(node):
        own, parts = plan[node]
        assert all(part > node for part in parts)
        return own + [number for part in parts for number in whole(part)]
    assert [sorted(whole(k)) for k in range(len(sets))] == [sorted(set(numbers)) for numbers in sets]
    used = Counter(part for _, parts in plan for part in parts)
    assert all(used[part] > 1 for part in range(len(sets), len(plan)))
