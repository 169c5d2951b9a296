"""Benchmark passages against searching every window in every text."""

from __future__ import annotations

import re

from made_up import ODD_TEXTS, documents, prose

from adtally.llm.decontamination import benchmark_hits, clean_documents


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({k: k + 32 for k in range(65, 91)}))


def brute(texts, items, window=10):
    out = []
    for k, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            wanted = words(passage)
            size = min(window, len(wanted))
            for a in range(len(wanted) - size + 1 if wanted else 0):
                for b in range(len(own) - size + 1):
                    if own[b:b + size] == wanted[a:a + size]:
                        hit.update(range(b, b + size))
                        found.add(str(item))
        out.append((k, len(own), len(hit), sorted(found)))
    return out


def test_hits_equal_brute_force(spark):
    item = prose("south", 30, 9).split()
    items = [(10, " ".join(item)), (9, "KA lo-mi"), (8, None), (7, "!!"), (6, prose("south", 12, 5)), (10, " ".join(item))]
    texts = [*ODD_TEXTS[:4], *ODD_TEXTS[5:], " ".join(item[:9]), ", ".join(item[5:25]) + prose("north", 20, 3), "ka lo mi ka lo mi",
             " ".join(item[3:15] + ["x"] + item[3:15]), prose("south", 12, 5) + ". " + " ".join(item)]
    benchmark = spark.createDataFrame([*items, (None, "ka")], "item_id long, text string")
    rows = benchmark_hits(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in rows) == brute(texts, items)


def test_clean_documents_keep_their_columns(spark):
    docs = documents(spark, [prose("north", 40, 1), prose("south", 40, 1), None])
    benchmark = spark.createDataFrame([(1, prose("south", 40, 1))], "item_id long, text string")
    kept = clean_documents(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2]
    assert clean_documents(docs, benchmark.limit(0)).count() == 3
    assert benchmark_hits(docs.limit(0), benchmark).count() == 0
