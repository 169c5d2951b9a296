"""Laws of source mixing and of shard packing."""

from __future__ import annotations

from collections import Counter, defaultdict

from made_up import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F

from adtally.llm.mixing import mix_sources, mixed_documents
from adtally.llm.sharding import assign_shards, sharded_documents


def targets(sizes, share=1.5):
    """Weights 5, 2, 1 in turn; what a full source can't give is shared out anew."""
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    out, left, open_ = {}, share * sum(sizes.values()), set(sizes)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in open_}
        for s in full:
            out[s], left = 2 * sizes[s], left - 2 * sizes[s]
        open_ -= full
    return out


def test_mix_meets_its_targets(spark):
    texts = [prose("north", 5 + 37 * k % 90, k) for k in range(90)] + ODD_TEXTS
    rows = mix_sources(documents(spark, texts), shards=8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes, taken, shards = defaultdict(int), defaultdict(int), Counter()
    for r in rows:
        words = (texts[r.doc_id] or "").split()
        assert r["size"] == len(words)
        covered = Counter(k for d in r.draws for k in range(d["first"], d["first"] + d.words))
        assert not covered or max(covered) < r["size"] and max(covered.values()) <= 2
        sizes[r.source] += r["size"]
        taken[r.source] += sum(covered.values())
        shards.update({d.shard: d.words for d in r.draws})
    expected = targets(sizes)
    for r in rows:
        assert abs(r.target - expected[r.source]) < 1e-6 and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - expected[s]) <= 0.005 * expected[s] + 2 for s in sizes)
    assert set(shards) == set(range(8))
    assert rows and sorted(map(str, rows)) == sorted(map(str, mix_sources(documents(spark, texts), shards=8).collect()))


def test_mixed_documents_are_drawn_whole(spark):
    docs = documents(spark, [prose("north", 20, k) for k in range(60)] + [None, ""])
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    copies = Counter(r.doc_id for r in mixed.collect())
    assert max(copies.values()) == 2 and 60 not in copies and 75 <= sum(copies.values()) <= 105
    assert mixed_documents(docs.limit(0)).count() == 0


def test_shards_are_even_and_gapless(spark):
    texts = [prose("south", 5 + 41 * k % 200, k) for k in range(400)] + [prose("north", 50, 1)] * 150 \
        + [t for t in ODD_TEXTS if not t or len(t) < 1000]
    rows = assign_shards(documents(spark, texts), shards=6).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(r["size"] == len((texts[r.doc_id] or "").encode()) + 8 for r in rows)
    load, slots = Counter(), defaultdict(list)
    for r in rows:
        load[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(load) == 6 and max(load.values()) < 1.05 * min(load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_sharded_documents_with_repeated_rows(spark):
    docs = documents(spark, ["ka lo", "mi", None])
    placed = sharded_documents(docs.union(docs), shards=2)
    assert placed.columns == [c for c in docs.columns if c != "shard"] + ["shard", "slot"]
    assert len({(r.shard, r.slot) for r in placed.collect()}) == 6
    assert sharded_documents(docs.limit(0)).count() == 0


def test_clashing_names_missing_ids_and_the_mix_in_order(spark):
    texts = [prose("north", 20, k) for k in range(60)]
    docs = documents(spark, texts).selectExpr("*", "'a' as _shards", "'b' as _places", "'c' as _shard", "'d' as _nth", "'e' as id", "'f' as draws")
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and {r.text for r in mixed.collect()} <= set(texts)
    unnamed = docs.withColumn("doc_id", F.when(F.col("doc_id") > 5, F.col("doc_id")))
    assert mixed_documents(unnamed).where("doc_id is null").count() > 0
    placed = sharded_documents(docs)
    assert set(placed.columns) == {*docs.columns, "slot"} and placed.count() == 60
