"""Mix sources to target weights with exact quotas, in DataFrame operations only.

Each source's documents lie end to end in a hashed order, and its words are cut into equal
blocks.  A source's target fixes how many blocks are drawn from it; a target above the
source's size draws every block once before any block twice.  A splitting tree deals the
drawn blocks to the output shards: at each node the shards are halved and the node's blocks
are divided by a multivariate hypergeometric draw, so every shard gets its exact number of
blocks and the composition that a full shuffle would give it, while only counts are handled.
Each shard's share of a source is a range of that source's permuted blocks, so the shares are
disjoint and every row finds its shard by itself.  Within a shard, rows sort by ``place``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from adtally.llm.components import saved

#: Blocks that a mix draws in all, and the least number that a source is cut into.
BLOCKS = 16384
LEAST_BLOCKS = 1024
#: Documents of one source whose offsets one window adds up.
WINDOW_ROWS = 10000
#: Multipliers of the block permutations; as primes above any number of blocks they share no
#: factor with it.
STEPS = (998244353, 1000000007)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                most: int = 2, shards: int = 32, whole: bool = False, seed: int = 17) -> DataFrame:
    """One row per document with its draws.

    Sources in code-point order, null last, take the ``weights`` in turn.  Their targets add
    up to ``share`` times all words; a source gives at most ``most`` (1 or 2) times its size,
    and what it can't give goes to the others by weight.  ``shards`` is a power of two.

    Returns ``doc_id, source, size, source_size, target`` and ``draws``, an array of
    ``(shard, place, first, words)``: the output shard, the sort key in it, and the range of
    the document's words.  A document on a block's edge may be drawn in part, unless
    ``whole``, which draws each document by the block of its middle word.  Words are runs of
    non-space characters; documents without any have no draws.  Repeated rows are separate
    documents, other columns are ignored, and an empty table gives an empty result.
    """
    items = saved(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")))
    sources = saved(_targets(items, weights, share, most))
    quotas = sources.join(_shares(sources, shards, seed), "nth")
    at = _offsets(items, seed).join(quotas, F.col("source").eqNullSafe(F.col("its_source")), "left")
    middle = F.floor((F.col("start") + F.floor(F.col("size") / 2)) / F.col("block"))
    first = middle if whole else F.floor(F.col("start") / F.col("block"))
    last = middle if whole else F.floor((F.col("start") + F.col("size") - 1) / F.col("block"))
    draws = F.flatten(F.transform(F.sequence(first, last), lambda k: F.flatten(F.array(
        *(_drawn(k, epoch, whole, seed) for epoch in range(most))))))
    none = F.array().cast("array<struct<shard:int,place:bigint,first:bigint,words:bigint>>")
    return at.select("doc_id", "source", "size", "source_size", "target",
                     F.when(F.col("size") > 0, draws).otherwise(none).alias("draws"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document's row as often as it is drawn, in its own columns.

    Rows come shard by shard, and in a shard by their drawn places, so that written in this order they are
    shuffled.  Documents are drawn whole; those without words are left out.  Rows that share a ``doc_id``, or have none, are
    drawn alike.
    """
    draws = mix_sources(docs, whole=True, **settings).where(F.size("draws") > 0) \
        .groupBy(F.col("doc_id").alias("drawn_id")).agg(F.max_by(F.transform("draws", lambda d: F.struct(d["shard"], d["place"])), F.size("draws")).alias("draws"))
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("row"))
    return rows.join(draws, F.col("id").eqNullSafe(F.col("drawn_id"))).select("id", "row", F.inline("draws").alias("shard", "place")) \
        .repartitionByRange("shard", "place", "id").sortWithinPartitions("shard", "place", "id").select("row.*")


def _targets(items: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """Per source: ``its_source, nth, source_size, target, block, blocks, quota``."""
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    full_first = Window.orderBy("room", "nth")
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    cycle = F.array(*map(F.lit, weights))
    limit = F.col("source_size") * most
    # Sources fill up in the order of limit / weight.  The first one that doesn't fill sets
    # the level to which all that come after it are served.
    level = (F.col("total") - F.coalesce(F.sum(limit).over(before), F.lit(0))) / \
        (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    block = F.greatest(F.lit(1), F.least(F.ceil(F.col("total") / BLOCKS), F.ceil(F.col("source_size") / LEAST_BLOCKS)))
    return items.groupBy("source").agg(F.sum("size").alias("source_size")) \
        .withColumn("nth", F.row_number().over(ordered) - 1) \
        .withColumn("weight", cycle[F.col("nth") % len(weights)]) \
        .withColumn("total", share * F.sum("source_size").over(every)) \
        .withColumn("room", limit / F.col("weight")) \
        .withColumn("level", level) \
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "nth", "level"))).over(every)["level"]) \
        .withColumn("target", F.least(limit.cast("double"), F.coalesce(F.col("level") * F.col("weight"), limit.cast("double")))) \
        .withColumn("block", block) \
        .withColumn("blocks", F.ceil(F.col("source_size") / F.col("block"))) \
        .withColumn("quota", F.least(F.round(F.col("target") / F.greatest("source_size", F.lit(1)) * F.col("blocks")),
                                     F.col("blocks") * most).cast("int")) \
        .select(F.col("source").alias("its_source"), "nth", "source_size", "target", "block", "blocks", "quota")


def _shares(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """Per source ``nth``: its number of drawn blocks up to the end of each shard."""
    nodes = sources.agg(F.transform(F.array_sort(F.collect_list(F.struct("nth", "quota"))), lambda s: s["quota"])
                        .alias("quotas")).select(F.lit(0).alias("node"), "quotas")
    width = shards
    while width > 1:
        nodes = nodes.withColumn("left", _half(seed + width)).select(F.explode(F.array(
            F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("quotas")),
            F.struct((F.col("node") * 2 + 1).alias("node"),
                     F.zip_with("quotas", "left", lambda q, x: q - x).alias("quotas")))).alias("n")).select("n.*")
        width //= 2
    leaves = nodes.agg(F.array_sort(F.collect_list(F.struct("node", "quotas"))).alias("leaves"))
    sums = F.aggregate(
        "leaves", F.array().cast("array<array<int>>"),
        lambda done, leaf: F.concat(done, F.array(F.when(F.size(done) == 0, leaf["quotas"]).otherwise(
            F.zip_with(F.get(done, F.size(done) - 1), leaf["quotas"], lambda a, b: a + b)))))
    sources_ends = F.transform(F.col("ends")[0], lambda _, nth: F.transform("ends", lambda end: end[nth]))
    return leaves.select(sums.alias("ends")).select(F.posexplode(sources_ends).alias("nth", "ends"))


def _half(seed: int) -> Column:
    """Every source's blocks among a random half of the node's blocks.

    Blocks are visited one by one; each is taken with the chance that the open places leave
    it, which makes the counts multivariate hypergeometric and their sum exactly half.
    """
    total = F.aggregate("quotas", F.lit(0), lambda a, q: a + q)
    start = F.struct(F.floor(total / 2).cast("int").alias("open"), total.alias("left"),
                     F.array().cast("array<int>").alias("taken"))

    def visit(state: Column, quota: Column) -> Column:
        inner = F.aggregate(
            F.when(quota > 0, F.sequence(F.lit(1), quota)).otherwise(F.array().cast("array<int>")),
            F.struct(state["open"].alias("open"), state["left"].alias("left")),
            lambda s, k: F.struct(
                (s["open"] - F.when(_chance(seed, s["left"]) * s["left"] < s["open"], 1).otherwise(0)).alias("open"),
                (s["left"] - 1).alias("left")))
        return F.transform(F.array(inner), lambda after: F.struct(
            after["open"].alias("open"), after["left"].alias("left"),
            F.concat(state["taken"], F.array(state["open"] - after["open"])).alias("taken")))[0]

    return F.aggregate("quotas", start, visit, lambda s: s["taken"])


def _chance(seed: int, k: Column) -> Column:
    """A number from 0 to 1 that is fixed for each block of a node."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("node"), k), F.lit(1 << 30)) / float(1 << 30)


def _offsets(items: DataFrame, seed: int) -> DataFrame:
    """Each document's first word in its source's hashed order, without one long window."""
    order = F.xxhash64(F.lit(seed), "doc_id")
    parts = items.groupBy("source").agg(F.ceil(F.count("*") / WINDOW_ROWS).alias("parts"))
    dealt = items.join(parts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s") \
        .withColumn("place", order).withColumn("part", F.pmod("place", F.col("parts")))
    sums = dealt.groupBy("source", "part").agg(F.sum("size").alias("words"))
    starts = sums.select(F.col("source").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("words").over(
        Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    within = Window.partitionBy("source", "part").orderBy("place", "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dealt.withColumn("upto", F.sum("size").over(within)) \
        .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))) \
        .select("doc_id", "source", "size", "place", (F.col("base") + F.col("upto") - F.col("size")).alias("start"))


def _drawn(k: Column, epoch: int, whole: bool, seed: int) -> Column:
    """The draw of block ``k`` in this epoch, as an array of one or none."""
    blocks = F.col("blocks")
    rank = F.pmod(k * STEPS[epoch] + F.pmod(F.xxhash64(F.lit(seed + epoch), "nth"), blocks), blocks) + blocks * epoch
    first = F.lit(0).cast("long") if whole else F.greatest(F.lit(0), k * F.col("block") - F.col("start"))
    end = F.col("size") if whole else F.least("size", (k + 1) * F.col("block") - F.col("start"))
    return F.when(rank < F.col("quota"), F.array(F.struct(
        F.size(F.filter("ends", lambda e: e <= rank)).alias("shard"),
        F.xxhash64("place", F.lit(epoch), k).alias("place"), first.alias("first"), (end - first).alias("words")))) \
        .otherwise(F.array().cast("array<struct<shard:int,place:bigint,first:bigint,words:bigint>>"))
