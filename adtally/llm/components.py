"""Connected components of a large edge table, with Spark joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from adtally.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage there."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges (a, b)`` with the smallest node that it can reach.

    Returns ``(a, b)``: node and label, for every node whose label is another node.  Each
    round hangs a node's larger neighbours, then its smaller ones, on its smallest one
    (alternating large and small stars), so a long chain shrinks in few rounds and no
    node's neighbours are ever gathered in one place.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    last = None
    while True:
        pairs = saved(_small_star(_large_star(pairs)))
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == last:
            return pairs
        last = state


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                        .alias("e")).select("e.a", "e.b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    least = pairs.groupBy("a").agg(F.min("b").alias("m"))
    moved = pairs.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()
