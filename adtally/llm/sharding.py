"""Deal documents to shards of equal bytes, words and rows: vector bin packing at scale.

The unit is a group of equal texts, which stays together unless it is too large for that.
The few groups that matter to a whole shard are placed first, one by one.  All others fall
into blocks of bounded size that are packed in parallel, each against its own portion of the
room that is left.  A group goes where the dot product of its sizes with the shard's open
room is highest, largest groups first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from adtally.llm.components import saved

#: A group is large if it fills more than one part in so many of a shard, in any dimension.
#: There are at most 3 * shards * LARGE such groups, whatever the input.
LARGE = 32
#: The part of a shard that copies of one text may fill before they are split.  Larger groups would
#: leave the shards uneven.
SPLIT = 4
#: A word: a run of non-space characters, or one character of a script that is written without spaces.
WORD = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]|[^\s\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]+"
#: Groups that are packed together in one task.
BLOCK = 20000
#: Rows whose places in a shard are counted together.
RUN = 100000
#: Bytes are what readers wait for, so they weigh more than words and rows.
WEIGHTS = np.array([60.0, 3.0, 1.0])
SIZES = ["bytes", "words", "rows"]


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, words, shard, slot, text_id``.

    ``size`` is the text's UTF-8 bytes plus 8; a null text counts as an empty one.  ``slot``
    numbers the rows of a shard from 0 without gaps.  Copies of a text share a shard until
    they fill a quarter of one; then they are split.  Repeated rows each get a slot, other
    columns are ignored, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    items = saved(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_id"),
        (F.regexp_count(text, F.lit(WORD)) + 1).cast("long").alias("words")))
    groups = saved(items.groupBy("text_id").agg(
        F.sum("size").alias("bytes"), F.sum("words").alias("words"), F.count("*").alias("rows")))
    whole = groups.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SIZES), F.count("*").alias("groups")).first()
    total = np.maximum(np.array([whole[c] for c in SIZES], float), 1)

    share = F.greatest(*(F.col(c) / float(t) for c, t in zip(SIZES, total, strict=True)))
    parts = F.least("rows", F.ceil(share * shards * SPLIT))
    is_large = share * shards * LARGE > 1
    large = groups.where(is_large).withColumn("parts", parts).toPandas()
    pieces = large.loc[large.index.repeat(large["parts"])].reset_index(drop=True)
    pieces["part"] = pieces.groupby("text_id").cumcount()
    copies = pieces["rows"] // pieces["parts"] + (pieces["part"] < pieces["rows"] % pieces["parts"])
    pieces[SIZES] = pieces[SIZES].mul(copies / pieces["rows"], axis=0)
    room = np.tile(total / shards, (shards, 1))
    pieces["shard"] = _pack(pieces[SIZES].to_numpy(float), room, total)
    rest = total - pieces[SIZES].sum().to_numpy(float)
    portion = room / np.maximum(rest, 1)

    def pack_block(block: pd.DataFrame) -> pd.DataFrame:
        sizes = block[SIZES].to_numpy(float)
        return pd.DataFrame({"text_id": block["text_id"], "part": 0, "parts": 1,
                             "shard": _pack(sizes, portion * sizes.sum(axis=0), total)})

    schema = "text_id long, part int, parts int, shard int"
    blocks = max(1, -(-whole["groups"] // BLOCK))
    small = groups.where(~is_large).groupBy(F.pmod("text_id", F.lit(blocks)).alias("block")).applyInPandas(pack_block, schema)
    columns = ["text_id", "part", "parts", "shard"]
    placed = small.union(docs.sparkSession.createDataFrame(
        [tuple(map(int, r)) for r in pieces[columns].itertuples(index=False)], schema))

    # Rows of a split text are dealt to its parts in turn; all others have part 0.
    split = docs.sparkSession.createDataFrame(
        [(int(t), int(p)) for t, p in large.loc[large["parts"] > 1, ["text_id", "parts"]].itertuples(index=False)],
        "text_id long, parts int")
    run = F.pmod(F.xxhash64("doc_id"), F.lit(_runs(whole["rows"])))
    turn = F.row_number().over(Window.partitionBy("text_id", "run").orderBy("doc_id")) - 1
    copies = items.join(F.broadcast(split), "text_id").withColumn("run", run) \
        .withColumn("part", (turn % F.col("parts")).cast("int")).drop("parts", "run")
    others = items.join(F.broadcast(split), "text_id", "left_anti").withColumn("part", F.lit(0))
    dealt = copies.unionByName(others).join(placed.drop("parts"), ["text_id", "part"])
    return _with_slots(dealt, _runs(whole["rows"])).select("doc_id", "size", "text_crc32", "words", "shard", "slot", "text_id")


def sharded_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """The documents' own columns with ``shard`` and ``slot``, which replace any of these names.

    Rows that share a ``doc_id`` take its places in order of their text; rows without one are left out.
    """
    places = assign_shards(docs, shards).groupBy("doc_id") \
        .agg(F.array_sort(F.collect_list(F.struct("text_id", "shard", "slot"))).alias("places"))
    text_id = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    own = F.struct(*(F.col(c) for c in docs.columns if c not in ("shard", "slot")))
    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), text_id.alias("text_id"), own.alias("row"))
    return rows.withColumn("nth", F.row_number().over(Window.partitionBy("doc_id").orderBy("text_id"))) \
        .join(places, "doc_id").withColumn("place", F.get("places", F.col("nth") - 1)).select("row.*", "place.shard", "place.slot")


def _runs(rows: int) -> int:
    return max(1, -(-rows // RUN))


def _pack(sizes: np.ndarray, room: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The shard of each row of ``sizes``; takes their space from ``room``."""
    sizes_of_all, scale = sizes / total, WEIGHTS / total
    out = np.zeros(len(sizes), np.int64)
    for k in np.argsort(-(sizes_of_all * WEIGHTS).sum(axis=1), kind="stable"):
        out[k] = np.argmax((room * scale) @ sizes_of_all[k])
        room[out[k]] -= sizes[k]
    return out


def _with_slots(rows: DataFrame, runs: int) -> DataFrame:
    """Number the rows of each shard from 0, run by run, so that no window holds a shard."""
    rows = rows.withColumn("run", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(runs)))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "run").count() \
        .select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place: Column = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "text_id"))
    return rows.withColumn("place", place).join(starts, ["shard", "run"]) \
        .withColumn("slot", (F.col("start") + F.col("place") - 1).cast("long"))
