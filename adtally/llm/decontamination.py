"""Find benchmark passages in documents: a containment join on word windows.

An item's windows are its runs of ``window`` words.  A window occurs in a document only if
all its n-grams do, so its rarest n-gram is a sufficient prefix:

1. One pass over the texts keeps the stretches around n-grams that a benchmark item also has.
   A bitmap of fixed size tells them apart; it can only keep too much.
2. The n-grams are counted over all documents, and each window is joined on its rarest one.
3. Position and length place the window in the stretch, and its words are compared there.

Words are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adtally.llm.components import saved
from adtally.llm.words import ALPHANUMERIC, pieces, shingles, split_words

#: Bits of the bitmap (1 MB).  More items than a few hundred thousand call for more bits.
FILTER_BITS = 23
#: Words of an n-gram; shorter items are their own n-gram.
GRAM = 5

_STRETCH = pa.struct([("first", pa.int32()), ("words", pa.list_(pa.int64())), ("at", pa.list_(pa.int32())),
                      ("grams", pa.list_(pa.int64()))])
_ROWS = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("stretches", pa.list_(_STRETCH))])
_ROWS_DDL = "id long, n_words long, stretches array<struct<first:int,words:array<long>,at:array<int>,grams:array<long>>>"


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, items``.

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased.  ``n_hit``
    counts the words inside any occurrence of a window, each once; ``items`` are the ids of
    the items with such windows, sorted as text.  An item of fewer words than ``window`` is
    one window.  Null and empty texts have no words.  Items without an id are left out,
    repeated items count once, repeated documents each keep their row, and an empty benchmark
    hits nothing.  Other columns are ignored.
    """
    items = benchmark.where("item_id is not null").select(
        F.col("item_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    whole = items.mapInArrow(lambda batches: _stretches(batches, window, None, range(1, GRAM + 1)), _ROWS_DDL)
    windows = saved(_windows(whole, window))

    # Set bits, 64 to a number: at most 2 ** FILTER_BITS / 64 rows.
    bit = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
    bits = windows.select(F.explode("grams.gram").alias("gram")).groupBy(F.shiftright(bit, 6).cast("int").alias("k")) \
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("bits")).collect()
    known = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    known[[r.k for r in bits]] = [r.bits for r in bits]
    lengths = sorted(r[0] for r in windows.select(F.least(F.size("words"), F.lit(GRAM))).distinct().collect())

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    found = saved(texts.mapInArrow(lambda batches: _stretches(batches, window, known, lengths), _ROWS_DDL)) \
        .withColumn("row", F.monotonically_increasing_id())
    stretches = found.select("row", F.explode("stretches").alias("s")).select("row", "s.*")
    grams = stretches.select("row", "first", "words", F.explode(F.arrays_zip("at", "grams")).alias("g")) \
        .select("row", "first", "words", "g.at", F.col("g.grams").alias("gram"))

    counts = stretches.select(F.explode("grams").alias("gram")).groupBy("gram").count()
    prefix = windows.select("id", "words", F.explode("grams").alias("g")).join(counts, F.col("g.gram") == F.col("gram")) \
        .groupBy("id", "words").agg(F.min_by("g", F.struct("count", "gram")).alias("g"), F.count("*").alias("n")) \
        .where(F.col("n") == F.size("words") - F.least(F.size("words"), F.lit(GRAM)) + 1) \
        .select("id", F.col("words").alias("wanted"), F.col("g.gram").alias("gram"), F.col("g.offset").alias("offset"))
    begin = F.col("at") - F.col("offset")
    hits = grams.join(prefix, "gram").where(begin >= 0) \
        .where(F.slice("words", F.greatest(begin, F.lit(0)) + 1, F.size("wanted")) == F.col("wanted")) \
        .select("row", "id", (F.col("first") + begin).alias("a"), (F.col("first") + begin + F.size("wanted")).alias("b"))
    covered = F.aggregate(F.array_sort("spans"), F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")), lambda s, span: F.struct(
        F.greatest(s["end"], span["b"]).alias("end"),
        (s["words"] + F.greatest(F.lit(0), span["b"] - F.greatest(s["end"], span["a"]))).alias("words")))["words"]
    by_row = hits.groupBy("row").agg(F.collect_set(F.struct("a", "b")).alias("spans"),
                                     F.array_sort(F.collect_set(F.col("id").cast("string"))).alias("items")) \
        .select("row", covered.cast("long").alias("n_hit"), "items")
    return found.select("row", F.col("id").alias("doc_id"), "n_words").join(by_row, "row", "left") \
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without any benchmark passage, in their own columns."""
    hit = benchmark_hits(docs, benchmark, window).where("n_hit > 0").select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)


def _windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct windows of all items: ``id, words, grams (offset, gram)``."""
    words = F.col("s.words")
    length = F.least(F.size(words), F.lit(window))
    gram = F.least(length, F.lit(GRAM))
    # ``at`` and ``grams`` list the n-grams of each length in turn; the wanted ones are the last.
    listed = F.slice(F.arrays_zip(F.col("s.at").alias("at"), F.col("s.grams").alias("grams")),
                     -(F.size(words) - gram + 1), F.size(words) - gram + 1)
    return items.select("id", F.explode("stretches").alias("s")).select("id", words.alias("all"), length.alias("length"), listed.alias("listed"), F.explode(
        F.sequence(F.lit(0), F.size(words) - length)).alias("k")) \
        .select("id", F.slice("all", F.col("k") + 1, F.col("length")).alias("words"), F.transform(
            F.slice("listed", F.col("k") + 1, F.col("length") - F.least("length", F.lit(GRAM)) + 1),
            lambda g, offset: F.struct(offset.alias("offset"), g["grams"].alias("gram"))).alias("grams")) \
        .dropDuplicates(["id", "words"])


def _stretches(batches: Iterator[pa.RecordBatch], window: int, known: np.ndarray | None,
               lengths: list[int] | range) -> Iterator[pa.RecordBatch]:
    """Of each text, the stretches of words that a window with a known n-gram may cover.

    Without ``known`` a text is one stretch with all its n-grams of the given ``lengths``.
    """
    for batch in batches:
        for piece in pieces(batch, "text"):
            words = split_words(piece.column("text"), ALPHANUMERIC)
            hashes, owner = words.hashes(), words.rows()
            at, grams = [], []
            for n in lengths:
                values = shingles(hashes, n)
                place = np.arange(len(values))
                keep = place + n <= words.first[owner[place] + 1]
                if known is not None:
                    bit = values >> np.uint64(64 - FILTER_BITS)
                    keep &= (known[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)).astype(np.int64)) & 1 == 1
                at.append(place[keep])
                grams.append(values[keep])
            at = np.concatenate(at) if at else np.zeros(0, np.int64)
            grams = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
            cover = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(cover, np.maximum(at - window + 1, words.first[owner[at]]), 1)
            np.add.at(cover, np.minimum(at + window, words.first[owner[at] + 1]), -1)
            inside = np.cumsum(cover)[:-1] > 0
            new = np.r_[True, owner[1:] != owner[:-1]] if len(owner) else np.zeros(0, bool)
            start = np.flatnonzero(inside & (new | ~np.r_[False, inside[:-1]])) if len(owner) else np.zeros(0, np.int64)
            order = np.argsort(np.searchsorted(start, at, side="right"), kind="stable")
            at, grams = at[order], grams[order]
            mine = np.searchsorted(start, at, side="right") - 1
            stretch = np.searchsorted(start, np.flatnonzero(inside), side="right") - 1
            lists = lambda values, groups: pa.ListArray.from_arrays(
                np.r_[0, np.cumsum(np.bincount(groups, minlength=len(start)))].astype(np.int32), pa.array(values))
            fields = [pa.array((start - words.first[owner[start]]).astype(np.int32)), lists(hashes[inside].view(np.int64), stretch),
                      lists((at - start[mine]).astype(np.int32), mine), lists(grams.view(np.int64), mine)]
            rows = np.r_[0, np.cumsum(np.bincount(owner[start], minlength=piece.num_rows))].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(np.diff(words.first)),
                 pa.ListArray.from_arrays(rows, pa.StructArray.from_arrays(fields, fields=list(_STRETCH)))], schema=_ROWS)
