"""How far groups of documents differ in their words, for every pair of groups of a language.

A term's share in a group is smoothed, so also a term that a group never uses has a share there, the
group's base.  The distance of two groups is the sum of the differences of all terms' shares.  It is
worked out row by row over a term-major index: for each group, each of its terms leads to the
other groups that use it, and their corrections are added up in one array with a place for every peer.  Thus only
terms that both groups use cost a step, and no pair of uses is ever written out.  Terms that
only one of the two uses, or neither, differ by a base, which needs no visit.

The index is cut into slices of terms, one task each, whose arrays are added up in the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from adtally.llm.components import saved
from adtally.llm.words import LETTERS, pieces, split_words

#: Documents of a language that must hold a term for it to count.
LEAST_DOCS = 30
#: Terms reported for each group.
TOP_TERMS = 50
#: Added to each term's number in each group, and the shares' unit.
SMOOTHING, UNIT = 5, 1_000_000_000
#: Uses of terms by groups that a slice of the index holds, about.
SLICE = 200_000
#: Text that is counted at once.
PIECE_BYTES = 16 << 20

_GROUP = ["lang", "source"]


def compare_sources(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                    least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that each source overuses.

    Returns ``lang, source, part, item, value, rank``.  In part ``pair`` the item is another source
    of the language and the value the distance; in part ``term`` it is one of the ``top`` terms whose share
    exceeds that in the whole language by the most.  Shares are in billionths, and all
    values are exact.  Terms are runs of letters, A-Z in lower case; only those in ``least_docs``
    documents of the language count.  Missing texts, languages and sources count as empty ones.  Every row is a
    document; other columns are ignored.
    """
    texts = docs.select(*(F.coalesce(F.col(given).cast("string"), F.lit("")).alias(name)
                          for given, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    # A term's counts from all groups meet in one task, which then also knows whether the term is kept.
    term = Window.partitionBy("lang", "term")
    kept = saved(texts.mapInArrow(_uses, "lang string, source string, term string, n long, docs long").repartition("lang", "term")
                 .groupBy(*_GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
                 .select(*_GROUP, "term", "n", F.sum("n").over(term).alias("all"), F.sum("docs").over(term).alias("docs"))
                 .where(F.col("docs") >= least_docs).drop("docs"))
    langs = kept.select("lang", "term", "all").distinct().groupBy("lang") \
        .agg(F.count("*").alias("terms"), F.sum("all").alias("lang_words"))
    groups = saved(texts.select(*_GROUP).distinct()
                   .join(kept.groupBy(*_GROUP).agg(F.sum("n").alias("words")), _GROUP, "left").join(langs, "lang", "left")
                   .na.fill(0, ["words", "terms", "lang_words"])
                   .withColumn("at", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
                   .withColumn("base", _share(F.lit(0), F.col("words"))))
    shares = saved(kept.join(groups, _GROUP).select(
        *_GROUP, "term", "at", "base", _share(F.col("n"), F.col("words")).alias("share"),
        _share(F.col("all"), F.col("lang_words")).alias("lang_share")))
    apart = shares.where("share > lang_share").select(*_GROUP, F.lit("term").alias("part"), F.col("term").alias("item"),
                                                      (F.col("share") - F.col("lang_share")).alias("value"))
    rank = F.row_number().over(Window.partitionBy(*_GROUP, "part").orderBy(F.desc("value"), "item"))
    return _distances(shares, groups).withColumn("rank", rank) \
        .union(apart.withColumn("rank", rank).where(F.col("rank") <= top))


def _share(n: Column, words: Column) -> Column:
    """A term's smoothed share in billionths, from 1.  It means nothing in a language without terms."""
    # 38 digits hold the product for any corpus.
    return F.call_function("div", (n + SMOOTHING).cast("decimal(28,0)") * F.lit(UNIT).cast("decimal(10,0)"),
                           F.greatest(words + SMOOTHING * F.col("terms"), F.lit(1)).cast("decimal(20,0)")) + 1


def _distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The distance of each group to each other one of its language."""
    slices = shares.count() // SLICE + 1
    index = shares.select("lang", F.pmod(F.xxhash64("term"), F.lit(slices)).alias("slice"), "term", "at", "share", "base")
    peers = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"),
                          "at", "base", "terms")
    sums = index.groupBy("lang", "slice").cogroup(peers.groupBy("lang", "slice")) \
        .applyInArrow(_accumulate, "lang string, at int, peers array<long>")
    # Each pair has a sum on both sides, and the difference of the bases for every term.
    halves = sums.select("lang", "at", F.posexplode("peers").alias("peer", "value")).where("at <> peer")
    whole = halves.groupBy("lang", F.least("at", "peer").alias("a"), F.greatest("at", "peer").alias("b")).agg(F.sum("value").alias("value"))
    sides = F.explode(F.array(F.struct(F.col("a").alias("at"), F.col("b").alias("peer")), F.struct(F.col("b").alias("at"), F.col("a").alias("peer"))))
    own = groups.select("lang", "at", "source", "base", "terms")
    other = groups.select("lang", F.col("at").alias("peer"), F.col("source").alias("item"), F.col("base").alias("other"))
    value = F.col("value") + F.abs(F.col("base") - F.col("other")) * F.col("terms")
    return whole.select("lang", sides.alias("side"), "value").select("lang", "side.*", "value") \
        .join(own, ["lang", "at"]).join(other, ["lang", "peer"]) \
        .select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"))


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often, and in how many documents, each group of a batch uses each term."""
    for batch in batches:
        for piece in pieces(batch, "text", PIECE_BYTES, batch.num_rows):
            lang, source = (piece.column(name).dictionary_encode() for name in _GROUP)
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            by_group = np.argsort(group, kind="stable")
            group, words = group[by_group], split_words(piece.column("text").take(pa.array(by_group)), LETTERS)
            hashes, rows = words.hashes(), words.rows()
            if not len(hashes):
                continue
            by_term = np.argsort(hashes, kind="stable")      # then by group and row
            hashes, rows = hashes[by_term], rows[by_term]
            new_term, own = np.r_[True, hashes[1:] != hashes[:-1]], group[rows]
            new_use = new_term | np.r_[True, own[1:] != own[:-1]]
            use = np.flatnonzero(new_use)
            docs = np.add.reduceat((new_use | np.r_[True, rows[1:] != rows[:-1]]).astype(np.int64), use)
            first, data = by_term[use], words.data.tobytes()
            terms = [data[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist(), strict=True)]
            langs, sources = np.divmod(own[use], len(source.dictionary))
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(langs)), source.dictionary.take(pa.array(sources)), pa.array(terms, pa.binary()).cast(pa.string()),
                 pa.array(np.diff(np.r_[use, len(hashes)])), pa.array(docs)], ["lang", "source", "term", "n", "docs"])


def _accumulate(index: pa.Table, peers: pa.Table) -> pa.Table:
    """For each group, one sum for every peer over a slice's terms.

    The sums of a pair's two sides add up to its distance less the difference of their bases for every term.
    """
    peers = peers.sort_by("at")
    count = peers.num_rows
    base, at, share = peers["base"].to_numpy(), index["at"].to_numpy(), index["share"].to_numpy()
    term = index["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.lexsort((at, term))
    term, at, share = term[order], at[order], share[order]                     # the term-major index
    end = np.searchsorted(term, term, side="right")                            # where the list of each use's term ends
    by_group = np.argsort(at, kind="stable")
    cuts = np.searchsorted(at[by_group], np.arange(count + 1))
    rows = []
    for group in range(count):
        own = by_group[cuts[group]:cuts[group + 1]]
        shares = np.sort(share[own])
        below, total = np.searchsorted(shares, base), np.r_[0, np.cumsum(shares)]
        # As if no peer used these terms: each share against the peer's base.
        sums = total[-1] - 2 * total[below] + (2 * below - len(own)) * base - len(own) * np.abs(base[group] - base)
        # Peers later in the order that do use them.
        more = end[own] - own - 1
        uses = np.repeat(own, more)
        peer_use = uses + 1 + np.arange(len(uses)) - np.repeat(np.cumsum(more) - more, more)
        peer, mine, theirs = at[peer_use], share[uses], share[peer_use]
        np.add.at(sums, peer, np.abs(mine - theirs) - np.abs(mine - base[peer]) - np.abs(base[group] - theirs) + np.abs(base[group] - base[peer]))
        rows.append(sums)
    return pa.table({"lang": peers["lang"], "at": peers["at"].cast(pa.int32()),
                     "peers": pa.array([sums.astype(np.int64) for sums in rows], pa.list_(pa.int64()))})
