"""Ranked search for many queries at once, with shared parts of the queries scored once.

Queries have terms in common.  A plan splits their term sets into shared sets, shared sets of
those, and what is left: a graph in which each query's score is the sum of its parts.  For a
block of documents every part is summed up once and then added to each query that uses it.

Documents are read once: a first pass keeps the queries' terms of each with their number.  Term
statistics, sums and ranks then come from these.  All scores are whole numbers, so the order in which
parts are added does not matter.  Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from adtally.llm.components import saved
from adtally.llm.words import ALPHANUMERIC, pieces, split_words

#: Queries and terms of one pass over the documents.  A single longer query has a pass of its own.
PASS_QUERIES, PASS_TERMS = 1000, 100_000
#: Numbers held at once while documents are scored.
CELLS = 4 << 20
#: Groups among which a query's finds are ranked before they meet.
SALTS = 64

_FOUND = "item_id long, doc_id long, score long"


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above zero for each item.

    Returns ``item_id, rank, doc_id, score``, equal scores in order of the id.  Terms are runs of
    letters, digits and non-ASCII characters, A-Z in lower case.  A term weighs the more, the fewer documents hold it, and its
    repeats count less and less, the sooner the shorter the document.  Every row is a document; rows without an id or
    text count in the statistics as far as they have terms, but rows without an id are not returned.
    Items with the same id are one item with the terms of all their texts; those without an id
    take no part.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    found = [_ranked(docs, ids, terms, k) for ids, terms in _passes(items, item_id_col, item_text_col)]
    out = found[0] if found else docs.sparkSession.createDataFrame([], _FOUND)
    for more in found[1:]:
        out = out.union(more)
    # A task hands in at most k documents an item; a first ranking in groups leaves few for the last.
    best = (F.desc("score"), "doc_id")
    return out.withColumn("nth", F.row_number().over(Window.partitionBy("item_id", F.pmod("doc_id", F.lit(SALTS))).orderBy(*best))) \
        .where(F.col("nth") <= k).withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*best))) \
        .where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _passes(items: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Items with their terms' hashes, in groups of bounded size."""
    texts = items.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id")) \
        .agg(F.concat_ws(" ", F.collect_list(F.col(text_col).cast("string"))).alias("text")).orderBy("id")
    ids, terms, total = [], [], 0
    for row in texts.toLocalIterator():
        own = np.unique(split_words(pa.array([row.text]), ALPHANUMERIC).hashes())
        if ids and (len(ids) == PASS_QUERIES or total + len(own) > PASS_TERMS):
            yield ids, terms
            ids, terms, total = [], [], 0
        ids, terms, total = [*ids, row.id], [*terms, own], total + len(own)
    if ids:
        yield ids, terms


def _ranked(docs: DataFrame, ids: list[int], terms: list[np.ndarray], k: int) -> DataFrame:
    """The best documents of each task for each of the items."""
    words = np.unique(np.concatenate(terms))
    postings = saved(docs.mapInArrow(lambda batches: _postings(batches, words), "doc_id long, n long, terms array<int>, times array<int>"))
    count, length = postings.agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(words), np.int64)
    for term, held in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():   # at most one row a term
        holding[term] = held
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * held + 1))) for held in holding.tolist()], np.int64)
    plan = shared_parts([np.searchsorted(words, own).tolist() for own in terms])
    return postings.where("doc_id is not null and size(terms) > 0") \
        .mapInArrow(lambda batches: _best(batches, ids, plan, weights, count, length, k), _FOUND)


def shared_parts(sets: list[list[int]]) -> list[tuple[list[int], list[int]]]:
    """Split sets of numbers into shared parts: ``own numbers, parts`` of each set, then of each part.

    Each round takes the largest set of numbers that two sets or parts still have in common, makes it
    a part, and puts it in the place of these numbers wherever all of them occur.  Parts come after
    all that use them, and a set is the disjoint union of its own numbers and its parts.
    """
    left = [sum(1 << number for number in set(numbers)) for numbers in sets]
    parts: list[list[int]] = [[] for _ in sets]
    common = [(-shared, a, b) for b in range(len(left)) for a in range(b) if (shared := (left[a] & left[b]).bit_count()) > 1]
    heapq.heapify(common)
    while common:
        size, a, b = heapq.heappop(common)
        part = left[a] & left[b]
        if part.bit_count() != -size:      # other parts have taken some since
            if part.bit_count() > 1:
                heapq.heappush(common, (-part.bit_count(), a, b))
            continue
        new = len(left)
        for k in range(new):
            if left[k] & part == part:
                left[k] ^= part
                parts[k].append(new)
        left.append(part)
        parts.append([])
        for k in range(new):
            if (shared := (left[k] & part).bit_count()) > 1:
                heapq.heappush(common, (-shared, k, new))
    return [([i for i, bit in enumerate(reversed(f"{numbers:b}")) if bit == "1"], own) for numbers, own in zip(left, parts, strict=True)]


def _postings(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and which wanted ones it holds how often."""
    for batch in batches:
        for piece in pieces(batch, "text"):
            words = split_words(piece.column("text"), ALPHANUMERIC)
            hashes = words.hashes()
            at = np.searchsorted(wanted, hashes) if len(wanted) else np.zeros(len(hashes), np.int64)
            hit = np.flatnonzero(np.append(wanted, np.uint64(0))[at] == hashes) if len(wanted) else np.zeros(0, np.int64)
            hit = hit[at[hit] < len(wanted)]
            pairs, times = np.unique(words.rows()[hit] * len(wanted) + at[hit], return_counts=True)
            start = np.searchsorted(pairs, np.arange(piece.num_rows + 1) * len(wanted)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(start, pa.array(values.astype(np.int32)))
                     for values in (pairs % max(len(wanted), 1), times)]
            counts = np.diff(words.first)
            kept = pa.array(counts > 0)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(counts), *lists],
                                             ["doc_id", "n", "terms", "times"]).filter(kept)


def _best(batches: Iterator[pa.RecordBatch], ids: list[int], plan: list[tuple[list[int], list[int]]], weights: np.ndarray,
          count: int, length: int, k: int) -> Iterator[pa.RecordBatch]:
    """Score documents in blocks, and keep the best of each item over the whole partition."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]
    rows = max(1, CELLS // (len(weights) + len(plan)))
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            block = batch.slice(first, rows)
            docs = block.column("doc_id").to_numpy()
            scores = _scores(block, plan, weights, count, length, len(ids))
            for item, values in enumerate(scores):
                known, worth = best[item]
                good = np.flatnonzero(values >= (worth[-1] if len(worth) == k else 1))
                if len(good):
                    known, worth = np.r_[known, docs[good]], np.r_[worth, values[good]]
                    order = np.lexsort((known, -worth))[:k]
                    best[item] = known[order], worth[order]
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(np.array(ids, np.int64), [len(known) for known, _ in best])),
         *(pa.array(np.concatenate([pair[side] for pair in best])) for side in (0, 1))], ["item_id", "doc_id", "score"])


def _scores(block: pa.RecordBatch, plan: list[tuple[list[int], list[int]]], weights: np.ndarray, count: int, length: int,
            items: int) -> np.ndarray:
    """The score of each item (row) for each document (column)."""
    terms, times = block.column("terms"), block.column("times").flatten().to_numpy().astype(np.int64)
    doc = np.repeat(np.arange(len(block)), terms.value_lengths().to_numpy())
    size = 50 + 50 * block.column("n").to_numpy() * count // length
    term = terms.flatten().to_numpy()
    worth = np.zeros((len(weights), len(block)), np.int64)
    worth[term, doc] = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * size[doc]))
    sums = np.zeros((len(plan), len(block)), np.int64)
    for node in range(len(plan) - 1, -1, -1):
        own, parts = plan[node]
        sums[node] = worth[own].sum(axis=0) + sums[parts].sum(axis=0)
    return sums[:items]
