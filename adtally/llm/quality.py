"""Score document quality: histogram gradient-boosted trees over document statistics.

Each text is reduced to a few statistics of its characters, words and lines.  Trees are grown
on the driver from binned statistics of a bounded labelled sample, with logistic loss.  They
are stored as complete binary trees in flat arrays, which a task walks for all its documents
at once, one level at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from adtally.llm.components import saved
from adtally.llm.labelled import labelled_sample
from adtally.llm.words import NOT_SPACE, mix, pieces, shingles, split_words, text_bytes

#: Labelled documents to learn from at most, picked by a hash of their id.
SAMPLE = 20000
#: Levels of a tree, trees, bins of a statistic, shrinkage and ridge of the leaf values, and
#: the least number of documents (as Hessian weight) in a leaf.
DEPTH, TREES, BINS, RATE, RIDGE, LEAST = 4, 80, 64, 0.15, 1.0, 3.0

#: Kinds of bytes whose share of a text is a statistic.
_KINDS = ("lower", "upper", "digit", "space", "line", "stop", "symbol", "other")
_KIND = np.full(256, _KINDS.index("other"))
_KIND[33:127] = _KINDS.index("symbol")
_KIND[97:123] = _KINDS.index("lower")
_KIND[65:91] = _KINDS.index("upper")
_KIND[48:58] = _KINDS.index("digit")
_KIND[[9, 13, 32]] = _KINDS.index("space")
_KIND[10] = _KINDS.index("line")
_KIND[list(b".,;:'\"?-()")] = _KINDS.index("stop")

STATISTICS = [*(f"{kind}_share" for kind in _KINDS), "words", "word_length", "longest_word", "short_words",
              "distinct_words", "distinct_triples", "repeated_next", "most_repeated", "words_per_line"]


@dataclass
class Trees:
    """``feature`` and ``above`` of inner nodes and ``value`` of leaves, ``(tree, node)``; a row
    goes from node ``k`` to ``2k + 1``, or to ``2k + 2`` if its statistic is above."""

    start: float
    feature: np.ndarray
    above: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality."""
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, above, value in zip(self.feature, self.above, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > above[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, sample: int = SAMPLE) -> Trees:
    """Learn from ``labels.quality`` of the rows for which ``learn_from`` (on doc_id) holds."""
    texts = labelled_sample(docs, labels, "quality", learn_from, sample)
    rows = saved(texts.mapInArrow(_labelled_statistics, "doc_id long, label int, statistics array<double>")) \
        .orderBy("doc_id").toPandas()
    if rows.empty:
        return Trees(0.0, *(np.zeros((0, 0)) for _ in range(3)))
    return grow(np.stack(rows["statistics"]), rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """One row per document: ``doc_id, score`` (0 to 1, higher is better).

    Null and empty texts are scored as texts without any words.  Repeated rows each keep their
    row; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(lambda batches: _score(batches, model), "doc_id long, score double")


def statistics(column: pa.Array) -> np.ndarray:
    """``STATISTICS`` of each whole text."""
    data, at = text_bytes(column)
    rows, size = len(column), np.maximum(np.diff(at), 1)
    kinds = np.bincount(np.repeat(np.arange(rows) * len(_KINDS), np.diff(at)) + _KIND[data], minlength=rows * len(_KINDS)) \
        .reshape(rows, -1)
    words = split_words(column, NOT_SPACE)
    owner, count = words.rows(), np.maximum(np.diff(words.first), 1)
    length, hashes = words.end - words.start, words.hashes()
    per_row = lambda values: np.bincount(owner[:len(values)], values, rows)
    longest = np.zeros(rows)
    np.maximum.at(longest, owner, length)

    def repeats(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct values of each row, and how often its most frequent one occurs."""
        keys = np.sort((owner[:len(values)].astype(np.uint64) << np.uint64(52)) | (mix(values) >> np.uint64(12)))
        start = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
        mine, most = (keys[start] >> np.uint64(52)).astype(np.int64), np.zeros(rows)
        np.maximum.at(most, mine, np.diff(np.r_[start, len(keys)]))
        return np.bincount(mine, minlength=rows), most

    triples = shingles(hashes, 3)
    triples = triples * (owner[2:] == owner[:len(triples)]) if len(triples) else triples
    distinct, most = repeats(hashes)
    same_next = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    return np.column_stack([
        kinds / size[:, None], np.log1p(np.diff(words.first)), per_row(length) / count, longest, per_row(length <= 3) / count,
        distinct / count, repeats(triples)[0] / count, per_row(same_next) / count, most / count,
        np.diff(words.first) / (kinds[:, _KINDS.index("line")] + 1)])


def grow(rows: np.ndarray, label: np.ndarray) -> Trees:
    """Boost ``TREES`` trees, splitting each node where the binned statistics gain most."""
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.column_stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T, strict=True)])
    mean = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    total = np.full(len(rows), np.log(mean / (1 - mean)))
    start, inner, many = float(total[0]), 2 ** DEPTH - 1, rows.shape[1]
    trees: tuple[list, list, list] = ([], [], [])
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, weight = p - label, p * (1 - p)
        feature, above, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            first, width = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * many + np.arange(many)) * BINS + binned
            sums = [np.cumsum(np.bincount(cell.ravel(), np.repeat(v, many), width * many * BINS).reshape(width, many, BINS), axis=2)
                    for v in (slope, weight)]
            gain = sum(np.where((h >= LEAST) & (sums[1][..., -1:] - h >= LEAST), g ** 2 / (h + RIDGE), -np.inf) for g, h in (
                (sums[0], sums[1]), (sums[0][..., -1:] - sums[0], sums[1][..., -1:] - sums[1]))) \
                - sums[0][..., -1:] ** 2 / (sums[1][..., -1:] + RIDGE)
            gain[..., -1] = -np.inf
            best = gain.reshape(width, -1).argmax(axis=1)
            cut = np.where(gain.reshape(width, -1)[np.arange(width), best] > 1e-6, best % BINS, BINS)
            feature[first:first + width] = best // BINS
            above[first:first + width] = [edges[f, c] if c < BINS else np.inf for f, c in zip(best // BINS, cut, strict=True)]
            mine = node - first
            node = 2 * node + 1 + (binned[np.arange(len(rows)), (best // BINS)[mine]] > cut[mine])
        leaf = node - inner
        value = -RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + RIDGE)
        total += value[leaf]
        for kept, part in zip(trees, (feature, above, value), strict=True):
            kept.append(part)
    return Trees(start, *map(np.array, trees))


def _labelled_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("label"), pa.array(
                list(statistics(piece.column("text"))), pa.list_(pa.float64()))], ["doc_id", "label", "statistics"])


def _score(batches: Iterator[pa.RecordBatch], model: Trees) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(model.score(statistics(piece.column("text"))))], ["doc_id", "score"])
