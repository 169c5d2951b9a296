"""Find toxic passages: maximum-scoring segments over word log-odds.

A word's weight is its log-odds in toxic against other documents, with a Dirichlet prior from
all of them; words without clear evidence share one small negative weight.  A linear scan
finds every passage whose sum can't be raised by growing or shrinking it.  How surprising the
sum is in harmless text of that length follows from extreme-value theory, and a document's
probability is fitted to the surprise of its passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from adtally.llm.components import saved
from adtally.llm.labelled import labelled_sample
from adtally.llm.words import ALPHANUMERIC, Words, pieces, split_words

#: Words are counted by hash, in so many classes.
CLASSES = 1 << 20
#: Labelled documents to learn from at most, picked by a hash of their id.
SAMPLE = 20000
#: Standard deviations from zero at which a word's log-odds count as evidence.
EVIDENCE = 4.0
#: Weight of all other words.
NEUTRAL = -0.25

_PASSAGES = pa.list_(pa.struct([("first", pa.int32()), ("words", pa.int32()), ("surprise", pa.float64())]))


@dataclass
class ToxicWords:
    """Weights of the telling word classes, the extreme-value scale and the fitted link."""

    classes: np.ndarray
    weights: np.ndarray
    scale: float
    intercept: float = 0.0
    slope: float = 1.0


def fit_toxic_words(docs: DataFrame, labels: DataFrame, learn_from: Column, sample: int = SAMPLE) -> ToxicWords:
    """Learn from ``labels.toxic`` of the rows for which ``learn_from`` (on doc_id) holds."""
    texts = saved(labelled_sample(docs, labels, "toxic", learn_from, sample))
    counts = texts.mapInArrow(_class_counts, "class int, toxic long, other long") \
        .groupBy("class").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    whole = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("toxic", "other"))).first()
    everything = whole.toxic + whole.other
    if not whole.toxic or not whole.other:
        return ToxicWords(np.zeros(0, np.int64), np.zeros(0), 1.0, -9.0, 0.0)
    # The prior is worth as many words as the smaller side, spread as in all documents.
    prior = (F.col("toxic") + F.col("other")) * (min(whole) / everything)
    a, b = F.col("toxic") + prior, F.col("other") + prior
    odds = F.log(a / (whole.toxic + min(whole) - a)) - F.log(b / (whole.other + min(whole) - b))
    telling = counts.where(odds > EVIDENCE * F.sqrt(1 / a + 1 / b)).select("class", odds.alias("weight"), "other") \
        .orderBy("class").toPandas()
    model = ToxicWords(telling["class"].to_numpy(np.int64), telling["weight"].to_numpy(float),
                       _scale(telling["weight"].to_numpy(float), telling["other"].to_numpy(float) / whole.other))
    seen = score_toxicity(texts, model, "label").select("label", "surprise").toPandas()
    model.intercept, model.slope = _logistic(np.log1p(seen["surprise"].to_numpy(float)), seen["label"].to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicWords, *keep: str) -> DataFrame:
    """One row per document: ``doc_id, score, surprise, passages``.

    ``score`` (0 to 1) is the probability that the document is toxic.  ``passages`` lists the
    segments of its words that stand out: first word, number of words and surprise (the
    negative log of how many such segments harmless text of that length has).  Null and empty
    texts have none.  Repeated rows each keep their row; other columns than ``keep`` are left out.
    """
    kept = [F.col(c) for c in keep]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *kept) \
        .mapInArrow(lambda batches: _score(batches, model, keep), ", ".join(
            ["doc_id long, score double, surprise double, passages array<struct<first:int,words:int,surprise:double>>",
             *(f"{c} int" for c in keep)]))


def _classes(words: Words) -> np.ndarray:
    return (words.hashes() % np.uint64(CLASSES)).astype(np.int64)


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, CLASSES), np.int64)
    for batch in batches:
        for piece in pieces(batch, "text"):
            words = split_words(piece.column("text"), ALPHANUMERIC)
            # Each document counts a word once, however often it repeats it.
            each = np.unique(words.rows() * CLASSES + _classes(words))
            label = piece.column("label").to_numpy()[each // CLASSES]
            counts += np.bincount(each % CLASSES + CLASSES * (1 - label), minlength=2 * CLASSES).reshape(2, -1)
    there = np.flatnonzero(counts.sum(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(there.astype(np.int32)), *map(pa.array, counts[:, there])],
                                     ["class", "toxic", "other"])


def _scale(weights: np.ndarray, share: np.ndarray) -> float:
    """The positive root of ``E[exp(scale * weight)] = 1`` for words of harmless text."""
    low, high = 0.0, 10.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = (share * np.exp(middle * weights)).sum() + (1 - share.sum()) * np.exp(middle * NEUTRAL)
        low, high = (middle, high) if mean < 1 else (low, middle)
    return max(low, 1e-3)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic fit, by Newton steps with a slight ridge."""
    design, beta = np.c_[np.ones(len(x)), x], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 0.01 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (y - p) - 0.01 * beta)
        beta += np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])


def segments(at: list[int], weights: list[float]) -> list[tuple[float, int, int]]:
    """All maximal scoring segments ``(sum, first, last)`` of a text whose words at ``at`` have
    positive ``weights`` and whose other words weigh ``NEUTRAL`` each.  Linear time."""
    found: list[tuple[float, float, int, int]] = []   # sum before and after, first and last word
    total, before = 0.0, -1
    for k, weight in zip(at, weights, strict=True):
        total += NEUTRAL * (k - before - 1)
        left, first, total, before = total, k, total + weight, k
        while found:
            # The last segment that starts lower; those after it can't be extended leftwards.
            j = len(found) - 1
            while j >= 0 and found[j][0] >= left:
                j -= 1
            if j < 0 or found[j][1] >= total:
                break
            left, first = found[j][0], found[j][2]
            del found[j:]
        found.append((left, total, first, k))
    return [(right - left, first, last) for left, right, first, last in found]


def _score(batches: Iterator[pa.RecordBatch], model: ToxicWords, keep: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    weight = np.zeros(CLASSES, np.float32)
    weight[model.classes] = model.weights
    for batch in batches:
        for piece in pieces(batch, "text"):
            words = split_words(piece.column("text"), ALPHANUMERIC)
            each = weight[_classes(words)]
            hits = np.flatnonzero(each > 0)
            cuts = np.searchsorted(hits, words.first)
            surprise, passages = np.zeros(piece.num_rows), [[] for _ in range(piece.num_rows)]
            for row in np.flatnonzero(np.diff(cuts)):
                own = hits[cuts[row]:cuts[row + 1]]
                length = np.log(words.first[row + 1] - words.first[row])
                all_sums = segments((own - words.first[row]).tolist(), each[own].tolist())
                out = [(model.scale * s - length, a, b) for s, a, b in all_sums]
                passages[row] = [{"first": a, "words": b - a + 1, "surprise": s} for s, a, b in out if s > 0]
                surprise[row] = sum(s for s, _, _ in out if s > 0)
            score = 1 / (1 + np.exp(-np.clip(model.intercept + model.slope * np.log1p(surprise), -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(score), pa.array(surprise), pa.array(passages, _PASSAGES),
                 *(piece.column(c) for c in keep)], ["doc_id", "score", "surprise", "passages", *keep])
