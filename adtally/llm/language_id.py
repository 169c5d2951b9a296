"""Identify languages with a bidirectional gated recurrent network over bytes.

Texts are cut into windows of equal length.  Two small recurrent networks read each window,
one in either direction, and every byte gets a probability for each language from both
states.  A document's probabilities are the means over its letters.  The network is trained
on the driver by backpropagation through time, on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from adtally.llm.words import pieces, text_bytes

#: Bytes of a window, numbers in each direction's state, and windows read side by side.
LENGTH = 64
STATE = 8
SIDE_BY_SIDE = 8192
#: Documents of each language to learn from at most, and of all together, picked by a hash of their
#: id; and windows drawn from the whole text of each.
SAMPLE, IN_ALL, DRAWN = 400, 50_000, 32
#: Training: windows of a step, steps, and the highest learning rate.
BATCH, STEPS, RATE = 256, 400, 0.03

UNKNOWN = "und"
_BYTES = np.arange(256)
LETTERS = (_BYTES >= 128) | ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122)


@dataclass
class LanguageModel:
    """``inputs`` (direction, gates, byte), ``recurrent`` (direction, gates, state), ``output``
    (language, both states and a constant).  Gates are update, reset and candidate."""

    languages: list[str]
    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray


def fit_languages(docs: DataFrame, learn_from: Column, sample: int = SAMPLE, seed: int = 5) -> LanguageModel | None:
    """Learn from ``text`` and non-null ``lang`` of the rows for which ``learn_from`` holds.

    None if there is no such row with a text.
    """
    few = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = docs.where(F.col("lang").isNotNull() & (F.octet_length("text") > 0) & learn_from) \
        .select(F.col("doc_id").cast("long").alias("doc_id"), "lang").distinct() \
        .withColumn("nth", F.row_number().over(few)).where(F.col("nth") <= sample) \
        .orderBy("nth", "lang").limit(IN_ALL).select("doc_id", "lang")
    # The picked ids are at most IN_ALL rows, so the texts need not be shuffled to meet them.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "text").join(F.broadcast(picked), ["doc_id", "lang"]) \
        .mapInArrow(_some_windows, "lang string, doc_id long, windows binary").orderBy("doc_id", "windows").toPandas()
    if rows.empty:
        return None
    languages = sorted(rows["lang"].unique())
    windows = np.frombuffer(b"".join(rows["windows"]), np.uint8).reshape(-1, LENGTH)
    owner = np.repeat(np.arange(len(rows)), rows["windows"].map(len) // LENGTH)
    label = np.searchsorted(np.array(languages, object), rows["lang"].to_numpy(object))[owner]
    return _train(languages, windows, label, np.random.default_rng(seed))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score``.

    ``score`` is the mean probability of the predicted language over the text's letters.
    Null texts and texts without any letter are ``und`` with score 0.  Repeated rows each
    keep their row; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return with_language(rows, model, "doc_id").select("doc_id", "_language.lang_pred", "_language.score")


def has_letter() -> Column:
    """Whether ``text`` has a letter of any script."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def with_language(docs: DataFrame, model: LanguageModel | None, *keep: str) -> DataFrame:
    """Add ``_language (lang_pred, score)`` to the documents' own columns, or to those in ``keep``."""
    kept = [field for field in docs.schema if not keep or field.name in keep]
    if model is None:
        return docs.select(*(field.name for field in kept), F.struct(
            F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score")).alias("_language"))
    schema = T.StructType([*kept, T.StructField("_language", T.StructType([
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))])
    names = [field.name for field in kept]
    return docs.withColumn("_letters", has_letter()).mapInArrow(lambda batches: _identify(batches, model, names), schema)


def _windows(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the texts as ``(window, byte)``, filled up with zeros, and their rows."""
    count = -(-np.diff(at) // LENGTH)
    owner = np.repeat(np.arange(len(count)), count)
    shift = (np.cumsum(count) - count) * LENGTH - at[:-1]
    flat = np.zeros(len(owner) * LENGTH, np.uint8)
    flat[np.arange(len(data)) + np.repeat(shift, np.diff(at))] = data
    return flat.reshape(-1, LENGTH), owner


def _some_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """At most ``DRAWN`` windows of each text, back to back, drawn from all of them by its id."""
    for batch in batches:
        for piece in pieces(batch, "text"):
            windows, owner = _windows(*text_bytes(piece.column("text")))
            first = np.searchsorted(owner, np.arange(piece.num_rows + 1))
            drawn = []
            for doc, a, b in zip(piece.column("doc_id").to_pylist(), first[:-1], first[1:], strict=True):
                random = np.random.default_rng([0 if doc is None else abs(doc), b - a])
                drawn.append(windows[a + np.sort(random.permutation(b - a)[:DRAWN])].tobytes())
            yield pa.RecordBatch.from_arrays([piece.column("lang").cast(pa.string()), piece.column("doc_id"), pa.array(drawn, pa.binary())],
                                             ["lang", "doc_id", "windows"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def _read(inputs: np.ndarray, recurrent: np.ndarray, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States after each of ``steps`` (step, window), as ``(step, state, window)``."""
    size = recurrent.shape[1]
    state = np.zeros((size, steps.shape[1]), np.float32)
    out = np.empty((len(steps), *state.shape), np.float32)
    gates = np.empty((3 * size, steps.shape[1]), np.float32)
    for t, byte in enumerate(steps):
        np.take(inputs, byte, axis=1, out=gates, mode="clip")
        old = recurrent @ state
        both = gates[:2 * size]
        both += old[:2 * size]
        _sigmoid(both)
        candidate = both[size:] * old[2 * size:]
        candidate += gates[2 * size:]
        np.tanh(candidate, out=candidate)
        if trace is not None:
            trace.append((state.copy(), both.copy(), candidate.copy(), old[2 * size:].copy()))
        state -= candidate
        state *= both[:size]
        state += candidate
        out[t] = state
    return out


def _learn(recurrent: np.ndarray, steps: np.ndarray, trace: list, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``inputs`` and ``recurrent``, given those of the states after each step."""
    size = recurrent.shape[1]
    back = np.zeros_like(wanted[0])
    slope, entered = np.zeros_like(recurrent), np.empty((len(steps), 3 * size, steps.shape[1]), np.float32)
    for t in range(len(steps) - 1, -1, -1):
        state, both, candidate, old = trace[t]
        update, reset = both[:size], both[size:]
        back = back + wanted[t]
        inner = back * (1 - update) * (1 - candidate ** 2)
        entered[t, :size] = back * (state - candidate) * update * (1 - update)
        entered[t, size:2 * size] = inner * old * reset * (1 - reset)
        entered[t, 2 * size:] = inner
        through = np.concatenate([entered[t, :2 * size], inner * reset])
        slope += through @ state.T
        back = back * update + recurrent.T @ through
    byte = steps.ravel()
    return np.stack([np.bincount(byte, entered[:, k].ravel(), 256) for k in range(3 * size)]), slope


def _probabilities(model: LanguageModel, steps: np.ndarray, traces: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
    """Each byte's states and probabilities, ``(step, ., window)``."""
    states = np.concatenate([_read(model.inputs[0], model.recurrent[0], steps, traces[0]),
                             _read(model.inputs[1], model.recurrent[1], steps[::-1], traces[1])[::-1]], axis=1)
    odds = model.output[:, :-1] @ states + model.output[:, -1:]
    odds -= odds.max(axis=1, keepdims=True)
    np.exp(odds, out=odds)
    odds /= odds.sum(axis=1, keepdims=True)
    return states, odds


def _train(languages: list[str], windows: np.ndarray, label: np.ndarray, random: np.random.Generator) -> LanguageModel:
    """Adam on the cross-entropy of every letter's language; each language weighs the same."""
    draw = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
    model = LanguageModel(languages, draw(2, 3 * STATE, 256), draw(2, 3 * STATE, STATE), draw(len(languages), 2 * STATE + 1))
    parts = [model.inputs, model.recurrent, model.output]
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    chance = 1 / np.bincount(label, minlength=len(languages))[label]
    chance /= chance.sum()
    for step in range(1, STEPS + 1):
        batch = random.choice(len(windows), BATCH, p=chance)
        steps = windows[batch].T.astype(np.intp)
        traces = ([], [])
        states, error = _probabilities(model, steps, traces)
        error[:, label[batch], np.arange(BATCH)] -= 1
        weight = LETTERS[steps] / max(1, LETTERS[steps].sum())
        error *= weight[:, None]
        wanted = (model.output[:, :-1].T @ error).astype(np.float32)
        ahead = _learn(model.recurrent[0], steps, traces[0], wanted[:, :STATE])
        behind = _learn(model.recurrent[1], steps[::-1], traces[1], wanted[::-1, STATE:])
        output = np.c_[np.einsum("tlb,tsb->ls", error, states, optimize=True), error.sum(axis=(0, 2))]
        rate = RATE * min(1, step / 20) * (1 - step / (STEPS + 1))
        for part, m, s, slope in zip(parts, mean, square, (np.stack([ahead[0], behind[0]]), np.stack([ahead[1], behind[1]]), output), strict=True):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope ** 2 - s)
            part -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return model


def _identify(batches: Iterator[pa.RecordBatch], model: LanguageModel, keep: list[str]) -> Iterator[pa.RecordBatch]:
    names = np.array(model.languages, object)
    for batch in batches:
        for piece in pieces(batch, "text"):
            windows, owner = _windows(*text_bytes(piece.column("text")))
            total = np.zeros((len(names), piece.num_rows))
            letters = np.bincount(owner, LETTERS[windows].sum(axis=1), piece.num_rows)
            for k in range(0, len(windows), SIDE_BY_SIDE):
                steps = np.ascontiguousarray(windows[k:k + SIDE_BY_SIDE].T).astype(np.intp)
                odds = _probabilities(model, steps)[1]
                odds *= LETTERS[steps][:, None]
                for language, part in zip(total, odds.sum(axis=0), strict=True):
                    language += np.bincount(owner[k:k + SIDE_BY_SIDE], part, piece.num_rows)
            known = piece.column("_letters").to_numpy(zero_copy_only=False)
            best = total.argmax(axis=0)
            score = np.where(known, total.max(axis=0) / np.maximum(letters, 1), 0.0)
            found = pa.StructArray.from_arrays(
                [pa.array(np.where(known, names[best], UNKNOWN), pa.string()), pa.array(np.minimum(score, 1.0))], ["lang_pred", "score"])
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in keep), found], [*keep, "_language"])
