"""Trained operators on documents that were not learned from, and exact token counts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from made_up import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adtally.llm import language_id, quality, toxicity
from adtally.llm.token_counts import count_tokens


def learned():
    return F.col("doc_id") % 4 != 0


def labels(spark, rows):
    return spark.createDataFrame([*rows, (None, 1, 1), (10**9, None, None)], "doc_id long, quality int, toxic int")


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rand = random.Random(4)
    texts = ODD_TEXTS + ["".join(rand.choices("ab Zé'sß漢字² \t\n\r\x1c\x85\xa0　<|endoftext|>'re!?_-😀", k=50)) for _ in range(300)] \
        + ["a<|endoftext|> b", "The quick brown fox isn't here.  It's gone"]
    rows = sorted(count_tokens(documents(spark, texts), path).collect())
    encoded = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [tuple(r) for r in rows] == [(k, len((t or "").encode()), len(e.ids)) for k, (t, e) in enumerate(zip(texts, encoded))]


def test_languages(spark):
    texts = [prose(("north", "south")[k % 2], 3 + k % 40, k) for k in range(300)] + ODD_TEXTS
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") < 300, F.when(F.col("doc_id") % 2 == 0, "n").otherwise("s")))
    model = language_id.fit_languages(docs, F.col("doc_id") % 5 != 0)
    found = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    held_out = range(0, 300, 5)
    assert np.mean([found[k].lang_pred == "ns"[k % 2] for k in held_out]) > 0.95
    assert [found[300 + k].lang_pred for k in range(5)] == ["und"] * 4 + ["n"]
    assert all(0 <= r.score <= 1 for r in found.values()) and len(found) == len(texts)
    kept = language_id.with_language(docs, model)
    assert kept.columns == [*docs.columns, "_language"] and kept.where("_language.lang_pred = 'und'").count() == 4
    assert language_id.fit_languages(docs.limit(0), F.lit(True)) is None
    assert language_id.identify_languages(docs, None).where("lang_pred = 'und'").count() == len(texts)


def test_backpropagation_matches_finite_differences():
    random = np.random.default_rng(1)
    model = language_id.LanguageModel(["a", "b"], *(random.normal(0, 0.5, shape) for shape in (
        (2, 3 * language_id.STATE, 256), (2, 3 * language_id.STATE, language_id.STATE), (2, 2 * language_id.STATE + 1))))
    steps, weight = random.integers(97, 100, (6, 3)), random.normal(size=(6, language_id.STATE, 3))
    loss = lambda: float((language_id._read(model.inputs[0], model.recurrent[0], steps) * weight).sum())
    trace: list = []
    language_id._read(model.inputs[0], model.recurrent[0], steps, trace)
    slopes = language_id._learn(model.recurrent[0], steps, trace, weight)
    for part, slope, places in ((model.inputs[0], slopes[0], [(0, 97), (9, 98), (20, 99)]), (model.recurrent[0], slopes[1], [(0, 1), (10, 2), (23, 7)])):
        for at in places:
            part[at] += 0.01
            above = loss()
            part[at] -= 0.02
            below = loss()
            part[at] += 0.01
            assert slope[at] == pytest.approx((above - below) / 0.02, abs=2e-2)


def test_quality(spark):
    good = [prose("north", 20 + k % 60, k) + "." for k in range(200)]
    bad = [" ".join(["BUY", "NOW!!"] * (10 + k % 30)) if k % 2 else prose("north", 40, k).replace(" ", " ### ") for k in range(200)]
    docs = documents(spark, good + bad + ODD_TEXTS)
    model = quality.fit_quality(docs, labels(spark, [(k, int(k < 200), 0) for k in range(400)]), learned())
    score = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert np.mean([(score[k] >= 0.7) == (k < 200) for k in range(0, 400, 4)]) > 0.97
    assert len(score) == 400 + len(ODD_TEXTS) and all(0 <= s <= 1 for s in score.values())
    assert quality.score_quality(docs.limit(0), model).count() == 0
    assert quality.fit_quality(docs.limit(0), labels(spark, []), learned()).score(np.zeros((1, 20))) == 0.5


def test_toxicity(spark):
    rand = random.Random(8)
    texts = []
    for k in range(400):      # every third text holds a made-up insult of several words
        words = prose("north", 60, k).split()
        at = rand.randrange(50)
        texts.append(" ".join(words[:at] + (rand.choices(["grobnik", "ferpox", "zuldrat"], k=4) if k % 3 == 0 else []) + words[at:]))
    docs = documents(spark, texts + ODD_TEXTS)
    model = toxicity.fit_toxic_words(docs, labels(spark, [(k, 1, int(k % 3 == 0)) for k in range(400)]), learned())
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([(rows[k].score >= 0.5) == (k % 3 == 0) for k in range(0, 400, 4)]) > 0.97
    passage = rows[0].passages[0]
    assert passage.words == 4 and set(texts[0].split()[passage["first"]:][:4]) <= {"grobnik", "ferpox", "zuldrat"}
    assert len(rows) == 400 + len(ODD_TEXTS) and not rows[400].passages
    nothing = toxicity.fit_toxic_words(docs.limit(0), labels(spark, []), learned())
    assert toxicity.score_toxicity(docs, nothing).where("score < 0.5").count() == len(rows)


def test_segments_equal_recursive_search():
    def best(scores, first):
        """The highest sum, shortest first, and so on to its left and right."""
        spans = [(sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        if not spans or max(spans)[0] <= 0:
            return []
        total, _, a, b = max(spans, key=lambda s: (round(s[0], 9), s[1]))
        return best(scores[:a], first) + [(round(total, 6), first + a, first + b - 1)] + best(scores[b:], first + b)
    rand = random.Random(2)
    for _ in range(200):
        scores = [rand.choice([toxicity.NEUTRAL] * 4 + [0.3, 0.61, 1.17]) for _ in range(rand.randrange(1, 25))]
        at = [k for k, s in enumerate(scores) if s > 0]
        found = toxicity.segments(at, [scores[k] for k in at])
        assert [(round(s, 6), a, b) for s, a, b in found] == best(scores, 0)
