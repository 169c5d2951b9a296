"""Bounded labelled samples for the classifiers that are trained on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column, size: int) -> DataFrame:
    """At most ``size`` labelled documents, ``doc_id, text, label``, to learn from.

    They are the first in order of a hash of their id, among the rows of ``labels`` for which
    ``learn_from`` (on doc_id) holds.  Copies of a text would weigh its words more than they tell,
    so each text counts once.
    """
    rows = labels.where(F.col(label).isin(0, 1) & learn_from) \
        .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(label).cast("int").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    # At most ``size`` rows of two numbers, so one side always fits in memory.
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .join(F.broadcast(rows), "doc_id").groupBy("text").agg(F.min(F.struct("doc_id", "label")).alias("first")) \
        .select("first.doc_id", "text", "first.label")
