"""Landed text lines: tokens and token counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.buckets import utc_day
from adtally.functions.tokens import split_tokens


def tokens(lines: DataFrame) -> DataFrame:
    """One row per token: file_name, line_no, 1-based pos, word."""
    return lines.select("file_name", "line_no",
                        F.posexplode(split_tokens("value")).alias("pos", "word")
                        ).select("file_name", "line_no", (F.col("pos") + 1).cast("int").alias("pos"),
                                 "word")


def word_counts_by(lines: DataFrame, *keys: Column | str) -> DataFrame:
    """Token occurrences grouped by ``keys`` (names or aliased columns) and token.

    Partial aggregation before the shuffle collapses frequent tokens (the empty
    token, stop words) in every task.
    """
    words = lines.select(*keys, F.explode(split_tokens("value")).alias("word"))
    return words.groupBy(*words.columns).agg(F.count(F.lit(1)).alias("n"))


def word_counts(lines: DataFrame) -> DataFrame:
    return word_counts_by(lines)


def word_counts_by_day(lines: DataFrame) -> DataFrame:
    return word_counts_by(lines, utc_day("landed_ts").alias("day"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ties by token in code-point order.

    ``k`` is the feature here (a top-k report).  Sort-plus-limit plans as a
    take-ordered step: every task keeps its own top k, so only k rows per task
    reach the final merge; ranks are then numbered over those k rows.
    """
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("word"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")


def vocabulary_by_day(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per landing day: exact line count and approximate distinct tokens.

    ``approx_count_distinct`` merges HyperLogLog++ sketches across tasks; rsd=0.01
    keeps each estimate well inside 5 %.  A line with no tokens still counts as a
    line (``posexplode_outer`` keeps it with a null token).
    """
    exploded = lines.select(utc_day("landed_ts").alias("day"),
                            F.posexplode_outer(split_tokens("value")).alias("pos", "word"))
    first_of_line = F.col("pos").isNull() | (F.col("pos") == 0)
    return exploded.groupBy("day").agg(
        F.count_if(first_of_line).alias("lines"),
        F.approx_count_distinct("word", rsd).alias("distinct_words"))
