"""Made-up documents for the corpus operators."""

from __future__ import annotations

import random

SYLLABLES = {"north": "ka lo mi tur ven sha".split(), "south": "zè ñu pol gri öth exa".split()}


def prose(lang: str, words: int, seed: int) -> str:
    """Invented text of one of two languages."""
    rand = random.Random(f"{lang}{seed}")
    return " ".join("".join(rand.choices(SYLLABLES[lang], k=rand.randint(1, 4))) for _ in range(words))


#: Null, empty, blank, letterless, very long, repeated and one-word texts.
ODD_TEXTS = [None, "", " \n\t ", "12 34 !!", prose("north", 20000, 1), "ka lo", "ka lo", "ka", "Ünï ©ode <|endoftext|>\x00 x"]


def documents(spark, texts, first=0):
    """Rows in the shape of the documents table, with columns whose names operators use inside."""
    return spark.createDataFrame(
        [(first + k, text, f"s{k % 3}" if k % 5 else None, None, k) for k, text in enumerate(texts)],
        "doc_id long, text string, source string, lang string, row int") \
        .selectExpr("*", "'x' as node", "1.5 as score", "0 as shard", "'y' as size", "1 as label", "'z' as words")
