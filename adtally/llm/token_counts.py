"""Count the tokens of whole texts for a byte-level BPE vocabulary.

Most words of a text are tokens themselves.  Which vocabulary strings encode alone as one
token is settled once, before the texts are read.  A text is then cut into pre-tokens; those
found in that table count as one, and only the others are merged, each distinct one once.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from adtally.llm.words import pieces

#: How byte-level BPE cuts a text before merging.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Merged pre-tokens that a task remembers before it starts afresh.
REMEMBERED = 500_000


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens`` (both 0 for null and empty texts).

    Counts equal those of the tokenizers library without added start and end tokens,
    truncation or padding.  A special token's string inside a text counts as that token.
    Repeated rows each keep their row; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = json.load(file)
    cut = settings["pre_tokenizer"] or {}
    if settings["normalizer"] or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True):
        raise ValueError(f"{tokenizer_file}: only byte-level BPE without a normalizer is supported")
    settings |= {"truncation": None, "padding": None}
    text = json.dumps(settings)
    single = single_tokens(Tokenizer.from_str(text))
    special = [token["content"] for token in settings["added_tokens"]]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(lambda batches: _count(batches, text, single, special), "doc_id long, n_bytes long, n_tokens long")


def single_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary's strings that are one token when they are encoded alone."""
    strings = [tokenizer.decode([k], skip_special_tokens=False) for k in range(tokenizer.get_vocab_size())]
    return frozenset(s for s, e in zip(strings, tokenizer.encode_batch(strings, add_special_tokens=False), strict=True) if len(e) == 1)


@lru_cache(maxsize=1)
def _tokenizer(settings: str) -> Tokenizer:
    return Tokenizer.from_str(settings)


def _count(batches: Iterator[pa.RecordBatch], settings: str, single: frozenset[str], special: list[str]) -> Iterator[pa.RecordBatch]:
    tokenizer, split = _tokenizer(settings), regex.compile(PRE_TOKENS).findall
    merged: dict[str, int] = {}
    for batch in batches:
        for piece in pieces(batch, "text"):
            texts = [text or "" for text in piece.column("text").to_pylist()]
            parts = [Counter() if any(s in text for s in special) else Counter(split(text)) for text in texts]
            if len(merged) > REMEMBERED:
                merged.clear()
            rest = list({token for part in parts for token in part if token not in single and token not in merged})
            merged.update(zip(rest, map(len, tokenizer.encode_batch_fast(rest, add_special_tokens=False)), strict=True))
            counts = [sum(n if token in single else n * merged[token] for token, n in part.items()) if part
                      else len(tokenizer.encode(text, add_special_tokens=False)) for text, part in zip(texts, parts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array([len(text.encode()) for text in texts], pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])
