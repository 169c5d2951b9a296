"""Byte-wise word splitting against regular expressions."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies as st

from adtally.llm.words import ALPHANUMERIC, NOT_SPACE, pieces, split_words

LOWER = {k: k + 32 for k in range(65, 91)}
PATTERNS = ((ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), (NOT_SPACE, r"[^\x20\x09-\x0D]+"))


@settings(deadline=None)
@given(st.lists(st.none() | st.text(st.sampled_from("aB9é漢 \n\t.@[{~\x7f "), max_size=30), max_size=8))
def test_words_equal_regular_expressions(texts):
    for word_bytes, pattern in PATTERNS:
        words = split_words(pa.array(texts, pa.string()), word_bytes)
        expected = [re.findall(pattern, (text or "").translate(LOWER)) for text in texts]
        assert np.diff(words.first).tolist() == [len(row) for row in expected]
        flat = [word.encode() for row in expected for word in row]
        assert [bytes(words.data[a:b]) for a, b in zip(words.start, words.end)] == flat
        assert len(set(words.hashes().tolist())) == len(set(flat))


def test_pieces_cover_a_batch_in_order():
    batch = pa.record_batch({"text": pa.array(["a" * 5, None, "b" * 100, "", "c"])})
    cut = list(pieces(batch, "text", max_bytes=10, max_rows=2))
    assert pa.Table.from_batches(cut).combine_chunks().to_batches()[0].equals(batch)
    assert all(piece.num_rows <= 2 for piece in cut)
