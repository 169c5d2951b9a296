"""Words of whole Arrow text columns as numpy arrays: bounds, owning row and 64-bit hashes.

Every function works on one Arrow batch inside a Spark task.  Words are runs of word bytes
of the UTF-8 text; since each byte of a non-ASCII character counts as a word byte, this
equals splitting the characters.  Nulls have no words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SEED = np.uint64(0x9E3779B97F4A7C15)
_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTES = np.arange(256)
#: ASCII digits and letters (after lower-casing) and every non-ASCII character.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
#: ASCII letters (after lower-casing) and every non-ASCII character.
LETTERS = ALPHANUMERIC & (_BYTES >= 97)
#: Everything but a space and the ASCII control characters tab to carriage return.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs get unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a text column: row ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray      # lower-cased bytes of all rows, with 8 spare bytes
    start: np.ndarray     # first byte of each word
    end: np.ndarray       # byte after each word
    first: np.ndarray     # rows + 1 word positions

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        eight = np.lib.stride_tricks.as_strided(self.data[:8].view("<u8"), (len(self.data) - 7,), (1,))
        size = self.end - self.start
        out = mix((eight[self.start] & _KEEP[np.minimum(size, 8)]) + size.astype(np.uint64) * _SEED)
        todo, at = np.flatnonzero(size > 8), 8
        while len(todo):
            left = size[todo] - at
            piece = eight[self.start[todo] + at] & _KEEP[np.minimum(left, 8)]
            out[todo] = mix(out[todo] * _MIX1 + piece)
            at += 8
            todo = todo[left > 8]
        return out


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the rows + 1 offsets into them."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, values = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if values is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(values, np.uint8)[at[0]:at[-1]], at - at[0]


def split_words(column: pa.Array, word_bytes: np.ndarray) -> Words:
    """Split the lower-cased (A-Z only) texts into runs of ``word_bytes``."""
    raw, at = text_bytes(column)
    data = np.zeros(len(raw) + 8, np.uint8)
    np.take(LOWER, raw, out=data[:len(raw)])
    inside = word_bytes[data[:len(raw)]]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    full = at[:-1][np.diff(at) > 0]       # words never run from one row into the next
    opens[full] = inside[full]
    closes[full[1:] - 1] = inside[full[1:] - 1]
    start = np.flatnonzero(opens)
    return Words(data, start, np.flatnonzero(closes) + 1, np.searchsorted(start, at))


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words, by the run's first word."""
    count = max(0, len(hashes) - n + 1)
    out = np.full(count, np.uint64(n), np.uint64)
    for k in range(n):
        out = out * _MIX2 + hashes[k:k + count]
    return mix(out)


def pieces(batch: pa.RecordBatch, text: str, max_bytes: int = 4 << 20, max_rows: int = 4096):
    """Cut an Arrow batch into slices of bounded text size, so that the arrays made from a
    slice stay small.  A single longer text is a slice of its own."""
    column = batch.column(text).cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    row = 0
    while row < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), row + max_rows, batch.num_rows)
        yield batch.slice(row, end - row)
        row = end
