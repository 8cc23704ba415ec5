"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of bytes other than space and the control characters 9 to 13
(`[^\\x20\\x09-\\x0D]+`). Texts stay in Arrow's buffers; nothing here loops over
words in Python.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes, to bound memory.
SLICE_BYTES = 4 << 20
#: The same where a step holds many values for each word, and gains nothing from seeing more texts at once.
SMALL_SLICE = 1 << 20
#: Longer words are hashed one by one.
LONG_WORD = 1024

_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(32)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each begins (null: empty)."""
    column = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about `limit` bytes of text, in order; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.concatenate([[0], np.cumsum(sizes)])[:-1] // limit
    edges = np.flatnonzero(np.diff(part)) + 1
    yield from zip([0, *edges], [*edges, len(texts)]) if len(texts) else []


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; others stay."""
    return data | (((data >= 65) & (data <= 90)).view(np.uint8) << 5)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of the first word of each text."""
    word = (data != 32) & ((data < 9) | (data > 13))
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    heads, tails = offsets[:-1][offsets[:-1] < len(data)], offsets[1:][offsets[1:] > 0] - 1
    starts[heads], ends[tails] = word[heads], word[tails]
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    lanes = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    length = ends - starts
    out = mix((lanes[starts] & _KEEP[np.minimum(length, 8)]) + length.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    rows, at = np.flatnonzero((length > 8) & (length <= LONG_WORD)), 8
    while len(rows):
        lane = lanes[starts[rows] + at] & _KEEP[np.minimum(length[rows] - at, 8)]
        out[rows] = mix(out[rows] * np.uint64(3) + lane)
        at += 8
        rows = rows[length[rows] > at]
    for row in np.flatnonzero(length > LONG_WORD):
        digest = hashlib.blake2b(data[starts[row]:ends[row]].tobytes(), digest_size=8).digest()
        out[row] = int.from_bytes(digest, "little")
    return out


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` consecutive words; the order of words counts."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += words[k:k + n]
    return mix(out)
