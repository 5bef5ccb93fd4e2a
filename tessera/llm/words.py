"""Whole columns of texts as arrays of word and shingle hashes.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return, with A-Z
in lower case. All work is on the bytes of an Arrow column, so that no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = np.ones((2, 1), np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts of a binary column in order, about ``limit`` bytes at a time: bytes, and where each text begins.

    Offsets have one more entry than there are texts. A null is an empty text; a text is never split.
    """
    column = column.fill_null(b"").cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
        yield data[bounds[start] : bounds[end]], bounds[start : end + 1] - bounds[start]
        start = end


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a slice, and the index of each text's first word (one more entry than texts)."""
    global _powers
    if _powers.shape[1] < len(data) + 1:
        size = max(len(data) + 1, SLICE_BYTES)
        steps = np.ones((2, size), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _BASE_INVERSE
        _powers = np.cumprod(steps, axis=1)
    inside = (data != 32) & ((data < 9) | (data > 13))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    ends_before = inside.copy()  # the last byte of each word
    ends_before[:-1] &= ~inside[1:] | begins[1:]
    ends = np.flatnonzero(ends_before) + 1
    lower = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * _powers[0, : len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers[1][starts]), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``width`` words, as sorted 64-bit hashes.

    A text of fewer words has one shingle, its whole sequence; a text without words has none.
    """
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for data, offsets in slices(column):
        words, first = hashed_words(data, offsets)
        for a, b in zip(first[:-1], first[1:], strict=True):
            own, n = words[a:b], min(width, b - a)
            if not n:
                yield own
                continue
            total = np.full(b - a - n + 1, n, np.uint64)
            for k in range(n):
                total += own[k : b - a - n + 1 + k] * factors[k]
            yield np.unique(mix(total))
