"""Vectorised hashing of words and word windows over Arrow text columns.

Words are runs of bytes other than space and the ASCII controls 9 to 13. All
hashes are Rabin-Karp polynomials modulo 2**64, taken from prefix sums, so a
whole batch of texts is hashed in a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15  # odd, so powers can be inverted modulo 2**64
SPACES = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 2 << 20


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def _is_space() -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(SPACES)] = True
    return table


_POWERS: list[np.ndarray] = [np.empty(0, np.uint64)] * 2


def _powers(count: int) -> list[np.ndarray]:
    """The first powers of BASE and of its inverse, at least ``count`` of each; a longer table replaces a shorter one."""
    if len(_POWERS[0]) < count:
        for i, x in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            values = np.full(-(-count // (1 << 20)) << 20, x, dtype=np.uint64)
            values[0] = 1
            _POWERS[i] = np.multiply.accumulate(values)
    return _POWERS


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits look independent (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def slice_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each slice ``values[start:end]`` from one prefix sum."""
    power, inverse = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def text_chunks(table: pa.RecordBatch | pa.Table, column: str, limit: int = CHUNK_BYTES) -> Iterator:
    """Consecutive slices of whole rows with about ``limit`` text bytes each; a longer text stands alone."""
    size = pc.fill_null(pc.binary_length(table.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total = np.cumsum(size)
    start = 0
    while start < table.num_rows:
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield table.slice(start, end - start)
        start = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, offsets)``: the hashes of all words in order, and where each text's words begin
    (one more offset than texts). A null text has no words."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if bounds[-1] == bounds[0]:
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    data = np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]]
    bounds = bounds - bounds[0]
    word = ~_is_space()[data]
    edge = np.zeros(len(data) + 1, dtype=bool)  # a word never runs over from one text into the next
    edge[bounds] = True
    starts = word.copy()
    starts[1:] &= ~word[:-1] | edge[1:-1]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return slice_hashes(_byte_values()[data], starts, ends), np.searchsorted(starts, bounds)


def window_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, starts)`` of every run of ``width`` words inside one text; ``starts`` index ``words``."""
    last = np.repeat(offsets[1:], np.diff(offsets)) - width
    starts = np.flatnonzero(np.arange(len(words)) <= last)
    return slice_hashes(words, starts, starts + width), starts
