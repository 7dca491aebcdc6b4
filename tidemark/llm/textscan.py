"""Vectorised helpers over the bytes of many texts at once.

A task looks at one batch of texts as a single byte array.  Words are found
from a table of 256 flags, and a prefix sum of a polynomial over the bytes
gives the 64-bit hash of any stretch in constant time, so neither words nor
windows become Python objects.
"""

from __future__ import annotations

import ctypes
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
BLANKS = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used alone."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(base: np.uint64, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, kept for the next batch."""
    have = _powers.get(int(base))
    if have is None or len(have) < size:
        steps = np.full(max(size, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[int(base)] = np.multiply.accumulate(steps)
    return have[:size]


class Rolling:
    """Hashes of any stretch [start, end) of a sequence of values."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _power(BASE, len(values)), out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _power(INVERSE, len(self.sums))[start])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every stretch of the given size."""
        found = len(self.sums) - size
        if found <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self.sums[size:] - self.sums[:-size]) * _power(INVERSE, found))


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, with the offsets that part them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = pa.large_binary() if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else pa.large_string()
    column = column.cast(kind).fill_null(b"" if kind == pa.large_binary() else "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, dtype=np.uint8)
    return data, offsets - offsets[0]


def byte_hashes(data: np.ndarray) -> Rolling:
    return Rolling(_BYTE_VALUES[data])


class Words:
    """The words of many texts: where they start and end, their text and their hash."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, parts: np.ndarray = BLANKS):
        inside = ~parts[data]
        first = np.zeros(len(data) + 1, dtype=bool)
        first[offsets] = True
        before = np.concatenate(([False], inside[:-1])) if len(data) else inside
        after = np.concatenate((inside[1:], [False])) if len(data) else inside
        self.starts = np.flatnonzero(inside & (~before | first[:-1]))
        self.ends = np.flatnonzero(inside & (~after | first[1:])) + 1
        self.text = np.searchsorted(offsets[1:], self.starts, side="right")
        self.counts = np.bincount(self.text, minlength=len(offsets) - 1)
        self.offsets = np.concatenate(([0], np.cumsum(self.counts)))
        self.hashes = byte_hashes(data)(self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every run of so many words within one text."""
        hashes = Rolling(self.hashes).windows(size)
        starts = np.flatnonzero(self.text[:len(hashes)] == self.text[size - 1:]) if len(hashes) else np.zeros(0, dtype=np.int64)
        return starts, hashes[starts]


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of so many items lie in a window of the given size at one of the (distinct) starts."""
    edges = np.zeros(total + size + 1, dtype=np.int32)
    edges[starts] += 1
    edges[starts + size] -= 1
    return np.cumsum(edges)[:total] > 0


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of set flags."""
    steps = np.diff(np.concatenate(([0], flags.astype(np.int8), [0])))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def contains(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which wanted values are among the sorted ones."""
    if not len(sorted_values):
        return np.zeros(len(wanted), dtype=bool)
    at = np.searchsorted(sorted_values, wanted)
    return sorted_values[np.minimum(at, len(sorted_values) - 1)] == wanted


@lru_cache(maxsize=1)
def word_table() -> np.ndarray:
    """Bytes that part words made of letters and digits; bytes beyond ASCII belong to words."""
    keep = np.zeros(256, dtype=bool)
    keep[48:58] = keep[97:123] = keep[128:] = True
    return ~keep


def release_memory() -> None:
    """Give back to the system what earlier tasks of this worker process have freed."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def pieces(batches, column: str = "text", size: int = 2 << 20):
    """Record batches cut so that the texts of each take about so many bytes; a text is never cut."""
    release_memory()
    for batch in batches:
        ends = np.cumsum(pa.compute.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(batch):
            done = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, end - start)
            start = end
