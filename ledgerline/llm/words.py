"""Words and word windows of many texts at once, as numpy arrays over one byte buffer.

Texts arrive as an Arrow binary column, whose values lie side by side in one buffer. Finding the
words and hashing every window of k words then takes a few array operations per batch instead of
a Python loop over words. Batches are cut into runs of rows of about ``RUN_BYTES``, so memory
depends on that bound, or on the longest single text where it is longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RUN_BYTES = 2 << 20
WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

BYTE_FACTOR = np.uint64(0x9E3779B97F4A7C15)
WORD_FACTOR = np.uint64(0xD1342543DE82EF95)
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """64-bit values scrambled so that nearby inputs share no pattern."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def ranges_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, factor: np.uint64) -> np.ndarray:
    """A hash of each range ``values[start:end]`` that depends on its content alone.

    The sum of value * factor^position is taken from prefix sums and divided by factor^start,
    which has an inverse because the factor is odd; everything is modulo 2^64.
    """
    n = len(values)
    inverse = np.uint64(pow(int(factor), -1, 1 << 64))
    powers = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, factor, np.uint64)]))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[:n], dtype=np.uint64)])
    powers = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, inverse, np.uint64)]))
    return mixed((sums[ends] - sums[starts]) * powers[starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of consecutive texts: ``data[starts[i]:ends[i]]``; row r has words first[r]..first[r+1]."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        inside = ~WHITE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        left = np.concatenate([[False], inside[:-1]]) if len(data) else inside
        right = np.concatenate([inside[1:], [False]]) if len(data) else inside
        self.starts = np.flatnonzero(inside & (~left | edge[:-1]))
        self.ends = np.flatnonzero(inside & (~right | edge[1:])) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return ranges_hash(BYTE_VALUES[self.data], self.starts, self.ends, BYTE_FACTOR)

    def windows(self, size: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first word, row, hash) of every run of ``size`` words within one text."""
        hashes = self.hashes() if hashes is None else hashes
        rows = np.repeat(np.arange(len(self.first) - 1), self.counts())
        at = np.arange(len(hashes))
        at = at[at + size <= self.first[1:][rows]]
        return at, rows[at], ranges_hash(hashes, at, at + size, WORD_FACTOR)


def runs(column: pa.Array | pa.ChunkedArray, limit: int = RUN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of rows of a binary column; null counts as empty."""
    base = 0
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        part = part.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, np.int64)[part.offset : part.offset + len(part) + 1] if len(part) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        low = 0
        while low < len(part):
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
            yield base + low, base + high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
            low = high
        base += len(part)
