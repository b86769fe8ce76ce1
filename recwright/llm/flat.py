"""Vectorized work on the texts of an Arrow batch.

A batch of texts is one byte buffer plus offsets.  Splitting words and hashing
words, grams and windows are then a few NumPy passes over that buffer, whatever
the number or length of the texts.  Hashes are polynomials modulo 2^64 over
randomly drawn symbol values, so equal content gives equal hashes in any task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts of a batch are processed in runs of about this many bytes, which bounds a task's memory.
RUN_BYTES = 1 << 20
# Where each different word of a run is worked on once, longer runs save work.
WORD_RUN = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# An odd multiplier and its inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(n: int, held: dict[str, np.ndarray] = {}) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the multiplier and of its inverse, kept for later batches."""
    if not held or len(held["up"]) < n:
        size = max(n, RUN_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            values = np.full(size, base, np.uint64)
            values[0] = 1
            held[name] = np.cumprod(values, dtype=np.uint64)
    return held["up"][:n], held["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class RangeHash:
    """Hashes of any ranges of a sequence of bytes or 64-bit symbols, after one pass over it."""

    def __init__(self, symbols: np.ndarray):
        if symbols.dtype == np.uint8:
            symbols = _BYTE_VALUES[symbols]
        up, self._down = _powers(len(symbols) + 1)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * up[:-1], dtype=np.uint64, out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def grams(self, n: int) -> np.ndarray:
        """The hash of the ``n`` symbols from each position on."""
        count = max(0, len(self._sums) - n)
        return mix((self._sums[n:] - self._sums[:count]) * self._down[:count])


def runs(batches: Iterator[pa.RecordBatch], column: str, limit: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` again, cut so that each part has about ``limit`` bytes of ``column``.

    A longer text makes a part of its own; it is never cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_buffer(batch.column(column))[1][1:]
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the n + 1 offsets of the texts in them; null is empty."""
    kind = pa.large_binary()
    texts = texts.cast(kind) if texts.type != kind else texts
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if data is None or not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a batch: maximal runs of bytes other than space and \\t to \\r.

    ``start`` and ``end`` are byte positions in the buffer, ``hash`` identifies the
    word, and ``first`` has the n + 1 offsets of the texts in the list of words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        inside = np.zeros(len(data) + 2, bool)
        np.logical_not(_SPACE[data], out=inside[1:-1])
        opens = inside[1:] & ~inside[:-1]
        closes = inside[:-1] & ~inside[1:]
        # a text that ends in a word directly before one that begins with a word
        cuts = offsets[1:-1]
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        opens[cuts] = closes[cuts] = True
        self.start, self.end = np.flatnonzero(opens), np.flatnonzero(closes)
        self.first = np.searchsorted(self.start, offsets)
        self.hash = RangeHash(data).of(self.start, self.end)


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    total = int(length.sum())
    before = np.cumsum(length) - length
    return np.arange(total) + np.repeat(start - before, length)
