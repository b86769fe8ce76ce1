"""Exact substring deduplication with longest previous factors.

The longest previous factor of a position is the longest string from there on that also
starts at an earlier place.  In suffix order, that place is the nearest one before or
after the position that is smaller, that is, further ahead in the text.  A factor of at
least ``window`` bytes is a copy, and the place it was found at is its original.
Suffixes are ordered by their first ``window`` bytes, and equal ones stay in text order,
so a position's copy always finds the one just before it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recwright.llm.flat import ranges
from recwright.llm.repeats import MOST_VARIANTS, repeated_spans, row_key, runs_of, without

ANCHOR_BYTES = 40


def _ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ordered = keys[order]
    rank = np.empty(len(keys), np.uint32)
    rank[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]], dtype=np.uint32)
    return rank


def _joined(rank: np.ndarray, starts: np.ndarray, steps: list[int], bits: int) -> np.ndarray:
    """One key from the ranks at several distances from each start; past the end of the data they are 0."""
    padded = np.r_[rank, np.zeros(max(steps), np.uint32)].astype(np.uint64)
    keys = np.zeros(len(starts), np.uint64)
    for step in steps:
        keys <<= np.uint64(bits)
        keys |= padded[starts + step]
    return keys


def prefix_order(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Keys that sort the starts by the ``length`` bytes from there on, and the ranks that led to them.

    The ranks of short strings make those of longer ones, two or three at a time, as many as
    fit one key.  They come as (size, ranks), for all positions.
    """
    keys = np.zeros(len(data), np.uint64)
    for k in range(min(8, length, len(data))):
        keys[: len(data) - k] |= data[k:].astype(np.uint64) << np.uint64(56 - 8 * k)
    size = min(8, length)
    levels = [(n, (keys >> np.uint64(64 - 8 * n)).astype(np.uint32)) for n in (1, 2, 4) if n < size]
    levels.append((size, _ranks(keys)))
    bits = max(21, len(data).bit_length())
    ways = 64 // bits
    everywhere = np.arange(len(data))
    while size * ways <= length:
        levels.append((size * ways, _ranks(_joined(levels[-1][1], everywhere, [k * size for k in range(ways)], bits))))
        size *= ways
    return _joined(levels[-1][1], starts, [min(k * size, length - size) for k in range(ways)], bits), levels


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """The index of the last smaller value before each, or -1."""
    at = np.arange(-1, len(values) - 1)
    left = np.arange(1, len(values))
    while len(left):
        left = left[at[left] >= 0]
        left = left[values[at[left]] > values[left]]
        at[left] = at[at[left]]  # all between a value and its candidate are larger
    return at


def previous_factors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(source, size) of the longest previous factor of each start, of at most ``length`` bytes.

    ``source`` is an index into ``starts``, or -1.
    """
    keys, levels = prefix_order(data, starts, length)
    order = np.argsort(keys, kind="stable")
    source, size = np.full(len(starts), -1), np.zeros(len(starts), np.int64)
    for there in (order, order[::-1]):
        near = nearest_smaller(there)
        open_ = (near >= 0) & (size[there] < length)
        here, near = there[open_], there[near[open_]]
        shared = np.where(keys[here] == keys[near], length, 0)
        part = np.flatnonzero(shared == 0)
        a, b, known = starts[here[part]], starts[near[part]], np.zeros(len(part), np.int64)
        for step, ranks in reversed(levels):
            for _ in range(2):  # up to three of a size make the next
                known += step * (ranks[a + known] == ranks[b + known])
        shared[part] = known
        longer = shared > size[here]
        source[here[longer]], size[here[longer]] = near[longer], shared[longer]
    return source, size


def match_suffixes(data: np.ndarray, first: np.ndarray, window: int, keep_first: bool):
    """(section, start, end) of the bytes in factors of at least ``window`` bytes.

    The places where these factors were found are covered too, unless ``keep_first`` is set.
    """
    starts = ranges(first[:-1], np.diff(first) - window + 1)
    source, size = previous_factors(data, starts, window)
    found = size >= window
    if not keep_first:
        found[source[found]] = True
    at = starts[found]
    text, start, last = runs_of(at, np.searchsorted(first, at, "right") - 1)
    return text, start, last + window


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 400,
                          keep_first: bool = True, most_variants: int = MOST_VARIANTS) -> DataFrame:
    """Every document with the bytes that repeat elsewhere cut out.

    A byte goes if a ``window``-byte string over it also starts at another place, in
    the same document or another.  With ``keep_first``, the copy in the document with
    the smallest id (and there the first) stays.  The columns ``kept`` (binary: a cut
    can split a character), ``n_bytes``, ``n_removed`` and ``n_spans`` are added, and
    replace input columns of these names.  A null text counts as empty and is kept
    empty.  Rows with equal id and text are copies of each other, but one place for
    ``keep_first``, which then keeps them all.
    """
    spans = repeated_spans(docs, id_col, text_col, "bytes", window, min(ANCHOR_BYTES, window), match_suffixes,
                           keep_first, most_variants)
    return cut_out(docs, spans, id_col, text_col, "bytes", "n_bytes")


def cut_out(docs: DataFrame, spans: DataFrame, id_col: str, text_col: str, unit: str, count_name: str) -> DataFrame:
    """``docs`` with the spans of each row removed from its text, as ``kept``, and the counts."""
    added = ["kept", count_name, "n_removed", "n_spans"]
    packed = docs.select(F.struct(*[c for c in docs.columns if c not in added]).alias("doc"),
                         F.col(text_col).cast("binary").alias("text"), row_key(id_col, text_col).alias("row"))
    cut = packed.join(spans, "row", "left").select("doc", without("text", "spans", unit).alias("cut"))
    return cut.select("doc.*", F.col("cut.kept").alias("kept"), F.col("cut.units").alias(count_name),
                      F.col("cut.removed").alias("n_removed"), F.col("cut.runs").alias("n_spans"))
