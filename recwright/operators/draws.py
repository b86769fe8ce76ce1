"""Negative draws over NumPy arrays, for use inside tasks.

A draw depends only on the key of its case and on a salt.  So a pass that plans which items a
block needs and a later pass that trains on them get the same negatives without storing them.
"""

from __future__ import annotations

import numpy as np


def mix(keys: np.ndarray, salt: int) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit keys and a salt."""
    h = keys.astype(np.uint64) + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(31))


def distinct_ranks(keys: np.ndarray, pool: np.ndarray, n: int, salt: int) -> np.ndarray:
    """Per key up to ``n`` distinct uniform numbers below its ``pool`` (Floyd's algorithm).

    A pool of ``n`` or fewer is taken whole; the places left over hold -1.
    """
    out = np.full((len(keys), n), -1, np.int64)
    take = np.minimum(pool, n)
    for i in range(n):
        live = np.flatnonzero(take > i)
        last = pool[live] - take[live] + i
        drawn = (mix(keys[live], salt * 1009 + i) % (last + 1).astype(np.uint64)).astype(np.int64)
        again = (out[live, :i] == drawn[:, None]).any(1)
        out[live, i] = np.where(again, last, drawn)
    return out


def any_ranks(keys: np.ndarray, pool: np.ndarray, n: int, salt: int) -> np.ndarray:
    """Per key ``n`` independent uniform numbers below its ``pool``, or -1 if that is empty."""
    drawn = np.stack([mix(keys, salt * 1009 + i) % np.maximum(pool, 1).astype(np.uint64) for i in range(n)], axis=1)
    return np.where(pool[:, None] > 0, drawn.astype(np.int64), -1)


def unseen_items(keys: np.ndarray, owner: np.ndarray, seen: np.ndarray, offsets: np.ndarray, n_items: int, n: int,
                 salt: int, ranks_of=distinct_ranks) -> np.ndarray:
    """Per key up to ``n`` items of ``0..n_items - 1`` that its owner has not seen, else -1.

    The ascending seen items of owner ``o`` are ``seen[offsets[o]:offsets[o + 1]]``.  ``ranks_of``
    chooses among the unseen ones; they are distinct by default.
    """
    length = np.diff(offsets)
    ranks = ranks_of(keys, n_items - length[owner], n, salt)
    # the r-th unseen item is r plus the number of seen items i-th in order with seen - i <= r
    whose = np.repeat(np.arange(len(length)), length)
    shifted = seen - (np.arange(len(seen)) - offsets[whose]) + whose * n_items
    below = np.searchsorted(shifted, ranks + (owner * n_items)[:, None], "right") - offsets[owner][:, None]
    return np.where(ranks < 0, -1, ranks + below)
