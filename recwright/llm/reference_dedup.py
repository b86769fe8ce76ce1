"""Substring deduplication by relative Lempel-Ziv parsing.

The corpus is its own reference: the sections around equal anchors form a block,
indexed by the windows they hold.  Each section is factored greedily against its
block.  A factor starts at the next position whose window the index has elsewhere
and runs as far as the two texts agree.  The following factor may begin inside the
last window of the one before, so repeats that meet at a boundary are not missed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from recwright.llm.flat import RangeHash, ranges
from recwright.llm.repeats import MOST_VARIANTS, repeated_spans
from recwright.llm.suffix_dedup import cut_out

ANCHOR_WORDS = 8


def factor_sections(words: np.ndarray, first: np.ndarray, window: int, keep_first: bool):
    """(section, start, end) of all factors of at least ``window`` words."""
    hashed = RangeHash(words)
    at = ranges(first[:-1], np.diff(first) - window + 1)
    hashes = hashed.of(at, at + window)
    order = np.argsort(hashes, kind="stable")
    new = np.r_[True, hashes[order[1:]] != hashes[order[:-1]]]
    heads = np.flatnonzero(new)
    size = np.diff(np.r_[heads, len(order)])
    source = np.full(len(words) + 1, -1)
    source[at[order]] = np.repeat(at[order[heads]], size)
    twice = size > 1
    source[at[order[heads]]] = -1 if keep_first else np.where(twice, at[order[np.where(twice, heads + 1, heads)]], -1)
    following = np.where(source >= 0, np.arange(len(source)), len(words))
    following = np.minimum.accumulate(following[::-1])[::-1]

    found = [np.zeros((3, 0), np.int64)]
    text, position = np.arange(len(first) - 1), first[:-1]
    while len(text):
        position = following[np.minimum(position, len(words))]
        inside = position < first[text + 1]
        text, position = text[inside], position[inside]
        other = source[position]
        most = np.minimum(first[text + 1] - position, first[np.searchsorted(first, other, "right")] - other)
        least = np.full(len(text), window)
        while (open_ := least < most).any():  # the longest agreement, by bisection
            middle = (least + most + 1) // 2
            agree = hashed.of(position, position + middle) == hashed.of(other, other + middle)
            least, most = np.where(open_ & agree, middle, least), np.where(open_ & ~agree, middle - 1, most)
        found.append(np.stack([text, position, position + least]))
        position = position + least - window + 1
    return np.concatenate(found, axis=1)


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35,
                          most_variants: int = MOST_VARIANTS) -> DataFrame:
    """Every document without the words that repeat elsewhere.

    A word goes if ``window`` consecutive words over it also start at another place,
    in the same document or another.  All copies go.  Words are runs of characters
    other than space and \\t to \\r.  The columns ``kept`` (binary UTF-8), ``n_words``,
    ``n_removed`` and ``n_spans`` are added, and replace input columns of these names.
    ``kept`` joins the remaining words by one space where words were removed, and is
    the text itself elsewhere.  A null text counts as empty.  Repeated rows are copies
    of each other.
    """
    spans = repeated_spans(docs, id_col, text_col, "words", window, min(ANCHOR_WORDS, window), factor_sections,
                           most_variants=most_variants)
    return cut_out(docs, spans, id_col, text_col, "words", "n_words")
