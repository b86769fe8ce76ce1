"""Repeated windows of a corpus, found without comparing documents pairwise.

A window is ``window`` consecutive symbols (bytes or words) of one document.  Of
the short grams inside a window, the one with the smallest hash is its anchor.
Equal windows have equal anchors at equal places, so copies can only be found
among sections of text around equal anchors.  The steps, each a Spark shuffle:

1. every document lists its anchors with the range of windows they stand for;
2. anchors that occur once in the corpus are dropped;
3. of sections with equal text, however many, only the first and the last copy go on;
4. these go to the task of their anchor, where a matcher looks for the windows that
   each shares with the others, and what it finds in them holds for all copies;
5. an anchor with more than ``MOST_VARIANTS`` different sections is not gathered:
   its windows are counted by their hashes, which gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recwright.llm.flat import RangeHash, Words, ranges, runs, text_buffer
from recwright.session import materialize, ship_library

# More different sections around one anchor than this are matched by hash, not in one task.
MOST_VARIANTS = 8192
# Sections are matched together up to about this many bytes, and beyond it to the end of an anchor's group.
BLOCK_BYTES = 1 << 20

ANCHOR_FIELDS = "row long, doc long, gram long, content long, start int, end int, byte_from int, byte_to int"
MATCH_FIELDS = "gram long, content long, later int, from int, to int"


def symbols_of(data: np.ndarray, offsets: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts, each text's first symbol, and the byte range of each symbol."""
    if unit == "bytes":
        at = np.arange(len(data) + 1)
        return data, offsets, at[:-1], at[1:]
    words = Words(data, offsets)
    return words.hash, words.first, words.start, words.end


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, from running minima of blocks."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = n - width + 1
    return np.minimum(behind[:count], ahead[width - 1: width - 1 + count])


def anchors_of(symbols: np.ndarray, first: np.ndarray, window: int, gram: int):
    """(text, start, end, gram hash, section hash) of each anchor.

    ``start`` and ``end`` are the first and last window (inclusive) that an anchor
    stands for, counted over all texts of the batch.
    """
    none = np.zeros(0, np.int64)
    if len(symbols) < window:
        return none, none, none, none, none
    hashed = RangeHash(symbols)
    grams = hashed.grams(gram)
    low = np.uint64((1 << 31) - 1)
    at = _smallest((grams & ~low) | np.arange(len(grams), dtype=np.uint64), window - gram + 1) & low
    length = np.diff(first)
    windows = ranges(first[:-1][length >= window], length[length >= window] - window + 1)
    if not len(windows):
        return none, none, none, none, none
    at = at[windows].astype(np.int64)
    new = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    start, end, at = windows[new], windows[np.r_[new[1:], len(windows)] - 1], at[new]
    content = hashed.of(start, end + window) + (at - start).astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
    return np.searchsorted(first, start, "right") - 1, start, end, grams[at].view(np.int64), content.view(np.int64)


def _anchor_rows(unit: str, window: int, gram: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in runs(batches, "text"):
            data, offsets = text_buffer(part.column("text"))
            symbols, first, left, right = symbols_of(data, offsets, unit)
            text, start, end, grams, content = anchors_of(symbols, first, window, gram)
            if len(text):
                base = offsets[text]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row").take(pa.array(text)), part.column("doc").take(pa.array(text)), pa.array(grams),
                     pa.array(content), *(pa.array(x.astype(np.int32)) for x in (
                         start - first[text], end - first[text], left[start] - base, right[end + window - 1] - base))],
                    names=["row", "doc", "gram", "content", "start", "end", "byte_from", "byte_to"])
    return rows


def _window_rows(unit: str, window: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in runs(batches, "section"):
            symbols, first, _, _ = symbols_of(*text_buffer(part.column("section")), unit)
            count = np.diff(first) - window + 1
            text = np.repeat(np.arange(len(count)), count)
            at = ranges(first[:-1], count)
            here = (at - first[text]).astype(np.int32)
            taken = [part.column(c).take(pa.array(text)) for c in ("gram", "content", "later", "doc", "row")]
            yield pa.RecordBatch.from_arrays(
                [*taken, pa.array(here + part.column("start").to_numpy()[text]), pa.array(here),
                 pa.array(RangeHash(symbols).of(at, at + window).view(np.int64))],
                names=["gram", "content", "later", "doc", "row", "start", "from", "hash"])
    return rows


def _matched_rows(match: Callable, unit: str, window: int, keep_first: bool) -> Callable:
    """Feeds ``match`` blocks of sections that hold every anchor's group whole."""

    def of_block(block: pa.Table) -> pa.RecordBatch:
        at = np.stack([block.column(c).to_numpy(zero_copy_only=False) for c in ("gram", "row", "start", "later")])
        block = block.take(pa.array(np.flatnonzero(np.r_[True, (at[:, 1:] != at[:, :-1]).any(axis=0)])))  # repeated rows
        symbols, first, _, _ = symbols_of(*text_buffer(block.column("section").combine_chunks()), unit)
        text, start, end = match(symbols, first, window, keep_first)
        taken = block.select(["gram", "content", "later"]).take(pa.array(text)).combine_chunks()
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c.to_numpy()) for c in taken.columns), pa.array((start - first[text]).astype(np.int32)),
             pa.array((end - first[text]).astype(np.int32))], names=["gram", "content", "later", "from", "to"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in runs(batches, "section"):
            held.append(part)
            size += part.column("section").nbytes
            if size < BLOCK_BYTES:
                continue
            block = pa.Table.from_batches(held)
            grams = block.column("gram").to_numpy()
            whole = int(np.searchsorted(grams, grams[-1]))  # rows come sorted by anchor
            if whole:
                yield of_block(block.slice(0, whole))
            held = block.slice(whole).combine_chunks().to_batches()
            size = sum(x.column("section").nbytes for x in held)
        if held:
            yield of_block(pa.Table.from_batches(held))
    return rows


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row`` (id and text hashed: repeated ids stay apart), ``doc`` and ``text`` of each document."""
    return docs.select(row_key(id_col, text_col).alias("row"), F.col(id_col).cast("long").alias("doc"),
                       F.col(text_col).cast("binary").alias("text"))


def row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col))


def repeated_spans(docs: DataFrame, id_col: str, text_col: str, unit: str, window: int, gram: int,
                   match: Callable, keep_first: bool = False, most_variants: int = MOST_VARIANTS) -> DataFrame:
    """``row`` and ``spans``: the ranges of symbols that windows found elsewhere cover.

    With ``keep_first`` the copy in the document with the smallest id is not listed.
    ``match(symbols, first, window, keep_first)`` gets sections sorted by anchor and
    document, and returns (section, start, end) of covered ranges.  Documents
    without such a range have no row.  Spans may overlap.
    """
    ship_library(docs.sparkSession)
    texts = keyed(docs, id_col, text_col)
    found = materialize(texts.mapInArrow(_anchor_rows(unit, window, gram), ANCHOR_FIELDS), "anchors")
    # written first: a join straight after the count would keep a frequent anchor in one task
    twice = materialize(found.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("gram"), "repeated-grams")
    found = materialize(found.join(twice, "gram", "left_semi"), "repeated-anchors")

    # of sections with equal text, the first and the last stand for all
    place = F.struct("doc", "row", "start", "byte_from", "byte_to")
    same = found.groupBy("gram", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(place).alias("first"), F.max(place).alias("last"))
    variants = same.groupBy("gram").agg(F.count(F.lit(1)).alias("variants"))
    same = materialize(same.join(variants, "gram").filter("copies > 1 or variants > 1"), "sections")
    # a repeated row is a copy of itself, but no later place
    again = F.col("first") != F.col("last") if keep_first else F.col("copies") > 1
    shown = F.when(again, F.array("first", "last")).otherwise(F.array("first"))
    part = F.substring("text", F.col("byte_from") + 1, F.col("byte_to") - F.col("byte_from"))
    sections = (same.select("gram", "content", "variants", F.posexplode(shown).alias("later", "place"))
                .select("gram", "content", "variants", "later", "place.*").join(texts.select("row", "text"), "row")
                .select("gram", "content", "variants", "later", "doc", "row", "start", part.alias("section")))
    sections = materialize(sections, "section-texts")
    gathered = (sections.filter(F.col("variants") <= most_variants).repartition("gram")
                .sortWithinPartitions("gram", "doc", "row", "start", "later")
                .mapInArrow(_matched_rows(match, unit, window, keep_first), MATCH_FIELDS))

    windows = sections.filter(F.col("variants") > most_variants).mapInArrow(
        _window_rows(unit, window), "gram long, content long, later int, doc long, row long, start int, from int, hash long")
    at = F.struct("doc", "row", "start")
    shared = windows.groupBy("hash").agg(F.count(F.lit(1)).alias("copies"), F.min(at).alias("first")).filter("copies > 1")
    counted = windows.join(shared, "hash")
    if keep_first:
        counted = counted.filter(~at.eqNullSafe(F.col("first")))
    counted = counted.select("gram", "content", "later", "from", (F.col("from") + window).alias("to"))

    # what holds for the last copy holds for every copy but the first
    matched = gathered.unionByName(counted)
    if not keep_first:
        matched = matched.filter("later = 0")  # all copies are alike
    decided = matched.groupBy("gram", "content").agg(F.collect_list(F.struct("later", "from", "to")).alias("parts"))
    if keep_first:
        decided = decided.join(same.select("gram", "content", "first"), ["gram", "content"])
    known = found.join(materialize(decided, "matches"), ["gram", "content"])
    parts = F.col("parts")
    if keep_first:
        later = (~at.eqNullSafe(F.struct("first.doc", "first.row", "first.start"))).cast("int")
        parts = F.filter(parts, lambda x: x["later"] == later)
    spans = F.transform(parts, lambda x: F.struct((F.col("start") + x["from"]).alias("start"), (F.col("start") + x["to"]).alias("end")))
    return known.groupBy("row").agg(F.flatten(F.collect_list(spans)).alias("spans"))


def without(text_col: str, spans_col: str, unit: str) -> Column:
    """``kept`` (binary), ``units``, ``removed`` and ``runs`` of a text without its spans.

    Bytes that stay are put together as they are.  Words that stay are joined by one
    space, unless nothing was removed: then the text stays as it is.
    """
    fields = "struct<kept: binary, units: bigint, removed: bigint, runs: bigint>"

    @F.arrow_udf(fields)
    def cut(text: pa.Array, spans: pa.Array) -> pa.Array:
        parts = [cut_run(part.column("text"), part.column("spans"), unit)
                 for part in runs([pa.RecordBatch.from_arrays([text, spans], names=["text", "spans"])], "text")]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
            [("kept", pa.binary()), ("units", pa.int64()), ("removed", pa.int64()), ("runs", pa.int64())]))

    return cut(F.col(text_col), F.col(spans_col))


def cut_run(text: pa.Array, spans: pa.Array, unit: str) -> pa.Array:
    data, offsets = text_buffer(text)
    _, first, left, right = symbols_of(data, offsets, unit)
    size = int(first[-1])
    count = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    base = np.repeat(first[:-1], count)
    flat = spans.flatten()
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, flat.field("start").to_numpy() + base, 1)
    np.add.at(steps, flat.field("end").to_numpy() + base, -1)
    gone = np.cumsum(steps)[:size] > 0
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    begins = first[:-1][np.diff(first) > 0]
    opens[begins] = gone[begins]
    per_text = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][first])
    removed = per_text(gone)
    if unit == "bytes":
        lengths = np.diff(offsets) - removed
        kept = data[~gone]
    else:
        changed = np.repeat(removed > 0, np.diff(first))
        stay = np.flatnonzero(~gone & changed)
        # a kept word takes the byte after it along, which becomes the joining space
        at = np.minimum(ranges(left[stay], right[stay] - left[stay] + 1), max(0, len(data) - 1))
        joint = np.cumsum(right[stay] - left[stay] + 1) - 1
        words = data[at]
        words[joint] = 0x20
        word_text = np.searchsorted(first, stay, "right") - 1
        edited = np.bincount(word_text, right[stay] - left[stay] + 1, len(text)).astype(np.int64)
        drop_last = np.cumsum(edited)[edited > 0] - 1
        words = np.delete(words, drop_last)
        edited -= edited > 0
        lengths = np.where(removed > 0, edited, np.diff(offsets))
        kept = np.empty(int(lengths.sum()), np.uint8)
        whole = np.repeat(removed == 0, lengths)
        kept[whole] = data[np.repeat(removed == 0, np.diff(offsets))]
        kept[~whole] = words
    ends = np.r_[0, np.cumsum(lengths)].astype(np.int32)
    kept = pa.Array.from_buffers(pa.binary(), len(text), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(kept))])
    return pa.StructArray.from_arrays([kept, *(pa.array(x.astype(np.int64)) for x in (np.diff(first), removed, per_text(opens)))],
                                      names=["kept", "units", "removed", "runs"])


def runs_of(at: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first, last) of each run of consecutive positions within one text."""
    if not len(at):
        return at, at, at
    new = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(text) != 0)])
    return text[new], at[new], at[np.r_[new[1:], len(at)] - 1]
