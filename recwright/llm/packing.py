"""Packing token sequences with the sum-of-squares rule.

A document is cut into pieces no longer than a sequence.  For every piece, the rule
looks at how many open sequences there are for each remaining gap, and takes the
sequence that makes the sum of the squared counts smallest.  That keeps gaps of all
sizes at hand for later pieces.  A new sequence is opened only when none has room, and
long pieces go first.  Only lengths matter here, so tasks pack pieces without their ids.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recwright.llm.flat import WORD_RUN, runs
from recwright.llm.word_bpe import WordBpe
from recwright.session import materialize, ship_library

# Pieces packed by one task.  Each task leaves at most a few sequences partly empty.
PIECES_PER_TASK = 100_000
END_OF_DOCUMENT = 0

_PIECES = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordBpe:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordBpe(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, text_col: str = "text", most: int = 2048) -> DataFrame:
    """One row per piece of each document: its other columns, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit numbers.  A document ends with id 0, so an
    empty or null text is one piece of one id.  Only documents of more than ``most`` ids
    are cut, into pieces of that length and a shorter last one.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf(_PIECES)
    def pieces(texts: pa.Array) -> pa.Array:
        parts = []
        for part in runs([pa.RecordBatch.from_arrays([texts], names=["text"])], "text", WORD_RUN):
            ids, first = _encoder(tokenizer_path).ids(part.column(0))
            size = np.diff(first) + 1
            joined = np.full(int(size.sum()), END_OF_DOCUMENT, "<u4")
            ends = np.cumsum(size) - 1
            inner = np.ones(len(joined), bool)
            inner[ends] = False
            joined[inner] = ids
            count = -(-size // most)
            rows = np.r_[0, np.cumsum(count)]
            piece = np.arange(rows[-1]) - np.repeat(rows[:-1], count)
            start = piece * most
            length = np.minimum(most, np.repeat(size, count) - start)
            cuts = np.r_[0, np.cumsum(length) * 4].astype(np.int32)
            binary = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(cuts), pa.py_buffer(joined)])
            values = pa.StructArray.from_arrays([pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), binary],
                                                names=["piece", "start", "length", "ids"])
            parts.append(pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), values))
        return pa.concat_arrays(parts)

    added = ["piece", "start", "length", "ids"]
    packed = docs.select(F.struct(*[c for c in docs.columns if c not in (*added, text_col)]).alias("doc"),
                         F.explode(pieces(F.col(text_col).cast("string"))).alias("found"))
    return packed.select("doc.*", "found.*")


def place_pieces(lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece, by the sum-of-squares rule, longest pieces first."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = np.zeros(most + 1, np.int64)  # open sequences by gap
    open_by_gap: list[list[int]] = [[] for _ in range(most + 1)]
    made = 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[at])
        gaps = size + np.flatnonzero(count[size:])
        if len(gaps):
            left = gaps - size
            # the change of the sum of squares; a full sequence is no longer open
            change = np.where(left > 0, 2 * (count[left] - count[gaps]) + 2, 1 - 2 * count[gaps])
            gap = int(gaps[change.argmin()])
            taken = open_by_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, taken = most, made
            made += 1
        sequence[at], offset[at] = taken, most - gap
        if gap > size:
            open_by_gap[gap - size].append(taken)
            count[gap - size] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, most: int = 2048, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; input columns of these names are replaced.

    ``length`` must lie between 1 and ``most``.  Pieces are dealt at random to tasks of
    about ``pieces_per_task``, and every task fills sequences of its own.
    """
    ship_library(pieces.sparkSession)
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    tasks = max(1, -(-pieces.count() // pieces_per_task))
    names = pieces.columns
    dealt = pieces.select(F.struct(*names).alias("piece"), "length",
                          F.pmod(F.xxhash64(*names), F.lit(tasks)).alias("task"))

    def pack(table: pa.Table) -> pa.Table:
        sequence, offset = place_pieces(table.column("length").to_numpy(), most)
        sequence += table.column("task")[0].as_py() << 32
        return pa.table({"piece": table.column("piece"), "sequence_id": sequence, "offset": offset})

    shape = f"piece {pieces.select(F.struct(*names).alias('p')).schema['p'].dataType.simpleString()}, sequence_id long, offset long"
    return dealt.groupBy("task").applyInArrow(pack, shape).select(
        "piece.*", "sequence_id", "offset")


def token_sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``ids``, from pieces that carry their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit("").cast("binary"), lambda all_, x: F.concat(all_, x["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
