"""SentencePiece encoding with the N best segmentations, and decoding.

The pieces that fit a text form a lattice, and a segmentation is a path through it.  No
piece goes on past a space that follows a letter, so the lattice falls apart into units
(spaces and the word after them).  A forward Viterbi pass gives the best score up to every
position.  A backward A* search then takes these scores as its estimate of the way still
to go; the estimate is exact, so the search finds the next best path each time.  Each
batch solves its different units once, and a text's best paths combine those of its units.

The score of a piece is minus the logarithm of its rank in the vocabulary (Zipf's law).
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from recwright.llm.flat import RangeHash, ranges, runs, text_buffer

SPACE = 0x20
RUN = 1 << 19  # bytes of text segmented at once; the N paths of a run are many times as large
SHORT = 8  # bytes; longer pieces are looked for only where their first 8 bytes match


class _Table:
    """Numbers by 64-bit hash, with so many slots per key that few other hashes meet one.

    Keys that meet in a slot go to a further table.
    """

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        self._levels = []
        size = min(1 << 20, 1 << (8 * len(hashes)).bit_length())
        self._mask = np.uint64(size - 1)
        while len(hashes):
            slot = (hashes >> np.uint64(20 * (len(self._levels) % 3)) & self._mask).astype(np.int64)
            _, first = np.unique(slot, return_index=True)
            keys, found = np.zeros(size, np.uint64), np.full(size, -1, np.int32)
            keys[slot[first]], found[slot[first]] = hashes[first], values[first]
            self._levels.append((np.uint64(20 * (len(self._levels) % 3)), keys, found))
            hashes, values = np.delete(hashes, first), np.delete(values, first)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        out = np.full(len(hashes), -1, np.int32)
        left = slice(None)
        for shift, keys, found in self._levels:
            slot = (hashes[left] >> shift & self._mask).astype(np.int64)
            value = found[slot]
            full = np.flatnonzero(value >= 0)  # a key that is further on has met another here
            same = keys[slot[full]] == hashes[left][full]
            at = full if isinstance(left, slice) else left[full]
            out[at[same]] = value[full[same]]
            left = at[~same]
        return out


class PieceLattice:
    """The pieces of the model at ``path``, as bytes with a plain space for a word's start.

    Without ``encodes`` it only decodes, and holds no tables to look pieces up in.
    """

    def __init__(self, path: str, encodes: bool = True):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.content, self.byte_ids, by_size = {}, np.zeros(256, np.int32), {}
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:5], 16)
                self.content[i], self.byte_ids[value] = bytes([value]), i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = model.id_to_piece(i).replace("▁", " ").encode()
                if b" " not in piece.lstrip(b" "):
                    self.content[i] = piece
                    by_size.setdefault(len(piece), []).append(i)
        parts = [self.content.get(i, b"") for i in range(model.get_piece_size())]
        self._bytes, self._size = np.frombuffer(b"".join(parts), np.uint8), np.array([len(x) for x in parts])
        self._start = np.cumsum(self._size) - self._size
        if not encodes:
            return
        self.cost = np.log(2.0 + np.maximum(0, [-model.get_score(i) for i in range(model.get_piece_size())]))
        self.cost[self.byte_ids] = np.log(len(self.cost)) + 2
        hashed = lambda parts, n: RangeHash(np.frombuffer(b"".join(parts), np.uint8)).of(*(lambda a: (a, a + n))(np.arange(len(parts)) * n))
        self._tables = {n: _Table(hashed([self.content[i] for i in ids], n), np.array(ids, np.int32)) for n, ids in by_size.items()}
        long = sorted({self.content[i][:SHORT] for n, ids in by_size.items() if n > SHORT for i in ids})
        self._long = _Table(hashed(long, SHORT), np.zeros(len(long), np.int32)) if long else None

    def _edges(self, data: np.ndarray, end: np.ndarray) -> dict[int, np.ndarray]:
        """By length, the piece that starts at each position, or -1.  ``end`` is that of the position's unit."""
        hashed, n, found = RangeHash(data), len(data), {}
        far = np.zeros(0, np.int64)
        if self._long and n >= SHORT:
            far = np.flatnonzero(self._long.get(hashed.grams(SHORT)) >= 0)
        for size, table in sorted(self._tables.items()):
            if size <= SHORT:
                ids = table.get(hashed.grams(size))
                here = np.flatnonzero(ids >= 0)
                ids = ids[here]
            else:
                here = far[far + size <= n]
                ids = table.get(hashed.of(here, here + size))
            fits = (ids >= 0) & (here + size <= end[here])
            if fits.any():
                found[size] = np.full(n, -1, np.int32)
                found[size][here[fits]] = ids[fits]
        # characters without a piece of their own are spelled in bytes
        start = np.flatnonzero((data & 0xC0) != 0x80)
        size = np.diff(np.r_[start, n])
        known = np.zeros(len(start), bool)
        for length, ids in found.items():
            known |= (size == length) & (ids[start] >= 0)
        spelled = np.repeat(~known, size)
        single = found.setdefault(1, np.full(n, -1, np.int32))
        head = n - len(spelled)
        single[head:][spelled] = self.byte_ids[data[head:]][spelled]
        return found

    def segment(self, texts: pa.Array, n: int) -> list[tuple[list[float], list[np.ndarray]]]:
        """The scores and ids of the ``n`` best segmentations of each text (fewer, if there are no more)."""
        data, offsets = text_buffer(texts)
        count = len(texts)
        joined = np.full(len(data) + count, SPACE, np.uint8)  # a space before each text, as the model has it
        joined[np.arange(len(data)) + np.repeat(np.arange(1, count + 1), np.diff(offsets))] = data
        begin = offsets + np.arange(count + 1)
        opens = joined == SPACE
        opens[1:] &= joined[:-1] != SPACE
        opens[begin[:-1]] = True
        start = np.flatnonzero(opens)
        stop = np.r_[start[1:], len(joined)]
        first = np.searchsorted(start, begin)
        _, sample, which = np.unique(RangeHash(joined).of(start, stop), return_index=True, return_inverse=True)

        length = (stop - start)[sample]
        text = joined[ranges(start[sample], length)]
        end = np.cumsum(length)
        begin_unit = end - length
        edges = self._edges(text, np.repeat(end, length))
        steps = self._steps(begin_unit, length, edges)
        forward, back = self._viterbi(begin_unit, length, steps)
        ids, pieces = self._best(begin_unit, end, steps, back)
        total = forward[end + np.arange(len(end))]
        more = self._second(begin_unit, length, steps) if n > 1 else None

        size = np.diff(pieces)
        solved: dict[int, list[tuple[float, list[int]]]] = {}
        out = []
        for a, b in zip(first[:-1], first[1:]):
            units = which[a:b]
            best = ids[ranges(pieces[units], size[units])]
            score = float(total[units].sum())
            paths = [(0.0, ())]  # the cost above the best, and the (unit, path) that differ
            if n > 1:
                gaps = more[units]
                near = np.argpartition(gaps, n - 2)[: n - 1] if len(units) > n - 1 else np.arange(len(units))
                for place in sorted(near[np.isfinite(gaps[near])].tolist()):
                    unit = int(units[place])
                    if unit not in solved:
                        solved[unit] = self.search(begin_unit[unit], end[unit], unit, edges, forward, n)
                    ways = solved[unit]
                    paths = heapq.nsmallest(n, [(x + cost - ways[0][0], change + ((place, k),) * (k > 0))
                                                for x, change in paths for k, (cost, _) in enumerate(ways)])
            where = np.r_[0, np.cumsum(size[units])]
            results = []
            for _, change in paths:
                ids_now = best
                for place, k in reversed(change):
                    ids_now = np.concatenate([ids_now[: where[place]], solved[int(units[place])][k][1], ids_now[where[place + 1]:]])
                results.append(ids_now.astype("<u4"))
            out.append(([-(score + x) for x, _ in paths], results))
        return out

    def _steps(self, begin, length, edges):
        """Unit, start, size and id of every edge.  A unit has one node more than it has bytes."""
        at = [np.flatnonzero(found >= 0) for found in edges.values()]
        start = np.concatenate(at)
        size = np.repeat(list(edges), [len(x) for x in at])
        ids = np.concatenate([found[x] for found, x in zip(edges.values(), at)])
        return np.repeat(np.arange(len(begin)), length)[start], start, size, ids

    @staticmethod
    def _by_step(step):
        """The edges of each step: no two of one unit lead to the same node."""
        order = np.argsort(step.astype(np.uint16) if step.max(initial=0) < 1 << 16 else step, kind="stable")
        return order, np.r_[0, np.cumsum(np.bincount(step))]

    def _viterbi(self, begin, length, steps):
        """Best cost up to each node, and the edge that leads there."""
        unit, start, size, ids = steps
        order, cut = self._by_step(start - begin[unit])
        source, target, weight = (start + unit)[order], (start + unit + size)[order], self.cost[ids[order]]
        nodes = int(length.sum()) + len(begin)
        cost, back = np.full(nodes, np.inf), np.full(nodes, -1)
        cost[begin + np.arange(len(begin))] = 0
        for a, b in zip(cut[:-1], cut[1:]):
            new, to = cost[source[a:b]] + weight[a:b], target[a:b]
            better = np.flatnonzero(new < cost[to])
            cost[to[better]], back[to[better]] = new[better], order[a:b][better]
        return cost, back

    @staticmethod
    def _best(begin, end, steps, back):
        """Ids of the best path of all units in a row, and the offsets of the units in them."""
        _, start, _, piece = steps
        ids = np.full(int(end[-1]) if len(end) else 0, -1, np.int32)
        unit = np.arange(len(begin))
        at = end
        while len(unit):
            edge = back[at + unit]
            at = start[edge]
            ids[at] = piece[edge]
            going = at > begin[unit]
            unit, at = unit[going], at[going]
        taken = ids >= 0
        return ids[taken], np.r_[0, np.cumsum(taken)][np.r_[begin, end[-1:]]]

    def _second(self, begin, length, steps):
        """How much more than the best path each unit's second best path costs."""
        unit, start, size, ids = steps
        order, cut = self._by_step((begin + length)[unit] - start - size)
        source, target, weight = (start + unit)[order], (start + unit + size)[order], self.cost[ids[order]]
        nodes = int(length.sum()) + len(begin)
        best, second = np.full(nodes, np.inf), np.full(nodes, np.inf)
        best[begin + length + np.arange(len(begin))] = 0
        for a, b in zip(cut[:-1], cut[1:]):
            frm, to = source[a:b], target[a:b]
            new, next_new, old = best[to] + weight[a:b], second[to] + weight[a:b], best[frm]
            best[frm] = np.minimum(old, new)
            second[frm] = np.minimum(np.maximum(old, new), np.minimum(second[frm], next_new))
        at = begin + np.arange(len(begin))
        return second[at] - best[at]

    def search(self, begin: int, end: int, unit: int, edges: dict, forward: np.ndarray, n: int) -> list[tuple[float, list[int]]]:
        """A* from the end of a unit to its start: (cost, ids) of its ``n`` best paths."""
        found, turn = [], 0
        waiting = [(float(forward[end + unit]), 0, end, 0.0, None)]
        while waiting and len(found) < n:
            total, _, at, done, path = heapq.heappop(waiting)
            if at == begin:
                ids = []
                while path:
                    ids.append(path[0])
                    path = path[1]
                found.append((total, ids))
                continue
            for size, ids in edges.items():
                if at - size >= begin and (piece := int(ids[at - size])) >= 0:
                    turn += 1
                    cost = done + float(self.cost[piece])
                    heapq.heappush(waiting, (cost + float(forward[at - size + unit]), turn, at - size, cost, (piece, path)))
        return found

    def join(self, ids: np.ndarray) -> bytes:
        """The text of a sequence of ids, without the space that encoding put before it."""
        return self._bytes[ranges(self._start[ids], self._size[ids])][1:].tobytes()


@lru_cache(maxsize=2)
def _lattice(path: str, encodes: bool = True) -> PieceLattice:
    return PieceLattice(path, encodes)


def _in_runs(batches: Iterator[pa.Array], model_path: str, n: int) -> Iterator[tuple[pa.Array, list]]:
    """Texts and their ``n`` best segmentations, a run at a time."""
    named = (pa.RecordBatch.from_arrays([texts], names=["text"]) for texts in batches)
    for part in runs(named, "text", RUN):
        yield part.column(0), _lattice(model_path).segment(part.column(0), n)


def _listed(rows: list, **columns: pa.Array) -> pa.Array:
    """One list of structs per text, from the columns of all its segmentations."""
    ends = np.cumsum([len(scores) for scores, _ in rows])
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.StructArray.from_arrays(list(columns.values()), names=list(columns)))


def encode_best(text: Column, model_path: str, n: int = 8) -> Column:
    """The ``n`` best segmentations of a text, best first: ``score`` and ``ids`` (little-endian 32-bit).

    Ties come in a fixed order.  A null text counts as empty, which is the piece of a single space.
    """

    @F.arrow_udf("array<struct<score: double, ids: binary>>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, rows in _in_runs(batches, model_path, n):
            yield _listed(rows, score=pa.array([s for scores, _ in rows for s in scores], pa.float64()),
                          ids=pa.array([i.tobytes() for _, ids in rows for i in ids], pa.binary()))

    return encoded(text)


def describe_best(text: Column, model_path: str, n: int = 8) -> Column:
    """The segmentations of :func:`encode_best` without their ids, which take many times the size of the text:
    ``score``, ``n_pieces``, ``ids_crc32`` and ``decodes``, whether the ids stand for the text again."""

    @F.arrow_udf("array<struct<score: double, n_pieces: bigint, ids_crc32: bigint, decodes: boolean>>")
    def described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = _lattice(model_path)
        for texts, rows in _in_runs(batches, model_path, n):
            paths = [(value, s, i) for value, row in zip(texts.cast(pa.large_binary()).to_pylist(), rows) for s, i in zip(*row)]
            yield _listed(rows, score=pa.array([s for _, s, _ in paths], pa.float64()), n_pieces=pa.array([len(i) for _, _, i in paths], pa.int64()),
                          ids_crc32=pa.array([zlib.crc32(i) for _, _, i in paths], pa.int64()),
                          decodes=pa.array([lattice.join(i) == (value or b"") for value, _, i in paths], pa.bool_()))

    return described(text)


def decode(ids: Column, model_path: str) -> Column:
    """The text that ``ids`` stand for; null stays null."""

    @F.arrow_udf("binary")
    def decoded(values: pa.Array) -> pa.Array:
        lattice = _lattice(model_path, False)
        return pa.array([None if x is None else lattice.join(np.frombuffer(x, "<u4")) for x in values.to_pylist()], pa.binary())

    return decoded(ids).cast("string")
