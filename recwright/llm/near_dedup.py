"""Near-duplicate documents by ProbMinHash, banding and exact verification.

A document is a set of shingles (five words in a row), weighted by how often they
occur.  Every shingle sends arrivals of a Poisson process with its weight as the rate to
random signature places; the first arrival at a place wins it.  Two signatures agree at a
place with the probability Jaccard similarity of the documents.  Late arrivals cannot win
any more, so most shingles stop after one.

Documents with an equal band of places are candidates.  Copies that differ in how often a
line repeats have unlike weights, so a second signature, in which every shingle weighs 1,
gives bands too.  Candidates that hang together are compared on their whole shingle sets,
and those linked by a similarity of at least 0.8, directly or through others, are one class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recwright.llm.flat import RangeHash, Words, mix, runs, text_buffer
from recwright.llm.repeats import keyed, row_key
from recwright.session import materialize, ship_library

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4  # finds a pair of similarity 0.8 with a chance of 99.98 %
# More candidates than this are compared in several tasks, one for each pair of parts.
MOST_TOGETHER = 20_000

_BITS = np.uint64(44)  # of a shingle's hash, below the number of its text
_LOW = np.uint64((1 << 44) - 1)
_TAG = np.uint64((1 << 24) - 1)  # bits that name the winner below the time of its arrival


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, count) of each text's different shingles, in order.

    A text of fewer than five words is one shingle; one without words has none.
    """
    words = Words(*text_buffer(texts))
    length = np.diff(words.first)
    owner = np.repeat(np.arange(len(length)), length)
    hashed = RangeHash(words.hash)
    grams = hashed.grams(SHINGLE_WORDS)
    inside = owner[: len(grams)] == owner[len(owner) - len(grams):]
    short = np.flatnonzero((length > 0) & (length < SHINGLE_WORDS))
    keys = np.concatenate([
        owner[: len(grams)][inside].astype(np.uint64) << _BITS | grams[inside] & _LOW,
        short.astype(np.uint64) << _BITS | hashed.of(words.first[short], words.first[short + 1]) & _LOW])
    keys, count = np.unique(keys, return_counts=True)
    return (keys >> _BITS).astype(np.int64), keys & _LOW, count


def signatures(text: np.ndarray, hashes: np.ndarray, weight: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """ProbMinHash signatures: for each text and place, a tag of the shingle that arrived first."""
    first = np.full(n_texts * size, np.iinfo(np.uint64).max, np.uint64)
    time, step = np.zeros(len(text)), 0
    while len(text):
        step += 1
        draw = mix(hashes + np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log1p(-(draw >> np.uint64(11)).astype(float) / (1 << 53)) / weight
        place = text * size + (mix(draw) % np.uint64(size)).astype(np.int64)
        arrival = time.view(np.uint64) & ~_TAG | mix(hashes) & _TAG
        np.minimum.at(first, place, arrival)
        latest = first.reshape(n_texts, size).max(axis=1)
        on = arrival <= latest[text]
        text, hashes, weight, time = text[on], hashes[on], weight[on], time[on]
    return (first & _TAG).reshape(n_texts, size)


def band_keys(text: np.ndarray, hashes: np.ndarray, weight: np.ndarray, n_texts: int) -> np.ndarray:
    """A hash of each band of each text's signature."""
    tags = signatures(text, hashes, weight, n_texts, BANDS * ROWS).reshape(n_texts, BANDS, ROWS)
    factors = np.cumprod(np.full(ROWS, 0xD1342543DE82EF95, np.uint64))
    return mix((tags * factors).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``content``, which is equal for equal shingle sets, and the ``bands`` of each text."""
    for part in runs(batches, "text"):
        text, hashes, count = shingles(part.column("text"))
        n = part.num_rows
        weighted = band_keys(text, hashes, count.astype(float), n)
        # without repeated shingles both signatures are the same
        repeats = np.bincount(text[count > 1], minlength=n) > 0
        inside, place = repeats[text], np.cumsum(repeats) - 1
        plain = weighted.copy()
        plain[repeats] = band_keys(place[text[inside]], hashes[inside], np.ones(inside.sum()), int(repeats.sum()))
        total = np.r_[np.uint64(0), np.cumsum(mix(hashes), dtype=np.uint64)]
        first = np.searchsorted(text, np.arange(n + 1))
        content = mix(total[first[1:]] - total[first[:-1]]).view(np.int64)
        filled = np.diff(first)[:, None] > 0
        given = np.hstack([np.repeat(filled, BANDS, axis=1), filled & (plain != weighted)])
        ends = np.r_[0, np.cumsum(given.sum(axis=1))].astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [part.column("row"), part.column("doc"), pa.array(content),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(np.hstack([weighted, plain])[given].view(np.int64)))],
            names=["row", "doc", "content", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle set of each text, as sorted 32-bit hashes."""
    for part in runs(batches, "text"):
        text, hashes, _ = shingles(part.column("text"))
        small = (hashes & np.uint64(0xFFFFFFFF)).astype("<u4")
        first = np.searchsorted(text, np.arange(part.num_rows + 1))
        yield pa.RecordBatch.from_arrays(
            [part.column("component"), part.column("content"),
             pa.array([small[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())],
            names=["component", "content", "shingles"])


def link_similar(sets: list[np.ndarray], least: float) -> np.ndarray:
    """For each set the first member of its class; sets of at least that similarity are linked.

    Each set taken up is compared with all that are not yet reached, through an index of
    shingles, so large classes shrink the work at once.
    """
    size = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, name = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(name, kind="stable")
    holders, start = owner[order], np.r_[0, np.cumsum(np.bincount(name))]
    first = np.cumsum(size) - size
    root = np.full(len(sets), -1)
    for seed in range(len(sets)):
        if root[seed] >= 0:
            continue
        root[seed], waiting = seed, [seed]
        while waiting:
            at = waiting.pop()
            names = name[first[at]: first[at] + size[at]]
            length = start[names + 1] - start[names]
            total = int(length.sum())
            before = np.cumsum(length) - length
            shared = np.bincount(holders[np.arange(total) + np.repeat(start[names] - before, length)], minlength=len(sets))
            near = np.flatnonzero((root < 0) & (shared >= least * (size + size[at] - shared) - 1e-9))
            root[near] = seed
            waiting.extend(near.tolist())
    return root


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable over the edges ``a`` - ``b``.

    Every round takes the smallest root among the neighbours and then that root's root, so
    long chains shorten quickly.  Rounds are written to the shared checkpoint folder.
    """
    # written first: edges computed anew for each direction could differ and would not match
    edges = materialize(edges.select("a", "b"), "edges")
    both = materialize(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    roots = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
    while True:
        lowest = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("lowest"))
        near = roots.join(lowest, roots["node"] == lowest["a"]).select("node", F.col("root").alias("old"), F.least("root", "lowest").alias("root"))
        far = roots.select(F.col("node").alias("root"), F.col("root").alias("further"))
        new = materialize(near.join(far, "root").select("node", F.least("root", "further").alias("root"), "old"), "roots")
        changed = new.filter("root != old").limit(1).count()
        roots = new.select("node", "root")
        if not changed:
            return roots


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY,
                    most_together: int = MOST_TOGETHER) -> DataFrame:
    """``row`` (see :func:`~recwright.llm.repeats.row_key`), ``doc`` and ``class_id`` of every document.

    ``class_id`` is the smallest id of the documents that are equal or linked by similarity.
    Texts without words, null ones too, are copies of each other.  Null ids count as largest.
    """
    ship_library(docs.sparkSession)
    texts = keyed(docs, id_col, text_col)
    described = materialize(texts.mapInArrow(_describe, "row long, doc long, content long, bands array<long>"), "signatures")

    # one document stands for all with its shingle set
    alike = described.groupBy("content", "bands").agg(F.min("row").alias("row"))
    banded = materialize(alike.select("row", "content", F.explode("bands").alias("band")), "bands")
    heads = banded.groupBy("band").agg(F.min("content").alias("b"), F.max("content").alias("last")).filter("b != last")
    # a document is tied to the smallest head of its bands, and the other heads to that one: about one edge each
    tied = banded.join(heads, "band").groupBy("content").agg(F.min("b").alias("b"), F.collect_set("b").alias("heads"))
    edges = tied.select("b", F.explode(F.array_union("heads", F.array("content"))).alias("a")).filter("a != b").distinct()
    together = components(edges).select(F.col("node").alias("content"), F.col("root").alias("component"))

    picked = banded.groupBy("content").agg(F.min("row").alias("row")).join(together, "content")
    sets = texts.select("row", "text").join(picked, "row").dropDuplicates(["row"]).mapInArrow(
        _sets, "component long, content long, shingles binary")
    parts = together.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / F.lit(most_together)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("content"), F.col("parts")).cast("int")
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: x != F.col("part")))
    dealt = (sets.join(parts, "component").withColumn("part", part).withColumn("other", F.explode(others))
             .select("component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "content", "shingles"))

    def compare(table: pa.Table) -> pa.Table:
        content = table.column("content").to_numpy()
        root = link_similar([np.frombuffer(x, "<u4") for x in table.column("shingles").to_pylist()], similarity)
        return pa.table({"a": content, "b": content[root]})

    linked = components(dealt.groupBy("component", "low", "high").applyInArrow(compare, "a long, b long"))
    named = described.join(linked, described["content"] == linked["node"], "left").select(
        "row", "doc", F.coalesce("root", "content").alias("class"))
    ids = named.groupBy("class").agg(F.min("doc").alias("class_id"))
    return named.join(ids, "class").select("row", "doc", "class_id", "class")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The document with the smallest id of each class, with all its columns."""
    classes = near_duplicates(docs, id_col, text_col, similarity)
    first = classes.groupBy("class").agg(F.min(F.struct(F.col("doc").isNull(), "doc", "row")).alias("first")).select("first.row")
    packed = docs.select(F.struct("*").alias("kept"), row_key(id_col, text_col).alias("row"))
    return packed.join(first, "row").dropDuplicates(["row"]).select("kept.*")
