"""Exact mining of hard negatives with a multiway hyperplane tree.

Each inner node has several split points, and a vector belongs to the nearest one.  The node
also stores, for each split point and each subtree, the range of distances from that point to
the vectors of the subtree.  The inner product with an anchor follows from the distance and the
lengths of both vectors, so a window of wanted scores is a ring around the anchor.  A subtree
whose ranges do not meet the ring is left out; all other leaves are scanned, so results are exact.

The tree itself is small: it is laid out on a bounded sample and reaches every task.  Its ranges
cover all vectors.  Leaves are cut into blocks, and anchors stream past one block at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recwright.session import materialize, ship_library

# The tree is laid out on at most this many vectors.
SAMPLE = 8192
SPLITS = 8
VECTORS_PER_BLOCK = 4096
ROW = "id long, label long, vec array<long>"


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of ``width`` components, short vectors filled up with zeros."""
    length = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(length), width))
    out[np.arange(width) < length[:, None]] = vectors.flatten().to_numpy()
    return out


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


@dataclass
class Node:
    """``near`` and ``far`` hold, for split point i and subtree j, the distances from i to the vectors of j."""

    points: np.ndarray
    children: list  # of nodes, or numbers of leaves
    near: np.ndarray = None
    far: np.ndarray = None
    short: np.ndarray = None  # least and greatest length of the vectors of each subtree
    long: np.ndarray = None

    def __post_init__(self):
        n = len(self.points)
        self.near, self.far = np.full((n, n), np.inf), np.full((n, n), -np.inf)
        self.short, self.long = np.full(n, np.inf), np.full(n, -np.inf)


@dataclass
class HyperplaneTree:
    nodes: list[Node] = field(default_factory=list)
    n_leaves: int = 0

    def grow(self, sample: np.ndarray, per_leaf: int):
        """A node over ``sample``, or a leaf if it has at most ``per_leaf`` vectors or no two different ones."""
        points = spread_points(sample, SPLITS) if len(sample) > per_leaf else sample[:1]
        if len(points) < 2:
            self.n_leaves += 1
            return self.n_leaves - 1
        node = Node(points, [])
        self.nodes.append(node)
        nearest = squared_distances(sample, points).argmin(1)
        node.children = [self.grow(sample[nearest == j], per_leaf) for j in range(len(points))]
        return node

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector.  Widens the ranges on the way, so that they cover the vectors."""
        leaf = np.zeros(len(vectors), np.int64)
        length = np.sqrt((vectors * vectors).sum(1))

        def descend(node, rows: np.ndarray) -> None:
            if not isinstance(node, Node):
                leaf[rows] = node
                return
            distance = squared_distances(vectors[rows], node.points)
            nearest, distance = distance.argmin(1), np.sqrt(distance)
            for j, child in enumerate(node.children):
                if len(own := rows[nearest == j]):
                    there = distance[nearest == j]
                    node.near[:, j] = np.minimum(node.near[:, j], there.min(0))
                    node.far[:, j] = np.maximum(node.far[:, j], there.max(0))
                    node.short[j] = min(node.short[j], length[own].min())
                    node.long[j] = max(node.long[j], length[own].max())
                    descend(child, own)

        if len(vectors):
            descend(self.nodes[0] if self.nodes else 0, np.arange(len(vectors)))
        return leaf

    def ranges(self) -> np.ndarray:
        """All ranges in one row, lower ends negated, so that ranges of parts of the data merge by the maximum."""
        return np.concatenate([x.ravel() for n in self.nodes for x in (-n.near, n.far, -n.short, n.long)] or [np.zeros(0)])

    def set_ranges(self, flat: np.ndarray) -> None:
        at = 0
        for node in self.nodes:
            for name, sign in (("near", -1), ("far", 1), ("short", -1), ("long", 1)):
                shape = getattr(node, name).shape
                size = int(np.prod(shape))
                setattr(node, name, sign * flat[at: at + size].reshape(shape))
                at += size

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row of anchor, leaf) wherever a leaf may hold a score from ``low`` to ``high``."""
        found: list[tuple[np.ndarray, int]] = []
        square = (anchors * anchors).sum(1)

        def descend(node, rows: np.ndarray) -> None:
            if not isinstance(node, Node):
                found.append((rows, node))
                return
            distance = np.sqrt(squared_distances(anchors[rows], node.points))
            for j, child in enumerate(node.children):
                if node.long[j] < 0:  # no vector lies there
                    continue
                least = np.maximum(node.near[:, j] - distance, distance - node.far[:, j]).max(1).clip(0)
                most = (node.far[:, j] + distance).min(1)
                own = square[rows]
                top = np.minimum((own + node.long[j] ** 2 - least ** 2) / 2, np.sqrt(own) * node.long[j])
                bottom = np.maximum((own + node.short[j] ** 2 - most ** 2) / 2, -np.sqrt(own) * node.long[j])
                slack = 1e-6 * (1 + own + node.long[j] ** 2)  # for rounding
                meets = (top + slack >= low[rows]) & (bottom - slack <= high[rows])
                if meets.any():
                    descend(child, rows[meets])

        if len(anchors):
            descend(self.nodes[0] if self.nodes else 0, np.arange(len(anchors)))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([r for r, _ in found]), np.repeat([leaf for _, leaf in found], [len(r) for r, _ in found])


def spread_points(sample: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` different vectors far from one another: each next one is the farthest from those before."""
    chosen = [0]
    distance = squared_distances(sample, sample[:1])[:, 0]
    while len(chosen) < n and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, squared_distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def lay_out(rows: DataFrame, width: int) -> tuple[HyperplaneTree, DataFrame, DataFrame]:
    """The tree over all ``rows``, the rows with their ``leaf`` and ``block``, and the number of ``blocks`` of each leaf."""
    n_rows = rows.count()
    sample = rows.orderBy(F.xxhash64("id", "vec"), "id").select("vec").limit(SAMPLE).toArrow().column("vec").combine_chunks()
    tree = HyperplaneTree()
    # a leaf has about one block of all rows, as long as the sample can tell that many leaves apart
    tree.grow(matrix(sample, width), max(16, len(sample) * VECTORS_PER_BLOCK // max(n_rows, 1)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.assign(matrix(batch.column("vec"), width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=[*batch.schema.names, "leaf"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree.assign(matrix(batch.column("vec"), width))
        most = tree.ranges()
        yield pa.RecordBatch.from_pydict({"at": np.arange(len(most)), "most": most})

    placed = materialize(rows.mapInArrow(place, f"{ROW}, leaf long"), "leaves")
    most = placed.select("vec").mapInArrow(measure, "at long, most double").groupBy("at").agg(F.max("most").alias("most"))
    if tree.nodes:
        tree.set_ranges(most.orderBy("at").toPandas()["most"].to_numpy())
    sizes = placed.groupBy("leaf").agg(F.ceil(F.count("*") / VECTORS_PER_BLOCK).alias("blocks"))
    sizes = materialize(sizes, "leaf-sizes")  # one row for each leaf of the tree, which the sample bounds
    blocks = placed.join(F.broadcast(sizes), "leaf")
    return tree, blocks.withColumn("block", F.pmod(F.xxhash64("id", "vec"), F.col("blocks"))).drop("blocks"), sizes


def first_rows(scores: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of the ascending ``rows`` with the highest scores, ties to earlier rows."""
    if len(rows) > k:
        own = scores[rows]
        least = np.partition(own, len(rows) - k)[len(rows) - k]
        above = rows[own > least]
        rows = np.concatenate([above, rows[own == least][: k - len(above)]])
    return rows


Choose = Callable[[np.ndarray, np.ndarray, np.ndarray, dict], Iterator[tuple]]
FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def scan(blocks: DataFrame, visits: DataFrame, sizes: DataFrame, width: int, choose: Choose) -> DataFrame:
    """What ``choose`` takes from each leaf for the anchors that visit it.

    ``visits`` has anchors with the ``leaf`` to look at.  Each block of a leaf is held in memory once,
    while the anchors stream past it.  ``choose`` gets the scores of one anchor against the block,
    the block's ids (ascending) and labels, and the anchor's row; it yields rows of ``FOUND``.
    """
    wants = "wants" if "wants" in visits.columns else F.lit(None).cast("array<struct<id:long,score:long>>").alias("wants")
    asks = visits.join(F.broadcast(sizes), "leaf").select(
        "leaf", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("asks"),
        "id", "label", "vec", wants)
    given = blocks.select("leaf", "block", F.lit(False).alias("asks"), "id", "label", "vec",
                          F.lit(None).cast("array<struct<id:long,score:long>>").alias("wants"))
    names = FOUND.replace(" long", "").split(", ")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, block = None, [], None
        for batch in batches:
            where = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("leaf", "block", "asks")])
            cuts = [0, *(np.flatnonzero((where[:, 1:] != where[:, :-1]).any(0)) + 1), batch.num_rows]
            found = []
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if tuple(where[:2, start]) != key:
                    key, held, block = tuple(where[:2, start]), [], None
                ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
                vectors = matrix(part.column("vec"), width)
                if not where[2, start]:
                    held.append((ids, labels, vectors))
                    continue
                if not held:
                    continue
                if block is None:
                    block = [np.concatenate(x) for x in zip(*held)]
                    block = [x[np.argsort(block[0], kind="stable")] for x in block]
                wanted = part.column("wants").to_pylist()
                for at in range(0, len(ids), 512):
                    scores = (vectors[at: at + 512] @ block[2].T).astype(np.int64)
                    for row, own in enumerate(scores, at):
                        found += choose(own, block[0], block[1], {"id": ids[row], "label": labels[row], "wants": wanted[row]})
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=names)

    order = ["leaf", "block", "asks"]
    return given.unionByName(asks).repartition("leaf", "block").sortWithinPartitions(*order).mapInArrow(search, FOUND)


def _reach(anchors: DataFrame, tree: HyperplaneTree, width: int) -> DataFrame:
    """The leaves that each anchor must look at: those that may hold a score in one of its ``windows``."""
    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = batch.column("windows")
            own = np.repeat(np.arange(batch.num_rows), windows.value_lengths().to_numpy(zero_copy_only=False))
            low, high = (windows.flatten().field(c).to_numpy(zero_copy_only=False) for c in ("low", "high"))
            rows, leaf = tree.reached(matrix(batch.column("vec"), width)[own], low, high)
            pairs = np.unique(np.stack([own[rows], leaf]), axis=1)
            part = batch.take(pa.array(pairs[0]))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(pairs[1])], names=[*part.schema.names, "leaf"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema)
    return anchors.mapInArrow(reach, f"{schema}, leaf long")


def hard_negatives(rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """For each anchor and each of its positives, the most similar rows of other labels within a window.

    ``rows`` has ``id``, ``label`` and ``vec``, a list of whole numbers; rows with a null in one of
    these take no part, and short vectors are filled up with zeros.  The score is the inner product, exact below
    2^53.  Positives are the ``n_positives`` best other rows of the anchor's label.  A negative's score lies between
    ``low_percent`` and ``high_percent`` of the positive's.  Ties go to smaller ids.  Of rows that repeat an id,
    each is a candidate, and the one with the smallest label and vector is the anchor.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    ship_library(rows.sparkSession)
    rows = rows.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "vec",
                       F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    rows = rows.filter("id is not null and label is not null and vec is not null")
    width = rows.agg(F.max(F.size("vec"))).first()[0] or 0
    tree, blocks, sizes = lay_out(rows.select("id", "label", "vec"), width)
    asked = rows.filter("asks").groupBy("id").agg(F.min(F.struct("label", "vec")).alias("own")).select("id", "own.*")

    def positives(scores, ids, labels, anchor):
        for at in first_rows(scores, np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"])), n_positives):
            yield anchor["id"], None, None, ids[at], scores[at]

    def negatives(scores, ids, labels, anchor):
        other = labels != anchor["label"]
        for positive in anchor["wants"]:
            inside = (100 * scores >= low_percent * positive["score"]) & (100 * scores <= high_percent * positive["score"])
            for at in first_rows(scores, np.flatnonzero(other & inside), n_negatives):
                yield anchor["id"], positive["id"], positive["score"], ids[at], scores[at]

    def ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    # an anchor's own leaf gives a score that better positives elsewhere must reach
    def home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.assign(matrix(batch.column("vec"), width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=[*batch.schema.names, "leaf"])

    at_home = materialize(asked.mapInArrow(home, f"{ROW}, leaf long"), "anchors")
    near = materialize(scan(blocks, at_home, sizes, width, positives), "near-positives")
    least = ranked(near, ["anchor_id"], n_positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.when(F.count("*") == n_positives, F.min("score").cast("double")).alias("least"))
    window = lambda low, high: F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))
    endless = F.lit(float("inf"))
    further = at_home.withColumnRenamed("leaf", "home").join(least, "id", "left").withColumn(
        "windows", F.array(window(F.coalesce("least", -endless), endless))).drop("least")
    further = _reach(further, tree, width).filter("leaf <> home")
    best = near.unionByName(scan(blocks, further, sizes, width, positives))
    best = ranked(best, ["anchor_id"], n_positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("id", "score")).alias("wants"))
    wanted = at_home.drop("leaf").join(materialize(best, "positives"), "id").withColumn("windows", F.transform(
        "wants", lambda p: window(p["score"] * low_percent / 100, p["score"] * high_percent / 100)))
    found = scan(blocks, _reach(wanted, tree, width), sizes, width, negatives)
    return ranked(found, ["anchor_id", "positive_id"], n_negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
