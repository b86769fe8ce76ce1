"""Items whose members overlap most, without a row for each pair of items that share one.

The counts of shared members form a matrix of items by items.  It is cut into tiles of bounded
size.  A member's items go to each tile once, as two short lists, and the tile adds up its
members one after the other.  A member with very many items thus costs list entries, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recwright.operators.recommending import best_places
from recwright.operators.rows import with_global_index
from recwright.session import materialize, ship_library

TILE_ROWS = 1024
TILE_COLUMNS = 16384  # places within a tile are sent as 16-bit numbers

FOUND = "item long, other long, shared long, similarity double"


def _tile_tops(rows: int, columns: int, k: int):
    """Per tile (``block``, ``slice``), the ``k`` most similar columns of each row."""

    def top(key: tuple[int, int], shared: np.ndarray, sizes: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
        found = []
        for row in np.flatnonzero(shared.any(axis=1)):
            either = sizes[0][row] + sizes[1] - shared[row]
            scores = np.where(shared[row] > 0, shared[row] / np.maximum(either, 1), -np.inf)
            item = key[0] * rows + row
            if 0 <= item - key[1] * columns < columns:
                scores[item - key[1] * columns] = -np.inf  # the item itself
            at = best_places(scores, k)
            found.append((np.full(len(at), item), at + key[1] * columns, shared[row][at], scores[at]))
        kept = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0)] * 4
        return pa.RecordBatch.from_arrays(
            [*(pa.array(x.astype(np.int64)) for x in kept[:3]), pa.array(kept[3])], names=["item", "other", "shared", "similarity"])

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, shared, sizes = None, None, None
        for batch in batches:
            lists = [(batch.column(name).offsets.to_numpy(), batch.column(name).values.to_numpy(), batch.column(f"{name}_sizes").values.to_numpy())
                     for name in ("own", "theirs")]
            for n, key in enumerate(zip(batch.column("block").to_pylist(), batch.column("slice").to_pylist())):
                if key != now:
                    if now is not None:
                        yield top(now, shared, sizes)
                    now, shared = key, np.zeros((rows, columns), np.int32)
                    sizes = np.zeros(rows, np.int64), np.zeros(columns, np.int64)
                places = []
                for (offsets, items, size), known in zip(lists, sizes):
                    part = slice(offsets[n], offsets[n + 1])
                    places.append(items[part])
                    known[places[-1]] = size[part]
                shared[np.ix_(*places)] += 1
        if now is not None:
            yield top(now, shared, sizes)

    return tops


def most_similar(pairs: DataFrame, item: str, member: str, k: int = 10) -> DataFrame:
    """``item``, ``rank`` (from 1), ``other``, ``shared`` and ``similarity`` of each item's ``k`` nearest others.

    Similarity is the number of shared members divided by the number of members of either.  Ties go to
    the smaller id.  Repeated pairs count once, and pairs with a null are left out.  Items that share no
    member with another have no row.
    """
    spark = pairs.sparkSession
    ship_library(spark)
    pairs = materialize(pairs.select(F.col(item).alias("raw"), F.col(member).alias("member")).dropna().distinct(), "pairs")
    numbered, _ = with_global_index(pairs.groupBy("raw").agg(F.count(F.lit(1)).alias("size")), ["raw"], name="i")
    numbered = materialize(numbered.select("raw", "size", F.col("i").cast("bigint").alias("i")), "items")
    coded = materialize(pairs.join(numbered, "raw").select("member", "i", "size"), "coded")

    # small catalogs are cut finer, so that every task has a tile
    count = numbered.count()
    rows = max(1, min(TILE_ROWS, -(-count // int(spark.conf.get("spark.sql.shuffle.partitions")))))
    columns = max(1, min(TILE_COLUMNS, count))
    # one shuffle by member serves both lists and their join; a member has each item once
    members = coded.repartition("member")
    listed = lambda width, tile, name: members.groupBy("member", F.floor(F.col("i") / width).alias(tile)).agg(
        F.collect_list(F.struct((F.col("i") % width).cast("smallint").alias("place"), F.col("size").cast("int").alias("size"))).alias(name))
    alone = f"size(own) = 1 and size(theirs) = 1 and block * {rows} + own[0].place = slice * {columns} + theirs[0].place"
    # places and sizes in plain arrays take half the room of arrays of structs
    dealt = listed(rows, "block", "own").join(listed(columns, "slice", "theirs"), "member").filter(f"not ({alone})").select(
        "block", "slice", *[F.col(f"{name}.{field}").alias(to) for name in ("own", "theirs") for field, to in (("place", name), ("size", f"{name}_sizes"))])
    found = dealt.repartition("block", "slice").sortWithinPartitions("block", "slice").mapInArrow(_tile_tops(rows, columns, k), FOUND)

    best = Window.partitionBy("item").orderBy(F.desc("similarity"), "other")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    name = lambda number, raw: numbered.select(F.col("i").alias(number), F.col("raw").alias(raw))
    return (ranked.join(name("item", "_item"), "item").join(name("other", "_other"), "other")
            .select(F.col("_item").alias("item"), "rank", F.col("_other").alias("other"), "shared", "similarity"))
