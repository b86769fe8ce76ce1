"""Row identity, global numbering and join helpers shared by the operators.

Interaction tables hold exact repeated rows that must stay separate rows, and
splits and samples need a stable identity per row.  ``number_copies`` gives each
row of a group of identical rows its own ``copy`` number from the content alone,
so the numbering survives recomputation after a lost executor.  A group of copies
may be huge, so its expansion is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from recwright.session import materialize

# A group of identical rows larger than this is expanded in chunks on many tasks.
COPY_CHUNK = 100_000


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_copies(df: DataFrame, by: Sequence[str] | None = None, name: str = "copy") -> DataFrame:
    """Every row of ``df`` once, plus ``name``: 0, 1, ... within rows equal on ``by``.

    ``by`` defaults to all columns.  Rows that agree on ``by`` but differ elsewhere
    are numbered in the order of their other columns, so the numbering depends on
    content only.  Counting is a partial aggregate; large groups are expanded in
    chunks of ``COPY_CHUNK`` rows on separate tasks.
    """
    cols = list(df.columns)
    by = list(by) if by is not None else cols
    rest = [c for c in cols if c not in by]
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    if rest:
        w = Window.partitionBy(*by).orderBy(*[F.col(c).asc_nulls_first() for c in rest])
        counted = counted.withColumn("_start", F.sum("_m").over(w) - F.col("_m"))
    else:
        counted = counted.withColumn("_start", F.lit(0).cast("bigint"))

    small = counted.filter(F.col("_m") <= COPY_CHUNK).withColumn(
        name, F.explode(F.sequence(F.col("_start"), F.col("_start") + F.col("_m") - 1))
    )
    chunks = (
        counted.filter(F.col("_m") > COPY_CHUNK)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), ((F.col("_m") - 1) / COPY_CHUNK).cast("bigint"))))
        .repartition(*[F.col(c) for c in by], F.col("_chunk"))
    )
    lo = F.col("_start") + F.col("_chunk") * COPY_CHUNK
    hi = F.col("_start") + F.least(F.col("_m"), (F.col("_chunk") + 1) * COPY_CHUNK) - 1
    large = chunks.withColumn(name, F.explode(F.sequence(lo, hi))).drop("_chunk")
    out = small.unionByName(large)
    return out.withColumn(name, F.col(name).cast("int")).drop("_m", "_start")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null equals null; the key columns appear once."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"_r_{k}" for k in keys])


def with_global_index(df: DataFrame, order: Sequence[Column | str], name: str = "idx",
                      partitions: int | None = None) -> tuple[DataFrame, int]:
    """Add ``name`` = 0-based position of each row in ``order``, and return the row count.

    ``order`` must be a unique key.  Rows are range-partitioned and sorted, then
    written once to the checkpoint folder so the numbering cannot change on
    recomputation.  Only one count per partition reaches the driver.
    """
    parts = partitions or _shuffle_partitions(df)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (
        df.repartitionByRange(parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_gpos", F.monotonically_increasing_id())
        .transform(materialize)
    )
    pid = F.shiftright(F.col("_gpos"), 33)
    counts = {r["pid"]: r["n"] for r in ranged.groupBy(pid.alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets: list[int] = []
    running = 0
    for p in range(max(counts) + 1 if counts else 0):
        offsets.append(running)
        running += counts.get(p, 0)
    if not offsets:
        return ranged.drop("_gpos").withColumn(name, F.lit(None).cast("bigint")), 0
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), (pid + 1).cast("int"))
    local = F.col("_gpos").bitwiseAND(F.lit((1 << 33) - 1))
    return ranged.withColumn(name, offset + local).drop("_gpos"), running
