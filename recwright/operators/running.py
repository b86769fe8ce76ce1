"""Running totals that spread a very frequent key over many tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recwright.operators.rows import null_safe_join

RANGES = 64
MOST_FREQUENT = 1000


def frequent_keys(df: DataFrame, *groups: Sequence[str]) -> list[list[int]]:
    """Per group of columns, the hashes of the keys with more rows than a shuffle partition holds on average.

    One pass counts all groups approximately.  No group has more than ``MOST_FREQUENT`` such keys.
    """
    most = min(MOST_FREQUENT, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    hashed = df.select(*[F.xxhash64(*keys).alias(f"_{i}") for i, keys in enumerate(groups)])
    rows, *tops = hashed.agg(F.count(F.lit(1)), *[F.expr(f"approx_top_k(_{i}, {most})") for i in range(len(groups))]).first()
    return [[key["item"] for key in top or [] if key["count"] * most > rows] for top in tops]


def earlier_totals(df: DataFrame, keys: Sequence[str], order: str, values: Mapping[str, Column], ranges: int = RANGES,
                   each_row: bool = False, frequent: Sequence[int] | None = None) -> DataFrame:
    """Per ``keys`` and ``order``: the sums of ``values`` over the key's rows with a strictly smaller ``order``.

    With ``each_row``, all rows of ``df`` are kept and get the sums as further columns.  A key's rows are summed
    in one task, except for the ``frequent`` keys, which are looked up if not given.  Those are cut into ranges of
    ``order`` that hold about equally many of their rows, and a range starts from the total of the ranges before
    it.  ``order`` is a whole number or a timestamp.  Places without earlier rows get 0.  Rows with a null
    ``order`` are left out; null keys form one key.
    """
    known = df.filter(F.col(order).isNotNull())
    frequent = frequent_keys(known, keys)[0] if frequent is None else frequent
    rows = known.withColumns(dict(values)) if each_row else known.groupBy(*keys, order).agg(*[F.sum(v).alias(name) for name, v in values.items()])
    by = [*keys, "_range"] if frequent else [*keys]
    if frequent:
        cut = F.xxhash64(*keys).isin(*frequent)
        cuts = known.filter(cut).agg(F.percentile_approx(order, [n / ranges for n in range(1, ranges)], 1000).alias("_cuts"))  # one row
        place = F.when(cut, F.size(F.filter("_cuts", lambda at: at < F.col(order)))).otherwise(-1)
        rows = rows.crossJoin(F.broadcast(cuts)).withColumn("_range", place).drop("_cuts")
        before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        per_range = rows.filter("_range >= 0").groupBy(*by).agg(*[F.sum(name).alias(name) for name in values]).select(
            *by, *[F.sum(name).over(before).alias(f"_{name}") for name in values])
    step = "INTERVAL '0.000001' SECOND" if dict(df.dtypes)[order].startswith("timestamp") else "1"
    within = f"(PARTITION BY {', '.join(by)} ORDER BY {order} RANGE BETWEEN UNBOUNDED PRECEDING AND {step} PRECEDING)"
    rows = rows.withColumns({name: F.coalesce(F.expr(f"sum({name}) OVER {within}"), F.lit(0)) for name in values})
    if frequent:
        # few keys with a row for each range, whatever the size of the table
        rows = null_safe_join(rows, F.broadcast(per_range), by, "left").withColumns(
            {name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in values}).drop("_range", *[f"_{name}" for name in values])
    return rows
