"""Id dictionaries: dense numbering of raw ids and its inverse.

Numbering uses the global index of ``rows.with_global_index`` rather than a
single-partition window or a label indexer that holds every label on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recwright.operators.rows import with_global_index


def sorted_dictionary(df: DataFrame, col: str, name: str = "idx") -> DataFrame:
    """(``col``, ``name``): distinct non-null raw ids numbered 0..n-1 in ascending order."""
    distinct = df.select(col).filter(F.col(col).isNotNull()).distinct()
    indexed, _ = with_global_index(distinct, [col], name=name)
    return indexed


def first_seen_dictionary(df: DataFrame, col: str, order: Sequence[str], name: str = "idx",
                          carry: Sequence[Column] = ()) -> DataFrame:
    """(``col``, ``name``): distinct non-null ids numbered in order of first appearance.

    A row's place is given by ``order``, which must be unique per row; an id's
    place is that of its earliest row.  ``carry`` are further per-id aggregates,
    kept as columns, so other per-id values need no second grouping of ``df``.
    """
    first = (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.min(F.struct(*[F.col(c) for c in order])).alias("_first"), *carry)
    )
    indexed, _ = with_global_index(first, [F.col("_first"), F.col(col)], name=name)
    return indexed.drop("_first")


def encode_ids(df: DataFrame, col: str, dictionary: DataFrame, name: str = "idx") -> DataFrame:
    """Replace raw ``col`` by its dense number; rows whose id is not in the dictionary go."""
    return df.join(dictionary.select(col, name), col).drop(col).withColumnRenamed(name, col).select(*df.columns)


def decode_ids(df: DataFrame, col: str, dictionary: DataFrame, raw: str, name: str = "idx") -> DataFrame:
    """Replace the dense number in ``col`` by the raw id ``raw`` of ``dictionary``."""
    d = dictionary.select(F.col(raw).alias("_raw"), F.col(name).alias(col))
    return df.join(d, col).drop(col).withColumnRenamed("_raw", col).select(*df.columns)


def id_contiguity(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: smallest and largest id, distinct count, and whether they form a gap-free range."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"), F.count_distinct(c).alias(f"{c}__n")]
    stats = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__min").alias("min_id"),
                 F.col(f"{c}__max").alias("max_id"), F.col(f"{c}__n").alias("distinct"))
        for c in cols
    ]
    out = stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.withColumn("contiguous", (F.col("max_id") - F.col("min_id") + 1) == F.col("distinct"))


def id_gaps(df: DataFrame, col: str, column_name: str | None = None) -> DataFrame:
    """Neighbouring sorted distinct ids that differ by more than one, with the count missing."""
    indexed = sorted_dictionary(df, col, name="_i")
    nxt = indexed.select(F.col(col).alias("upper"), (F.col("_i") - 1).alias("_i"))
    pairs = indexed.select(F.col(col).alias("lower"), "_i").join(nxt, "_i")
    gaps = pairs.filter(F.col("upper") - F.col("lower") > 1)
    return gaps.select(
        F.lit(column_name or col).alias("column_name"), "lower", "upper",
        (F.col("upper") - F.col("lower") - 1).alias("missing"),
    )
