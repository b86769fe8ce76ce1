"""Prepared splits, fixed test negatives and seen-item histories on disk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_split(split: DataFrame, folder: str, name: str, context_names: Sequence[str], user: str = "user",
                item: str = "item", rating: str = "rating", context: str = "context",
                split_col: str = "split") -> None:
    """Each split as headerless, index-free TSV: user, item, rating, then the context
    values, in ``<folder>/<name>.<split>.rating``; plus a position-to-name manifest.

    A null is written as an empty field, so later values keep their places."""
    width = len(context_names)
    cols = [F.col(user).cast("string"), F.col(item).cast("string"), F.col(rating).cast("double").cast("string")]
    cols += [F.element_at(F.col(context), j + 1).cast("string") for j in range(width)]
    lines = split.select(F.col(split_col), F.concat_ws("\t", *[F.coalesce(c, F.lit("")) for c in cols]).alias("value"))
    for part in ("train", "test"):
        lines.filter(F.col(split_col) == part).select("value").write.text(f"{folder}/{name}.{part}.rating")
    names = [user, item, rating] + list(context_names)
    manifest = split.sparkSession.createDataFrame([(i, n) for i, n in enumerate(names)], "position int, name string")
    manifest.coalesce(1).write.json(f"{folder}/{name}.manifest")


def read_split(spark: SparkSession, folder: str, name: str, part: str, user: str = "user", item: str = "item",
               rating: str = "rating", context: str = "context") -> DataFrame:
    """Load ``<name>.<part>.rating``: column 0 user, 1 item, 2 rating, the rest the context.

    Empty fields are null."""
    lines = spark.read.text(f"{folder}/{name}.{part}.rating")
    fields = F.transform(F.split(F.col("value"), "\t"), lambda v: F.nullif(v, F.lit("")))
    return lines.select(
        fields.getItem(0).cast("bigint").alias(user),
        fields.getItem(1).cast("bigint").alias(item),
        fields.getItem(2).cast("double").alias(rating),
        F.transform(F.slice(fields, 4, F.size(fields) - 3), lambda v: v.cast("double")).alias(context),
    )


def read_manifest(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema("position int, name string").json(f"{folder}/{name}.manifest")


def write_negatives(cands: DataFrame, path: str, user: str, gt: str, slot: str, item: str) -> None:
    """One line per case: ``(user, gt)`` then the negatives in slot order, tab-separated."""
    negs = cands.filter(F.col(slot) > 0)
    lines = negs.groupBy(user, gt).agg(F.sort_array(F.collect_list(F.struct(F.col(slot), F.col(item)))).alias("_s"))
    head = F.format_string("(%d, %d)", F.col(user), F.col(gt))
    body = F.transform(F.col("_s"), lambda s: s[item].cast("string"))
    lines.select(F.concat_ws("\t", head, F.array_join(body, "\t")).alias("value")).write.text(path)


def read_negatives(spark: SparkSession, path: str, user: str, gt: str, slot: str = "slot",
                   item: str = "item") -> DataFrame:
    """Parse the negatives file, keyed by the leading ``(user, gt)`` pair of each line."""
    lines = spark.read.text(path)
    fields = F.split(F.col("value"), "\t")
    pair = F.regexp_extract(F.col("value"), r"^\((-?[0-9]+),\s*(-?[0-9]+)\)", 0)
    parsed = lines.select(
        F.regexp_extract(pair, r"^\((-?[0-9]+)", 1).cast("bigint").alias(user),
        F.regexp_extract(pair, r",\s*(-?[0-9]+)\)$", 1).cast("bigint").alias(gt),
        F.slice(fields, 2, F.size(fields) - 1).alias("_negs"),
    )
    exploded = parsed.select(user, gt, F.posexplode("_negs").alias("_p", "_v"))
    return exploded.select(user, gt, (F.col("_p") + 1).cast("int").alias(slot), F.col("_v").cast("bigint").alias(item))


def save_history(history: DataFrame, path: str) -> None:
    """Store seen-item sets as a table with one sorted array per user."""
    history.write.parquet(path)


def load_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_manifest(df: DataFrame, path: str) -> None:
    """A table of (position, name, type) for the columns of ``df``."""
    rows = [(i, n, t) for i, (n, t) in enumerate(df.dtypes)]
    df.sparkSession.createDataFrame(rows, "position int, name string, type string").coalesce(1).write.json(path)
