"""Dataset profiles: degrees, histograms, column profiles, vocabularies, audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recwright.operators.filters import parse_decimal

# Degree bins of the long-tail figure: 1..9 singly, then [10,20), [20,30), [30, inf).
DEGREE_BINS = [(str(d), d, d + 1) for d in range(1, 10)] + [("10-20", 10, 20), ("20-30", 20, 30), (">30", 30, None)]


def degree_counts(df: DataFrame, key: str, role: str, count_col: str | None = None) -> DataFrame:
    """(role, id, degree, min_degree, max_degree): rows (or non-null ``count_col``
    values) per non-null key, with the role's smallest and largest degree."""
    counted = F.count(F.col(count_col)) if count_col else F.count(F.lit(1))
    per_key = df.filter(F.col(key).isNotNull()).groupBy(key).agg(counted.alias("degree"))
    bounds = per_key.agg(F.min("degree").alias("min_degree"), F.max("degree").alias("max_degree"))
    return per_key.crossJoin(F.broadcast(bounds)).select(
        F.lit(role).alias("role"), F.col(key).cast("string").alias("id"), "degree", "min_degree", "max_degree")


def degree_bin(degree_col: str = "degree"):
    d = F.col(degree_col)
    expr = None
    for label, lo, hi in DEGREE_BINS:
        cond = (d >= lo) if hi is None else ((d >= lo) & (d < hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def degree_histogram(degrees: DataFrame, role: str) -> DataFrame:
    """(role, bin, keys): keys per degree bin, empty bins reported as 0."""
    spark = degrees.sparkSession
    bins = spark.createDataFrame([(label, i) for i, (label, _, _) in enumerate(DEGREE_BINS)], "bin string, _o int")
    counts = degrees.withColumn("bin", degree_bin()).groupBy("bin").agg(F.count(F.lit(1)).alias("keys"))
    out = F.broadcast(bins).join(counts, "bin", "left").fillna(0, ["keys"])
    return out.select(F.lit(role).alias("role"), "bin", "keys", "_o")


def column_profile(df: DataFrame, cols: Sequence[str], n_samples: int = 3) -> DataFrame:
    """Per column: type, distinct values (null counts as one) and the smallest
    non-null values as text, ordered as text."""
    types = dict(df.dtypes)
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols])).alias("s"))
    values = stacked.select("s.*").distinct()
    counts = values.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"))
    w = Window.partitionBy("column_name").orderBy(F.col("v"))
    samples = (
        values.filter(F.col("v").isNotNull())
        .withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= n_samples)
        .groupBy("column_name")
        .agg(F.sort_array(F.collect_list("v")).alias("samples"))
    )
    type_rows = df.sparkSession.createDataFrame([(c, types[c]) for c in cols], "column_name string, type string")
    out = F.broadcast(type_rows).join(counts, "column_name", "left").join(samples, "column_name", "left")
    return out.select("column_name", "type", F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
                      F.coalesce("samples", F.array().cast("array<string>")).alias("samples"))


def context_width(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values (null counts) of each candidate column, plus their ``total``."""
    per = column_profile(df, cols, 0).select("column_name", "distinct")
    total = per.agg(F.lit("total").alias("column_name"), F.sum("distinct").cast("bigint").alias("distinct"))
    return per.unionByName(total)


def numeric_audit(df: DataFrame, col: str) -> DataFrame:
    """Rows, values that are not finite decimal numbers, and the largest number."""
    parsed = parse_decimal(F.col(col).cast("string"))
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(parsed.isNull()).alias("not_numeric"),
                  F.max(parsed).alias(f"max_{col}"))


def token_vocabulary(df: DataFrame, col: str, sep: str = ",", count_name: str = "rows") -> DataFrame:
    """Distinct trimmed, lower-cased tokens of a separated text column, with the
    number of rows holding each at least once.  Nulls and empty tokens are skipped."""
    norm = F.transform(F.split(F.col(col), sep, -1), lambda t: F.lower(F.regexp_replace(t, r"^\s+|\s+$", "")))
    per_row = F.array_distinct(F.filter(norm, lambda t: t != ""))
    tokens = df.filter(F.col(col).isNotNull()).select(F.explode(per_row).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias(count_name))


def map_key_counts(df: DataFrame, col: str, name: str = "key", count_name: str = "rows") -> DataFrame:
    """Rows per top-level key of a map column; null and empty maps add nothing."""
    keys = df.filter(F.col(col).isNotNull()).select(F.explode(F.map_keys(col)).alias(name))
    return keys.groupBy(name).agg(F.count(F.lit(1)).alias(count_name))


def approx_summary(df: DataFrame, cols: Sequence[str], rsd: float = 0.005, exact_below: int = 10_000) -> DataFrame:
    """Exact row count and HyperLogLog++ estimates of distinct non-null values.

    An estimate below ``exact_below`` is replaced by the exact count, which is
    cheap at that cardinality and removes small-count error.
    """
    est = df.agg(F.count(F.lit(1)).alias("rows"),
                 *[F.approx_count_distinct(c, rsd).cast("double").alias(c) for c in cols]).first()
    small = [c for c in cols if est[c] < exact_below]
    exact = df.agg(*[F.count_distinct(c).alias(c) for c in small]).first() if small else None
    values = [est["rows"]] + [float(exact[c]) if c in small else est[c] for c in cols]
    schema = "rows bigint, " + ", ".join(f"`{c}` double" for c in cols)
    return df.sparkSession.createDataFrame([tuple(values)], schema)
