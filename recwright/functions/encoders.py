"""Feature encoders: logarithmic and cyclical transforms, min-max scaling, one-hot
indicators and dense context vectors.

Statistics (minimum, maximum, vocabulary) are computed by one aggregate and can be
passed in, so a model can be applied with statistics fitted elsewhere.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def log_encode(df: DataFrame, cols: Sequence[str], mode: str = "log1p10") -> DataFrame:
    """Replace x by ``log10(x + 1)``; null for x <= -1.

    ``mode='log10'`` is the earlier variant: ``log10(x)`` with 0 kept as 0 and
    null for negative values.
    """
    out = df
    for c in cols:
        x = F.col(c).cast("double")
        if mode == "log10":
            value = F.when(x == 0, F.lit(0.0)).when(x > 0, F.log10(x))
        else:
            value = F.when(x > -1, F.log10(x + 1))
        out = out.withColumn(c, value)
    return out


def column_ranges(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """(min, max) of each column, from one aggregate."""
    if not cols:
        return {}
    row = df.agg(*[F.min(c).alias(f"{c}__lo") for c in cols], *[F.max(c).alias(f"{c}__hi") for c in cols]).first()
    return {c: (row[f"{c}__lo"], row[f"{c}__hi"]) for c in cols}


def minmax_scale(df: DataFrame, cols: Sequence[str],
                 stats: Mapping[str, tuple[float | None, float | None]] | None = None) -> DataFrame:
    """``(x - min) / (max - min)``; a constant column gives 0 and nulls stay null."""
    stats = dict(stats) if stats is not None else column_ranges(df, cols)
    out = df
    for c in cols:
        lo, hi = stats[c]
        x = F.col(c).cast("double")
        if lo is None or hi is None or hi == lo:
            value = F.when(x.isNotNull(), F.lit(0.0))
        else:
            value = (x - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
        out = out.withColumn(c, value)
    return out


def cyclical_encode(df: DataFrame, cols: Sequence[str], period: Mapping[str, float] | None = None) -> DataFrame:
    """Add ``sin_<c>`` and ``cos_<c>`` of ``2 pi x / P``, keeping x.

    P is the observed maximum unless given; a period of 0 gives nulls.
    """
    period = dict(period) if period is not None else {c: hi for c, (_, hi) in column_ranges(df, cols).items()}
    out = df
    for c in cols:
        p = period.get(c)
        if not p:
            angle = F.lit(None).cast("double")
        else:
            angle = F.lit(2 * math.pi) * F.col(c).cast("double") / F.lit(float(p))
        out = out.withColumn(f"sin_{c}", F.sin(angle)).withColumn(f"cos_{c}", F.cos(angle))
    return out


def vocabulary(df: DataFrame, cols: Sequence[str], max_levels: int = 10_000) -> dict[str, list[str]]:
    """Sorted distinct non-null values (as text) per column; fails beyond ``max_levels``.

    One aggregate over an unpivoted view; the result decides the output schema, so
    it must be bounded.
    """
    if not cols:
        return {}
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), _level_text(df, c).alias("v")) for c in cols])).alias("s")).select("s.*")
    levels = stacked.filter(F.col("v").isNotNull()).distinct()
    counts = levels.groupBy("c").count().collect()
    if any(r["count"] > max_levels for r in counts):
        raise ValueError(f"a one-hot column has more than {max_levels} levels")
    vocab: dict[str, list[str]] = {c: [] for c in cols}
    for r in levels.collect():
        vocab[r["c"]].append(r["v"])
    return {c: sorted(v) for c, v in vocab.items()}


def _level_text(df: DataFrame, c: str) -> Column:
    """Level text; booleans are spelled ``True`` and ``False``."""
    if dict(df.dtypes)[c] == "boolean":
        return F.when(F.col(c), F.lit("True")).when(~F.col(c), F.lit("False"))
    return F.col(c).cast("string")


def one_hot(df: DataFrame, cols: Sequence[str], vocab: Mapping[str, Sequence[str]] | None = None,
            keep: bool = False) -> DataFrame:
    """Replace each column with 0/1 ints named ``<col>_<value>``, levels in the given
    (or sorted) order, appended last.  A null or unlisted value gives all zeros."""
    vocab = dict(vocab) if vocab is not None else vocabulary(df, cols)
    indicators = []
    for c in cols:
        text = _level_text(df, c)
        for v in vocab[c]:
            indicators.append(F.coalesce((text == F.lit(v)).cast("int"), F.lit(0)).alias(f"{c}_{v}"))
    base = [c for c in df.columns if keep or c not in cols]
    return df.select(*base, *indicators)


def indicator_names(cols: Sequence[str], vocab: Mapping[str, Sequence[str]]) -> list[str]:
    return [f"{c}_{v}" for c in cols for v in vocab[c]]


def assemble(cols: Sequence[str]) -> Column:
    """A dense ``array<double>`` of the columns, in order."""
    return F.array(*[F.col(c).cast("double") for c in cols])
