"""Top-k lists, popularity and degree rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recwright.operators.rows import with_global_index
from recwright.operators.sampling import explode_slots, unseen_at


def top_k(scored: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The ``k`` best rows per group by ``order``, numbered 1..k.

    The filter on the row number lets Spark apply the limit on each map task
    before the shuffle, so a large group never reaches one task whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return scored.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def ranked_limit(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k; the sort keeps only k rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def popular_items(train: DataFrame, item: str, rating: str, k: int, count_name: str = "ratings") -> DataFrame:
    """The ``k`` items with the most non-null ratings other than 0, ties to the smaller item."""
    counts = (
        train.filter(F.col(rating).isNotNull() & (F.col(rating) != 0))
        .groupBy(item)
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    return ranked_limit(counts, [F.col(count_name).desc(), F.col(item).asc()], k)


def top_values(df: DataFrame, col: str, k: int = 5, count_name: str = "uses") -> DataFrame:
    """The ``k`` most frequent non-null values of ``col``, ties by value ascending."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    return ranked_limit(counts, [F.col(count_name).desc(), F.col(col).asc()], k)


def degree_ranking(df: DataFrame, key: str, degree: str = "degree", position: str = "position") -> DataFrame:
    """All keys by falling row count, then ascending key, with positions 1..n."""
    degrees = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(degree))
    indexed, _ = with_global_index(degrees, [F.col(degree).desc(), F.col(key).asc()], name="_p")
    return indexed.withColumn(position, F.col("_p") + 1).drop("_p")


def top_k_unseen(ranking: DataFrame, seen_positions: DataFrame, user: str, k: int, n_ranked: int) -> DataFrame:
    """Per user, the first ``k`` entries of a global ranking the user has not seen.

    ``ranking`` holds ``pos`` 0..n_ranked-1; ``seen_positions`` holds (user,
    ``seen``): the sorted positions of the user's seen entries.  The i-th unseen
    position is found by binary search in the seen array, so the per-user lists
    are produced without joining the user against the whole ranking.
    """
    n_lists = F.least(F.lit(k).cast("bigint"), F.lit(n_ranked).cast("bigint") - F.size("seen"))
    staged = seen_positions.withColumn("_shifted", F.transform(F.col("seen"), lambda x, i: x - i)) \
        .withColumn("_n", n_lists)
    picks = staged.withColumn(
        "_pos", F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("_n") - 1),
                            lambda r: unseen_at(r, F.col("_shifted")))
    ).withColumn("_pos", F.when(F.col("_n") > 0, F.col("_pos")).otherwise(F.array().cast("array<bigint>")))
    exploded = explode_slots(picks.select(user, "_pos"), "_pos", slot="rank", value="pos")
    return exploded.join(ranking, "pos")
