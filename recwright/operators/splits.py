"""Train and test splits.  Each returns its input rows with a ``split`` column.

Random choices come from the seeded content hash, so a split is repeatable for a
seed on any cluster layout.  Per-user choices are made with a ranking window that
Spark plans as a group limit: each map task keeps only the best few rows of each
user before the shuffle, so a user holding a large share of the rows does not
land on one task.  Chosen rows are joined back on their full identity, a key with
no hot values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recwright.functions.hashing import seeded_hash
from recwright.operators.rows import null_safe_join, number_copies, with_global_index

TRAIN = "train"
TEST = "test"


def _numbered(df: DataFrame, seed: int, purpose: str) -> tuple[DataFrame, list[str]]:
    numbered = number_copies(df, name="_copy")
    ident = list(df.columns) + ["_copy"]
    return numbered.withColumn("_h", seeded_hash(seed, purpose, *[F.col(c) for c in ident])), ident


def _random_picks(numbered: DataFrame, user: str, ident: list[str], k: int) -> DataFrame:
    order = [F.col("_h")] + [F.col(c).asc_nulls_first() for c in ident]
    w = Window.partitionBy(user).orderBy(*order)
    return numbered.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)


def _mark(numbered: DataFrame, chosen: DataFrame, ident: list[str], chosen_label: str, other_label: str,
          split_col: str) -> DataFrame:
    flagged = chosen.select(*ident, F.lit(True).alias("_chosen"))
    out = null_safe_join(numbered, flagged, ident, "left")
    label = F.when(F.col("_chosen"), F.lit(chosen_label)).otherwise(F.lit(other_label))
    return out.withColumn(split_col, label).drop("_chosen", "_h", "_copy")


def _user_counts(numbered: DataFrame, user: str) -> DataFrame:
    return numbered.groupBy(user).agg(F.count(F.lit(1)).alias("_n"))


def leave_k_out(df: DataFrame, user: str, k: int = 1, seed: int = 42, split_col: str = "split") -> DataFrame:
    """Hold out ``k`` random rows per user when the user has more than ``k + 1`` rows,
    one row when the user has more than two, and none otherwise."""
    numbered, ident = _numbered(df, seed, "leave_k_out")
    picks = _random_picks(numbered, user, ident, max(k, 1))
    quota = (
        F.when(F.col("_n") > k + 1, F.lit(k)).when(F.col("_n") > 2, F.lit(1)).otherwise(F.lit(0))
    )
    picks = picks.join(_user_counts(numbered, user), user).filter(F.col("_rn") <= quota)
    return _mark(numbered, picks, ident, TEST, TRAIN, split_col)


def leave_one_out(df: DataFrame, user: str, seed: int = 42, split_col: str = "split") -> DataFrame:
    """Hold out one random row of every user with at least two rows."""
    numbered, ident = _numbered(df, seed, "leave_one_out")
    picks = _random_picks(numbered, user, ident, 1)
    picks = picks.join(_user_counts(numbered, user), user).filter(F.col("_n") >= 2)
    return _mark(numbered, picks, ident, TEST, TRAIN, split_col)


def keep_one_in(df: DataFrame, user: str, seed: int = 42, split_col: str = "split") -> DataFrame:
    """Keep one random row per user in train and put the user's other rows in test."""
    numbered, ident = _numbered(df, seed, "keep_one_in")
    picks = _random_picks(numbered, user, ident, 1)
    return _mark(numbered, picks, ident, TRAIN, TEST, split_col)


def random_split(df: DataFrame, test_size: float = 0.2, seed: int = 42, split_col: str = "split") -> DataFrame:
    """Exactly ``ceil(test_size * N)`` rows, chosen uniformly at random, go to test."""
    numbered, ident = _numbered(df, seed, "random_split")
    order = [F.col("_h")] + [F.col(c).asc_nulls_first() for c in ident]
    indexed, total = with_global_index(numbered, order, name="_gi")
    n_test = math.ceil(test_size * total - 1e-9)
    label = F.when(F.col("_gi") < n_test, F.lit(TEST)).otherwise(F.lit(TRAIN))
    return indexed.withColumn(split_col, label).drop("_gi", "_h", "_copy")


def latest_holdout(df: DataFrame, user: str, order: Sequence[str], split_col: str = "split") -> DataFrame:
    """For every user with at least two rows, the greatest row in ``order`` (all
    columns descending, in the given sequence) is test; one copy only if repeated."""
    numbered = number_copies(df, name="_copy")
    rest = [c for c in df.columns if c not in order and c != user]
    key = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest], F.col("_copy"))
    last = numbered.groupBy(user).agg(F.count(F.lit(1)).alias("_n"), F.max(key).alias("_last"))
    chosen = last.filter(F.col("_n") >= 2).select(user, "_last.*")
    ident = [user] + list(order) + rest + ["_copy"]
    out = _mark(numbered.withColumn("_h", F.lit(0)), chosen, ident, TEST, TRAIN, split_col)
    return out.select(*df.columns, split_col)


def split_parts(split: DataFrame, split_col: str = "split") -> tuple[DataFrame, DataFrame]:
    """The train and test rows of a split table, without the split column."""
    train = split.filter(F.col(split_col) == TRAIN).drop(split_col)
    test = split.filter(F.col(split_col) == TEST).drop(split_col)
    return train, test


def item_safe_split(df: DataFrame, user: str, item: str, order: Sequence[str], k: int = 1, seed: int = 42,
                    split_col: str = "split") -> DataFrame:
    """Hold out one random distinct item per user, keeping every item trainable.

    The first row (in ``order``) of the chosen (user, item) pair becomes the test
    row and the pair's other rows are dropped, so the pair never appears in both
    parts.  A held-out pair goes back to train, whole, when taking it would leave
    its item fewer than ``k`` train rows; pairs are considered per item in hash
    order.  Run a joint degree filter first so every item starts with enough rows.
    """
    pairs = df.groupBy(user, item).agg(F.count(F.lit(1)).alias("_pair_rows"))
    pairs = pairs.withColumn("_h", seeded_hash(seed, "item_safe", F.col(user), F.col(item)))
    w_user = Window.partitionBy(user).orderBy("_h", item)
    chosen = pairs.withColumn("_rn", F.row_number().over(w_user)).filter(F.col("_rn") == 1).drop("_rn")
    degrees = df.groupBy(item).agg(F.count(F.lit(1)).alias("_deg"))
    w_item = Window.partitionBy(item).orderBy("_h", user).rowsBetween(Window.unboundedPreceding, 0)
    chosen = (
        chosen.join(degrees, item)
        .withColumn("_taken", F.sum("_pair_rows").over(w_item))
        .filter(F.col("_deg") - F.col("_taken") >= k)
        .select(user, item, F.lit(True).alias("_held"))
    )
    numbered = number_copies(df, name="_copy").join(chosen, [user, item], "left")
    w_pair = Window.partitionBy(user, item).orderBy(*[F.col(c).asc_nulls_first() for c in order], "_copy")
    held = numbered.filter(F.col("_held"))
    test = held.withColumn("_rn", F.row_number().over(w_pair)).filter(F.col("_rn") == 1)
    test = test.drop("_rn").withColumn(split_col, F.lit(TEST))
    train = numbered.filter(F.col("_held").isNull()).withColumn(split_col, F.lit(TRAIN))
    return test.unionByName(train).drop("_held", "_copy")


def split_audit(split: DataFrame, key: str, role: str, k: int = 1, split_col: str = "split") -> DataFrame:
    """Ids found only in train, only in test or in both, and the smallest train degree."""
    per_key = split.groupBy(key).agg(
        F.count_if(F.col(split_col) == TRAIN).alias("_train"),
        F.count_if(F.col(split_col) == TEST).alias("_test"),
    )
    return per_key.agg(
        F.count_if((F.col("_train") > 0) & (F.col("_test") == 0)).alias("only_train"),
        F.count_if((F.col("_train") == 0) & (F.col("_test") > 0)).alias("only_test"),
        F.count_if((F.col("_train") > 0) & (F.col("_test") > 0)).alias("both"),
        F.min(F.when(F.col("_train") > 0, F.col("_train"))).alias("min_train_degree"),
    ).select(
        F.lit(role).alias("role"), "only_train", "only_test", "both", "min_train_degree",
        (F.col("min_train_degree") > k).alias("degrees_ok"),
    )
