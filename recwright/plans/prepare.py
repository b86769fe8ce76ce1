"""Preparation pipelines: from raw interactions to split, encoded training tables.

``prepare_contextual`` runs, in this order: metadata join, role projection,
logarithmic and cyclical transforms, min-max scaling, k-core pruning, rating
clean-up, first-appearance id numbering, seen-item histories, one-hot context,
binarization and the hold-out.  Scaling is fitted before pruning and splitting,
as in the original pipeline; pass fitted statistics to apply other ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recwright.functions import encoders
from recwright.operators import filters, ids, splits
from recwright.plans import apps as app_plans
from recwright.plans import movies as movie_plans
from recwright.plans import reviews as review_plans
from recwright.plans.tables import table
from recwright.session import fresh_folder, materialize
from recwright.sources import exchange

TRANSFORMS = ("log", "cyclical")


@dataclass
class Roles:
    """Column roles of an interaction table."""

    user: str
    item: str
    rating: str
    categorical: Sequence[str] = ()
    numeric: Sequence[str] = ()


@dataclass
class Prepared:
    data: DataFrame
    history: DataFrame
    users: DataFrame
    items: DataFrame
    stats: dict = field(default_factory=dict)
    context_names: list[str] = field(default_factory=list)


def row_order(df: DataFrame, name: str = "_row") -> DataFrame:
    """Add the position of each row in its source files, for first-appearance order."""
    return df.select("*", F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias(name))


def prepare_contextual(df: DataFrame, roles: Roles, order: str, meta: DataFrame | None = None,
                       key: str | None = None, meta_columns: Sequence[str] = (),
                       transforms: Mapping[str, Sequence[str]] | None = None,
                       normalize: Sequence[str] | None = None, k: int = 5, binary: bool = True,
                       split: str = "loo", test_size: float = 0.2, seed: int = 42) -> Prepared:
    """Prepare an interaction table for contextual training (see the module text).

    ``order`` names a unique, orderable column giving the rows' original order.
    """
    transforms = dict(transforms or {})
    unknown = [t for t in transforms if t not in TRANSFORMS]
    if unknown:
        raise ValueError(f"unknown transforms: {unknown}")
    if split not in ("loo", "standard"):
        raise ValueError(f"unknown split: {split}")
    if meta is not None:
        df = app_plans.join_metadata(df, meta, key or roles.item, list(meta_columns))
    data = filters.select_roles(df, roles.user, roles.item, roles.rating, roles.categorical,
                                list(roles.numeric) + [order])
    data = materialize(data)  # read by each of the steps up to the pruning
    if "log" in transforms:
        data = encoders.log_encode(data, transforms["log"])
    if "cyclical" in transforms:
        data = encoders.cyclical_encode(data, transforms["cyclical"])
    to_scale = list(normalize) if normalize is not None else list(roles.numeric)
    stats = encoders.column_ranges(data, to_scale)
    data = encoders.minmax_scale(data, to_scale, stats)
    data = filters.k_core(data, roles.user, roles.item, k, rating=roles.rating)
    data = materialize(filters.clean_ratings(data, roles.rating))
    users = ids.first_seen_dictionary(data, roles.user, [order])
    items = ids.first_seen_dictionary(data, roles.item, [order])
    data = materialize(ids.encode_ids(ids.encode_ids(data, roles.user, users), roles.item, items).drop(order))
    history = data.groupBy(roles.user).agg(F.sort_array(F.collect_set(roles.item)).alias("items"))
    vocab = encoders.vocabulary(data, list(roles.categorical))
    data = encoders.one_hot(data, list(roles.categorical), vocab)
    if binary:
        data = filters.binarize(data, roles.rating, keep_nonpositive=True)
    cyc = [f"{p}_{c}" for c in transforms.get("cyclical", []) for p in ("sin", "cos")]
    context_names = list(roles.numeric) + cyc + encoders.indicator_names(list(roles.categorical), vocab)
    if split == "loo":
        data = splits.leave_k_out(data, roles.user, 1, seed)
    else:
        data = splits.random_split(data, test_size, seed)
    return Prepared(materialize(data), history, users, items, {"ranges": stats, "vocabulary": vocab}, context_names)


def _export(prepared: Prepared, roles: Roles, name: str, folder: str) -> DataFrame:
    out = prepared.data.select(roles.user, roles.item, roles.rating, encoders.assemble(prepared.context_names)
                               .alias("context"), "split")
    exchange.write_split(out.withColumnRenamed(roles.user, "user").withColumnRenamed(roles.item, "item")
                         .withColumnRenamed(roles.rating, "rating"), folder, name, prepared.context_names)
    exchange.save_history(prepared.history, f"{folder}/{name}.history")
    return out


APP_ROLES = Roles("user", "item", "rating", ["daytime", "weather", "isweekend", "homework"], ["cnt"])


def prepare_contextual_app_usage(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Prepare app usage: metadata join (the app's rating is the rating), log count,
    scaling, k-core, rating clean-up, ids, one-hot context, binarize, hold-out.
    Writes the split files and histories; returns (user, item, rating, context, split)."""
    usage = row_order(table(spark, folder, "app_usage"))
    prepared = prepare_contextual(usage, APP_ROLES, "_row", meta=app_plans.apps(spark, folder), key="item",
                                  meta_columns=["rating"], transforms={"log": ["cnt"]}, k=k, seed=seed)
    return _export(prepared, APP_ROLES, "app_usage", fresh_folder(spark, "prepared_app_usage"))


REVIEW_ROLES = Roles("user_idx", "business_idx", "stars", ["isweekend", "season", "is_holiday", "daytime"],
                     ["latitude", "longitude", "week_number", "num_friends", "num_elite", "seniority"])


def prepare_contextual_reviews(spark: SparkSession, folder: str, k: int = 2, seed: int = 42) -> DataFrame:
    """Prepare the review context table: cyclical week, scaling, k-core, ids, one-hot
    context, binarize, hold-out; returns (user_idx, business_idx, stars, context, split)."""
    revs = review_plans.reviews(spark, folder)
    ctx, _, _ = review_plans.context_table(revs, table(spark, folder, "reviewers"), table(spark, folder, "businesses"),
                                           table(spark, folder, "holidays"))
    ordered = ctx.join(revs.select("review_id", F.struct("date", "review_id").alias("_row")), "review_id")
    prepared = prepare_contextual(ordered, REVIEW_ROLES, "_row", transforms={"cyclical": ["week_number"]}, k=k,
                                  seed=seed)
    return _export(prepared, REVIEW_ROLES, "reviews", fresh_folder(spark, "prepared_reviews"))


def prepare_implicit(df: DataFrame, user: str, item: str, rating: str, n: int = 99, seed: int = 42,
                     short_pool: str = "cap") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Binarize, hold out one row per user with two or more, fix ``n`` test negatives
    outside each user's whole history, and summarize the split.

    Returns (split rows with ``label``, candidates, summary).
    """
    labelled = filters.binarize(df, rating, out="label")
    split = materialize(splits.leave_one_out(labelled, user, seed))
    test = splits.split_parts(split)[1]
    cands = movie_plans.candidates_for(test.select(user, item), df, n, seed, short_pool=short_pool)
    summary = split.rollup("split").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(user).alias("users"),
                                        F.count_distinct(item).alias("items"))
    summary = summary.select(F.coalesce("split", F.lit("all")).alias("split"), "rows", "users", "items")
    return split, cands, summary


def prepare_implicit_ratings(spark: SparkSession, folder: str, n: int = 99, seed: int = 42) -> DataFrame:
    """Prepare movie ratings for implicit recommendation; writes the split, the test
    negatives file and the summary, and returns the split rows."""
    df = movie_plans.ratings(spark, folder)
    split, cands, summary = prepare_implicit(df, movie_plans.USER, movie_plans.ITEM, movie_plans.RATING, n, seed)
    out = fresh_folder(spark, "prepared_implicit")
    split.write.parquet(f"{out}/split")
    exchange.write_negatives(cands, f"{out}/negatives", movie_plans.USER, "gt_movie", "slot", movie_plans.ITEM)
    summary.write.parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/split")
