"""Jobs over movie ratings: pruning, id dictionaries, splits, sampling, popularity
recommendation and its evaluation.

Ratings are ``movie_ratings(user_id, movie_id, rating, ts)``.  Several jobs use
the latest-rating hold-out: for each user with at least two rows, the row with
the largest ``ts`` (ties: larger movie_id, then larger rating) is the test row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recwright.operators import filters, ids, metrics, ranking, sampling, splits
from recwright.operators.rows import number_copies, with_global_index
from recwright.plans.tables import table
from recwright.session import fresh_folder
from recwright.sources import delimited, exchange

USER, ITEM, RATING, TS = "user_id", "movie_id", "rating", "ts"
RATING_COLUMNS = [USER, ITEM, RATING, TS]


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "movie_ratings").select(*RATING_COLUMNS)


def latest_split(df: DataFrame) -> DataFrame:
    """The latest-rating hold-out of a ratings table, with a ``split`` column."""
    return splits.latest_holdout(df, USER, [TS, ITEM, RATING])


# ---------------------------------------------------------------- pruning and cleaning

def k_core_ratings(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Prune until every remaining user and movie has more than ``k`` rated rows."""
    return filters.k_core(ratings(spark, folder), USER, ITEM, k, rating=RATING)


def min_degree_filter(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Drop all rows of users with ``k`` or fewer rated rows, in one pass."""
    return filters.min_degree_filter(ratings(spark, folder), USER, k, rating=RATING)


def joint_degree_filter(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Keep rows whose user and movie both have more than ``k`` rows in the input."""
    return filters.joint_degree_filter(ratings(spark, folder), USER, ITEM, k)


def implicit_feedback_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct positively rated (user, movie) pairs valued 1, with the matrix shape."""
    out = filters.implicit_matrix(ratings(spark, folder), USER, ITEM, RATING)
    return out.select(USER, ITEM, "value", "n_users", F.col("n_items").alias("n_movies"))


def binarize_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Positive ratings become label 1, all others 0."""
    out = filters.binarize(ratings(spark, folder), RATING, out="label")
    return out.select(USER, ITEM, TS, "label")


def reduction_report(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Users, movies and rows before and after k-core pruning, and the share removed."""
    raw = ratings(spark, folder)
    kept = filters.k_core(raw, USER, ITEM, k, rating=RATING)

    def counts(df: DataFrame, tag: str) -> DataFrame:
        return df.agg(F.count_distinct(USER).alias(f"{tag}_users"), F.count_distinct(ITEM).alias(f"{tag}_items"),
                      F.count(F.lit(1)).alias(f"{tag}_rows"))

    both = counts(raw, "raw").crossJoin(counts(kept, "kept"))
    rows = [F.struct(F.lit(m).alias("measure"), F.col(f"raw_{m}").alias("raw"), F.col(f"kept_{m}").alias("kept"))
            for m in ("users", "items", "rows")]
    out = both.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    pct = F.try_divide(F.lit(100.0) * (F.col("raw") - F.col("kept")), F.col("raw").cast("double"))
    return out.withColumn("removed_pct", pct)


# ---------------------------------------------------------------- id dictionaries

def sorted_id_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """Users and movies numbered from 0 in ascending raw-id order."""
    df = ratings(spark, folder)
    users = ids.sorted_dictionary(df, USER).select(F.lit("user").alias("role"), F.col(USER).alias("raw_id"), "idx")
    items = ids.sorted_dictionary(df, ITEM).select(F.lit("item").alias("role"), F.col(ITEM).alias("raw_id"), "idx")
    return users.unionByName(items)


def decode_dense_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode ratings with the sorted dictionaries, then map the numbers back to raw ids."""
    df = ratings(spark, folder)
    users, items = ids.sorted_dictionary(df, USER), ids.sorted_dictionary(df, ITEM)
    encoded = ids.encode_ids(ids.encode_ids(df, USER, users), ITEM, items)
    return ids.decode_ids(ids.decode_ids(encoded, USER, users, USER), ITEM, items, ITEM)


def id_contiguity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whether user and movie ids form gap-free ranges."""
    return ids.id_contiguity(ratings(spark, folder), [USER, ITEM])


def id_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps between neighbouring sorted distinct user and movie ids."""
    df = ratings(spark, folder)
    return ids.id_gaps(df, USER).unionByName(ids.id_gaps(df, ITEM))


def movie_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every rated movie with its 0-based position in ascending id order."""
    return sampling.item_catalog(ratings(spark, folder), col=ITEM)


def movie_degree_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """All rated movies by falling number of ratings, with positions 1..n."""
    return ranking.degree_ranking(ratings(spark, folder), ITEM)


def user_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's ascending distinct rated movies, before any split."""
    hist = ratings(spark, folder).groupBy(USER).agg(F.sort_array(F.collect_set(ITEM)).alias("movies"))
    return hist.withColumn("n_movies", F.size("movies"))


def history_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the user histories as a table in a fresh folder and load them back."""
    path = fresh_folder(spark, "history")
    exchange.save_history(user_histories(spark, folder).select(USER, "movies"), path)
    return exchange.load_history(spark, path)


# ---------------------------------------------------------------- splits

def _with_split(df: DataFrame, split: DataFrame) -> DataFrame:
    return split.select(*RATING_COLUMNS, "split")


def leave_k_out_split(spark: SparkSession, folder: str, k: int = 1, seed: int = 42) -> DataFrame:
    """``k`` random test rows per user with more than k + 1 rows; one if more than two."""
    df = ratings(spark, folder)
    return _with_split(df, splits.leave_k_out(df, USER, k, seed))


def leave_one_out_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """One random test row per user with at least two rows."""
    df = ratings(spark, folder)
    return _with_split(df, splits.leave_one_out(df, USER, seed))


def random_holdout_split(spark: SparkSession, folder: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Exactly ceil(test_size * N) random rows go to test."""
    df = ratings(spark, folder)
    return _with_split(df, splits.random_split(df, test_size, seed))


def keep_one_in_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """One random train row per user; the user's other rows are test."""
    df = ratings(spark, folder)
    return _with_split(df, splits.keep_one_in(df, USER, seed))


def item_safe_split(spark: SparkSession, folder: str, k: int = 1, seed: int = 42) -> DataFrame:
    """After a joint degree filter, hold out one random distinct movie per user while
    every movie keeps at least ``k`` train rows."""
    df = filters.joint_degree_filter(ratings(spark, folder), USER, ITEM, k)
    return _with_split(df, splits.item_safe_split(df, USER, ITEM, [TS, RATING], k, seed))


def split_coverage_audit(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    """Ids only in train, only in test or in both under the latest-rating hold-out."""
    split = latest_split(ratings(spark, folder)).cache()
    return splits.split_audit(split, USER, "user", k).unionByName(splits.split_audit(split, ITEM, "item", k))


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, users and movies of all data, train and test under the latest-rating hold-out."""
    split = latest_split(ratings(spark, folder))
    out = split.rollup("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(USER).alias("users"), F.count_distinct(ITEM).alias("items"))
    return out.select(F.coalesce(F.col("split"), F.lit("all")).alias("split"), "rows", "users", "items")


# ---------------------------------------------------------------- sampling

def _catalog_and_seen(df: DataFrame, history: DataFrame | None = None) -> tuple[DataFrame, int, DataFrame]:
    catalog = sampling.item_catalog(df, col=ITEM)
    n_items = catalog.count()
    source = history if history is not None else df
    encoded = source.select(USER, ITEM).join(catalog, ITEM)
    return catalog, n_items, sampling.seen_arrays(encoded, USER, "idx")


def _decode(rows: DataFrame, catalog: DataFrame, idx: str = "value") -> DataFrame:
    dictionary = catalog.select(F.col("idx").alias(idx), F.col(ITEM).alias("_raw"))
    return rows.join(dictionary, idx).drop(idx)


def candidates_for(test: DataFrame, df: DataFrame, n: int = 99, seed: int = 42, short_pool: str = "cap") -> DataFrame:
    """Slot 0: the test movie (label 1); slots 1..n: distinct catalog movies the user
    never rated (label 0), or all of them if there are fewer."""
    catalog, n_items, seen = _catalog_and_seen(df)
    cases = test.select(USER, F.col(ITEM).alias("gt_movie"))
    drawn = sampling.draw_unseen(cases, seen, USER, n_items, n, seed, "eval_candidates", [USER, "gt_movie"],
                                 short_pool=short_pool)
    negs = _decode(sampling.explode_slots(drawn, "negatives"), catalog)
    negs = negs.select(USER, "gt_movie", "slot", F.col("_raw").alias(ITEM), F.lit(0).alias("label"))
    pos = cases.select(USER, "gt_movie", F.lit(0).alias("slot"), F.col("gt_movie").alias(ITEM), F.lit(1).alias("label"))
    return pos.unionByName(negs)


def short_pools(test: DataFrame, df: DataFrame, n: int = 99) -> DataFrame:
    """Users with a test row who have fewer than ``n`` unrated movies, and how many they have (``pool``)."""
    _, n_items, seen = _catalog_and_seen(df)
    sizes = test.select(USER).distinct().join(seen, USER, "left")
    return sizes.select(USER, (F.lit(n_items) - F.coalesce(F.size("seen"), F.lit(0))).cast("bigint").alias("pool")).filter(F.col("pool") < n)


def eval_candidates(spark: SparkSession, folder: str, n: int = 99, seed: int = 42, report: str | None = None) -> DataFrame:
    """Per latest test rating: the positive and ``n`` distinct never-rated movies, or all of them if there are fewer.

    The users with fewer are written to ``report``, by default a new folder beside other intermediate tables.
    """
    df = ratings(spark, folder)
    test = splits.split_parts(latest_split(df))[1]
    short_pools(test, df, n).write.parquet(report or fresh_folder(spark, "short-pools"))
    return candidates_for(test, df, n, seed)


def capped_candidates(spark: SparkSession, folder: str, n: int = 99, seed: int = 42) -> DataFrame:
    """Candidates from train movies only, outside the user's train movies and test
    movie; the whole pool when it has fewer than ``n`` movies."""
    train, test = splits.split_parts(latest_split(ratings(spark, folder)))
    train_catalog = sampling.item_catalog(train, col=ITEM)
    n_items = train_catalog.count()
    excluded = train.select(USER, ITEM).unionByName(test.select(USER, ITEM)).join(train_catalog, ITEM)
    seen = sampling.seen_arrays(excluded, USER, "idx")
    cases = test.select(USER, F.col(ITEM).alias("gt_movie"))
    drawn = sampling.draw_unseen(cases, seen, USER, n_items, n, seed, "capped_candidates", [USER, "gt_movie"],
                                 short_pool="cap")
    negs = _decode(sampling.explode_slots(drawn, "negatives"), train_catalog)
    negs = negs.select(USER, "gt_movie", "slot", F.col("_raw").alias(ITEM), F.lit(0).alias("label"))
    pos = cases.select(USER, "gt_movie", F.lit(0).alias("slot"), F.col("gt_movie").alias(ITEM), F.lit(1).alias("label"))
    return pos.unionByName(negs)


def negatives_for_training(df: DataFrame, n: int = 5, seed: int = 42, epoch: int = 0,
                           universe: DataFrame | None = None, short_pool: str = "cap") -> DataFrame:
    """Per rating row (copies told apart by ``copy``): the positive in slot 0 with its
    rating, then ``n`` distinct never-rated movies, or all of them if there are fewer, redrawn for each epoch.

    Catalog and seen movies come from ``universe`` (default ``df``), so training
    rows can draw negatives outside the user's whole history.  A ``df`` that
    already has its ``copy`` numbers (from ``number_copies`` over user, movie and
    ts) is used as it is, so repeated epochs do not number it again.
    """
    catalog, n_items, seen = _catalog_and_seen(universe if universe is not None else df)
    numbered = df if "copy" in df.columns else number_copies(df, by=[USER, ITEM, TS])
    cases = numbered.withColumnRenamed(ITEM, "gt_movie")
    keys = [USER, "gt_movie", TS, "copy"]
    pos = cases.select(*keys, F.lit(0).alias("slot"), F.col("gt_movie").alias(ITEM), F.lit(1).alias("label"),
                       F.col(RATING))
    if n == 0:
        return pos
    drawn = sampling.draw_unseen(cases.select(*keys), seen, USER, n_items, n, seed, f"train_negatives|{epoch}", keys,
                                 short_pool=short_pool)
    negs = _decode(sampling.explode_slots(drawn, "negatives"), catalog)
    negs = negs.select(*keys, "slot", F.col("_raw").alias(ITEM), F.lit(0).alias("label"),
                       F.lit(None).cast("double").alias(RATING))
    return pos.unionByName(negs)


def train_negatives(spark: SparkSession, folder: str, n: int = 5, seed: int = 42, epoch: int = 0) -> DataFrame:
    """Training rows with ``n`` fresh negatives each for one epoch."""
    return negatives_for_training(ratings(spark, folder), n, seed, epoch)


def negatives_with_replacement(spark: SparkSession, folder: str, n: int = 4, seed: int = 42,
                               epoch: int = 0) -> DataFrame:
    """Per distinct positive pair, ``n`` independent draws from the user's unrated movies."""
    df = ratings(spark, folder)
    catalog, n_items, seen = _catalog_and_seen(df)
    pairs = df.filter(F.col(RATING) > 0).select(USER, ITEM).distinct()
    drawn = sampling.draw_unseen_with_replacement(pairs, seen, USER, n_items, n, seed,
                                                  f"with_replacement|{epoch}", [USER, ITEM])
    rows = sampling.explode_slots(drawn, "negatives", slot="draw")
    return _decode(rows, catalog).select(USER, ITEM, "draw", F.col("_raw").alias("neg_movie"))


def unseen_movies(spark: SparkSession, folder: str, age: int = 1) -> DataFrame:
    """Every catalog movie each chosen viewer has not rated, for full ranking.

    Each user's unrated movies are enumerated from the sorted seen array, so no
    users x movies product is formed and filtered.
    """
    df = ratings(spark, folder)
    viewers = table(spark, folder, "viewers").filter(F.col("age") == age).select(USER)
    catalog, n_items, seen = _catalog_and_seen(df)
    chosen = seen.join(viewers, USER, "left_semi").withColumn(
        "_shifted", F.transform(F.col("seen"), lambda x, i: x - i)).withColumn(
        "_m", F.lit(n_items).cast("bigint") - F.size("seen"))
    listed = chosen.withColumn(
        "_u", F.when(F.col("_m") > 0, F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("_m") - 1),
                                                   lambda r: sampling.unseen_at(r, F.col("_shifted")))))
    rows = sampling.explode_slots(listed.select(USER, "_u"), "_u").drop("slot")
    return _decode(rows, catalog).select(USER, F.col("_raw").alias(ITEM))


# ---------------------------------------------------------------- popularity

def popular_movies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` movies with the most non-null, non-zero ratings."""
    top = ranking.popular_items(ratings(spark, folder), ITEM, RATING, k)
    return top.select(F.col("rank").cast("int"), ITEM, "ratings")


def popularity_top10_eval(spark: SparkSession, folder: str, k: int = 10, seed: int = 42) -> DataFrame:
    """How good is one global most-popular top-k on each user's randomly held-out rating?

    Writes the held-out split and the popularity list, then scores every test row
    against the list.  Seen movies stay in the list.
    """
    df = ratings(spark, folder)
    out = fresh_folder(spark, "popularity_eval")
    splits.leave_k_out(df, USER, 1, seed).write.parquet(f"{out}/split")
    split = spark.read.parquet(f"{out}/split")
    train, test = splits.split_parts(split)
    ranking.popular_items(train, ITEM, RATING, k).write.parquet(f"{out}/popular")
    top = spark.read.parquet(f"{out}/popular")
    scored = test.join(F.broadcast(top.select(ITEM, "rank")), ITEM, "left")
    return scored.agg(
        F.lit(k).cast("int").alias("k"),
        F.count(F.lit(1)).alias("cases"),
        F.avg(metrics.hit(F.col("rank"), k)).alias("hr"),
        F.avg(metrics.binary_dcg(F.col("rank"), k)).alias("ndcg"),
    )


def _train_counts(train: DataFrame) -> DataFrame:
    return train.groupBy(ITEM).agg(F.count(F.lit(1)).alias("score"))


def unseen_popular_lists(split: DataFrame, k: int = 10) -> DataFrame:
    """Per user with a test row: the ``k`` most popular train movies the user has not
    rated in train (user_id, rank, movie_id, score)."""
    train, test = splits.split_parts(split)
    counts = _train_counts(train)
    ranked, n_ranked = with_global_index(counts, [F.col("score").desc(), F.col(ITEM).asc()], name="pos")
    users = test.select(USER).distinct()
    seen = (
        train.select(USER, ITEM).distinct().join(ranked.select(ITEM, "pos"), ITEM)
        .groupBy(USER).agg(F.sort_array(F.collect_list("pos")).alias("seen"))
    )
    seen = users.join(seen, USER, "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<bigint>")))
    lists = ranking.top_k_unseen(ranked, seen, USER, k, n_ranked)
    return lists.select(USER, "rank", ITEM, F.col("score").cast("double").alias("score"))


def top_k_unseen_popular(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The popularity recommender's per-user lists under the latest-rating hold-out."""
    return unseen_popular_lists(latest_split(ratings(spark, folder)), k)


def _popularity_case_metrics(spark: SparkSession, folder: str, k: int, gain: str) -> DataFrame:
    split = latest_split(ratings(spark, folder)).cache()
    lists = unseen_popular_lists(split, k)
    test = splits.split_parts(split)[1].select(USER, ITEM, RATING)
    return metrics.ranked_metrics(lists, test, [USER], ITEM, k, rel=RATING if gain != "binary" else None, gain=gain)


def popularity_ranking_metrics(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Mean HR, MRR and NDCG at ``k`` of the per-user popularity lists."""
    per_case = _popularity_case_metrics(spark, folder, k, "binary")
    return per_case.agg(F.lit(k).cast("int").alias("k"), F.count(F.lit(1)).alias("cases"),
                        F.avg("hit").alias("hr"), F.avg("rr").alias("mrr"), F.avg("ndcg").alias("ndcg"))


def full_ranking_eval(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Mean HR, MRR and NDCG at ``k`` of train popularity when each latest test
    rating is ranked against every catalog movie the user has not rated in train.

    A movie's score is its number of train rows (0 if none); ties are pessimistic,
    so the positive ranks below every candidate with an equal score.  The rank is
    counted, not sorted per user: the movies scoring at least the positive's score
    (read off one range-partitioned popularity ranking) minus the user's own train
    movies among them.  The work grows with the users' histories, not with users
    times catalog.
    """
    train, test = splits.split_parts(latest_split(ratings(spark, folder)))
    catalog = ratings(spark, folder).select(ITEM).distinct()
    scores = catalog.join(_train_counts(train), ITEM, "left").select(
        ITEM, F.coalesce(F.col("score"), F.lit(0)).alias("score"))
    ranked, _ = with_global_index(scores, [F.col("score").desc(), F.col(ITEM).asc()], name="_p")
    at_least = ranked.groupBy(F.col("score").alias("gt_score")).agg((F.max("_p") + 1).alias("at_least"))
    gt = scores.select(F.col(ITEM).alias("gt_movie"), F.col("score").alias("gt_score"))
    cases = test.select(USER, F.col(ITEM).alias("gt_movie")).join(gt, "gt_movie").join(at_least, "gt_score")
    seen = train.select(USER, ITEM).distinct().join(scores, ITEM)
    above = (
        seen.join(cases.select(USER, "gt_movie", "gt_score"), USER)
        .filter((F.col(ITEM) != F.col("gt_movie")) & (F.col("score") >= F.col("gt_score")))
        .groupBy(USER).agg(F.count(F.lit(1)).alias("seen_above"))
    )
    per_case = cases.join(above, USER, "left").withColumn(
        "positive_rank", (F.col("at_least") - F.coalesce(F.col("seen_above"), F.lit(0))).cast("int"))
    return metrics.single_relevant_means(per_case, "positive_rank", k)


def graded_ndcg(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Linear- and exponential-gain NDCG at ``k`` of the popularity lists, ratings as relevance."""
    lin = _popularity_case_metrics(spark, folder, k, "linear").select(USER, F.col("ndcg").alias("lin"))
    exp = _popularity_case_metrics(spark, folder, k, "exponential").select(USER, F.col("ndcg").alias("exp"))
    return lin.join(exp, USER).agg(F.lit(k).cast("int").alias("k"), F.count(F.lit(1)).alias("cases"),
                                   F.avg("lin").alias("linear_ndcg"), F.avg("exp").alias("exponential_ndcg"))


def _scored_candidates(spark: SparkSession, folder: str, n: int, seed: int) -> DataFrame:
    df = ratings(spark, folder)
    split = latest_split(df).cache()
    train, test = splits.split_parts(split)
    cands = candidates_for(test, df, n, seed)
    return cands.join(_train_counts(train), ITEM, "left").withColumn("score", F.coalesce("score", F.lit(0)))


def evaluate_sampled_ranking(spark: SparkSession, folder: str, k: int = 10, n: int = 99, seed: int = 42) -> DataFrame:
    """Mean HR, MRR and NDCG at ``k`` ranking each positive against its sampled negatives
    by train popularity, with pessimistic ties."""
    cands = _scored_candidates(spark, folder, n, seed)
    ranks = metrics.positive_rank(cands, [USER], ITEM, "score", "label")
    return metrics.single_relevant_means(ranks, "positive_rank", k)


def evaluate_cases(spark: SparkSession, folder: str, k: int = 10, n: int = 99, seed: int = 42) -> DataFrame:
    """Per case HR and NDCG at ``k`` against stored candidates, repeated ones collapsed."""
    path = fresh_folder(spark, "candidates")
    _scored_candidates(spark, folder, n, seed).write.parquet(path)
    stored = spark.read.parquet(path)
    ranks = metrics.positive_rank(stored, [USER], ITEM, "score", "label")
    gt = stored.filter(F.col("slot") == 0).select(USER, "gt_movie").distinct()
    r = F.col("positive_rank")
    return ranks.join(gt, USER).select(USER, "gt_movie", "positive_rank", metrics.hit(r, k).alias("hr"),
                                       metrics.binary_dcg(r, k).alias("ndcg"))


def prediction_loss(spark: SparkSession, folder: str, n: int = 99, seed: int = 42) -> DataFrame:
    """Mean BCE and squared error of popularity-share probabilities on the candidates."""
    cands = _scored_candidates(spark, folder, n, seed)
    df = ratings(spark, folder)
    top = _train_counts(splits.split_parts(latest_split(df))[0]).agg(F.max("score").alias("_max"))
    with_p = cands.crossJoin(F.broadcast(top)).withColumn(
        "p", F.col("score") / (F.coalesce(F.col("_max"), F.lit(0)) + 1))
    return metrics.prediction_loss(with_p, "p", "label")


def rating_errors(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE and MAE of a per-movie mean-rating predictor on the latest test ratings."""
    train, test = splits.split_parts(latest_split(ratings(spark, folder)))
    means = train.groupBy(ITEM).agg(F.avg(RATING).alias("pred"))
    return metrics.rating_errors(test.join(means, ITEM), "pred", RATING)


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct users and distinct items of each interaction table."""
    specs = [("movie_ratings", USER, ITEM), ("app_usage", "user", "item"), ("reviews", "user_id", "business_id")]
    parts = []
    for name, u, i in specs:
        parts.append(table(spark, folder, name).agg(
            F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("rows"),
            F.count_distinct(u).alias("users"), F.count_distinct(i).alias("items")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ratings_with_viewers(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings with viewer demographics and movie titles; unmatched rows dropped."""
    viewers = table(spark, folder, "viewers").select(USER, "gender", "age", "occupation", "zip_code")
    movies = table(spark, folder, "movies").select(ITEM, "title", "genres")
    return ratings(spark, folder).join(viewers, USER).join(movies, ITEM).select(
        *RATING_COLUMNS, "gender", "age", "occupation", "zip_code", "title", "genres")


# ---------------------------------------------------------------- exchange formats

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"
MOVIES_SCHEMA = "movie_id bigint, title string, genres string"


def ratings_delimited_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write ratings as headerless ``::`` text and read them back with an explicit schema."""
    from pyspark.sql.types import _parse_datatype_string

    path = fresh_folder(spark, "ratings_dat")
    delimited.write_delimited(ratings(spark, folder), path, sep="::", header=False, quote=False)
    return delimited.read_headerless(spark, path, _parse_datatype_string(RATINGS_SCHEMA), sep="::")


def movies_latin1_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the movie list as Latin-1 ``::`` text and read it back with that encoding."""
    from pyspark.sql.types import _parse_datatype_string

    path = fresh_folder(spark, "movies_dat")
    movies = table(spark, folder, "movies").select("movie_id", "title", "genres")
    delimited.write_delimited(movies, path, sep="::", header=False, quote=False, encoding="ISO-8859-1")
    return delimited.read_headerless(spark, path, _parse_datatype_string(MOVIES_SCHEMA), sep="::",
                                     encoding="ISO-8859-1")


def negatives_file_roundtrip(spark: SparkSession, folder: str, n: int = 99, seed: int = 42) -> DataFrame:
    """Store the fixed test negatives as ``(user, movie)`` lines followed by the
    negatives, and parse them back keyed by the leading pair."""
    cands = eval_candidates(spark, folder, n, seed)
    path = fresh_folder(spark, "negatives")
    exchange.write_negatives(cands, path, USER, "gt_movie", "slot", ITEM)
    return exchange.read_negatives(spark, path, USER, "gt_movie", "slot", ITEM)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables that state the exact result of the
# deterministic jobs above; the test suite compares the jobs with them.

# The latest-rating hold-out as a relation ``s``.
_LATEST_SPLIT = """
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, movie_id DESC, rating DESC) AS rn,
             count(*) OVER (PARTITION BY user_id) AS n FROM movie_ratings),
s AS (SELECT user_id, movie_id, rating, ts,
             CASE WHEN rn = 1 AND n >= 2 THEN 'test' ELSE 'train' END AS split FROM r)"""

FULL_RANKING_EVAL_SQL = "WITH " + _LATEST_SPLIT + """,
pop AS (SELECT movie_id, count(*) AS score FROM s WHERE split = 'train' GROUP BY movie_id),
sc AS (SELECT c.movie_id, coalesce(p.score, 0) AS score
       FROM (SELECT DISTINCT movie_id FROM movie_ratings) c LEFT JOIN pop p USING (movie_id)),
seen AS (SELECT DISTINCT user_id, movie_id FROM s WHERE split = 'train'),
cases AS (SELECT t.user_id, t.movie_id AS gt_movie, sc.score AS gt_score
          FROM s t JOIN sc USING (movie_id) WHERE t.split = 'test'),
ranks AS (SELECT c.user_id, 1 + count(*) FILTER (WHERE m.movie_id <> c.gt_movie AND m.score >= c.gt_score
                                                    AND NOT EXISTS (SELECT 1 FROM seen x WHERE x.user_id = c.user_id
                                                                    AND x.movie_id = m.movie_id)) AS positive_rank
          FROM cases c CROSS JOIN sc m GROUP BY c.user_id)
SELECT CAST(10 AS INTEGER) AS k, count(*) AS cases,
       avg(CASE WHEN positive_rank <= 10 THEN 1.0 ELSE 0.0 END) AS hr,
       avg(CASE WHEN positive_rank <= 10 THEN 1.0 / positive_rank ELSE 0.0 END) AS mrr,
       avg(CASE WHEN positive_rank <= 10 THEN 1.0 / log2(positive_rank + 1) ELSE 0.0 END) AS ndcg
FROM ranks"""

MIN_DEGREE_FILTER_SQL = """
SELECT * FROM movie_ratings
WHERE user_id IN (SELECT user_id FROM movie_ratings GROUP BY user_id HAVING count(rating) > 5)"""

JOINT_DEGREE_FILTER_SQL = """
SELECT * FROM movie_ratings
WHERE user_id IN (SELECT user_id FROM movie_ratings GROUP BY user_id HAVING count(*) > 5)
  AND movie_id IN (SELECT movie_id FROM movie_ratings GROUP BY movie_id HAVING count(*) > 5)"""


def _k_core_sql(k: int, rounds: int) -> str:
    steps = ["c0 AS (SELECT * FROM movie_ratings)"]
    for i in range(rounds):
        steps.append(
            f"m{i} AS (SELECT * FROM c{i} WHERE movie_id IN "
            f"(SELECT movie_id FROM c{i} GROUP BY movie_id HAVING count(rating) > {k}))")
        steps.append(
            f"c{i + 1} AS (SELECT * FROM m{i} WHERE user_id IN "
            f"(SELECT user_id FROM m{i} GROUP BY user_id HAVING count(rating) > {k}))")
    return "WITH " + ",\n".join(steps) + f"\nSELECT user_id, movie_id, rating, ts FROM c{rounds}"


# Pruning unrolled to more rounds than the tables ever need to reach the fixed point.
K_CORE_RATINGS_SQL = _k_core_sql(5, 12)

REDUCTION_REPORT_SQL = "WITH kept AS (" + K_CORE_RATINGS_SQL + """),
raw_c AS (SELECT count(DISTINCT user_id) AS u, count(DISTINCT movie_id) AS i, count(*) AS r FROM movie_ratings),
kept_c AS (SELECT count(DISTINCT user_id) AS u, count(DISTINCT movie_id) AS i, count(*) AS r FROM kept)
SELECT m.measure, m.raw, m.kept, CASE WHEN m.raw = 0 THEN NULL ELSE 100.0 * (m.raw - m.kept) / m.raw END AS removed_pct
FROM (SELECT 'users' AS measure, raw_c.u AS raw, kept_c.u AS kept FROM raw_c, kept_c
      UNION ALL SELECT 'items', raw_c.i, kept_c.i FROM raw_c, kept_c
      UNION ALL SELECT 'rows', raw_c.r, kept_c.r FROM raw_c, kept_c) m"""

IMPLICIT_FEEDBACK_PAIRS_SQL = """
SELECT DISTINCT user_id, movie_id, 1 AS value,
       (SELECT max(user_id) + 1 FROM movie_ratings) AS n_users,
       (SELECT max(movie_id) + 1 FROM movie_ratings) AS n_movies
FROM movie_ratings WHERE rating > 0"""

BINARIZE_RATINGS_SQL = """
SELECT user_id, movie_id, ts, CASE WHEN rating > 0 THEN 1 ELSE 0 END AS label FROM movie_ratings"""

SORTED_ID_DICTIONARIES_SQL = """
SELECT 'user' AS role, user_id AS raw_id, row_number() OVER (ORDER BY user_id) - 1 AS idx
FROM (SELECT DISTINCT user_id FROM movie_ratings WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'item', movie_id, row_number() OVER (ORDER BY movie_id) - 1
FROM (SELECT DISTINCT movie_id FROM movie_ratings WHERE movie_id IS NOT NULL)"""

DECODE_DENSE_IDS_SQL = "SELECT user_id, movie_id, rating, ts FROM movie_ratings"

ID_CONTIGUITY_REPORT_SQL = """
SELECT 'user_id' AS column_name, min(user_id) AS min_id, max(user_id) AS max_id, count(DISTINCT user_id) AS "distinct",
       max(user_id) - min(user_id) + 1 = count(DISTINCT user_id) AS contiguous FROM movie_ratings
UNION ALL
SELECT 'movie_id', min(movie_id), max(movie_id), count(DISTINCT movie_id),
       max(movie_id) - min(movie_id) + 1 = count(DISTINCT movie_id) FROM movie_ratings"""

ID_GAP_REPORT_SQL = """
WITH u AS (SELECT user_id AS lower, lead(user_id) OVER (ORDER BY user_id) AS upper
           FROM (SELECT DISTINCT user_id FROM movie_ratings WHERE user_id IS NOT NULL)),
     m AS (SELECT movie_id AS lower, lead(movie_id) OVER (ORDER BY movie_id) AS upper
           FROM (SELECT DISTINCT movie_id FROM movie_ratings WHERE movie_id IS NOT NULL))
SELECT 'user_id' AS column_name, lower, upper, upper - lower - 1 AS missing FROM u WHERE upper - lower > 1
UNION ALL
SELECT 'movie_id', lower, upper, upper - lower - 1 FROM m WHERE upper - lower > 1"""

MOVIE_CATALOG_SQL = """
SELECT movie_id, row_number() OVER (ORDER BY movie_id) - 1 AS idx
FROM (SELECT DISTINCT movie_id FROM movie_ratings WHERE movie_id IS NOT NULL)"""

MOVIE_DEGREE_RANKING_SQL = """
SELECT movie_id, degree, row_number() OVER (ORDER BY degree DESC, movie_id) AS position
FROM (SELECT movie_id, count(*) AS degree FROM movie_ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)"""

USER_HISTORIES_SQL = """
SELECT user_id, list_sort(list(DISTINCT movie_id)) AS movies, CAST(count(DISTINCT movie_id) AS INTEGER) AS n_movies
FROM movie_ratings GROUP BY user_id"""

HISTORY_ROUNDTRIP_SQL = """
SELECT user_id, list_sort(list(DISTINCT movie_id)) AS movies FROM movie_ratings GROUP BY user_id"""

POPULAR_MOVIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ratings DESC, movie_id) AS INTEGER) AS rank, movie_id, ratings
FROM (SELECT movie_id, count(*) AS ratings FROM movie_ratings
      WHERE rating IS NOT NULL AND rating <> 0 GROUP BY movie_id)
ORDER BY ratings DESC, movie_id LIMIT 10"""

_UNSEEN_POPULAR = "WITH " + _LATEST_SPLIT + """,
train AS (SELECT * FROM s WHERE split = 'train'),
test AS (SELECT * FROM s WHERE split = 'test'),
score AS (SELECT movie_id, count(*) AS score FROM train GROUP BY movie_id),
cand AS (SELECT t.user_id, sc.movie_id, sc.score FROM (SELECT DISTINCT user_id FROM test) t CROSS JOIN score sc
         WHERE NOT EXISTS (SELECT 1 FROM train x WHERE x.user_id = t.user_id AND x.movie_id = sc.movie_id)),
lists AS (SELECT user_id, movie_id, score,
                 row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank FROM cand
          QUALIFY rank <= 10),
per_case AS (SELECT t.user_id, t.rating AS rel, l.rank FROM test t
             LEFT JOIN lists l ON l.user_id = t.user_id AND l.movie_id = t.movie_id)"""

TOP_K_UNSEEN_POPULAR_SQL = _UNSEEN_POPULAR + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, CAST(score AS DOUBLE) AS score FROM lists"""

POPULARITY_RANKING_METRICS_SQL = _UNSEEN_POPULAR + """
SELECT 10 AS k, count(*) AS cases,
       avg(CASE WHEN rank IS NOT NULL THEN 1.0 ELSE 0.0 END) AS hr,
       avg(CASE WHEN rank IS NOT NULL THEN 1.0 / rank ELSE 0.0 END) AS mrr,
       avg(CASE WHEN rank IS NOT NULL THEN 1.0 / log2(rank + 1) ELSE 0.0 END) AS ndcg
FROM per_case"""

GRADED_NDCG_SQL = _UNSEEN_POPULAR + """
SELECT 10 AS k, count(*) AS cases,
       avg(CASE WHEN rank IS NOT NULL AND rel <> 0 THEN (rel / log2(rank + 1)) / rel ELSE 0.0 END) AS linear_ndcg,
       avg(CASE WHEN rank IS NOT NULL THEN (pow(2.0, rel) / log2(rank + 1)) / pow(2.0, rel) ELSE 0.0 END)
           AS exponential_ndcg
FROM per_case"""

RATING_ERRORS_SQL = "WITH " + _LATEST_SPLIT + """,
means AS (SELECT movie_id, avg(rating) AS pred FROM s WHERE split = 'train' GROUP BY movie_id),
scored AS (SELECT t.rating, m.pred FROM s t JOIN means m ON m.movie_id = t.movie_id WHERE t.split = 'test')
SELECT count(*) AS cases, sqrt(avg((pred - rating) * (pred - rating))) AS rmse, avg(abs(pred - rating)) AS mae
FROM scored"""

SPLIT_COVERAGE_AUDIT_SQL = "WITH " + _LATEST_SPLIT + """,
pu AS (SELECT user_id AS id, count(*) FILTER (WHERE split = 'train') AS tr, count(*) FILTER (WHERE split = 'test') AS te
       FROM s GROUP BY user_id),
pm AS (SELECT movie_id AS id, count(*) FILTER (WHERE split = 'train') AS tr,
              count(*) FILTER (WHERE split = 'test') AS te FROM s GROUP BY movie_id),
a AS (SELECT 'user' AS role, * FROM pu UNION ALL SELECT 'item', * FROM pm)
SELECT role, count(*) FILTER (WHERE tr > 0 AND te = 0) AS only_train, count(*) FILTER (WHERE tr = 0 AND te > 0) AS only_test,
       count(*) FILTER (WHERE tr > 0 AND te > 0) AS both, min(tr) FILTER (WHERE tr > 0) AS min_train_degree,
       min(tr) FILTER (WHERE tr > 0) > 1 AS degrees_ok
FROM a GROUP BY role"""

SPLIT_SUMMARY_SQL = "WITH " + _LATEST_SPLIT + """
SELECT 'all' AS split, count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS items FROM s
UNION ALL
SELECT split, count(*), count(DISTINCT user_id), count(DISTINCT movie_id) FROM s GROUP BY split"""

DATASET_SUMMARY_SQL = """
SELECT 'movie_ratings' AS dataset, count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS items
FROM movie_ratings
UNION ALL SELECT 'app_usage', count(*), count(DISTINCT "user"), count(DISTINCT item) FROM app_usage
UNION ALL SELECT 'reviews', count(*), count(DISTINCT user_id), count(DISTINCT business_id) FROM reviews"""

RATINGS_WITH_VIEWERS_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.ts, v.gender, v.age, v.occupation, v.zip_code, m.title, m.genres
FROM movie_ratings r JOIN viewers v ON v.user_id = r.user_id JOIN movies m ON m.movie_id = r.movie_id"""

RATINGS_DELIMITED_ROUNDTRIP_SQL = "SELECT user_id, movie_id, rating, ts FROM movie_ratings"

MOVIES_LATIN1_ROUNDTRIP_SQL = "SELECT movie_id, title, genres FROM movies"

UNSEEN_MOVIES_SQL = """
WITH users AS (SELECT DISTINCT r.user_id FROM movie_ratings r JOIN viewers v ON v.user_id = r.user_id WHERE v.age = 1),
catalog AS (SELECT DISTINCT movie_id FROM movie_ratings WHERE movie_id IS NOT NULL)
SELECT u.user_id, c.movie_id FROM users u CROSS JOIN catalog c
WHERE NOT EXISTS (SELECT 1 FROM movie_ratings r WHERE r.user_id = u.user_id AND r.movie_id = c.movie_id)"""
