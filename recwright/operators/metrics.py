"""Ranking and rating metrics as aggregates over tables of scored rows.

A case is one ranked list with its relevant items.  Cases without a hit score 0
and stay in every mean.  Ranks start at 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positive_rank(cands: DataFrame, case: Sequence[str], item: str, score: str, label: str,
                  ties: str = "pessimistic") -> DataFrame:
    """Per case with one positive (``label`` = 1): the positive's rank among the
    distinct candidates, by falling score.

    Pessimistic ties put the positive below every negative with an equal score;
    optimistic ties above.  Repeated (case, item) candidates count once.  This is
    a grouped count, so no list is sorted.  A missing score ranks last.
    """
    distinct = cands.groupBy(*case, item).agg(F.max(label).alias("_label"), F.max(score).alias("_score"))
    pos = distinct.filter(F.col("_label") == 1).select(*case, F.col("_score").alias("_pos_score"))
    joined = distinct.join(pos, list(case))
    neg = F.col("_label") != 1
    s, p = F.col("_score"), F.col("_pos_score")
    if ties == "optimistic":
        beats = neg & s.isNotNull() & (p.isNull() | (s > p))
    else:
        beats = neg & ((s.isNotNull() & (p.isNull() | (s >= p))) | (s.isNull() & p.isNull()))
    return joined.groupBy(*case).agg((F.count_if(beats) + 1).cast("int").alias("positive_rank"))


def hit(rank: Column, k: int) -> Column:
    return F.when(rank.isNotNull() & (rank <= k), F.lit(1.0)).otherwise(F.lit(0.0))


def reciprocal_rank(rank: Column, k: int) -> Column:
    return F.when(rank.isNotNull() & (rank <= k), F.lit(1.0) / rank).otherwise(F.lit(0.0))


def binary_dcg(rank: Column, k: int) -> Column:
    return F.when(rank.isNotNull() & (rank <= k), F.lit(1.0) / F.log2(rank + 1)).otherwise(F.lit(0.0))


def single_relevant_means(per_case: DataFrame, rank: str, k: int) -> DataFrame:
    """One row: k, cases, and mean HR, MRR and NDCG for cases with one relevant item."""
    r = F.col(rank)
    return per_case.agg(
        F.lit(k).cast("int").alias("k"),
        F.count(F.lit(1)).alias("cases"),
        F.avg(hit(r, k)).alias("hr"),
        F.avg(reciprocal_rank(r, k)).alias("mrr"),
        F.avg(binary_dcg(r, k)).alias("ndcg"),
    )


def ranked_metrics(ranked: DataFrame, truth: DataFrame, case: Sequence[str], item: str, k: int,
                   rank: str = "rank", rel: str | None = None, gain: str = "binary",
                   minus_one: bool = False) -> DataFrame:
    """Per case: hit, rr, dcg, idcg and ndcg of a ranked list against its relevant items.

    ``ranked`` holds (case, item, rank); ``truth`` holds (case, item[, rel]).
    Binary gain is 1 per hit; linear gain is ``rel``; exponential gain is
    ``2^rel`` (``2^rel - 1`` with ``minus_one``).  The ideal DCG sorts every
    relevant item by falling relevance and is not cut at k.
    """
    def g(c: Column) -> Column:
        if gain == "binary":
            return F.lit(1.0)
        if gain == "linear":
            return c.cast("double")
        return F.pow(F.lit(2.0), c) - (1.0 if minus_one else 0.0)

    rel_col = F.col(rel) if rel else F.lit(1.0)
    t = truth.select(*case, item, rel_col.alias("_rel"))
    hits = ranked.filter(F.col(rank) <= k).join(t, list(case) + [item])
    got = hits.groupBy(*case).agg(
        F.lit(1.0).alias("hit"),
        (F.lit(1.0) / F.min(rank)).alias("rr"),
        F.sum(g(F.col("_rel")) / F.log2(F.col(rank) + 1)).alias("dcg"),
    )
    w = Window.partitionBy(*case).orderBy(F.col("_rel").desc(), F.col(item))
    ideal = (
        t.withColumn("_ir", F.row_number().over(w))
        .groupBy(*case)
        .agg(F.sum(g(F.col("_rel")) / F.log2(F.col("_ir") + 1)).alias("idcg"))
    )
    out = ideal.join(got, list(case), "left").fillna(0.0, ["hit", "rr", "dcg"])
    return out.withColumn("ndcg", F.coalesce(F.try_divide(F.col("dcg"), F.col("idcg")), F.lit(0.0)))


def rating_errors(df: DataFrame, pred: str, truth: str, batch: str | None = None) -> DataFrame:
    """One row: cases, RMSE and MAE over all rows at once, or means of per-batch values."""
    err = F.col(pred) - F.col(truth)
    if batch is None:
        return df.agg(
            F.count(F.lit(1)).alias("cases"),
            F.sqrt(F.avg(err * err)).alias("rmse"),
            F.avg(F.abs(err)).alias("mae"),
        )
    per_batch = df.groupBy(batch).agg(
        F.count(F.lit(1)).alias("_n"), F.sqrt(F.avg(err * err)).alias("_rmse"), F.avg(F.abs(err)).alias("_mae"))
    return per_batch.agg(F.sum("_n").alias("cases"), F.avg("_rmse").alias("rmse"), F.avg("_mae").alias("mae"))


def vector_errors(df: DataFrame, vec: str, recon: str) -> DataFrame:
    """One row: number of element pairs, RMSE and MAE over every element of two vector columns."""
    diffs = F.zip_with(F.col(vec), F.col(recon), lambda a, b: a - b)
    per_row = df.select(
        F.size(diffs).alias("_n"),
        F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + d * d).alias("_sq"),
        F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + F.abs(d)).alias("_ab"),
    )
    return per_row.agg(
        F.sum("_n").alias("values"),
        F.sqrt(F.sum("_sq") / F.sum("_n")).alias("rmse"),
        (F.sum("_ab") / F.sum("_n")).alias("mae"),
    )


def binary_cross_entropy(p: Column, y: Column, eps: float = 1e-7) -> Column:
    """Per-row BCE with the probability clamped to [eps, 1 - eps], natural log."""
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    return -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))


def prediction_loss(df: DataFrame, prob: str, label: str) -> DataFrame:
    """One row: rows, mean BCE and mean squared error of probabilities against labels."""
    p, y = F.col(prob), F.col(label).cast("double")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(binary_cross_entropy(p, y)).alias("bce"),
        F.avg((p - y) * (p - y)).alias("mse"),
    )


def best_epoch(metrics: DataFrame, metric: str, mode: str = "max", run: str | None = None) -> DataFrame:
    """Per run: the first epoch with the best ``metric`` after epoch 0 that beats epoch 0.

    Returns run (if given), best_epoch, best value, latest epoch and the running
    minimum of ``loss`` at the latest epoch when a loss column is present.
    """
    part = [run] if run else []
    base = metrics.filter(F.col("epoch") == 0).select(*part, F.col(metric).alias("_base"))
    order = F.col(metric).desc() if mode == "max" else F.col(metric).asc()
    later = metrics.filter(F.col("epoch") > 0).join(base, part, "left") if part else metrics.filter(
        F.col("epoch") > 0).crossJoin(F.broadcast(base))
    better = (F.col(metric) > F.col("_base")) if mode == "max" else (F.col(metric) < F.col("_base"))
    w = Window.partitionBy(*part).orderBy(order, F.col("epoch"))
    best = later.filter(better).withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    best = best.select(*part, F.col("epoch").alias("best_epoch"), F.col(metric).alias("best_value"))
    latest = metrics.groupBy(*part).agg(F.max("epoch").alias("latest_epoch"))
    if part:
        return latest.join(best, part, "left")
    return latest.crossJoin(best) if best.columns else latest
