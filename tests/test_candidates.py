"""Sampled candidates and negatives keep their counts, whatever a user has left to draw from."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from recwright.plans import movies


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Five movies; user 1 rated them all, user 2 one, user 3 three (one twice)."""
    rows = [(1, m, 5.0, m) for m in range(5)] + [(2, 3, 4.0, 9)] + [(3, 0, 1.0, 1), (3, 1, 2.0, 2), (3, 1, 2.0, 2), (3, 2, 0.0, 3)]
    path = tmp_path_factory.mktemp("ratings")
    spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long").write.parquet(f"{path}/movie_ratings.parquet")
    return str(path)


def test_train_negatives_take_short_pools_whole(spark, folder):
    rows = movies.train_negatives(spark, folder, n=3).collect()
    cases = collections.defaultdict(dict)
    for r in rows:
        cases[r["user_id"], r["gt_movie"], r["ts"], r["copy"]][r["slot"]] = r
    assert len(cases) == 10
    pools = {1: set(), 2: {0, 1, 2, 4}, 3: {3, 4}}
    for (user, movie, _, _), slots in cases.items():
        assert sorted(slots) == list(range(1 + min(3, len(pools[user]))))
        assert (slots[0]["movie_id"], slots[0]["label"]) == (movie, 1)
        drawn = [slots[s]["movie_id"] for s in slots if s]
        assert len(set(drawn)) == len(drawn) and set(drawn) <= pools[user]


def test_eval_candidates_report_short_pools(spark, folder, tmp_path):
    rows = movies.eval_candidates(spark, folder, n=3, report=str(tmp_path / "short")).collect()
    assert collections.Counter(r["user_id"] for r in rows) == {1: 1, 3: 3}
    assert {r["movie_id"] for r in rows if r["user_id"] == 3} == {2, 3, 4}
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "short")).collect()} == {(1, 0), (3, 2)}


def test_jobs_built_on_the_candidates(spark, sf_small):
    test_users = {r[0] for r in movies.ratings(spark, sf_small).groupBy("user_id").count().filter("count > 1").select("user_id").collect()}
    cands = movies.eval_candidates(spark, sf_small)
    negatives = cands.filter("label = 0").select("user_id", "gt_movie", "slot", "movie_id")
    assert sorted(map(tuple, movies.negatives_file_roundtrip(spark, sf_small).collect())) == sorted(map(tuple, negatives.collect()))
    row = movies.evaluate_sampled_ranking(spark, sf_small).first()
    assert row["cases"] == len(test_users) and 0 <= row["mrr"] <= row["ndcg"] <= row["hr"] <= 1
    per_case = movies.evaluate_cases(spark, sf_small)
    assert {r["user_id"] for r in per_case.collect()} == test_users
    assert per_case.agg(F.avg("hr")).first()[0] == pytest.approx(row["hr"])
    loss = movies.prediction_loss(spark, sf_small).first()
    assert loss["rows"] == cands.count() and loss["bce"] > 0 and 0 <= loss["mse"] <= 1
