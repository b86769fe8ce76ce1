"""Scoring jobs over movie ratings with factor and neural models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recwright.operators import scoring
from recwright.plans.movies import ITEM, USER, ratings
from recwright.session import fresh_folder
from recwright.sources import models as model_io


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return ratings(spark, folder).select(USER, ITEM).distinct()


def score_gmf(spark: SparkSession, folder: str) -> DataFrame:
    """Generalized matrix factorization scores of every rated (user, movie) pair."""
    pairs = _pairs(spark, folder)
    model = scoring.standin_model("gmf", pairs, USER, pairs, ITEM)
    return scoring.score(pairs, model, USER, ITEM)


def score_ncf(spark: SparkSession, folder: str) -> DataFrame:
    """Neural collaborative filtering scores: factor branch plus perceptron branch."""
    pairs = _pairs(spark, folder)
    model = scoring.standin_model("ncf", pairs, USER, pairs, ITEM)
    return scoring.score(pairs, model, USER, ITEM)


def init_embeddings(spark: SparkSession, folder: str, dim: int = 8, std: float = 0.01, seed: int = 42) -> DataFrame:
    """One reproducible normal factor vector per user and per movie."""
    df = ratings(spark, folder)
    users = scoring.normal_vectors(df.select(USER).distinct(), USER, "user", dim, std, seed)
    items = scoring.normal_vectors(df.select(ITEM).distinct(), ITEM, "item", dim, std, seed)
    return users.select(F.lit("user").alias("role"), "id", "vec").unionByName(
        items.select(F.lit("item").alias("role"), "id", "vec"))


def save_and_load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save a GMF model with settings and optimizer state, load it, and score the pairs
    with both copies."""
    pairs = _pairs(spark, folder)
    model = scoring.standin_model("gmf", pairs, USER, pairs, ITEM)
    model.settings = {"factors": 8, "rate": 0.001}
    path = fresh_folder(spark, "model")
    moments = model.users.select("id", F.transform("p", lambda x: x * 0.0).alias("m"))
    model_io.save_model(model, path, epoch=3, optimizer={"user_moments": moments})
    loaded = model_io.load_model(spark, path)
    before = scoring.score(pairs, model, USER, ITEM, out="score_before")
    after = scoring.score(pairs, loaded, USER, ITEM, out="score_after")
    return before.join(after, [USER, ITEM])


# ---------------------------------------------------------------- reference SQL
# DuckDB statements that state the exact scores of the stand-in models.

def _w(name: str, a: str, b: str) -> str:
    """Stand-in weight x(name, a, b) in DuckDB."""
    return (f"(CAST(('0x' || substr(md5('{name}|' || CAST({a} AS VARCHAR) || '|' || CAST({b} AS VARCHAR)), 1, 15))"
            f" AS BIGINT) / 1152921504606846976.0 - 0.5)")


SCORE_GMF_SQL = """
SELECT user_id, movie_id,
       1.0 / (1.0 + exp(-(list_sum([""" + _w("w", "0", "j") + " * " + _w("p", "user_id", "j") + " * " + \
    _w("q", "movie_id", "j") + """ FOR j IN range(8)]) + """ + _w("b", "0", "0") + """))) AS score
FROM (SELECT DISTINCT user_id, movie_id FROM movie_ratings)"""

SCORE_NCF_SQL = """
WITH pairs AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings),
inp AS (SELECT *, [""" + _w("u", "user_id", "j") + " FOR j IN range(8)] || [" + _w("v", "movie_id", "j") + \
    """ FOR j IN range(8)] AS x FROM pairs),
hid AS (SELECT *, [greatest(0.0, list_sum([""" + _w("W1", "i", "j") + " * x[j + 1] FOR j IN range(16)]) + " + \
    _w("b1", "i", "0") + """) FOR i IN range(8)] AS h FROM inp),
z AS (SELECT *, [""" + _w("p", "user_id", "j") + " * " + _w("q", "movie_id", "j") + """ FOR j IN range(8)] || h AS z
      FROM hid)
SELECT user_id, movie_id, 1.0 / (1.0 + exp(-(list_sum([""" + _w("w", "0", "m") + \
    " * z[m + 1] FOR m IN range(16)]) + " + _w("b", "0", "0") + "))) AS score FROM z"

SAVE_AND_LOAD_MODEL_SQL = """
WITH g AS (""" + SCORE_GMF_SQL.strip() + """)
SELECT user_id, movie_id, score AS score_before, score AS score_after FROM g"""
