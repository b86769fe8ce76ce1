"""Files with nulls, boolean indicators and the review stream, on small made-up rows."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import recwright
from recwright.functions import encoders
from recwright.plans import streams
from recwright.session import fresh_folder
from recwright.sources import delimited, exchange, json_lines


def test_split_files_keep_nulls_in_place(spark):
    rows = [(1, 2, 3.0, [None, 0.5], "train"), (4, 5, None, [1.5, None], "train"), (6, 7, 1.0, [2.0, 2.5], "test")]
    split = spark.createDataFrame(rows, "user long, item long, rating double, context array<double>, split string")
    folder = fresh_folder(spark, "test_split")
    exchange.write_split(split, folder, "made_up", ["a", "b"])
    for part in ("train", "test"):
        got = exchange.read_split(spark, folder, "made_up", part).collect()
        assert {(*r[:3], tuple(r[3])) for r in got} == {(*r[:3], tuple(r[3])) for r in rows if r[4] == part}


def test_every_null_token_works_in_every_column(spark):
    path = fresh_folder(spark, "test_tokens")
    spark.createDataFrame([("n\tt",), ("1\tx",), ("NA\t-",), ("-\tNA",)], "value string").coalesce(1).write.text(path)
    schema = StructType().add("n", "integer").add("t", "string")
    got = delimited.read_delimited(spark, path, schema, sep="\t", null_tokens=("NA", "-"))
    assert [tuple(r) for r in got.collect()] == [(1, "x"), (None, None), (None, None)]


def test_boolean_indicators(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "id int, weekend boolean")
    hot = encoders.one_hot(df, ["weekend"])
    assert hot.columns == ["id", "weekend_False", "weekend_True"]
    assert sorted(tuple(r) for r in hot.collect()) == [(1, 0, 1), (2, 1, 0), (3, 0, 0)]


def test_leaf_paths_of_deep_records(spark):
    deep = '{"a":' * 70 + "1" + "}" * 70
    paths = json_lines.json_leaf_paths(spark.range(1).select(F.parse_json(F.lit(deep)).alias("v")), "v").collect()
    assert [r["path"] for r in paths] == [".".join("a" * 70)]


def test_stream_reads_a_table_of_part_files(spark, sf_tiny):
    folder = fresh_folder(spark, "test_stream")
    spark.read.parquet(f"{sf_tiny}/reviews.parquet").repartition(3).write.parquet(f"{folder}/reviews.parquet")
    counts = lambda source: sorted(tuple(r) for r in streams.streaming_review_degrees(spark, source).collect())
    assert counts(folder) == counts(sf_tiny) != []


FRESH_SESSION = """
import sys
from pyspark.sql import SparkSession
from recwright.plans import models
folder = sys.argv[1]
settings = {"spark.ui.enabled": "false", "spark.checkpoint.dir": folder, "spark.sql.shuffle.partitions": "12",
            "spark.sql.autoBroadcastJoinThreshold": "256k"}
spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
found = models.save_and_load_model(spark, folder).collect()
print("rows", len(found), all(r.score_before == r.score_after for r in found))
"""


def test_a_saved_model_scores_the_same_in_a_fresh_session(tmp_path):
    """Whether Spark's optimizer loses track of a column depends on the numbers it gives them, so this is a session's first job."""
    users, movies = np.divmod(np.arange(30_000), 100)
    pq.write_table(pa.table({"user_id": users, "movie_id": movies, "rating": np.ones(30_000), "ts": users}), tmp_path / "movie_ratings.parquet")
    root = os.path.dirname(os.path.dirname(os.path.abspath(recwright.__file__)))
    done = subprocess.run([sys.executable, "-c", FRESH_SESSION, str(tmp_path)], capture_output=True, text=True, timeout=300, cwd=root)
    assert "rows 30000 True" in done.stdout, done.stderr[-2000:]
