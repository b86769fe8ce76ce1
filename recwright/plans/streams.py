"""Streaming jobs bound to a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recwright.plans.reviews import REVIEW_SCHEMA
from recwright.session import fresh_folder
from recwright.streaming import review_degrees


def streaming_review_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Run the review-count stream over the reviews table until it has caught up,
    and return the running counts it wrote."""
    out = fresh_folder(spark, "review_degrees")
    # a pattern with one alternative: the table may be a single file or a folder of part files
    source = f"{folder}/{{reviews.parquet}}"
    query = review_degrees.start(spark, source, REVIEW_SCHEMA, f"{out}/table", f"{out}/checkpoint")
    query.awaitTermination()
    return review_degrees.latest_counts(spark, f"{out}/table")
