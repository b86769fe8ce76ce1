"""Recommendations straight from who reviewed what: no model, only shared reviewers and friends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recwright.operators import overlap
from recwright.plans.reviews import reviews
from recwright.plans.tables import table


def similar_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """For each business, the ten others that share the largest part of their reviewers with it."""
    found = overlap.most_similar(table(spark, folder, "reviews"), "business_id", "user_id")
    return found.select(F.col("item").alias("business_id"), "rank", F.col("other").alias("similar_id"), "shared", "similarity")


def friendships(reviewers: DataFrame) -> DataFrame:
    """``user_id`` and ``friend``, once each, from the comma-separated ``friends``; nobody is their own friend."""
    names = F.transform(F.split("friends", ","), lambda name: F.regexp_replace(name, r"^\s+|\s+$", ""))
    listed = reviewers.filter(~F.col("friends").isin("None", "NA")).select("user_id", F.explode(names).alias("friend"))
    return listed.filter("friend != '' and friend != user_id").distinct()


def friend_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """For each reviewer, the ten businesses that most of their friends reviewed and they did not.

    The reviewer's own visits run through the same aggregate as those of friends, which saves a second
    shuffle of all candidates to take them out.
    """
    visits = reviews(spark, folder).groupBy("user_id", "business_id").agg(F.sum("stars").alias("stars"), F.count(F.lit(1)).alias("n"))
    of_friends = friendships(table(spark, folder, "reviewers")).join(visits.withColumnRenamed("user_id", "friend"), "friend").select(
        "user_id", "business_id", "stars", "n", F.lit(0).alias("own"))
    own = visits.select("user_id", "business_id", "stars", "n", F.lit(1).alias("own"))
    candidates = of_friends.unionByName(own).groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("friend_count"), (F.sum("stars") / F.sum("n")).alias("stars"), F.max("own").alias("own")).filter("own = 0")
    best = Window.partitionBy("user_id").orderBy(F.desc("friend_count"), F.desc("stars"), "business_id")
    return candidates.withColumn("rank", F.row_number().over(best)).filter("rank <= 10").select(
        "user_id", "rank", "business_id", "friend_count", "stars")


SIMILAR_BUSINESSES_SQL = """
WITH v AS (SELECT DISTINCT user_id, business_id FROM reviews),
n AS (SELECT business_id, count(*) AS size FROM v GROUP BY business_id),
s AS (SELECT a.business_id, b.business_id AS similar_id, count(*) AS shared
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.business_id <> b.business_id GROUP BY ALL),
j AS (SELECT s.*, shared / (x.size + y.size - shared) AS similarity
      FROM s JOIN n x ON x.business_id = s.business_id JOIN n y ON y.business_id = s.similar_id)
SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, similar_id) AS rank,
       similar_id, shared, similarity
FROM j QUALIFY rank <= 10"""

FRIEND_RECOMMENDATIONS_SQL = r"""
WITH r AS (SELECT DISTINCT review_id, user_id, business_id, stars FROM reviews),
l AS (SELECT user_id, unnest(string_split(friends, ',')) AS name FROM reviewers WHERE friends NOT IN ('None', 'NA')),
f AS (SELECT DISTINCT user_id, regexp_replace(name, '^\s+|\s+$', '', 'g') AS friend FROM l),
c AS (SELECT f.user_id, r.business_id, count(DISTINCT friend) AS friend_count, avg(stars) AS stars
      FROM f JOIN r ON r.user_id = f.friend WHERE friend <> '' AND friend <> f.user_id GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY friend_count DESC, stars DESC, business_id) AS rank,
       business_id, friend_count, stars
FROM c WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = c.user_id AND r.business_id = c.business_id)
QUALIFY rank <= 10"""
