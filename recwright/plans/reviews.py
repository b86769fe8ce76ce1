"""Jobs over business reviews: ingestion, degree profiles, the star join, calendar,
holiday and social context, the review context table and business records.

``reviews`` refers to ``reviewers`` by user_id and to ``businesses`` by
business_id.  Rows with the same review_id are copies of one review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, MapType, StringType, StructField, StructType,
                               TimestampNTZType)

from recwright.functions import calendar
from recwright.operators import ids, profile, ranking, running
from recwright.plans.tables import table
from recwright.session import fresh_folder, materialize
from recwright.sources import delimited, exchange, json_lines

REVIEW_SCHEMA = StructType([
    StructField("review_id", StringType()), StructField("user_id", StringType()),
    StructField("business_id", StringType()), StructField("stars", DoubleType()),
    StructField("date", TimestampNTZType()), StructField("text", StringType()),
    StructField("useful", LongType()), StructField("funny", LongType()), StructField("cool", LongType()),
])

BUSINESS_SCHEMA = StructType([
    StructField("business_id", StringType()), StructField("name", StringType()), StructField("address", StringType()),
    StructField("city", StringType()), StructField("state", StringType()), StructField("postal_code", StringType()),
    StructField("latitude", DoubleType()), StructField("longitude", DoubleType()), StructField("stars", DoubleType()),
    StructField("review_count", LongType()), StructField("is_open", IntegerType()),
    StructField("attributes", MapType(StringType(), StringType())), StructField("categories", StringType()),
    StructField("hours", MapType(StringType(), StringType())),
])

# Canadian province and territory codes; every other state code is taken as a US state.
CANADIAN_CODES = ["AB", "BC", "MB", "NB", "NL", "NS", "NT", "NU", "ON", "PE", "QC", "SK", "YT"]


def distinct_reviews(df: DataFrame) -> DataFrame:
    """One row per review_id; copies are identical, so any one stands for all."""
    return df.dropDuplicates(["review_id"])


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_reviews(table(spark, folder, "reviews"))


# ---------------------------------------------------------------- ingestion

def validity_reason():
    """Why a raw review row is invalid, or null when it is valid."""
    def blank(c: str):
        return F.col(c).isNull() | (F.regexp_replace(F.col(c), r"^\s+|\s+$", "") == "")

    return (
        F.when(blank("review_id"), F.lit("missing review_id"))
        .when(blank("user_id"), F.lit("missing user_id"))
        .when(blank("business_id"), F.lit("missing business_id"))
        .when(F.col("stars").isNull() | (F.col("stars") < 1) | (F.col("stars") > 5), F.lit("stars out of range"))
        .when(F.col("date").isNull(), F.lit("missing date"))
    )


def ingest(raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Split raw reviews into a clean table (one row per valid review_id) and a
    quarantine table of invalid rows with their reason; both are written."""
    reasoned = raw.select(*[F.col(f.name) for f in REVIEW_SCHEMA.fields]).withColumn("_reason", validity_reason())
    reasoned.filter(F.col("_reason").isNotNull()).select(
        F.struct(*[F.col(f.name) for f in REVIEW_SCHEMA.fields]).alias("row"), F.col("_reason").alias("reason")
    ).write.parquet(quarantine_path)
    distinct_reviews(reasoned.filter(F.col("_reason").isNull()).drop("_reason")).write.parquet(clean_path)
    return raw.sparkSession.read.schema(REVIEW_SCHEMA).parquet(clean_path)


def ingest_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw reviews with a fixed schema, quarantine invalid rows and write the
    clean, de-duplicated table."""
    raw = spark.read.schema(REVIEW_SCHEMA).parquet(f"{folder.rstrip('/')}/reviews.parquet")
    out = fresh_folder(spark, "ingest_reviews")
    return ingest(raw, f"{out}/clean", f"{out}/quarantine")


# ---------------------------------------------------------------- degrees

def review_degree_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct reviews per author and per business, with each role's extremes."""
    df = reviews(spark, folder)
    return profile.degree_counts(df, "user_id", "user").unionByName(profile.degree_counts(df, "business_id", "business"))


def review_degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Authors and businesses per degree bin of the long-tail figure."""
    df = reviews(spark, folder)
    parts = []
    for key, role in (("user_id", "user"), ("business_id", "business")):
        degrees = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("degree"))
        parts.append(profile.degree_histogram(degrees, role))
    return parts[0].unionByName(parts[1]).drop("_o")


def review_degree_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Authors and businesses by falling number of distinct reviews, then ascending
    id, with positions 1..n per role: the long-tail curves of the review data."""
    df = reviews(spark, folder)
    parts = []
    for key, role in (("user_id", "user"), ("business_id", "business")):
        ranked = ranking.degree_ranking(df, key)
        parts.append(ranked.select(F.lit(role).alias("role"), F.col(key).alias("raw_id"), "degree", "position"))
    return parts[0].unionByName(parts[1])


def first_seen_id_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """Authors and businesses numbered in order of first review (date, then review_id)."""
    df = reviews(spark, folder)
    parts = []
    for key, role in (("user_id", "user"), ("business_id", "business")):
        d = ids.first_seen_dictionary(df, key, ["date", "review_id"])
        parts.append(d.select(F.lit(role).alias("role"), F.col(key).alias("raw_id"), "idx"))
    return parts[0].unionByName(parts[1])


def approx_interaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows and approximate distinct authors and businesses of the reviews."""
    raw = table(spark, folder, "reviews")
    out = profile.approx_summary(raw, ["user_id", "business_id"])
    return out.select("rows", F.col("user_id").alias("users"), F.col("business_id").alias("businesses"))


# ---------------------------------------------------------------- context

def star_join(revs: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Distinct reviews joined to their reviewer and business, each side projected first."""
    u = users.select("user_id", "yelping_since", "friends", "elite")
    b = businesses.select("business_id", "latitude", "longitude", "state")
    r = revs.select("review_id", "user_id", "business_id", "stars", "date")
    return r.join(u, "user_id").join(b, "business_id").select(
        "review_id", "user_id", "business_id", "stars", "date", "yelping_since", "friends", "elite",
        "latitude", "longitude", "state")


def review_star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct review with the reviewer and business fields the context needs."""
    return star_join(reviews(spark, folder), table(spark, folder, "reviewers"), table(spark, folder, "businesses"))


def calendar_context(df: DataFrame, ts: str = "date") -> DataFrame:
    t = F.col(ts)
    return df.withColumn("isweekend", calendar.is_weekend(t)).withColumn("daytime", calendar.day_part(t)) \
        .withColumn("week_number", calendar.iso_week(t)).withColumn("season", calendar.season(t))


def review_calendar_context(spark: SparkSession, folder: str) -> DataFrame:
    """Weekend flag, part of day, ISO week and season of each distinct review."""
    out = calendar_context(reviews(spark, folder).select("review_id", "date"))
    return out.select("review_id", "isweekend", "daytime", "week_number", "season")


def region(state: str = "state"):
    """(country, subdivision) of a business state code."""
    s = F.col(state)
    country = F.when(s.isin(*CANADIAN_CODES), F.lit("CA")).otherwise(F.lit("US"))
    return country.alias("country"), s.alias("subdivision")


def holiday_flags(df: DataFrame, holidays: DataFrame, ts: str = "date") -> DataFrame:
    """Add ``is_holiday``: the row's day is a national holiday of its country or a
    holiday of its subdivision.  ``df`` needs country and subdivision columns."""
    by_day = holidays.groupBy("country", F.col("day").alias("_day")).agg(
        F.bool_or(F.col("subdivision").isNull()).alias("_national"), F.collect_set("subdivision").alias("_regions"))
    flagged = df.withColumn("_day", F.to_date(F.col(ts))).join(by_day, ["country", "_day"], "left")
    return flagged.withColumn("is_holiday", F.coalesce(
        F.col("_national") | F.array_contains("_regions", F.col("subdivision")), F.lit(False))).drop("_day", "_national", "_regions")


def review_holiday_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each review was written on a public holiday of its business's region."""
    b = table(spark, folder, "businesses").select("business_id", *region())
    df = reviews(spark, folder).select("review_id", "business_id", "date").join(b, "business_id")
    out = holiday_flags(df, table(spark, folder, "holidays"))
    return out.select("review_id", "country", "subdivision", "is_holiday")


def count_lists(reviewers: DataFrame) -> DataFrame:
    """``friends`` and ``elite`` as the number of their entries in place of the text."""
    return reviewers.withColumns({c: calendar.list_length(F.col(c)) for c in ("friends", "elite")})


def reviewer_fields() -> list:
    """Reviewer fields that are the same on every joined review of a reviewer."""
    return [F.first(c).alias(c) for c in ("friends", "elite", "yelping_since")]


def _social_columns(users: DataFrame, joined: DataFrame, *keep: str) -> DataFrame:
    """Friend and elite-year counts and seniority of per-reviewer rows that carry the
    reviewer fields with counted lists; seniority is against the latest date of ``joined``."""
    latest = joined.agg(F.year(F.max("date")).alias("_latest_year"))
    return users.crossJoin(F.broadcast(latest)).select(
        "user_id", *keep,
        F.col("friends").alias("num_friends"),
        F.col("elite").alias("num_elite"),
        (F.col("_latest_year") - F.year("yelping_since")).cast("int").alias("seniority"),
    )


def social_context(joined: DataFrame) -> DataFrame:
    """Per reviewer with a joined review: friend and elite-year counts, and seniority
    against the latest date among all joined reviews."""
    return _social_columns(count_lists(joined.groupBy("user_id").agg(*reviewer_fields())), joined)


def review_social(spark: SparkSession, folder: str) -> DataFrame:
    return social_context(review_star_join(spark, folder))


def reviewer_social_context(spark: SparkSession, folder: str) -> DataFrame:
    """Friends, elite years and seniority of every reviewer with a joined review."""
    return review_social(spark, folder)


def context_table(revs: DataFrame, users: DataFrame, businesses: DataFrame, holidays: DataFrame) -> tuple[
        DataFrame, DataFrame, DataFrame]:
    """The 13-value review context table and its user and business dictionaries."""
    joined = star_join(revs, count_lists(users), businesses).cache()
    # One grouping by reviewer gives both the dense number and the social fields.
    per_user = ids.first_seen_dictionary(joined, "user_id", ["date", "review_id"], name="user_idx",
                                         carry=reviewer_fields())
    user_dict = per_user.select("user_id", "user_idx")
    per_business = ids.first_seen_dictionary(joined, "business_id", ["date", "review_id"], name="business_idx",
                                             carry=[F.max("date").alias("date")])
    business_dict = per_business.select("business_id", "business_idx")
    ctx = calendar_context(joined)
    ctx = holiday_flags(ctx.select("*", *region()), holidays)
    social = _social_columns(per_user, per_business, "user_idx")  # the latest review of all is that of some business
    out = ctx.join(social, "user_id").join(business_dict, "business_id")
    cols = ["review_id", "user_idx", "business_idx", "stars", "latitude", "longitude", "isweekend", "daytime",
            "week_number", "season", "is_holiday", "num_friends", "num_elite", "seniority"]
    return out.select(*cols), user_dict, business_dict


def review_context_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the review context table, write it as CSV with a header, a type manifest
    and the id dictionaries, and return the table read back."""
    out, user_dict, business_dict = context_table(
        reviews(spark, folder), table(spark, folder, "reviewers"), table(spark, folder, "businesses"),
        table(spark, folder, "holidays"))
    path = fresh_folder(spark, "review_context")
    delimited.write_delimited(out, f"{path}/context", sep=",", header=True)
    exchange.write_manifest(out, f"{path}/manifest")
    user_dict.write.parquet(f"{path}/user_ids")
    business_dict.write.parquet(f"{path}/business_ids")
    return delimited.read_delimited(spark, f"{path}/context", out.schema, sep=",", header=True, null_tokens=())


# ---------------------------------------------------------------- history

def review_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """For each distinct review, what was known before its moment about its author and its business: the number
    and mean stars of earlier reviews of each, and how often the author had reviewed the business."""
    df = reviews(spark, folder).select("review_id", "user_id", "business_id", "date", "stars")
    out = materialize(df, "review_history")
    groups = {"user": ["user_id"], "pair": ["user_id", "business_id"], "business": ["business_id"]}
    for (name, keys), frequent in zip(groups.items(), running.frequent_keys(out, *groups.values())):
        totals = {f"{name}_reviews": F.lit(1), f"{name}_stars": F.col("stars")}
        out = running.earlier_totals(out, keys, "date", totals, each_row=True, frequent=frequent)
    mean = lambda name: F.when(F.col(f"{name}_reviews") > 0, F.col(f"{name}_stars") / F.col(f"{name}_reviews")).alias(f"{name}_stars")
    return out.dropna(subset=["user_id", "business_id"]).select(
        "review_id", "user_reviews", mean("user"), "business_reviews", mean("business"), "pair_reviews")


# ---------------------------------------------------------------- business records

def businesses_typed(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "businesses").select(*[F.col(f.name).cast(f.dataType) for f in BUSINESS_SCHEMA.fields])


def business_json_leaf_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Every dotted leaf path across business records viewed as nested JSON."""
    records = json_lines.as_variant(businesses_typed(spark, folder))
    return json_lines.json_leaf_paths(records, "record").select("path")


def flatten_business_records(spark: SparkSession, folder: str) -> DataFrame:
    """Business records flattened to one text column per leaf path."""
    records = json_lines.as_variant(businesses_typed(spark, folder))
    return json_lines.flatten_json(records, "record")


def business_attribute_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses per top-level attribute key, whatever the value."""
    out = profile.map_key_counts(table(spark, folder, "businesses"), "attributes", "attribute", "businesses")
    return out


def business_category_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct normalized category tokens with the businesses using each."""
    return profile.token_vocabulary(table(spark, folder, "businesses"), "categories", ",", "businesses") \
        .withColumnRenamed("token", "category")


def business_json_lines_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write businesses as JSON lines with nested maps and read them back with the schema."""
    path = fresh_folder(spark, "businesses_json")
    json_lines.write_json_lines(businesses_typed(spark, folder), path)
    return json_lines.read_json_lines(spark, path, BUSINESS_SCHEMA)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables that state the exact result of the
# deterministic jobs above; the test suite compares the jobs with them.

_DISTINCT_REVIEWS = "r AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id) = 1)"

REVIEW_DEGREE_COUNTS_SQL = "WITH " + _DISTINCT_REVIEWS + """,
u AS (SELECT user_id AS id, count(*) AS degree FROM r WHERE user_id IS NOT NULL GROUP BY user_id),
b AS (SELECT business_id AS id, count(*) AS degree FROM r WHERE business_id IS NOT NULL GROUP BY business_id)
SELECT 'user' AS role, id, degree, min(degree) OVER () AS min_degree, max(degree) OVER () AS max_degree FROM u
UNION ALL
SELECT 'business', id, degree, min(degree) OVER (), max(degree) OVER () FROM b"""

REVIEW_DEGREE_HISTOGRAM_SQL = "WITH " + _DISTINCT_REVIEWS + """,
d AS (SELECT 'user' AS role, count(*) AS degree FROM r WHERE user_id IS NOT NULL GROUP BY user_id
      UNION ALL SELECT 'business', count(*) FROM r WHERE business_id IS NOT NULL GROUP BY business_id),
binned AS (SELECT role, CASE WHEN degree < 10 THEN CAST(degree AS VARCHAR) WHEN degree < 20 THEN '10-20'
                             WHEN degree < 30 THEN '20-30' ELSE '>30' END AS bin FROM d),
bins AS (SELECT * FROM (VALUES ('user'), ('business')) AS x(role),
         (VALUES ('1'), ('2'), ('3'), ('4'), ('5'), ('6'), ('7'), ('8'), ('9'), ('10-20'), ('20-30'), ('>30')) AS y(bin))
SELECT bins.role, bins.bin, count(binned.bin) AS keys
FROM bins LEFT JOIN binned ON binned.role = bins.role AND binned.bin = bins.bin GROUP BY bins.role, bins.bin"""

REVIEW_DEGREE_RANKING_SQL = "WITH " + _DISTINCT_REVIEWS + """,
d AS (SELECT 'user' AS role, user_id AS raw_id, count(*) AS degree FROM r GROUP BY user_id
      UNION ALL
      SELECT 'business' AS role, business_id AS raw_id, count(*) AS degree FROM r GROUP BY business_id)
SELECT role, raw_id, degree, row_number() OVER (PARTITION BY role ORDER BY degree DESC, raw_id) AS position
FROM d"""

FIRST_SEEN_ID_DICTIONARIES_SQL = "WITH " + _DISTINCT_REVIEWS + """,
fu AS (SELECT user_id AS raw_id, min((date, review_id)) AS f FROM r WHERE user_id IS NOT NULL GROUP BY user_id),
fb AS (SELECT business_id AS raw_id, min((date, review_id)) AS f FROM r WHERE business_id IS NOT NULL
       GROUP BY business_id)
SELECT 'user' AS role, raw_id, row_number() OVER (ORDER BY f) - 1 AS idx FROM fu
UNION ALL
SELECT 'business', raw_id, row_number() OVER (ORDER BY f) - 1 FROM fb"""

_JOINED = _DISTINCT_REVIEWS + """,
j AS (SELECT r.review_id, r.user_id, r.business_id, r.stars, r.date, u.yelping_since, u.friends, u.elite,
             b.latitude, b.longitude, b.state
      FROM r JOIN reviewers u ON u.user_id = r.user_id JOIN businesses b ON b.business_id = r.business_id)"""

REVIEW_STAR_JOIN_SQL = "WITH " + _JOINED + "\nSELECT * FROM j"

_CALENDAR = """isodow(date) >= 6 AS isweekend,
       CASE WHEN hour(date) >= 5 AND hour(date) < 7 THEN 'sunrise' WHEN hour(date) >= 7 AND hour(date) < 12 THEN 'morning'
            WHEN hour(date) >= 12 AND hour(date) < 14 THEN 'noon' WHEN hour(date) >= 14 AND hour(date) < 17 THEN 'afternoon'
            WHEN hour(date) >= 17 AND hour(date) < 20 THEN 'evening' ELSE 'night' END AS daytime,
       CAST(weekofyear(date) AS INTEGER) AS week_number,
       CASE WHEN month(date) * 100 + day(date) >= 320 AND month(date) * 100 + day(date) < 621 THEN 'spring'
            WHEN month(date) * 100 + day(date) >= 621 AND month(date) * 100 + day(date) < 922 THEN 'summer'
            WHEN month(date) * 100 + day(date) >= 922 AND month(date) * 100 + day(date) < 1221 THEN 'fall'
            ELSE 'winter' END AS season"""

REVIEW_CALENDAR_CONTEXT_SQL = "WITH " + _DISTINCT_REVIEWS + "\nSELECT review_id, " + _CALENDAR + " FROM r"

_REGION = """CASE WHEN state IN ('AB', 'BC', 'MB', 'NB', 'NL', 'NS', 'NT', 'NU', 'ON', 'PE', 'QC', 'SK', 'YT')
            THEN 'CA' ELSE 'US' END AS country, state AS subdivision"""

_HOLIDAY = """EXISTS (SELECT 1 FROM holidays h WHERE h.country = x.country AND h.day = CAST(x.date AS DATE)
                      AND (h.subdivision IS NULL OR h.subdivision = x.subdivision))"""

REVIEW_HOLIDAY_FLAGS_SQL = "WITH " + _DISTINCT_REVIEWS + """,
x AS (SELECT r.review_id, r.date, """ + _REGION + """ FROM r JOIN businesses b ON b.business_id = r.business_id)
SELECT review_id, country, subdivision, """ + _HOLIDAY + " AS is_holiday FROM x"


def _list_length(col: str) -> str:
    return (f"CAST(CASE WHEN {col} IS NULL OR {col} = '' OR {col} IN ('None', 'NA') THEN 0 "
            f"ELSE len(string_split({col}, ',')) END AS INTEGER)")


_SOCIAL = """s AS (SELECT user_id, """ + _list_length("friends") + " AS num_friends, " + _list_length("elite") + \
    """ AS num_elite,
       CAST((SELECT year(max(date)) FROM j) - year(yelping_since) AS INTEGER) AS seniority
FROM (SELECT DISTINCT user_id, friends, elite, yelping_since FROM j))"""

REVIEWER_SOCIAL_CONTEXT_SQL = "WITH " + _JOINED + ",\n" + _SOCIAL + "\nSELECT * FROM s"

REVIEW_CONTEXT_TABLE_SQL = "WITH " + _JOINED + ",\n" + _SOCIAL + """,
fu AS (SELECT user_id, row_number() OVER (ORDER BY f) - 1 AS user_idx
       FROM (SELECT user_id, min((date, review_id)) AS f FROM j GROUP BY user_id)),
fb AS (SELECT business_id, row_number() OVER (ORDER BY f) - 1 AS business_idx
       FROM (SELECT business_id, min((date, review_id)) AS f FROM j GROUP BY business_id)),
x AS (SELECT j.*, """ + _REGION + """ FROM j)
SELECT x.review_id, fu.user_idx, fb.business_idx, x.stars, x.latitude, x.longitude, """ + \
    _CALENDAR.replace("date", "x.date").replace("x.x.date", "x.date") + """,
       """ + _HOLIDAY + """ AS is_holiday, s.num_friends, s.num_elite, s.seniority
FROM x JOIN fu ON fu.user_id = x.user_id JOIN fb ON fb.business_id = x.business_id JOIN s ON s.user_id = x.user_id"""

BUSINESS_JSON_LEAF_PATHS_SQL = """
SELECT DISTINCT path FROM (
  SELECT unnest(['business_id', 'name', 'address', 'city', 'state', 'postal_code', 'latitude', 'longitude', 'stars',
                 'review_count', 'is_open', 'categories']) AS path FROM (SELECT 1 FROM businesses LIMIT 1)
  UNION ALL SELECT 'attributes' FROM businesses WHERE attributes IS NULL
  UNION ALL SELECT 'attributes.' || unnest(map_keys(attributes)) FROM businesses WHERE attributes IS NOT NULL
  UNION ALL SELECT 'hours' FROM businesses WHERE hours IS NULL
  UNION ALL SELECT 'hours.' || unnest(map_keys(hours)) FROM businesses WHERE hours IS NOT NULL)"""

BUSINESS_ATTRIBUTE_KEY_COUNTS_SQL = """
SELECT attribute, count(*) AS businesses
FROM (SELECT unnest(map_keys(attributes)) AS attribute FROM businesses WHERE attributes IS NOT NULL)
GROUP BY attribute"""

BUSINESS_CATEGORY_VOCABULARY_SQL = r"""
WITH b AS (SELECT row_number() OVER () AS rid, categories FROM businesses WHERE categories IS NOT NULL),
t AS (SELECT rid, lower(regexp_replace(unnest(string_split(categories, ',')), '^\s+|\s+$', '', 'g')) AS category
      FROM b)
SELECT category, count(DISTINCT rid) AS businesses FROM t WHERE category <> '' GROUP BY category"""

BUSINESS_JSON_LINES_ROUNDTRIP_SQL = "SELECT * FROM businesses"

STREAMING_REVIEW_DEGREES_SQL = "WITH " + _DISTINCT_REVIEWS + """
SELECT business_id, count(*) AS reviews, max(date) AS last_date FROM r WHERE business_id IS NOT NULL
GROUP BY business_id"""

INGEST_REVIEWS_SQL = r"""
SELECT review_id, user_id, business_id, stars, date, text, useful, funny, cool FROM reviews
WHERE review_id IS NOT NULL AND regexp_replace(review_id, '^\s+|\s+$', '', 'g') <> ''
  AND user_id IS NOT NULL AND regexp_replace(user_id, '^\s+|\s+$', '', 'g') <> ''
  AND business_id IS NOT NULL AND regexp_replace(business_id, '^\s+|\s+$', '', 'g') <> ''
  AND stars BETWEEN 1 AND 5 AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_id) = 1"""

_DISTINCT_REVIEWS = "r AS (SELECT DISTINCT review_id, user_id, business_id, date, stars FROM reviews)"
_EARLIER = "(PARTITION BY {} ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"

REVIEW_HISTORY_FEATURES_SQL = "WITH " + _DISTINCT_REVIEWS + f"""
SELECT review_id, count(*) OVER u AS user_reviews, avg(stars) OVER u AS user_stars,
       count(*) OVER b AS business_reviews, avg(stars) OVER b AS business_stars, count(*) OVER p AS pair_reviews
FROM r WINDOW u AS {_EARLIER.format("user_id")}, b AS {_EARLIER.format("business_id")},
              p AS {_EARLIER.format("user_id, business_id")}"""
