"""Jobs over app usage logs: metadata join, rating clean-up, context encoding,
contextual splits and negatives, exchange formats and contextual scoring.

``app_usage(user, item, cnt, daytime, weekday, isweekend, homework, cost, weather,
country, city)`` logs one app use in context; ``apps`` is the app catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recwright.functions import encoders
from recwright.operators import filters, metrics, profile, ranking, sampling, scoring, splits
from recwright.operators.rows import number_copies
from recwright.plans.tables import table
from recwright.session import fresh_folder
from recwright.sources import delimited, exchange

USAGE_COLUMNS = ["user", "item", "cnt", "daytime", "weekday", "isweekend", "homework", "cost", "weather",
                 "country", "city"]
CONTEXT_COLUMNS = ["daytime", "weekday", "isweekend", "homework", "weather", "country", "city"]

# The one-hot levels of the 21-value app context vector, in vector order.
CONTEXT_LEVELS = {
    "daytime": ["afternoon", "evening", "morning", "night", "noon", "sunrise", "sunset"],
    "weather": ["cloudy", "drizzle", "foggy", "rainy", "snowy", "stormy", "sunny", "unknown"],
    "isweekend": ["weekend", "workday"],
    "homework": ["home", "unknown", "work"],
}
ONE_HOT_COLUMNS = ["daytime", "weather", "isweekend", "homework"]
CONTEXT_NAMES = ["cnt"] + encoders.indicator_names(ONE_HOT_COLUMNS, CONTEXT_LEVELS)

# Candidate context columns whose cardinalities size the one-hot vector.
CANDIDATE_CONTEXT = ["daytime", "weekday", "isweekend", "homework", "cost", "weather", "country", "city"]


def usage(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "app_usage").select(*USAGE_COLUMNS)


def apps(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "apps")


def known_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Usage rows whose app is in the catalog."""
    return usage(spark, folder).join(apps(spark, folder).select("item"), "item", "left_semi")


def join_metadata(df: DataFrame, meta: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Inner equi-join with metadata; empty metadata is an error."""
    if meta.isEmpty():
        raise ValueError("metadata table is empty")
    return df.join(meta.select(key, *columns), key).select(*df.columns, *columns)


def app_usage_with_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Usage rows of known apps with the app's name, category and text rating."""
    return join_metadata(usage(spark, folder), apps(spark, folder), "item", ["name", "category", "rating"])


def clean_app_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Apps whose text rating reads as a finite number, with that number."""
    return filters.clean_ratings(apps(spark, folder).select("item", "rating"), "rating")


def app_rating_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Apps, ratings that are not numbers, and the largest numeric rating."""
    return profile.numeric_audit(apps(spark, folder), "rating").withColumnRenamed("rows", "apps")


def app_context_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty 0/1 context indicators per usage row."""
    df = usage(spark, folder).select("user", "item", "cnt", *ONE_HOT_COLUMNS)
    return encoders.one_hot(df, ONE_HOT_COLUMNS, CONTEXT_LEVELS)


def context_vectors(df: DataFrame) -> DataFrame:
    """(user, item, context): scaled ``log10(cnt + 1)`` then the twenty indicators."""
    logged = encoders.log_encode(df.select("user", "item", "cnt", *ONE_HOT_COLUMNS), ["cnt"])
    scaled = encoders.minmax_scale(logged, ["cnt"])
    hot = encoders.one_hot(scaled, ONE_HOT_COLUMNS, CONTEXT_LEVELS)
    return hot.select("user", "item", encoders.assemble(CONTEXT_NAMES).alias("context"))


def app_context_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 21-value context vector of every usage row."""
    return context_vectors(usage(spark, folder))


def app_usage_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, distinct count and three smallest values of every usage column."""
    return profile.column_profile(usage(spark, folder), USAGE_COLUMNS, 3)


def app_context_width(spark: SparkSession, folder: str) -> DataFrame:
    """Cardinality of each candidate context column and their total."""
    return profile.context_width(usage(spark, folder), CANDIDATE_CONTEXT)


def app_degree_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """App users and apps by falling number of usage rows (repeated rows counted),
    then ascending id, with positions 1..n per role: the long-tail curves of the
    app usage data."""
    df = usage(spark, folder)
    parts = []
    for key, role in (("user", "user"), ("item", "item")):
        ranked = ranking.degree_ranking(df, key)
        parts.append(ranked.select(F.lit(role).alias("role"), F.col(key).alias("raw_id"), "degree", "position"))
    return parts[0].unionByName(parts[1])


def top_apps_by_name(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` app names with the most usage rows."""
    named = usage(spark, folder).select("item").join(apps(spark, folder).select("item", "name"), "item")
    top = ranking.top_values(named, "name", k, "uses")
    return top.select(F.col("rank").cast("int"), "name", "uses")


def usage_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Known-app usage with one random test row per user with more than two rows."""
    return splits.leave_k_out(known_usage(spark, folder), "user", 1, seed)


def app_usage_leave_one_out(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Hold out one random usage row per user of known apps."""
    return usage_split(spark, folder, seed).select(*USAGE_COLUMNS, "split")


def context_cases(df: DataFrame, catalog: DataFrame, seen_source: DataFrame, n: int, seed: int, epoch: int,
                  purpose: str = "context_negatives", short_pool: str = "error") -> DataFrame:
    """Per usage row: slot 0 the positive, slots 1..n distinct catalog apps the user
    never used, each carrying the positive's item as ``gt_item`` and its context."""
    n_items = catalog.count()
    seen = sampling.seen_arrays(seen_source.select("user", "item").join(catalog, "item"), "user", "idx")
    key = ["user", "item", *CONTEXT_COLUMNS]
    cases = number_copies(df.select(*key), by=key).withColumnRenamed("item", "gt_item")
    keys = ["user", "gt_item", *CONTEXT_COLUMNS, "copy"]
    pos = cases.select(*keys, F.lit(0).alias("slot"), F.col("gt_item").alias("item"), F.lit(1).alias("label"))
    if n == 0:
        return pos
    drawn = sampling.draw_unseen(cases, seen, "user", n_items, n, seed, f"{purpose}|{epoch}", keys,
                                 short_pool=short_pool)
    negs = sampling.explode_slots(drawn, "negatives")
    negs = negs.join(catalog.select(F.col("idx").alias("value"), F.col("item").alias("_raw")), "value")
    negs = negs.select(*keys, "slot", F.col("_raw").alias("item"), F.lit(0).alias("label"))
    return pos.unionByName(negs)


def context_negatives(spark: SparkSession, folder: str, n: int = 5, seed: int = 42, epoch: int = 0) -> DataFrame:
    """Known-app usage rows, each with ``n`` distinct unused apps inheriting its context."""
    catalog = sampling.item_catalog(apps(spark, folder), col="item")
    out = context_cases(known_usage(spark, folder), catalog, usage(spark, folder), n, seed, epoch)
    return out.select("user", "gt_item", "copy", "slot", "item", "label", *CONTEXT_COLUMNS)


def split_context_vectors(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Context vectors of all usage rows with the split of their row.

    The split holds out among known-app rows; rows of unknown apps stay in train.
    """
    df = usage(spark, folder)
    split = usage_split(spark, folder, seed)
    unknown = df.join(apps(spark, folder).select("item"), "item", "left_anti").withColumn("split", F.lit("train"))
    rows = split.unionByName(unknown.select(*USAGE_COLUMNS, "split"))
    logged = encoders.log_encode(rows.select("user", "item", "cnt", *ONE_HOT_COLUMNS, "split"), ["cnt"])
    scaled = encoders.minmax_scale(logged, ["cnt"], encoders.column_ranges(encoders.log_encode(df, ["cnt"]), ["cnt"]))
    hot = encoders.one_hot(scaled, ONE_HOT_COLUMNS, CONTEXT_LEVELS)
    return hot.select("user", "item", encoders.assemble(CONTEXT_NAMES).alias("context"), "split")


def merge_and_resplit(spark: SparkSession, folder: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Concatenate train and test context vectors and cut them ``test_size`` at random."""
    both = split_context_vectors(spark, folder, seed).drop("split")
    return splits.random_split(both, test_size, seed)


def app_usage_tsv_roundtrip(spark: SparkSession, folder: str, null_tokens: tuple[str, ...] = ("NA",)) -> DataFrame:
    """Write usage as TSV with a header and read it back with its schema and null tokens."""
    df = usage(spark, folder)
    path = fresh_folder(spark, "app_usage_tsv")
    delimited.write_delimited(df, path, sep="\t", header=True, null_token=null_tokens[0])
    return delimited.read_delimited(spark, path, df.schema, sep="\t", header=True, null_tokens=null_tokens)


def prepared_split_roundtrip(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Write the prepared split as headerless TSV files with a manifest and read both back."""
    split = split_context_vectors(spark, folder, seed).withColumn("rating", F.lit(1.0))
    path = fresh_folder(spark, "prepared")
    exchange.write_split(split, path, "app_usage", CONTEXT_NAMES)
    parts = [exchange.read_split(spark, path, "app_usage", p).withColumn("split", F.lit(p)) for p in ("train", "test")]
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- contextual scoring

def _standin_contextual(vectors: DataFrame, width: int) -> scoring.Model:
    return scoring.standin_model("contextual", vectors, "user", vectors, "item", context_width=width)


def encode_context(spark: SparkSession, folder: str) -> DataFrame:
    """Latent 9-value context and its reconstruction from the stand-in autoencoder."""
    vectors = app_context_vectors(spark, folder)
    return scoring.encode(vectors, scoring.standin_autoencoder(21, 9), "context")


def reconstruction_error(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE and MAE over every reconstructed context value."""
    return metrics.vector_errors(encode_context(spark, folder), "context", "recon")


def score_contextual(spark: SparkSession, folder: str) -> DataFrame:
    """Contextual model scores: context enters the perceptron branch only."""
    vectors = app_context_vectors(spark, folder)
    return scoring.score(vectors, _standin_contextual(vectors, 21), "user", "item", context="context")


def predict_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Unclipped ratings from the contextual model's linear head."""
    vectors = app_context_vectors(spark, folder)
    out = scoring.score(vectors, _standin_contextual(vectors, 21), "user", "item", out="rating", context="context",
                        output="linear")
    return out


def score_latent_context(spark: SparkSession, folder: str) -> DataFrame:
    """Contextual scores with the frozen encoder's latent context as input."""
    latent = encode_context(spark, folder).select("user", "item", "latent")
    model = _standin_contextual(latent, 9)
    return scoring.score(latent, model, "user", "item", context="latent")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables that state the exact result of the
# deterministic jobs above; the test suite compares the jobs with them.

def _indicator_sql() -> list[str]:
    return [f"CASE WHEN {c} = '{v}' THEN 1 ELSE 0 END" for c in ONE_HOT_COLUMNS for v in CONTEXT_LEVELS[c]]


_INDICATORS = _indicator_sql()

APP_USAGE_WITH_METADATA_SQL = """
SELECT u.*, a.name, a.category, a.rating FROM app_usage u JOIN apps a ON a.item = u.item"""

CLEAN_APP_RATINGS_SQL = r"""
SELECT item, CAST(t AS DOUBLE) AS rating
FROM (SELECT item, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS t FROM apps)
WHERE regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')"""

APP_RATING_AUDIT_SQL = r"""
WITH p AS (SELECT CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(t AS DOUBLE) END AS v
           FROM (SELECT regexp_replace(rating, '^\s+|\s+$', '', 'g') AS t FROM apps))
SELECT count(*) AS apps, count(*) FILTER (WHERE v IS NULL) AS not_numeric, max(v) AS max_rating FROM p"""

APP_CONTEXT_ONE_HOT_SQL = "SELECT \"user\", item, cnt, " + ", ".join(
    f"{e} AS {c}_{v}" for e, (c, v) in zip(_INDICATORS, [(c, v) for c in ONE_HOT_COLUMNS for v in CONTEXT_LEVELS[c]])
) + " FROM app_usage"

APP_CONTEXT_VECTORS_SQL = """
WITH l AS (SELECT *, CASE WHEN cnt > -1 THEN log10(cnt + 1) END AS c FROM app_usage),
b AS (SELECT min(c) AS lo, max(c) AS hi FROM l)
SELECT "user", item, [CASE WHEN c IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (c - lo) / (hi - lo) END, """ + \
    ", ".join(f"CAST({e} AS DOUBLE)" for e in _INDICATORS) + "] AS context FROM l, b"

APP_USAGE_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, '{'bigint' if c in ('user', 'item', 'cnt') else 'string'}' AS type,
       count(DISTINCT "{c}") + CASE WHEN count(*) > count("{c}") THEN 1 ELSE 0 END AS "distinct",
       list_sort(list(DISTINCT CAST("{c}" AS VARCHAR)) FILTER (WHERE "{c}" IS NOT NULL))[1:3] AS samples
FROM app_usage""" for c in USAGE_COLUMNS)

APP_CONTEXT_WIDTH_SQL = "WITH w AS (" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       count(DISTINCT "{c}") + CASE WHEN count(*) > count("{c}") THEN 1 ELSE 0 END AS "distinct" FROM app_usage"""
    for c in CANDIDATE_CONTEXT) + """)
SELECT column_name, "distinct" FROM w UNION ALL SELECT 'total', CAST(sum("distinct") AS BIGINT) FROM w"""

APP_DEGREE_RANKING_SQL = """
WITH d AS (SELECT 'user' AS role, "user" AS raw_id, count(*) AS degree FROM app_usage GROUP BY "user"
           UNION ALL
           SELECT 'item' AS role, item AS raw_id, count(*) AS degree FROM app_usage GROUP BY item)
SELECT role, raw_id, degree, row_number() OVER (PARTITION BY role ORDER BY degree DESC, raw_id) AS position
FROM d"""

TOP_APPS_BY_NAME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY uses DESC, name) AS INTEGER) AS rank, name, uses
FROM (SELECT a.name, count(*) AS uses FROM app_usage u JOIN apps a ON a.item = u.item
      WHERE a.name IS NOT NULL GROUP BY a.name)
ORDER BY uses DESC, name LIMIT 5"""

APP_USAGE_TSV_ROUNDTRIP_SQL = "SELECT * FROM app_usage"


def _w(name: str, a: str, b: str) -> str:
    """Stand-in weight x(name, a, b) in DuckDB."""
    return (f"(CAST(('0x' || substr(md5('{name}|' || CAST({a} AS VARCHAR) || '|' || CAST({b} AS VARCHAR)), 1, 15))"
            f" AS BIGINT) / 1152921504606846976.0 - 0.5)")


def _sigmoid(x: str) -> str:
    return f"(1.0 / (1.0 + exp(-({x}))))"


_VECTORS = "vec AS (" + APP_CONTEXT_VECTORS_SQL.strip() + ")"

_CONTEXTUAL = "WITH " + _VECTORS + """,
inp AS (SELECT *, [""" + _w("u", '"user"', "j") + " FOR j IN range(8)] || [" + _w("v", "item", "j") + \
    """ FOR j IN range(8)] || context AS x FROM vec),
hid AS (SELECT *, [greatest(0.0, list_sum([""" + _w("W1", "i", "j") + " * x[j + 1] FOR j IN range(37)]) + " + \
    _w("b1", "i", "0") + """) FOR i IN range(8)] AS h FROM inp),
z AS (SELECT *, [""" + _w("p", '"user"', "j") + " * " + _w("q", "item", "j") + """ FOR j IN range(8)] || h AS z
      FROM hid),
logit AS (SELECT "user", item, context, list_sum([""" + _w("w", "0", "m") + " * z[m + 1] FOR m IN range(16)]) + " + \
    _w("b", "0", "0") + " AS t FROM z)"

SCORE_CONTEXTUAL_SQL = _CONTEXTUAL + "\nSELECT \"user\", item, context, " + _sigmoid("t") + " AS score FROM logit"

PREDICT_RATING_SQL = _CONTEXTUAL + "\nSELECT \"user\", item, context, t AS rating FROM logit"

_ENCODED = "WITH " + _VECTORS + """,
enc AS (SELECT "user", item, context, [greatest(0.0, list_sum([""" + _w("E", "i", "j") + \
    " * context[j + 1] FOR j IN range(21)]) + " + _w("eb", "i", "0") + """) FOR i IN range(9)] AS latent FROM vec),
rec AS (SELECT *, [""" + _sigmoid("list_sum([" + _w("D", "j", "i") + " * latent[i + 1] FOR i IN range(9)]) + "
                                  + _w("db", "j", "0")) + """ FOR j IN range(21)] AS recon FROM enc)"""

ENCODE_CONTEXT_SQL = _ENCODED + "\nSELECT \"user\", item, context, latent, recon FROM rec"

RECONSTRUCTION_ERROR_SQL = _ENCODED + """,
pairs AS (SELECT unnest(context) AS c, unnest(recon) AS r FROM rec)
SELECT count(*) AS "values", sqrt(avg((c - r) * (c - r))) AS rmse, avg(abs(c - r)) AS mae FROM pairs"""

SCORE_LATENT_CONTEXT_SQL = _ENCODED + """,
inp AS (SELECT *, [""" + _w("u", '"user"', "j") + " FOR j IN range(8)] || [" + _w("v", "item", "j") + \
    """ FOR j IN range(8)] || latent AS x FROM rec),
hid AS (SELECT *, [greatest(0.0, list_sum([""" + _w("W1", "i", "j") + " * x[j + 1] FOR j IN range(25)]) + " + \
    _w("b1", "i", "0") + """) FOR i IN range(8)] AS h FROM inp),
z AS (SELECT *, [""" + _w("p", '"user"', "j") + " * " + _w("q", "item", "j") + """ FOR j IN range(8)] || h AS z
      FROM hid)
SELECT "user", item, latent, """ + _sigmoid("list_sum([" + _w("w", "0", "m") + " * z[m + 1] FOR m IN range(16)]) + "
                                            + _w("b", "0", "0")) + " AS score FROM z"
