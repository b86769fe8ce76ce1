"""Jobs whose whole result can be stated in SQL agree with that SQL in DuckDB,
on the regular tables and on the small tables with nulls and repeated rows."""

from __future__ import annotations

import datetime
import re

import pytest

from recwright.operators import overlap
from recwright.plans import apps, models, movies, neighbours, reviews, streams, tables
from tests.compare import assert_same, duck

CASES = [
    (movies.min_degree_filter, movies.MIN_DEGREE_FILTER_SQL),
    (movies.joint_degree_filter, movies.JOINT_DEGREE_FILTER_SQL),
    (movies.k_core_ratings, movies.K_CORE_RATINGS_SQL),
    (movies.reduction_report, movies.REDUCTION_REPORT_SQL),
    (movies.implicit_feedback_pairs, movies.IMPLICIT_FEEDBACK_PAIRS_SQL),
    (movies.binarize_ratings, movies.BINARIZE_RATINGS_SQL),
    (movies.sorted_id_dictionaries, movies.SORTED_ID_DICTIONARIES_SQL),
    (movies.decode_dense_ids, movies.DECODE_DENSE_IDS_SQL),
    (movies.id_contiguity_report, movies.ID_CONTIGUITY_REPORT_SQL),
    (movies.id_gap_report, movies.ID_GAP_REPORT_SQL),
    (movies.movie_catalog, movies.MOVIE_CATALOG_SQL),
    (movies.movie_degree_ranking, movies.MOVIE_DEGREE_RANKING_SQL),
    (movies.user_histories, movies.USER_HISTORIES_SQL),
    (movies.history_roundtrip, movies.HISTORY_ROUNDTRIP_SQL),
    (movies.popular_movies, movies.POPULAR_MOVIES_SQL),
    (movies.top_k_unseen_popular, movies.TOP_K_UNSEEN_POPULAR_SQL),
    (movies.popularity_ranking_metrics, movies.POPULARITY_RANKING_METRICS_SQL),
    (movies.graded_ndcg, movies.GRADED_NDCG_SQL),
    (movies.full_ranking_eval, movies.FULL_RANKING_EVAL_SQL),
    (movies.rating_errors, movies.RATING_ERRORS_SQL),
    (movies.split_coverage_audit, movies.SPLIT_COVERAGE_AUDIT_SQL),
    (movies.split_summary, movies.SPLIT_SUMMARY_SQL),
    (movies.dataset_summary, movies.DATASET_SUMMARY_SQL),
    (movies.ratings_with_viewers, movies.RATINGS_WITH_VIEWERS_SQL),
    (movies.ratings_delimited_roundtrip, movies.RATINGS_DELIMITED_ROUNDTRIP_SQL),
    (movies.movies_latin1_roundtrip, movies.MOVIES_LATIN1_ROUNDTRIP_SQL),
    (movies.unseen_movies, movies.UNSEEN_MOVIES_SQL),
]


def _cases():
    out = []
    for fn, sql in CASES:
        out.append(pytest.param(fn, sql, id=fn.__name__))
    return out


@pytest.mark.parametrize("fn,sql", _cases())
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, sf_small, odd_dir, fn, sql, which):
    folder = sf_small if which == "small" else odd_dir
    assert_same(fn(spark, folder), duck(folder), sql)


APP_CASES = [
    (apps.app_usage_with_metadata, apps.APP_USAGE_WITH_METADATA_SQL),
    (apps.clean_app_ratings, apps.CLEAN_APP_RATINGS_SQL),
    (apps.app_rating_audit, apps.APP_RATING_AUDIT_SQL),
    (apps.app_context_one_hot, apps.APP_CONTEXT_ONE_HOT_SQL),
    (apps.app_context_vectors, apps.APP_CONTEXT_VECTORS_SQL),
    (apps.app_usage_column_profile, apps.APP_USAGE_COLUMN_PROFILE_SQL),
    (apps.app_context_width, apps.APP_CONTEXT_WIDTH_SQL),
    (apps.top_apps_by_name, apps.TOP_APPS_BY_NAME_SQL),
    (apps.app_degree_ranking, apps.APP_DEGREE_RANKING_SQL),
    (apps.app_usage_tsv_roundtrip, apps.APP_USAGE_TSV_ROUNDTRIP_SQL),
    (apps.score_contextual, apps.SCORE_CONTEXTUAL_SQL),
    (apps.predict_rating, apps.PREDICT_RATING_SQL),
    (apps.encode_context, apps.ENCODE_CONTEXT_SQL),
    (apps.reconstruction_error, apps.RECONSTRUCTION_ERROR_SQL),
    (apps.score_latent_context, apps.SCORE_LATENT_CONTEXT_SQL),
    (models.score_gmf, models.SCORE_GMF_SQL),
    (models.score_ncf, models.SCORE_NCF_SQL),
    (models.save_and_load_model, models.SAVE_AND_LOAD_MODEL_SQL),
]


@pytest.mark.parametrize("fn,sql", [pytest.param(f, s, id=f.__name__) for f, s in APP_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_app_and_model_jobs_match_reference_sql(spark, sf_small, odd_dir, fn, sql, which):
    folder = sf_small if which == "small" else odd_dir
    assert_same(fn(spark, folder), duck(folder), sql)


REVIEW_CASES = [
    (neighbours.similar_businesses, neighbours.SIMILAR_BUSINESSES_SQL),
    (neighbours.friend_recommendations, neighbours.FRIEND_RECOMMENDATIONS_SQL),
    (reviews.review_history_features, reviews.REVIEW_HISTORY_FEATURES_SQL),
    (reviews.review_degree_counts, reviews.REVIEW_DEGREE_COUNTS_SQL),
    (reviews.review_degree_histogram, reviews.REVIEW_DEGREE_HISTOGRAM_SQL),
    (reviews.review_degree_ranking, reviews.REVIEW_DEGREE_RANKING_SQL),
    (reviews.first_seen_id_dictionaries, reviews.FIRST_SEEN_ID_DICTIONARIES_SQL),
    (reviews.review_star_join, reviews.REVIEW_STAR_JOIN_SQL),
    (reviews.review_calendar_context, reviews.REVIEW_CALENDAR_CONTEXT_SQL),
    (reviews.review_holiday_flags, reviews.REVIEW_HOLIDAY_FLAGS_SQL),
    (reviews.reviewer_social_context, reviews.REVIEWER_SOCIAL_CONTEXT_SQL),
    (reviews.review_context_table, reviews.REVIEW_CONTEXT_TABLE_SQL),
    (reviews.business_json_leaf_paths, reviews.BUSINESS_JSON_LEAF_PATHS_SQL),
    (reviews.business_attribute_key_counts, reviews.BUSINESS_ATTRIBUTE_KEY_COUNTS_SQL),
    (reviews.business_category_vocabulary, reviews.BUSINESS_CATEGORY_VOCABULARY_SQL),
    (reviews.business_json_lines_roundtrip, reviews.BUSINESS_JSON_LINES_ROUNDTRIP_SQL),
    (reviews.ingest_reviews, reviews.INGEST_REVIEWS_SQL),
    (streams.streaming_review_degrees, reviews.STREAMING_REVIEW_DEGREES_SQL),
]


@pytest.mark.parametrize("fn,sql", [pytest.param(f, s, id=f.__name__) for f, s in REVIEW_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_review_jobs_match_reference_sql(spark, sf_small, odd_dir, fn, sql, which):
    folder = sf_small if which == "small" else odd_dir
    assert_same(fn(spark, folder), duck(folder), sql)


def test_similar_businesses_do_not_depend_on_the_tiles(spark, sf_small, monkeypatch):
    monkeypatch.setattr(overlap, "TILE_ROWS", 7)
    monkeypatch.setattr(overlap, "TILE_COLUMNS", 20)
    assert_same(neighbours.similar_businesses(spark, sf_small), duck(sf_small), neighbours.SIMILAR_BUSINESSES_SQL)


def test_similar_businesses_send_the_visits_of_a_reviewer_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(overlap, "TILE_ROWS", 3)
    monkeypatch.setattr(overlap, "TILE_COLUMNS", 5)
    visits = [(f"u{n % 11}", f"b{n * n % 17:02d}") for n in range(120)] + [("one visit", "b01"), ("one visit", "b01"), ("u1", None), (None, "b02"), ("u1", "only u1")]
    spark.createDataFrame(visits, "user_id string, business_id string").write.parquet(f"{tmp_path}/reviews.parquet")
    found = neighbours.similar_businesses(spark, str(tmp_path))
    by_reviewer = re.findall(r"hashpartitioning\(member#\d+.*", found._jdf.queryExecution().executedPlan().toString())
    assert by_reviewer and all("REPARTITION_BY_COL" in x for x in by_reviewer)
    known = neighbours.SIMILAR_BUSINESSES_SQL.replace("FROM reviews)", "FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL)")
    assert_same(found, duck(str(tmp_path)), known)


def test_review_history_moves_the_reviews_once_per_author_and_once_per_business(spark, tmp_path):
    day = datetime.datetime(2021, 5, 1)
    rows = [(f"r{n}", f"u{n % 40}", f"b{n % 30}", float(n % 5 + 1), day + datetime.timedelta(hours=n % 50)) for n in range(400)]
    rows += [("no author", None, "b1", 2.0, day), ("no business", "u1", None, 2.0, day), ("no date", "u1", "b1", 2.0, None)]
    table = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars double, date timestamp_ntz")
    table.union(table).write.parquet(f"{tmp_path}/reviews.parquet")
    found = reviews.review_history_features(spark, str(tmp_path))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2
    known = f"WITH known AS ({reviews.REVIEW_HISTORY_FEATURES_SQL}) SELECT * FROM known WHERE review_id NOT LIKE 'no %'"
    assert_same(found, duck(str(tmp_path)), known)


def test_context_table_reads_holidays_once_and_keeps_counts_not_lists(spark, sf_small):
    out, *_ = reviews.context_table(reviews.reviews(spark, sf_small), *[tables.table(spark, sf_small, t) for t in ("reviewers", "businesses", "holidays")])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan .*holidays\.parquet", plan)) == 1
    assert re.search(r"size\(split\(friends.* AS friends", plan)


def test_holidays_of_a_country_and_of_its_parts(spark):
    day = datetime.date(2021, 7, 1)
    holidays = spark.createDataFrame([("CA", None, day, "a"), ("CA", "ON", day, "b"), ("US", "NV", day, "c"), ("US", "NV", day, "d"), (None, None, day, "e")],
                                     "country string, subdivision string, day date, name string")
    places = [("CA", "ON"), ("CA", "QC"), ("CA", None), ("US", "NV"), ("US", "AZ"), ("US", None), (None, "NV")]
    rows = [(*place, datetime.datetime(2021, 7, 1, 23)) for place in places] + [("CA", "ON", datetime.datetime(2021, 7, 2)), ("CA", "ON", None)]
    found = reviews.holiday_flags(spark.createDataFrame(rows, "country string, subdivision string, date timestamp_ntz"), holidays)
    assert sorted(map(str, ((r["country"], r["subdivision"], r["date"]) for r in found.filter("is_holiday").collect()))) == sorted(map(str, rows[:4]))
    assert found.count() == len(rows) and found.filter("is_holiday is null").count() == 0
