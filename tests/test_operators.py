"""Single operators on small hand-made inputs with known answers."""

from __future__ import annotations

import collections
import datetime
import math

import pytest
from pyspark.sql import functions as F

from recwright.functions import encoders
from recwright.functions.hashing import seeded_hash, seeded_hash_value
from recwright.operators import ids, metrics, profile, sampling, splits
from recwright.plans import prepare

# three users who share three items, and a tail of users that falls away one after another
PRUNING_ROWS = {1: [10, 11, 12], 2: [10, 11, 12], 3: [10, 11, 12], 4: [10, 20], 5: [20, 21], 6: [21]}


@pytest.fixture(scope="module")
def pruning(spark):
    rows = [(u, i, 1.0) for u, items in PRUNING_ROWS.items() for i in items]
    return spark.createDataFrame(rows, "user long, item long, rating double")


def _shape(df):
    r = df.agg(F.count(F.lit(1)), F.count_distinct("user"), F.count_distinct("item")).first()
    return tuple(r)


@pytest.fixture(scope="module")
def coverage(spark):
    pairs = [(7, 8), (7, 9), (8, 9), (10, 7), (11, 9)]
    rows = [(u, i, 1.0, t) for u, items in enumerate(pairs) for t, i in enumerate(items)]
    return spark.createDataFrame(rows, "user long, item long, rating double, ts long")


def test_split_thresholds_on_degree_two_users(coverage):
    def n_test(df):
        return df.filter(F.col("split") == "test").count()

    assert n_test(splits.leave_k_out(coverage, "user", 1)) == 0
    assert n_test(splits.leave_one_out(coverage, "user")) == 5
    assert n_test(splits.keep_one_in(coverage, "user")) == 5
    assert n_test(splits.random_split(coverage, 0.2)) == 2


def test_split_audit_finds_cold_items(coverage):
    first = splits.latest_holdout(coverage.withColumn("ts", -F.col("ts")), "user", ["ts", "item", "rating"])
    audit = splits.split_audit(first, "item", "item").first()
    assert (audit["only_train"], audit["only_test"], audit["both"]) == (1, 2, 2)


def test_encoders(spark):
    df = spark.createDataFrame([(0.0,), (9.0,), (99.0,)], "x double")
    assert [round(r[0], 9) for r in encoders.log_encode(df, ["x"]).collect()] == [0.0, 1.0, 2.0]
    cyc = encoders.cyclical_encode(spark.createDataFrame([(1.0,), (2.0,), (4.0,)], "x double"), ["x"]).collect()
    assert [round(r["sin_x"], 9) for r in cyc] == [1.0, 0.0, 0.0]
    assert [round(r["cos_x"], 9) for r in cyc] == [0.0, -1.0, 1.0]
    scaled = encoders.minmax_scale(spark.createDataFrame([(float(x), 3.0) for x in range(1, 6)], "x double, c double"),
                                   ["x", "c"]).collect()
    assert [r["x"] for r in scaled] == [0.0, 0.25, 0.5, 0.75, 1.0]
    assert all(r["c"] == 0.0 for r in scaled)
    hot = encoders.one_hot(spark.createDataFrame([("b",), (None,), ("a",)], "c string"), ["c"]).collect()
    assert [(r["c_a"], r["c_b"]) for r in hot] == [(0, 1), (0, 0), (1, 0)]


def test_id_dictionaries(spark):
    df = spark.createDataFrame([(0, "b"), (1, "a"), (2, "b"), (3, "c")], "pos int, v string")
    first = {r["v"]: r["idx"] for r in ids.first_seen_dictionary(df, "v", ["pos"]).collect()}
    ordered = {r["v"]: r["idx"] for r in ids.sorted_dictionary(df, "v").collect()}
    assert [first[v] for v in "babc"] == [0, 1, 0, 2]
    assert [ordered[v] for v in "babc"] == [1, 0, 1, 2]


def test_degree_bins(spark):
    deg = spark.createDataFrame([(9,), (10,), (20,), (30,)], "degree long")
    out = {r["bin"]: r["keys"] for r in profile.degree_histogram(deg, "user").collect()}
    assert (out["9"], out["10-20"], out["20-30"], out[">30"], out["1"]) == (1, 1, 1, 1, 0)
    assert len(out) == 12


def test_rank_to_unseen_item(spark):
    df = spark.createDataFrame([([1, 2, 5],)], "seen array<bigint>")
    shifted = F.transform(F.col("seen"), lambda x, i: x - i)
    got = df.select(*[sampling.unseen_at(F.lit(r).cast("bigint"), shifted).alias(f"r{r}") for r in range(4)]).first()
    assert list(got) == [0, 3, 4, 6]


@pytest.mark.parametrize("per_group", [100_000, 7])  # the second spreads a user's cases over many groups
def test_negatives_are_distinct_unseen_and_uniform(spark, monkeypatch, per_group):
    monkeypatch.setattr(sampling, "CASES_PER_GROUP", per_group)
    seen = {1: [0, 3, 4], 2: [], 3: list(range(1, 20)), None: []}
    cases = spark.createDataFrame([(u, c, None) for u in seen for c in range(900)], "user long, case long, row string")
    table = spark.createDataFrame([(u, s) for u, s in seen.items() if s], "user long, seen array<int>")
    drawn = sampling.draw_unseen(cases, table, "user", 20, 4, 42, "t", ["user", "case"], short_pool="cap")
    assert drawn.columns == ["user", "case", "row", "negatives"]
    rows, found = drawn.collect(), collections.Counter()
    assert len(rows) == len(seen) * 900
    for r in rows:
        pool = set(range(20)) - set(seen[r["user"]])
        assert len(set(r["negatives"])) == len(r["negatives"]) == min(4, len(pool)) and set(r["negatives"]) <= pool
        found.update((r["user"], x) for x in r["negatives"])
    for user in (1, 2, None):
        counts = [found[user, x] for x in set(range(20)) - set(seen[user])]
        assert max(counts) < 1.4 * min(counts)
    again = sampling.draw_unseen(cases.repartition(5), table, "user", 20, 4, 42, "t", ["user", "case"], short_pool="cap")
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))


def test_draws_with_replacement(spark):
    cases = spark.createDataFrame([(1, c) for c in range(500)], "user long, case long")
    seen = spark.createDataFrame([(1, [1, 2])], "user long, seen array<int>")
    drawn = sampling.draw_unseen_with_replacement(cases, seen, "user", 4, 6, 1, "t", ["case"]).collect()
    assert all(len(r["negatives"]) == 6 and set(r["negatives"]) <= {0, 3} for r in drawn)
    with pytest.raises(Exception, match="empty unseen pool for user 1"):
        sampling.draw_unseen_with_replacement(cases, seen, "user", 2, 6, 1, "t", ["case"]).select(F.max(F.size("negatives"))).collect()


def test_short_pool_is_an_error(spark):
    cases = spark.createDataFrame([(1, 0)], "user long, case long")
    seen = spark.createDataFrame([(1, [1, 2, 5])], "user long, seen array<bigint>")
    with pytest.raises(Exception, match="unseen pool smaller"):
        sampling.draw_unseen(cases, seen, "user", 7, 5, 42, "t", ["case"]).collect()
    capped = sampling.draw_unseen(cases, seen, "user", 7, 5, 42, "t", ["case"], short_pool="cap").first()
    assert sorted(capped["negatives"]) == [0, 3, 4, 6]


def _ranked(spark, items, truth):
    ranked = spark.createDataFrame([(0, it, r + 1) for r, it in enumerate(items)], "case int, item int, rank int")
    t = spark.createDataFrame([(0, it, float(rel)) for it, rel in truth], "case int, item int, rel double")
    return ranked, t


def test_binary_metrics(spark):
    ranked, truth = _ranked(spark, [1, 2, 3], [(1, 1), (4, 1)])
    r = metrics.ranked_metrics(ranked, truth, ["case"], "item", 10).first()
    assert (r["hit"], r["rr"], round(r["dcg"], 6), round(r["idcg"], 6), round(r["ndcg"], 6)) == (
        1.0, 1.0, 1.0, 1.630930, 0.613147)


def test_graded_metrics(spark):
    ranked, truth = _ranked(spark, [1, 2, 3], [(1, 4), (2, 1), (3, 6)])
    lin = metrics.ranked_metrics(ranked, truth, ["case"], "item", 10, rel="rel", gain="linear").first()
    exp = metrics.ranked_metrics(ranked, truth, ["case"], "item", 10, rel="rel", gain="exponential").first()
    assert (round(lin["dcg"], 6), round(lin["idcg"], 6), round(lin["ndcg"], 6)) == (7.63093, 9.023719, 0.845652)
    assert (round(exp["dcg"], 6), round(exp["idcg"], 6), round(exp["ndcg"], 6)) == (49.26186, 75.094876, 0.655995)


def test_rating_errors(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 6.0)], "p double, y double")
    r = metrics.rating_errors(df, "p", "y").first()
    assert (round(r["rmse"], 6), r["mae"]) == (1.732051, 1.0)


def test_ties_decide_hits(spark):
    rows = [(0, 0, 1, 0.5)] + [(0, i, 0, 0.5) for i in range(1, 100)]
    cands = spark.createDataFrame(rows, "case int, item int, label int, score double")
    pess = metrics.positive_rank(cands, ["case"], "item", "score", "label").first()["positive_rank"]
    opt = metrics.positive_rank(cands, ["case"], "item", "score", "label", ties="optimistic").first()["positive_rank"]
    assert metrics.hit(F.lit(pess), 10) is not None
    assert pess == 100 and opt == 1


def test_seeded_hash_value(spark):
    assert seeded_hash_value(42, "loo", 7) == 233304894619906303
    assert spark.range(1).select(seeded_hash(42, "loo", 7)).first()[0] == 233304894619906303


def test_vector_errors(spark):
    df = spark.createDataFrame([([0.0, 1.0], [0.0, 0.0])], "a array<double>, b array<double>")
    r = metrics.vector_errors(df, "a", "b").first()
    assert (r["values"], round(r["rmse"], 6), r["mae"]) == (2, round(math.sqrt(0.5), 6), 0.5)


def test_prepared_tables_do_not_compute_their_input_again(spark, tmp_path):
    rows = [(u, i, 1.0 + (u + i) % 5, "day" if i % 2 else "night", float(u * i), u * 10 + i) for u in range(6) for i in range(6)]
    spark.createDataFrame(rows, "u int, i int, r double, part string, size double, n int").write.parquet(f"{tmp_path}/in")
    source = spark.read.parquet(f"{tmp_path}/in")
    made = prepare.prepare_contextual(source, prepare.Roles("u", "i", "r", ["part"], ["size"]), "n", k=2)
    assert made.data.count() == 36 and made.history.count() == 6
    for table in (made.data, made.history):
        assert not set(table.inputFiles()) & set(source.inputFiles())
