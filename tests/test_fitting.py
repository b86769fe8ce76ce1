"""Training: gradients, planted preferences, resumption, models side by side, and what is saved."""

from __future__ import annotations

import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from recwright.operators import netlib, running
from recwright.operators.netlib import Network, Settings

FAST = {"batch": 32, "rate": 0.01}


@pytest.fixture(scope="module")
def tastes(spark):
    """Two kinds of users with apps of their own, which are others at weekends."""
    rnd = random.Random(1)
    rows = [(f"u{user}", f"i{4 * rnd.randrange(15) + 2 * (n % 2) + user % 2:02d}", [float(n % 2), 1.0 - n % 2], n)
            for user in range(300) for n in range(8)]
    df = spark.createDataFrame(rows, "user string, item string, context array<double>, n int").cache()
    return df.filter("n < 6").drop("n"), df.filter("n >= 6").drop("n"), df


@pytest.mark.parametrize("kind, dropout", [("gmf", 0.0), ("ncf", 0.0), ("ncf", 0.3), ("rating", 0.0), ("autoencoder", 0.0)])
def test_gradients(kind, dropout):
    s = Settings(kind, factors=3, layers=(6, 4, 6) if kind == "autoencoder" else (12, 5, 4), dropout=dropout,
                 context=tuple(range(6)) if kind == "autoencoder" else (0, 2), item_values=1 if kind == "ncf" else 0, item_choices=3 if kind == "ncf" else 0)
    rng = np.random.default_rng(2)
    dense, context = s.initial_dense(), rng.random((7, 6))
    users, items, fixed = rng.normal(size=(7, s.width)), rng.normal(size=(7, s.width)), np.array([[0.5, 1.0]] * 7)[:, :s.fixed]
    weights = rng.normal(size=(7, 6) if kind == "autoencoder" else 7)

    def loss():
        net = Network(s, dense)
        return (weights * net.forward(users, items, net.inputs(context, fixed), np.random.default_rng(3))[0]).sum()

    net = Network(s, dense)
    _, cache = net.forward(users, items, net.inputs(context, fixed), np.random.default_rng(3))
    for array, grad in zip((dense, users, items), net.backward(weights, cache)):
        for at in list(np.ndindex(array.shape))[::5] if grad is not None else []:
            old = array[at]
            ends = []
            for array[at] in (old + 1e-5, old - 1e-5):
                ends.append(loss())
            array[at] = old
            assert grad[at] == pytest.approx((ends[0] - ends[1]) / 2e-5, abs=1e-6)


def test_earlier_totals(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["hot", "hot", "hot", "a", None]), rnd.randrange(50), rnd.randrange(5)) for _ in range(600)]
    got = running.earlier_totals(spark.createDataFrame(rows, "k string, at long, x long"), ["k"], "at", {"n": F.lit(1), "x": F.col("x")}, 7).collect()
    assert len(got) == len({r[:2] for r in rows})
    for r in got:
        earlier = [x for k, at, x in rows if k == r["k"] and at < r["at"]]
        assert (r["n"], r["x"]) == (len(earlier), sum(earlier))


@pytest.mark.parametrize("cut", [True, False])
def test_earlier_totals_of_each_row(spark, cut):
    """Every row stays, with rows at the same moment, repeated rows and null keys, values and moments."""
    rnd, start = random.Random(6), datetime.datetime(2020, 3, 29)
    rows = [(n // 2, rnd.choice(["hot", "hot", "hot", None, *"abcdefghijklmn"]), rnd.choice([None, *(start + datetime.timedelta(minutes=m) for m in range(99))]),
             rnd.choice([None, 1.5, 4.0])) for n in range(800)]
    df = spark.createDataFrame(rows, "row long, k string, at timestamp_ntz, x double")
    frequent = running.frequent_keys(df, ["k"], ["k", "row"])
    assert [len(found) for found in frequent] == [1, 0]
    got = running.earlier_totals(df, ["k"], "at", {"n": F.lit(1), "total": F.col("x")}, 7, each_row=True, frequent=frequent[0] if cut else []).collect()
    expected = []
    for row in (r for r in rows if r[2]):
        earlier = [x for _, k, at, x in rows if k == row[1] and at and at < row[2]]
        expected.append((*row, len(earlier), sum(x or 0 for x in earlier)))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(*r[:5], float(r[5])) for r in expected]))


def test_adam_updates_each_touched_row_once():
    state = np.zeros((3, 7))
    netlib.adam_rows(state, np.array([2, 0, 2]), np.ones((3, 2)), 0.1)
    assert state[:, 6].tolist() == [1, 0, 1] and state[1].tolist() == [0] * 7
    assert np.allclose(state[[0, 2], :2], -0.1)


def test_several_items_per_user_equal_single_pairs():
    s = Settings("ncf", factors=3, layers=(12, 5, 4), context=(0, 2), item_values=1, item_choices=3)
    rng = np.random.default_rng(6)
    net, context, users, items = Network(s, s.initial_dense()), rng.random((4, 6)), rng.normal(size=(4, s.width)), rng.normal(size=(12, s.width))
    fixed, weights, pair = np.stack([rng.random(12), rng.integers(0, 3, 12)], axis=1), rng.normal(size=12), np.arange(12) % 4
    together, cache = net.forward(users, items, net.inputs(context, fixed))
    single, pairs_cache = net.forward(users[pair], items, net.inputs(context[pair], fixed))
    assert np.allclose(together, single)
    (dense, by_user, by_item), (dense_pairs, user_pairs, item_pairs) = net.backward(weights, cache), net.backward(weights, pairs_cache)
    assert np.allclose(dense, dense_pairs) and np.allclose(by_item, item_pairs) and np.allclose(by_user, user_pairs.reshape(3, 4, -1).sum(0))


def test_adam_takes_parts_of_a_table():
    rng = np.random.default_rng(10)
    whole, rows, grad = np.abs(rng.normal(size=(6, 13))), np.array([5, 1, 5, 2]), rng.normal(size=(4, 4))
    parts = [x.copy() for x in netlib.state_parts(whole, 4)]
    netlib.adam_rows(whole, rows, grad, 0.1)
    netlib.adam_rows(parts, rows, grad, 0.1)
    assert np.array_equal(np.column_stack(parts), whole)
