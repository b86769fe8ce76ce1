"""Common line removal, the filter audit and hard negatives against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from recwright.llm import filter_audit, hard_negatives, line_runs

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key_of(line: str) -> str:
    return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)


def lines_of_documents() -> list[tuple]:
    rnd = random.Random(3)
    lines = ["Home", " home\t", "HOME", "", "É", "é", "a  b", "rights reserved", "x\x0b", " x"] + [f"line {i}" for i in range(30)]
    rows = [(i, "\n".join(rnd.choice(lines) for _ in range(rnd.randint(0, 9)))) for i in range(120)]
    return rows + [(None, "Home\nHome"), (200, None), (201, ""), (202, "\n\n"), (3, "Home"), (3, "Home"),
                   (203, "\n".join(f"own {i % 7000}" for i in range(20000)))]


@pytest.mark.parametrize("common_from, min_chars", [(4, 1), (10, 3), (2, 0)])
def test_common_lines_go_everywhere(spark, common_from, min_chars):
    rows = lines_of_documents()
    held = collections.Counter(k for _, t in rows for k in {key_of(x) for x in (t or "").split("\n")})
    expected = collections.Counter()
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key_of(x)) < min_chars or held[key_of(x)] < common_from]
        expected[doc, text, len(lines), len(lines) - len(kept), "\n".join(kept), doc] += 1
    # columns named like those that the operator makes or works with
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"kept": F.lit("old"), "hi": F.col("doc_id"), "batch": F.lit(1)})
    cut = line_runs.drop_common_lines(docs, common_from=common_from, min_chars=min_chars)
    assert cut.columns == ["doc_id", "text", "hi", "batch", "n_lines", "n_dropped", "kept"]
    got = collections.Counter(tuple(r) for r in cut.select("doc_id", "text", "n_lines", "n_dropped", "kept", "hi").collect())
    assert got == expected


def test_line_runs_are_levelled_and_can_be_continued(spark, tmp_path):
    batches = [[(1, 1), (2, 2), (1, 1)], [(1, 1), (3, 3)], [(2, 2)], [(1, 1), (4, 4)], [(3, 3)]]
    runs = line_runs.LineRuns(spark, str(tmp_path), common_from=2, runs_per_level=2)
    for batch in batches[:3]:
        runs.add(spark.createDataFrame(batch, "hi long, lo long"))
    runs = line_runs.LineRuns(spark, str(tmp_path), common_from=2, runs_per_level=2, runs=runs.runs)
    for batch in batches[3:]:
        runs.add(spark.createDataFrame(batch, "hi long, lo long"))
    assert sorted(level for level, _ in runs.runs) == [0, 2]
    assert {r.hi for r in runs.common().collect()} == {1, 2, 3}
    assert {r.hi for r in runs.counts(runs.runs[-1][1]).collect()} == {3}


def test_empty_tables(spark):
    assert line_runs.drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(filter_audit.failures_of_text(docs, labels), "ABCDE").collect() == []
    rows = spark.createDataFrame([], "id long, label int, vec array<long>")
    assert hard_negatives.hard_negatives(rows, F.lit(True)).collect() == []


def test_filter_orders_equal_applying_the_filters(spark):
    rnd = random.Random(4)
    words = ["one", "two", "Three", "FOUR", "#five", "six", "sieben", "acht"] + [f"word{i}" for i in range(150)]
    texts = [" ".join(rnd.choices(words[rnd.choice([0, 8]):], k=rnd.choice([5, 120]))) for _ in range(60)] + [None, "", "É" * 50000]
    rows = [(i, rnd.choice(texts), rnd.choice(["en", "de", None, ""])) for i in range(300)]
    labels = [(i, rnd.choice([0, 1, None]), rnd.choice([0, 1])) for i in range(0, 300, 2)]
    cells = filter_audit.failures_of_text(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                                          spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(cells, "ABCDE").collect()}

    first, rated, facts = {}, {d: (q == 1, t == 1) for d, q, t in labels}, []
    for doc, text, lang in rows:
        text = text or ""
        first.setdefault(text, doc)
        found = text.split()
        facts.append((lang or "", (len(found) < 100, 100 * len(set(found)) < 80 * len(found),
                                   100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), any(c in "#$%&*|" for c in text),
                                   first[text] < doc), *rated.get(doc, (False, False))))
    expected = {}
    for part in {f[0] for f in facts}:
        own = [f for f in facts if f[0] == part]
        shares, steps = collections.Counter(), {}
        for order in itertools.permutations(range(5)):
            left = own
            for step, x in enumerate(order, 1):
                gone, left = [f for f in left if f[1][x]], [f for f in left if not f[1][x]]
                shares[x] += len(gone)
                steps[part, "".join("ABCDE"[y] for y in order), step] = x, (
                    len(left), len(gone), sum(f[1][x] for f in own) - len(gone), sum(f[1][x] and sum(f[1]) == 1 for f in own),
                    sum(f[2] for f in gone), sum(f[3] for f in gone))
        expected |= {k: (*v, shares[x]) for k, (x, v) in steps.items()}
    assert got == expected and len(got) == 3 * 600


@pytest.mark.parametrize("block, spread", [(4096, 3), (16, 40)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block, spread):
    monkeypatch.setattr(hard_negatives, "VECTORS_PER_BLOCK", block)
    rnd = np.random.default_rng(5)
    centres = rnd.integers(-spread, spread, (6, 8))
    rows = [(i, int(rnd.integers(0, 4)), (centres[rnd.integers(0, 6)] + rnd.integers(-2, 3, 8)).tolist()) for i in range(400)]
    rows += [(400 + i, 1, [9] * 8) for i in range(90)] + [(600, 2, [5, 5]), (601, 2, [])]  # copies, short vectors
    odd = [(602, None, [1] * 8), (603, 1, None), (None, 1, [1] * 8)]
    table = spark.createDataFrame(rows + odd, "id long, label int, vec array<long>").withColumn("leaf", F.lit(1))
    got = sorted(tuple(r) for r in hard_negatives.hard_negatives(table, F.col("id") % 20 == 0).collect())

    vectors = np.array([v + [0] * (8 - len(v)) for _, _, v in rows])
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    expected = []
    for a in np.flatnonzero(ids % 20 == 0):
        score = vectors @ vectors[a]
        order = np.lexsort((ids, -score))
        for p in [x for x in order if labels[x] == labels[a] and x != a][:5]:
            near = [x for x in order if labels[x] != labels[a] and 50 * score[p] <= 100 * score[x] <= 95 * score[p]][:3]
            expected += [(ids[a], ids[p], rank, ids[x], score[p], score[x]) for rank, x in enumerate(near, 1)]
    assert got == sorted(expected) and len(got) > 100


def test_tree_leaves_out_leaves_without_wanted_scores():
    rnd = np.random.default_rng(6)
    vectors = np.concatenate([centre + rnd.integers(-3, 4, (200, 4)) for centre in ([90, 0, 0, 0], [0, 90, 0, 0], [0, 0, 90, 0], [0, 0, 0, 90])]).astype(float)
    tree = hard_negatives.HyperplaneTree()
    tree.grow(vectors, 50)
    leaf = tree.assign(vectors)
    anchor = vectors[:1]
    rows, reached = tree.reached(anchor, np.array([6000.0]), np.array([9000.0]))
    scores = vectors @ anchor[0]
    assert set(leaf[(scores >= 6000) & (scores <= 9000)]) <= set(reached)
    assert len(reached) < tree.n_leaves / 2
