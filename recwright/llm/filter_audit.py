"""How a set of filters interacts: what each one removes in every order they can be applied in.

Documents are counted once, by part and by which filters they fail.  The counts of a part form
a tensor with one axis of length 2 per filter.  Whatever an order of filters keeps or removes at
some step is a contraction of that tensor, which takes pass, fail or all along each axis.  So the
orders cost nothing on the documents, however many there are.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recwright.llm.line_runs import wide_hash
from recwright.session import materialize, ship_library

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def contract(tensor: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    """Sum the axes of ``tensor`` after the first, each weighted by its selector; one row per set of selectors."""
    n = tensor.ndim - 1
    operands = [x for axis in range(n) for x in (selectors[:, axis], [n + 1, axis + 1])]
    return np.einsum(tensor, [0, *range(1, n + 1)], *operands, [n + 1, 0], optimize="greedy")


def audit_orders(tensor: np.ndarray, names: Sequence[str]) -> pd.DataFrame:
    """Every order of the filters ``names``, step by step.

    ``tensor`` holds counts of all, good and toxic documents along its first axis, and passed or
    failed along one axis per filter.
    """
    n = len(names)
    orders = list(itertools.permutations(range(n)))
    kept, removed, failed, alone = (np.empty((len(orders), n, n, 2), np.int64) for _ in range(4))
    for row, order in enumerate(orders):
        for step, axis in enumerate(order):
            earlier = [x in order[:step] for x in range(n)]
            kept[row, step] = [PASS if early or x == axis else ALL for x, early in enumerate(earlier)]
            removed[row, step] = [FAIL if x == axis else PASS if early else ALL for x, early in enumerate(earlier)]
            failed[row, step] = [FAIL if x == axis else ALL for x in range(n)]
            alone[row, step] = [FAIL if x == axis else PASS for x in range(n)]
    kept, removed, failed, alone = (contract(tensor, x.reshape(-1, n, 2)) for x in (kept, removed, failed, alone))
    axis = np.array(orders).ravel()
    return pd.DataFrame({
        "filter_order": ["".join(names[x] for x in order) for order in orders for _ in range(n)],
        "step": np.tile(np.arange(1, n + 1), len(orders)),
        "kept": kept[:, 0], "removed": removed[:, 0], "redundant": failed[:, 0] - removed[:, 0],
        "unique_fails": alone[:, 0], "good_lost": removed[:, 1], "toxic_lost": removed[:, 2],
        "shapley": np.bincount(axis, removed[:, 0], n).astype(np.int64)[axis],
    })


def audit_filters(cells: DataFrame, names: Sequence[str]) -> DataFrame:
    """``part``, ``filter_order``, ``step`` and the counts of :func:`audit_orders`.

    ``cells`` has counted documents: ``part``, ``failed`` (bit i set if filter i fails), ``docs``,
    ``good`` and ``toxic``.  A part and a value of ``failed`` may have several rows, which add up.
    """
    ship_library(cells.sparkSession)
    names = list(names)
    counted = cells.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")])

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        tensor = np.zeros((3, 1 << len(names)), np.int64)
        tensor[:, part["failed"]] = part[["docs", "good", "toxic"]].to_numpy().T
        # bit 0 is the last axis of the reshaped array, so the axes are turned round
        tensor = tensor.reshape(3, *[2] * len(names)).transpose(0, *range(len(names), 0, -1))
        out = audit_orders(tensor, names)
        out.insert(0, "part", part["part"].iloc[0])
        return out

    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)
    return counted.groupBy("part").applyInPandas(audit, schema)


def failures_of_text(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counted documents for :func:`audit_filters`, by language, for five filters in this order:
    under 100 words, under 80 % different words, over 10 % capital letters, any of ``#$%&*|``,
    and the same text as a document with a smaller id.

    A null text is empty and a null language is the part ''.  ``labels`` gives good (``quality`` 1)
    and toxic (``toxic`` 1) documents; if it repeats an id, one such row is enough.  Of rows with
    the same text and the same smallest id, one counts as the first.
    """
    text = F.coalesce("text", F.lit(""))
    # bound once, as each condition below reads the words
    words = F.transform(F.array(F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")), lambda w: F.struct(
        F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("different")))[0]
    facts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), wide_hash(text).alias("same"),
                        words.alias("words"), F.length(text).alias("chars"),
                        F.length(F.regexp_replace(text, "[^A-Z]+", "")).alias("capitals"),
                        text.rlike("[#$%&*|]").alias("symbols"))
    conditions = [F.col("words.n") < 100, 100 * F.col("words.different") < 80 * F.col("words.n"),
                  100 * F.col("capitals") > 10 * F.col("chars"), F.col("symbols")]
    failed = sum((F.when(c, 1 << bit).otherwise(0) for bit, c in enumerate(conditions)), F.lit(0))
    is_one = lambda c: F.max(F.coalesce((F.col(c) == 1).cast("long"), F.lit(0))).alias(c)
    rated = labels.groupBy("doc_id").agg(is_one("quality"), is_one("toxic"))
    facts = facts.select("doc_id", "part", "same", failed.alias("failed")).join(rated, "doc_id", "left").select(
        "same", "doc_id", "part", "failed", F.coalesce("quality", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
    facts = materialize(facts, "filter-facts")

    counts = lambda rows: rows.groupBy("part", "failed").agg(
        F.count("*").alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    # the first document of each text passes the last filter, so it moves from fail to pass
    first = facts.groupBy("same").agg(F.min(F.struct("doc_id", "part", "failed", "good", "toxic")).alias("first"))
    first = counts(first.select("first.*"))
    copy = F.col("failed") + (1 << len(conditions))
    return counts(facts).withColumn("failed", copy).unionByName(first).unionByName(
        first.select("part", copy.alias("failed"), *[(-F.col(c)).alias(c) for c in ("docs", "good", "toxic")]))
