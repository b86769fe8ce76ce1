"""Exact top-k search by term-at-a-time accumulation.

Vectors are rows of weighted terms, one per non-zero component.  A block of vectors is
turned into postings, one list per term.  Each query adds its terms one after the other
into an array with a score for every vector of the block.  The best of each block are
merged, so the result is exact and no task holds more than one block and one set of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recwright.session import ship_library

QUERIES_PER_SET = 2048
VECTORS_PER_BLOCK = 16384


def whole_terms(vector: Column, scale: float = 1024.0) -> Column:
    """Each component x as floor(scale * x); null if a component is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of equal width, short vectors filled up with zeros."""
    length = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(length), int(length.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < length[:, None]] = vectors.flatten().to_numpy()
    return out


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, block: np.ndarray, ids: np.ndarray, k: int):
    """(query, vector, score) of each query's ``k`` best other vectors in a block, ties to smaller ids."""
    postings = [(np.flatnonzero(column), column[column != 0]) for column in block.T]
    order = np.argsort(ids, kind="stable")
    found = []
    for query, own in zip(queries, query_ids):
        scores = np.zeros(len(ids), np.int64)
        for term in np.flatnonzero(query[: len(postings)]):
            at, weight = postings[term]
            if len(at) == len(scores):
                scores += query[term] * weight
            else:
                scores[at] += query[term] * weight
        rows = order[ids[order] != own]
        if len(rows) > k:
            least = np.partition(scores[rows], len(rows) - k)[len(rows) - k]
            above, equal = rows[scores[rows] > least], rows[scores[rows] == least]
            rows = np.concatenate([above, equal[: k - len(above)]])  # in the order of ids
        found.append((np.full(len(rows), own), ids[rows], scores[rows]))
    return [np.concatenate(x) for x in zip(*found)]


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", terms_col: str = "terms") -> DataFrame:
    """``query_id``, ``rank`` (from 1), the id column and ``score`` of each query's ``k`` best matches.

    Queries are the rows where ``is_query`` holds, candidates all rows but those with the
    query's own id.  The score is the inner product of the whole-number ``terms_col``.
    Ties go to smaller ids.  Rows with a null id or null terms take no part.  A repeated
    id is one query for each different vector, and each row is a candidate.
    """
    ship_library(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(terms_col).alias("terms"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).filter("id is not null and terms is not null")
    queries = rows.filter("asks").select("id", "terms").distinct()
    n_queries, n_rows = queries.count(), rows.count()
    n_sets, n_blocks = -(-n_queries // QUERIES_PER_SET), -(-n_rows // VECTORS_PER_BLOCK)
    if not n_sets:
        return queries.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(id_col), F.col("id").alias("score"))

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy(zero_copy_only=False)
        parts = [table.filter(pa.array(asks)), table.filter(pa.array(~asks))]
        if not all(p.num_rows for p in parts):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "id", "score")})
        (asked, query_ids), (block, ids) = [
            (_matrix(p.column("terms").combine_chunks()), p.column("id").to_numpy()) for p in parts]
        return pa.table(dict(zip(("query_id", "id", "score"), best_of_block(asked, query_ids, block, ids, k))))

    # every set of queries meets every block of vectors, each pair in a group of its own
    all_sets = F.explode(F.sequence(F.lit(0), F.lit(n_sets - 1)))
    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(max(0, n_blocks - 1))))
    asked = queries.select("id", "terms", F.lit(True).alias("asks"),
                           F.pmod(F.xxhash64("id"), F.lit(n_sets)).cast("int").alias("set"), all_blocks.alias("block"))
    given = rows.select("id", "terms", F.lit(False).alias("asks"), all_sets.alias("set"),
                        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n_blocks)).cast("int").alias("block"))
    best = asked.unionByName(given).groupBy("set", "block").applyInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
