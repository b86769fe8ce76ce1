"""Item universes and negative sampling without enumerating users x items.

Items are numbered densely 0..n-1 and each user's seen items are kept as a sorted
array of those numbers.  The unseen pool of a user then has ``m = n - |seen|``
members, and its r-th member (0-based) is ``r + #{i : seen[i] - i <= r}``, found
by binary search.  Distinct draws use Floyd's algorithm (Bentley and Floyd,
CACM 1987) over ``[0, m)``: exactly n distinct unseen items, no retries, and a
cost that does not depend on the catalog size.

A user's cases stream past that user's seen items, which reach a task once and not once per
case.  Users with many cases are spread over several tasks, but never over so many that the
copies of their seen items outnumber their cases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from recwright.operators import draws
from recwright.operators.ids import sorted_dictionary
from recwright.session import ship_library

CASES_PER_GROUP = 100_000


def item_catalog(*dfs: DataFrame, col: str) -> DataFrame:
    """Distinct non-null items of all inputs, numbered 0..n-1 in ascending order (``idx``)."""
    union = None
    for df in dfs:
        part = df.select(col)
        union = part if union is None else union.unionByName(part)
    return sorted_dictionary(union, col, name="idx")


def seen_arrays(interactions: DataFrame, user: str, item_idx: str, name: str = "seen") -> DataFrame:
    """(``user``, ``name``): each user's distinct dense item numbers, ascending."""
    return interactions.groupBy(user).agg(F.sort_array(F.collect_set(item_idx)).alias(name))


def unseen_at(rank: Column, shifted: Column) -> Column:
    """The ``rank``-th (0-based) item not in a sorted seen array, given ``seen[i] - i``."""
    size = F.size(shifted)
    steps = F.greatest(F.lit(1), F.ceil(F.log2(size + 1)).cast("int"))
    start = F.struct(F.lit(0).alias("lo"), size.alias("hi"))

    def step(state: Column, _: Column) -> Column:
        lo, hi = state["lo"], state["hi"]
        mid = F.floor((lo + hi) / 2).cast("int")
        go_right = F.element_at(shifted, mid + 1) <= rank
        return F.when(lo >= hi, state).otherwise(
            F.when(go_right, F.struct((mid + 1).alias("lo"), hi.alias("hi")))
            .otherwise(F.struct(lo.alias("lo"), mid.alias("hi")))
        )

    below = F.aggregate(F.sequence(F.lit(1), steps), start, step)["lo"]
    return rank + below


def _stream_draws(cases: DataFrame, seen: DataFrame, user: str, n_items: int, n: int, seed: int, purpose: str,
                  keys: Sequence[str], out: str, ranks_of: Callable, short: str | None) -> DataFrame:
    """Add ``out``, the drawn items of each case.  Fails with the message ``short`` where fewer than ``n`` can be drawn."""
    ship_library(cases.sparkSession)
    rows = cases.select(F.col(user).alias("user"), F.xxhash64(F.lit(seed), F.lit(purpose), *keys).alias("key"),
                        F.struct("*").alias("row"))
    seen = seen.select(F.col(user).alias("user"), F.col("seen").cast("array<bigint>").alias("seen"))
    users = rows.groupBy("user").agg(F.count("*").alias("n")).join(seen, "user", "left").select(
        "user", "seen", F.ceil(F.col("n") / F.greatest(F.lit(CASES_PER_GROUP), F.size("seen"))).alias("groups"))
    group = lambda groups: F.explode(F.sequence(F.lit(0).cast("bigint"), groups - 1)).alias("group")
    heads = users.select("user", group(F.coalesce("groups", F.lit(1))), F.lit(0).cast("bigint").alias("key"),
                         F.coalesce("seen", F.array().cast("array<bigint>")).alias("seen"))
    rows = rows.join(users.filter("groups > 1").select("user", "groups"), "user", "left").select(
        "user", F.pmod("key", F.coalesce("groups", F.lit(1))).alias("group"), "key", "row")
    stream = heads.unionByName(rows, allowMissingColumns=True).repartition("user", "group") \
        .sortWithinPartitions("user", "group", F.col("row").isNotNull())

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = np.zeros(0, np.int64)  # the seen items of the user whose cases go on in the next batch
        for batch in batches:
            head = np.asarray(batch.column("row").is_null())
            lists = batch.column("seen").filter(pa.array(head))
            offsets = np.concatenate([[0, len(carried)], len(carried) + np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
            known = np.concatenate([carried, lists.flatten().to_numpy(zero_copy_only=False)])
            owner, own = np.cumsum(head)[~head], batch.filter(pa.array(~head))
            carried = known[offsets[-2]:]
            if not own.num_rows:
                continue
            drawn = draws.unseen_items(own.column("key").to_numpy(), owner, known, offsets.astype(np.int64), n_items, n, 0, ranks_of)
            if short and (drawn < 0).any():
                raise ValueError(f"{short} for user {own.column('user')[int((drawn < 0).any(1).argmax())].as_py()}")
            counts = np.concatenate([[0], np.cumsum((drawn >= 0).sum(1))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([own.column("row"), pa.ListArray.from_arrays(counts, drawn[drawn >= 0])], ["row", "drawn"])

    schema = StructType([StructField("row", rows.schema["row"].dataType), StructField("drawn", ArrayType(LongType()))])
    return stream.mapInArrow(draw, schema).select("row.*", F.col("drawn").alias(out))


def draw_unseen(cases: DataFrame, seen: DataFrame, user: str, n_items: int, n: int, seed: int, purpose: str,
                keys: Sequence[str], out: str = "negatives", short_pool: str = "error") -> DataFrame:
    """Add ``out``: ``n`` distinct dense items each case's user has not seen.

    ``seen`` is (user, seen) from :func:`seen_arrays`; a user without a row there, or a null user, has
    seen nothing.  The draw depends on the seed, the purpose and the case's ``keys``.  With
    ``short_pool='error'`` a pool smaller than ``n`` fails the job; with ``'cap'`` the case takes the whole pool.
    """
    short = "unseen pool smaller than the number of negatives" if short_pool == "error" else None
    return _stream_draws(cases, seen, user, n_items, n, seed, purpose, keys, out, draws.distinct_ranks, short)


def draw_unseen_with_replacement(cases: DataFrame, seen: DataFrame, user: str, n_items: int, n: int, seed: int,
                                 purpose: str, keys: Sequence[str], out: str = "negatives") -> DataFrame:
    """Add ``out``: ``n`` independent uniform draws from each user's unseen items.

    An empty pool fails the job.
    """
    return _stream_draws(cases, seen, user, n_items, n, seed, purpose, keys, out, draws.any_ranks, "empty unseen pool")


def explode_slots(df: DataFrame, arr: str, slot: str = "slot", value: str = "value", first_slot: int = 1) -> DataFrame:
    """One row per array element with its 0-based position plus ``first_slot``.

    The elements are paired with their slots by ``transform`` and expanded with
    ``inline``; a position-exploding generator over an array computed by
    higher-order functions is several times slower.
    """
    rest = [c for c in df.columns if c != arr]
    pairs = F.transform(F.col(arr), lambda x, i: F.struct((i + first_slot).cast("int").alias(slot), x.alias(value)))
    return df.select(*rest, F.inline(pairs)).select(*rest, value, slot)
