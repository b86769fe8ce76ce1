"""Seeded, portable pseudo-random numbers as column expressions.

Spark's ``rand`` depends on how the data is partitioned, so a split or a sample
drawn with it changes when the cluster layout changes.  These expressions derive
randomness from the content instead: the MD5 digest of ``seed|purpose|keys...``.
The same inputs give the same number in any engine that has MD5.
"""

from __future__ import annotations

import hashlib
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrValue = Union[Column, str, int, float]

# 15 hex digits give a 60-bit integer, which fits a signed bigint.
HASH_BITS = 60
HASH_RANGE = float(16**15)


def _as_text(value: ColumnOrValue) -> Column:
    if isinstance(value, Column):
        return value.cast("string")
    return F.lit(str(value))


def hash_text(*parts: ColumnOrValue) -> Column:
    """``parts`` joined with ``|`` as text; numbers are written in decimal."""
    return F.concat_ws("|", *[_as_text(p) for p in parts])


def digest60(text: Column) -> Column:
    """The first 15 hex digits of the MD5 of ``text``, as a bigint in [0, 2^60)."""
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def seeded_hash(seed: int, purpose: str, *keys: ColumnOrValue) -> Column:
    """A 60-bit value, uniform over [0, 2^60), from ``seed|purpose|keys...``.

    Keys must be non-null; a null key is written as an empty field.
    """
    return digest60(hash_text(seed, purpose, *keys))


def seeded_uniform(seed: int, purpose: str, *keys: ColumnOrValue) -> Column:
    """A double uniform over [0, 1) from :func:`seeded_hash`."""
    return seeded_hash(seed, purpose, *keys) / F.lit(HASH_RANGE)


def standin_weight(name: str, a: ColumnOrValue, b: ColumnOrValue) -> Column:
    """Deterministic stand-in weight in [-0.5, 0.5) for parameter ``name[a][b]``.

    Lets a model be scored reproducibly before it is trained: the value is the
    digest of ``name|a|b`` scaled to [0, 1) and shifted by one half.
    """
    return digest60(hash_text(name, a, b)) / F.lit(HASH_RANGE) - F.lit(0.5)


def standin_weight_value(name: str, a: int, b: int) -> float:
    """:func:`standin_weight` for constant indices, computed locally."""
    digest = hashlib.md5(f"{name}|{a}|{b}".encode("utf-8")).hexdigest()
    return int(digest[:15], 16) / HASH_RANGE - 0.5


def seeded_hash_value(seed: int, purpose: str, *keys: object) -> int:
    """:func:`seeded_hash` for constant keys, computed locally."""
    text = "|".join([str(seed), purpose] + [str(k) for k in keys])
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:15], 16)
