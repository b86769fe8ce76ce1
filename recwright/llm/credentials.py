"""Secret scan: certain patterns always, weak credential parts only in company.

Passwords, tokens and keys with a clear form are reported wherever they stand.  An
account name, an unlabelled random string or a service address alone is harmless.
Together they make a usable credential, so such parts are joined by position and
reported when an identifier and a secret lie in one scope.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recwright.session import ship_library

# Kinds in the order in which spans with an equal start are listed.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
IDENTIFIER = re.compile(
    r"""(?:user(?:name)?|login|account|client_?id|access_?(?:key_?)?id)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""", re.I | re.A)
IDENTIFIER_WORDS = ("user", "login", "account", "client", "access")
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}={0,2}")
ENDPOINT = re.compile(r"(?:https?|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s\"'<>]+", re.I)

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything with the form of a secret; kinds may overlap."""
    lowered = text.lower()
    found = []
    if any(word in lowered for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def linked_spans(text: str, certain: list[tuple[int, int, int]], scope: int) -> list[tuple[int, int, int]]:
    """Weak parts that lie within ``scope`` characters of their complement.

    An identifier needs a secret near it, a secret an identifier, and an endpoint
    both.  Certain finds count as complements: access keys as identifiers, the others
    as secrets.
    """
    lowered = text.lower()
    identifiers = []
    if any(word in lowered for word in IDENTIFIER_WORDS):
        identifiers = [(m.start(), 3, m.end()) for m in IDENTIFIER.finditer(text)]
    known = sorted(x for x in certain if x[1] == 1)
    if not identifiers and not known:
        return []
    taken = [(a, b) for a, _, b in certain]
    inside = lambda m: any(a < m.end() and m.start() < b for a, b in taken[max(0, bisect_left(taken, (m.start(),)) - 1):][:3])
    taken.sort()
    secrets = [(m.start(), 4, m.end()) for m in RANDOM.finditer(text) if not inside(m)]
    ids = sorted(identifiers + known)
    keys = sorted(secrets + [x for x in certain if x[1] != 1])

    def near(part: tuple[int, int, int], others: list[tuple[int, int, int]]) -> bool:
        at = bisect_left(others, (part[0],))
        return (at < len(others) and others[at][0] - part[2] <= scope) or (at > 0 and part[0] - others[at - 1][2] <= scope)

    found = [x for x in identifiers if near(x, keys)] + [x for x in secrets if near(x, ids)]
    if found:
        found += [x for m in ENDPOINT.finditer(text) if near(x := (m.start(), 5, m.end()), ids) and near(x, keys)]
    return found


def secret_spans(text: Column, scope: int = 200) -> Column:
    """All spans of a text, by start and then kind, as (kind, start, end) in code points; null has none."""

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            value = value.as_py() or ""
            certain = certain_spans(value)
            rows.append([{"kind": KINDS[k], "start": a, "end": b}
                         for a, k, b in sorted(certain + linked_spans(value, certain, scope))])
        return pa.array(rows, SPANS)

    return spans(text)


def find_secrets(docs: DataFrame, text_col: str = "text", scope: int = 200) -> DataFrame:
    """``docs`` with ``secrets``, the spans found in each text (an input column of that name is replaced)."""
    ship_library(docs.sparkSession)
    return docs.withColumn("secrets", secret_spans(F.col(text_col).cast("string"), scope))


def mask_secrets(text: Column, scope: int = 200, mask: str = "<secret>") -> Column:
    """The text with each span found, and spans that overlap, replaced by ``mask``; null stays null."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            value = value.as_py()
            certain = certain_spans(value or "")
            if cuts := sorted(certain + linked_spans(value or "", certain, scope)):
                parts, at = [], 0
                for start, _, end in cuts:
                    if start >= at:
                        parts += [value[at:start], mask]
                    at = max(at, end)
                value = "".join(parts) + value[at:]
            rows.append(value)
        return pa.array(rows, pa.string())

    return masked(text)
