"""Language identification by compression.

Each language has a dictionary of sample text.  A text is compressed with every
dictionary in turn, and the language whose dictionary makes it smallest is the
answer, because text repeats the words and endings of its own language.
"""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recwright.session import ship_library

PIECE = 1024  # characters compressed at a time, so that the dictionaries count throughout a long text
LEVEL = 9
SHORTEST_MATCH = 3  # bytes; word endings are short


def sample_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", order_col: str = "doc_id",
                     most_docs: int = 40, most_chars: int = 400) -> dict[str, bytes]:
    """Raw dictionary content per language, from at most ``most_docs`` documents of each.

    Those with the smallest hashed ids are taken, with ``most_chars`` characters of
    each.  A language is any non-null value of ``lang_col``.
    """
    known = docs.filter(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).alias("lang"), F.xxhash64(order_col, text_col).alias("draw"),
        F.substring(text_col, 1, most_chars).alias("text"))
    share = known.groupBy("lang").agg((F.lit(4.0 * most_docs) / F.count(F.lit(1))).alias("share"))
    # thinned by hash first, so that a common language does not gather in one task
    likely = known.join(F.broadcast(share), "lang").filter(F.pmod("draw", F.lit(1 << 30)) < F.col("share") * (1 << 30))
    first = likely.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text")))
    texts: dict[str, list[str]] = {}
    for row in first.filter(F.col("n") <= most_docs).orderBy("lang", "n").select("lang", "text").collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return {lang: "\n".join(sample).lower().encode() for lang, sample in texts.items()}


def compressors(samples: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    made = {}
    for lang, sample in samples.items():
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=2 * PIECE, dict_size=len(sample), min_match=SHORTEST_MATCH,
            write_content_size=False, write_checksum=False)
        content = zstandard.ZstdCompressionDict(sample.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(compression_params=settings)
        made[lang] = zstandard.ZstdCompressor(dict_data=content, compression_params=settings)
    return made


def language(text: Column, samples: dict[str, bytes], least_margin: float = 0.01) -> Column:
    """``lang``, ``score`` and ``sure`` of a text.

    ``score`` (0 to 1) grows with the margin by which the best language compresses
    better than the next; below ``least_margin`` of the size, ``sure`` is false.  Ties go
    to the first language in alphabetical order.  A null text, one without letters, and
    any text when no language is known, get ``und`` with score 0.
    """
    names = sorted(samples)

    @F.arrow_udf("struct<lang: string, score: double, sure: boolean>")
    def classified(texts: pa.Array) -> pa.Array:
        tools = compressors(samples)
        rows = []
        for text in texts:
            text = text.as_py()
            if not names or not text or not any(map(str.isalpha, text)):
                rows.append({"lang": "und", "score": 0.0, "sure": False})
                continue
            text = text.lower()
            pieces = [text[i: i + PIECE].encode("utf-8", "replace") for i in range(0, len(text), PIECE)]
            sizes = sorted((sum(len(tools[n].compress(p)) for p in pieces), n) for n in names)
            margin = (sizes[1][0] - sizes[0][0]) / sizes[1][0] if len(sizes) > 1 else 1.0
            rows.append({"lang": sizes[0][1], "score": margin / (margin + least_margin), "sure": margin >= least_margin})
        return pa.array(rows, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("sure", pa.bool_())]))

    return classified(text)


def identify_languages(docs: DataFrame, samples: dict[str, bytes], text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``sure``; input columns of these names are replaced."""
    ship_library(docs.sparkSession)
    added = ["lang_pred", "score", "sure"]
    packed = docs.select(F.struct(*[c for c in docs.columns if c not in added]).alias("doc"),
                         language(F.col(text_col), samples).alias("found"))
    return packed.select("doc.*", F.col("found.lang").alias("lang_pred"), "found.score", "found.sure")
