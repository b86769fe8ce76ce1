"""Delimited text: CSV and TSV with a header, and headerless ``::`` files.

Readers always take an explicit schema; inference reads the data twice and
guesses types from text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Keep text exactly as written: no trimming, no quoting of plain fields.
_VERBATIM = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True, null_token: str = "",
                    encoding: str = "UTF-8", quote: bool = True, mode: str = "errorifexists") -> None:
    """Write ``df`` as delimited text.  With ``quote=False`` fields are written raw,
    which suits ``::`` files whose fields never hold the separator."""
    writer = df.write.mode(mode).options(**_VERBATIM).option("sep", sep).option("header", str(header).lower())
    writer = writer.option("nullValue", null_token).option("encoding", encoding)
    if not quote:
        writer = writer.option("quote", "").option("escapeQuotes", "false")
    else:
        writer = writer.option("escape", '"').option("emptyValue", '""')
    writer.csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",", header: bool = True,
                   null_tokens: Sequence[str] = ("NA",), encoding: str = "UTF-8", quote: bool = True,
                   columns: Sequence[str] | None = None, limit: int | None = None,
                   multiline: bool = False) -> DataFrame:
    """Read delimited text with ``schema``; fields equal to a null token are null.

    ``multiLine`` is opt-in because it stops Spark from splitting large files.
    """
    several = len(null_tokens) > 1  # Spark's reader knows one token, so types come after the others are replaced
    plain = StructType([StructField(f.name, StringType()) for f in schema.fields])
    reader = spark.read.schema(plain if several else schema).options(**_VERBATIM).option("sep", sep).option("header", str(header).lower())
    reader = reader.option("encoding", encoding).option("mode", "FAILFAST").option("multiLine", str(multiline).lower())
    if null_tokens:
        reader = reader.option("nullValue", null_tokens[0])
    if quote:
        reader = reader.option("escape", '"').option("emptyValue", "")
    else:
        reader = reader.option("quote", "")
    df = reader.csv(path)
    if several:
        df = df.select(*[F.when(~F.col(f.name).isin(*null_tokens), F.col(f.name)).cast(f.dataType).alias(f.name)
                         for f in schema.fields])
    if columns:
        df = df.select(*columns)
    if limit is not None:
        df = df.limit(limit)
    return df


def read_headerless(spark: SparkSession, path: str, schema: StructType, sep: str = "::",
                    encoding: str = "UTF-8") -> DataFrame:
    """Headerless ``sep``-separated lines with the given names and types."""
    return read_delimited(spark, path, schema, sep=sep, header=False, null_tokens=(), encoding=encoding, quote=False)
