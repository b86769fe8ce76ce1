"""JSON lines: nested records, their leaf paths and flat exports.

Records are handled as Spark ``VARIANT`` values, so objects with uneven key sets
need no schema up front.  Leaf paths are found one nesting level per pass;
objects recurse, and strings, numbers, arrays and nulls are leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from recwright.session import materialize


def write_json_lines(df: DataFrame, path: str, keep_nulls: bool = False) -> None:
    """One JSON object per line; structs and maps become nested objects."""
    df.write.option("ignoreNullFields", str(not keep_nulls).lower()).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """JSON lines read with an explicit schema; malformed lines fail the job."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def as_variant(df: DataFrame, name: str = "record") -> DataFrame:
    """Each row as one variant object holding every column, nulls as JSON null."""
    text = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(F.parse_json(text).alias(name))


def _as_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _path_expr(path: list[str]) -> str:
    return "$" + "".join("['" + p.replace("\\", "\\\\").replace("'", "\\'") + "']" for p in path)


def json_leaf_paths(df: DataFrame, col: str) -> DataFrame:
    """(path, keys): distinct dotted paths, and their key lists, to leaves over all records of variant ``col``.

    An empty object adds nothing; a key that is null in one record and an object
    in another gives both the bare key and its child paths.
    """
    level = df.select(F.array().cast("array<string>").alias("_keys"), F.col(col).alias("_v"))
    leaves = None
    while True:
        entries = level.select("_keys", F.explode(_as_object(F.col("_v"))).alias("_k", "_v"))
        entries = entries.select(F.concat("_keys", F.array("_k")).alias("_keys"), "_v")
        is_obj = _as_object(F.col("_v")).isNotNull()
        found = entries.filter(~is_obj).select("_keys").distinct()
        leaves = found if leaves is None else leaves.unionByName(found)
        level = entries.filter(is_obj).transform(materialize)
        if level.isEmpty():
            break
    return leaves.select(F.array_join("_keys", ".").alias("path"), F.col("_keys").alias("keys")).distinct()


def leaf_value(v: Column, path: list[str]) -> Column:
    """Text of the value at ``path``: strings as they are, other values as JSON, null
    when absent or JSON null."""
    e = F.try_variant_get(v, _path_expr(path), "variant")
    text = F.coalesce(F.try_variant_get(e, "$", "string"), F.to_json(e))
    return F.when(e.isNull() | F.is_variant_null(e), F.lit(None).cast("string")).otherwise(text)


def flatten_json(df: DataFrame, col: str, paths: list[list[str]] | None = None) -> DataFrame:
    """One text column per leaf path, named by the dotted path, in sorted order.

    A missing value or a null parent gives null.  A parent that is an object in
    one record and a leaf in another keeps the object as JSON text in its column.
    """
    if paths is None:
        paths = [list(r["keys"]) for r in json_leaf_paths(df, col).collect()]
    cols = [leaf_value(F.col(col), p).alias(".".join(p)) for p in sorted(paths, key=lambda p: ".".join(p))]
    return df.select(*cols)
