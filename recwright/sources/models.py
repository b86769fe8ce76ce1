"""Model storage as tables: one Parquet folder per parameter table and one JSON
row of settings, so a model can be scored or training resumed on any cluster."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recwright.operators.scoring import Layer, Model


def _layers_df(spark: SparkSession, layers: list[Layer], group: str) -> DataFrame:
    rows = [(group, n, [list(map(float, r)) for r in w], list(map(float, b))) for n, (w, b) in enumerate(layers)]
    return spark.createDataFrame(rows, "group string, layer int, weight array<array<double>>, bias array<double>")


def _read_layers(df: DataFrame, group: str) -> list[Layer]:
    rows = sorted(df.filter(F.col("group") == group).collect(), key=lambda r: r["layer"])
    return [([list(x) for x in r["weight"]], list(r["bias"])) for r in rows]


def save_model(model: Model, path: str, epoch: int | None = None, optimizer: dict[str, DataFrame] | None = None,
               mode: str = "errorifexists") -> None:
    """Write embedding tables, dense layers, settings with the epoch, and optional
    optimizer state tables under ``path``.
    """
    spark = model.users.sparkSession
    model.users.write.mode(mode).parquet(f"{path}/users")
    model.items.write.mode(mode).parquet(f"{path}/items")
    head_w, head_b = model.head
    layers = model.mlp + [([list(head_w)], [float(head_b)])]
    groups = ["mlp"] * len(model.mlp) + ["head"]
    rows = []
    for g in ("mlp", "head"):
        chosen = [lay for lay, gg in zip(layers, groups) if gg == g]
        rows.append(_layers_df(spark, chosen, g))
    rows[0].unionByName(rows[1]).coalesce(1).write.mode(mode).parquet(f"{path}/dense")
    settings = dict(model.settings, kind=model.kind, epoch=epoch)
    spark.createDataFrame([(json.dumps(settings, sort_keys=True),)], "settings string").coalesce(1) \
        .write.mode(mode).json(f"{path}/settings")
    for name, table in (optimizer or {}).items():
        table.write.mode(mode).parquet(f"{path}/optimizer/{name}")


def load_settings(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.schema("settings string").json(f"{path}/settings").first()["settings"])


def load_model(spark: SparkSession, path: str) -> Model:
    settings = load_settings(spark, path)
    dense = spark.read.parquet(f"{path}/dense")
    head = _read_layers(dense, "head")[0]
    kind = settings.pop("kind")
    settings.pop("epoch", None)
    return Model(kind, spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/items"),
                 (head[0][0], head[1][0]), _read_layers(dense, "mlp"), settings)
