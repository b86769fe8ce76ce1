"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes what the one before kept and returns documents with the same columns;
the last one returns where every piece of a document stands in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recwright.llm import credentials, line_quality, near_dedup, packing, reference_dedup
from recwright.plans.tables import table
from recwright.session import materialize, ship_library


def _with_text(docs: DataFrame, changed: DataFrame, text: str) -> DataFrame:
    """``changed``, which packs the input rows as ``doc``, with column ``text`` as the new text."""
    new = {"text": F.col(text).cast("string"), "n_chars": F.length(F.col(text).cast("string")).cast("bigint")}
    return changed.select(*[new[c].alias(c) if c in new else F.col("doc")[c].alias(c) for c in docs.columns])


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or consist mostly of boilerplate lines."""
    model = line_quality.train_line_model(docs, table(spark, sf_dir, "labels"))
    judged = line_quality.judge_documents(docs.select(F.struct("*").alias("doc"), "text"), model)
    return judged.filter("kept").select("doc.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_dedup.keep_one(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of 35 words and more that stand elsewhere too; documents stay, if need be empty."""
    cut = reference_dedup.remove_repeated_words(docs.select(F.struct("*").alias("doc"), "doc_id", "text"))
    return _with_text(docs, cut, "kept")


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and other credentials by a mark."""
    ship_library(spark)
    masked = docs.select(F.struct("*").alias("doc"), credentials.mask_secrets(F.col("text")).alias("masked"))
    return _with_text(docs, masked, "masked")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into token ids and place them in sequences of 2048."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs.select("doc_id", "text"), vocabulary)
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("secret scan", secret_scan),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written and read again before the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
