"""Corpus jobs over the tables of a folder, one per operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recwright.llm import (credentials, filter_audit, hard_negatives, language, line_quality, line_runs, near_dedup, packing,
                            piece_lattice, reference_dedup, suffix_dedup, vector_search, warc)
from recwright.plans.tables import table
from recwright.session import ship_library


def documents_without_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of each document when every 400-byte string found twice is cut out."""
    cut = suffix_dedup.remove_repeated_bytes(table(spark, sf_dir, "documents"), keep_first=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of each document when every passage of 35 words found twice is cut out."""
    cut = reference_dedup.remove_repeated_words(table(spark, sf_dir, "documents"))
    words = F.regexp_replace(F.col("kept").cast("string"), "[\\x20\\x09-\\x0D]+", " ")
    plain = F.regexp_replace(words, "^ | $", "")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(plain, 256).alias("kept_sha256"), "n_spans")


def secrets_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many secrets each document holds, and where."""
    found = credentials.find_secrets(table(spark, sf_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    certain = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
                        F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the quality rules, and the counts behind the verdict."""
    docs = table(spark, sf_dir, "documents")
    model = line_quality.train_line_model(docs, table(spark, sf_dir, "labels"))
    return line_quality.judge_documents(docs, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    docs = table(spark, sf_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    samples = language.sample_languages(docs.filter("not held_out"))
    return language.identify_languages(docs, samples).select("doc_id", "held_out", "lang_pred", "score", "sure")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = table(spark, sf_dir, "embeddings").select("vec_id", vector_search.whole_terms(F.col("embedding")).alias("terms"))
    return vector_search.top_k(vectors, F.col("vec_id") % 100 == 0, 10)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as its record in the WARC archives says."""
    records = warc.read_archives(warc.write_archives(table(spark, sf_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(table(spark, sf_dir, "documents").select("doc_id", "text"), vocabulary)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(pieces)


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, named by its smallest id."""
    return near_dedup.near_duplicates(table(spark, sf_dir, "documents")).select(F.col("doc").alias("doc_id"), "class_id")


def segmented_documents(spark: SparkSession, sf_dir: str, n: int = 8) -> DataFrame:
    """The ``n`` best segmentations of each document into vocabulary pieces, and whether all decode to its text."""
    ship_library(spark)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    best = table(spark, sf_dir, "documents").select("doc_id", piece_lattice.describe_best(F.col("text"), model, n).alias("best"))
    first = F.get("best", F.lit(0))
    return best.select("doc_id", first["n_pieces"].alias("n_pieces"), first["ids_crc32"].alias("ids_crc32"), first["score"].alias("score"),
                       F.get("best", F.lit(1))["score"].alias("second_score"), F.forall("best", lambda path: path["decodes"]).alias("round_trip"),
                       F.col("best.score").alias("scores"), F.col("best.ids_crc32").alias("paths_crc32"))


def documents_without_common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of each document without the lines that ten documents or more hold."""
    cut = line_runs.drop_common_lines(table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five quality filters keep and remove in each language, in every order of applying them."""
    cells = filter_audit.failures_of_text(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return filter_audit.audit_filters(cells, "ABCDE")


def mined_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; each seventh label is moved on by one, as label noise."""
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table(spark, sf_dir, "embeddings").select(
        F.col("vec_id").alias("id"), noisy.alias("label"), vector_search.whole_terms(F.col("embedding"), 256.0).alias("vec"))
    return hard_negatives.hard_negatives(rows, F.col("id") % 50 == 0)
