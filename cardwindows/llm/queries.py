"""The corpus operators applied to a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwindows.llm import (
    bpe, centroid_clusters, exact_dedup, quality_classifier, quality_rules, repeated_passages, simhash_dedup, source_mixing,
    token_files, toxicity,
)
from cardwindows.llm.labels import fold
from cardwindows.session import run_folder

TOXIC_FROM = GOOD_FROM = 0.7


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _training(spark: SparkSession, folder: str, folds: int, held_out: int) -> DataFrame:
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return labels.where(fold(F.col("doc_id"), folds) != held_out)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and spans of every document; one third of the documents is held out from training."""
    found = toxicity.toxic_spans(_documents(spark, folder), _training(spark, folder, 3, 1))
    return found.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, and read every document back from them."""
    files = run_folder(spark, "token-files")
    token_files.write_token_files(_documents(spark, folder), files, tokenizer_file())
    return token_files.read_documents(spark, files).withColumnRenamed("key", "doc_id")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which one stays."""
    return exact_dedup.copy_groups(_documents(spark, folder))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return source_mixing.mixing_plan(_documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_groups(_documents(spark, folder))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    return bpe.round_trip(_documents(spark, folder), tokenizer_file())


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether the quality rules keep it."""
    return quality_rules.quality_report(_documents(spark, folder))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one quarter of the documents is held out from training."""
    found = quality_classifier.quality_scores(_documents(spark, folder), _training(spark, folder, 4, 2))
    return found.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with a digest of its centroid."""
    found = centroid_clusters.clusters(spark.read.parquet(f"{folder}/embeddings.parquet"))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in an earlier one, and a digest of the rest."""
    found = repeated_passages.without_repeats(_documents(spark, folder))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
