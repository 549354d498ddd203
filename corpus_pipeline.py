"""From raw documents to token ids: clean, deduplicate, mix the sources and encode.

Each stage takes the table that the stage before it kept, and returns the
columns of ``documents``; the last returns the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwindows.llm import bpe, exact_dedup, quality_rules, simhash_dedup, source_mixing
from cardwindows.llm.queries import tokenizer_file
from cardwindows.llm.storage import stored


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` of the texts as they are now."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, and boilerplate lines from the others."""
    return _recounted(quality_rules.clean(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or sample documents until each source has its share of the words."""
    return _recounted(source_mixing.mix(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the check that they decode to its text."""
    coded = docs.select("doc_id", "source", "text", bpe.encode_and_decode(spark, F.col("text"), tokenizer_file()).alias("coded"))
    same = F.col("coded.decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "source", "coded.ids", F.size("coded.ids").cast("long").alias("n_tokens"), same.alias("decodes"))


STAGES = [
    ("quality rules", clean_documents),
    ("exact dedup", drop_exact_copies),
    ("near-duplicates", drop_near_copies),
    ("source mixing", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each is written once, and read by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
