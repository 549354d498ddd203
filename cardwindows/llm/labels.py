"""Bounded samples of labelled documents for training."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its key as text, modulo ``folds``."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, limit: int) -> pd.DataFrame:
    """At most ``limit`` documents with a label, chosen by a hash of their key: columns text and label.

    Keys are chosen first, so that only the texts in the sample travel.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(F.col(key).alias("chosen"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("chosen"), "chosen", "label")
        .limit(limit)
    )
    found = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = found.join(F.broadcast(chosen), F.col("key") == F.col("chosen")).select("key", "text", "label")
    return found.toPandas().sort_values(["key", "label"], ignore_index=True)[["text", "label"]]
