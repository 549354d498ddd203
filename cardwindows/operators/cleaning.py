"""Removing resent copies from a transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwindows.config import TRANSACTION_SCHEMA

VALUES = tuple(TRANSACTION_SCHEMA.fieldNames())


def without_copies(landed: DataFrame) -> DataFrame:
    """One row per transaction: the first to arrive of all rows with a number and equal values.

    ``copies`` counts the rows it stands for.  ``conflict`` marks numbers that
    were also sent with other values; all of these stay.  Rows without a
    number are never copies, and are not shuffled.
    """
    first = F.min(F.struct("ingest_seq", "load_id")).alias("first")
    distinct = landed.where(F.col("txn_no").isNotNull()).groupBy(*VALUES).agg(first, F.count(F.lit(1)).alias("copies"))
    disputed = distinct.groupBy(F.col("txn_no").alias("disputed")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    numbered = distinct.join(disputed, F.col("txn_no") == F.col("disputed"), "left").select(
        "first.ingest_seq", "first.load_id", *VALUES, "copies", F.col("disputed").isNotNull().alias("conflict")
    )
    alone = landed.where(F.col("txn_no").isNull()).select(
        "ingest_seq", "load_id", *VALUES, F.lit(1).cast("bigint").alias("copies"), F.lit(False).alias("conflict")
    )
    return numbered.unionByName(alone)
