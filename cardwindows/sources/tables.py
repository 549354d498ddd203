"""Batch and streaming readers for landed tables and Kafka-shaped record files.

Readers select and cast to the fixed schemas in :mod:`cardwindows.config`
and never trim or normalise values: a card number is compared as exact text
everywhere downstream.  Column pruning and predicate pushdown are left to
Catalyst, so callers should filter and select after reading.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwindows.config import (
    KAFKA_SCHEMA,
    LANDED_SCHEMA,
    SNAPSHOT_SCHEMA,
    TRANSACTION_SCHEMA,
)
from cardwindows.session import is_folder
from cardwindows.functions.timecols import ntz_to_utc


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the columns of ``schema`` from ``df``, cast to its types, in its order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def as_transactions(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Any table with the transaction columns as a transaction DataFrame.

    This is the pluggable source: a Parquet, JSON or catalog table, batch or
    streaming, becomes the input of every index job.  ``extra`` columns (for
    example an arrival order) are kept in front.
    """
    cols = [F.col(c) for c in extra]
    cols += [F.col(f.name).cast(f.dataType).alias(f.name) for f in TRANSACTION_SCHEMA.fields]
    return df.select(cols)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """A landed transaction table: transactions plus ``ingest_seq`` and ``load_id``."""
    return conform(spark.read.parquet(path), LANDED_SCHEMA)


def stream_landed(spark: SparkSession, folder: str, pattern: str = "*.parquet", **options) -> DataFrame:
    """Read landed transaction files as a stream, with the landed schema fixed up front."""
    reader = spark.readStream.schema(LANDED_SCHEMA).option("pathGlobFilter", pattern)
    for k, v in options.items():
        reader = reader.option(k, v)
    return conform(reader.parquet(folder), LANDED_SCHEMA)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Kafka-shaped records (``key``, ``value``, ``topic``, ``partition``, ...) from files."""
    return conform(spark.read.parquet(path), KAFKA_SCHEMA)


def stream_records(spark: SparkSession, folder: str, pattern: str = "*.parquet", **options) -> DataFrame:
    """Kafka-shaped record files read as a stream; stands in for the Kafka source.

    ``pattern`` selects files in ``folder``, or names a table kept there as a
    folder of files, all of which are read.
    """
    reader = spark.readStream.schema(KAFKA_SCHEMA)
    if is_folder(spark, f"{folder}/{pattern}"):
        folder = f"{folder}/{pattern}"
    else:
        reader = reader.option("pathGlobFilter", pattern)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.parquet(folder)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin a batch input over the cluster's cores when its scan splits into fewer tasks.

    For CPU-heavy per-row work such as payload decoding.  A large input already
    splits into many file or row-group tasks and is returned unchanged, so
    this only adds a shuffle where the input is small enough for it to be cheap.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A stored wide index snapshot with its ``computed_at`` version column."""
    return conform(spark.read.parquet(path), SNAPSHOT_SCHEMA)


def events_as_transactions(events: DataFrame) -> DataFrame:
    """Map a generic event table onto transactions, keeping ``seq`` as arrival order.

    ``event_id`` becomes the transaction number and the arrival order, the user
    becomes both the account and (zero-padded to 16 digits) the card, and the
    event value becomes the amount.  ``ts`` holds UTC wall time without a zone.
    """
    return events.select(
        F.col("event_id").cast("bigint").alias("seq"),
        F.col("event_id").cast("string").alias("txn_no"),
        (F.col("event_id") % 3 + 1).cast("tinyint").alias("channel"),
        F.lpad(F.col("user_id").cast("string"), 16, "0").alias("pan"),
        F.col("user_id").cast("bigint").alias("account_id"),
        F.col("value").cast("decimal(18,2)").alias("amount"),
        ntz_to_utc(F.col("ts").cast("timestamp_ntz")).alias("txn_ts"),
    )
