"""Encoding transactions and index records for topics, folders and logs.

Each function is a narrow projection (no shuffle).  Writers take the
records and a destination: a Kafka topic, or a folder of key/value records
with the same columns, so the same code runs with or without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwindows.config import ALERT_PREFIX, INDEXES_TOPIC, TRANSACTIONS_TOPIC
from cardwindows.functions.wire import result_json, result_text, transaction_json


def encode_transactions(txns: DataFrame, keep: tuple[str, ...] = ("ingest_seq",)) -> DataFrame:
    """One JSON payload per transaction row, every row kept (nulls are written as null)."""
    return txns.select(*keep, transaction_json().alias("value"))


def transaction_records(txns: DataFrame, keep: tuple[str, ...] = ("ingest_seq",)) -> DataFrame:
    """Transactions as topic records keyed by card, stamped with their event time.

    The record time is ``txn_ts``; where it is null, the time of sending.
    """
    return txns.select(
        *keep,
        F.col("pan").alias("key"),
        transaction_json().alias("value"),
        F.lit(TRANSACTIONS_TOPIC).alias("topic"),
        F.coalesce(F.col("txn_ts"), F.current_timestamp()).alias("timestamp"),
    )


def encode_results(feed: DataFrame, key: str = "pan") -> DataFrame:
    """The JSON wire text of each sparse index record, keeping its card, window and measure."""
    return feed.select(key, "window_start", "measure", result_json(key).alias("value"))


def result_lines(feed: DataFrame, key: str = "pan") -> DataFrame:
    """The text line of each sparse index record."""
    return feed.select(key, "window_start", "measure", result_text(key).alias("line"))


def alert_lines(feed: DataFrame, prefix: str = ALERT_PREFIX, key: str = "pan") -> DataFrame:
    """Every record's text line behind the alert prefix; there is no threshold or rule."""
    return feed.select(
        key, "window_start", "measure", F.concat(F.lit(prefix), result_text(key)).alias("line")
    )


def amount_lines(feed: DataFrame, key: str = "pan") -> DataFrame:
    """Text lines of the amount records only, as the console print shows them."""
    return feed.where(F.col("measure") == "amount").select(key, "window_start", result_text(key).alias("line"))


def result_records(feed: DataFrame, key: str = "pan") -> DataFrame:
    """Index records for the indexes topic: no key, window bounds as headers.

    The record time is the window end minus 1 ms, and ``window_start_ms`` /
    ``window_end_ms`` travel as headers so a consumer can tell a redelivered
    record by card, window and measure.  A ``version`` column is taken along.
    """
    start_ms = F.unix_millis("window_start")
    end_ms = F.unix_millis("window_end")
    return feed.select(
        F.lit(None).cast("string").alias("key"),
        result_json(key).alias("value"),
        F.lit(INDEXES_TOPIC).alias("topic"),
        F.timestamp_millis(end_ms - 1).alias("timestamp"),
        start_ms.alias("window_start_ms"),
        end_ms.alias("window_end_ms"),
        *[c for c in feed.columns if c == "version"],
    )


def with_headers(records: DataFrame) -> DataFrame:
    """Attach ``window_start_ms``, ``window_end_ms`` and, if there is one, ``version`` as Kafka headers (UTF-8 decimal text)."""
    names = [c for c in ("window_start_ms", "window_end_ms", "version") if c in records.columns]
    headers = [F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value")) for c in names]
    return records.withColumn("headers", F.array(*headers))


def with_event_time(records: DataFrame) -> DataFrame:
    """Attach the record time as the Kafka header ``event_time_ms`` (UTF-8 decimal text).

    Spark's Kafka sink stamps records with the time of sending, so the event
    time must travel as a header.
    """
    ms = F.unix_millis("timestamp").cast("string").cast("binary")
    return records.withColumn("headers", F.array(F.struct(F.lit("event_time_ms").alias("key"), ms.alias("value"))))


def ordered_by_key(records: DataFrame, order: str = "ingest_seq") -> DataFrame:
    """Place each key's records in one task, in ``order``, as a topic partition needs them.

    A producer keeps send order per partition only for records it sends itself,
    so the records of one key must come from one task.  (A topic partition is
    one ordered log, so a hot key is bounded by its partition either way.)
    Records without a key need no order and are spread over all tasks.
    """
    return records.repartition(F.coalesce("key", F.col(order).cast("string"))).sortWithinPartitions("key", order)


def ranged_by_key(records: DataFrame, order: str = "ingest_seq") -> DataFrame:
    """Range-partition records by (key, ``order``) for a folder of record files.

    Each output file holds a contiguous, sorted run of (key, order), so a hot
    key is split over several files and tasks and still reads back in order.
    """
    return records.repartitionByRange("key", order).sortWithinPartitions("key", order)
