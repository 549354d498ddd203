"""Schemas, wire names and the default parameters of the card index.

Everything the jobs agree on lives here: the column layout of a transaction
table, the wide and sparse index shapes, the JSON field names on the wire and
the window / watermark defaults.  Jobs take these as parameters so that the
key, the window size and the allowed disorder can be changed per run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Window size of the index: 3 days, tumbling, aligned to the Unix epoch.
WINDOW_MS = 3 * 24 * 60 * 60 * 1000  # 259,200,000 ms
WINDOW = "3 days"
# Allowed disorder of event time before a window closes.
DELAY_MS = 200
DELAY = "200 milliseconds"

AMOUNT_TYPE = T.DecimalType(18, 2)
# Spark widens sum(decimal(18,2)) to decimal(28,2); the index keeps that type.
TOTAL_TYPE = T.DecimalType(28, 2)

# JSON field names of a transaction payload, in wire order.
TXN_FIELDS = ("txnNo", "channel", "pan", "accountId", "amount", "txnDt")
# JSON field names of an index result record, in wire order.
RESULT_FIELDS = ("pan", "last24HourTxnAmount", "last24HourTxnCount")
# Text form of a result record; the measure that is absent prints as null.
RESULT_TEXT_PREFIX = "PanResult{pan='"
# Prefix the alert sink writes in front of each record's text form.
ALERT_PREFIX = "test"

TRANSACTIONS_TOPIC = "transactions"
INDEXES_TOPIC = "indexes"
CONSUMER_GROUP = "cardwindows"

# Epoch of the time-ordered transaction IDs: 2022-11-01T00:00:00Z.
ID_EPOCH_MS = 1667260800000
ID_WORKER_BITS = 10
ID_SEQUENCE_BITS = 12

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("txn_no", T.StringType()),
        T.StructField("channel", T.ByteType()),
        T.StructField("pan", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("txn_ts", T.TimestampType()),
    ]
)

# A landed transaction table: the transaction columns plus arrival order.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("load_id", T.LongType()),
        *TRANSACTION_SCHEMA.fields,
    ]
)

# Kafka records as Spark's Kafka source returns them.
KAFKA_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("pan", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("txn_amount", TOTAL_TYPE),
        T.StructField("txn_count", T.LongType()),
        T.StructField("computed_at", T.TimestampType()),
    ]
)

WIDE_COLUMNS = ("pan", "window_start", "window_end", "txn_amount", "txn_count")


@dataclass(frozen=True)
class IndexSpec:
    """Parameters of a windowed index: grouping key, window and watermark."""

    key: str = "pan"
    window_ms: int = WINDOW_MS
    delay_ms: int = DELAY_MS

    @property
    def window(self) -> str:
        return f"{self.window_ms} milliseconds"

    @property
    def delay(self) -> str:
        return f"{self.delay_ms} milliseconds"


DEFAULT_SPEC = IndexSpec()
