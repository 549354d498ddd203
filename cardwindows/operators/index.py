"""The windowed card index and the record shapes derived from it.

``card_index`` groups valid transactions by key and epoch-aligned tumbling
window and computes the exact decimal total and the row count in one
aggregate.  It is written once for batch and streaming DataFrames: on a
stream, call it after ``withWatermark`` and Spark keeps one state row per
key and window.

Sum and count are algebraic, so Spark aggregates partially before the
shuffle: a hot card costs one row per map task and window, however many
transactions it has.  The plan is scan -> partial aggregate -> one exchange
on (key, window) -> final aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwindows.config import DEFAULT_SPEC, TOTAL_TYPE, IndexSpec
from cardwindows.functions.timecols import epoch_ms, window_start_ms


def valid_condition(key: str = "pan") -> Column:
    """A transaction counts when its key, amount and event time are all present."""
    return F.col(key).isNotNull() & F.col("amount").isNotNull() & F.col("txn_ts").isNotNull()


def invalid_reason(key: str = "pan") -> Column:
    """Why a transaction is left out of the index, or null when it counts."""
    missing = F.array_compact(
        F.array(
            F.when(F.col(key).isNull(), F.lit(f"{key} is null")),
            F.when(F.col("amount").isNull(), F.lit("amount is null")),
            F.when(F.col("txn_ts").isNull(), F.lit("txn_ts is null")),
        )
    )
    return F.when(F.size(missing) > 0, F.array_join(missing, "; "))


def valid_transactions(txns: DataFrame, key: str = "pan") -> DataFrame:
    return txns.where(valid_condition(key))


def invalid_transactions(txns: DataFrame, key: str = "pan") -> DataFrame:
    """The rows an index leaves out, each with its reason (for a reject report)."""
    return txns.withColumn("reason", invalid_reason(key)).where(F.col("reason").isNotNull())


def window_of(spec: IndexSpec = DEFAULT_SPEC) -> Column:
    """The epoch-aligned tumbling window of ``txn_ts`` as a (start, end) struct."""
    return F.window("txn_ts", spec.window)


def card_index(txns: DataFrame, spec: IndexSpec = DEFAULT_SPEC, first_by: str | None = None) -> DataFrame:
    """Wide index: one row per key and window with ``txn_amount`` and ``txn_count``.

    With ``first_by`` (an arrival-order column), each row also carries
    ``first``, the transaction with the smallest ``first_by`` in its group:
    number, time, account and channel as stored.  It switches the aggregate
    to a sort-based one, so it is opt-in.
    """
    aggs = [
        F.sum("amount").cast(TOTAL_TYPE).alias("txn_amount"),
        F.count(F.lit(1)).alias("txn_count"),
    ]
    if first_by is not None:
        first = F.struct(
            F.col(first_by).alias("first_seq"),
            "txn_no",
            "txn_ts",
            "account_id",
            "channel",
        )
        aggs.append(F.min_by(first, F.col(first_by)).alias("first"))
    grouped = valid_transactions(txns, spec.key).groupBy(F.col(spec.key), window_of(spec).alias("window"))
    out = grouped.agg(*aggs)
    cols = [
        F.col(spec.key),
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "txn_amount",
        "txn_count",
    ]
    if first_by is not None:
        cols.append("first")
    return out.select(cols)


def amount_records(index: DataFrame, key: str = "pan") -> DataFrame:
    """Sparse amount records: the total with a null count."""
    return index.select(
        key, "window_start", "window_end", "txn_amount", F.lit(None).cast("bigint").alias("txn_count")
    )


def count_records(index: DataFrame, key: str = "pan") -> DataFrame:
    """Sparse count records: the count with a null amount."""
    return index.select(
        key, "window_start", "window_end", F.lit(None).cast(TOTAL_TYPE).alias("txn_amount"), "txn_count"
    )


def sparse_feed(index: DataFrame, key: str = "pan", keep: tuple[str, ...] = ()) -> DataFrame:
    """Both measures as one unordered feed: two sparse records per key and window.

    Built as a generator over one aggregate rather than a union of two, so a
    stream needs one state operator and a batch one exchange.  ``keep`` names
    further columns that both records take along.
    """
    amount = F.struct(
        F.lit("amount").alias("measure"),
        F.col("txn_amount").alias("txn_amount"),
        F.lit(None).cast("bigint").alias("txn_count"),
    )
    count = F.struct(
        F.lit("count").alias("measure"),
        F.lit(None).cast(TOTAL_TYPE).alias("txn_amount"),
        F.col("txn_count").alias("txn_count"),
    )
    return index.select(key, "window_start", "window_end", *keep, F.inline(F.array(amount, count)))


def first_transactions(index_with_first: DataFrame, key: str = "pan") -> DataFrame:
    """Flatten the ``first`` struct of ``card_index(..., first_by=...)``."""
    return index_with_first.select(
        key,
        "window_start",
        F.col("first.first_seq").alias("first_ingest_seq"),
        F.col("first.txn_no").alias("txn_no"),
        F.col("first.txn_ts").alias("txn_ts"),
        F.col("first.account_id").alias("account_id"),
        F.col("first.channel").alias("channel"),
        "txn_amount",
        "txn_count",
    )


def first_arrivals(txns: DataFrame, spec: IndexSpec = DEFAULT_SPEC, order: str = "ingest_seq") -> DataFrame:
    """Per key and window, the valid transaction with the smallest ``order`` (the first to arrive).

    It need not be the earliest event.  Number, time, account and channel are
    returned as stored, nulls kept.  ``min_by`` is a partial aggregate, so a
    hot card still sends one row per map task and window.
    """
    first = F.struct(F.col(order).alias("first_seq"), "txn_no", "txn_ts", "account_id", "channel")
    grouped = valid_transactions(txns, spec.key).groupBy(F.col(spec.key), window_of(spec).alias("window"))
    out = grouped.agg(F.min_by(first, F.col(order)).alias("first"))
    return out.select(
        spec.key,
        F.col("window.start").alias("window_start"),
        F.col("first.first_seq").alias(f"first_{order}"),
        F.col("first.txn_no").alias("txn_no"),
        F.col("first.txn_ts").alias("txn_ts"),
        F.col("first.account_id").alias("account_id"),
        F.col("first.channel").alias("channel"),
    )


def window_totals(index: DataFrame) -> DataFrame:
    """Totals per window over all keys, summed from the wide index.

    Summing the index (already one row per key and window) makes the second
    exchange tiny: each map task sends one partial row per window.
    """
    return (
        index.groupBy("window_start", "window_end")
        .agg(
            F.count(F.lit(1)).alias("cards"),
            F.sum("txn_amount").cast(TOTAL_TYPE).alias("txn_amount"),
            F.sum("txn_count").cast("bigint").alias("txn_count"),
        )
    )


def window_assignment(txns: DataFrame, spec: IndexSpec = DEFAULT_SPEC, keep: tuple[str, ...] = ("ingest_seq",)) -> DataFrame:
    """Tag each transaction with its epoch ms and the bounds of its window (no shuffle)."""
    ms = epoch_ms("txn_ts")
    start = window_start_ms(ms, spec.window_ms)
    return txns.where(F.col("txn_ts").isNotNull()).select(
        *keep,
        ms.alias("txn_ms"),
        F.timestamp_millis(start).alias("window_start"),
        F.timestamp_millis(start + F.lit(spec.window_ms)).alias("window_end"),
    )
