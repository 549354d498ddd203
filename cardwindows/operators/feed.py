"""Reading the published index back: decode, collapse redeliveries, rebuild wide rows, audit.

Index records carry no window in their payload; the window is recovered
from the record headers, or else from the record time (window end minus 1 ms).  Delivery is at least once, so
a record may appear again at a later offset, possibly with another value.
Offsets are not comparable across partitions, so no delivery wins by
position: agreeing redeliveries collapse to one value and disagreeing ones
are flagged as a conflict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwindows.config import TOTAL_TYPE, WINDOW_MS

RESULT_SCHEMA = "pan string, last24HourTxnAmount decimal(28,2), last24HourTxnCount bigint"


def _header_number(records: DataFrame, name: str) -> Column:
    """A header's value as a number; null where the records or this record lack it."""
    if "headers" not in records.columns:
        return F.lit(None).cast("bigint")
    found = F.get(F.filter("headers", lambda h: h["key"] == name), F.lit(0))
    return found["value"].cast("string").try_cast("bigint")


def decode_results(records: DataFrame, version: bool = False) -> DataFrame:
    """One typed sparse record per index message, with its window and, on request, the version in its headers.

    The window bounds are those in the record's headers.  Records without them
    take their window from the record time, which a topic sets to the time of
    sending unless the producer gave another.
    """
    parsed = F.from_json(F.col("value").cast("string"), RESULT_SCHEMA)
    end_ms = F.coalesce(_header_number(records, "window_end_ms"), F.unix_millis("timestamp") + 1)
    start_ms = F.coalesce(_header_number(records, "window_start_ms"), end_ms - F.lit(WINDOW_MS))
    bounds = F.timestamp_millis(start_ms).alias("window_start"), F.timestamp_millis(end_ms).alias("window_end")
    versions = [_header_number(records, "version").alias("version")] if version else []
    return records.select("partition", "offset", "timestamp", parsed.alias("r"), *bounds, *versions).select(
        "partition",
        "offset",
        F.col("r.pan").alias("pan"),
        F.when(F.col("r.last24HourTxnAmount").isNotNull(), F.lit("amount"))
        .when(F.col("r.last24HourTxnCount").isNotNull(), F.lit("count"))
        .alias("measure"),
        F.col("r.last24HourTxnAmount").alias("txn_amount"),
        F.col("r.last24HourTxnCount").alias("txn_count"),
        "window_start",
        "window_end",
        *(["version"] if version else []),
    )


def latest_versions(records: DataFrame) -> DataFrame:
    """One wide row per card window from records that carry a version: the totals of the greatest one.

    ``versions`` says how many were published.  Records that arrive twice, or in
    any order, change nothing.
    """
    placed = records.withColumns({c: F.lit(None).cast("bigint") for c in ("partition", "offset") if c not in records.columns})
    decoded = decode_results(placed, version=True)
    once = decoded.groupBy("pan", "window_start", "window_end", "version").agg(
        F.max("txn_amount").alias("txn_amount"), F.max("txn_count").alias("txn_count")
    )
    return once.groupBy("pan", "window_start", "window_end").agg(
        F.max_by("txn_amount", "version").cast(TOTAL_TYPE).alias("txn_amount"),
        F.max_by("txn_count", "version").alias("txn_count"),
        F.max("version").alias("version"),
        F.count(F.lit(1)).alias("versions"),
    )


def _agreement(amount: Column, count: Column, rows: Column) -> dict[str, Column]:
    """Aggregates telling whether the deliveries in a group agree on both values.

    A value conflicts when its min and max differ, or when some deliveries
    hold it and others hold null.  All parts are plain min/max/count
    aggregates, so the grouping stays a hash aggregate with partial results.
    """
    def disagree(v: Column) -> Column:
        n = F.count(v)
        return (F.min(v) != F.max(v)) | ((n > 0) & (n < rows))

    conflict = F.coalesce(disagree(amount), F.lit(False)) | F.coalesce(disagree(count), F.lit(False))
    return {
        "conflict": conflict,
        "txn_amount": F.when(~conflict, F.max(amount)),
        "txn_count": F.when(~conflict, F.max(count)),
    }


def dedupe_results(decoded: DataFrame) -> DataFrame:
    """One row per card, window and measure: deliveries, conflict and the agreed value."""
    rows = F.count(F.lit(1))
    agreement = _agreement(F.col("txn_amount"), F.col("txn_count"), rows)
    return decoded.groupBy("pan", "window_start", "measure").agg(
        rows.alias("deliveries"),
        agreement["conflict"].alias("conflict"),
        agreement["txn_amount"].cast(TOTAL_TYPE).alias("txn_amount"),
        agreement["txn_count"].alias("txn_count"),
    )


def results_to_wide(decoded: DataFrame) -> DataFrame:
    """One wide row per card and window from its amount and count records.

    Each measure is deduplicated as in :func:`dedupe_results`; a measure that
    is missing or in conflict is null, and ``complete`` says both are present.
    Computed in one aggregate over (pan, window_start), so one exchange.
    """
    is_amount = F.col("measure") == "amount"
    is_count = F.col("measure") == "count"
    a_rows = F.count(F.when(is_amount, F.lit(1)))
    c_rows = F.count(F.when(is_count, F.lit(1)))
    a = _agreement(F.when(is_amount, F.col("txn_amount")), F.when(is_amount, F.col("txn_count")), a_rows)
    c = _agreement(F.when(is_count, F.col("txn_amount")), F.when(is_count, F.col("txn_count")), c_rows)
    wide = decoded.groupBy("pan", "window_start").agg(
        F.when(a_rows > 0, a["txn_amount"]).cast(TOTAL_TYPE).alias("txn_amount"),
        F.when(c_rows > 0, c["txn_count"]).alias("txn_count"),
    )
    return wide.select(
        "pan",
        "window_start",
        F.timestamp_millis(F.unix_millis("window_start") + F.lit(WINDOW_MS)).alias("window_end"),
        "txn_amount",
        "txn_count",
        (F.col("txn_amount").isNotNull() & F.col("txn_count").isNotNull()).alias("complete"),
    )


def compare_with_batch(feed_wide: DataFrame, batch_index: DataFrame) -> DataFrame:
    """Pairs where the published feed and a batch recomputation differ.

    ``status`` is missing (only in the batch), extra (only in the feed) or
    different (in both, amount or count unequal; a null counts as unequal).
    """
    f = feed_wide.select(
        "pan", "window_start", F.col("txn_amount").alias("feed_amount"), F.col("txn_count").alias("feed_count"),
        F.lit(True).alias("in_feed"),
    )
    b = batch_index.select(
        "pan", "window_start", F.col("txn_amount").alias("batch_amount"), F.col("txn_count").alias("batch_count"),
        F.lit(True).alias("in_batch"),
    )
    j = f.join(b, ["pan", "window_start"], "full_outer")
    equal = (
        (F.col("feed_amount") == F.col("batch_amount")) & (F.col("feed_count") == F.col("batch_count"))
    )
    status = (
        F.when(F.col("in_feed").isNull(), F.lit("missing"))
        .when(F.col("in_batch").isNull(), F.lit("extra"))
        .when(~F.coalesce(equal, F.lit(False)), F.lit("different"))
    )
    return j.select(
        "pan", "window_start", status.alias("status"), "feed_amount", "feed_count", "batch_amount", "batch_count"
    ).where(F.col("status").isNotNull())
