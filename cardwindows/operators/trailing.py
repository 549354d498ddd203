"""True last-24-hours indexes: hourly sliding windows and a per-transaction trailing total.

Both are exact and both avoid putting a whole card into one task, since one
card may hold a large share of all transactions.

* The sliding index first totals each card per hour (a partial aggregate).
  An hour's total is added at the first window that holds it and taken off
  again after the last one, so a running balance gives the total of every
  window.  A card's share of the sort is two rows per hour, whatever its
  number of transactions and of windows.
* The trailing total is a running balance: a row adds its amount when it
  happens and takes it off again when it expires, 24 hours later.  Each card
  is split into time buckets, and a small table of bucket totals gives the
  balance that a bucket starts with.  The work grows in proportion to the
  rows, however many of them fall on one card and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwindows.config import TOTAL_TYPE
from cardwindows.functions.timecols import window_start_ms

HOUR_MS = 60 * 60 * 1000
DAY_MS = 24 * HOUR_MS


def sliding_index(txns: DataFrame, key: str = "pan", size_ms: int = DAY_MS, slide_ms: int = HOUR_MS) -> DataFrame:
    """Per key, totals over windows ``[s, s + size)`` for every ``s`` that is a multiple of ``slide``.

    Only windows holding at least one valid row are returned.
    """
    if size_ms % slide_ms:
        raise ValueError("window size must be a whole number of slides")
    valid = txns.where(F.col(key).isNotNull() & F.col("amount").isNotNull() & F.col("txn_ts").isNotNull())
    ms = F.unix_millis("txn_ts")
    buckets = valid.groupBy(F.col(key), window_start_ms(ms, slide_ms).alias("bucket_ms")).agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("rows")
    )
    # Hours are dealt out by key before each becomes two changes, so that the shuffle carries them once.
    changes = buckets.repartition(key).select(
        key,
        F.inline(F.array(
            F.struct((F.col("bucket_ms") - F.lit(size_ms - slide_ms)).alias("from_ms"), F.col("amount"), F.col("rows")),
            F.struct((F.col("bucket_ms") + F.lit(slide_ms)).alias("from_ms"), (-F.col("amount")).alias("amount"), (-F.col("rows")).alias("rows")),
        )),
    )
    # Of changes at the same start, all count for each, and only the last has windows before the next change.
    by_start = Window.partitionBy(key).orderBy("from_ms")
    upto = by_start.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    steps = changes.select(
        key, "from_ms", F.lead("from_ms").over(by_start).alias("next_ms"),
        F.sum("amount").over(upto).cast(TOTAL_TYPE).alias("txn_amount"), F.sum("rows").over(upto).alias("txn_count"),
    ).where((F.col("txn_count") > 0) & (F.col("next_ms") > F.col("from_ms")))
    starts = F.sequence(F.col("from_ms"), F.col("next_ms") - F.lit(slide_ms), F.lit(slide_ms))
    return steps.select(key, F.explode(starts).alias("start_ms"), "txn_amount", "txn_count").select(
        key,
        F.timestamp_millis("start_ms").alias("window_start"),
        F.timestamp_millis(F.col("start_ms") + F.lit(size_ms)).alias("window_end"),
        "txn_amount",
        "txn_count",
    )


def trailing_totals(
    txns: DataFrame,
    key: str = "pan",
    span_ms: int = DAY_MS,
    row_id: str = "ingest_seq",
    bucket_ms: int = HOUR_MS,
) -> DataFrame:
    """For each valid row, its key's total and count over ``[t - span + 1 ms, t]``.

    Rows with the same time as this one count, repeated rows included.  Each
    key is split into time buckets of ``bucket_ms``; smaller buckets split a
    hot key further.
    """
    valid = txns.where(F.col(key).isNotNull() & F.col("amount").isNotNull() & F.col("txn_ts").isNotNull())
    changes = (
        valid.select(row_id, key, "txn_ts", "amount", F.explode(F.array(F.lit(1), F.lit(-1))).alias("change"))
        .withColumn("at", F.unix_millis("txn_ts") + F.when(F.col("change") < 0, F.lit(span_ms)).otherwise(F.lit(0)))
        .withColumn("amount", F.when(F.col("change") < 0, -F.col("amount")).otherwise(F.col("amount")))
        .withColumn("bucket", window_start_ms(F.col("at"), bucket_ms))
    )
    earlier = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = changes.groupBy(key, "bucket").agg(F.sum("amount").alias("amount"), F.sum("change").alias("rows"))
    carried = buckets.select(
        key, "bucket", F.sum("amount").over(earlier).alias("amount_before"), F.sum("rows").over(earlier).alias("rows_before")
    )
    # Changes at the same time all count, so the frame is over times and not over rows.
    upto = Window.partitionBy(key, "bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    amount = F.coalesce("amount_before", F.lit(0)) + F.sum("amount").over(upto)
    count = F.coalesce("rows_before", F.lit(0)) + F.sum("change").over(upto)
    totals = changes.join(carried, [key, "bucket"]).select(
        row_id, key, "txn_ts", "change", amount.cast(TOTAL_TYPE).alias("last24h_amount"), count.alias("last24h_count")
    )
    return totals.where(F.col("change") > 0).drop("change")
