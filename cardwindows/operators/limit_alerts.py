"""Alerts for cards whose total over the last 24 hours exceeds a limit.

A transaction raises its card's day total when it happens and lowers it again
24 hours later, so the total only changes at those moments.  An alert is a
longest span of time during which it stays above the limit.

A card may hold a large share of all transactions, so its changes are split
into time buckets.  A small table of bucket totals gives the total that each
bucket starts with, and every bucket then finds its own spans.  Those that begin
and end inside one are finished alerts.  The others reach over a bucket's edge,
at most two for each bucket, and only these are put together card by card.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwindows.config import TOTAL_TYPE
from cardwindows.functions.timecols import epoch_ms, window_start_ms
from cardwindows.operators.index import valid_transactions
from cardwindows.operators.trailing import DAY_MS, HOUR_MS
from cardwindows.session import materialize

LIMIT = 1000


def total_changes(txns: DataFrame, key: str, span_ms: int, bucket_ms: int) -> DataFrame:
    """(key, bucket, at, amount): by how much each key's trailing total changes at each moment."""
    moments = F.array(
        F.struct(epoch_ms("txn_ts").alias("at"), F.col("amount").alias("amount")),
        F.struct((epoch_ms("txn_ts") + F.lit(span_ms)).alias("at"), (-F.col("amount")).alias("amount")),
    )
    changes = valid_transactions(txns, key).select(key, F.inline(moments))
    return changes.groupBy(key, window_start_ms("at", bucket_ms).alias("bucket"), "at").agg(F.sum("amount").alias("amount"))


def limit_alerts(
    txns: DataFrame, limit=LIMIT, key: str = "pan", span_ms: int = DAY_MS, bucket_ms: int = HOUR_MS
) -> DataFrame:
    """One row per alert: key, ``started_at``, ``ended_at`` and ``peak_amount``.

    ``started_at`` is the first millisecond at which the total of the last
    ``span_ms`` exceeds ``limit``, ``ended_at`` the first at which it no longer
    does, and ``peak_amount`` the greatest total in between.  Refunds lower the
    total, and transactions with the same time take effect together.  Rows
    without a key, amount or time do not count.  The limit must not be negative,
    as cards without any transactions would then be above it.
    """
    if limit < 0:
        raise ValueError("the limit must not be negative")
    changes = materialize(total_changes(txns, key, span_ms, bucket_ms))
    earlier = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = changes.groupBy(key, "bucket").agg(F.sum("amount").alias("amount")).select(
        key, "bucket", F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("carried")
    )
    in_bucket = Window.partitionBy(key, "bucket").orderBy("at")
    pieces = (
        changes.join(carried, [key, "bucket"])
        .withColumn("total", F.col("carried") + F.sum("amount").over(in_bucket))
        .withColumn("above", F.col("total") > limit)
        .withColumn("was_above", F.coalesce(F.lag("above").over(in_bucket), F.col("carried") > limit))
        # Spans are numbered within the bucket; number 0 began before it.
        .withColumn("span", F.count_if(F.col("above") & ~F.col("was_above")).over(in_bucket))
        .where("above OR was_above")
        .groupBy(key, "bucket", "span")
        .agg(
            F.min(F.when(~F.col("was_above"), F.col("at"))).alias("start_ms"),
            F.max(F.when(~F.col("above"), F.col("at"))).alias("end_ms"),
            F.max(F.when(F.col("above"), F.col("total"))).alias("peak"),
        )
    )
    pieces = materialize(pieces)
    whole = F.col("start_ms").isNotNull() & F.col("end_ms").isNotNull()
    upto = Window.partitionBy(key).orderBy("bucket", "span")
    joined = (
        pieces.where(~whole)
        .withColumn("alert", F.count("start_ms").over(upto))
        .groupBy(key, "alert")
        .agg(F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.max("peak").alias("peak"))
    )
    columns = [key, "start_ms", "end_ms", "peak"]
    return pieces.where(whole).select(columns).unionByName(joined.select(columns)).select(
        key,
        F.timestamp_millis("start_ms").alias("started_at"),
        F.timestamp_millis("end_ms").alias("ended_at"),
        F.col("peak").cast(TOTAL_TYPE).alias("peak_amount"),
    )
