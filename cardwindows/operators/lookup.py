"""The stored index as it was known when a transaction happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwindows.functions.timecols import window_start_ms

DAY_MS = 24 * 60 * 60 * 1000


def known_index(txns: DataFrame, snapshot: DataFrame, key: str = "pan", bucket_ms: int = DAY_MS) -> DataFrame:
    """For each transaction, its card's latest window among the snapshot rows written up to its time.

    Of several versions of that window the last one written counts.  Every
    transaction gives one row, with nulls if nothing was known or if it lacks
    a card or time.

    Transactions and snapshot rows form one timeline per card, on which the
    greatest version so far is carried along.  A timeline is split into
    buckets of ``bucket_ms``, each starting with the greatest version of all
    earlier ones, so a card with very many transactions is spread over tasks.
    """
    version = F.struct("window_start", "computed_at", "txn_amount", "txn_count").alias("version")
    written = snapshot.where(F.col(key).isNotNull() & F.col("computed_at").isNotNull()).select(
        F.lit(None).cast("bigint").alias("ingest_seq"), key, F.col("computed_at").alias("at"), version, F.lit(False).alias("asks")
    )
    nothing = F.lit(None).cast(written.schema["version"].dataType).alias("version")
    complete = F.col(key).isNotNull() & F.col("txn_ts").isNotNull()
    asking = txns.where(complete).select("ingest_seq", key, F.col("txn_ts").alias("at"), nothing, F.lit(True).alias("asks"))
    timeline = asking.unionByName(written).withColumn("bucket", window_start_ms(F.unix_millis("at"), bucket_ms))
    earlier = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = timeline.groupBy(key, "bucket").agg(F.max("version").alias("greatest"))
    carried = buckets.select(key, "bucket", F.max("greatest").over(earlier).alias("before"))
    upto = Window.partitionBy(key, "bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = timeline.join(carried, [key, "bucket"]).select(
        "ingest_seq", "asks", F.greatest("before", F.max("version").over(upto)).alias("version")
    )
    found = known.where("asks").drop("asks").unionByName(txns.where(~complete).select("ingest_seq", nothing))
    return found.select("ingest_seq", *[f"version.{c}" for c in ("window_start", "txn_amount", "txn_count", "computed_at")])
