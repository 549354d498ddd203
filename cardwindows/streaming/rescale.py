"""Move a stopped index job to another number of state partitions, with its open windows.

A checkpoint keeps the number of partitions it began with.  The totals of the
windows still open are therefore read from the old state and become the first
arrival of a new job, which sums them with the transactions that follow.  None
of the old transactions is read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwindows.config import DEFAULT_SPEC, TOTAL_TYPE, IndexSpec
from cardwindows.operators.index import valid_transactions, window_of
from cardwindows.session import make_folder
from cardwindows.streaming import job


def greatest_event_ms(spark: SparkSession, checkpoint: str, spec: IndexSpec = DEFAULT_SPEC) -> int:
    """The greatest event time that a stopped job has seen, from the watermark in its checkpoint."""
    marks = spark.read.text(os.path.join(checkpoint, "offsets"))
    mark = F.get_json_object("value", "$.batchWatermarkMs").cast("bigint")
    return (marks.agg(F.max(mark)).first()[0] or 0) + spec.delay_ms


def open_totals(spark: SparkSession, checkpoint: str, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """The open windows of a stopped job, each as one row that a new job can add up: (key, txn_ts, txn_amount, txn_count).

    Its time lies in the window; in the newest windows it is the greatest event
    time seen, so that the new job's watermark starts where the old one's was.
    """
    newest = F.timestamp_millis(F.lit(greatest_event_ms(spark, checkpoint, spec)))
    start, end = F.col("key.window.start"), F.col("key.window.end")
    held = F.col("value").cast("struct<txn_amount:decimal(38,2),empty:boolean,txn_count:bigint>")
    return spark.read.format("statestore").load(checkpoint).select(
        F.col(f"key.{spec.key}").alias(spec.key),
        F.when((start <= newest) & (newest < end), newest).otherwise(start).alias("txn_ts"),
        held["txn_amount"].cast(TOTAL_TYPE).alias("txn_amount"),
        held["txn_count"].alias("txn_count"),
    )


def continued_index(txns: DataFrame, carried: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """The streaming wide index over the totals carried over and the transactions that follow."""
    one = F.lit(1).cast("bigint").alias("txn_count")
    fresh = valid_transactions(txns, spec.key).select(spec.key, "txn_ts", F.col("amount").cast(TOTAL_TYPE).alias("txn_amount"), one)
    rows = carried.unionByName(fresh).withWatermark("txn_ts", spec.delay)
    totals = rows.groupBy(spec.key, window_of(spec).alias("window")).agg(
        F.sum("txn_amount").cast(TOTAL_TYPE).alias("txn_amount"), F.sum("txn_count").alias("txn_count")
    )
    return totals.select(
        spec.key, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "txn_amount", "txn_count"
    )


def take_over(spark: SparkSession, checkpoint: str, work: str, partitions: int, spec: IndexSpec = DEFAULT_SPEC):
    """Begin a new job in ``work`` with the open windows of the stopped job at ``checkpoint``.

    Returns where its output is, and a function that gives its index stream.
    The totals are the new job's first micro-batch; transactions are read from
    ``work/arrivals`` once it is started again.
    """
    totals, arrivals = open_totals(spark, checkpoint, spec), os.path.join(work, "arrivals")
    saved = os.path.join(work, "carried")
    totals.write.parquet(saved)
    make_folder(spark, arrivals)

    def index() -> DataFrame:
        carried = spark.readStream.schema(totals.schema).parquet(saved)
        return continued_index(job.stream_arrivals(spark, arrivals), carried, spec)

    result = job.ReplayResult(output=os.path.join(work, "output"), checkpoint=os.path.join(work, "checkpoint"), loads=[])
    sink = job.BatchSink(result.output, spec.key)
    job.start_index_query(index(), result.checkpoint, sink, available_now=True, partitions=partitions).awaitTermination()
    return result, index
