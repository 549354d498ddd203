"""Lateness on a multi-partition topic: micro-batches by offset and per-partition watermarks.

Two ways a topic consumer can decide that a transaction is too late, both
evaluated as batch jobs over the decoded topic so they scale with it.

Offsets say nothing about time across partitions, so progress is measured
per partition: a record's position is its offset's fraction of its
partition's offset range.  A rate-limited streaming read (Spark's Kafka
source with ``maxOffsetsPerTrigger`` splits each trigger in proportion to
each partition's backlog) reading the topic in ``N`` micro-batches puts a
record in batch ``floor(N * position)``.

Micro-batches.  With a pause after each micro-batch, a row of batch ``k`` is
dropped when its window ended at least the allowed disorder before the
greatest event time of batches before ``k`` (the rule of
:mod:`cardwindows.operators.arrival`).

Per-partition watermarks.  A consumer that keeps one watermark per topic
partition and combines them by minimum (as a Kafka source with per-split
watermarks does) only advances when every partition has.  It reads the
partitions side by side, each record at its position, and judges every record by
the watermark of the records before it.  A window is therefore closed as soon as
every partition has had a record that lies the allowed disorder past its end,
and records of the window after that are dropped.  So one search is enough: for
each window and partition, the first record that closes it there.

Both need only small tables beyond the records themselves, one row per window or
micro-batch, which are joined back to the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwindows.config import DEFAULT_SPEC, TOTAL_TYPE, IndexSpec
from cardwindows.functions.timecols import epoch_ms, window_start_ms
from cardwindows.operators.arrival import classify_arrivals
from cardwindows.operators.index import valid_transactions

MICRO_BATCHES = 16


def with_progress_step(records: DataFrame, steps: int, name: str, topic: DataFrame | None = None) -> DataFrame:
    """Add ``name``: the step, out of ``steps``, of each record's progress through its partition.

    The offset range of each partition (taken from ``topic``, every record of
    the topic, when given) is one small aggregate row per partition,
    broadcast back to the records.
    """
    source = records if topic is None else topic
    ranges = source.groupBy("partition").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    with_range = records.join(F.broadcast(ranges), "partition", "inner")
    step = F.floor(F.lit(steps) * (F.col("offset") - F.col("_lo")) / (F.col("_hi") - F.col("_lo") + F.lit(1)))
    return with_range.withColumn(name, step.cast("bigint")).drop("_lo", "_hi")


def micro_batch_lateness(
    decoded: DataFrame, micro_batches: int = MICRO_BATCHES, spec: IndexSpec = DEFAULT_SPEC, topic: DataFrame | None = None
) -> DataFrame:
    """Valid decoded records with their micro-batch and whether the stream drops them."""
    batched = with_progress_step(decoded, micro_batches, "micro_batch", topic)
    return classify_arrivals(batched, spec, load="micro_batch", loads_at_most=micro_batches)


def late_in_micro_batches(classified: DataFrame, key: str = "pan") -> DataFrame:
    """The records dropped as late, with the watermark they missed by."""
    return classified.where("late").select(
        "partition",
        "offset",
        "micro_batch",
        key,
        "txn_ts",
        F.timestamp_millis("window_start_ms").alias("window_start"),
        (F.col("wm_ms") - F.col("ms")).alias("lag_ms"),
    )


def closing_records(valid: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Per window that closes: (``window``, ``closed_by``), the place of the record whose arrival closes it.

    ``valid`` carries ``partition``, ``place`` and ``ms``; windows are numbered
    from the epoch.  A record closes, in its partition, all windows up to its
    own time less the allowed disorder.
    """
    reached = F.floor((F.col("ms") - F.lit(spec.delay_ms)) / F.lit(spec.window_ms))
    firsts = valid.groupBy("partition", reached.alias("reached")).agg(F.min("place").alias("place"))
    onwards = Window.partitionBy("partition").orderBy("reached").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = F.lag("reached").over(Window.partitionBy("partition").orderBy("reached"))
    everything = Window.partitionBy()
    spans = firsts.select(
        "partition",
        F.min("place").over(onwards).alias("place"),
        F.coalesce(before, F.min("reached").over(everything)).alias("first"),
        (F.col("reached") - 1).alias("last"),
        F.size(F.collect_set("partition").over(everything)).alias("partitions"),
    ).where("first <= last")
    closed = spans.select("partitions", "place", F.explode(F.sequence("first", "last")).alias("window"))
    return (
        closed.groupBy("window", "partitions").agg(F.count(F.lit(1)).alias("reached_in"), F.max("place").alias("closed_by"))
        .where("reached_in = partitions").select("window", "closed_by")
    )


def partition_watermark_lateness(decoded: DataFrame, spec: IndexSpec = DEFAULT_SPEC, topic: DataFrame | None = None) -> DataFrame:
    """Valid decoded records with their window and whether per-partition watermarks drop them.

    Records are ordered by their position in their partition's offset range,
    then by partition.
    """
    ms = epoch_ms("txn_ts")
    start = window_start_ms(ms, spec.window_ms)
    source = decoded if topic is None else topic
    ranges = source.groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    position = (F.col("offset") - F.col("low")) / (F.col("high") - F.col("low") + F.lit(1))
    # One row per topic partition.
    valid = (
        valid_transactions(decoded, spec.key).join(F.broadcast(ranges), "partition")
        .withColumns({"ms": ms, "window_start_ms": start, "window": F.floor(start / F.lit(spec.window_ms))})
        .withColumn("place", F.struct(position.alias("position"), "partition", "offset"))
        .drop("low", "high")
    )
    joined = valid.join(closing_records(valid, spec), "window", "left")
    return joined.withColumn("late", F.coalesce(F.col("place") > F.col("closed_by"), F.lit(False)))


def index_with_drops(classified: DataFrame, key: str = "pan", window_ms: int = DEFAULT_SPEC.window_ms) -> DataFrame:
    """Per key and window: totals of the rows kept, and how many rows were dropped as late.

    Every window with a valid row is listed (a finite topic flushes all
    windows); a window whose rows were all dropped shows a zero count.
    """
    kept = ~F.col("late")
    out = classified.groupBy(key, "window_start_ms").agg(
        F.coalesce(F.sum(F.when(kept, F.col("amount"))), F.lit(0)).cast(TOTAL_TYPE).alias("txn_amount"),
        F.count(F.when(kept, F.lit(1))).alias("txn_count"),
        F.count(F.when(F.col("late"), F.lit(1))).alias("rows_dropped"),
    )
    return out.select(
        key,
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis(F.col("window_start_ms") + F.lit(window_ms)).alias("window_end"),
        "txn_amount",
        "txn_count",
        "rows_dropped",
    )
