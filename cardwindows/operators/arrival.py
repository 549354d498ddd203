"""The streaming index's lateness and closing rules, evaluated as one batch job.

A landed table arrives load by load.  The watermark a load meets is the
greatest valid event time of all earlier loads, ``W(L)``.  A valid row of
load ``L`` is dropped as late when its window ended at least the allowed
disorder before ``W(L)``: ``window_end + delay <= W(L)``.  Otherwise it
counts.  A window is emitted once ``window_end + delay <= M``, ``M`` the
greatest valid event time overall.

These rules only need one number per load, so the whole replay is a single
pass: total each load (a partial aggregate, one row per load), take the
running maximum over loads, and join it back to the rows by ``load_id``.
The per-load table has one row per landing batch, not per transaction; its
size is checked before it is broadcast, and past the limit the join is a
regular shuffle join on ``load_id``.

The Structured Streaming job in :mod:`cardwindows.streaming.job` applies the
same rules with real state and checkpoints; this batch form audits it at any
scale and explains every dropped row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwindows.config import DEFAULT_SPEC, TOTAL_TYPE, IndexSpec
from cardwindows.functions.timecols import epoch_ms, window_start_ms
from cardwindows.operators.index import valid_condition

# Largest per-load table that is broadcast (rows of three longs).
BROADCAST_LOADS = 2_000_000


def load_watermarks(valid: DataFrame, load: str = "load_id") -> DataFrame:
    """Per load: the watermark it meets (``wm_ms``, null for the first), the one after it (``seen_ms``) and the final ``max_ms``.

    Input rows must be valid and carry ``ms``.  The window over loads runs on
    one row per load.
    """
    per_load = valid.groupBy(load).agg(F.max("ms").alias("load_max_ms"))
    before = Window.orderBy(load).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(load).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return per_load.select(
        load,
        F.max("load_max_ms").over(before).alias("wm_ms"),
        F.max("load_max_ms").over(Window.orderBy(load)).alias("seen_ms"),
        F.max("load_max_ms").over(everything).alias("max_ms"),
    )


def classify_arrivals(
    landed: DataFrame,
    spec: IndexSpec = DEFAULT_SPEC,
    load: str = "load_id",
    broadcast_limit: int = BROADCAST_LOADS,
    loads_at_most: int | None = None,
) -> DataFrame:
    """Valid rows of a landed table, each with its window, its load's watermark and fate.

    Adds ``ms``, ``window_start_ms``, ``window_end_ms``, ``wm_ms``, ``max_ms``,
    ``late`` (dropped by the stream) and ``closed`` (its window is emitted).
    ``loads_at_most`` is a known bound on the number of loads; without one the
    per-load table is counted before it is broadcast.
    """
    ms = epoch_ms("txn_ts")
    start = window_start_ms(ms, spec.window_ms)
    valid = landed.where(valid_condition(spec.key)).withColumns(
        {"ms": ms, "window_start_ms": start, "window_end_ms": start + F.lit(spec.window_ms)}
    )
    marks = load_watermarks(valid, load)
    loads = loads_at_most if loads_at_most is not None else marks.count()
    if loads <= broadcast_limit:
        marks = F.broadcast(marks)
    joined = valid.join(marks, load, "inner")
    return joined.withColumns(
        {
            "late": F.coalesce(F.col("window_end_ms") + F.lit(spec.delay_ms) <= F.col("wm_ms"), F.lit(False)),
            "closed": F.col("window_end_ms") + F.lit(spec.delay_ms) <= F.col("max_ms"),
        }
    )


def first_reaching(moments: DataFrame, marks: DataFrame, name: str) -> DataFrame:
    """``moments`` (column ``ms``) with ``name``: the first of ``marks`` whose ``ms`` is at least as great, or null.

    The marks' times must not fall as ``name`` rises.  Both tables are small
    (one row per window, load or micro-batch) and are merged in one sorted pass.
    """
    both = moments.withColumn("is_mark", F.lit(False)).unionByName(
        marks.select("ms", name, F.lit(True).alias("is_mark")), allowMissingColumns=True
    )
    onwards = Window.orderBy("ms", "is_mark").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return both.withColumn(name, F.min(name).over(onwards)).where("NOT is_mark").drop("is_mark")


def late_rows(classified: DataFrame, key: str = "pan") -> DataFrame:
    """Rows the stream drops as late, with how far behind the watermark they were."""
    return classified.where("late").select(
        "ingest_seq",
        "load_id",
        key,
        "txn_ts",
        F.timestamp_millis("window_start_ms").alias("window_start"),
        (F.col("wm_ms") - F.col("ms")).alias("lag_ms"),
    )


def late_corrections(classified: DataFrame, load: str = "load_id", key: str = "pan") -> DataFrame:
    """New totals of each window that a load brings late rows for, one row per load, key and window.

    The totals cover all rows of the window up to and including that load.
    Loads are totalled first, so the running sum has one row per load.
    """
    per_load = classified.groupBy(load, key, "window_start_ms", "window_end_ms").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("rows"), F.count_if("late").alias("late_rows")
    )
    upto = Window.partitionBy(key, "window_start_ms").orderBy(load).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_load.select(
        load,
        key,
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"),
        "late_rows",
        F.sum("amount").over(upto).cast(TOTAL_TYPE).alias("txn_amount"),
        F.sum("rows").over(upto).alias("txn_count"),
    ).where("late_rows > 0")


def publications(classified: DataFrame, spec: IndexSpec = DEFAULT_SPEC, load: str = "load_id") -> DataFrame:
    """Every publication of a card window, its totals so far and its ``version``, the load that caused it.

    A window is published after the load that closes it, and again after each
    load that brings late rows for it.
    """
    marks = load_watermarks(classified, load).select(F.col("seen_ms").alias("ms"), F.col(load).alias("version"))
    windows = classified.select("window_end_ms").distinct().withColumn("ms", F.col("window_end_ms") + F.lit(spec.delay_ms))
    closing = first_reaching(windows, marks, "version").select(F.timestamp_millis("window_end_ms").alias("window_end"), "version")
    corrections = late_corrections(classified, load, spec.key).withColumnRenamed(load, "version").drop("late_rows")
    return closed_index(classified, spec.key).join(closing, "window_end").unionByName(corrections)


def losses_by_delay(classified: DataFrame, delays_ms: tuple[int, ...], key: str = "pan") -> DataFrame:
    """What the stream would lose at each allowed delay: ``delay_ms``, lost rows and amount, and windows left wrong."""
    behind = F.col("wm_ms") - F.col("window_end_ms")
    delays = F.array(*[F.lit(d).cast("bigint") for d in delays_ms])
    lost = classified.where(behind >= min(delays_ms)).withColumn("delay_ms", F.explode(F.filter(delays, lambda d: d <= behind)))
    windows = lost.groupBy("delay_ms", key, "window_start_ms").agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount"))
    totals = windows.groupBy("delay_ms").agg(
        F.sum("rows").alias("lost_rows"), F.sum("amount").alias("lost_amount"), F.count(F.lit(1)).alias("wrong_windows")
    )
    every = classified.sparkSession.range(1).select(F.explode(delays).alias("delay_ms"))
    return every.join(totals, "delay_ms", "left").select(
        "delay_ms",
        F.coalesce("lost_rows", F.lit(0)).cast("bigint").alias("lost_rows"),
        F.coalesce("lost_amount", F.lit(0)).cast(TOTAL_TYPE).alias("lost_amount"),
        F.coalesce("wrong_windows", F.lit(0)).cast("bigint").alias("wrong_windows"),
    )


def closed_index(classified: DataFrame, key: str = "pan", first_by: str | None = None) -> DataFrame:
    """What the stream emits: per key and closed window, the totals of the rows it counted."""
    counted = classified.where(~F.col("late") & F.col("closed"))
    aggs = [F.sum("amount").cast(TOTAL_TYPE).alias("txn_amount"), F.count(F.lit(1)).alias("txn_count")]
    if first_by is not None:
        first = F.struct(F.col(first_by).alias("first_seq"), "txn_no", "txn_ts", "account_id", "channel")
        aggs.append(F.min_by(first, F.col(first_by)).alias("first"))
    out = counted.groupBy(key, "window_start_ms", "window_end_ms").agg(*aggs)
    cols = [
        key,
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"),
        "txn_amount",
        "txn_count",
    ]
    return out.select(*cols, *(["first"] if first_by is not None else []))


def reconciliation(classified: DataFrame) -> DataFrame:
    """Per window over all keys: rows read, counted and dropped, amounts, and whether it closed."""
    counted = ~F.col("late")
    out = classified.groupBy("window_start_ms").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(counted, F.lit(1))).alias("rows_counted"),
        F.sum("amount").cast(TOTAL_TYPE).alias("amount_read"),
        F.coalesce(F.sum(F.when(counted, F.col("amount"))), F.lit(0)).cast(TOTAL_TYPE).alias("amount_counted"),
        F.max("closed").alias("closed"),
    )
    return out.select(
        F.timestamp_millis("window_start_ms").alias("window_start"),
        "rows_read",
        "rows_counted",
        (F.col("rows_read") - F.col("rows_counted")).alias("rows_dropped"),
        "amount_read",
        "amount_counted",
        "closed",
    )
