"""Maintaining a stored wide index: current version, upsert, delta merge, drift.

A snapshot may hold several versions of a card window (recomputed later,
with a later ``computed_at``) and exact copies of rows.  Every operation
here first reduces it to the latest version per card and window.

All joins are on (pan, window_start), the grouping key of both sides, so the
aggregates' hash partitioning is reused by the join and each operation costs
one exchange per input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwindows.config import TOTAL_TYPE, WINDOW_MS

KEY = ("pan", "window_start")


def latest_versions(snapshot: DataFrame) -> DataFrame:
    """One row per card and window: the version with the greatest ``computed_at``.

    ``versions`` counts the distinct ``computed_at`` values of the pair.  Rows
    equal in (pan, window_start, computed_at) are copies, so the latest is
    unambiguous.  The snapshot is clustered once by (pan, window_start); the
    copies are collapsed and the latest version picked on that one
    partitioning, so the whole reduction costs a single exchange.
    """
    clustered = snapshot.repartition(*KEY)
    versions = clustered.groupBy(*KEY, "computed_at").agg(
        F.first("window_end").alias("window_end"),
        F.first("txn_amount").alias("txn_amount"),
        F.first("txn_count").alias("txn_count"),
    )
    latest = F.max_by(F.struct("window_end", "txn_amount", "txn_count", "computed_at"), "computed_at")
    return versions.groupBy(*KEY).agg(latest.alias("v"), F.count(F.lit(1)).alias("versions")).select(
        *KEY,
        F.col("v.window_end").alias("window_end"),
        F.col("v.txn_amount").cast(TOTAL_TYPE).alias("txn_amount"),
        F.col("v.txn_count").alias("txn_count"),
        F.col("v.computed_at").alias("computed_at"),
        "versions",
    )


def _window_end(start: str = "window_start") -> F.Column:
    return F.timestamp_millis(F.unix_millis(start) + F.lit(WINDOW_MS))


def upsert(snapshot_latest: DataFrame, batch_index: DataFrame) -> DataFrame:
    """Merge a recomputed index into the reduced snapshot by card and window.

    A pair in the recomputation takes its values (``from_batch``), and
    ``is_new`` tells whether the snapshot lacked it; a pair only in the
    snapshot keeps its values.  Merging the result again with the same
    recomputation gives the same rows.  If the snapshot has ``computed_at``,
    so has the result: null where the recomputation changed or added the row.
    """
    timed = "computed_at" in snapshot_latest.columns
    s = snapshot_latest.select(
        *KEY,
        F.col("txn_amount").alias("s_amount"),
        F.col("txn_count").alias("s_count"),
        (F.col("computed_at") if timed else F.lit(None)).alias("s_at"),
        F.lit(True).alias("s_has"),
    )
    b = batch_index.select(
        *KEY, F.col("txn_amount").alias("b_amount"), F.col("txn_count").alias("b_count"), F.lit(True).alias("b_has")
    )
    j = s.join(b, list(KEY), "full_outer")
    from_batch = F.coalesce(F.col("b_has"), F.lit(False))
    same = F.col("s_amount").eqNullSafe(F.col("b_amount")) & F.col("s_count").eqNullSafe(F.col("b_count"))
    merged = j.select(
        *KEY,
        _window_end().alias("window_end"),
        F.when(from_batch, F.col("b_amount")).otherwise(F.col("s_amount")).cast(TOTAL_TYPE).alias("txn_amount"),
        F.when(from_batch, F.col("b_count")).otherwise(F.col("s_count")).alias("txn_count"),
        from_batch.alias("from_batch"),
        (from_batch & F.col("s_has").isNull()).alias("is_new"),
        F.when(~from_batch | same, F.col("s_at")).alias("computed_at"),
    )
    return merged if timed else merged.drop("computed_at")


def delta_merge(snapshot_latest: DataFrame, delta_index: DataFrame) -> DataFrame:
    """Add an index of newly landed rows to the reduced snapshot, summing shared windows."""
    s = snapshot_latest.select(*KEY, F.col("txn_amount").alias("s_amount"), F.col("txn_count").alias("s_count"))
    d = delta_index.select(*KEY, F.col("txn_amount").alias("d_amount"), F.col("txn_count").alias("d_count"))
    j = s.join(d, list(KEY), "full_outer")
    zero = F.lit(0).cast(TOTAL_TYPE)
    return j.select(
        *KEY,
        _window_end().alias("window_end"),
        (F.coalesce("s_amount", zero) + F.coalesce("d_amount", zero)).cast(TOTAL_TYPE).alias("txn_amount"),
        (F.coalesce("s_count", F.lit(0)) + F.coalesce("d_count", F.lit(0))).cast("bigint").alias("txn_count"),
    )


def drift(snapshot_latest: DataFrame, batch_index: DataFrame) -> DataFrame:
    """Card windows in both inputs whose amount or count differ."""
    s = snapshot_latest.select(
        *KEY, F.col("txn_amount").alias("snapshot_amount"), F.col("txn_count").alias("snapshot_count")
    )
    b = batch_index.select(*KEY, F.col("txn_amount").alias("batch_amount"), F.col("txn_count").alias("batch_count"))
    return s.join(b, list(KEY), "inner").where(
        ~F.col("snapshot_amount").eqNullSafe(F.col("batch_amount"))
        | ~F.col("snapshot_count").eqNullSafe(F.col("batch_count"))
    )
