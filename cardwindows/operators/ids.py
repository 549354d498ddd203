"""Time-ordered 64-bit transaction IDs.

Layout: milliseconds since 2022-11-01T00:00Z shifted left by 22 bits, then a
10-bit worker and a 12-bit sequence.  Here the time is the event time, the
worker is the account modulo 1024 and the sequence is the 0-based rank in
arrival order among rows of the same millisecond and worker, so a rerun
gives the same IDs.

The rank is a window over (millisecond, worker): groups are tiny, so the one
exchange spreads evenly whatever the skew of cards or accounts.  IDs are
unique within the input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwindows.config import ID_EPOCH_MS, ID_SEQUENCE_BITS, ID_WORKER_BITS

MAX_SEQUENCE = (1 << ID_SEQUENCE_BITS) - 1


def assign_ids(
    txns: DataFrame,
    order: str = "ingest_seq",
    worker_of: str = "account_id",
    epoch_ms: int = ID_EPOCH_MS,
) -> DataFrame:
    """Add ``txn_id`` to every row; rows without event time or worker get null.

    Fails the job when a sequence exceeds 4095 or an event time is before the
    epoch, as such an ID would collide or break the ordering.
    """
    ok = F.col("txn_ts").isNotNull() & F.col(worker_of).isNotNull()
    ms = F.when(ok, F.unix_millis("txn_ts") - F.lit(epoch_ms))
    worker = F.when(ok, F.pmod(F.col(worker_of), F.lit(1 << ID_WORKER_BITS)))
    # Rows without an ID are ranked alone (keyed by their own order value and a
    # null worker), so they never pile up in one window partition.
    group = F.when(ok, ms).otherwise(F.col(order))
    staged = txns.withColumns({"_ms": ms, "_worker": worker, "_ok": ok, "_group": group})
    rank = Window.partitionBy("_group", "_worker").orderBy(order)
    seq = F.when(F.col("_ok"), F.row_number().over(rank) - 1)
    staged = staged.withColumn("_seq", seq)
    txn_id = (
        F.shiftleft(F.col("_ms"), ID_WORKER_BITS + ID_SEQUENCE_BITS)
        .bitwiseOR(F.shiftleft(F.col("_worker"), ID_SEQUENCE_BITS))
        .bitwiseOR(F.col("_seq"))
    )
    checked = (
        F.when(F.col("_ms") < 0, F.raise_error(F.format_string("event time before the ID epoch at %s %s", F.lit(order), F.col(order))))
        .when(F.col("_seq") > MAX_SEQUENCE, F.raise_error(F.format_string("ID sequence above %d at %s %s", F.lit(MAX_SEQUENCE), F.lit(order), F.col(order))))
        .otherwise(txn_id)
    )
    return staged.withColumn("txn_id", checked.cast("bigint")).drop("_ms", "_worker", "_ok", "_seq", "_group")
