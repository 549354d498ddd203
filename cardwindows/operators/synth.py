"""Synthesize a transaction table of any size, reproducibly, as one Spark job.

Row ``i`` cycles through three channels and five card/account pairs, draws an
amount from 0 to 999, and is 301 to 358 whole seconds after row ``i - 1``;
row 0 is at 2023-01-01T01:22:33Z.  Each draw is a hash of
``seed:column:i``, so every task computes its rows alone and a retry or a
different partitioning gives the same table.

Event time is a running sum of the steps.  It is computed without a global
ordering: rows are grouped into blocks of ids; each block's total step is a
partial aggregate (one row per block); a window over that small table gives
each block's starting offset, which is broadcast back; and a window within
each block adds the running sum.  No task holds more than one block.

The transaction number is a time-ordered 64-bit ID (see
:mod:`cardwindows.operators.ids`) with a fixed worker: rows are always
seconds apart, so the sequence part is 0 and IDs increase with ``i``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwindows.config import AMOUNT_TYPE, ID_EPOCH_MS, ID_SEQUENCE_BITS, ID_WORKER_BITS

# Card numbers the generator cycles through, in order; account i % 5 + 1 goes with each.
PANS = ("1234567890123456", "2345678901234567", "3456789012345678", "4567890123456789", "5678901234567890")
START_MS = 1672536153000  # 2023-01-01T01:22:33Z
STEP_SECONDS = (301, 358)
BLOCK_ROWS = 1 << 20
# Largest block table broadcast back to the rows.
BROADCAST_BLOCKS = 1_000_000


def draw(seed: int, column: str, i: Column, low: int, high: int) -> Column:
    """A reproducible integer in ``[low, high]`` from the hash of ``seed:column:i``."""
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(column), i.cast("string"))
    u = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return F.lit(low) + F.pmod(u, F.lit(high - low + 1))


def synthesize_transactions(
    spark: SparkSession,
    rows: int,
    seed: int = 0,
    partitions: int | None = None,
    block_rows: int = BLOCK_ROWS,
    worker: int = 1,
) -> DataFrame:
    """``rows`` transactions with columns ``seq`` (= i) and the transaction schema."""
    ids = spark.range(0, rows, 1, partitions).withColumnRenamed("id", "seq")
    step_ms = F.when(F.col("seq") == 0, F.lit(0)).otherwise(draw(seed, "step", F.col("seq"), *STEP_SECONDS) * 1000)
    stepped = ids.withColumns({"step_ms": step_ms, "block": F.floor(F.col("seq") / F.lit(block_rows)).cast("bigint")})
    totals = stepped.groupBy("block").agg(F.sum("step_ms").alias("block_ms"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("block", F.coalesce(F.sum("block_ms").over(before), F.lit(0)).alias("offset_ms"))
    if -(-rows // block_rows) <= BROADCAST_BLOCKS:
        offsets = F.broadcast(offsets)
    running = Window.partitionBy("block").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    timed = stepped.join(offsets, "block").withColumn(
        "ms", F.lit(START_MS) + F.col("offset_ms") + F.sum("step_ms").over(running)
    )
    i = F.col("seq")
    txn_id = F.shiftleft(F.col("ms") - F.lit(ID_EPOCH_MS), ID_WORKER_BITS + ID_SEQUENCE_BITS).bitwiseOR(
        F.lit(worker << ID_SEQUENCE_BITS)
    )
    return timed.select(
        "seq",
        txn_id.cast("string").alias("txn_no"),
        (F.pmod(i, F.lit(3)) + 1).cast("tinyint").alias("channel"),
        F.element_at(F.array(*[F.lit(p) for p in PANS]), (F.pmod(i, F.lit(5)) + 1).cast("int")).alias("pan"),
        (F.pmod(i, F.lit(5)) + 1).cast("bigint").alias("account_id"),
        draw(seed, "amount", i, 0, 999).cast(AMOUNT_TYPE).alias("amount"),
        F.timestamp_millis("ms").alias("txn_ts"),
    )
