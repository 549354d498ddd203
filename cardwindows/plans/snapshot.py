"""Jobs that maintain the stored wide index snapshot against the transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwindows.operators import index, lookup, snapshot
from cardwindows.plans.landed import card_index_batch, landed
from cardwindows.sources.tables import read_snapshot, table_path

SNAPSHOT = "index_snapshot"


def snapshot_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every card window in the snapshot."""
    return snapshot.latest_versions(read_snapshot(spark, table_path(folder, SNAPSHOT)))


def index_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot with a fresh batch index upserted by card and window."""
    latest = snapshot_latest(spark, folder).drop("computed_at", "versions")
    return snapshot.upsert(latest, card_index_batch(spark, folder))


def index_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Card windows where the snapshot and a fresh recomputation disagree."""
    return snapshot.drift(snapshot_latest(spark, folder), card_index_batch(spark, folder))


def txn_index_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """For every landed transaction, the stored index of its card that was known when it happened."""
    return lookup.known_index(landed(spark, folder), read_snapshot(spark, table_path(folder, SNAPSHOT)))


def delta_index(spark: SparkSession, folder: str, after_load: int, through: int | None = None) -> DataFrame:
    """The batch index of the loads landed after ``after_load``, up to ``through`` if given."""
    loads = landed(spark, folder).where(F.col("load_id") > F.lit(after_load))
    return index.card_index(loads if through is None else loads.where(F.col("load_id") <= F.lit(through)))


def middle_load(spark: SparkSession, folder: str) -> int:
    """Half the greatest load id: the split used when no load is named."""
    top = landed(spark, folder).agg(F.max("load_id")).first()[0]
    return int(top or 0) // 2


def index_delta_merge(spark: SparkSession, folder: str, after_load: int | None = None) -> DataFrame:
    """The snapshot plus the index of loads after ``after_load`` (default: the middle load)."""
    k = middle_load(spark, folder) if after_load is None else after_load
    latest = snapshot_latest(spark, folder).drop("computed_at", "versions")
    return snapshot.delta_merge(latest, delta_index(spark, folder, k))


def write_upsert(spark: SparkSession, folder: str, snapshot_path: str, out_path: str) -> None:
    """Write the upserted snapshot as a new table: matched rows replaced, new rows added.

    Rows that the recomputation changed or added get the time of this run as
    ``computed_at``; all others keep theirs, so merging the same recomputation
    again changes nothing.  Writing a new table (never over the one being
    read) keeps the old version readable until the new one is complete.
    """
    latest = snapshot.latest_versions(read_snapshot(spark, snapshot_path))
    merged = snapshot.upsert(latest, card_index_batch(spark, folder))
    out = merged.drop("from_batch", "is_new").withColumn("computed_at", F.coalesce("computed_at", F.current_timestamp()))
    out.write.mode("errorifexists").parquet(out_path)


def merged_through(spark: SparkSession, snapshot_path: str) -> int | None:
    """The greatest load in a snapshot that ``write_delta_merge`` wrote; None for any other snapshot."""
    stored = spark.read.parquet(snapshot_path)
    return stored.agg(F.max("merged_through")).first()[0] if "merged_through" in stored.columns else None


def write_delta_merge(spark: SparkSession, folder: str, snapshot_path: str, after_load: int, out_path: str) -> int:
    """Add the loads after ``after_load`` to the snapshot and write it with the greatest load it now includes.

    That load stands in the column ``merged_through`` of every row, so the
    table never exists without it.  Merging into such a snapshot must go on
    right after that load: an earlier one would add loads twice, a later one
    would leave loads out for good.  Loads that land during the run are left
    to the next one.  Returns the greatest load now included.
    """
    done = merged_through(spark, snapshot_path)
    if done is not None and after_load < done:
        raise ValueError(f"loads up to {done} are already merged; continue after load {done}")
    if done is not None and after_load > done:
        raise ValueError(f"loads after {done} would be left out; continue after load {done}")
    top = landed(spark, folder).agg(F.max("load_id")).first()[0]
    through = after_load if top is None else max(after_load, int(top))
    latest = snapshot.latest_versions(read_snapshot(spark, snapshot_path)).drop("computed_at", "versions")
    merged = snapshot.delta_merge(latest, delta_index(spark, folder, after_load, through))
    merged.withColumns({"computed_at": F.current_timestamp(), "merged_through": F.lit(through).cast("bigint")}).write.mode(
        "errorifexists"
    ).parquet(out_path)
    return through
