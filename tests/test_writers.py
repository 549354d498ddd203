"""Jobs that write tables, folders and logs: what they leave behind."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cardwindows.operators import feed, publish
from cardwindows.plans import landed, snapshot, streams
from cardwindows.session import run_folder


def test_card_index_and_rejects_are_written(spark, small_dir):
    out = run_folder(spark, "test-index-table")
    landed.write_card_index(spark, small_dir, os.path.join(out, "index"), os.path.join(out, "rejects"))
    index = spark.read.parquet(os.path.join(out, "index"))
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    total = landed.transactions_scan(spark, small_dir).count()
    assert index.agg(F.sum("txn_count")).first()[0] + rejects.count() == total
    assert rejects.where(F.col("reason").isNull()).count() == 0


def test_upsert_written_and_rerun_changes_nothing(spark, small_dir):
    out = run_folder(spark, "test-upsert")
    snap = os.path.join(small_dir, "index_snapshot.parquet")
    first = os.path.join(out, "v1")
    snapshot.write_upsert(spark, small_dir, snap, first)
    second = os.path.join(out, "v2")
    snapshot.write_upsert(spark, small_dir, first, second)
    a = spark.read.parquet(first)
    b = spark.read.parquet(second).select(a.columns)
    assert a.count() == snapshot.index_upsert(spark, small_dir).count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_delta_merge_goes_on_right_after_the_load_that_the_snapshot_holds(spark, small_dir):
    out = os.path.join(run_folder(spark, "test-delta"), "merged")
    snap = os.path.join(small_dir, "index_snapshot.parquet")
    top = snapshot.write_delta_merge(spark, small_dir, snap, 1, out)
    assert snapshot.merged_through(spark, snap) is None
    assert snapshot.merged_through(spark, out) == top
    with pytest.raises(ValueError, match="already merged"):
        snapshot.write_delta_merge(spark, small_dir, out, 1, out + "-again")
    with pytest.raises(ValueError, match="left out"):
        snapshot.write_delta_merge(spark, small_dir, out, top + 1, out + "-later")
    assert snapshot.write_delta_merge(spark, small_dir, out, top, out + "-next") == top
    values = ["pan", "window_start", "window_end", "txn_amount", "txn_count"]
    a, b = (spark.read.parquet(path).select(values) for path in (out, out + "-next"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_delta_leaves_loads_that_land_during_the_merge_to_the_next_one(spark, small_dir):
    rows = landed.transactions_scan(spark, small_dir).where("pan is not null and amount is not null and txn_ts is not null")
    counted = snapshot.delta_index(spark, small_dir, 2, 4).agg(F.sum("txn_count")).first()[0]
    assert counted == rows.where("load_id > 2 and load_id <= 4").count() > 0


def test_topic_records_written_with_keys_and_headers(spark, small_dir):
    out = run_folder(spark, "test-publish")
    landed.write_transactions_topic(spark, small_dir, os.path.join(out, "transactions"))
    landed.write_indexes_topic(spark, small_dir, os.path.join(out, "indexes"))
    txns = spark.read.parquet(os.path.join(out, "transactions"))
    assert txns.count() == landed.transactions_scan(spark, small_dir).count()
    idx = spark.read.parquet(os.path.join(out, "indexes"))
    assert idx.where(F.size("headers") != 2).count() == 0 and idx.where(F.col("key").isNotNull()).count() == 0


def test_transaction_records_keep_their_key_time_and_order(spark, small_dir):
    txns = landed.transactions_scan(spark, small_dir)
    records = publish.with_event_time(publish.ordered_by_key(landed.transactions_publish(spark, small_dir)))
    sent = records.withColumns({"task": F.spark_partition_id(), "place": F.monotonically_increasing_id()})
    sent = sent.withColumn("ms", F.col("headers")[0]["value"].cast("string").cast("bigint")).toPandas()
    expected = txns.select("ingest_seq", "pan", F.unix_millis("txn_ts").alias("txn_ms")).toPandas()
    both = sent.merge(expected, on="ingest_seq", validate="one_to_one")
    assert len(both) == len(expected)
    assert (both["key"].fillna("-") == both["pan"].fillna("-")).all()
    assert (both["ms"] == both["txn_ms"])[both["txn_ms"].notna()].all()
    keyed = both[both["key"].notna()].sort_values("place").groupby("key")
    assert keyed["task"].nunique().max() == 1 and keyed["ingest_seq"].apply(lambda x: x.is_monotonic_increasing).all()


def test_clean_transactions_hold_no_copies(spark, small_dir):
    out = run_folder(spark, "test-clean")
    landed.write_clean_transactions(spark, small_dir, os.path.join(out, "card_txns.parquet"))
    clean = landed.transactions_dedupe(spark, small_dir)
    assert clean.agg(F.sum("copies")).first()[0] == landed.transactions_scan(spark, small_dir).count()
    assert landed.transactions_dedupe(spark, out).where("copies > 1").count() == 0


def test_late_corrections_are_published_as_two_records_each(spark, small_dir):
    out = os.path.join(run_folder(spark, "test-corrections"), "indexes")
    streams.write_late_corrections(spark, small_dir, out)
    corrections = streams.late_correction_feed(spark, small_dir)
    assert spark.read.parquet(out).count() == 2 * corrections.count() > 0
    assert corrections.agg(F.sum("late_rows")).first()[0] == streams.late_txn_audit(spark, small_dir).count()


def test_closed_windows_leave_no_state(spark, small_dir):
    from cardwindows.streaming import job

    result = streams.replay_table(spark, small_dir, "test-state")
    top = landed.transactions_scan(spark, small_dir).where("pan is not null and amount is not null").agg(
        F.max(F.unix_millis("txn_ts"))
    ).first()[0]
    still_open = job.open_windows(spark, result.checkpoint)
    assert still_open.where(F.unix_millis("window_end") + 200 <= top).count() == 0
    assert result.rows_dropped_exact == streams.late_txn_audit(spark, small_dir).count()


def test_topic_job_reads_a_table_kept_as_a_folder(spark, small_dir):
    from cardwindows.plans.streams import card_index_topic_job
    from cardwindows.session import run_folder

    folder = run_folder(spark, "test-folder-table")
    records = spark.read.parquet(f"{small_dir}/txn_messages.parquet")
    records.repartition(6).write.parquet(f"{folder}/txn_messages.parquet")
    found, expected = card_index_topic_job(spark, folder), card_index_topic_job(spark, small_dir)
    assert expected.count() > 0 and found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_versioned_feed_reads_back_whatever_the_order_and_repeats(spark, small_dir):
    out = os.path.join(run_folder(spark, "test-versions"), "indexes")
    streams.write_versioned_feed(spark, small_dir, out)
    written = spark.read.parquet(out)
    twice = written.unionByName(written.where("value LIKE '%1%'")).orderBy(F.rand(3))
    found, expected = feed.latest_versions(twice), streams.index_versioned_feed(spark, small_dir)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    index = landed.card_index_batch(spark, small_dir)
    assert expected.select(index.columns).exceptAll(index).isEmpty() and expected.where("versions > 1").count() > 0
