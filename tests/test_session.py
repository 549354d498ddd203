"""Work folders, file counts and materialized inputs under the shared checkpoint folder."""

from __future__ import annotations

import os

from cardwindows.session import checkpoint_root, is_folder, materialize, path_exists, run_folder


def test_run_folders_are_fresh_and_under_the_checkpoint_root(spark):
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b
    assert a.startswith(checkpoint_root(spark))


def test_folders_are_told_from_files(spark, small_dir):
    assert is_folder(spark, small_dir)
    assert not is_folder(spark, os.path.join(small_dir, "txn_messages.parquet"))
    assert not is_folder(spark, os.path.join(small_dir, "no_such_table.parquet"))



def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    kept = materialize(df)
    assert sorted(kept.collect()) == sorted(df.collect())
    assert "Range" not in kept._jdf.queryExecution().optimizedPlan().toString()
    assert path_exists(spark, checkpoint_root(spark))
