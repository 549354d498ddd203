"""Invariants of synthesized transactions, for any partitioning and block size."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardwindows.operators.synth import PANS, START_MS, synthesize_transactions


def _rows(spark, **kw):
    df = synthesize_transactions(spark, 2000, seed=3, **kw).withColumn("ms", F.unix_millis("txn_ts"))
    return sorted(df.collect(), key=lambda r: r["seq"])


def test_invariants(spark):
    rows = _rows(spark, partitions=4, block_rows=256)
    assert rows[0]["ms"] == START_MS
    for i, r in enumerate(rows):
        assert r["seq"] == i
        assert r["channel"] == i % 3 + 1
        assert r["pan"] == PANS[i % 5]
        assert r["account_id"] == i % 5 + 1
        assert 0 <= r["amount"] <= 999 and r["amount"] == int(r["amount"])
        if i:
            step = r["ms"] - rows[i - 1]["ms"]
            assert 301_000 <= step <= 358_000 and step % 1000 == 0
    ids = [int(r["txn_no"]) for r in rows]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)


def test_same_table_for_any_partitioning(spark):
    a = _rows(spark, partitions=1, block_rows=1 << 20)
    b = _rows(spark, partitions=7, block_rows=100)
    assert a == b


def test_seed_changes_draws(spark):
    a = synthesize_transactions(spark, 50, seed=1).select("amount").collect()
    b = synthesize_transactions(spark, 50, seed=2).select("amount").collect()
    assert a != b
