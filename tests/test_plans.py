"""Plan shape: pruned scans, one exchange for the index, no Python in the hot path."""

from __future__ import annotations

from cardwindows.plans import landed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_card_index_has_one_exchange_and_a_pruned_scan(spark, small_dir):
    plan = _plan(landed.card_index_batch(spark, small_dir))
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<pan:string,amount:decimal(18,2),txn_ts:timestamp>" in plan
    assert "PushedFilters: [IsNotNull(pan), IsNotNull(amount), IsNotNull(txn_ts)]" in plan
    assert "partial_sum" in plan


def test_sliding_index_multiplies_no_rows_before_a_shuffle(spark, small_dir):
    plan = _plan(landed.sliding_day_index(spark, small_dir))
    # The plan reads from the last step to the first.
    assert plan.rindex("Generate") < plan.index("Exchange")


def test_streaming_index_has_one_state_operator_and_one_exchange(spark, small_dir):
    from cardwindows.plans.streams import topic_index_stream
    from cardwindows.sources.tables import stream_records

    index = topic_index_stream(stream_records(spark, small_dir, "txn_messages.parquet"))
    # What DataFrame.explain() prints for a streaming plan.
    plan = spark._jvm.PythonSQLUtils.explainString(index._jdf.queryExecution(), "simple")
    assert plan.count("StateStoreSave") == 1
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan
    assert "Python" not in plan
