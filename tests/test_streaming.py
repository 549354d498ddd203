"""The Structured Streaming index: closing, lateness, restarts and sinks.

Loads are fed one per arrival step; each step restarts the query on the
same checkpoint, so every step also tests a restart.
"""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F

from cardwindows.operators import arrival
from cardwindows.session import run_folder
from cardwindows.streaming import job, sinks
from helpers import E, landed_rows

DAY = 86_400_000

# (load, pan, amount, event ms): one row per arrival step.
SCRIPT = [
    (1, "A", 10, E - 1000),
    (2, "B", 1, E + 199),
    (3, "A", 20, E - 3_600_000),
    (4, "B", 2, E + 200),
    (5, "A", 40, E - 1),
    (6, "B", 4, E + 3 * DAY + 200),
]


def _emitted(spark, result):
    out = result.read(spark, _wide_schema())
    return {(r["pan"], r["ws"]): (r["txn_amount"], r["txn_count"]) for r in out.withColumn("ws", F.unix_millis("window_start")).collect()}


def _wide_schema():
    from cardwindows.plans.streams import WIDE_SCHEMA

    return WIDE_SCHEMA


def test_scripted_stream_closes_and_drops(spark):
    rows = [(i, load, str(i), 1, pan, 1, amt, ms) for i, (load, pan, amt, ms) in enumerate(SCRIPT)]
    work = run_folder(spark, "test-scripted")
    staged = job.stage_by_load(landed_rows(spark, rows), work)
    result = None
    seen = []
    for load, *_ in SCRIPT:
        result = job.replay_loads(spark, staged, [load], work, result=result)
        seen.append((dict(_emitted(spark, result)), result.rows_dropped))
    a_key = ("A", E - 3 * DAY)
    b_key = ("B", E)
    assert seen[2] == ({}, 0)  # step 3: behind the watermark, but its window is open
    assert seen[3] == ({a_key: (Decimal("30.00"), 2)}, 0)  # step 4 closes A's window
    assert seen[4] == ({a_key: (Decimal("30.00"), 2)}, 1)  # step 5 is late and dropped
    assert seen[5] == ({a_key: (Decimal("30.00"), 2), b_key: (Decimal("3.00"), 2)}, 1)


def _mixed_table(spark):
    """Three loads: a hot card, nulls, repeats, a late row for a closed window and disorder."""
    base = E
    rows = []
    seq = 0
    for load in range(4):
        for k in range(12):
            seq += 1
            pan = "HOT" if k % 3 else f"C{k}"
            rows.append((seq, load, str(seq), 1, pan, 7, k + 0.25, base + load * 2 * DAY + k * 60_000))
    rows.append((100, 2, "late", 1, "HOT", 7, 99, base - 2 * DAY))  # its window closed in load 1
    rows.append((101, 2, "late", 1, "HOT", 7, 99, base - 2 * DAY))  # a repeat of it
    rows.append((102, 3, "open", 1, "C1", 7, 5, base + 6 * DAY + 1))  # disorder within an open window
    rows.append((103, 1, None, 1, None, 7, 5, base))  # no card: not indexed
    rows.append((104, 1, "x", 1, "C2", 7, None, base))  # no amount: not indexed
    return landed_rows(spark, rows)


def test_stream_equals_batch_rules(spark):
    table = _mixed_table(spark)
    work = run_folder(spark, "test-rules")
    staged = job.stage_by_load(table, work)
    result = job.replay_loads(spark, staged, job.load_ids(spark.read.parquet(staged)), work)
    classified = arrival.classify_arrivals(table)
    expected = {
        (r["pan"], r["ws"]): (r["txn_amount"], r["txn_count"])
        for r in arrival.closed_index(classified).withColumn("ws", F.unix_millis("window_start")).collect()
    }
    assert _emitted(spark, result) == expected
    # Spark counts late rows after the partial aggregate: the two repeated
    # late rows of one card window arrive in one task and count once.
    assert classified.where("late").count() == 2
    assert result.rows_dropped == 1
    fed = table.where("pan is not null and amount is not null and txn_ts is not null").count()
    assert job.rows_dropped_exactly(spark, result, fed, _wide_schema()) == 2


def test_resume_equals_uninterrupted_run(spark):
    table = _mixed_table(spark)
    whole = run_folder(spark, "test-whole")
    staged = job.stage_by_load(table, whole)
    loads = job.load_ids(spark.read.parquet(staged))
    uninterrupted = _emitted(spark, job.replay_loads(spark, staged, loads, whole))
    split = run_folder(spark, "test-split")
    staged2 = job.stage_by_load(table, split)
    first = job.replay_loads(spark, staged2, loads[:2], split)
    resumed = job.replay_loads(spark, staged2, loads[2:], split, result=first)
    assert _emitted(spark, resumed) == uninterrupted


def test_record_sinks_receive_both_measures(spark):
    table = _mixed_table(spark)
    work = run_folder(spark, "test-sinks")
    staged = job.stage_by_load(table, work)
    printed: list[str] = []
    log = os.path.join(work, "alerts")
    topic = os.path.join(work, "indexes")
    result = job.replay_loads(
        spark,
        staged,
        job.load_ids(spark.read.parquet(staged)),
        work,
        record_sinks=[sinks.console_amounts(printed.append), sinks.alert_log(log), sinks.topic_folder(topic)],
    )
    windows = len(_emitted(spark, result))
    assert len(printed) == windows and all(line.startswith("PanResult{pan='") for line in printed)
    lines = spark.read.text(log).collect()
    assert len(lines) == 2 * windows and all(r.value.startswith("testPanResult{") for r in lines)
    records = spark.read.parquet(topic)
    assert records.count() == 2 * windows
    assert records.where(F.col("key").isNotNull()).count() == 0


def test_continuous_stream_over_a_landing_folder(spark):
    from cardwindows.plans.streams import run_landed_stream

    work = run_folder(spark, "test-landing")
    landing = os.path.join(work, "landing")
    table = _mixed_table(spark)
    table.where("load_id = 0").write.parquet(os.path.join(landing, "load-0"))
    query = run_landed_stream(spark, os.path.join(landing, "load-0"), work, processing_time="100 milliseconds")
    try:
        query.processAllAvailable()
        table.where("load_id = 1").write.mode("append").parquet(os.path.join(landing, "load-0"))
        query.processAllAvailable()
        assert query.isActive
        read = sum(progress["numInputRows"] for progress in query.recentProgress)
        assert read == table.where("load_id IN (0, 1)").count()
    finally:
        query.stop()


def test_steps_give_the_same_rows_as_loads(spark):
    """Twenty loads over five windows, a late row in each: few steps, and the same result with and without a stop."""
    rows = []
    for load in range(20):
        ms = E + load * 18 * 3_600_000
        rows += [(10 * load + k, load, str(k), 1, f"C{k % 2}", 1, load + k, ms + k) for k in range(4)]
        rows.append((10 * load + 9, load, "late", 1, "C0", 1, 1000, ms - 4 * DAY))
    rows.append((999, 7, "none", 1, None, 1, 5, E))
    table = landed_rows(spark, rows)
    by_load = run_folder(spark, "test-by-load")
    staged = job.stage_by_load(table, by_load)
    expected = _emitted(spark, job.replay_loads(spark, staged, job.load_ids(spark.read.parquet(staged)), by_load))
    for stop in (None, 9):
        work = run_folder(spark, "test-steps")
        staged = job.stage_steps(table, work, stop_after_load=stop)
        steps = job.load_ids(spark.read.parquet(staged), "arrival")
        assert len(steps) <= 7
        first = [s for s in steps if s < job.RESUMED]
        result = job.replay_loads(spark, staged, first, work)
        if stop:
            assert _emitted(spark, result).keys() < expected.keys()
            result = job.replay_loads(spark, staged, steps[len(first) :], work, result=result)
        assert _emitted(spark, result) == expected and expected
