"""Index jobs that are moved, stopped or fail midway give the rows of an undisturbed run; all rows are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from cardwindows.operators.linked_cards import card_groups
from cardwindows.plans.streams import WIDE_SCHEMA, card_index_connector_job
from cardwindows.session import make_folder, run_folder
from cardwindows.streaming import connectors, job, rescale
from conftest import same_rows, spark_rows
from helpers import E, landed_rows

DAY = 86_400_000


def _table(spark):
    """Six loads over 12 days with disorder, late rows and missing values."""
    rnd = random.Random(5)
    rows = [
        (load * 100 + k, load, "x", 1, rnd.choice(["HOT", "HOT", "A", "B", None]), 7, rnd.choice([None, k, k + 0.25]),
         E + load * 2 * DAY - rnd.choice([0, 0, 0, 1, 5]) * DAY + k)
        for load in range(6) for k in range(30)
    ]
    return landed_rows(spark, rows)


def test_totals_survive_several_moves(spark):
    work = run_folder(spark, "test-moves")
    whole = job.replay_loads(spark, job.stage_by_load(_table(spark), f"{work}/a"), list(range(6)), f"{work}/whole", partitions=2)
    staged = job.stage_by_load(_table(spark), f"{work}/b")
    now = job.replay_loads(spark, staged, [0, 1], f"{work}/0", partitions=2)
    rows = spark_rows(now.read(spark, WIDE_SCHEMA))
    for number, (loads, partitions) in enumerate([([2, 3], 8), ([4, 5], 3)], 1):
        now, index = rescale.take_over(spark, now.checkpoint, f"{work}/{number}", partitions)
        now = job.replay_loads(spark, staged, loads, f"{work}/{number}", result=now, index=index)
        rows += spark_rows(now.read(spark, WIDE_SCHEMA))
    assert len(rows) > 5
    assert same_rows(rows, spark_rows(whole.read(spark, WIDE_SCHEMA))) == (True, "")


def _unsure_records():
    """A sink whose first task to write a file fails after that."""

    class FailsOnce(connectors.StepWriter):
        def write(self, iterator):
            written = super().write(iterator)
            if written.name and not os.path.exists(f"{self.path}-failed"):
                open(f"{self.path}-failed", "w").close()
                raise OSError("made-up failure")
            return written

    class UnsureRecords(connectors.StepRecords):
        @classmethod
        def name(cls):
            return "unsure_steps"

        def streamWriter(self, schema, overwrite):
            return FailsOnce(self.options["path"])

    return UnsureRecords


def test_failed_step_leaves_nothing_and_is_done_again(spark):
    work, found = run_folder(spark, "test-failure").removeprefix("file:"), {}
    for source in (connectors.StepFolder, connectors.StepRecords, _unsure_records()):
        spark.dataSource.register(source)
    for sink in ("index_steps", "unsure_steps"):
        staged, arrivals = job.stage_by_load(_table(spark), f"{work}/{sink}"), f"{work}/{sink}/arrivals"
        make_folder(spark, arrivals)
        options, checkpoint, failures = {"path": f"{work}/{sink}/indexes"}, f"{work}/{sink}/checkpoint", 0
        txns = spark.readStream.format("transaction_steps").load(arrivals)
        query = connectors.start(txns, sink, options, checkpoint, partitions=2)
        for load in range(6):
            job.arrive(spark, staged, arrivals, load)
            try:
                query.processAllAvailable()
            except StreamingQueryException:
                failures += 1
                query = connectors.start(txns, sink, options, checkpoint, partitions=2)
                query.processAllAvailable()
        query.stop()
        for _ in range(2):  # the second time replaces the first
            connectors.publish_open_windows(spark, sink, options, checkpoint)
        found[sink] = spark_rows(connectors.visible_records(spark, options["path"], WIDE_SCHEMA))
        assert failures == (sink == "unsure_steps")
    assert len(found["index_steps"]) > 10
    assert same_rows(found["unsure_steps"], found["index_steps"]) == (True, "")


def test_connector_job_resumes(spark, small_dir):
    whole, stopped = (spark_rows(card_index_connector_job(spark, small_dir, stop_after)) for stop_after in (None, 7))
    assert same_rows(stopped, whole) == (True, "")


@pytest.mark.parametrize("seed", range(3))
def test_card_groups_equal_a_search(spark, seed):
    rnd = random.Random(seed)
    cards = [f"c{k:02d}" for k in range(60)]
    held = {(rnd.choice(cards), rnd.choice([None, 0, *range(1, 45)])) for _ in range(70)} | {(f"d{k:02d}", 100 + k + j) for k in range(30) for j in (0, 1)}
    group = {card: {card} for card, _ in held}
    for card, account in held:
        for other, same in held:
            if account and same == account:
                union = group[card] | group[other]
                for member in union:
                    group[member] = union
    rows = [(k, 0, "x", 1, card, account, 1, E) for k, (card, account) in enumerate(sorted(held, key=str))]
    found = {tuple(r) for r in card_groups(landed_rows(spark, rows)).collect()}
    assert found == {(card, min(group[card]), len(group[card])) for card in group if len(group[card]) > 1}
