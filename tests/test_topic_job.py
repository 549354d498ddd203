"""The supervised topic job: progress against brute force, stop and resume, failures and options."""

from __future__ import annotations

import os

import pytest

from cardwindows.__main__ import options
from cardwindows.plans import streams
from cardwindows.session import run_folder
from cardwindows.sources.tables import stream_records

W = 259_200_000


def test_failure_reaches_the_supervisor_and_a_restart_loses_nothing(spark, small_dir):
    work = run_folder(spark, "test-failure")
    stream = stream_records(spark, small_dir, "txn_messages.parquet")

    def broken(records, batch_id):
        raise OSError("the sink is down")

    with pytest.raises(Exception, match="the sink is down"):
        streams.start_topic_job(stream, work, [broken]).await_end()
    assert not spark.streams.active
    job = streams.start_topic_job(stream, work)
    job.process_available()
    assert not job.await_end(0.5)
    job.stop()
    assert job.await_end()
    whole = run_folder(spark, "test-whole")
    streams.run_topic_job(spark, stream, whole)
    a, b = (spark.read.parquet(os.path.join(folder, "output")).drop("batch") for folder in (work, whole))
    assert a.count() == b.count() > 0 and a.exceptAll(b).isEmpty()


def test_options_name_topics_and_brokers():
    given = options(["--work", "/jobs/index"])
    assert (given.bootstrap_servers, given.input_topic, given.output_topic) == ("localhost:9092", "transactions", "indexes")
    assert options(["--work", "w", "--input-topic", "t2", "--bootstrap-servers", "b:1"]).input_topic == "t2"
