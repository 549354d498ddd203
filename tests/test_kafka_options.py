"""Kafka readers and writers are option builders; check the options without a broker."""

from __future__ import annotations

from cardwindows.sources import kafka


def test_producer_acknowledges_on_all_replicas_without_retries():
    assert kafka.producer_options() == {"kafka.acks": "all", "kafka.retries": "0"}


def test_stream_reader_starts_at_earliest(spark, monkeypatch):
    seen = {}

    class Reader:
        def format(self, name):
            seen["format"] = name
            return self

        def option(self, key, value):
            seen[key] = value
            return self

        def load(self):
            return "stream"

    class Session:
        readStream = Reader()

    assert kafka.read_topic_stream(Session(), "b:9092", "transactions", min_partitions=64) == "stream"
    assert seen["format"] == "kafka"
    assert seen["startingOffsets"] == "earliest"
    assert seen["subscribe"] == "transactions"
    assert seen["kafka.bootstrap.servers"] == "b:9092"
    assert seen["groupIdPrefix"] == "cardwindows"
    assert seen["minPartitions"] == "64"


def test_batch_reader_reads_the_whole_topic():
    seen = {}

    class Reader:
        def format(self, name):
            return self

        def option(self, key, value):
            seen[key] = value
            return self

        def load(self):
            return "batch"

    class Session:
        read = Reader()

    assert kafka.read_topic(Session(), "b:9092") == "batch"
    assert (seen["startingOffsets"], seen["endingOffsets"], seen["subscribe"]) == ("earliest", "latest", "transactions")
