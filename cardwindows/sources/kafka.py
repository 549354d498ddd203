"""Kafka source and sinks for the two topics.

Spark's Kafka connector is a separate package; these functions only build
readers and writers with the options the jobs need.  Everything downstream
works on DataFrames with the Kafka columns (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``headers``), so the same jobs
also run on record files, as in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwindows.config import CONSUMER_GROUP, INDEXES_TOPIC, TRANSACTIONS_TOPIC


def read_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str = "localhost:9092",
    topic: str = TRANSACTIONS_TOPIC,
    group_prefix: str = CONSUMER_GROUP,
    starting_offsets: str = "earliest",
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a stream from the earliest offset (Spark's own default is the latest).

    ``min_partitions`` splits each topic partition's offset range over more
    tasks, which spreads the CPU-bound payload decoding without a shuffle;
    ``max_offsets_per_trigger`` bounds a micro-batch when catching up.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("groupIdPrefix", group_prefix)
        .option("includeHeaders", "true")
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str = TRANSACTIONS_TOPIC) -> DataFrame:
    """The whole topic as a batch, for backfills."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .option("includeHeaders", "true")
        .load()
    )


def producer_options(acks: str = "all", retries: int = 0) -> dict[str, str]:
    """Producer settings: every replica acknowledges each write and nothing is retried."""
    return {"kafka.acks": acks, "kafka.retries": str(retries)}


def write_records(
    records: DataFrame,
    bootstrap_servers: str,
    topic: str = INDEXES_TOPIC,
    acks: str = "all",
    retries: int = 0,
) -> None:
    """Write ``key``/``value`` (and ``headers``, if present) records to a topic in one batch."""
    writer = records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    for k, v in producer_options(acks, retries).items():
        writer = writer.option(k, v)
    writer.save()


def write_records_to_folder(records: DataFrame, folder: str, mode: str = "append") -> None:
    """The same records as Parquet files, for running without a broker."""
    records.write.mode(mode).parquet(folder)
