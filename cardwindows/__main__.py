"""Run the topic job on a broker: ``python -m cardwindows --work /shared/jobs/card-index``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cardwindows.config import INDEXES_TOPIC, TRANSACTIONS_TOPIC
from cardwindows.plans.streams import start_topic_job
from cardwindows.sources.kafka import read_topic_stream
from cardwindows.streaming import sinks


def options(arguments: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="cardwindows", description="Publish per-card transaction indexes from one topic to another.")
    parser.add_argument("--bootstrap-servers", default="localhost:9092", help="brokers of both topics")
    parser.add_argument("--input-topic", default=TRANSACTIONS_TOPIC)
    parser.add_argument("--output-topic", default=INDEXES_TOPIC)
    parser.add_argument("--work", required=True, help="shared folder of the job; starting on the same one resumes it")
    parser.add_argument("--print-amounts", action="store_true", help="also print amount records, with full card numbers")
    return parser.parse_args(arguments)


def main() -> None:
    """Start or resume the job and wait for it; a failure ends the process, so that its supervisor can restart it."""
    given = options()
    spark = SparkSession.builder.appName("cardwindows").getOrCreate()
    outputs = [sinks.topic(given.bootstrap_servers, given.output_topic)]
    if given.print_amounts:
        outputs.append(sinks.console_amounts())
    start_topic_job(read_topic_stream(spark, given.bootstrap_servers, given.input_topic), given.work, outputs).await_end()


if __name__ == "__main__":
    main()
