"""Record sinks the index stream can feed, each one opt-in.

Each sink is a function of (sparse records of one micro-batch, batch id),
called from :class:`cardwindows.streaming.job.BatchSink`.  Sinks that write
files write under the batch id, so a retried micro-batch replaces its own
output instead of adding a second copy.  Console and log sinks carry full
card numbers, so they are only built when the caller asks for them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from cardwindows.config import ALERT_PREFIX, INDEXES_TOPIC
from cardwindows.operators.publish import alert_lines, amount_lines, result_records, with_headers
from cardwindows.sources.kafka import write_records
from cardwindows.streaming.job import BatchFn


def console_amounts(printer=print) -> BatchFn:
    """Print the amount records' text lines, untruncated, one per line.

    Lines are pulled partition by partition (``toLocalIterator``), never
    collected at once.
    """

    def sink(records: DataFrame, batch_id: int) -> None:
        for row in amount_lines(records).select("line").toLocalIterator():
            printer(row.line)

    return sink


def alert_log(folder: str, prefix: str = ALERT_PREFIX) -> BatchFn:
    """Append every record's text line, behind ``prefix``, to a log folder; no rule or threshold."""

    def sink(records: DataFrame, batch_id: int) -> None:
        lines = alert_lines(records, prefix).select("line")
        lines.write.mode("overwrite").text(os.path.join(folder, f"batch={batch_id}"))

    return sink


def topic_folder(folder: str) -> BatchFn:
    """Write the records as indexes-topic records (no key, window bounds as headers) to a folder."""

    def sink(records: DataFrame, batch_id: int) -> None:
        out = with_headers(result_records(records))
        out.write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))

    return sink


def topic(bootstrap_servers: str, name: str = INDEXES_TOPIC) -> BatchFn:
    """Publish the records to the indexes topic, at least once, window bounds as headers."""

    def sink(records: DataFrame, batch_id: int) -> None:
        out = with_headers(result_records(records)).select("key", "value", "headers")
        write_records(out, bootstrap_servers, name)

    return sink

