"""The card index between any source and any sink that speak Spark's Python data source interface.

A source says how far it can be read, and Spark keeps in the checkpoint how far
it was read; a sink makes a whole step visible at once, or none of it.  So a
step that fails is run again without losing or repeating records.

``StepFolder`` and ``StepRecords`` are such a source and sink over folders that
all executors reach.  Others need only the same methods.
"""

from __future__ import annotations

import json
import os
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceStreamArrowWriter, DataSourceStreamReader, InputPartition, WriterCommitMessage,
)

from cardwindows.config import DEFAULT_SPEC, LANDED_SCHEMA, TOTAL_TYPE, IndexSpec
from cardwindows.operators.index import sparse_feed
from cardwindows.streaming import job

# The landed transaction columns as Arrow has them.
LANDED_ARROW = pa.schema(
    [
        ("ingest_seq", pa.int64()), ("load_id", pa.int64()), ("txn_no", pa.string()), ("channel", pa.int8()), ("pan", pa.string()),
        ("account_id", pa.int64()), ("amount", pa.decimal128(18, 2)), ("txn_ts", pa.timestamp("us", tz="UTC")),
    ]
)

# Executors need not have this package: its connectors travel with the query.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


@dataclass
class StepFile(InputPartition):
    """One file of a step."""

    path: str


class StepFolderReader(DataSourceStreamReader):
    """Reads the steps that have landed in a folder; the offset is their number."""

    def __init__(self, path: str):
        self.path = path

    def _steps(self) -> list[str]:
        system, base = _store(self.path)
        landed = [x.path for x in system.get_file_info(fs.FileSelector(base)) if x.type == fs.FileType.Directory]
        return sorted(landed, key=lambda name: int(os.path.basename(name).removeprefix("arrival-")))

    def initialOffset(self) -> dict:
        return {"steps": 0}

    def latestOffset(self) -> dict:
        return {"steps": len(self._steps())}

    def partitions(self, start: dict, end: dict) -> list[StepFile]:
        system, _ = _store(self.path)
        files = [x.path for step in self._steps()[start["steps"] : end["steps"]] for x in system.get_file_info(fs.FileSelector(step))]
        return [StepFile(name) for name in files if name.endswith(".parquet")]

    def read(self, partition: StepFile) -> Iterator[pa.RecordBatch]:
        system, _ = _store(self.path)
        with system.open_input_file(partition.path) as source:
            for batch in pq.ParquetFile(source).iter_batches(columns=LANDED_ARROW.names):
                yield from pa.Table.from_batches([batch]).select(LANDED_ARROW.names).cast(LANDED_ARROW).to_batches()


class StepFolder(DataSource):
    """Landed transactions, step by step, from the folders ``arrival-<number>`` in ``path``."""

    @classmethod
    def name(cls) -> str:
        return "transaction_steps"

    def schema(self):
        return LANDED_SCHEMA

    def streamReader(self, schema) -> StepFolderReader:
        return StepFolderReader(self.options["path"])


@dataclass
class WrittenFile(WriterCommitMessage):
    """The file a task wrote, if it had rows."""

    name: str | None


class StepWriter(DataSourceStreamArrowWriter):
    """Writes the files of a step, then one list of them that makes them visible together."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        system, base = _store(self.path)
        name, writer = f"{uuid.uuid4().hex}.parquet", None
        for batch in iterator:
            if writer is None and len(batch):
                system.create_dir(f"{base}/records", recursive=True)
                writer = pq.ParquetWriter(f"{base}/records/{name}", batch.schema, filesystem=system)
            if len(batch):
                writer.write_batch(batch)
        if writer is None:
            return WrittenFile(None)
        writer.close()
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None], batchId: int | str) -> None:
        """List the step's files; a step that is committed again replaces its list."""
        system, base = _store(self.path)
        system.create_dir(f"{base}/steps", recursive=True)
        begun = f"{base}/steps/_{uuid.uuid4().hex}"
        with system.open_output_stream(begun) as out:
            out.write(json.dumps({"files": [m.name for m in messages if m and m.name]}).encode())
        system.move(begun, f"{base}/steps/{batchId}.json")

    def abort(self, messages: list[WrittenFile | None], batchId: int | str) -> None:
        """Remove what the tasks of a failed step wrote; none of it was ever listed."""
        system, base = _store(self.path)
        for written in messages:
            if written and written.name:
                system.delete_file(f"{base}/records/{written.name}")


class NamedStepWriter(DataSourceArrowWriter):
    """The same for a batch: it is one step with a name."""

    def __init__(self, steps: StepWriter, step: str):
        self.steps, self.step = steps, step

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        return self.steps.write(iterator)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        self.steps.commit(messages, self.step)

    def abort(self, messages: list[WrittenFile | None]) -> None:
        self.steps.abort(messages, self.step)


class StepRecords(DataSource):
    """Index records in ``path``, visible step by step; a batch names its step in the option ``step``."""

    @classmethod
    def name(cls) -> str:
        return "index_steps"

    def streamWriter(self, schema, overwrite: bool) -> StepWriter:
        return StepWriter(self.options["path"])

    def writer(self, schema, overwrite: bool) -> NamedStepWriter:
        return NamedStepWriter(StepWriter(self.options["path"]), self.options["step"])


def visible_records(spark: SparkSession, path: str, schema) -> DataFrame:
    """The records of all committed steps in a folder that :class:`StepRecords` wrote."""
    listed = spark.read.schema("files array<string>").json(f"{path}/steps").select(F.explode("files")).collect()
    files = [f"{path}/records/{row[0]}" for row in listed]
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def start(txns: DataFrame, sink: str, options: dict[str, str], checkpoint: str, spec: IndexSpec = DEFAULT_SPEC, partitions: int | None = None):
    """Start the index from the stream ``txns`` to the registered sink ``sink``, or resume it from ``checkpoint``.

    Each window gives an amount and a count record when it closes.
    """
    records = sparse_feed(job.index_stream(txns, spec), spec.key).drop("measure")
    writer = records.writeStream.format(sink).options(**options).option("checkpointLocation", checkpoint).outputMode("append")
    with job.query_settings(txns.sparkSession, partitions):
        return writer.start()


def publish_open_windows(spark: SparkSession, sink: str, options: dict[str, str], checkpoint: str, spec: IndexSpec = DEFAULT_SPEC) -> None:
    """When the source has ended and the job is stopped: publish the windows still open, as one more step.

    Done again after a failure, it replaces that step.
    """
    windows = job.open_windows(spark, checkpoint, spec.key).withColumn("txn_amount", F.col("txn_amount").cast(TOTAL_TYPE))
    records = sparse_feed(windows, spec.key).drop("measure")
    records.write.format(sink).options(**options).option("step", "open-windows").mode("append").save()
