"""The card index as a Structured Streaming query.

``index_stream`` is the whole dataflow: watermark on event time, group by
key and tumbling window, exact sum and count in one stateful aggregate, in
append mode so each window is emitted once, when the watermark passes its
end plus the allowed disorder, and its state is freed.  Rows for windows that
have already closed are dropped by the aggregate and reported as
``numRowsDroppedByWatermark``.

Results go through ``foreachBatch`` to a :class:`BatchSink`, which writes each
micro-batch to an output folder under the batch id (a retried batch
overwrites its own folder, so the folder holds each window once) and hands
the sparse records to any sinks the caller adds: a topic, the console, the
alert log.  Window state and progress live in the checkpoint folder, so a
stopped query resumes with its open windows intact.

Late rows are dropped against the current micro-batch's watermark (see
:func:`query_settings`), so with one arrival per micro-batch a row meets the
greatest event time of all earlier arrivals, whether arrivals come hours
apart or back to back.  :func:`replay_loads` reproduces a landed table's
arrivals that way, one load per micro-batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwindows.config import DEFAULT_SPEC, LANDED_SCHEMA, IndexSpec
from cardwindows.operators.arrival import BROADCAST_LOADS, load_watermarks
from cardwindows.operators.index import card_index, sparse_feed, valid_condition
from cardwindows.session import move_folder, path_exists

BatchFn = Callable[[DataFrame, int], None]

# Steps of a staged table from this number on arrive after the stream was stopped.
RESUMED = 1 << 40


def index_stream(txns: DataFrame, spec: IndexSpec = DEFAULT_SPEC, first_by: str | None = None) -> DataFrame:
    """The streaming wide index: one row per key and window once the window closes."""
    return card_index(txns.withWatermark("txn_ts", spec.delay), spec, first_by)


@dataclass
class BatchSink:
    """``foreachBatch`` target: writes each micro-batch under its id and feeds extra sinks.

    The micro-batch is computed once, into ``output/batch=<id>``; a retried
    batch overwrites its own folder.  ``record_sinks`` then receive the sparse
    records (two per key and window) read back from that folder, so the
    stateful plan never runs twice.
    """

    output: str
    key: str = "pan"
    record_sinks: list[BatchFn] = field(default_factory=list)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(self.output, f"batch={batch_id}")
        batch.write.mode("overwrite").parquet(path)
        if self.record_sinks:
            written = batch.sparkSession.read.parquet(path)
            if "first" in written.columns:
                written = written.drop("first")
            records = sparse_feed(written, self.key)
            for sink in self.record_sinks:
                sink(records, batch_id)


def start_index_query(
    index: DataFrame,
    checkpoint: str,
    sink: BatchFn,
    query_name: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    partitions: int | None = None,
    no_data_batches: bool = True,
):
    """Start the append-mode index query writing through ``sink`` with its checkpoint.

    The query starts under :func:`query_settings`: late rows are judged
    against the current micro-batch's watermark.
    """
    writer = index.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(sink)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with query_settings(index.sparkSession, partitions, no_data_batches):
        return writer.start()


def dropped_rows(progress: Iterable[dict]) -> int:
    """Rows the stateful aggregate dropped as late, summed over progress reports."""
    total = 0
    for p in progress:
        for op in p.get("stateOperators", []) or []:
            total += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return total


@dataclass
class ReplayResult:
    """Where a replay wrote its output, and what its stream reported."""

    output: str
    checkpoint: str
    loads: list[int]
    rows_dropped: int = 0
    batches: int = 0
    rows_dropped_exact: int | None = None
    queries: list = field(default_factory=list)

    def read(self, spark: SparkSession, schema) -> DataFrame:
        """Everything the stream emitted; an empty frame of ``schema`` if it emitted nothing."""
        if not path_exists(spark, self.output):
            return spark.createDataFrame([], schema)
        return spark.read.parquet(self.output).select(*schema.fieldNames())


def stage_by_load(landed: DataFrame, folder: str, load: str = "load_id") -> str:
    """Write a landed table partitioned by load, once, so each load can arrive on its own."""
    path = os.path.join(folder, "staged")
    landed.withColumn("arrival", F.col(load)).write.partitionBy("arrival").parquet(path)
    return path


def stage_steps(landed: DataFrame, folder: str, spec: IndexSpec = DEFAULT_SPEC, stop_after_load: int | None = None) -> str:
    """Write a landed table once, partitioned by the steps in which it can arrive at the stream.

    Which rows of a load are late depends only on the windows that had closed
    before it.  Loads in a row that meet the same closed windows can therefore
    arrive together without changing any result, and there are no more steps
    than windows, however many loads there are.  With ``stop_after_load`` the
    steps after that load are numbered from ``RESUMED`` on.
    """
    valid = landed.where(valid_condition(spec.key)).withColumn("ms", F.unix_millis("txn_ts"))
    closed = F.floor((F.col("wm_ms") - spec.delay_ms) / spec.window_ms)
    # One row per load.  Loads without valid rows may come at any step.
    marks = load_watermarks(valid).select(F.col("load_id").alias("marked"), closed.alias("closed"))
    if marks.count() <= BROADCAST_LOADS:
        marks = F.broadcast(marks)
    step = F.coalesce("closed", F.lit(-RESUMED // 4))
    if stop_after_load is not None:
        step = step + F.when(F.col("load_id") > stop_after_load, F.lit(RESUMED + RESUMED // 2)).otherwise(0)
    staged = landed.join(marks, landed["load_id"] == F.col("marked"), "left").withColumn("arrival", step.cast("bigint"))
    path = os.path.join(folder, "staged")
    staged.drop("marked", "closed").write.partitionBy("arrival").parquet(path)
    return path


def load_ids(staged: DataFrame, load: str = "load_id") -> list[int]:
    """The distinct load ids (or steps: ``arrival``) of a staged table, in arrival order, one small row each."""
    return [r[0] for r in staged.select(load).distinct().orderBy(load).collect()]


def arrive(spark: SparkSession, staged_path: str, arrivals: str, step: int) -> None:
    """Land one staged load or step in the stream's input folder, as the upstream decoder would.

    Its files move there together, so a polling stream never sees half of it.
    """
    move_folder(spark, os.path.join(staged_path, f"arrival={step}"), os.path.join(arrivals, f"arrival-{step}"))


def stream_arrivals(spark: SparkSession, arrivals: str) -> DataFrame:
    """The stream over the input folder: new load folders become new micro-batches."""
    return spark.readStream.schema(LANDED_SCHEMA).option("recursiveFileLookup", "true").parquet(arrivals)


@contextmanager
def query_settings(spark: SparkSession, partitions: int | None = None, no_data_batches: bool = True):
    """Session settings a query takes at start (its session is cloned then).

    * late rows are dropped against the current micro-batch's watermark, the
      greatest event time of all earlier micro-batches less the allowed
      disorder (Spark's default uses the previous micro-batch's watermark,
      which lags one arrival when micro-batches run back to back); this
      allows one stateful operator per query, which is all the index needs;
    * ``partitions`` state partitions for a new checkpoint (kept for good);
    * whether a watermark change alone triggers a micro-batch.
    """
    settings = {
        "spark.sql.streaming.statefulOperator.allowMultiple": "false",
        "spark.sql.streaming.noDataMicroBatches.enabled": str(no_data_batches).lower(),
    }
    if partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def state_partitions_for(spark: SparkSession, rows: int, rows_per_partition: int = 250_000) -> int:
    """State partitions for a stream over ``rows`` rows: one per ``rows_per_partition``, at least 2,
    at most the session's shuffle partitions."""
    cap = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(2, min(cap, -(-rows // rows_per_partition)))


def replay_loads(
    spark: SparkSession,
    staged_path: str,
    loads: list[int],
    work: str,
    spec: IndexSpec = DEFAULT_SPEC,
    first_by: str | None = None,
    record_sinks: list[BatchFn] | None = None,
    result: ReplayResult | None = None,
    partitions: int | None = None,
    index: Callable[[], DataFrame] | None = None,
) -> ReplayResult:
    """Feed ``loads`` (or steps) to the index stream, one micro-batch each, then flush closed windows.

    One query runs while the loads land one at a time; each is processed
    before the next lands, so every
    micro-batch holds exactly one load and drops the rows whose window closed
    before it arrived.  The last load arrives in an ``availableNow`` run
    whose trailing micro-batch advances the watermark to the greatest event
    time seen, emitting every window it closes.  State,
    watermark and output live in the checkpoint, so calling this again with
    later loads resumes the stream.  ``partitions`` sets the state
    partitions of a new checkpoint.  ``index`` gives the index stream over
    ``work/arrivals``, if it is another than :func:`index_stream`.
    """
    arrivals = os.path.join(work, "arrivals")
    index = index or (lambda: index_stream(stream_arrivals(spark, arrivals), spec, first_by))
    result = result or ReplayResult(
        output=os.path.join(work, "output"), checkpoint=os.path.join(work, "checkpoint"), loads=[]
    )
    if not loads:
        return result
    sink = BatchSink(result.output, spec.key, list(record_sinks or []))
    progress: list[dict] = []
    if len(loads) > 1:
        # The file source needs its folder to exist before the query starts.
        arrive(spark, staged_path, arrivals, loads[0])
        query = start_index_query(
            index(), result.checkpoint, sink, processing_time="0 seconds", partitions=partitions, no_data_batches=False
        )
        try:
            query.processAllAvailable()
            for load_id in loads[1:-1]:
                arrive(spark, staged_path, arrivals, load_id)
                query.processAllAvailable()
            progress += json_progress(query)
        finally:
            query.stop()
    # The last load arrives in an availableNow run, whose trailing
    # watermark-only micro-batch emits every window the loads closed.
    arrive(spark, staged_path, arrivals, loads[-1])
    last = start_index_query(index(), result.checkpoint, sink, available_now=True, partitions=partitions)
    last.awaitTermination()
    progress += json_progress(last)
    result.rows_dropped += dropped_rows(progress)
    result.batches += len(progress)
    result.loads.extend(loads)
    return result


def json_progress(query) -> list[dict]:
    """Progress reports of a query as plain dictionaries."""
    return [p if isinstance(p, dict) else p.jsonValue() for p in query.recentProgress]


def open_windows(spark: SparkSession, checkpoint: str, key: str = "pan") -> DataFrame:
    """Windows still open in a stopped query's state: key, window and the partial totals so far.

    Read with Spark's state data source from the checkpoint folder.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(
        F.col(f"key.{key}").alias(key),
        F.col("key.window.start").alias("window_start"),
        F.col("key.window.end").alias("window_end"),
        F.col("value.sum").alias("txn_amount"),
        F.col("value.count").alias("txn_count"),
    )


def rows_dropped_exactly(spark: SparkSession, result: ReplayResult, rows_fed: int, schema: T.StructType) -> int:
    """Rows the stream dropped as late: rows fed minus rows in emitted and in still-open windows.

    Spark's own metric counts late rows after the partial aggregate, so
    several late rows of one window in one task count once; this count is
    per row.
    """
    emitted = result.read(spark, schema).agg(F.sum("txn_count")).first()[0] or 0
    still_open = open_windows(spark, result.checkpoint).agg(F.sum("txn_count")).first()[0] or 0
    return rows_fed - emitted - still_open
