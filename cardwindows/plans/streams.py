"""Streaming index jobs, and their audits, over a landed table and the transactions topic.

The jobs over ``card_txns`` run the Structured Streaming index with the
loads arriving in order (see :func:`replay_table`) and return what the stream
emitted.  Work folders (staged loads, checkpoint, output, logs) go under
the session's ``spark.checkpoint.dir``.

The audits (late rows, reconciliation) evaluate the same arrival rules as a
single batch job, which scales with the table rather than with the number
of loads.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwindows.config import DEFAULT_SPEC, TOTAL_TYPE, IndexSpec
from cardwindows.functions.wire import decode_payloads, result_json
from cardwindows.operators import arrival, feed, index, publish
from cardwindows.plans.landed import landed, write_index_records
from cardwindows.operators.partition_watermarks import MICRO_BATCHES, with_progress_step
from cardwindows.session import make_folder, run_folder
from cardwindows.sources.tables import read_records, stream_landed, stream_records, table_path
from cardwindows.streaming import connectors, job, rescale, sinks, topic_job

log = logging.getLogger(__name__)

WIDE_SCHEMA = T.StructType(
    [
        T.StructField("pan", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("txn_amount", TOTAL_TYPE),
        T.StructField("txn_count", T.LongType()),
    ]
)
FIRST_SCHEMA = T.StructType(
    [
        T.StructField("first_seq", T.LongType()),
        T.StructField("txn_no", T.StringType()),
        T.StructField("txn_ts", T.TimestampType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("channel", T.ByteType()),
    ]
)
HOUR_MS = 3_600_000
STUDIED_DELAYS_MS = (DEFAULT_SPEC.delay_ms, HOUR_MS, 6 * HOUR_MS, 24 * HOUR_MS, 72 * HOUR_MS, 240 * HOUR_MS)
PROGRESS_SCHEMA = (
    "batch int, records bigint, invalid bigint, skipped bigint, late bigint, watermark timestamp, published bigint, open bigint"
)
WIDE_FIRST_SCHEMA = T.StructType([*WIDE_SCHEMA.fields, T.StructField("first", FIRST_SCHEMA)])


def replay_table(
    spark: SparkSession,
    folder: str,
    name: str,
    first_by: str | None = None,
    record_sinks: list | None = None,
    stop_after_load: int | None = None,
    spec: IndexSpec = DEFAULT_SPEC,
) -> job.ReplayResult:
    """Run the index stream over ``card_txns`` in the order of its loads, in a fresh work folder.

    Loads that meet the same closed windows arrive together (see
    :func:`cardwindows.streaming.job.stage_steps`), which gives the same rows
    as load by load.  With ``stop_after_load`` the stream stops after that load
    and a second run resumes from the checkpoint with the remaining ones.
    """
    work = run_folder(spark, name)
    staged = job.stage_steps(landed(spark, folder), work, spec, stop_after_load)
    table = spark.read.parquet(staged)
    steps = job.load_ids(table, "arrival")
    fed = table.where(index.valid_condition(spec.key)).count()
    parts = job.state_partitions_for(spark, fed)
    before, after = [s for s in steps if s < job.RESUMED], [s for s in steps if s >= job.RESUMED]
    result = job.replay_loads(spark, staged, before, work, spec, first_by, record_sinks, partitions=parts)
    if after:
        result = job.replay_loads(spark, staged, after, work, spec, first_by, record_sinks, result=result, partitions=parts)
    result.rows_dropped_exact = job.rows_dropped_exactly(spark, result, fed, WIDE_FIRST_SCHEMA if first_by else WIDE_SCHEMA)
    log.info(
        "%s: %d steps, %d rows fed, %d rows dropped as late (Spark metric %d), output %s",
        name, len(result.loads), fed, result.rows_dropped_exact, result.rows_dropped, result.output,
    )
    return result


def run_landed_stream(
    spark: SparkSession,
    landing_folder: str,
    work: str,
    record_sinks: list | None = None,
    first_by: str | None = None,
    processing_time: str = "1 minute",
    spec: IndexSpec = DEFAULT_SPEC,
):
    """Start the index stream over a landing folder as loads keep arriving; returns the running query.

    New files in ``landing_folder`` become micro-batches; between arrivals the
    query advances its watermark and emits the windows that closed.  Output,
    checkpoint and state live under ``work``.
    """
    sink = job.BatchSink(os.path.join(work, "output"), spec.key, list(record_sinks or []))
    index_df = job.index_stream(stream_landed(spark, landing_folder), spec, first_by)
    return job.start_index_query(index_df, os.path.join(work, "checkpoint"), sink, processing_time=processing_time)


def stream_closed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Wide rows of every window the stream closed, emitted once each."""
    return replay_table(spark, folder, "stream_closed_windows").read(spark, WIDE_SCHEMA)


def stream_open_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windows the stream still holds open after the last load: their partial totals, from the checkpoint state."""
    result = replay_table(spark, folder, "stream_open_windows")
    return job.open_windows(spark, result.checkpoint).select(
        "pan", "window_start", "window_end", F.col("txn_amount").cast(TOTAL_TYPE).alias("txn_amount"), "txn_count"
    )


def card_index_table_stream(spark: SparkSession, folder: str, record_sinks: list | None = None) -> DataFrame:
    """The sparse amount and count records the stream emits for closed windows.

    ``record_sinks`` receive the same records batch by batch as the stream runs.
    """
    result = replay_table(spark, folder, "card_index_table_stream", record_sinks=record_sinks)
    return index.sparse_feed(result.read(spark, WIDE_SCHEMA)).drop("measure")


def card_index_resume(spark: SparkSession, folder: str, stop_after_load: int | None = None) -> DataFrame:
    """The stream stopped after a load and resumed from its checkpoint; equals an uninterrupted run."""
    if stop_after_load is None:
        top = landed(spark, folder).agg(F.max("load_id")).first()[0]
        stop_after_load = int(top or 0) // 2
    return replay_table(spark, folder, "card_index_resume", stop_after_load=stop_after_load).read(spark, WIDE_SCHEMA)


def card_index_rescale(spark: SparkSession, folder: str, partitions: tuple[int, int] = (2, 8)) -> DataFrame:
    """The stream stopped halfway through the loads and continued by a job with more state partitions.

    The second job starts from the first one's open totals and reads only the
    remaining loads.  ``job`` tells which of them closed a window.
    """
    table, work = landed(spark, folder), run_folder(spark, "card_index_rescale")
    half = int(table.agg(F.max("load_id")).first()[0] or 0) // 2
    staged = job.stage_steps(table, work, stop_after_load=half)
    steps = job.load_ids(spark.read.parquet(staged), "arrival")
    before, after = [s for s in steps if s < job.RESUMED], [s for s in steps if s >= job.RESUMED]
    first = job.replay_loads(spark, staged, before, os.path.join(work, "first"), partitions=partitions[0])
    closed = first.read(spark, WIDE_SCHEMA).withColumn("job", F.lit(1))
    second_work = os.path.join(work, "second")
    second, index_of = rescale.take_over(spark, first.checkpoint, second_work, partitions[1]) if before else (None, None)
    second = job.replay_loads(spark, staged, after, second_work, result=second, partitions=partitions[1], index=index_of)
    return closed.unionByName(second.read(spark, WIDE_SCHEMA).withColumn("job", F.lit(2)))


def card_index_connector_job(spark: SparkSession, folder: str, stop_after: int | None = None) -> DataFrame:
    """The index between a source and a sink of the Python data source interface; open windows are published at the end.

    With ``stop_after`` the job is stopped after so many arrivals and started
    again, which changes nothing.
    """
    work = run_folder(spark, "card_index_connector_job")
    staged = job.stage_steps(landed(spark, folder), work)
    table = spark.read.parquet(staged)
    arrivals, checkpoint, sink = (os.path.join(work, name) for name in ("arrivals", "checkpoint", "indexes"))
    make_folder(spark, arrivals)
    spark.dataSource.register(connectors.StepFolder)
    spark.dataSource.register(connectors.StepRecords)
    steps, parts = job.load_ids(table, "arrival"), job.state_partitions_for(spark, table.count())
    txns = spark.readStream.format("transaction_steps").load(arrivals)
    begin = lambda: connectors.start(txns, "index_steps", {"path": sink}, checkpoint, partitions=parts)
    if not steps:
        return spark.createDataFrame([], WIDE_SCHEMA)
    running = begin()
    try:
        for number, step in enumerate(steps):
            if number == stop_after:
                running.stop()
                running = begin()
            job.arrive(spark, staged, arrivals, step)
            running.processAllAvailable()
    finally:
        running.stop()
    connectors.publish_open_windows(spark, "index_steps", {"path": sink}, checkpoint)
    return connectors.visible_records(spark, sink, WIDE_SCHEMA)


def stream_first_txn(spark: SparkSession, folder: str) -> DataFrame:
    """For each window the stream emits, the first counted transaction to arrive, with the totals."""
    result = replay_table(spark, folder, "stream_first_txn", first_by="ingest_seq")
    return index.first_transactions(result.read(spark, WIDE_FIRST_SCHEMA))


def amount_console_lines(spark: SparkSession, folder: str, print_lines: bool = False) -> DataFrame:
    """Text lines of the amount records the stream emits; printed only when ``print_lines``."""
    record_sinks = [sinks.console_amounts()] if print_lines else []
    result = replay_table(spark, folder, "amount_console_lines", record_sinks=record_sinks)
    return publish.amount_lines(index.sparse_feed(result.read(spark, WIDE_SCHEMA)))


def alert_log_lines(spark: SparkSession, folder: str, log_folder: str | None = None) -> DataFrame:
    """Every emitted record's alert line; appended to ``log_folder`` only when one is given."""
    record_sinks = [sinks.alert_log(log_folder)] if log_folder else []
    result = replay_table(spark, folder, "alert_log_lines", record_sinks=record_sinks)
    return publish.alert_lines(index.sparse_feed(result.read(spark, WIDE_SCHEMA)))


def late_txn_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions the stream drops as late, with their lag behind the watermark."""
    return arrival.late_rows(arrival.classify_arrivals(landed(spark, folder)))


def late_correction_feed(spark: SparkSession, folder: str) -> DataFrame:
    """New totals of closed windows, each time a load brings late transactions for them."""
    return arrival.late_corrections(arrival.classify_arrivals(landed(spark, folder)))


def write_late_corrections(spark: SparkSession, folder: str, out: str, bootstrap_servers: str | None = None) -> None:
    """Publish every correction as an amount and a count record, to the indexes topic or to a folder.

    The load that caused it is its version, which tells readers the latest one.
    """
    corrections = late_correction_feed(spark, folder).withColumnRenamed("load_id", "version")
    write_index_records(publish.result_records(index.sparse_feed(corrections, keep=("version",))), out, bootstrap_servers)


def versioned_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every publication of every card window as an amount and a count record with its version."""
    published = arrival.publications(arrival.classify_arrivals(landed(spark, folder)))
    return publish.result_records(index.sparse_feed(published, keep=("version",)))


def write_versioned_feed(spark: SparkSession, folder: str, out: str, bootstrap_servers: str | None = None) -> None:
    """Publish the versioned records to the topic ``out``, or to a folder of that name; versions travel as headers."""
    write_index_records(versioned_records(spark, folder), out, bootstrap_servers)


def index_versioned_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The versioned records as a reader sees them: the latest totals of each card window, without conflicts."""
    return feed.latest_versions(publish.with_headers(versioned_records(spark, folder)))


def lateness_delay_study(spark: SparkSession, folder: str, delays_ms: tuple[int, ...] = STUDIED_DELAYS_MS) -> DataFrame:
    """Transactions and money that the stream would lose to lateness, for each of several allowed delays."""
    return arrival.losses_by_delay(arrival.classify_arrivals(landed(spark, folder)), delays_ms)


def stream_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per window: rows read against rows the stream counted, and whether it closed."""
    return arrival.reconciliation(arrival.classify_arrivals(landed(spark, folder)))


def stream_rule_index(spark: SparkSession, folder: str) -> DataFrame:
    """What the stream emits, computed in one batch pass from the arrival rules."""
    return arrival.closed_index(arrival.classify_arrivals(landed(spark, folder)))


def topic_index_stream(records: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """The index stream over Kafka-shaped records: decode, keep valid payloads, aggregate."""
    decoded = decode_payloads(records.select("partition", "offset", "value"))
    valid = decoded.where(F.col("error").isNull() & ~F.col("skip"))
    return job.index_stream(valid, spec)


def start_topic_job(records: DataFrame, work: str, record_sinks: list | None = None) -> topic_job.TopicJob:
    """Start the topic job, or resume it from ``work``, and hand back the running job.

    ``records`` is a stream of topic records, from
    :func:`cardwindows.sources.kafka.read_topic_stream` or from record files.
    Closed windows go to ``record_sinks`` as amount and count records.
    """
    sink = job.BatchSink(os.path.join(work, "output"), "pan", list(record_sinks or []))
    return topic_job.start(records, work, sink)


def run_topic_job(spark: SparkSession, records: DataFrame, work: str, record_sinks: list | None = None) -> job.ReplayResult:
    """Run the topic job over what has arrived, and return where its output is and how many rows came late."""
    result = job.ReplayResult(output=os.path.join(work, "output"), checkpoint=os.path.join(work, "checkpoint"), loads=[])
    done = topic_job.start(records, work, job.BatchSink(result.output, "pan", list(record_sinks or [])), available_now=True)
    result.rows_dropped = result.rows_dropped_exact = done.table("late").count()
    result.batches = len(done.decoding.recentProgress)
    return result


def topic_job_progress(spark: SparkSession, folder: str, micro_batches: int = MICRO_BATCHES, stop_after: int | None = None) -> DataFrame:
    """Run the topic job over the topic in ``micro_batches`` arrivals, and report its progress after each.

    Each arrival has the same share of every partition's offsets; one without
    records has a row all the same.  With ``stop_after`` the job is stopped after
    so many arrivals and started again, which changes nothing.
    """
    work = run_folder(spark, "topic_job_progress")
    records = read_records(spark, table_path(folder, "txn_messages"))
    staged, arrivals = os.path.join(work, "staged"), os.path.join(work, "arrivals")
    with_progress_step(records, micro_batches, "arrival").write.partitionBy("arrival").parquet(staged)
    steps = job.load_ids(spark.read.parquet(staged), "arrival")
    make_folder(spark, arrivals)
    stream = stream_records(spark, arrivals, recursiveFileLookup="true")
    running = start_topic_job(stream, os.path.join(work, "job"))
    try:
        for number, step in enumerate(steps):
            if number == stop_after:
                running.stop()
                running = start_topic_job(stream, os.path.join(work, "job"))
            job.arrive(spark, staged, arrivals, step)
            running.decoding.processAllAvailable()
        running.process_available()
    finally:
        running.stop()
    if not steps:
        return spark.createDataFrame([], PROGRESS_SCHEMA)
    found = topic_job.progress(spark, os.path.join(work, "job")).withColumnRenamed("batch", "number")
    arrived = spark.createDataFrame(list(enumerate(steps)), "number int, batch int").join(F.broadcast(found), "number")
    upto = Window.orderBy("batch")
    counts = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("records", "invalid", "skipped", "late")]
    return spark.range(micro_batches).select(F.col("id").cast("int").alias("batch")).join(arrived, "batch", "left").select(
        "batch",
        *counts,
        F.last("watermark", ignorenulls=True).over(upto).alias("watermark"),
        F.coalesce("published", F.lit(0)).cast("bigint").alias("published"),
        F.coalesce(F.last("open", ignorenulls=True).over(upto), F.lit(0)).cast("bigint").alias("open"),
    )


def card_index_topic_job(spark: SparkSession, folder: str, print_amounts: bool = False) -> DataFrame:
    """The main job over the transactions topic (as record files): sparse records with their JSON.

    Publishes to an indexes folder with window headers, diverts invalid
    payloads to a dead-letter folder, and prints amount lines only when asked.
    """
    work = run_folder(spark, "card_index_topic_job")
    records = stream_records(spark, folder, "txn_messages.parquet")
    record_sinks = [sinks.topic_folder(os.path.join(work, "indexes"))]
    if print_amounts:
        record_sinks.append(sinks.console_amounts())
    result = run_topic_job(spark, records, work, record_sinks)
    records = index.sparse_feed(result.read(spark, WIDE_SCHEMA)).drop("measure")
    return records.withColumn("value", result_json())
