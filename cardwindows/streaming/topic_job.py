"""The topic job as two queries under one supervisor: decode each record once, then index what counts.

The first query decodes the transactions topic.  It writes each micro-batch as
three tables under the job's folder: ``transactions`` (valid and in time),
``late`` (valid, but their window had closed before they arrived) and
``dead_letter`` (invalid, with the raw value and the error), and notes in ``log``
how many records of each kind there were and the greatest event time so far.
The second query reads ``transactions`` as a stream and keeps the windows.

A micro-batch is decoded again if the job dies while writing it.  It holds the
same records then, and its tables only appear once they are whole, so nothing is
lost or counted twice.  Stopping the job at any point and starting it on the same
folder goes on where it stopped.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwindows.config import DEFAULT_SPEC, TRANSACTION_SCHEMA, IndexSpec
from cardwindows.functions.timecols import epoch_ms, window_start_ms
from cardwindows.functions.wire import decode_payloads
from cardwindows.operators.arrival import first_reaching
from cardwindows.operators.decode import DECODED_COLUMNS
from cardwindows.session import make_folder, move_folder, path_exists
from cardwindows.streaming import job

LOG_SCHEMA = "batch int, records bigint, invalid bigint, skipped bigint, late bigint, seen_ms bigint"
TABLES = {
    "late": ("partition", "offset", *DECODED_COLUMNS, "lag_ms"),
    "dead_letter": ("partition", "offset", "key", "value", "timestamp", "error"),
    "transactions": ("partition", "offset", *DECODED_COLUMNS),
}
TRANSACTIONS = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), *TRANSACTION_SCHEMA.fields])


@dataclass
class DecodeSink:
    """``foreachBatch`` target of the decoding query."""

    work: str
    spec: IndexSpec = field(default=DEFAULT_SPEC)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = self._seen_before(spark, batch_id)
        ms = epoch_ms("txn_ts")
        closes = window_start_ms(ms, self.spec.window_ms) + self.spec.window_ms + self.spec.delay_ms
        late = F.lit(False) if seen is None else closes <= seen
        table = F.when(F.col("skip"), "skipped").when(F.col("error").isNotNull(), "dead_letter").when(late, "late").otherwise("transactions")
        counts = Observation()
        rows = (
            decode_payloads(batch.select("partition", "offset", "key", "value", "timestamp"))
            .withColumns({"table": table, "lag_ms": F.lit(seen).cast("bigint") - ms})
            .observe(
                counts,
                F.count(F.lit(1)).alias("records"),
                F.count_if(F.col("table") == "dead_letter").alias("invalid"),
                F.count_if(F.col("table") == "skipped").alias("skipped"),
                F.count_if(F.col("table") == "late").alias("late"),
                F.max(ms).alias("newest_ms"),
            )
        )
        # Only invalid records keep their payload.
        raw = {name: F.when(F.col("table") == "dead_letter", F.col(name)) for name in ("key", "value", "timestamp")}
        written = os.path.join(self.work, "writing", f"{batch_id}-{uuid.uuid4().hex[:12]}")
        rows.where("table <> 'skipped'").withColumns(raw).write.partitionBy("table").parquet(written)
        n = counts.get
        newest = max((x for x in (seen, n["newest_ms"]) if x is not None), default=None)
        log = spark.createDataFrame([(batch_id, n["records"], n["invalid"], n["skipped"], n["late"], newest)], LOG_SCHEMA)
        log.write.mode("overwrite").parquet(os.path.join(self.work, "log", f"{batch_id}"))
        for name in TABLES:
            source, target = os.path.join(written, f"table={name}"), os.path.join(self.work, name, f"batch={batch_id}")
            if path_exists(spark, source) and not path_exists(spark, target):
                move_folder(spark, source, target)

    def _seen_before(self, spark: SparkSession, batch_id: int) -> int | None:
        """The greatest valid event time of all earlier micro-batches, in epoch ms."""
        if batch_id == 0:
            return None
        return spark.read.schema(LOG_SCHEMA).parquet(os.path.join(self.work, "log", f"{batch_id - 1}")).first().seen_ms


@dataclass
class TopicJob:
    """A running topic job: await it, stop it, or read its tables while it runs."""

    spark: SparkSession
    work: str
    decoding: object
    indexing: object

    def await_end(self, seconds: float | None = None) -> bool:
        """Wait until the job has ended, at most ``seconds``; returns whether it has.

        If one of its queries fails, the other is stopped and the failure is
        raised here, for the supervisor to report or to start the job again.
        """
        waited = 0.0
        while seconds is None or waited < seconds:
            try:
                ended = [query.awaitTermination(0.25) for query in (self.decoding, self.indexing)]
            except Exception:
                self.stop()
                raise
            if all(ended):
                return True
            waited += 0.5
        return False

    def process_available(self) -> None:
        """Wait until every record that has arrived is decoded and indexed; raises the failure if a query failed."""
        self.decoding.processAllAvailable()
        self.indexing.processAllAvailable()

    def stop(self) -> None:
        """Stop both queries; a job started later on the same folder goes on from here."""
        for query in (self.decoding, self.indexing):
            query.stop()

    def table(self, name: str) -> DataFrame:
        """One of the job's tables: ``transactions``, ``late`` or ``dead_letter``, with the micro-batch of each row."""
        return read_table(self.spark, self.work, name)


def read_table(spark: SparkSession, work: str, name: str) -> DataFrame:
    """A table of the job in ``work`` by name, also while the job is stopped; empty if it has no rows yet."""
    kinds = {f.name: f.dataType.simpleString() for f in TRANSACTIONS.fields} | {
        "key": "binary", "value": "binary", "timestamp": "timestamp", "error": "string", "lag_ms": "bigint",
    }
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in TABLES[name]) + ", batch int"
    path = os.path.join(work, name)
    make_folder(spark, path)
    return spark.read.schema(schema).parquet(path)


def start(records: DataFrame, work: str, sink: job.BatchFn, available_now: bool = False, spec: IndexSpec = DEFAULT_SPEC) -> TopicJob:
    """Start the job over a stream of topic records, or resume it if ``work`` holds an earlier run.

    ``sink`` receives the windows as they close.  With ``available_now`` the job
    reads what has arrived, and has ended when this returns.
    """
    spark = records.sparkSession
    make_folder(spark, os.path.join(work, "transactions"))
    decoding = records.writeStream.foreachBatch(DecodeSink(work, spec)).option("checkpointLocation", os.path.join(work, "decoding_checkpoint"))
    if available_now:
        decoding = decoding.trigger(availableNow=True)
    decoding = decoding.start()
    if available_now:
        decoding.awaitTermination()
    in_time = spark.readStream.schema(TRANSACTIONS).option("recursiveFileLookup", "true").parquet(os.path.join(work, "transactions"))
    indexing = job.start_index_query(job.index_stream(in_time, spec), os.path.join(work, "checkpoint"), sink, available_now=available_now)
    if available_now:
        indexing.awaitTermination()
    return TopicJob(spark, work, decoding, indexing)


def progress(spark: SparkSession, work: str, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per micro-batch: its records by outcome, the watermark after it, and windows published and still open.

    ``published`` counts the card windows that close with the micro-batch and
    ``open`` those that stay open after it, among windows with a transaction that
    counted.  Both follow from the first such transaction of each card window
    and from the micro-batch that closes it.
    """
    log = spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(os.path.join(work, "log"))
    start_ms = window_start_ms(epoch_ms("txn_ts"), spec.window_ms)
    firsts = read_table(spark, work, "transactions").groupBy(spec.key, start_ms.alias("start_ms")).agg(F.min("batch").alias("batch"))
    pairs = firsts.groupBy("start_ms", "batch").agg(F.count(F.lit(1)).alias("pairs"))
    closes = pairs.withColumn("ms", F.col("start_ms") + spec.window_ms + spec.delay_ms)
    seen = log.where("seen_ms IS NOT NULL").select(F.col("seen_ms").alias("ms"), F.col("batch").alias("closing"))
    spans = first_reaching(closes, seen, "closing")
    changes = (
        spans.select(F.inline(F.array(
            F.struct(F.col("batch").alias("at"), F.col("pairs").alias("opened"), F.lit(0).alias("published")),
            F.struct(F.col("closing").alias("at"), F.lit(0).alias("opened"), F.col("pairs").alias("published")),
        )))
        .groupBy("at").agg(F.sum("opened").alias("opened"), F.sum("published").alias("published"))
    )
    upto = Window.orderBy("batch")
    published = F.coalesce("published", F.lit(0))
    return log.join(changes, log["batch"] == F.col("at"), "left").select(
        "batch", "records", "invalid", "skipped", "late",
        F.timestamp_millis(F.col("seen_ms") - spec.delay_ms).alias("watermark"),
        published.alias("published"),
        F.sum(F.coalesce("opened", F.lit(0)) - published).over(upto).alias("open"),
    )
