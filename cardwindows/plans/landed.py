"""Batch jobs over a landed transaction table (``card_txns``) and the shared events table.

Every job takes the Spark session and the folder that holds the tables, and
returns a DataFrame; nothing runs until an action.  Each reads its table with
only the columns it needs, so the Parquet scan prunes columns and pushes its
null filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwindows.config import DEFAULT_SPEC, IndexSpec
from cardwindows.operators import cleaning, ids, index, linked_cards, publish, trailing
from cardwindows.sources.tables import events_as_transactions as map_events
from cardwindows.sources.kafka import write_records, write_records_to_folder
from cardwindows.sources.tables import read_landed, table_path

TXNS = "card_txns"


def landed(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, table_path(folder, TXNS))


def transactions_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The landed table in the fixed transaction schema, every row and value as stored."""
    return landed(spark, folder)


def transactions_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The landed transactions without resent copies, conflicting resends flagged."""
    return cleaning.without_copies(landed(spark, folder))


def write_clean_transactions(spark: SparkSession, folder: str, out: str) -> None:
    """Write the transactions without resent copies as a new transaction table."""
    transactions_dedupe(spark, folder).write.mode("errorifexists").parquet(out)


def card_index_batch(spark: SparkSession, folder: str, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Per-card totals for every 3-day window, all windows flushed: the finite-source index."""
    return index.card_index(landed(spark, folder), spec)


def card_index_rejects(spark: SparkSession, folder: str, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """The rows the batch index leaves out, each with its reason."""
    return index.invalid_transactions(landed(spark, folder), spec.key)


def write_card_index(spark: SparkSession, folder: str, index_path: str, rejects_path: str, mode: str = "errorifexists") -> None:
    """Write the batch index as a table and its rejected rows, with reasons, beside it."""
    card_index_batch(spark, folder).write.mode(mode).parquet(index_path)
    card_index_rejects(spark, folder).write.mode(mode).parquet(rejects_path)


def account_window_index(spark: SparkSession, folder: str) -> DataFrame:
    """The same 3-day index keyed by account: cards of one account add up."""
    return index.card_index(landed(spark, folder), IndexSpec(key="account_id"))


def linked_cards_index(spark: SparkSession, folder: str) -> DataFrame:
    """The same 3-day index over all cards that belong together through shared accounts."""
    return linked_cards.linked_cards_index(landed(spark, folder))


def window_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction's epoch ms and the bounds of its 3-day window."""
    return index.window_assignment(landed(spark, folder))


def window_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Amount records: each card's exact total per window, count null."""
    return index.amount_records(card_index_batch(spark, folder))


def window_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count records: each card's row count per window, amount null."""
    return index.count_records(card_index_batch(spark, folder))


def window_first_txn(spark: SparkSession, folder: str) -> DataFrame:
    """The first transaction to arrive in each card window."""
    return index.first_arrivals(landed(spark, folder))


def window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per window over all cards; adds up to the card index."""
    return index.window_totals(card_index_batch(spark, folder))


def index_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Amount and count records as one feed, two per card and window."""
    return index.sparse_feed(card_index_batch(spark, folder))


def index_encode(spark: SparkSession, folder: str) -> DataFrame:
    """The feed as JSON wire results with an explicit null for the absent measure."""
    return publish.encode_results(index_feed(spark, folder))


def index_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The feed as text lines, the absent measure printed as null."""
    return publish.result_lines(index_feed(spark, folder))


def index_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The feed as keyless records for the indexes topic, window bounds as headers."""
    return publish.result_records(index_feed(spark, folder))


def transactions_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed row as the six-field JSON payload."""
    return publish.encode_transactions(landed(spark, folder))


def transactions_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed row as a record for the transactions topic, keyed by card."""
    return publish.transaction_records(landed(spark, folder))


def sliding_day_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per card, totals over 24-hour windows sliding every hour."""
    return trailing.sliding_index(landed(spark, folder))


def trailing_day_per_txn(spark: SparkSession, folder: str) -> DataFrame:
    """For every valid transaction, its card's totals over the 24 hours ending at it."""
    return trailing.trailing_totals(landed(spark, folder))


def assign_txn_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A time-ordered 64-bit ID for every landed row."""
    return ids.assign_ids(landed(spark, folder)).select("ingest_seq", "txn_id")


def events_as_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The shared events table mapped onto the transaction schema."""
    return map_events(spark.read.parquet(table_path(folder, "events")))


def events_card_index(spark: SparkSession, folder: str) -> DataFrame:
    """The batch card index over the events table mapped to transactions."""
    return index.card_index(events_as_transactions(spark, folder))



def write_transactions_topic(spark: SparkSession, folder: str, out: str, bootstrap_servers: str | None = None) -> None:
    """Publish the landed rows to the transactions topic, or to a folder of records.

    To a topic, each key's records come from one task in ``ingest_seq``
    order, so its partition receives them in order, with the event time as
    a header; every replica
    acknowledges each write and nothing is retried.  To a folder, records
    are range-partitioned by (key, ingest_seq), so a hot card is spread over
    several files that read back in order.
    """
    records = transactions_publish(spark, folder)
    if bootstrap_servers:
        write_records(publish.with_event_time(publish.ordered_by_key(records)).select("key", "value", "headers"), bootstrap_servers, out)
    else:
        write_records_to_folder(publish.ranged_by_key(records), out, mode="errorifexists")


def write_index_records(records: DataFrame, out: str, bootstrap_servers: str | None = None) -> None:
    """Write index records, window bounds as headers, to the topic ``out`` or to a folder of that name."""
    records = publish.with_headers(records)
    if bootstrap_servers:
        write_records(records.select("key", "value", "headers"), bootstrap_servers, out)
    else:
        write_records_to_folder(records, out, mode="errorifexists")


def write_indexes_topic(spark: SparkSession, folder: str, out: str, bootstrap_servers: str | None = None) -> None:
    """Publish the index feed to the indexes topic, or to a folder."""
    write_index_records(index_publish(spark, folder), out, bootstrap_servers)
