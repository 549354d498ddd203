"""The batch card index and its record shapes on a golden table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from cardwindows.config import IndexSpec
from cardwindows.operators import index, publish
from helpers import GOLDEN, landed_rows


def _by_key(df, *cols):
    return {(r["pan"], r["ws"]): tuple(r[c] for c in cols) for r in df.withColumn("ws", F.unix_millis("window_start")).collect()}


def test_golden_totals(spark):
    out = _by_key(index.card_index(landed_rows(spark, GOLDEN)), "txn_amount", "txn_count")
    assert out == {
        ("A", 1672358400000): (Decimal("350.00"), 2),
        ("A", 1672617600000): (Decimal("64.50"), 3),
        ("B", 1672358400000): (Decimal("0.30"), 2),
        ("B", 1672876800000): (Decimal("0.00"), 1),
    }


def test_golden_first_arrival(spark):
    out = _by_key(index.first_arrivals(landed_rows(spark, GOLDEN)), "txn_no")
    assert out == {
        ("A", 1672358400000): ("1",),
        ("A", 1672617600000): ("3",),
        ("B", 1672358400000): ("5",),
        ("B", 1672876800000): ("7",),
    }


def test_window_end_is_exclusive(spark):
    rows = landed_rows(spark, GOLDEN)
    tagged = {r["ingest_seq"]: r for r in index.window_assignment(rows).withColumn("ws", F.unix_millis("window_start")).collect()}
    assert tagged[2]["ws"] == 1672358400000  # one ms before the boundary
    assert tagged[3]["ws"] == 1672617600000  # exactly on it: next window
    assert tagged[3]["txn_ms"] == 1672617600000


def test_sums_add_up_and_repartitioning_changes_nothing(spark):
    rows = landed_rows(spark, GOLDEN)
    a = index.card_index(rows).collect()
    b = index.card_index(rows.repartition(7)).collect()
    assert sorted(a) == sorted(b)
    assert sum(r["txn_count"] for r in a) == len(GOLDEN)
    assert sum(r["txn_amount"] for r in a) == sum(Decimal(str(g[6])) for g in GOLDEN)


def test_rows_missing_key_amount_or_time_are_left_out_with_reason(spark):
    rows = landed_rows(
        spark,
        GOLDEN
        + [
            (9, 0, "8", 1, None, 3, 5, 1672536153000),
            (10, 0, "9", 1, "C", 3, None, 1672536153000),
            (11, 0, "10", 1, "C", 3, 5, None),
        ],
    )
    assert index.card_index(rows).agg(F.sum("txn_count")).first()[0] == len(GOLDEN)
    reasons = {r["ingest_seq"]: r["reason"] for r in index.invalid_transactions(rows).collect()}
    assert reasons == {9: "pan is null", 10: "amount is null", 11: "txn_ts is null"}


def test_pan_is_exact_text(spark):
    rows = landed_rows(spark, [(1, 0, "1", 1, "9100", 1, 1, 1672536153000), (2, 0, "2", 1, " 9100", 1, 1, 1672536153000), (3, 0, "3", 1, "９100", 1, 1, 1672536153000)])
    assert index.card_index(rows).count() == 3


def test_account_key(spark):
    out = index.card_index(landed_rows(spark, GOLDEN), IndexSpec(key="account_id")).collect()
    assert {(r["account_id"], r["txn_count"]) for r in out} == {(1, 2), (1, 3), (2, 2), (2, 1)}


def test_sparse_feed_wire_and_text(spark):
    feed = index.sparse_feed(index.card_index(landed_rows(spark, GOLDEN)))
    assert feed.count() == 8
    first = feed.where((F.col("pan") == "A") & (F.unix_millis("window_start") == 1672358400000))
    values = {r["measure"]: r["value"] for r in publish.encode_results(first).collect()}
    assert values == {
        "amount": '{"pan":"A","last24HourTxnAmount":350.00,"last24HourTxnCount":null}',
        "count": '{"pan":"A","last24HourTxnAmount":null,"last24HourTxnCount":2}',
    }
    lines = {r["measure"]: r["line"] for r in publish.result_lines(first).collect()}
    assert lines == {
        "amount": "PanResult{pan='A', last24HourTxnAmount=350.00, last24HourTxnCount=null}",
        "count": "PanResult{pan='A', last24HourTxnAmount=null, last24HourTxnCount=2}",
    }
    alerts = {r["line"] for r in publish.alert_lines(first).collect()}
    assert "testPanResult{pan='A', last24HourTxnAmount=null, last24HourTxnCount=2}" in alerts


def test_index_records_carry_window_headers(spark):
    feed = index.sparse_feed(index.card_index(landed_rows(spark, GOLDEN)))
    recs = publish.with_headers(publish.result_records(feed)).where(F.col("window_start_ms") == 1672358400000).collect()
    r = recs[0]
    assert r["key"] is None and r["topic"] == "indexes"
    assert int(r["timestamp"].timestamp() * 1000) == 1672358400000 + 259200000 - 1
    assert {h["key"]: bytes(h["value"]).decode() for h in r["headers"]} == {
        "window_start_ms": "1672358400000",
        "window_end_ms": "1672617600000",
    }


def test_window_totals_equal_summing_the_card_index(spark):
    idx = index.card_index(landed_rows(spark, GOLDEN))
    totals = {r["window_start"]: (r["cards"], r["txn_amount"], r["txn_count"]) for r in index.window_totals(idx).collect()}
    assert len(totals) == 3
    assert sum(v[2] for v in totals.values()) == len(GOLDEN)


def test_events_index_matches_published_counts(spark, small_dir):
    from cardwindows.plans import landed

    out = landed.events_card_index(spark, small_dir)
    row = out.agg(F.count(F.lit(1)), F.sum("txn_count"), F.sum("txn_amount")).first()
    assert tuple(row) == (164, 1000, Decimal("50050.19"))
    assert out.select(F.min("window_start")).first()[0].isoformat().startswith("2023-12-31")


def test_any_table_with_transaction_columns_feeds_the_index(spark):
    from cardwindows.sources.tables import as_transactions

    raw = spark.createDataFrame(
        [("7", 2, "A", 5, "12.5", "2023-01-01 01:22:33", 99)],
        "txn_no string, channel int, pan string, account_id long, amount string, txn_ts string, seq long",
    )
    txns = as_transactions(raw, extra=("seq",))
    assert [f.simpleString() for f in txns.schema.fields] == [
        "seq:bigint", "txn_no:string", "channel:tinyint", "pan:string", "account_id:bigint",
        "amount:decimal(18,2)", "txn_ts:timestamp",
    ]
    assert index.card_index(txns).first()["txn_amount"] == Decimal("12.50")
