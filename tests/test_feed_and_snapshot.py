"""Reading the index topic back and maintaining the stored snapshot, on built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardwindows.config import KAFKA_SCHEMA, SNAPSHOT_SCHEMA
from cardwindows.operators import feed, index, publish, snapshot

W = 259_200_000
END = 1672617600000


def _ts(ms):
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)


def _records(spark, items):
    rows = [(None, v.encode(), "indexes", p, o, _ts(END - 1), 0) for p, o, v in items]
    return spark.createDataFrame(rows, KAFKA_SCHEMA)


def test_redeliveries_collapse_and_conflicts_are_flagged(spark):
    items = [
        (0, 0, '{"pan":"A","last24HourTxnAmount":350,"last24HourTxnCount":null}'),
        (1, 5, '{"pan":"A","last24HourTxnAmount":350.00,"last24HourTxnCount":null}'),
        (0, 1, '{"pan":"A","last24HourTxnAmount":null,"last24HourTxnCount":2}'),
        (0, 9, '{"pan":"A","last24HourTxnAmount":null,"last24HourTxnCount":3}'),
        (1, 2, '{"pan":"B","last24HourTxnAmount":1.5,"last24HourTxnCount":null}'),
    ]
    decoded = feed.decode_results(_records(spark, items))
    starts = {r["window_start"] for r in decoded.select(F.unix_millis("window_start").alias("window_start")).collect()}
    assert starts == {END - W}
    d = {(r["pan"], r["measure"]): (r["deliveries"], r["conflict"], r["txn_amount"], r["txn_count"]) for r in feed.dedupe_results(decoded).collect()}
    assert d == {
        ("A", "amount"): (2, False, Decimal("350.00"), None),
        ("A", "count"): (2, True, None, None),
        ("B", "amount"): (1, False, Decimal("1.50"), None),
    }
    wide = {r["pan"]: (r["txn_amount"], r["txn_count"], r["complete"]) for r in feed.results_to_wide(decoded).collect()}
    assert wide == {"A": (Decimal("350.00"), None, False), "B": (Decimal("1.50"), None, False)}


def test_published_records_read_back_with_their_window_whatever_the_record_time(spark):
    ws = END - 5 * W
    row = [("A", _ts(ws), _ts(ws + W), Decimal("3.50"), 2)]
    wide = spark.createDataFrame(row, "pan string, window_start timestamp, window_end timestamp, txn_amount decimal(28,2), txn_count bigint")
    sent = publish.with_headers(publish.result_records(index.sparse_feed(wide)))
    sent = sent.withColumns({"timestamp": F.current_timestamp(), "partition": F.lit(0), "offset": F.monotonically_increasing_id()})
    back = feed.results_to_wide(feed.decode_results(sent))
    assert back.drop("complete").exceptAll(wide).count() == 0 and back.where("complete").count() == 1


def _snapshot(spark, rows):
    data = [(p, _ts(ws), _ts(ws + W), Decimal(a), c, _ts(at)) for p, ws, a, c, at in rows]
    return spark.createDataFrame(data, SNAPSHOT_SCHEMA)


def test_latest_version_upsert_and_delta(spark):
    ws = END - W
    snap = _snapshot(spark, [("A", ws, "1.00", 1, 10), ("A", ws, "2.00", 2, 20), ("A", ws, "2.00", 2, 20), ("B", ws, "5.00", 5, 10)])
    latest = snapshot.latest_versions(snap)
    got = {r["pan"]: (r["txn_amount"], r["txn_count"], r["versions"]) for r in latest.collect()}
    assert got == {"A": (Decimal("2.00"), 2, 2), "B": (Decimal("5.00"), 5, 1)}
    batch = spark.createDataFrame(
        [("A", _ts(ws), _ts(ws + W), Decimal("3.00"), 3), ("C", _ts(ws), _ts(ws + W), Decimal("1.00"), 1)],
        "pan string, window_start timestamp, window_end timestamp, txn_amount decimal(28,2), txn_count bigint",
    )
    up = {r["pan"]: (r["txn_amount"], r["txn_count"], r["from_batch"], r["is_new"]) for r in snapshot.upsert(latest, batch).collect()}
    assert up == {
        "A": (Decimal("3.00"), 3, True, False),
        "B": (Decimal("5.00"), 5, False, False),
        "C": (Decimal("1.00"), 1, True, True),
    }
    merged = {r["pan"]: (r["txn_amount"], r["txn_count"]) for r in snapshot.delta_merge(latest, batch).collect()}
    assert merged == {"A": (Decimal("5.00"), 5), "B": (Decimal("5.00"), 5), "C": (Decimal("1.00"), 1)}
    drift = snapshot.drift(latest, batch).collect()
    assert [(r["pan"], r["snapshot_amount"], r["batch_amount"]) for r in drift] == [("A", Decimal("2.00"), Decimal("3.00"))]
    # upserting the same recomputation again changes nothing
    again = snapshot.upsert(snapshot.upsert(latest, batch).drop("from_batch", "is_new"), batch)
    assert {r["pan"]: (r["txn_amount"], r["txn_count"]) for r in again.collect()} == {k: v[:2] for k, v in up.items()}
