"""Limit alerts against a count of every millisecond, and recovery of rejected records; all payloads are made up for the tests."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from cardwindows.operators.limit_alerts import limit_alerts
from helpers import landed_rows, ts


def every_millisecond(rows, limit, span):
    """The alerts of (card, time, amount) rows, found by looking at each millisecond in turn."""
    cards = defaultdict(list)
    for pan, ms, amount in rows:
        cards[pan].append((ms, Decimal(str(amount))))
    found = []
    for pan, card in cards.items():
        start, peak = None, None
        for t in range(min(m for m, _ in card), max(m for m, _ in card) + span + 2):
            total = sum(a for m, a in card if t - span < m <= t)
            if total > limit:
                start, peak = (t, total) if start is None else (start, max(peak, total))
            elif start is not None:
                found.append((pan, ts(start), ts(t), peak))
                start = None
    return sorted(found)


@pytest.mark.parametrize("bucket", [7, 20, 1000])
def test_alerts_equal_a_look_at_every_millisecond(spark, bucket):
    rnd = random.Random(4)
    # One card has most rows; refunds, equal times, totals equal to the limit and gaps without any change occur.
    rows = [("HOT" if rnd.random() < 0.6 else f"P{rnd.randint(0, 3)}", rnd.randint(0, 600) // 2 * 2, rnd.choice([5, 5, 10, 0.5, -5, -12, 0, 40])) for _ in range(260)]
    rows += [("LONG", 100, 30), ("LONG", 140, 30), ("LONG", 180, 30), ("EQUAL", 5, 20)]
    table = landed_rows(spark, [(i, 0, str(i), 1, pan, 1, amount, ms) for i, (pan, ms, amount) in enumerate(rows)] + [(999, 0, "x", 1, None, 1, 500, 3), (1000, 0, "x", 1, "HOT", 1, None, 3), (1001, 0, "x", 1, "HOT", 1, 500, None)])
    found = limit_alerts(table, 20, span_ms=50, bucket_ms=bucket)
    got = sorted((r.pan, r.started_at.astimezone(ts(0).tzinfo), r.ended_at.astimezone(ts(0).tzinfo), r.peak_amount) for r in found.collect())
    expected = every_millisecond(rows, 20, 50)
    assert got == expected and len(expected) > 20
    assert [r[:3] for r in got if r[0] == "LONG"] == [("LONG", ts(100), ts(230))]


def test_alerts_of_an_empty_table_and_a_negative_limit(spark):
    assert limit_alerts(landed_rows(spark, [])).collect() == []
    with pytest.raises(ValueError):
        limit_alerts(landed_rows(spark, []), -1)


GOOD = {"txnNo": "7", "channel": 2, "pan": "A", "accountId": 1, "amount": 12.5, "txnDt": 1672536153000}
REPAIRABLE = [
    json.dumps(GOOD | {"note": "x"}),
    json.dumps({"note": {"amount": 1.005, "pan": None}} | GOOD),
    json.dumps(GOOD | {"Pan": "B", "amount": "3"}),
    json.dumps({k: v for k, v in GOOD.items() if k not in ("channel", "txnNo")} | {"x": [1, 2]}),
]
HOPELESS = [
    json.dumps(GOOD | {"note": 1, "amount": 1.005}),
    '{"pan":"A","amount":1.000000000000000000000000000000000000000001,"txnDt":1672536153000,"note":1}',
    json.dumps({k: v for k, v in GOOD.items() if k != "pan"} | {"Pan": "A"}),
    json.dumps(GOOD | {"note": 1}) + " x",
    json.dumps(GOOD | {"channel": 300}),
    "[1]", "", "{",
]
