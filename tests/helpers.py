"""Builders for small transaction tables used across tests; every row is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cardwindows.config import LANDED_SCHEMA

E = 1672617600000  # 2023-01-02T00:00:00Z, a boundary of the 3-day windows


def ts(ms: int | None) -> dt.datetime | None:
    if ms is None:
        return None
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)


def landed_rows(spark, rows):
    """rows: (ingest_seq, load_id, txn_no, channel, pan, account_id, amount, event ms)."""
    data = [
        (seq, load, no, ch, pan, acct, None if amt is None else Decimal(str(amt)), ts(ms))
        for seq, load, no, ch, pan, acct, amt, ms in rows
    ]
    return spark.createDataFrame(data, LANDED_SCHEMA)


# Golden batch in arrival order: both sides of a window boundary, a repeated
# row, a refund, a zero, 0.10 + 0.20, an empty window, and a first arrival
# that is not the earliest event.
GOLDEN = [
    (1, 0, "1", 1, "A", 1, 100, 1672536153000),
    (2, 0, "2", 2, "A", 1, 250, 1672617599999),
    (3, 0, "3", 3, "A", 1, 40, 1672617600000),
    (4, 0, "3", 3, "A", 1, 40, 1672617600000),
    (5, 0, "4", 1, "A", 1, -15.50, 1672700000000),
    (6, 0, "5", 2, "B", 2, 0.10, 1672540000000),
    (7, 0, "6", 3, "B", 2, 0.20, 1672358400000),
    (8, 0, "7", 1, "B", 2, 0, 1672876800000),
]
