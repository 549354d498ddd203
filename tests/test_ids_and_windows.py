"""Transaction IDs, sliding windows and trailing totals, checked against brute force."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardwindows.operators import ids, trailing
from helpers import landed_rows

HOUR = 3_600_000
DAY = 24 * HOUR


def test_id_layout_example(spark):
    # time 1672536153000 with worker 3 and sequence 5 gives 22126434189324293
    rows = [(i, 0, str(i), 1, "A", 3, 1, 1672536153000) for i in range(6)]
    out = {r["ingest_seq"]: r["txn_id"] for r in ids.assign_ids(landed_rows(spark, rows)).collect()}
    assert out[5] == 22126434189324293
    assert sorted(out.values()) == [out[i] for i in range(6)]


def test_ids_unique_and_time_ordered_with_rows_lacking_them(spark):
    rows = [(i, 0, str(i), 1, "A", i % 4, 1, 1672536153000 + (i // 3) * 7) for i in range(40)]
    rows += [(100, 0, "x", 1, "A", None, 1, 1672536153000), (101, 0, "y", 1, "A", 1, 1, None)]
    out = ids.assign_ids(landed_rows(spark, rows)).collect()
    got = [r["txn_id"] for r in out if r["txn_id"] is not None]
    assert len(got) == len(set(got)) == 40
    assert {r["ingest_seq"] for r in out if r["txn_id"] is None} == {100, 101}
    with_id = [r for r in out if r["txn_id"] is not None]
    by_id = sorted(with_id, key=lambda r: r["txn_id"])
    assert [r["txn_ts"] for r in by_id] == sorted(r["txn_ts"] for r in with_id)


def test_ids_fail_on_sequence_overflow(spark):
    rows = [(i, 0, str(i), 1, "A", 1, 1, 1672536153000) for i in range(4097)]
    with pytest.raises(Exception, match="sequence above 4095"):
        ids.assign_ids(landed_rows(spark, rows)).collect()


def test_ids_fail_before_epoch(spark):
    with pytest.raises(Exception, match="before the ID epoch"):
        ids.assign_ids(landed_rows(spark, [(1, 0, "1", 1, "A", 1, 1, 1600000000000)])).collect()


def _random_rows(seed: int, n: int = 300):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        pan = "HOT" if rnd.random() < 0.4 else f"P{rnd.randint(0, 5)}"
        ms = 1672531200000 + rnd.randint(0, 4 * DAY)
        if rnd.random() < 0.1:
            ms = rows[-1][7] if rows else ms  # equal times
        amount = rnd.choice([0, -3.5, 12.25, 100, 0.01])
        rows.append((i, 0, str(i), 1, pan, 1, amount, ms))
    rows.append((n, 0, "n", 1, None, 1, 5, 1672531200000))
    rows.append((n + 1, 0, "n", 1, "HOT", 1, None, 1672531200000))
    return rows


def _brute_trailing(rows):
    valid = [r for r in rows if r[4] is not None and r[6] is not None and r[7] is not None]
    out = {}
    for r in valid:
        frame = [s for s in valid if s[4] == r[4] and r[7] - DAY + 1 <= s[7] <= r[7]]
        out[r[0]] = (sum(Decimal(str(s[6])) for s in frame), len(frame))
    return out


@pytest.mark.parametrize("bucket", [DAY, 6 * HOUR, 7 * HOUR])
def test_trailing_totals_match_brute_force(spark, bucket):
    rows = _random_rows(1)
    got = {
        r["ingest_seq"]: (r["last24h_amount"], r["last24h_count"])
        for r in trailing.trailing_totals(landed_rows(spark, rows), bucket_ms=bucket).collect()
    }
    assert got == _brute_trailing(rows)


def _brute_sliding(rows):
    out = defaultdict(lambda: [Decimal(0), 0])
    for r in rows:
        if r[4] is not None and r[6] is not None and r[7] is not None:
            for k in range(24):
                e = out[(r[4], r[7] - r[7] % HOUR - k * HOUR)]
                e[0] += Decimal(str(r[6]))
                e[1] += 1
    return dict(out)


def _sliding(spark, rows):
    out = trailing.sliding_index(landed_rows(spark, rows)).withColumn("ws", F.unix_millis("window_start")).collect()
    assert len({(r["pan"], r["ws"]) for r in out}) == len(out)
    return {(r["pan"], r["ws"]): [r["txn_amount"], r["txn_count"]] for r in out}


def test_sliding_index_matches_brute_force(spark):
    rows = _random_rows(2)
    assert _sliding(spark, rows) == _brute_sliding(rows)


def test_sliding_index_of_hours_a_day_apart(spark):
    # Where one hour leaves the windows as another enters, with gaps, repeated rows, totals of zero and times before 1970.
    hours = [-30, -6, 0, 0, 1, 24, 25, 49, 72, 97, 160]
    rows = [(i, 0, str(i), 1, pan, 1, (-1) ** i * 2.5, h * HOUR + 5) for pan in ("A", "B", "") for i, h in enumerate(hours)]
    rows += [rows[3], (99, 0, "n", 1, None, 1, 5, 0), (99, 0, "n", 1, "A", 1, None, 0), (99, 0, "n", 1, "C", 1, 5, None)]
    assert _sliding(spark, rows) == _brute_sliding(rows)
    assert _sliding(spark, rows[-3:]) == {}
