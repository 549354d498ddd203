"""Column expressions for event time and epoch-aligned windows.

All arithmetic is on epoch milliseconds, so results do not depend on the
session time zone.  Windows are half-open, ``[start, start + size)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, truncating sub-millisecond digits."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def window_start_ms(ms: Column | str, window_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ms`` (floor division)."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return ms - F.pmod(ms, F.lit(window_ms))


def ntz_to_utc(ts: Column | str) -> Column:
    """Read a ``timestamp_ntz`` as UTC wall time, truncated to milliseconds."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    millis = F.timestamp_diff("MILLISECOND", epoch, ts)
    return F.timestamp_millis(millis)
