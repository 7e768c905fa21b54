"""Epoch-millisecond time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def millis_to_ts(ms: Column) -> Column:
    """Epoch milliseconds to TIMESTAMP (UTC session time)."""
    return F.timestamp_millis(ms)


def ts_to_millis(ts: Column) -> Column:
    """TIMESTAMP back to epoch milliseconds."""
    return F.unix_millis(ts)


def floor_to(ms: Column, step_ms: int) -> Column:
    """Start of the epoch-aligned slot of length ``step_ms`` holding ``ms``.

    Uses a positive modulus, so times before the epoch fall into the slot
    that begins at or before them.  Integer arithmetic throughout.
    """
    return ms - F.pmod(ms, F.lit(step_ms).cast("bigint"))
