"""Small helpers shared by the column functions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def instant(at: datetime) -> Column:
    """A zone-less time as a literal that no session time zone shifts."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def micros_between(start, end) -> Column:
    """Microseconds from one zone-less time to another, whatever the session time zone."""
    seconds = (as_col(end) - as_col(start)).cast("interval second").cast("decimal(20,6)")
    return (seconds * F.lit(1_000_000)).cast("long")


def null_safe_differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs, treating NULL = NULL as equal and NULL vs value as a change."""
    out = None
    for a, b in zip(left, right):
        d = ~a.eqNullSafe(b)
        out = d if out is None else (out | d)
    return out if out is not None else F.lit(False)
