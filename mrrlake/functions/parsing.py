"""Parsing of raw billing text into typed columns.

All functions return Spark ``Column`` expressions, so they run inside the JVM
and whole-stage code generation; no Python runs per row. The strict variants
raise on a value that does not convert instead of turning it into NULL, which
would otherwise fabricate revenue movements further down the line. They do not
depend on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mrrlake.functions.util import as_col

MONEY_TYPE = "decimal(10,2)"

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# A calendar date, optionally followed by a time of day (space or 'T').
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?\z"


def _strip_spaces(c: Column) -> Column:
    # F.trim removes U+0020 only; tabs and no-break spaces are kept on purpose.
    return F.trim(c)


def parse_money(c) -> Column:
    """Text to ``decimal(10,2)``, rounding half away from zero; NULL if it does not convert."""
    return _strip_spaces(as_col(c)).try_cast(MONEY_TYPE)


def money_or_fail(c, name: str = "mrr_amount") -> Column:
    """Text to ``decimal(10,2)``; a non-NULL value that does not convert fails the job."""
    c = as_col(c)
    parsed = parse_money(c)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"{name} does not convert to {MONEY_TYPE}: "), c)),
    ).otherwise(parsed)


def parse_timestamp(c) -> Column:
    """Text to a zone-less timestamp; a date alone is midnight. NULL if it does not convert."""
    return as_col(c).try_cast("timestamp_ntz")


def timestamp_or_fail(c, name: str = "timestamp") -> Column:
    """Date or date-time text to a zone-less timestamp; anything else non-NULL fails the job.

    Spark's cast also takes partial dates ('2024-01') and zone offsets; those
    are refused here, since the raw tables promise only dates and date-times.
    """
    c = as_col(c)
    parsed = parse_timestamp(c)
    return F.when(
        c.isNotNull() & ~(c.rlike(DATETIME_PATTERN) & parsed.isNotNull()),
        F.raise_error(F.concat(F.lit(f"{name} does not convert to a timestamp: "), c)),
    ).otherwise(parsed)


def is_plain_decimal(c) -> Column:
    """True when the text, trimmed of spaces, is a plain decimal number that fits ``decimal(10,2)``."""
    stripped = _strip_spaces(as_col(c))
    return stripped.rlike(PLAIN_DECIMAL_PATTERN) & stripped.try_cast(MONEY_TYPE).isNotNull()


def is_datetime_text(c) -> Column:
    """True when the text is a valid date or date-time (``YYYY-MM-DD[ |T]HH:MM:SS``)."""
    c = as_col(c)
    return c.rlike(DATETIME_PATTERN) & parse_timestamp(c).isNotNull()


def clean_country(c) -> Column:
    """Country as typed, trimmed of spaces and upper-cased (full Unicode case mapping)."""
    return F.upper(_strip_spaces(as_col(c)))
