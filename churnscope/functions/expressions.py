"""Column expressions that encode the semantics of the interaction log.

Each helper returns a Column built from Spark SQL built-ins, so it stays inside
whole-stage code generation and never crosses into Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnscope.config import BUCKET_EDGES, BUCKET_LABELS

MICROS_PER_DAY = 86_400_000_000.0

# Leading and trailing white space: spaces, tabs, newlines, carriage returns,
# vertical tabs and form feeds. Spark's trim() only removes spaces.
_OUTER_SPACE = " \t\n\r\v\f"


def strip(col: Column | str) -> Column:
    """Remove leading and trailing white space; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(_OUTER_SPACE))


def finite_or_null(col: Column | str) -> Column:
    """NaN and +/- infinity become null; other doubles pass through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def nan_to_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def zero_if_missing(col: Column | str) -> Column:
    """Null, NaN and +/- infinity become 0."""
    return F.coalesce(finite_or_null(col), F.lit(0))


def days_between(start: Column, end: Column) -> Column:
    """Exact elapsed days (24-hour days, fractions kept) from start to end."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(MICROS_PER_DAY)


def floor_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from start to end, floored (negative when end < start).

    datediff counts midnights and timestamp_diff('DAY') truncates toward zero, so
    neither gives the floored elapsed days.
    """
    return F.floor(days_between(start, end)).cast("long")


def add_days(ts: Column, days: float) -> Column:
    """Shift a timestamp by a whole or fractional number of 24-hour days."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(days) * 86400.0))


# Event time text: 'YYYY-MM-DD', optionally followed by ' ' or 'T' and
# 'HH:MM:SS' with an optional 1-6 digit fraction.
_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$"


def parse_event_time(col: Column | str) -> Column:
    """Parse event-time text strictly; anything else (impossible dates too) is null."""
    c = strip(col)
    return F.when(c.rlike(_TIME_PATTERN), c.try_cast("timestamp_ntz"))


# Decimal number text: optional sign, digits with an optional fraction, optional exponent.
_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_amount(col: Column | str) -> Column:
    """Parse amount text as a double; 'NaN', 'n/a', empty and other text give null."""
    c = strip(col)
    return F.when(c.rlike(_NUMBER_PATTERN), c.try_cast("double"))


def risk_bucket(p: Column | str) -> Column:
    """Right-closed risk bucket; null for null, NaN, infinite or out-of-range scores."""
    c = F.col(p) if isinstance(p, str) else p
    lo, e1, e2, e3, hi = BUCKET_EDGES
    valid = c.isNotNull() & ~F.isnan(c) & (c >= lo) & (c <= hi)
    return (
        F.when(~valid, F.lit(None).cast("string"))
        .when(c <= e1, BUCKET_LABELS[0])
        .when(c <= e2, BUCKET_LABELS[1])
        .when(c <= e3, BUCKET_LABELS[2])
        .otherwise(BUCKET_LABELS[3])
    )


def valid_probability(p: Column | str) -> Column:
    """True when a score is finite and inside [0, 1]."""
    c = F.col(p) if isinstance(p, str) else p
    return c.isNotNull() & ~F.isnan(c) & (c >= 0.0) & (c <= 1.0)


def moment(value) -> Column:
    """A time without zone as a literal; its text form keeps the machine's own time zone out of it."""
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else value
    return F.lit(None if text is None else str(text)).cast("timestamp_ntz")
