"""Snapshot anchors and the training-snapshot calendar.

Only two instants (the earliest and latest clean event time) come back to the
driver; every snapshot is derived from them, so later filters on event_time are
literals that Catalyst pushes into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import config as C
from churnscope.functions.expressions import moment
from churnscope.config import CalendarConfig


class EmptyCalendarError(ValueError):
    """Raised when no training snapshot fits between the warm-up and the test snapshot."""


@dataclass(frozen=True)
class TimeBounds:
    min_time: dt.datetime
    max_time: dt.datetime
    n_rows: int | None = None


def time_bounds(clean: DataFrame) -> TimeBounds:
    """Earliest and latest event_time of a clean log and its number of rows (one small job)."""
    row = clean.agg(F.min(C.TIME).alias("lo"), F.max(C.TIME).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if row is None or row["hi"] is None:
        raise ValueError("the interaction log has no clean rows")
    return TimeBounds(row["lo"], row["hi"], row["n"])


def days(n: float) -> dt.timedelta:
    return dt.timedelta(days=n)


def snapshot_anchors(spark: SparkSession, bounds: TimeBounds, horizon_days: int = 30) -> DataFrame:
    """One row: min/max time, scoring snapshot (max), test (max - H) and train (max - 2H)."""
    h = days(horizon_days)
    row = (bounds.min_time, bounds.max_time, bounds.max_time, bounds.max_time - h, bounds.max_time - 2 * h)
    return spark.createDataFrame(
        [row],
        "min_time timestamp_ntz, max_time timestamp_ntz, score_snapshot timestamp_ntz, "
        "test_snapshot timestamp_ntz, train_snapshot timestamp_ntz",
    )


def calendar_size(test_snapshot: dt.datetime, min_time: dt.datetime, cal: CalendarConfig) -> int:
    """Number of k >= 1 with test - k*step >= min + warm-up, after the optional cap."""
    room = test_snapshot - (min_time + days(cal.warmup))
    if room < dt.timedelta(0):
        n = 0
    else:
        n = int(room // days(cal.step))
    if cal.max_snapshots > 0:
        n = min(n, cal.max_snapshots)
    return n


def require_calendar(n: int) -> int:
    if n < 1:
        raise EmptyCalendarError(
            "no training snapshot fits: the log is too short for the step and warm-up "
            "(shorten them or supply more history)"
        )
    return n


def snapshot_calendar(spark: SparkSession, test_snapshot: dt.datetime, min_time: dt.datetime,
                      cal: CalendarConfig = C.DEFAULT_CALENDAR) -> DataFrame:
    """Rows (k, snapshot_time = test - k*step) for k = 1..n; fails clearly when n is 0.

    The calendar's size is bounded by the history length over the step, and it is
    generated on the executors with `range`, never from a driver-side list.
    """
    n = require_calendar(calendar_size(test_snapshot, min_time, cal))
    test = moment(test_snapshot)
    return spark.range(1, n + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("k"),
        (test - F.make_dt_interval(F.col("id").cast("int") * F.lit(cal.step))).alias(C.SNAPSHOT),
    )
