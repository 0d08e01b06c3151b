"""Loading helpers shared by the jobs: clean log, active event set, time bounds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators.cleaning import clean_interactions
from churnscope.operators.snapshots import TimeBounds, time_bounds
from churnscope.sources.tables import active_event_types, read_interactions, read_table


@dataclass
class LogContext:
    """A clean interaction log with its active event set and time range."""

    clean: DataFrame
    event_types: tuple[str, ...]
    bounds: TimeBounds


def clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_interactions(read_interactions(spark, data_dir))


def event_types(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    return active_event_types(read_table(spark, data_dir, "event_sets"))


def log_context(spark: SparkSession, data_dir: str) -> LogContext:
    clean = clean_log(spark, data_dir)
    return LogContext(clean, event_types(spark, data_dir), time_bounds(clean))
