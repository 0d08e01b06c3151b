"""Batch incremental loading of the warehouse log by load time, resumable after a stop.

Progress is a small Parquet log beside the target table (`_progress`, hidden
from readers of the table). Every batch is first recorded as planned, with its
load-time bounds (lo, hi], then its clean rows are written into the folder of
that batch number (overwriting any partial attempt), then the batch is marked
done. A restart finishes a planned batch with the same bounds, so no row is lost
or written twice.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import config as C
from churnscope.functions.expressions import moment
from churnscope.operators import cleaning
from churnscope.sources.tables import is_written

PROGRESS_SCHEMA = "batch long, lo timestamp_ntz, hi timestamp_ntz, state string"


def _progress(spark: SparkSession, target: str) -> list:
    path = os.path.join(target, "_progress")
    rows = spark.read.parquet(path).collect() if is_written(spark, path) else []
    return sorted(rows, key=lambda r: (r["batch"], r["state"] != "planned"))


def _record(spark: SparkSession, target: str, batch: int, lo, hi, state: str) -> None:
    spark.createDataFrame([(batch, lo, hi, state)], PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(
        os.path.join(target, "_progress")
    )


def load_increment(spark: SparkSession, source: DataFrame, target: str, batch_days: float = 30.0,
                   max_batches: int | None = None) -> int:
    """Load batches of new source rows by loaded_at into `target`; returns batches written.

    `source` is the warehouse table (with loaded_at). Stops when caught up with
    the newest loaded_at seen at the start, or after `max_batches`.
    """
    progress = _progress(spark, target)
    done = {r["batch"] for r in progress if r["state"] == "done"}
    planned = {r["batch"]: (r["lo"], r["hi"]) for r in progress if r["state"] == "planned"}
    pending = sorted(b for b in planned if b not in done)
    bounds = source.agg(F.min(C.LOADED_AT).alias("lo"), F.max(C.LOADED_AT).alias("hi")).first()
    if bounds["hi"] is None:
        return 0
    written = 0

    def run(batch: int, lo, hi) -> None:
        rows = source.where((F.col(C.LOADED_AT) > moment(lo)) & (F.col(C.LOADED_AT) <= moment(hi)))
        clean = cleaning.clean_interactions(rows).select(*C.LOG_COLUMNS, C.LOADED_AT)
        clean.write.mode("overwrite").parquet(os.path.join(target, f"load_batch={batch:09d}"))
        _record(spark, target, batch, lo, hi, "done")

    for b in pending:
        run(b, *planned[b])
        written += 1
    last_hi = max((planned[b][1] for b in planned), default=None)
    next_batch = max(planned, default=-1) + 1
    lo = last_hi if last_hi is not None else bounds["lo"] - dt.timedelta(microseconds=1)
    while lo < bounds["hi"] and (max_batches is None or written < max_batches):
        hi = min(lo + dt.timedelta(days=batch_days), bounds["hi"])
        _record(spark, target, next_batch, lo, hi, "planned")
        run(next_batch, lo, hi)
        written += 1
        next_batch += 1
        lo = hi
    return written


def loaded_table(spark: SparkSession, target: str) -> DataFrame:
    """The loaded clean table: rows of completed batches only."""
    done = [r["batch"] for r in _progress(spark, target) if r["state"] == "done"]
    data = spark.read.option("basePath", target).parquet(target)
    return data.where(F.col("load_batch").isin(done)).select(*C.LOG_COLUMNS, C.LOADED_AT)
