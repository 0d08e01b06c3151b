"""Readers and writers for the tables the jobs use.

Paths always come from the caller; nothing here names a data folder.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import config as C
from churnscope.functions.expressions import moment


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(data_dir, name))


def read_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interactions")


#: A field in quotes or without any, and a line of nothing else; so no field goes on in the next line.
CSV_FIELD = r'(?:"(?:[^"\r]++|"")*+"|[^",\r]*+)'
CSV_WHOLE_LINE = rf"^(?![\t ]+\r?\z){CSV_FIELD}(?:,{CSV_FIELD})*+\r?\z"


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV exports with a header, every column as text and empty fields as null.

    Files may have their columns in any order; one that a file lacks is null there. Quoted fields may
    hold commas, doubled quotes, backslashes and line breaks; blanks are kept. Lines are looked
    through first, once, for the header of each file and for fields that go on in the next line:
    where there are none, large files are read in parts.
    """
    lines = spark.read.text(path, lineSep="\n")
    place = F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id())
    files = lines.select("value", "_metadata.file_path", place.alias("place")).groupBy("file_path").agg(
        F.min_by("value", "place").alias("header"), F.bool_or(~F.col("value").rlike(CSV_WHOLE_LINE)).alias("goes_on")
    )
    alike = files.groupBy("header").agg(F.collect_list("file_path").alias("files"), F.bool_or("goes_on").alias("goes_on")).collect()
    tables = []
    for one in alike:
        source = path if len(alike) == 1 else [unquote(file) for file in one["files"]]
        rows = spark.read.csv(source, header=True, multiLine=one["goes_on"], quote='"', escape='"')
        tables.append(rows.select(*(F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) for name in rows.columns)))
    if not tables:
        return spark.read.csv(path, header=True)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def read_score_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a score file written by `write_csv` with an explicit schema."""
    schema = f"{C.KEY} string, {C.PROBABILITY} double"
    return spark.read.option("header", True).schema(schema).csv(path)


def active_event_types(event_sets: DataFrame, set_name: str | None = None) -> tuple[str, ...]:
    """Members of the active event set (or of a named preset), sorted.

    Members name feature columns, so the set is read to the driver.
    """
    sel = event_sets.where(F.col("is_active")) if set_name is None else event_sets.where(
        F.col("set_name") == set_name
    )
    rows = sel.select(C.TYPE).distinct().collect()
    types = tuple(sorted(r[0] for r in rows if r[0] is not None))
    if not types:
        raise ValueError("the event set has no members")
    return types


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table as Parquet, replacing earlier output."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str,
                     partition_by: list[str] | None = None) -> DataFrame:
    """Write a table, then read it back so later steps start from the stored copy.

    Reading the written table also cuts the lineage, so a lost executor never
    forces a recomputation of the whole upstream plan.
    """
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a finished Parquet write lies at `path`, which may be a pattern, in any file system."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return bool(mark.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(mark))


def replace_snapshots(spark: SparkSession, table: DataFrame, path: str,
                      only: Sequence[dt.datetime] | None = None) -> DataFrame:
    """Write a panel with one folder per snapshot and return what was written.

    With `only`, the snapshots that the table holds, others that are stored at `path` stay there, so
    that a stored panel grows by one snapshot without being written again.
    """
    writer = table.hint("rebalance", C.SNAPSHOT).write.mode("overwrite").partitionBy(C.SNAPSHOT)
    writer.option("partitionOverwriteMode", "dynamic" if only else "static").parquet(path)
    stored = spark.read.schema(table.schema).parquet(path).select(*table.columns)
    return stored.where(F.col(C.SNAPSHOT).isin([moment(s) for s in only])) if only else stored


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a CSV with a header. `single_file` only for bounded outputs."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)
