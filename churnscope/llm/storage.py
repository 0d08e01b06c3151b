"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from churnscope.session import checkpoint_dir

_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame) -> DataFrame:
    """df written once as Parquet to the checkpoint folder and read from there.

    This ends its lineage: later steps neither repeat its work nor lose it with an executor.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = df.sparkSession.read.parquet(path)
    _PATHS[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete a table that `stored` returned, once nothing reads it any more."""
    spark = table.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(_PATHS.pop(table))
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
