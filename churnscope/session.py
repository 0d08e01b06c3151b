"""Session helpers: checkpoint and output folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.churnscope.outputDir"


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    On a cluster the setting is required. Only a local-mode session (tests, a
    laptop) without one gets a fresh private folder of its own.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(d)
        return sc.getCheckpointDir() or d
    if not is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="churnscope-"))
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession) -> str:
    """Folder for written tables: spark.churnscope.outputDir, else under spark.checkpoint.dir.

    Both are the same in every session, so a later one finds what an earlier one wrote.
    """
    d = spark.conf.get(OUTPUT_CONF, None)
    if d:
        return d
    return os.path.join(spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark), "churnscope-output")


def output_path(spark: SparkSession, name: str, run_scoped: bool = False) -> str:
    base = output_dir(spark)
    if run_scoped:
        return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
    return os.path.join(base, name)
