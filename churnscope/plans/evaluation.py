"""Evaluation jobs over held-out predictions (one split per model and snapshot)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope import config as C
from churnscope.operators import metrics as mt
from churnscope.session import output_path
from churnscope.sources.tables import read_table, write_and_reload

SPLIT = ("model_id", C.SNAPSHOT)


def _preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_predictions")


def roc_auc_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC per model and snapshot."""
    return mt.roc_auc(_preds(spark, data_dir), SPLIT)


def average_precision_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-sum average precision per model and snapshot."""
    return mt.average_precision(_preds(spark, data_dir), SPLIT)


def confusion_matrix_by_split(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts at the decision threshold per model and snapshot."""
    return mt.confusion_matrix(_preds(spark, data_dir), SPLIT, threshold=threshold)


def classification_report_by_split(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1, support, accuracy and averages per split."""
    return mt.classification_report(_preds(spark, data_dir), SPLIT, threshold=threshold)


def lift_by_score_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and lift per score decile per split."""
    return mt.lift_by_decile(_preds(spark, data_dir), SPLIT)


def precision_at_contact_list(spark: SparkSession, data_dir: str, k: int = 5000) -> DataFrame:
    """Precision and recall of a top-k contact list per split."""
    return mt.precision_at_k(_preds(spark, data_dir), SPLIT, k)


def prediction_quality_gate(spark: SparkSession, data_dir: str, min_roc: float | None = 0.7,
                            min_pr: float | None = 0.5, fail: bool = True,
                            out: str | None = None) -> DataFrame:
    """Worst split per model against the floors; written, then raises if a model misses one."""
    preds = _preds(spark, data_dir)
    gate = mt.quality_gate(mt.roc_auc(preds, SPLIT), mt.average_precision(preds, SPLIT),
                           min_roc=min_roc, min_pr=min_pr)
    stored = write_and_reload(spark, gate, out or output_path(spark, "prediction_quality_gate"))
    if fail:
        mt.raise_if_failed(stored, "prediction quality gate")
    return stored


def calibration_by_probability_band(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Mean predicted probability against observed churn per probability band and split."""
    return mt.calibration_by_band(_preds(spark, data_dir), SPLIT, bands)


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, whether one of two models ranks the same customers truly better, or only by chance."""
    return mt.compare_models(_preds(spark, data_dir))
