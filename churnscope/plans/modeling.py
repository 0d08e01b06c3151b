"""Model preparation, training, backtesting and the end-to-end job.

Training data is the pooled panel, written once and read back, so each fit
starts from stored rows instead of recomputing the feature aggregate.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import math
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import config as C
from churnscope.functions.expressions import moment
from churnscope.config import CalendarConfig, ModelConfig
from churnscope.operators import features as fe, metrics as mt
from churnscope.operators import model as md
from churnscope.operators import risk, training as tr
from churnscope.operators import snapshots as sn
from churnscope.operators.sampling import class_counts, stratified_split
from churnscope.plans.common import LogContext, log_context
from churnscope.plans.features import default_snapshot, labelled_dataset, panel
from churnscope.session import output_path
from churnscope.sources.tables import is_written, read_table, replace_snapshots, write_and_reload, write_table

PANEL_ID = (C.KEY, C.SNAPSHOT)


def _stored_panel(spark: SparkSession, ctx: LogContext, test_snapshot: dt.datetime,
                  cal: CalendarConfig = C.DEFAULT_CALENDAR, include_test: bool = False) -> DataFrame:
    rows = panel(ctx, test_snapshot, cal, include_test=include_test)
    return write_and_reload(spark, rows, output_path(spark, "training_panel", run_scoped=True))


def _stored_design(spark: SparkSession, ctx: LogContext, test_snapshot: dt.datetime, cal: CalendarConfig = C.DEFAULT_CALENDAR,
                   include_test: bool = False) -> tuple[DataFrame, list[str]]:
    """The panel as model inputs, and their names; stored, as every pass of a fit reads them again."""
    rows, design = (panel(ctx, test_snapshot, cal, include_test=include_test, packed=packed) for packed in (False, True))
    return write_and_reload(spark, design, output_path(spark, "training_design", run_scoped=True)), md.model_inputs(rows)


def _inputs(design: DataFrame) -> list[str]:
    return [c for c in design.columns if c not in (C.KEY, C.SNAPSHOT, C.LABEL)]


def model_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric model inputs of the labelled snapshot dataset (capped, log-scaled)."""
    ctx = log_context(spark, data_dir)
    return md.design_matrix(labelled_dataset(ctx, default_snapshot(ctx)), keep=(C.KEY,))


def _training_design(spark: SparkSession, data_dir: str):
    """The stored design, its inputs, their scaling, and those that are constant with their value."""
    ctx = log_context(spark, data_dir)
    design, cols = _stored_design(spark, ctx, default_snapshot(ctx))
    stats = tr.column_stats(design, cols)
    return design, cols, stats.scaling(cols), stats.constant(cols)


def constant_feature_columns(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Model inputs that never vary over the pooled training rows, with their value.

    The table is written into the folder of the calibrated model, beside what is trained without them.
    """
    _, cols, _, const = _training_design(spark, data_dir)
    rows = [(c, float(const[c])) for c in cols if c in const]
    table = spark.createDataFrame(rows, "feature string, value double").coalesce(1)
    return write_and_reload(spark, table, os.path.join(out or output_path(spark, "model_calibrated"), "dropped_columns"))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population deviation and scale of every kept training input."""
    _, cols, sc, const = _training_design(spark, data_dir)
    rows = [(c, sc.mean[c], sc.std_pop[c], sc.scale(c)) for c in cols if c not in const]
    return spark.createDataFrame(rows, "feature string, mean double, std_pop double, scale double")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class of the pooled training rows: rows and the balancing weight n / (2 n_c)."""
    ctx = log_context(spark, data_dir)
    rows = _stored_panel(spark, ctx, default_snapshot(ctx))
    counts = class_counts(rows)
    weights = tr.balanced_weights(counts)
    return spark.createDataFrame(
        [(c, counts[c], weights[c]) for c in sorted(weights)], "churn_label int, n_rows bigint, weight double"
    )


def _coef_table(spark: SparkSession, fit: tr.LinearFit, const: dict[str, float]) -> DataFrame:
    rows = [(c, fit.coefficients[c]) for c in fit.features if c not in const] + [("(intercept)", fit.intercept)]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def fit_weighted_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production classifier coefficients on centred, scaled inputs (balanced, L2)."""
    design, cols, scaling, const = _training_design(spark, data_dir)
    return _coef_table(spark, tr.fit_logistic(design, cols, C.PRODUCTION_MODEL, scaling=scaling), const)


def fit_elastic_net_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest classifier coefficients on uncentred, scaled inputs (unweighted, elastic net)."""
    design, cols, scaling, const = _training_design(spark, data_dir)
    return _coef_table(spark, tr.fit_logistic(design, cols, C.BACKTEST_MODEL, scaling=scaling), const)


def sigmoid_calibrated_model(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Three cross-fitted, sigmoid-calibrated classifiers; the bundle is saved."""
    design, cols, _, const = _training_design(spark, data_dir)
    cal = tr.fit_calibrated(design, cols, C.PRODUCTION_MODEL, "churn_lr_calibrated", identity=PANEL_ID)
    cal.bundle.meta = {"features": cal.bundle.features, "dropped_constant_columns": sorted(const)}
    md.save_bundle(spark, cal.bundle, out or output_path(spark, "model_calibrated"))
    rows = [
        (f.fold, n_fit, n_cal, f.intercept, f.platt_a, f.platt_b)
        for f, (_, n_fit, n_cal) in zip(cal.bundle.folds, cal.fold_rows)
    ]
    return spark.createDataFrame(
        rows,
        "fold int, n_fit_rows bigint, n_calibration_rows bigint, intercept double, platt_a double, platt_b double",
    )


def stratified_holdout_split(spark: SparkSession, data_dir: str, test_share: float = 0.2,
                             seed: int = 42) -> DataFrame:
    """80/20 split of the labelled dataset keeping class shares, reproducible for a seed."""
    ctx = log_context(spark, data_dir)
    rows = labelled_dataset(ctx, default_snapshot(ctx)).select(C.KEY, C.LABEL)
    return stratified_split(rows, test_share, seed).select(C.KEY, C.LABEL, "split")


def _predict(design: DataFrame, bundle: md.LinearBundle) -> DataFrame:
    """Probabilities from a bundle whose inputs are already transformed design columns."""
    plain = md.LinearBundle(
        bundle.model_id,
        [
            md.Fold(f.fold, f.intercept, f.platt_a, f.platt_b,
                    tuple(md.Term(t.feature, "none", t.center, t.scale, t.weight) for t in f.terms))
            for f in bundle.folds
        ],
    )
    return design.select("*", md.probability_expr(plain).alias(C.PROBABILITY))


def _metrics(pred: DataFrame) -> tuple[float | None, float | None]:
    one = pred.withColumn("_split", F.lit(0))
    roc = mt.roc_auc(one, ["_split"]).first()
    pr = mt.average_precision(one, ["_split"]).first()
    return (roc["roc_auc"] if roc else None, pr["pr_auc"] if pr else None)


def baseline_model_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Uncalibrated balanced baseline on a stratified 80/20 split of one snapshot."""
    ctx = log_context(spark, data_dir)
    labelled = labelled_dataset(ctx, default_snapshot(ctx))
    design = md.design_matrix(labelled, transform=False, keep=(C.KEY, C.LABEL))
    cols = _inputs(design)
    const = tr.constant_columns(design, cols)
    kept = [c for c in cols if c not in const]
    split = write_and_reload(spark, stratified_split(design, 0.2, 42),
                             output_path(spark, "baseline_split", run_scoped=True))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    n_train, n_test = train.count(), test.count()
    cfg = ModelConfig(reg_param=1.0 / n_train, balanced=True, center=True, calibrate=False)
    fit = tr.fit_logistic(train, kept, cfg)
    bundle = tr.uncalibrated_bundle(fit, "churn_lr_baseline", transforms=False)
    pred = _predict(test, bundle)
    roc, pr = _metrics(pred)
    cm = mt.confusion_matrix(pred.withColumn("_s", F.lit(0)), ["_s"]).first()
    bundle.meta = {"n_train": n_train, "n_test": n_test, "dropped_columns": sorted(const),
                   "roc_auc": roc, "pr_auc": pr}
    md.save_bundle(spark, bundle, out or output_path(spark, "model_baseline"))
    return spark.createDataFrame(
        [(n_train, n_test, sorted(const), roc, pr, cm["tn"], cm["fp"], cm["fn"], cm["tp"])],
        "n_train bigint, n_test bigint, dropped_columns array<string>, roc_auc double, pr_auc double, "
        "tn bigint, fp bigint, fn bigint, tp bigint",
    )


def train_model(spark: SparkSession, ctx: LogContext, out: str | None = None,
                cal: CalendarConfig = C.DEFAULT_CALENDAR):
    """Fit the calibrated production model on the pooled panel and test it on T.

    Returns (bundle, metadata row dict). The bundle (with feature order,
    transforms and scaling) and the metadata are saved under `out`.
    """
    t = default_snapshot(ctx)
    design, cols = _stored_design(spark, ctx, t, cal, include_test=True)
    train = design.where(F.col(C.SNAPSHOT) < moment(t))
    test = design.where(F.col(C.SNAPSHOT) == moment(t))
    fitted = tr.fit_calibrated(train, cols, C.PRODUCTION_MODEL, "churn_lr_calibrated", identity=PANEL_ID)
    bundle = fitted.bundle
    roc, pr = _metrics(tr.set_probabilities(test, {t: fitted.models}))
    sides = design.groupBy(F.col(C.SNAPSHOT) == moment(t)).agg(
        F.count(F.lit(1)).alias("n"), F.avg(C.LABEL).alias("rate")
    ).collect()
    by_side = {bool(r[0]): r for r in sides}
    n_cal = sn.calendar_size(t, ctx.bounds.min_time, cal)
    meta = {
        "max_time": ctx.bounds.max_time,
        "snapshot_train": t - dt.timedelta(days=30),
        "snapshot_test": t,
        "n_train_snapshots": n_cal,
        "train_rows": by_side[False]["n"],
        "test_rows": by_side[True]["n"] if True in by_side else 0,
        "train_churn_rate": by_side[False]["rate"],
        "test_churn_rate": by_side[True]["rate"] if True in by_side else None,
        "n_features": len(bundle.features),
        "roc_auc_test": roc,
        "pr_auc_test": pr,
    }
    bundle.meta = {**meta, "features": bundle.features, "dropped_constant_columns": sorted(fitted.models.constant)}
    md.save_bundle(spark, bundle, out or output_path(spark, "model_calibrated"))
    return bundle, meta


META_SCHEMA = (
    "max_time timestamp_ntz, snapshot_train timestamp_ntz, snapshot_test timestamp_ntz, n_train_snapshots int, "
    "train_rows bigint, test_rows bigint, train_churn_rate double, test_churn_rate double, n_features int, "
    "roc_auc_test double, pr_auc_test double"
)
META_FIELDS = [f.split()[0] for f in META_SCHEMA.split(", ")]


def train_calibrated_model(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Train on the pooled panel, test on the latest labelled snapshot, save model and metadata."""
    ctx = log_context(spark, data_dir)
    base = out or output_path(spark, "train_calibrated_model")
    _, meta = train_model(spark, ctx, os.path.join(base, "model"))
    row = spark.createDataFrame([tuple(meta[f] for f in META_FIELDS)], META_SCHEMA)
    return write_and_reload(spark, row, os.path.join(base, "run_metadata"))


class NoSplitError(ValueError):
    """Raised when no backtest split fits in the log."""


SPLIT_SCHEMA = (
    "train_snapshot timestamp_ntz, test_snapshot timestamp_ntz, train_rows bigint, test_rows bigint, "
    "train_churn_rate double, test_churn_rate double, roc_auc double, pr_auc double"
)


def backtest_splits(bounds: sn.TimeBounds, step: int = 30, lookback: int = 90, horizon: int = 30,
                    max_evals: int = 0) -> list[tuple[dt.datetime, dt.datetime]]:
    """(training, test) snapshots walking back from the latest labelled one, newest first."""
    if step < horizon:
        raise ValueError(f"a step of {step} days is shorter than the label horizon, so labels would overlap")
    test, one_step, out = bounds.max_time - dt.timedelta(days=step), dt.timedelta(days=step), []
    while test - one_step >= bounds.min_time + dt.timedelta(days=lookback) and len(out) < (max_evals or math.inf):
        out.append((test - one_step, test))
        test -= one_step
    if not out:
        raise NoSplitError("no backtest split fits between the warm-up and the latest labelled snapshot")
    return out


#: Splits whose models are fitted in the same passes, and whose results are recorded together.
SPLITS_AT_ONCE = 12


def evaluate_splits(design: DataFrame, splits: Sequence[tuple[dt.datetime, dt.datetime]], cols: Sequence[str], pooled: bool, cfg: ModelConfig) -> list[tuple]:
    """A row of SPLIT_SCHEMA for each (training, test) pair of snapshots of a panel's design matrix.

    The metrics are null where a fold would lack a class in training, or the test rows do.
    """
    at = F.col(C.SNAPSHOT)
    sizes = {row[C.SNAPSHOT]: (row["n"], row["churned"]) for row in
             design.groupBy(C.SNAPSHOT).agg(F.count(F.lit(1)).alias("n"), F.sum(C.LABEL).alias("churned")).collect()}
    if pooled:
        fits = {train: tr.fit_calibrated_sets(design.where(at <= moment(train)), cols, cfg, identity=PANEL_ID).get(()) for train, _ in splits}
    else:
        rows = design.where(at.isin([moment(train) for train, _ in splits]))
        fits = {key[0]: one for key, one in tr.fit_calibrated_sets(rows, cols, cfg, [C.SNAPSHOT]).items()}
    models = {test: fits[train] for train, test in splits if fits.get(train)}
    metrics = {}
    if models:
        path = output_path(design.sparkSession, "backtest_predictions", run_scoped=True)
        scores = write_and_reload(design.sparkSession, tr.set_probabilities(design, models), path)
        pr = mt.average_precision(scores, [C.SNAPSHOT]).select(C.SNAPSHOT, "pr_auc")
        metrics = {row[C.SNAPSHOT]: (row["roc_auc"], row["pr_auc"]) for row in mt.roc_auc(scores, [C.SNAPSHOT]).join(pr, C.SNAPSHOT).collect()}
    results = []
    for train, test in splits:
        used = [s for s in sizes if s == train or pooled and s < train]
        n, churned = (sum(sizes[s][i] for s in used) for i in (0, 1))
        tested, lost = sizes[test]
        found = metrics.get(test, (None, None)) if 0 < lost < tested else (None, None)
        results.append((train, test, n, tested, churned / n, lost / tested, *found))
    return results


def _fingerprint(ctx: LogContext, *settings) -> str:
    """A name for a log and settings; other rows or settings give another."""
    log = ctx.clean.agg(F.count(F.lit(1)), F.sum(F.xxhash64(C.KEY, C.TIME, C.TYPE, C.AMOUNT).cast("decimal(38,0)"))).first()
    return hashlib.sha256(repr((tuple(log), ctx.event_types, ctx.bounds, settings)).encode()).hexdigest()[:16]


def backtest(spark: SparkSession, ctx: LogContext, pooled: bool, max_evals: int = 0, cfg: ModelConfig = C.BACKTEST_MODEL,
             step: int = 30, lookback: int = 90) -> DataFrame:
    """Train and test at past snapshots; one row per split, oldest first.

    Results are recorded as soon as they are there, a few splits at a time. A later run over the same log with the
    same settings takes up those it finds, so that a stopped backtest goes on where it was.
    """
    splits = backtest_splits(ctx.bounds, step, lookback, C.DEFAULT_FEATURES.horizon, max_evals)
    record = output_path(spark, f"backtest_splits/{_fingerprint(ctx, pooled, cfg, step, lookback)}")
    done = {row["test_snapshot"] for row in spark.read.parquet(record).collect()} if is_written(spark, record) else set()
    todo = [split for split in splits if split[1] not in done]
    if todo:
        anchor = splits[0][1]
        size = sn.calendar_size(anchor, ctx.bounds.min_time, CalendarConfig(step=step, warmup=lookback))
        oldest = size if pooled else (anchor - todo[-1][0]) // dt.timedelta(days=step)
        rows, packed = (fe.feature_panel(ctx.clean, ctx.event_types, anchor, step, 0, oldest, observed_end=ctx.bounds.max_time,
                                         n_rows=ctx.bounds.n_rows, packed=packed) for packed in (False, True))
        path = output_path(spark, "backtest_panel", run_scoped=True)
        design = replace_snapshots(spark, packed, path)
    for some in itertools.batched(todo, SPLITS_AT_ONCE):
        results = evaluate_splits(design, some, md.model_inputs(rows), pooled, cfg)
        spark.createDataFrame(results, SPLIT_SCHEMA).coalesce(1).write.mode("append").parquet(record)
    wanted = spark.read.parquet(record).where(F.col("test_snapshot") >= moment(splits[-1][1]))
    return wanted.dropDuplicates(["test_snapshot"]).coalesce(1).sortWithinPartitions("test_snapshot")


def rolling_backtest(spark: SparkSession, data_dir: str, max_evals: int = 0, cfg: ModelConfig = C.BACKTEST_MODEL,
                     step: int = 30, lookback: int = 90, out: str | None = None) -> DataFrame:
    """Re-train one step before each test snapshot, a step apart, oldest first; written."""
    table = backtest(spark, log_context(spark, data_dir), False, max_evals, cfg, step, lookback)
    return write_and_reload(spark, table, out or output_path(spark, "rolling_backtest"))


def pooled_backtest(spark: SparkSession, data_dir: str, max_evals: int = 0, cfg: ModelConfig = C.BACKTEST_MODEL,
                    step: int = 30, lookback: int = 90, out: str | None = None) -> DataFrame:
    """Expanding-window backtest: train on every calendar snapshot before each test snapshot; written."""
    table = backtest(spark, log_context(spark, data_dir), True, max_evals, cfg, step, lookback)
    label = F.date_format("train_snapshot", "yyyy-MM-dd HH:mm:ss").alias("train_snapshot_label")
    table = table.select(label, *table.columns[1:])
    return write_and_reload(spark, table, out or output_path(spark, "pooled_backtest"))


def backtest_quality_gate(spark: SparkSession, data_dir: str, min_roc: float | None = 0.7, min_pr: float | None = 0.5,
                          fail: bool = True, step: int = 30, lookback: int = 90, out: str | None = None) -> DataFrame:
    """Backtest over the whole log and fail when the worst split falls below a floor.

    The backtest table is written first. Splits that can't be trained or tested count in n_splits only.
    """
    base = out or output_path(spark, "backtest_quality_gate")
    table = rolling_backtest(spark, data_dir, step=step, lookback=lookback, out=os.path.join(base, "backtest"))
    gate = mt.gate_backtest(table, min_roc, min_pr)
    stored = write_and_reload(spark, gate, os.path.join(base, "gate"))
    if fail:
        mt.raise_if_failed(stored, "backtest quality gate")
    return stored


def stored_model_backtest(spark: SparkSession, data_dir: str, model_id: str = "churn_lr_calibrated",
                          cal: CalendarConfig = C.DEFAULT_CALENDAR, out: str | None = None) -> DataFrame:
    """Score every past snapshot with the stored model unchanged, to see how it ages; written."""
    ctx = log_context(spark, data_dir)
    bundle = md.bundle_from_tables(*(read_table(spark, data_dir, t) for t in ("model_folds", "model_terms")), model_id)
    rows = panel(ctx, default_snapshot(ctx), cal, include_test=True)
    scores = rows.select(C.SNAPSHOT, C.LABEL, md.probability_expr(bundle, set(rows.columns)).alias(C.PROBABILITY))
    scores = write_and_reload(spark, scores, output_path(spark, "past_scores", run_scoped=True))
    sizes = scores.groupBy(C.SNAPSHOT).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum(C.LABEL).cast("long").alias("n_churned"),
        F.avg(C.LABEL).alias("churn_rate"),
        F.avg(C.PROBABILITY).alias("mean_probability"),
    )
    roc = mt.roc_auc(scores, [C.SNAPSHOT]).select(C.SNAPSHOT, "roc_auc")
    pr = mt.average_precision(scores, [C.SNAPSHOT]).select(C.SNAPSHOT, "pr_auc")
    table = sizes.join(roc, C.SNAPSHOT, "left").join(pr, C.SNAPSHOT, "left")
    return write_and_reload(spark, table, out or output_path(spark, "stored_model_backtest"))


def promote_better_model(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Retrain, compare with the stored model on the latest labelled snapshot, keep the better one.

    Both models are saved below `out`, and a record there names the current one; scoring jobs load it
    with `model.load_current`. A tie keeps the stored model.
    """
    ctx = log_context(spark, data_dir)
    base = out or output_path(spark, "churn_models")
    paths = {name: os.path.join(base, f"{name}-{uuid.uuid4().hex}") for name in ("stored", "new")}
    stored = md.bundle_from_tables(*(read_table(spark, data_dir, t) for t in ("model_folds", "model_terms")), "churn_lr_calibrated")
    md.save_bundle(spark, stored, paths["stored"])
    new, _ = train_model(spark, ctx, paths["new"])
    test = labelled_dataset(ctx, default_snapshot(ctx))
    test = write_and_reload(spark, test, output_path(spark, "candidate_test_rows", run_scoped=True))
    by_model = [test.select(F.lit(name).alias("candidate"), C.LABEL, md.probability_expr(bundle, set(test.columns)).alias(C.PROBABILITY))
                for name, bundle in (("stored", stored), ("new", new))]
    scores = write_and_reload(spark, by_model[0].union(by_model[1]), output_path(spark, "candidate_scores", run_scoped=True))
    split = ["candidate"]
    metrics = mt.roc_auc(scores, split).join(mt.average_precision(scores, split).select("candidate", "pr_auc"), split).collect()
    roc = {row["candidate"]: row["roc_auc"] for row in metrics}
    better = roc["new"] is not None and roc["new"] > roc["stored"]
    current = "new" if better else "stored"
    md.make_current(spark, base, paths[current])
    return spark.createDataFrame(
        [(m["candidate"], m["n_rows"], m["n_positive"], m["roc_auc"], m["pr_auc"], m["candidate"] == current) for m in metrics],
        "candidate string, n_rows bigint, n_churned bigint, roc_auc double, pr_auc double, is_current boolean",
    )


def train_and_score_end_to_end(spark: SparkSession, data_dir: str, n_top: int = 5000,
                               out: str | None = None) -> DataFrame:
    """Raw log to clean log, features, labelled dataset, model, scores and contact lists."""
    from churnscope.plans.common import clean_log
    from churnscope.operators.snapshots import time_bounds
    from churnscope.plans.common import event_types as load_types
    from churnscope.plans.scoring import current_features

    base = out or output_path(spark, "end_to_end", run_scoped=True)
    clean = write_and_reload(spark, clean_log(spark, data_dir), os.path.join(base, "clean_interactions"))
    ctx = LogContext(clean, load_types(spark, data_dir), time_bounds(clean))
    s = default_snapshot(ctx)
    from churnscope.plans.features import build_features

    write_table(build_features(ctx, s), os.path.join(base, "customer_features_snapshot"))
    write_table(labelled_dataset(ctx, s), os.path.join(base, "labelled_snapshot_dataset"))
    bundle, meta = train_model(spark, ctx, os.path.join(base, "model"))
    feats = current_features(ctx.clean, ctx.event_types, ctx.bounds.max_time)
    scores = write_and_reload(spark, md.score(feats, bundle), os.path.join(base, "scores"))
    risk.check_scores(scores)
    bucketed = risk.assign_buckets(scores)
    write_table(risk.top_risk(bucketed, n_top), os.path.join(base, "top_risk"))
    for b in ("critical", "high"):
        write_table(risk.risk_segment(bucketed, b), os.path.join(base, f"{b}_risk"))
    return bucketed.select(C.KEY, C.PROBABILITY, C.BUCKET)
