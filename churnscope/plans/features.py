"""Feature, label and panel jobs over a data folder holding the interaction tables.

Each job takes (spark, data_dir, ...) and returns a DataFrame; jobs that keep
their result write it first and return the stored copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import config as C
from churnscope.functions.expressions import moment
from churnscope.config import CalendarConfig, FeatureConfig
from churnscope.operators import cleaning, features as fe, snapshots as sn
from churnscope.operators.compare import compare_tables
from churnscope.plans.common import LogContext, clean_log, log_context
from churnscope.session import output_path
from churnscope.sources.tables import replace_snapshots, write_and_reload


def default_snapshot(ctx: LogContext, horizon_days: int = 30) -> dt.datetime:
    """Latest clean event_time minus the horizon: the newest fully labelled snapshot."""
    return ctx.bounds.max_time - dt.timedelta(days=horizon_days)


def _strong(ctx: LogContext) -> DataFrame:
    return cleaning.filter_strong_events(ctx.clean, ctx.event_types)


def _strong_latest(strong: DataFrame) -> dt.datetime:
    return sn.time_bounds(strong).max_time


# -- single features on strong rows ---------------------------------------------------


def recency_feature(spark: SparkSession, data_dir: str, snapshot: dt.datetime | None = None) -> DataFrame:
    """Days since each customer's latest strong interaction (S defaults to the latest strong row)."""
    ctx = log_context(spark, data_dir)
    strong = _strong(ctx)
    s = snapshot or _strong_latest(strong)
    return fe.recency_feature(strong, s)


def frequency_feature(spark: SparkSession, data_dir: str, snapshot: dt.datetime | None = None,
                      window_days: int = 30) -> DataFrame:
    """Strong interactions per customer in the trailing window."""
    ctx = log_context(spark, data_dir)
    strong = _strong(ctx)
    s = snapshot or _strong_latest(strong)
    return fe.frequency_feature(strong, s, window_days)


def active_days_feature(spark: SparkSession, data_dir: str, snapshot: dt.datetime | None = None,
                        window_days: int = 30) -> DataFrame:
    """Distinct calendar days with strong activity in the trailing window."""
    ctx = log_context(spark, data_dir)
    strong = _strong(ctx)
    s = snapshot or _strong_latest(strong)
    return fe.active_days_feature(strong, s, window_days)


def event_type_count_pivot(spark: SparkSession, data_dir: str, snapshot: dt.datetime | None = None,
                           window_days: int = 30) -> DataFrame:
    """Zero-filled strong counts per customer and type in the trailing window."""
    ctx = log_context(spark, data_dir)
    strong = _strong(ctx)
    s = snapshot or _strong_latest(strong)
    return fe.event_type_counts(strong, ctx.event_types, s, window_days)


def order_value_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime order count, revenue and average order value per customer."""
    ctx = log_context(spark, data_dir)
    return fe.order_value_features(_strong(ctx))


# -- snapshots -------------------------------------------------------------------------


def snapshot_anchors(spark: SparkSession, data_dir: str, horizon_days: int = 30) -> DataFrame:
    """Scoring, test and training snapshots from the log's time range."""
    ctx = log_context(spark, data_dir)
    return sn.snapshot_anchors(spark, ctx.bounds, horizon_days)


def snapshot_calendar(spark: SparkSession, data_dir: str, cal: CalendarConfig = C.DEFAULT_CALENDAR,
                      horizon_days: int = 30) -> DataFrame:
    """Training snapshots stepping back from the test snapshot to the warm-up limit."""
    ctx = log_context(spark, data_dir)
    return sn.snapshot_calendar(spark, default_snapshot(ctx, horizon_days), ctx.bounds.min_time, cal)


def snapshot_cohort(spark: SparkSession, data_dir: str, snapshot: dt.datetime | None = None) -> DataFrame:
    """Customers with any interaction at or before the snapshot."""
    ctx = log_context(spark, data_dir)
    return fe.cohort(ctx.clean, snapshot or default_snapshot(ctx))


# -- feature table, labels, labelled dataset -------------------------------------------


def build_features(ctx: LogContext, snapshot: dt.datetime, cfg: FeatureConfig = C.DEFAULT_FEATURES,
                   label: bool = False, keep_snapshot: bool = False) -> DataFrame:
    return fe.customer_features(
        ctx.clean, ctx.event_types, snapshot, cfg, label=label,
        observed_end=ctx.bounds.max_time, keep_snapshot=keep_snapshot,
    )


def customer_features_snapshot(spark: SparkSession, data_dir: str, snapshot: dt.datetime | None = None,
                               out: str | None = None) -> DataFrame:
    """Point-in-time feature table at S (default latest - 30 days), written and reloaded."""
    ctx = log_context(spark, data_dir)
    table = build_features(ctx, snapshot or default_snapshot(ctx))
    return write_and_reload(spark, table, out or output_path(spark, "customer_features_snapshot"))


def inactivity_labels(spark: SparkSession, data_dir: str, snapshot: dt.datetime | None = None,
                      horizon_days: int = 30, observed_end: dt.datetime | None = None) -> DataFrame:
    """Churn label per cohort key: no strong interaction in the next H days."""
    ctx = log_context(spark, data_dir)
    s = snapshot or default_snapshot(ctx, horizon_days)
    return fe.inactivity_labels(ctx.clean, ctx.event_types, s, horizon_days,
                                observed_end or ctx.bounds.max_time)


def labelled_dataset(ctx: LogContext, snapshot: dt.datetime,
                     cfg: FeatureConfig = C.DEFAULT_FEATURES) -> DataFrame:
    """Features and churn_label at S from one aggregate, numeric gaps zero-filled."""
    table = build_features(ctx, snapshot, cfg, label=True, keep_snapshot=True)
    return cleaning.sanitize_numeric(table)


def labelled_snapshot_dataset(spark: SparkSession, data_dir: str, snapshot: dt.datetime | None = None,
                              out: str | None = None) -> DataFrame:
    """The labelled training set at S, written (replacing earlier output) and reloaded."""
    ctx = log_context(spark, data_dir)
    table = labelled_dataset(ctx, snapshot or default_snapshot(ctx))
    return write_and_reload(spark, table, out or output_path(spark, "labelled_snapshot_dataset"))


def panel(ctx: LogContext, test_snapshot: dt.datetime, cal: CalendarConfig = C.DEFAULT_CALENDAR,
          cfg: FeatureConfig = C.DEFAULT_FEATURES, include_test: bool = False, packed: bool = False) -> DataFrame:
    """Labelled rows at every calendar snapshot before `test_snapshot` (and at it, if asked); see `feature_panel`."""
    n = sn.require_calendar(sn.calendar_size(test_snapshot, ctx.bounds.min_time, cal))
    table = fe.feature_panel(
        ctx.clean, ctx.event_types, test_snapshot, cal.step, 0 if include_test else 1, n, cfg,
        label=True, observed_end=ctx.bounds.max_time, n_rows=ctx.bounds.n_rows, packed=packed,
    )
    return table if packed else cleaning.sanitize_numeric(table)


def calendar_times(ctx: LogContext, test_snapshot: dt.datetime, cal: CalendarConfig = C.DEFAULT_CALENDAR) -> list[dt.datetime]:
    """The calendar's training snapshots, newest first; fails if there are none."""
    n = sn.require_calendar(sn.calendar_size(test_snapshot, ctx.bounds.min_time, cal))
    return [test_snapshot - dt.timedelta(days=cal.step * k) for k in range(1, n + 1)]


def pooled_training_panel(spark: SparkSession, data_dir: str, cal: CalendarConfig = C.DEFAULT_CALENDAR,
                          out: str | None = None, keep_others: bool = False) -> DataFrame:
    """Labelled rows stacked over every training snapshot, written with one folder for each.

    It replaces earlier output; with `keep_others`, only that of its own snapshots.
    """
    ctx = log_context(spark, data_dir)
    t = default_snapshot(ctx)
    return replace_snapshots(spark, panel(ctx, t, cal), out or output_path(spark, "pooled_training_panel"),
                             calendar_times(ctx, t, cal) if keep_others else None)


class PanelMismatchError(RuntimeError):
    """Raised when the panel differs from the single-snapshot tables."""


def feature_panel_vs_union(spark: SparkSession, data_dir: str, cal: CalendarConfig = C.DEFAULT_CALENDAR,
                           fail: bool = True, out: str | None = None) -> DataFrame:
    """Per training snapshot, whether the pooled panel has the rows of a table built for it alone.

    The comparison is written first; then any unmatched or different row is an error.
    """
    ctx = log_context(spark, data_dir)
    t = default_snapshot(ctx)
    rows = panel(ctx, t, cal)
    alone = fe.features_at_each(ctx.clean, ctx.event_types, calendar_times(ctx, t, cal), observed_end=ctx.bounds.max_time)
    compared = compare_tables(rows, cleaning.sanitize_numeric(alone), [C.SNAPSHOT, C.KEY])
    churned = rows.groupBy(C.SNAPSHOT).agg(F.sum(C.LABEL).cast("long").alias("n_churned"))
    per = compared.groupBy(C.SNAPSHOT).agg(
        F.sum("n_left").alias("n_panel_rows"),
        F.sum("n_right").alias("n_single_rows"),
        F.sum("n_only_left").alias("n_only_panel"),
        F.sum("n_only_right").alias("n_only_single"),
        F.sum("n_different").alias("n_different"),
    )
    table = per.join(churned, C.SNAPSHOT, "left").select(
        C.SNAPSHOT, "n_panel_rows", "n_single_rows", F.coalesce("n_churned", F.lit(0)).alias("n_churned"),
        "n_only_panel", "n_only_single", "n_different",
    )
    stored = write_and_reload(spark, table, out or output_path(spark, "feature_panel_vs_union"))
    if fail and not stored.where("n_only_panel + n_only_single + n_different > 0").isEmpty():
        raise PanelMismatchError("the pooled panel is not the union of its snapshots' own tables")
    return stored


def late_arrival_feature_skew(spark: SparkSession, data_dir: str, cal: CalendarConfig = C.DEFAULT_CALENDAR) -> DataFrame:
    """Per snapshot, how many customers' features look different now from what was loaded then.

    Rows that arrive late make a backtest look better than live scoring, which never saw them.
    """
    ctx = log_context(spark, data_dir)
    t = default_snapshot(ctx)
    return fe.late_arrival_skew(ctx.clean, ctx.event_types, t, cal.step, 0, len(calendar_times(ctx, t, cal)), n_rows=ctx.bounds.n_rows)


def time_split_sets(spark: SparkSession, data_dir: str, pooled: bool = True,
                    cal: CalendarConfig = C.DEFAULT_CALENDAR) -> DataFrame:
    """Rows of the training side (pooled panel or T - 30d) and the test side (T)."""
    ctx = log_context(spark, data_dir)
    t = default_snapshot(ctx)
    test = fe.inactivity_labels(ctx.clean, ctx.event_types, t, 30, ctx.bounds.max_time)
    if pooled:
        n = sn.require_calendar(sn.calendar_size(t, ctx.bounds.min_time, cal))
        train = _label_panel(ctx, t, cal.step, 1, n)
    else:
        train = fe.inactivity_labels(ctx.clean, ctx.event_types, t - dt.timedelta(days=30), 30,
                                     ctx.bounds.max_time)
    cols = [C.SNAPSHOT, C.KEY, C.LABEL]
    return train.select(F.lit("train").alias("split"), *cols).unionByName(
        test.select(F.lit("test").alias("split"), *cols)
    )


def _label_panel(ctx: LogContext, anchor: dt.datetime, step: int, k_first: int, k_last: int,
                 horizon_days: int = 30) -> DataFrame:
    """Cohort and labels only, for many snapshots (the panel without features)."""
    cfg = FeatureConfig(event_types=ctx.event_types, windows=(step,), horizon=horizon_days)
    rows = fe.feature_panel(ctx.clean, ctx.event_types, anchor, step, k_first, k_last, cfg,
                            label=True, observed_end=ctx.bounds.max_time, n_rows=ctx.bounds.n_rows)
    return rows.select(C.SNAPSHOT, C.KEY, C.LABEL)


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per label value (both always present) and the churn rate."""
    labels = inactivity_labels(spark, data_dir)
    counts = labels.agg(
        F.count_if(F.col(C.LABEL) == 0).alias("n0"),
        F.count_if(F.col(C.LABEL) == 1).alias("n1"),
        F.avg(C.LABEL).alias("rate"),
    )
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit(0).alias(C.LABEL), F.col("n0").alias("n_rows"), F.col("rate").alias("churn_rate")),
                F.struct(F.lit(1).alias(C.LABEL), F.col("n1").alias("n_rows"), F.col("rate").alias("churn_rate")),
            )
        ).alias("r")
    ).select("r.*")


def churn_rate_by_snapshot(spark: SparkSession, data_dir: str,
                           cal: CalendarConfig = C.DEFAULT_CALENDAR) -> DataFrame:
    """Cohort size and churn rate at every training snapshot and the test snapshot."""
    ctx = log_context(spark, data_dir)
    t = default_snapshot(ctx)
    n = sn.require_calendar(sn.calendar_size(t, ctx.bounds.min_time, cal))
    labels = _label_panel(ctx, t, cal.step, 0, n)
    per = labels.groupBy(C.SNAPSHOT).agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum(C.LABEL).cast("long").alias("n_churned")
    )
    snaps = spark.range(0, n + 1, numPartitions=1).select(
        (moment(t) - F.make_dt_interval(F.col("id").cast("int") * F.lit(cal.step))).alias(
            C.SNAPSHOT
        )
    )
    return (
        snaps.join(F.broadcast(per), C.SNAPSHOT, "left")
        .select(
            C.SNAPSHOT,
            F.coalesce("n_customers", F.lit(0)).cast("long").alias("n_customers"),
            F.coalesce("n_churned", F.lit(0)).cast("long").alias("n_churned"),
        )
        .withColumn("churn_rate", F.try_divide(F.col("n_churned"), F.col("n_customers")).cast("double"))
    )


def feature_drift_by_snapshot(spark: SparkSession, data_dir: str,
                              cal: CalendarConfig = C.DEFAULT_CALENDAR) -> DataFrame:
    """Mean of every feature at every training snapshot and the test snapshot."""
    ctx = log_context(spark, data_dir)
    t = default_snapshot(ctx)
    n = sn.require_calendar(sn.calendar_size(t, ctx.bounds.min_time, cal))
    rows = fe.feature_panel(ctx.clean, ctx.event_types, t, cal.step, 0, n, C.DEFAULT_FEATURES,
                            label=False, n_rows=ctx.bounds.n_rows)
    feats = fe.feature_columns(C.DEFAULT_FEATURES.with_types(ctx.event_types))
    means = rows.groupBy(C.SNAPSHOT).agg(
        F.count(F.lit(1)).alias("n_customers"),
        *[F.avg(F.col(c).cast("double")).alias(c) for c in feats],
    )
    stack = F.stack(
        F.lit(len(feats)), *[x for c in feats for x in (F.lit(c), F.col(c))]
    ).alias("feature", "mean_value")
    return means.select(C.SNAPSHOT, stack, "n_customers").select(
        C.SNAPSHOT, "feature", "n_customers", "mean_value"
    )


def strong_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with and without any strong interaction, as counts and percentages."""
    ctx = log_context(spark, data_dir)
    per_key = ctx.clean.groupBy(C.KEY).agg(F.bool_or(F.col(C.TYPE).isin(list(ctx.event_types))).alias("s"))
    return per_key.agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if("s").alias("n_with_strong"),
        F.count_if(~F.col("s")).alias("n_without_strong"),
    ).select(
        "*",
        (F.lit(100.0) * F.col("n_with_strong") / F.col("n_customers")).alias("pct_with_strong"),
        (F.lit(100.0) * F.col("n_without_strong") / F.col("n_customers")).alias("pct_without_strong"),
    )


def feature_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Written feature table: one row per key, all columns, no missing feature values."""
    table = customer_features_snapshot(spark, data_dir)
    feats = [c for c in table.columns if c != C.KEY]
    numeric = dict(table.dtypes)

    def missing(c):
        m = F.col(c).isNull()
        if numeric[c] in ("double", "float"):
            m = m | F.isnan(c)
        return F.count_if(m)

    n = F.count(F.lit(1))
    row = table.agg(
        n.alias("n_rows"),
        F.count_distinct(C.KEY).alias("n_distinct_keys"),
        F.greatest(*[missing(c) for c in feats]).alias("_max_missing"),
    )
    return row.select(
        "n_rows",
        "n_distinct_keys",
        F.lit(len(table.columns)).alias("n_columns"),
        F.coalesce(F.try_divide(F.col("_max_missing"), F.col("n_rows")).cast("double"), F.lit(0.0)).alias(
            "max_missing_fraction"
        ),
    ).withColumn(
        "passed", (F.col("n_rows") == F.col("n_distinct_keys")) & (F.col("max_missing_fraction") == 0)
    )


# -- cleaning-level jobs ----------------------------------------------------------------


def strong_event_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows whose type is in the active strong set, repeats kept."""
    ctx_types = log_context(spark, data_dir)
    return cleaning.filter_strong_events(ctx_types.clean, ctx_types.event_types).select(
        *C.LOG_COLUMNS, C.LOADED_AT
    )


def event_window_slice(spark: SparkSession, data_dir: str,
                       snapshot: dt.datetime = dt.datetime(2025, 6, 1), window_days: int = 30,
                       horizon_days: int = 30) -> DataFrame:
    """Clean rows tagged history / trailing / future around a snapshot."""
    return cleaning.slice_events(clean_log(spark, data_dir), snapshot, window_days, horizon_days)
