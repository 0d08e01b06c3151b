"""Exact ranking metrics, confusion counts and reports, per split.

A split is any set of grouping columns (for example model and snapshot). The
ranking metrics need, for every distinct score of a split, how many positives
and negatives score higher. A running sum over a whole split would put the
split in one task, so the ladder is built in two levels: scores fall into
fixed-width score bands; band totals (at most a few thousand rows per split)
give each band's offset, and a running sum within each (split, band) adds the
rest. Every metric is exact; nothing is binned away.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope import config as C

SCORE_BANDS = 4096


def _band(score: Column, bands: int) -> Column:
    # Scores are probabilities, but out-of-range values must still order
    # correctly: they get the end bands.
    return F.least(F.greatest(F.floor(score * F.lit(bands)), F.lit(-1)), F.lit(bands)).cast("int")


def score_ladder(df: DataFrame, split: Sequence[str], score: str = C.PROBABILITY,
                 label: str = C.LABEL, bands: int = SCORE_BANDS) -> DataFrame:
    """One row per (split, distinct score): pos, neg, pos_above, neg_above, P, N.

    `*_above` count rows of the split with a strictly higher score.
    """
    split = list(split)
    per_score = df.groupBy(*split, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"),
    ).withColumn("_band", _band(F.col(score), bands))
    band_tot = per_score.groupBy(*split, "_band").agg(F.sum("pos").alias("bp"), F.sum("neg").alias("bn"))
    above = Window.partitionBy(*split).orderBy(F.desc("_band")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*split)
    band_off = band_tot.select(
        *split,
        "_band",
        (F.sum("bp").over(above) - F.col("bp")).alias("_bp_above"),
        (F.sum("bn").over(above) - F.col("bn")).alias("_bn_above"),
        F.sum("bp").over(whole).alias("P"),
        F.sum("bn").over(whole).alias("N"),
    )
    within = Window.partitionBy(*split, "_band").orderBy(F.desc(score)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        per_score.join(band_off, [*split, "_band"])
        .select(
            *split,
            score,
            "pos",
            "neg",
            (F.col("_bp_above") + F.sum("pos").over(within) - F.col("pos")).alias("pos_above"),
            (F.col("_bn_above") + F.sum("neg").over(within) - F.col("neg")).alias("neg_above"),
            "P",
            "N",
        )
    )


def roc_auc(df: DataFrame, split: Sequence[str], score: str = C.PROBABILITY,
            label: str = C.LABEL) -> DataFrame:
    """Exact ROC-AUC per split (ties count one half); null without both classes."""
    ladder = score_ladder(df, split, score, label)
    return ladder.groupBy(*split).agg(
        (F.first("P") + F.first("N")).cast("long").alias("n_rows"),
        F.first("P").cast("long").alias("n_positive"),
        F.try_divide(
            F.sum(F.col("neg") * (F.col("pos_above") + F.col("pos") * F.lit(0.5))),
            (F.first("P") * F.first("N")).cast("double"),
        ).alias("roc_auc"),
    ).withColumn(
        "roc_auc", F.when((F.col("n_positive") > 0) & (F.col("n_rows") > F.col("n_positive")), F.col("roc_auc"))
    )


def average_precision(df: DataFrame, split: Sequence[str], score: str = C.PROBABILITY,
                      label: str = C.LABEL) -> DataFrame:
    """Step-sum average precision per split over distinct scores; null with no positives."""
    ladder = score_ladder(df, split, score, label)
    tp = F.col("pos_above") + F.col("pos")
    fp = F.col("neg_above") + F.col("neg")
    return ladder.groupBy(*split).agg(
        (F.first("P") + F.first("N")).cast("long").alias("n_rows"),
        F.first("P").cast("long").alias("n_positive"),
        F.try_divide(F.sum(F.col("pos") * tp / (tp + fp)), F.first("P").cast("double")).alias("pr_auc"),
    ).withColumn("pr_auc", F.when(F.col("n_positive") > 0, F.col("pr_auc")))


def confusion_matrix(df: DataFrame, split: Sequence[str], score: str = C.PROBABILITY,
                     label: str = C.LABEL, threshold: float = 0.5) -> DataFrame:
    """tn, fp, fn, tp per split, predicting 1 when score >= threshold; empty cells 0."""
    y = F.col(label) == 1
    p = F.coalesce(F.col(score) >= F.lit(threshold), F.lit(False))
    return df.groupBy(*split).agg(
        F.count_if(~y & ~p).alias("tn"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
        F.count_if(y & p).alias("tp"),
    )


def classification_report(df: DataFrame, split: Sequence[str], score: str = C.PROBABILITY,
                          label: str = C.LABEL, threshold: float = 0.5) -> DataFrame:
    """Five rows per split: classes '0' and '1', 'accuracy', 'macro avg', 'weighted avg'."""
    cm = confusion_matrix(df, split, score, label, threshold)

    def div(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    s0, s1 = tn + fp, tp + fn
    n = s0 + s1

    def f1(p: Column, r: Column) -> Column:
        return div(F.lit(2.0) * p * r, p + r)

    cls = cm.select(
        *split,
        p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
        div(tn + tp, n).alias("acc"), n.alias("n"),
    )
    P = [F.col(x) for x in ("p0", "r0", "f0", "s0", "p1", "r1", "f1", "s1", "acc", "n")]
    p0c, r0c, f0c, s0c, p1c, r1c, f1c, s1c, accc, nc = P

    def row(lbl: str, p, r, f, s) -> Column:
        return F.struct(
            F.lit(lbl).alias("row_label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("long").alias("support"),
        )

    def wavg(a, b):
        return div(a * s0c + b * s1c, nc)

    rows = F.array(
        row("0", p0c, r0c, f0c, s0c),
        row("1", p1c, r1c, f1c, s1c),
        row("accuracy", F.lit(None), F.lit(None), accc, nc),
        row("macro avg", (p0c + p1c) / 2, (r0c + r1c) / 2, (f0c + f1c) / 2, nc),
        row("weighted avg", wavg(p0c, p1c), wavg(r0c, r1c), wavg(f0c, f1c), nc),
    )
    return cls.select(*split, F.explode(rows).alias("r")).select(*split, "r.*")


def lift_by_decile(df: DataFrame, split: Sequence[str], score: str = C.PROBABILITY,
                   label: str = C.LABEL) -> DataFrame:
    """Churn rate and lift per score decile (rank = 1 + rows scoring strictly higher)."""
    ladder = score_ladder(df, split, score, label)
    n = F.col("P") + F.col("N")
    rank = F.col("pos_above") + F.col("neg_above") + 1
    decile = (F.floor(F.lit(10) * (rank - 1) / n) + 1).cast("int")
    per = ladder.select(*split, decile.alias("decile"), "pos", "neg", "P", "N")
    return per.groupBy(*split, "decile").agg(
        F.sum(F.col("pos") + F.col("neg")).cast("long").alias("n_rows"),
        F.sum("pos").cast("long").alias("n_positive"),
        F.first("P").alias("_P"),
        F.first("N").alias("_N"),
    ).select(
        *split,
        "decile",
        "n_rows",
        "n_positive",
        (F.col("n_positive") / F.col("n_rows")).alias("churn_rate"),
        F.try_divide(
            F.col("n_positive") / F.col("n_rows"), F.col("_P") / (F.col("_P") + F.col("_N"))
        ).alias("lift"),
    ).withColumn("lift", F.when(F.col("lift").isNotNull() & ~F.isnan("lift"), F.col("lift")))


def precision_at_k(df: DataFrame, split: Sequence[str], k: int = 5000, score: str = C.PROBABILITY,
                   label: str = C.LABEL) -> DataFrame:
    """Precision and recall of the top-k list per split; ties at the cut are all included."""
    ladder = score_ladder(df, split, score, label)
    in_list = (F.col("pos_above") + F.col("neg_above") + 1) <= F.lit(k)
    return ladder.groupBy(*split).agg(
        F.sum(F.when(in_list, F.col("pos") + F.col("neg")).otherwise(0)).cast("long").alias("n_contacted"),
        F.sum(F.when(in_list, F.col("pos")).otherwise(0)).cast("long").alias("n_positive"),
        F.first("P").alias("_P"),
    ).select(
        *split,
        F.lit(k).cast("int").alias("k"),
        "n_contacted",
        "n_positive",
        F.try_divide(F.col("n_positive").cast("double"), F.col("n_contacted")).alias("precision"),
        F.try_divide(F.col("n_positive").cast("double"), F.col("_P")).alias("recall"),
    )


class QualityGateError(RuntimeError):
    """Raised when a model's worst split misses a metric floor."""


def quality_gate(roc: DataFrame, pr: DataFrame, by: Sequence[str] = ("model_id",),
                 split_cols: Sequence[str] = ("model_id", C.SNAPSHOT),
                 min_roc: float | None = 0.7, min_pr: float | None = 0.5) -> DataFrame:
    """Worst ROC-AUC and PR-AUC per model over its splits, and whether both meet the floors."""
    joined = roc.join(pr.select(*split_cols, "pr_auc"), list(split_cols), "full")
    agg = joined.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_splits"),
        F.min("roc_auc").alias("worst_roc_auc"),
        F.min("pr_auc").alias("worst_pr_auc"),
    )
    ok = F.lit(True)
    if min_roc is not None:
        ok = ok & F.coalesce(F.col("worst_roc_auc") >= F.lit(min_roc), F.lit(True))
    if min_pr is not None:
        ok = ok & F.coalesce(F.col("worst_pr_auc") >= F.lit(min_pr), F.lit(True))
    return agg.withColumn("passed", ok)


def gate_backtest(splits: DataFrame, min_roc: float | None = 0.7, min_pr: float | None = 0.5) -> DataFrame:
    """One row: splits, those with metrics, their worst values, and whether these meet the floors.

    A floor that is None always holds, as does one without any value to compare.
    """
    worst = splits.agg(
        F.count(F.lit(1)).alias("n_splits"),
        F.count_if(F.col("roc_auc").isNotNull() & F.col("pr_auc").isNotNull()).alias("n_evaluated"),
        F.min("roc_auc").alias("worst_roc_auc"),
        F.min("pr_auc").alias("worst_pr_auc"),
    )
    below = [F.coalesce(F.col(c) < floor, F.lit(False)) for c, floor in (("worst_roc_auc", min_roc), ("worst_pr_auc", min_pr)) if floor is not None]
    return worst.withColumn("passed", ~reduce(Column.__or__, below, F.lit(False)))


def raise_if_failed(checked: DataFrame, what: str) -> None:
    """Signal failure (raise) when any row of a written check has passed = false."""
    bad = checked.where(~F.col("passed")).limit(1).count()
    if bad:
        raise QualityGateError(f"{what}: at least one row failed the check")


def calibration_by_band(df: DataFrame, split: Sequence[str], bands: int = 10, score: str = C.PROBABILITY,
                        label: str = C.LABEL) -> DataFrame:
    """Reliability table: per split and probability band, mean predicted vs observed churn.

    Band b covers [b/bands, (b+1)/bands), the last band includes 1.0.
    """
    band = F.least(F.floor(F.col(score) * F.lit(bands)), F.lit(bands - 1)).cast("int")
    return df.groupBy(*split, band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(score).alias("mean_probability"),
        F.avg(F.col(label).cast("double")).alias("observed_churn_rate"),
    ).select(
        *split,
        "band",
        (F.col("band") / F.lit(float(bands))).alias("band_lower"),
        ((F.col("band") + 1) / F.lit(float(bands))).alias("band_upper"),
        "n_rows",
        "mean_probability",
        "observed_churn_rate",
        (F.col("observed_churn_rate") - F.col("mean_probability")).alias("calibration_gap"),
    )


def _places(shared: DataFrame, split: Sequence[str], score: str) -> DataFrame:
    """shared with `<score>_place`: the share of the other class that the score ranks a customer rightly against."""
    below = (F.col("N") - F.col("neg_above") - F.col("neg") / 2) / F.col("N")
    above = (F.col("pos_above") + F.col("pos") / 2) / F.col("P")
    ladder = score_ladder(shared, split, score).where("P > 0 and N > 0")
    ladder = ladder.select(*split, score, below.alias("_below"), above.alias("_above"))
    place = F.when(F.col(C.LABEL) == 1, F.col("_below")).otherwise(F.col("_above"))
    return shared.join(ladder, [*split, score], "left").withColumn(f"{score}_place", place).drop("_below", "_above")


def compare_models(predictions: DataFrame, critical: float = 1.96) -> DataFrame:
    """Per snapshot and pair of models, whether one ranks the customers that both scored truly better.

    This is DeLong's test for paired ROC-AUCs; ties count half. Customers whose labels differ between the
    models only count in n_conflicting. Without both classes the AUCs are null, and with fewer than two
    customers of either class so are standard_error and better_model.
    """
    split = [C.SNAPSHOT, "model_a", "model_b"]
    side = lambda name: predictions.select(
        C.SNAPSHOT, C.KEY, F.col("model_id").alias(f"model_{name}"), F.col(C.LABEL).alias(f"label_{name}"), F.col(C.PROBABILITY).alias(name)
    )
    shared = side("a").join(side("b"), [C.SNAPSHOT, C.KEY]).where("model_a < model_b")
    conflicting = shared.groupBy(*split).agg(
        F.count_if(F.col("label_a") != F.col("label_b")).alias("n_conflicting")
    )
    agreed = shared.where("label_a = label_b").withColumnRenamed("label_a", C.LABEL).select(*split, C.LABEL, "a", "b")
    churned = F.col(C.LABEL) == 1
    gain = F.col("a_place") - F.col("b_place")
    classes = _places(_places(agreed, split, "a"), split, "b").groupBy(*split).agg(
        F.count_if(churned).alias("n_churned"),
        F.count_if(~churned).alias("n_retained"),
        F.avg(F.when(churned, F.col("a_place"))).alias("auc_a"),
        F.avg(F.when(churned, F.col("b_place"))).alias("auc_b"),
        F.var_samp(F.when(churned, gain)).alias("v1"),
        F.var_samp(F.when(~churned, gain)).alias("v0"),
    )
    error = F.when((F.col("n_churned") > 1) & (F.col("n_retained") > 1), F.sqrt(F.col("v1") / F.col("n_churned") + F.col("v0") / F.col("n_retained")))
    better = F.when(F.col("auc_a") > F.col("auc_b"), F.col("model_a")).otherwise(F.col("model_b"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return conflicting.join(classes, split, "left").withColumn("standard_error", error).select(
        *split, count("n_churned"), count("n_retained"), "n_conflicting", "auc_a", "auc_b", "standard_error",
        F.when(F.abs(F.col("auc_a") - F.col("auc_b")) > critical * F.col("standard_error"), better).alias("better_model"),
    )
