"""Risk buckets, contact lists and score-run maintenance.

A score file is a table of (key, churn_probability[, scored_at]). Runs are
identified by scored_at; the current file is the latest run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope import config as C
from churnscope.functions.expressions import moment, risk_bucket, valid_probability


class NonFiniteScoresError(ValueError):
    """Raised when a score table holds a missing or non-finite probability."""


def assign_buckets(scores: DataFrame) -> DataFrame:
    """Add risk_bucket (right-closed edges 0, .5, .7, .85, 1; null when unbucketable)."""
    return scores.withColumn(C.BUCKET, risk_bucket(C.PROBABILITY))


def latest_run(scores: DataFrame) -> DataFrame:
    """Rows of the latest scored_at run (the current score file)."""
    latest = scores.agg(F.max(C.SCORED_AT).alias("m")).first()["m"]
    return scores.where(F.col(C.SCORED_AT) == moment(latest))


def _rank_key(p: Column) -> Column:
    # Descending by probability with +inf first; NaN and null after all numbers.
    return F.when(F.isnan(p), F.lit(None).cast("double")).otherwise(p).desc_nulls_last()


def top_risk(scores: DataFrame, n: int = 5000) -> DataFrame:
    """The n highest-probability rows (planned as a bounded top-k, not a full sort)."""
    return assign_buckets(scores).orderBy(_rank_key(F.col(C.PROBABILITY)), F.asc(C.KEY)).limit(n).select(
        C.KEY, C.PROBABILITY, C.BUCKET
    )


def risk_segment(scores: DataFrame, bucket: str) -> DataFrame:
    """Rows of one bucket, highest probability first."""
    return (
        assign_buckets(scores)
        .where(F.col(C.BUCKET) == bucket)
        .orderBy(F.desc(C.PROBABILITY), F.asc(C.KEY))
        .select(C.KEY, C.PROBABILITY, C.BUCKET)
    )


def risk_segments(scores: DataFrame, buckets=("critical", "high")) -> DataFrame:
    """The critical and high lists together, each sorted by probability."""
    order = F.array_position(F.array(*[F.lit(b) for b in buckets]), F.col(C.BUCKET))
    return (
        assign_buckets(scores)
        .where(F.col(C.BUCKET).isin(list(buckets)))
        .orderBy(order, F.desc(C.PROBABILITY), F.asc(C.KEY))
        .select(C.KEY, C.PROBABILITY, C.BUCKET)
    )


def bucket_counts(scores: DataFrame) -> DataFrame:
    """Rows per bucket: all four labels always, plus a null row when any score is unbucketable."""
    counts = assign_buckets(scores).groupBy(C.BUCKET).agg(F.count(F.lit(1)).alias("n_rows"))
    spark = scores.sparkSession
    labels = spark.createDataFrame([(b,) for b in C.BUCKET_LABELS], f"{C.BUCKET} string")
    return (
        labels.join(counts, C.BUCKET, "full")
        .select(C.BUCKET, F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
        .orderBy(F.array_position(F.array(*[F.lit(b) for b in C.BUCKET_LABELS]), F.col(C.BUCKET)).asc_nulls_last())
    )


def finiteness_by_run(scores: DataFrame) -> DataFrame:
    """Per run: rows, null, NaN and infinite probabilities, and whether none was found."""
    p = F.col(C.PROBABILITY)
    return scores.groupBy(C.SCORED_AT).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(p.isNull()).alias("n_null"),
        F.count_if(F.isnan(p)).alias("n_nan"),
        F.count_if(F.abs(p) == F.lit(float("inf"))).alias("n_infinite"),
    ).withColumn("passed", (F.col("n_null") + F.col("n_nan") + F.col("n_infinite")) == 0)


def check_scores(scores: DataFrame) -> DataFrame:
    """Fail if any probability is null, NaN or infinite; otherwise return the scores."""
    p = F.col(C.PROBABILITY)
    bad = scores.where(p.isNull() | F.isnan(p) | (F.abs(p) == F.lit(float("inf")))).limit(1).count()
    if bad:
        raise NonFiniteScoresError("score table holds a missing or non-finite churn_probability")
    return scores


def best_valid_per_key(run: DataFrame) -> DataFrame:
    """Per key (and run), the greatest valid probability; invalid rows are ignored."""
    keys = [C.KEY] + ([C.SCORED_AT] if C.SCORED_AT in run.columns else [])
    return run.where(valid_probability(C.PROBABILITY)).groupBy(*keys).agg(
        F.max(C.PROBABILITY).alias(C.PROBABILITY)
    )


def invalid_scores(scores: DataFrame) -> DataFrame:
    """Rows set aside by the upsert: probability missing, non-finite or outside [0, 1]."""
    return scores.where(~F.coalesce(valid_probability(C.PROBABILITY), F.lit(False)))


def merge_run(current: DataFrame | None, run: DataFrame) -> DataFrame:
    """Upsert one run into the current table: per key, the value of the latest valid run.

    Merging is by scored_at, so applying a run twice, or out of order, changes nothing.
    """
    incoming = best_valid_per_key(run)
    if current is None:
        merged = incoming
    else:
        merged = (
            current.select(C.KEY, C.PROBABILITY, C.SCORED_AT)
            .unionByName(incoming)
            .groupBy(C.KEY)
            .agg(F.max_by(F.struct(C.PROBABILITY, C.SCORED_AT), F.col(C.SCORED_AT)).alias("r"))
            .select(C.KEY, "r.*")
        )
    return merged.select(C.KEY, C.PROBABILITY, C.SCORED_AT).withColumn(C.BUCKET, risk_bucket(C.PROBABILITY))


def bucket_transitions(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Customers per (previous bucket, current bucket) for keys valid in both runs."""
    prev = best_valid_per_key(previous.drop(C.SCORED_AT)).select(
        C.KEY, risk_bucket(C.PROBABILITY).alias("previous_bucket")
    )
    cur = best_valid_per_key(current.drop(C.SCORED_AT)).select(
        C.KEY, risk_bucket(C.PROBABILITY).alias("current_bucket")
    )
    return prev.join(cur, C.KEY).groupBy("previous_bucket", "current_bucket").agg(
        F.count(F.lit(1)).alias("n_customers")
    )


def revenue_at_risk(current: DataFrame, clean: DataFrame, order_type: str = C.ORDER_TYPE) -> DataFrame:
    """Lifetime order revenue of current-score customers summed per risk bucket."""
    scored = best_valid_per_key(current.drop(C.SCORED_AT)).select(
        C.KEY, risk_bucket(C.PROBABILITY).alias(C.BUCKET)
    )
    revenue = (
        clean.where((F.col(C.TYPE) == order_type) & F.col(C.AMOUNT).isNotNull())
        .groupBy(C.KEY)
        .agg(F.sum(C.AMOUNT).alias("rev"))
    )
    return (
        scored.join(revenue, C.KEY, "left")
        .groupBy(C.BUCKET)
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.count("rev").alias("n_with_orders"),
            F.coalesce(F.sum("rev"), F.lit(0.0)).alias("total_revenue"),
        )
        .withColumn("avg_revenue", F.col("total_revenue") / F.col("n_customers"))
    )


def drift_by_run(scores: DataFrame) -> DataFrame:
    """Per run: customers with a valid score, their mean score and the share in each risk bucket."""
    p = F.when(valid_probability(C.PROBABILITY), F.col(C.PROBABILITY))
    best = scores.groupBy(C.SCORED_AT, C.KEY).agg(F.max(p).alias("best"))
    share = lambda label: F.avg((risk_bucket("best") == label).cast("double")).alias(f"share_{label}")
    return best.groupBy(C.SCORED_AT).agg(
        F.count("best").alias("n_customers"), F.avg("best").alias("mean_probability"), *map(share, C.BUCKET_LABELS)
    )


def outcome_by_bucket(scores: DataFrame, strong: DataFrame, runs: list, horizon_days: int = 30) -> DataFrame:
    """Per run of `runs` and risk bucket: how many customers had no strong event in the days after it.

    Events are first reduced to the runs they speak for, one row per customer and run.
    """
    day = F.expr(f"interval {24 * horizon_days} hours")
    times = F.array(*map(moment, runs)) if runs else F.array().cast("array<timestamp_ntz>")
    follows = F.filter(times, lambda run: (run < F.col(C.TIME)) & (F.col(C.TIME) <= run + day))
    active = strong.select(C.KEY, F.explode(follows).alias(C.SCORED_AT)).distinct().withColumn("active", F.lit(True))
    best = best_valid_per_key(scores.where(F.array_contains(times, F.col(C.SCORED_AT))))
    return best.join(active, [C.KEY, C.SCORED_AT], "left").groupBy(C.SCORED_AT, risk_bucket(C.PROBABILITY).alias(C.BUCKET)).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if(F.col("active").isNull()).alias("n_churned"),
        F.avg(F.col("active").isNull().cast("double")).alias("churn_rate"),
        F.avg(C.PROBABILITY).alias("mean_probability"),
    )


def email_contacts(current: DataFrame, clean: DataFrame) -> DataFrame:
    """High-risk and critical customers of the current scores, whether email reaches them, and their orders.

    A customer who ever unsubscribed is 'unsubscribed', else one with a hard bounce is
    'undeliverable'; all others are 'reachable', also those the log doesn't know.
    """
    at_risk = best_valid_per_key(current.drop(C.SCORED_AT)).withColumn(C.BUCKET, risk_bucket(C.PROBABILITY))
    ordered = F.col(C.TYPE) == C.ORDER_TYPE
    known = clean.where(F.col(C.TYPE).isin(C.ORDER_TYPE, C.UNSUBSCRIBE_TYPE, C.HARD_BOUNCE_TYPE)).groupBy(C.KEY).agg(
        F.bool_or(F.col(C.TYPE) == C.UNSUBSCRIBE_TYPE).alias("left"),
        F.bool_or(F.col(C.TYPE) == C.HARD_BOUNCE_TYPE).alias("bounced"),
        F.max(F.when(ordered, F.col(C.TIME))).alias("last_order_time"),
        F.sum(F.when(ordered, F.col(C.AMOUNT))).alias("revenue"),
    )
    status = F.when(F.col("left"), "unsubscribed").when(F.col("bounced"), "undeliverable").otherwise("reachable")
    return at_risk.where(F.col(C.BUCKET).isin("high", "critical")).join(known, C.KEY, "left").select(
        C.KEY, C.PROBABILITY, C.BUCKET, status.alias("email_status"), "last_order_time",
        F.coalesce("revenue", F.lit(0.0)).alias("total_revenue"),
    )
