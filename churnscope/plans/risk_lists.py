"""Risk-bucket, contact-list and score-run jobs over stored score files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import config as C
from churnscope.functions.expressions import moment
from churnscope.operators import metrics as mt
from churnscope.operators import risk
from churnscope.operators.cleaning import filter_strong_events
from churnscope.plans.common import clean_log, log_context
from churnscope.session import output_path
from churnscope.sources.tables import read_table, write_and_reload, write_csv, write_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_scores")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.latest_run(_scores(spark, data_dir))


def score_finiteness_check(spark: SparkSession, data_dir: str, fail: bool = True,
                           out: str | None = None) -> DataFrame:
    """Per scoring run: missing and non-finite probabilities; written, then raises if any is found."""
    checked = write_and_reload(spark, risk.finiteness_by_run(_scores(spark, data_dir)),
                               out or output_path(spark, "score_finiteness_check"))
    if fail:
        mt.raise_if_failed(checked, "score finiteness check")
    return checked


def risk_bucket_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score row with its risk bucket."""
    return risk.assign_buckets(_scores(spark, data_dir))


def top_risk_contacts(spark: SparkSession, data_dir: str, n: int = 5000, out: str | None = None) -> DataFrame:
    """The n highest-risk rows of the current score file, written as the contact list."""
    top = risk.top_risk(_current(spark, data_dir), n)
    return write_and_reload(spark, top, out or output_path(spark, "top_risk_contacts"))


def risk_segment_lists(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The sorted critical and high lists of the current score file, each written."""
    current = _current(spark, data_dir)
    base = out or output_path(spark, "risk_segments")
    for b in ("critical", "high"):
        write_table(risk.risk_segment(current, b), os.path.join(base, b))
    return risk.risk_segments(current)


def bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per risk bucket of the current score file."""
    return risk.bucket_counts(_current(spark, data_dir))


def postprocess_risk_lists(spark: SparkSession, data_dir: str, n: int = 5000,
                           out: str | None = None) -> DataFrame:
    """Bucketed scores plus the top-n, critical and high lists and bucket counts, all written."""
    base = out or output_path(spark, "postprocess_risk_lists")
    current = _current(spark, data_dir)
    bucketed = write_and_reload(spark, risk.assign_buckets(current), os.path.join(base, "scores_with_buckets"))
    write_csv(risk.top_risk(bucketed, n), os.path.join(base, "top_risk"), single_file=True)
    for b in ("critical", "high"):
        write_csv(risk.risk_segment(bucketed, b), os.path.join(base, f"{b}_risk"))
    write_csv(risk.bucket_counts(bucketed), os.path.join(base, "bucket_counts"), single_file=True)
    return bucketed


def current_score_upsert(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Apply every run, in scored_at order, to a current table of latest valid scores.

    Each run's invalid rows go to a quarantine table. The set of runs is the list of
    distinct scored_at values, a small calendar of job runs.
    """
    scores = _scores(spark, data_dir)
    base = out or output_path(spark, "current_scores", run_scoped=True)
    runs = [r[0] for r in scores.select(C.SCORED_AT).distinct().orderBy(C.SCORED_AT).collect()]
    current = None
    for i, run_at in enumerate(runs):
        run = scores.where(F.col(C.SCORED_AT) == moment(run_at))
        write_table(risk.invalid_scores(run), os.path.join(base, "quarantine", f"run={i:05d}"))
        current = write_and_reload(spark, risk.merge_run(current, run), os.path.join(base, f"v{i:05d}"))
    if current is None:
        return spark.createDataFrame(
            [], f"{C.KEY} string, {C.PROBABILITY} double, {C.SCORED_AT} timestamp_ntz, {C.BUCKET} string"
        )
    return current


def bucket_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving between buckets from the previous run to the latest one."""
    scores = _scores(spark, data_dir)
    runs = [r[0] for r in scores.select(C.SCORED_AT).distinct().orderBy(F.desc(C.SCORED_AT)).limit(2).collect()]
    if len(runs) < 2:
        raise ValueError("bucket transitions need two scoring runs")
    cur = scores.where(F.col(C.SCORED_AT) == moment(runs[0]))
    prev = scores.where(F.col(C.SCORED_AT) == moment(runs[1]))
    return risk.bucket_transitions(prev, cur)


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime order revenue of current-score customers, per risk bucket."""
    return risk.revenue_at_risk(_current(spark, data_dir), clean_log(spark, data_dir))


def score_drift_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and bucket shares per scoring run, to see scores drift."""
    return risk.drift_by_run(_scores(spark, data_dir))


def score_outcome_by_bucket(spark: SparkSession, data_dir: str, horizon_days: int = 30) -> DataFrame:
    """Actual churn per risk bucket of every scoring run whose outcome the log already covers."""
    ctx, scores = log_context(spark, data_dir), _scores(spark, data_dir)
    last = moment(ctx.bounds.max_time - dt.timedelta(days=horizon_days))
    runs = [row[0] for row in scores.where(F.col(C.SCORED_AT) <= last).select(C.SCORED_AT).distinct().collect()]
    return risk.outcome_by_bucket(scores, filter_strong_events(ctx.clean, ctx.event_types), runs, horizon_days)


def email_contact_list(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Customers at high risk with their email status; who can be emailed, and who can't, are written apart."""
    base = out or output_path(spark, "email_contacts")
    contacts = write_and_reload(spark, risk.email_contacts(_current(spark, data_dir), clean_log(spark, data_dir)), os.path.join(base, "all"))
    reachable = F.col("email_status") == "reachable"
    for name, part in (("reachable", contacts.where(reachable)), ("not_reachable", contacts.where(~reachable))):
        write_table(part.orderBy(F.desc(C.PROBABILITY), F.asc(C.KEY)), os.path.join(base, name))
    return contacts
