"""Profiling jobs over the interaction log of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import cleaning, profiling as pr
from churnscope.plans.common import clean_log, log_context
from churnscope.sources.tables import read_interactions, read_table


def interaction_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after cleaning, customers, event types and time range."""
    return pr.log_profile(read_interactions(spark, data_dir))


def top_event_types(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The n most frequent clean event types."""
    return pr.top_event_types(clean_log(spark, data_dir), n)


def column_missingness(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Missing share per column of the stored (uncleaned) log, highest first."""
    return pr.missingness(read_interactions(spark, data_dir), n)


def strong_event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of floored days between consecutive strong interactions."""
    ctx = log_context(spark, data_dir)
    return pr.strong_event_gaps(cleaning.filter_strong_events(ctx.clean, ctx.event_types))


def inactivity_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers still inactive after d quiet days, to judge the churn horizon."""
    ctx = log_context(spark, data_dir)
    return pr.inactivity_return_curve(cleaning.filter_strong_events(ctx.clean, ctx.event_types), ctx.bounds.max_time)


def customer_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution over customers of their mean gap between strong interactions."""
    ctx = log_context(spark, data_dir)
    return pr.customer_gap_profile(cleaning.filter_strong_events(ctx.clean, ctx.event_types))


def event_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type: events, customers, events per customer."""
    return pr.event_reach(clean_log(spark, data_dir))


def median_gap_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fractional-day gap between a customer's consecutive events of a type."""
    return pr.median_gap_by_type(clean_log(spark, data_dir))


def event_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type, its customers' distinct-type counts averaged over the type's events."""
    return pr.event_diversity(clean_log(spark, data_dir))


def active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type, distinct active calendar months per customer, averaged."""
    return pr.active_months(clean_log(spark, data_dir))


def top_decile_event_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type, share of its events made by its most active tenth of customers."""
    return pr.top_share(clean_log(spark, data_dir), 0.10)


def event_type_profile(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """All per-type statistics side by side, largest types first."""
    return pr.event_type_profile(clean_log(spark, data_dir), n)


def next_order_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-order interaction with the customer's next order at or after it."""
    return pr.next_order_asof(clean_log(spark, data_dir))


def order_follow_rate(spark: SparkSession, data_dir: str, within_days: float = 7, n: int = 30) -> DataFrame:
    """Per type, the fraction of events followed by an order within `within_days`."""
    return pr.order_follow_rate(clean_log(spark, data_dir), within_days, n)


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required and optional columns of the stored log and of the raw export."""
    a = cleaning.column_presence(read_table(spark, data_dir, "interactions"), "interactions")
    b = cleaning.column_presence(read_table(spark, data_dir, "interaction_export"), "interaction_export")
    return a.unionByName(b)


def normalize_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored log with channel, shop and direction stripped of outer white space."""
    return cleaning.normalize_dimensions(read_interactions(spark, data_dir))


def approx_distinct_customers_by_month_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and approximate distinct customers per calendar month and type."""
    from churnscope.operators.approx import approx_customers_by_month_type

    return approx_customers_by_month_type(clean_log(spark, data_dir))


def approx_strong_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of days between consecutive strong interactions."""
    from churnscope.operators.approx import approx_gap_quantiles

    ctx = log_context(spark, data_dir)
    return approx_gap_quantiles(cleaning.filter_strong_events(ctx.clean, ctx.event_types))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of churn probability per scoring run."""
    from churnscope.operators.approx import approx_score_deciles

    return approx_score_deciles(read_table(spark, data_dir, "churn_scores"))
