"""Event-log profiling: volumes, reach, gaps, diversity, concentration, as-of next order.

The log is heavily skewed (one shared account can hold a large share of all
rows), so nothing here windows over a whole customer at event grain. Ordered
per-customer work (gaps, the next order at or after an event) is split by
(customer, day): rows are ordered within each day, and the link across days comes
from a per-(customer, day) summary that has at most one row per active day.
Concentration and per-type statistics aggregate (type, customer) pairs first.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope import config as C
from churnscope.functions.expressions import days_between, floor_days, moment, strip
from churnscope.operators.quantiles import exact_quantiles

QUANTILES = (0.5, 0.75, 0.9, 0.95, 0.99)


# -- log summaries ----------------------------------------------------------------------


def log_profile(raw: DataFrame) -> DataFrame:
    """Rows before and after cleaning, distinct customers and types, time range (one pass)."""
    valid = F.col(C.KEY).isNotNull() & F.col(C.TIME).isNotNull() & F.col(C.TYPE).isNotNull()
    return raw.agg(
        F.count(F.lit(1)).alias("n_raw_rows"),
        F.count_if(valid).alias("n_rows"),
        F.count_distinct(F.when(valid, strip(C.KEY))).alias("n_customers"),
        F.count_distinct(F.when(valid, strip(C.TYPE))).alias("n_event_types"),
        F.min(F.when(valid, F.col(C.TIME))).alias("first_event_time"),
        F.max(F.when(valid, F.col(C.TIME))).alias("last_event_time"),
    )


def top_event_types(clean: DataFrame, n: int = 15) -> DataFrame:
    """The n most frequent types; equal counts ranked by type (binary order)."""
    counts = clean.groupBy(C.TYPE).agg(F.count(F.lit(1)).alias("n_events"))
    w = Window.orderBy(F.desc("n_events"), F.asc(C.TYPE))
    # The grouped table has one row per distinct type, a small bounded set.
    return counts.orderBy(F.desc("n_events"), F.asc(C.TYPE)).limit(n).withColumn(
        "rank", F.row_number().over(w).cast("int")
    )


def missingness(raw: DataFrame, n: int = 20) -> DataFrame:
    """Share of null (and NaN for doubles) values per column, highest first."""
    dtypes = dict(raw.dtypes)

    def missing(c: str) -> Column:
        m = F.col(c).isNull()
        if dtypes[c] in ("double", "float"):
            m = m | F.isnan(c)
        return F.avg(m.cast("double"))

    cols = raw.columns
    wide = raw.agg(*[missing(c).alias(c) for c in cols])
    long = wide.select(
        F.stack(F.lit(len(cols)), *[x for c in cols for x in (F.lit(c), F.col(c))]).alias(
            "column_name", "missing_fraction"
        )
    )
    w = Window.orderBy(F.desc("missing_fraction"), F.asc("column_name"))
    return long.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


# -- ordered per-customer work, split by day ----------------------------------------------


def _day(t: Column) -> Column:
    return F.to_date(t)


def with_previous_time(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `_prev_t`: the previous row's event_time within `keys`, ordered by time.

    Rows are windowed per (keys, day); the first row of a day takes the latest
    time of the customer's previous active day from a per-day summary.
    """
    day_keys = [*keys, "_day"]
    r = rows.withColumn("_day", _day(F.col(C.TIME)))
    per_day = (
        r.groupBy(*day_keys)
        .agg(F.max(C.TIME).alias("_day_max"))
        .withColumn(
            "_prev_day_max",
            F.lag("_day_max").over(Window.partitionBy(*keys).orderBy("_day")),
        )
        .select(*day_keys, "_prev_day_max")
    )
    within = F.lag(C.TIME).over(Window.partitionBy(*day_keys).orderBy(C.TIME))
    return (
        r.withColumn("_prev_in_day", within)
        .join(per_day, day_keys, "left")
        .withColumn("_prev_t", F.coalesce("_prev_in_day", "_prev_day_max"))
        .drop("_prev_in_day", "_prev_day_max", "_day")
    )


def next_order_asof(clean: DataFrame, order_type: str = C.ORDER_TYPE) -> DataFrame:
    """Each non-order row with the key's earliest order at or after it (forward as-of join).

    An order at the same instant qualifies. Within a (key, day) the window's
    range frame sees later and simultaneous rows; the first order of a later day
    comes from a per-(key, day) summary.
    """
    is_order = F.col(C.TYPE) == order_type
    r = clean.select(C.KEY, C.TYPE, C.TIME).withColumn("_day", _day(F.col(C.TIME)))
    w_in_day = Window.partitionBy(C.KEY, "_day").orderBy(F.desc(C.TIME)).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    per_day = r.where(is_order).groupBy(C.KEY, "_day").agg(F.min(C.TIME).alias("_first_order"))
    events = (
        r.withColumn("_in_day", F.min(F.when(is_order, F.col(C.TIME))).over(w_in_day))
        .where(~is_order)
    )
    return _attach_later_orders(events, per_day).select(
        C.KEY,
        C.TYPE,
        C.TIME,
        F.col("next_order_time"),
        days_between(F.col(C.TIME), F.col("next_order_time")).alias("days_to_next_order"),
    )


def _attach_later_orders(events: DataFrame, per_day: DataFrame) -> DataFrame:
    """Fill the next order from later days via the per-(key, day) order summary.

    Order days and event days are merged in one small (key, day) table; a
    backward fill over it (ordered by day, descending) gives for every event day
    the first order strictly after that day.
    """
    ev_days = events.select(C.KEY, "_day").distinct().withColumn("_first_order", F.lit(None).cast("timestamp_ntz"))
    od = per_day.select(C.KEY, "_day", "_first_order")
    days = ev_days.unionByName(od).groupBy(C.KEY, "_day").agg(F.min("_first_order").alias("_first_order"))
    nxt = days.withColumn(
        "_after_day",
        F.min("_first_order").over(
            Window.partitionBy(C.KEY).orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
        ),
    ).select(C.KEY, "_day", "_after_day")
    return (
        events.join(nxt, [C.KEY, "_day"], "left")
        .withColumn("next_order_time", F.coalesce("_in_day", "_after_day"))
    )


def order_follow_rate(clean: DataFrame, within_days: float = 7, n: int = 30,
                      with_counts: bool = False, order_type: str = C.ORDER_TYPE) -> DataFrame:
    """Per non-order type, the fraction of events with an order within d days (0 <= days <= d)."""
    asof = next_order_asof(clean, order_type)
    dd = F.col("days_to_next_order")
    within = (dd >= 0) & (dd <= F.lit(float(within_days)))
    per_type = asof.groupBy(C.TYPE).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.coalesce(within, F.lit(False))).alias("n_followed"),
    ).withColumn(
        f"pct_events_followed_by_order_within_{int(within_days)}d",
        (F.col("n_followed") / F.col("n_events")).cast("double"),
    )
    rate = f"pct_events_followed_by_order_within_{int(within_days)}d"
    out = per_type.orderBy(F.desc(rate), F.asc(C.TYPE)).limit(n)
    if with_counts:
        return out.select(C.TYPE, "n_events", "n_followed", rate)
    return out.select(C.TYPE, rate)


def _gaps(strong: DataFrame) -> DataFrame:
    """Every strong row with its floored gap from the key's previous strong row (null for the first)."""
    with_prev = with_previous_time(strong.select(C.KEY, C.TIME), [C.KEY])
    return with_prev.select(C.KEY, floor_days(F.col("_prev_t"), F.col(C.TIME)).alias("gap_days"))


def strong_gaps(strong: DataFrame) -> DataFrame:
    """Floored whole-day gaps between consecutive strong rows of each key."""
    return _gaps(strong).where(F.col("gap_days").isNotNull())


def _interpolated(values: Column, qs: Sequence[float]) -> Column:
    """Exact quantiles, linear between order statistics (built-in percentile)."""
    return F.percentile(values, F.array(*[F.lit(float(q)) for q in qs]))


def inactivity_return_curve(strong: DataFrame, last_time) -> DataFrame:
    """How likely a customer is still quiet after d days without a strong row (Kaplan-Meier).

    Each active date starts a quiet spell that ends on the customer's next one, or stays open at
    `last_time`, the end of the log. Open spells count only for the days that were observed. One row for
    each whole d up to the longest spell; these are as many as the log has days at most.
    """
    dates = strong.select(C.KEY, _day(F.col(C.TIME)).alias("day")).distinct()
    after = F.lead("day").over(Window.partitionBy(C.KEY).orderBy("day"))
    spells = dates.select(F.datediff(F.coalesce(after, F.to_date(moment(last_time))), "day").alias("quiet_days"), after.isNotNull().alias("returned"))
    ended = spells.where("quiet_days > 0").groupBy("quiet_days").agg(F.count(F.lit(1)).alias("n"), F.count_if("returned").alias("n_returned"))
    days = ended.agg(F.max("quiet_days").alias("last")).select(F.explode(F.sequence(F.lit(1), "last")).alias("quiet_days"))
    left = F.sum(F.coalesce("n", F.lit(0))).over(Window.orderBy(F.desc("quiet_days")))
    table = days.join(ended, "quiet_days", "left").select(
        "quiet_days", left.alias("n_at_risk"), F.coalesce("n_returned", F.lit(0)).cast("long").alias("n_returned")
    )
    still = F.product(1 - F.col("n_returned") / F.col("n_at_risk")).over(Window.orderBy("quiet_days").rowsBetween(Window.unboundedPreceding, 0))
    return table.withColumn("share_still_quiet", still)


def strong_event_gaps(strong: DataFrame, qs: Sequence[float] = QUANTILES) -> DataFrame:
    """Pooled gap distribution: counts, mean, median and upper quantiles (one aggregate)."""
    gap = F.col("gap_days").cast("double")
    g = _gaps(strong).agg(
        F.count(F.lit(1)).alias("n_strong_rows"),
        F.count(gap).alias("n_gaps"),
        F.avg(gap).alias("mean_gap"),
        _interpolated(gap, qs).alias("_q"),
    )
    names = ["median_gap", "q75", "q90", "q95", "q99"]
    return g.select(
        "n_strong_rows", "n_gaps", "mean_gap", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)]
    )


def customer_gap_profile(strong: DataFrame, qs: Sequence[float] = QUANTILES) -> DataFrame:
    """Distribution over customers (2+ strong rows) of each customer's mean gap."""
    per_key = strong_gaps(strong).groupBy(C.KEY).agg(F.avg(F.col("gap_days").cast("double")).alias("g"))
    names = ["p50", "p75", "p90", "p95", "p99"]
    quantiles = exact_quantiles(per_key, [], "g", qs)  # one row, or none without any customer
    out = per_key.agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg("g").alias("mean"),
        F.stddev_samp("g").alias("std"),
        F.min("g").alias("min"),
        F.max("g").alias("max"),
    )
    return out.join(F.broadcast(quantiles), F.lit(True), "left").select(
        "n_customers", "mean", "std", "min", *[F.col("quantiles")[i].alias(nm) for i, nm in enumerate(names)], "max"
    )


# -- per-type statistics over (type, key) pairs -----------------------------------------------


def type_key_counts(clean: DataFrame) -> DataFrame:
    """Rows per (type, key): the table every per-type statistic starts from."""
    return clean.groupBy(C.TYPE, C.KEY).agg(F.count(F.lit(1)).alias("n"))


def event_reach(clean: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per type: total events, distinct customers, events per customer."""
    p = pairs if pairs is not None else type_key_counts(clean)
    return p.groupBy(C.TYPE).agg(
        F.sum("n").cast("long").alias("total_events"),
        F.count(F.lit(1)).alias("unique_customers"),
    ).withColumn("avg_events_per_customer", F.col("total_events") / F.col("unique_customers"))


def median_gap_by_type(clean: DataFrame) -> DataFrame:
    """Median fractional-day gap between consecutive rows of the same (type, key)."""
    with_prev = with_previous_time(clean.select(C.TYPE, C.KEY, C.TIME), [C.TYPE, C.KEY])
    gaps = with_prev.select(
        C.TYPE, days_between(F.col("_prev_t"), F.col(C.TIME)).alias("gap")
    )
    types = clean.select(C.TYPE).distinct()  # a type without gaps has no median, but a row
    medians = exact_quantiles(gaps, [C.TYPE], "gap", [0.5])
    return types.join(medians, C.TYPE, "left").select(C.TYPE, F.col("quantiles")[0].alias("median_gap_days"))


def event_diversity(clean: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per type, customers' distinct-type counts averaged over the type's rows."""
    p = pairs if pairs is not None else type_key_counts(clean)
    diversity = p.groupBy(C.KEY).agg(F.count(F.lit(1)).alias("div"))
    return (
        p.join(diversity, C.KEY)
        .groupBy(C.TYPE)
        .agg((F.sum(F.col("n") * F.col("div")) / F.sum("n")).alias("avg_customer_event_diversity"))
    )


def active_months(clean: DataFrame) -> DataFrame:
    """Per type, distinct calendar months per customer, averaged over customers."""
    months = clean.select(C.TYPE, C.KEY, F.trunc(F.to_date(C.TIME), "month").alias("m")).distinct()
    return (
        months.groupBy(C.TYPE, C.KEY)
        .agg(F.count(F.lit(1)).alias("n_months"))
        .groupBy(C.TYPE)
        .agg(F.avg("n_months").alias("avg_active_months"))
    )


def top_share(clean: DataFrame, top_pct: float = 0.10, pairs: DataFrame | None = None) -> DataFrame:
    """Per type, the share of its rows made by its top max(ceil(n*pct), 1) customers.

    Customers are not ranked one by one: a histogram of per-customer counts
    (one row per distinct count value of a type) with a descending running sum
    finds how many customers of each count level fall inside the top k.
    """
    p = pairs if pairs is not None else type_key_counts(clean)
    hist = p.groupBy(C.TYPE, "n").agg(F.count(F.lit(1)).alias("keys"))
    w = Window.partitionBy(C.TYPE).orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tot = Window.partitionBy(C.TYPE)
    h = hist.select(
        C.TYPE,
        "n",
        "keys",
        (F.sum("keys").over(w) - F.col("keys")).alias("keys_before"),
        F.sum("keys").over(tot).alias("n_keys"),
        F.sum(F.col("n") * F.col("keys")).over(tot).alias("rows"),
    )
    k = F.greatest(F.ceil(F.col("n_keys").cast("double") * F.lit(float(top_pct))), F.lit(1))
    taken = F.greatest(F.least(F.col("keys"), k - F.col("keys_before")), F.lit(0))
    return h.groupBy(C.TYPE).agg(
        (F.sum(taken * F.col("n")) / F.first("rows")).alias("top_10pct_customer_event_share")
    )


def event_type_profile(clean: DataFrame, n: int = 30) -> DataFrame:
    """Reach, gaps, diversity, active months and concentration per type, largest first."""
    pairs = type_key_counts(clean)
    reach = event_reach(clean, pairs)
    out = (
        reach.join(median_gap_by_type(clean), C.TYPE, "left")
        .join(event_diversity(clean, pairs), C.TYPE, "left")
        .join(active_months(clean), C.TYPE, "left")
        .join(top_share(clean, 0.10, pairs), C.TYPE, "left")
    )
    return out.orderBy(F.desc("total_events"), F.asc(C.TYPE)).limit(n).select(
        C.TYPE,
        "total_events",
        "unique_customers",
        "avg_events_per_customer",
        "median_gap_days",
        "avg_customer_event_diversity",
        "avg_active_months",
        "top_10pct_customer_event_share",
    )
