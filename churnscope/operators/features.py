"""Point-in-time customer features and future-inactivity labels.

The feature table has one row per customer seen by the snapshot S. Every
feature except cohort membership comes from *strong* history (strong rows at
or before S). All features of one snapshot are one `groupBy(key).agg(...)` of
conditional aggregates: a single shuffle, with partial aggregation on the map
side so a customer holding a large share of the log is pre-combined before it
reaches its reducer.

Many snapshots (the pooled panel) are built without one pass per snapshot:
events are first reduced to (key, type, day offset from the anchor) cells. Each
cell is sent only to the snapshots whose windows or label window hold it, and
lifetime values are running totals over a customer's snapshots (section "Panels"
below).

Distinct active days are bits of a few whole numbers, merged with bit_or, so
every aggregate here has a buffer of fixed size and uses the fast hash aggregate.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope import config as C
from churnscope.config import FeatureConfig
from churnscope.functions.expressions import add_days, days_between, floor_days, moment
from churnscope.operators import model, panels

LONG = "long"


def window_suffix(w: int) -> str:
    return f"last_{w}d"


def count_column(event_type: str, w: int) -> str:
    return f"cnt_{event_type}_{window_suffix(w)}"


def feature_columns(cfg: FeatureConfig = C.DEFAULT_FEATURES) -> list[str]:
    """The feature columns, in feature-table order (the key excluded)."""
    ws = cfg.windows
    cols = ["recency_days"]
    cols += [f"n_events_{window_suffix(w)}" for w in ws]
    cols += [f"active_days_{window_suffix(w)}" for w in ws]
    cols += [count_column(e, w) for w in ws for e in cfg.count_types]
    cols += ["n_orders", "total_revenue", "avg_order_value"]
    cols += [f"freq_trend_{a}_{b}" for a, b in zip(ws, ws[1:])]
    cols += [f"active_ratio_{ws[0]}d"]
    cols += [f"inactive_{n}d" for n in cfg.inactivity_thresholds]
    cols += ["has_any_strong_event_hist"]
    return cols


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    return moment(value)


class LabelWindowNotObserved(ValueError):
    """Raised when S + H lies after the end of the observed log."""


def check_label_window(snapshot: dt.datetime, horizon_days: float, observed_end: dt.datetime | None):
    if observed_end is not None and snapshot + dt.timedelta(days=horizon_days) > observed_end:
        raise LabelWindowNotObserved(
            f"label window ({snapshot} + {horizon_days} days) ends after the observed log "
            f"({observed_end}); pass an earlier snapshot or a later observation end"
        )


# ---------------------------------------------------------------------------
# Finishing: fills, ratios, flags, column order (shared by both builders)
# ---------------------------------------------------------------------------


def _feature_values(snapshot: Column, cfg: FeatureConfig, prefix: str = "_") -> list[Column]:
    """The feature columns, in order, from aggregates named prefix + value."""
    ws = cfg.windows

    def value(name: str) -> Column:
        return F.col(prefix + name)

    def total(name: str) -> Column:
        return F.coalesce(value(name), F.lit(0))

    has_hist = value("last_strong").isNotNull()
    recency = floor_days(value("last_strong"), snapshot)
    exprs = [F.coalesce(recency, F.lit(cfg.recency_fill)).cast(LONG).alias("recency_days")]
    exprs += [total(f"n_{w}").cast(LONG).alias(f"n_events_{window_suffix(w)}") for w in ws]
    days = {w: _active_days(w, ws, value) for w in ws}
    exprs += [days[w].cast(LONG).alias(f"active_days_{window_suffix(w)}") for w in ws]
    exprs += [total(f"cnt_{w}_{e}").cast(LONG).alias(count_column(e, w)) for w in ws for e in cfg.count_types]
    n_orders = total("n_orders").cast(LONG)
    revenue = total("revenue")
    exprs.append(n_orders.alias("n_orders"))
    exprs.append(revenue.cast("double").alias("total_revenue"))
    exprs.append(F.when(n_orders > 0, revenue / n_orders).otherwise(F.lit(0.0)).alias("avg_order_value"))
    for a, b in zip(ws, ws[1:]):
        exprs.append((total(f"n_{a}") / (total(f"n_{b}") + F.lit(1))).cast("double").alias(f"freq_trend_{a}_{b}"))
    exprs.append((days[ws[0]] / F.lit(float(ws[0]))).alias(f"active_ratio_{ws[0]}d"))
    for n in cfg.inactivity_thresholds:
        exprs.append(F.when(has_hist & (recency > n), 1).otherwise(0).cast("int").alias(f"inactive_{n}d"))
    exprs.append(has_hist.cast("int").alias("has_any_strong_event_hist"))
    return exprs


def _finish(agg: DataFrame, snapshot: Column, cfg: FeatureConfig, label: bool,
            keep_snapshot: bool) -> DataFrame:
    exprs = [snapshot.alias(C.SNAPSHOT)] if keep_snapshot else []
    exprs += [F.col(C.KEY), *_feature_values(snapshot, cfg)]
    if label:
        exprs.append((1 - F.coalesce(F.col("_active"), F.lit(False)).cast("int")).cast("int").alias(C.LABEL))
    return agg.select(*exprs)


# ---------------------------------------------------------------------------
# Distinct active days
# ---------------------------------------------------------------------------
#
# A date's age is the number of dates from it to the snapshot's. Within a window
# of w days every date of age below w counts whole, and the date of age w counts
# only for rows after S - w. So a window's days are the set bits below w of one
# bitmap that all windows share, and one more if the edge date has such a row.

WORD_BITS = 64


def _day_words(windows: Sequence[int]) -> range:
    return range(-(-max(windows) // WORD_BITS))


def _day_bit(age: Column, word: int) -> Column:
    """The bit of a date in the given 64-bit word of the bitmap, else 0."""
    place = age - WORD_BITS * word
    bit = F.call_function("shiftleft", F.lit(1).cast(LONG), place.cast("int"))
    return F.when((place >= 0) & (place < WORD_BITS), bit).otherwise(F.lit(0).cast(LONG))


def _active_days(w: int, windows: Sequence[int], value) -> Column:
    days = F.coalesce(value(f"edge_{w}").cast(LONG), F.lit(0))
    for word in _day_words(windows):
        bits = min(max(w - WORD_BITS * word, 0), WORD_BITS)
        mask = -1 if bits == WORD_BITS else (1 << bits) - 1
        days = days + F.bit_count(F.coalesce(value(f"days_{word}"), F.lit(0).cast(LONG)).bitwiseAND(F.lit(mask).cast(LONG)))
    return days


# ---------------------------------------------------------------------------
# One snapshot
# ---------------------------------------------------------------------------


def customer_features(
    clean: DataFrame,
    event_types: Iterable[str],
    snapshot: dt.datetime,
    cfg: FeatureConfig = C.DEFAULT_FEATURES,
    label: bool = False,
    observed_end: dt.datetime | None = None,
    keep_snapshot: bool = False,
) -> DataFrame:
    """Feature table at S (and the churn label when `label`), one row per cohort key.

    The cohort is every key with any clean row at or before S. With `label`,
    churn_label is 1 when the key has no strong row in (S, S + H]; the job
    refuses a label window that ends after `observed_end`.
    """
    cfg = cfg.with_types(event_types)
    if label:
        check_label_window(snapshot, cfg.horizon, observed_end)
    s = _ts(snapshot)
    agg = (
        clean.select(C.KEY, C.TIME, C.TYPE, C.AMOUNT)
        .where(F.col(C.TIME) <= (add_days(s, cfg.horizon) if label else s))
        .groupBy(C.KEY)
        .agg(*_row_aggregates(cfg, s, label))
        .where(F.col("_in_cohort"))
    )
    return _finish(agg, s, cfg, label, keep_snapshot)


def features_at_each(
    clean: DataFrame,
    event_types: Iterable[str],
    snapshots: Sequence[dt.datetime],
    cfg: FeatureConfig = C.DEFAULT_FEATURES,
    observed_end: dt.datetime | None = None,
) -> DataFrame:
    """The labelled feature tables of several snapshots, each computed on its own from all its rows.

    Rows are copied to every snapshot whose windows or label window hold them. Older rows count towards
    lifetime values only: these are added up per customer and span between snapshots before they are
    copied. `feature_panel` gives the same rows for less; this is what it is checked against.
    """
    cfg = cfg.with_types(event_types)
    check_label_window(max(snapshots), cfg.horizon, observed_end)
    t, s = F.col(C.TIME), F.col(C.SNAPSHOT)
    longest, all_of_them = max(cfg.windows), F.array(*map(moment, sorted(snapshots)))
    rows = clean.select(C.KEY, C.TIME, C.TYPE, C.AMOUNT, F.explode(_held_by(all_of_them, cfg)).alias(C.SNAPSHOT))
    recent = rows.groupBy(C.SNAPSHOT, C.KEY).agg(*_row_aggregates(cfg, s, True))
    spans = clean.withColumn("_later", F.filter(all_of_them, lambda at: t <= add_days(at, -longest))).where(F.size("_later") > 0)
    spans = spans.groupBy(C.KEY, F.size("_later").alias("_later")).agg(*_lifetime_aggregates(cfg, F.col(C.TYPE).isin(list(cfg.event_types))))
    copied = spans.withColumn(C.SNAPSHOT, F.explode(F.slice(all_of_them, -F.col("_later"), F.col("_later"))))
    before = copied.groupBy(C.SNAPSHOT, C.KEY).agg(
        F.max("_last_strong").alias("_old_last_strong"), F.sum("_n_orders").alias("_old_n_orders"), F.sum("_revenue").alias("_old_revenue")
    )
    both = recent.join(before.withColumn("_old", F.lit(True)), [C.SNAPSHOT, C.KEY], "full")
    total = lambda name: F.coalesce(F.col(name) + F.col(f"_old{name}"), name, f"_old{name}")
    agg = both.withColumns({
        "_last_strong": F.greatest("_last_strong", "_old_last_strong"), "_n_orders": total("_n_orders"), "_revenue": total("_revenue"),
    }).where(F.col("_in_cohort") | F.col("_old"))
    return _finish(agg, s, cfg, label=True, keep_snapshot=True)


def _held_by(snapshots: Column, cfg: FeatureConfig) -> Column:
    """Those of an array of snapshots whose longest window or label window holds a row."""
    t = F.col(C.TIME)
    return F.filter(snapshots, lambda at: (t <= add_days(at, cfg.horizon)) & (t > add_days(at, -max(cfg.windows))))


def _lifetime_aggregates(cfg: FeatureConfig, strong_hist: Column) -> list[Column]:
    """Aggregates of all strong rows up to a snapshot, however old."""
    amount = F.when(strong_hist & (F.col(C.TYPE) == cfg.order_type), F.col(C.AMOUNT))
    return [F.max(F.when(strong_hist, F.col(C.TIME))).alias("_last_strong"), F.count(amount).alias("_n_orders"), F.sum(amount).alias("_revenue")]


def _row_aggregates(cfg: FeatureConfig, s: Column, label: bool) -> list[Column]:
    """Aggregates of one customer's rows up to a snapshot s, or up to the end of its label window."""
    t = F.col(C.TIME)
    typ = F.col(C.TYPE)
    strong = typ.isin(list(cfg.event_types))
    hist = t <= s
    strong_hist = strong & hist
    aggs = _lifetime_aggregates(cfg, strong_hist)
    age = F.date_diff(F.to_date(s), F.to_date(t))
    for word in _day_words(cfg.windows):
        aggs.append(F.bit_or(F.when(strong_hist, _day_bit(age, word))).alias(f"_days_{word}"))
    for w in cfg.windows:
        in_w = strong & (t > add_days(s, -w)) & hist
        aggs.append(F.count_if(in_w).alias(f"_n_{w}"))
        aggs.append(F.bool_or(in_w & (age == w)).alias(f"_edge_{w}"))
        for e in cfg.count_types:
            aggs.append(F.count_if(in_w & (typ == e)).alias(f"_cnt_{w}_{e}"))
    if label:
        aggs.append(F.bool_or(strong & (t > s)).alias("_active"))
    aggs.append(F.bool_or(hist).alias("_in_cohort"))
    return aggs


def cohort(clean: DataFrame, snapshot: dt.datetime) -> DataFrame:
    """Distinct keys with any clean row (any type) at or before S."""
    s = _ts(snapshot)
    return (
        clean.where(F.col(C.TIME) <= s)
        .select(C.KEY)
        .distinct()
        .select(s.alias(C.SNAPSHOT), C.KEY)
    )


def inactivity_labels(
    clean: DataFrame,
    event_types: Iterable[str],
    snapshot: dt.datetime,
    horizon_days: int = 30,
    observed_end: dt.datetime | None = None,
) -> DataFrame:
    """active_next and churn_label for every cohort key at S.

    A key is active when it has a strong row in (S, S + H]; non-strong rows after
    S are not activity. One aggregate replaces the semi/anti-join split.
    """
    check_label_window(snapshot, horizon_days, observed_end)
    s = _ts(snapshot)
    t = F.col(C.TIME)
    strong = F.col(C.TYPE).isin(list(event_types))
    active = F.bool_or(strong & (t > s)).cast("int")
    return (
        clean.where(t <= add_days(s, horizon_days))
        .groupBy(C.KEY)
        .agg(F.bool_or(t <= s).alias("_in_cohort"), active.alias(f"active_next_{horizon_days}d"))
        .where(F.col("_in_cohort"))
        .select(
            s.alias(C.SNAPSHOT),
            C.KEY,
            F.col(f"active_next_{horizon_days}d"),
            (1 - F.col(f"active_next_{horizon_days}d")).cast("int").alias(C.LABEL),
        )
    )


# ---------------------------------------------------------------------------
# Single features on strong rows (used alone they omit keys with no qualifying row)
# ---------------------------------------------------------------------------


def recency_feature(strong: DataFrame, snapshot: dt.datetime) -> DataFrame:
    """Floored days from each key's latest strong row to S (negative if it is after S)."""
    return strong.groupBy(C.KEY).agg(
        floor_days(F.max(C.TIME), _ts(snapshot)).alias("recency_days")
    )


def _in_window(snapshot: dt.datetime, window_days: int) -> Column:
    s = _ts(snapshot)
    t = F.col(C.TIME)
    return (t > add_days(s, -window_days)) & (t <= s)


def frequency_feature(strong: DataFrame, snapshot: dt.datetime, window_days: int = 30) -> DataFrame:
    """Strong rows per key in (S - w, S], repeats counted."""
    return (
        strong.where(_in_window(snapshot, window_days))
        .groupBy(C.KEY)
        .agg(F.count(F.lit(1)).alias(f"n_events_{window_suffix(window_days)}"))
    )


def active_days_feature(strong: DataFrame, snapshot: dt.datetime, window_days: int = 30) -> DataFrame:
    """Distinct calendar dates with strong activity in (S - w, S]; at most w + 1."""
    return (
        strong.where(_in_window(snapshot, window_days))
        .groupBy(C.KEY)
        .agg(F.size(F.collect_set(F.to_date(C.TIME))).cast(LONG).alias(f"active_days_{window_suffix(window_days)}"))
    )


def event_type_counts(strong: DataFrame, event_types: Sequence[str], snapshot: dt.datetime,
                      window_days: int = 30) -> DataFrame:
    """One zero-filled cnt_{type}_last_{w}d column per configured type (never data-dependent)."""
    types = sorted(set(event_types))
    typ = F.col(C.TYPE)
    return (
        strong.where(_in_window(snapshot, window_days))
        .groupBy(C.KEY)
        .agg(*[F.count_if(typ == e).alias(count_column(e, window_days)) for e in types])
    )


def order_value_features(strong: DataFrame, order_type: str = C.ORDER_TYPE) -> DataFrame:
    """Lifetime n_orders (non-null amounts), total_revenue (0 if none) and avg (null if none)."""
    orders = strong.where(F.col(C.TYPE) == order_type)
    n = F.count(C.AMOUNT)
    total = F.coalesce(F.sum(C.AMOUNT), F.lit(0.0))
    return orders.groupBy(C.KEY).agg(
        n.alias("n_orders"),
        total.alias("total_revenue"),
        F.when(n > 0, total / n).alias("avg_order_value"),
    )


# ---------------------------------------------------------------------------
# Panels: many snapshots in one aggregate
# ---------------------------------------------------------------------------
#
# Snapshots are S_k = A - k * step days for k in [k_first, k_last], where A is
# an anchor instant; a larger k is an older snapshot. Each clean row gets its
# whole-day offset d = floor((A - t) / 1 day). With windows, horizon and step in
# whole days:
#   t <= S_k              <=>  d >= k*step
#   S_k - w < t <= S_k    <=>  k*step <= d < k*step + w
#   S_k < t <= S_k + H    <=>  k*step - H <= d < k*step
# so rows are first reduced to (key, type, d) cells; types outside the event set
# are folded into one null type. A cell is copied to the snapshots whose longest
# window or label window holds it, and to the oldest one whose history does, where
# it enters its customer's lifetime values. Those are running totals from older to
# newer snapshots; snapshots that no cell of a customer reaches repeat them.
#
# All rows of a cell have one of two dates: of age d, or of age d + 1, seen from A.


#: Rows of the log that one task reduces to cells, and whose customers' panel rows one task builds in memory.
ROWS_PER_TASK = 200_000


def _cells(clean: DataFrame, cfg: FeatureConfig, a: Column, days_before: int, n_rows: int | None, known: Column | None = None) -> DataFrame:
    """(key, type, day offset) cells of the rows up to `days_before` days before A, split by `known` if given.

    Rows are dealt out by cell and then cells by customer, both times to more partitions for larger
    logs. Everything that follows works by customer, so only the cells are shuffled and not the much
    larger rows made from them. A customer has few cells, however many rows.
    """
    n = clean.count() if n_rows is None else n_rows
    parts = max(clean.sparkSession.sparkContext.defaultParallelism, math.ceil(n / ROWS_PER_TASK))
    split = [] if known is None else [known.alias("_known")]
    t, typ = F.col(C.TIME), F.col(C.TYPE)
    age = F.date_diff(F.to_date(a), F.to_date("_t"))
    amount = F.when(F.col("_type") == cfg.order_type, F.col(C.AMOUNT))
    return (
        clean.where(t <= add_days(a, -days_before))
        .select(
            C.KEY,
            floor_days(t, a).alias("_d"),
            F.when(typ.isin(list(cfg.event_types)), typ).alias("_type"),
            t.alias("_t"),
            F.col(C.AMOUNT),
            *split,
        )
        .repartition(parts, C.KEY, "_type", "_d")
        .groupBy(C.KEY, "_type", "_d", *(["_known"] if split else []))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.max("_t").alias("_tmax"),
            F.count(amount).alias("_amt_n"),
            F.sum(amount).alias("_amt_sum"),
            F.bool_or(age == F.col("_d")).alias("_on"),
            F.bool_or(age > F.col("_d")).alias("_before"),
        )
        .repartition(parts, C.KEY)
    )


def _cell_aggregates(cfg: FeatureConfig, off: Column, seen: Column, enters: Column, prefix: str = "_") -> list[Column]:
    """Aggregates of the cells that reach a customer's snapshot, off = k*step days before A.

    `seen` says whether the snapshot knows a cell, `enters` whether the cell enters the lifetime
    values there.
    """
    strong, dd = F.col("_type").isNotNull(), F.col("_d") - off
    hist = strong & seen & (dd >= 0)
    aggs = []
    for word in _day_words(cfg.windows):
        on = F.when(F.col("_on"), _day_bit(dd, word)).otherwise(F.lit(0).cast(LONG))
        before = F.when(F.col("_before"), _day_bit(dd + 1, word)).otherwise(F.lit(0).cast(LONG))
        aggs.append(F.bit_or(F.when(hist, on.bitwiseOR(before))).alias(f"{prefix}days_{word}"))
    for w in cfg.windows:
        in_w = hist & (dd < w)
        aggs.append(F.sum(F.when(in_w, F.col("_n")).otherwise(0)).alias(f"{prefix}n_{w}"))
        aggs.append(F.bool_or(hist & F.col("_before") & (dd == w - 1)).alias(f"{prefix}edge_{w}"))
        for e in cfg.count_types:
            aggs.append(F.sum(F.when(in_w & (F.col("_type") == e), F.col("_n")).otherwise(0)).alias(f"{prefix}cnt_{w}_{e}"))
    aggs.append(F.max(F.when(enters & strong, F.col("_tmax"))).alias(f"{prefix}last_strong"))
    aggs.append(F.sum(F.when(enters, F.col("_amt_n")).otherwise(0)).alias(f"{prefix}n_orders"))
    aggs.append(F.sum(F.when(enters, F.col("_amt_sum"))).alias(f"{prefix}revenue"))
    aggs.append(F.bool_or(enters).alias(f"{prefix}in_cohort"))
    return aggs


#: Lifetime values and how they add up from older to newer snapshots.
_LIFETIME = {"last_strong": F.max, "n_orders": F.sum, "revenue": F.sum, "in_cohort": F.bool_or}


def _over_snapshots(rows: DataFrame, k_first: int, prefixes: Sequence[str] = ("_",)) -> DataFrame:
    """Run up the lifetime values of (k, key) rows and add the snapshots that no cell reached.

    There is one row per customer and snapshot here, so no customer is too large for a window.
    """
    older = Window.partitionBy(C.KEY).orderBy(F.desc("_k"))
    totals = {p + name: add_up(p + name).over(older.rowsBetween(Window.unboundedPreceding, 0))
              for p in prefixes for name, add_up in _LIFETIME.items()}
    newer = F.coalesce(F.lead("_k").over(older) + 1, F.lit(k_first))
    filled = rows.withColumns(totals | {"_down_to": newer}).withColumn("_own", F.explode(F.sequence("_down_to", "_k")))
    here = F.col("_own") == F.col("_k")
    in_windows = [F.when(here, F.col(c)).alias(c) for c in rows.columns if c not in {"_k", C.KEY, *totals}]
    return filled.select(F.col("_own").alias("_k"), C.KEY, *totals, *in_windows)


def feature_panel(
    clean: DataFrame,
    event_types: Iterable[str],
    anchor: dt.datetime,
    step_days: int,
    k_first: int,
    k_last: int,
    cfg: FeatureConfig = C.DEFAULT_FEATURES,
    label: bool = True,
    observed_end: dt.datetime | None = None,
    n_rows: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Labelled feature rows for every snapshot A - k*step, k in [k_first, k_last].

    Equals the union of `customer_features(..., keep_snapshot=True)` over those
    snapshots; one row per (snapshot_time, key) of each snapshot's cohort. `n_rows` is the size of
    the log, if known; else its rows are counted. With `packed`, labelled rows have their model inputs
    in one column, as `model.pack_inputs` leaves them.
    """
    cfg = cfg.with_types(event_types)
    if k_last < k_first:
        raise ValueError("empty snapshot range")
    if label:
        newest = anchor - dt.timedelta(days=k_first * step_days)
        check_label_window(newest, cfg.horizon, observed_end)
    cells = _cells(clean, cfg, moment(anchor), k_first * step_days - (cfg.horizon if label else 0), n_rows)
    cells = cells.select(C.KEY, "_type", "_d", "_n", "_amt_n", "_amt_sum", "_on", "_before")
    schema = panels.panel_schema(feature_columns(cfg), label)
    names = schema.names

    def build(batches: Iterable) -> Iterable:
        return panels.panel_batches(batches, names, cfg, anchor, step_days, k_first, k_last, label)

    if not packed:
        return cells.mapInArrow(build, schema)
    return model.packed_rows(cells, build, schema, (C.KEY, C.SNAPSHOT, C.LABEL), True)


def _oldest_snapshot(step_days: int, k_last: int) -> Column:
    """The oldest snapshot whose history holds a cell; below k_first if none does."""
    return F.least(F.lit(k_last), F.floor(F.col("_d") / F.lit(step_days)).cast("int"))


def _reached(cfg: FeatureConfig, step_days: int, k_first: int, k_last: int, horizon: int, *enters: Column) -> Column:
    """Snapshots that a cell is copied to: those whose windows hold it, and those where it enters."""
    d, step = F.col("_d"), F.lit(step_days)
    lowest = F.greatest(F.lit(k_first), (F.floor((d - max(cfg.windows)) / step) + 1).cast("int"))
    highest = F.least(F.lit(k_last), F.floor((d + horizon) / step).cast("int"))
    in_windows = F.when(F.col("_type").isNotNull() & (lowest <= highest), F.sequence(lowest, highest))
    entering = F.filter(F.array(*enters), lambda k: k >= k_first)
    return F.array_distinct(F.concat(F.coalesce(in_windows, F.array().cast("array<int>")), entering))


def late_arrival_skew(
    clean: DataFrame,
    event_types: Iterable[str],
    anchor: dt.datetime,
    step_days: int,
    k_first: int,
    k_last: int,
    cfg: FeatureConfig = C.DEFAULT_FEATURES,
    n_rows: int | None = None,
) -> DataFrame:
    """Per snapshot A - k*step, how many customers' features late rows have changed since.

    Features 'now' come from all rows, those 'then' from rows that were loaded by the snapshot.
    n_unknown customers had no row yet, n_changed ones have another whole-number feature now.
    Both come from one aggregate: a row enters 'then' at the oldest snapshot that follows both
    its event and its loading.
    """
    cfg = cfg.with_types(event_types)
    a = moment(anchor)
    loaded = F.floor(days_between(F.col(C.LOADED_AT), a) / F.lit(step_days)).cast("int")
    # Rows loaded in time for every snapshot share one value, so that cells stay few.
    known = F.least(loaded, F.floor(days_between(F.col(C.TIME), a) / F.lit(step_days)).cast("int"), F.lit(k_last))
    cells = _cells(clean, cfg, a, k_first * step_days, n_rows, F.greatest(known, F.lit(k_first - 1)))
    placed = cells.withColumn("_enter", _oldest_snapshot(step_days, k_last))
    reached = placed.withColumn("_k", F.explode(_reached(cfg, step_days, k_first, k_last, 0, F.col("_enter"), F.col("_known"))))
    off, k = F.col("_k") * F.lit(step_days), F.col("_k")
    now = _cell_aggregates(cfg, off, F.lit(True), k == F.col("_enter"), "_now_")
    then = _cell_aggregates(cfg, off, k <= F.col("_known"), k == F.col("_known"), "_then_")
    rows = _over_snapshots(reached.groupBy("_k", C.KEY).agg(*now, *then), k_first, ("_now_", "_then_")).where(F.col("_now_in_cohort"))
    snapshot = a - F.make_dt_interval(k * F.lit(step_days))
    both = rows.select(
        snapshot.alias(C.SNAPSHOT),
        F.coalesce("_then_in_cohort", F.lit(False)).alias("known"),
        F.struct(*_feature_values(snapshot, cfg, "_now_")).alias("now"),
        F.struct(*_feature_values(snapshot, cfg, "_then_")).alias("then"),
    )
    whole = [f.name for f in both.schema["now"].dataType if f.dataType.typeName() in ("long", "integer")]
    differs = ~F.struct(*(F.col(f"now.{c}") for c in whole)).eqNullSafe(F.struct(*(F.col(f"then.{c}") for c in whole)))
    counts = both.groupBy(C.SNAPSHOT).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if(~F.col("known")).alias("n_unknown"),
        F.count_if(F.col("known") & differs).alias("n_changed"),
    )
    return counts.withColumn("affected_share", (F.col("n_unknown") + F.col("n_changed")) / F.col("n_customers"))
