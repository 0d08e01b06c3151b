"""Schema checks, cleaning, the strong-event filter and snapshot slices.

All operators are narrow transformations (no shuffle): they run where the data
is read, and Catalyst pushes their filters and column choice into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope import config as C
from churnscope.functions.expressions import (
    moment,
    add_days,
    nan_to_null,
    parse_amount,
    parse_event_time,
    strip,
    zero_if_missing,
)


class MissingColumnsError(ValueError):
    """Raised when a table lacks columns a job needs."""


def require_columns(df: DataFrame, columns: Iterable[str] = C.REQUIRED_COLUMNS) -> DataFrame:
    """Fail, naming every missing column, unless all `columns` exist (exact names)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError("missing required columns: " + ", ".join(missing))
    return df


def column_presence(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column the jobs use: whether it is required and whether it is present.

    Fails naming every absent required column.
    """
    spark = df.sparkSession
    wanted = list(C.REQUIRED_COLUMNS) + [C.AMOUNT]
    rows = [(table_name, c, c in C.REQUIRED_COLUMNS, c in df.columns) for c in wanted]
    require_columns(df)
    return spark.createDataFrame(
        rows, "table_name string, column_name string, required boolean, present boolean"
    )


def clean_interactions(raw: DataFrame, keep_extra: bool = True) -> DataFrame:
    """Typed interaction log -> clean rows.

    Key and type lose outer white space (case kept), a NaN amount becomes null, and
    rows missing key, time or type are dropped. Empty keys and repeated rows stay.
    Other columns pass through unchanged.
    """
    require_columns(raw)
    cols = {
        C.KEY: strip(C.KEY),
        C.TYPE: strip(C.TYPE),
    }
    if C.AMOUNT in raw.columns:
        cols[C.AMOUNT] = nan_to_null(F.col(C.AMOUNT).cast("double"))
    out = raw.where(
        F.col(C.KEY).isNotNull() & F.col(C.TIME).isNotNull() & F.col(C.TYPE).isNotNull()
    ).withColumns(cols)
    if not keep_extra:
        out = out.select(*[c for c in raw.columns if c in C.LOG_COLUMNS])
    return out


def clean_export(raw: DataFrame) -> DataFrame:
    """All-text export -> typed clean log (the seven log columns).

    Text columns lose outer white space; event_time is parsed strictly (date, or
    date and time with an optional fraction; impossible dates are null); amount
    is read as a decimal number, anything else null. Rows whose key or type is
    null, or whose time does not parse, are dropped.
    """
    require_columns(raw)

    def text(c: str) -> Column:
        return strip(c) if c in raw.columns else F.lit(None).cast("string")

    amount = parse_amount(C.AMOUNT) if C.AMOUNT in raw.columns else F.lit(None).cast("double")
    return (
        raw.where(F.col(C.KEY).isNotNull() & F.col(C.TYPE).isNotNull())
        .select(
            text(C.KEY).alias(C.KEY),
            parse_event_time(C.TIME).alias(C.TIME),
            text(C.TYPE).alias(C.TYPE),
            text(C.DIRECTION).alias(C.DIRECTION),
            text(C.CHANNEL).alias(C.CHANNEL),
            amount.alias(C.AMOUNT),
            text(C.SHOP).alias(C.SHOP),
        )
        .where(F.col(C.TIME).isNotNull())
    )


def normalize_dimensions(df: DataFrame) -> DataFrame:
    """Strip outer white space from channel, shop and direction; everything else as is."""
    present = {c: strip(c) for c in C.DIMENSION_COLUMNS if c in df.columns}
    return df.withColumns(present)


def is_strong(event_types: Iterable[str]) -> Column:
    """True when the (clean) type is exactly one of the active event types."""
    return F.col(C.TYPE).isin(list(event_types))


def filter_strong_events(clean: DataFrame, event_types: Iterable[str]) -> DataFrame:
    """Keep clean rows whose type is in the active set (exact, case-sensitive)."""
    return clean.where(is_strong(event_types))


def extract_incoming(df: DataFrame, as_of, months: int = 36) -> DataFrame:
    """The warehouse extract: incoming rows from `months` before midnight of `as_of`.

    `as_of` is a date (or date string); there is no upper bound and no cleaning.
    """
    start = F.add_months(F.to_date(F.lit(str(as_of))), -months).cast("timestamp_ntz")
    return df.where((F.col(C.DIRECTION) == "incoming") & (F.col(C.TIME) >= start)).select(
        *C.LOG_COLUMNS
    )


def merge_extracts(stored: DataFrame, extract: DataFrame) -> DataFrame:
    """The stored log with what a newer, overlapping extract adds.

    An event (a row with the same values in all log columns, null equal to null and NaN to NaN) that
    one side holds a times and the other b times stays max(a, b) times. So real repeats survive, events
    too old for the extract stay, and merging the same extract again changes nothing.
    """
    both = stored.select(*C.LOG_COLUMNS, F.lit(True).alias("_stored")).union(extract.select(*C.LOG_COLUMNS, F.lit(False)))
    times = F.greatest(F.count_if("_stored"), F.count_if(~F.col("_stored"))).cast("int")
    counted = both.groupBy(*C.LOG_COLUMNS).agg(times.alias("_times"))
    return counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*C.LOG_COLUMNS)


def slice_events(clean: DataFrame, snapshot, window_days: int = 30, horizon_days: int = 30) -> DataFrame:
    """Label each clean row with the slices it falls in around snapshot S.

    'history' (t <= S), 'trailing' (S - w < t <= S, so also history) and 'future'
    (S < t <= S + H). Rows in no slice are dropped.
    """
    s = moment(snapshot) if not isinstance(snapshot, Column) else snapshot
    t = F.col(C.TIME)
    slices = F.array_compact(
        F.array(
            F.when(t <= s, F.lit("history")),
            F.when((t > add_days(s, -window_days)) & (t <= s), F.lit("trailing")),
            F.when((t > s) & (t <= add_days(s, horizon_days)), F.lit("future")),
        )
    )
    return (
        clean.where(t <= add_days(s, horizon_days))
        .select(C.KEY, C.TIME, C.TYPE, C.AMOUNT, F.explode(slices).alias("slice"))
    )


def sanitize_numeric(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Null, NaN and +/- infinity become 0 in every numeric column, in one projection."""
    skip = set(exclude)
    numeric = {"double", "float", "int", "bigint", "smallint", "tinyint"}
    exprs = []
    for name, dtype in df.dtypes:
        if name not in skip and dtype in numeric:
            if dtype in ("double", "float"):
                exprs.append(zero_if_missing(name).cast(dtype).alias(name))
            else:
                exprs.append(F.coalesce(F.col(name), F.lit(0)).cast(dtype).alias(name))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs)
