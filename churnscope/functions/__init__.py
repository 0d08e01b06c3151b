"""Column expressions shared by the operators (all JVM-side built-ins)."""

from churnscope.functions.expressions import (
    days_between,
    finite_or_null,
    floor_days,
    parse_amount,
    parse_event_time,
    risk_bucket,
    strip,
    zero_if_missing,
)
