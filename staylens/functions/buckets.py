"""Bucketing expressions for lead time and length of stay."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lead-time buckets: inclusive upper bound in days and the report label.
# The first bound that holds wins; anything above the last bound, and a
# missing lead time, falls into the overflow label.
LEAD_TIME_BUCKETS: tuple[tuple[int, str], ...] = (
    (7, "0-7 (last minute)"),
    (30, "8-30 (short notice)"),
    (90, "31-90 (medium)"),
    (180, "91-180 (long)"),
)
LEAD_TIME_OVERFLOW_LABEL = "181+ (very long)"

# Length-of-stay buckets: inclusive upper bound in nights and the label.
STAY_BUCKETS: tuple[tuple[int, str], ...] = (
    (0, "0 nights"),
    (2, "1-2"),
    (4, "3-4"),
    (7, "5-7"),
    (14, "8-14"),
)
STAY_OVERFLOW_LABEL = "15+"


def _first_bound(value: Column, bounds, overflow: str) -> Column:
    (first_bound, first_label), *rest = bounds
    expr = F.when(value <= first_bound, F.lit(first_label))
    for bound, label in rest:
        expr = expr.when(value <= bound, F.lit(label))
    return expr.otherwise(F.lit(overflow))


def lead_time_bucket(lead_time: Column | str = "lead_time") -> Column:
    """Label of the lead-time bucket a row falls in.

    Negative lead times land in the first bucket and a null lead time lands in
    the overflow bucket, because a null comparison never matches a bound.
    """
    value = F.col(lead_time) if isinstance(lead_time, str) else lead_time
    return _first_bound(value, LEAD_TIME_BUCKETS, LEAD_TIME_OVERFLOW_LABEL)


def stay_bucket(nights: Column | str = "total_nights") -> Column:
    """Label of the length-of-stay bucket for a number of nights."""
    value = F.col(nights) if isinstance(nights, str) else nights
    bounds = list(STAY_BUCKETS)
    zero_bound, zero_label = bounds[0]
    expr = F.when(value == zero_bound, F.lit(zero_label))
    for bound, label in bounds[1:]:
        expr = expr.when(value <= bound, F.lit(label))
    return expr.otherwise(F.lit(STAY_OVERFLOW_LABEL))
