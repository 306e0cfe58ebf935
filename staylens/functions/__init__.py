"""Column-level building blocks: pure `Column -> Column` expressions.

Everything here is made of built-in Spark SQL expressions, so it stays inside
whole-stage code generation and is safe with ANSI mode on.
"""

from staylens.functions.buckets import (
    LEAD_TIME_BUCKETS,
    LEAD_TIME_OVERFLOW_LABEL,
    STAY_BUCKETS,
    lead_time_bucket,
    stay_bucket,
)
from staylens.functions.calendar import arrival_date, month_number, week_start
from staylens.functions.measures import (
    cancel_rate,
    cancelled_count,
    hours_between,
    total_guests,
    total_nights,
)
from staylens.functions.parsing import (
    int_field_error,
    parse_booking_number,
    parse_int32,
)
from staylens.functions.text import normalise_code, normalise_tier, quote_name

__all__ = [
    "LEAD_TIME_BUCKETS",
    "LEAD_TIME_OVERFLOW_LABEL",
    "STAY_BUCKETS",
    "arrival_date",
    "cancel_rate",
    "cancelled_count",
    "hours_between",
    "int_field_error",
    "lead_time_bucket",
    "month_number",
    "normalise_code",
    "normalise_tier",
    "parse_booking_number",
    "parse_int32",
    "quote_name",
    "stay_bucket",
    "total_guests",
    "total_nights",
    "week_start",
]
