"""Derived booking measures and rate aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def total_nights(
    weekend: Column | str = "stays_in_weekend_nights",
    week: Column | str = "stays_in_week_nights",
) -> Column:
    """Weekend plus week nights, widened to 64 bits so the sum cannot overflow.

    Null when either part is null (or is text that is not a whole number).
    """
    return _col(weekend).try_cast("bigint") + _col(week).try_cast("bigint")


def total_guests(
    adults: Column | str = "adults",
    babies: Column | str = "babies",
    children: Column | str = "children",
) -> Column:
    """Adults plus babies plus whole children, as a 64-bit count.

    Children are truncated toward zero; a null, NaN or out-of-range value
    counts as zero (`try_cast` yields null for those). A null adults or babies
    gives null.
    """
    whole_children = F.coalesce(_col(children).try_cast("int"), F.lit(0))
    return (
        _col(adults).cast("bigint")
        + _col(babies).cast("bigint")
        + whole_children.cast("bigint")
    )


def cancelled_count(flag: Column | str = "is_canceled") -> Column:
    """Aggregate: rows whose cancellation flag is 1."""
    return F.count_if(_col(flag) == 1)


def cancel_rate(flag: Column | str = "is_canceled") -> Column:
    """Aggregate: mean of the cancellation flag over rows where it is set.

    Null flags are skipped; a group with no flag at all gives null.
    """
    return F.avg(_col(flag)).cast("double")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in hours as a double; works on timestamp_ntz values."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(3_600_000_000.0)
