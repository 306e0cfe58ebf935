"""Calendar expressions built from the booking table's split arrival date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first; matched ignoring case and surrounding
# white space.
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_number(month_name: Column | str = "arrival_date_month") -> Column:
    """Month number 1 to 12 of an English month name, null for other text."""
    key = F.lower(F.regexp_replace(_col(month_name), r"^\s+|\s+$", ""))
    expr = None
    for number, name in enumerate(MONTH_NAMES, start=1):
        expr = (F.when if expr is None else expr.when)(key == name, F.lit(number))
    return expr


def arrival_date(
    year: Column | str = "arrival_date_year",
    month_name: Column | str = "arrival_date_month",
    day: Column | str = "arrival_date_day_of_month",
) -> Column:
    """Arrival date from year, month name and day; null when impossible.

    Uses the `try_` constructor so that a 30 February yields null instead of
    failing the job under ANSI mode.
    """
    return F.try_make_timestamp_ntz(
        years=_col(year),
        months=month_number(month_name),
        days=_col(day),
        hours=F.lit(0),
        mins=F.lit(0),
        secs=F.lit(0),
    ).cast("date")


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", _col(day)).cast("date")


def hour_start(ts: str) -> Column:
    """The full hour of a timestamp without time zone, in any session time zone."""
    return F.expr(f"{ts} - make_dt_interval(0, 0, minute({ts}), extract(SECOND FROM {ts}))")
