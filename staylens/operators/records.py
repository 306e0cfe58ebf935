"""The full booking record, read from raw text with every error of a row kept."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.measures import total_guests, total_nights
from staylens.functions.parsing import parse_double, parse_int32
from staylens.functions.text import quote_name
from staylens.operators.validation import joined_errors

# The fields of a record in the order their errors are reported, each with its type.
RECORD_FIELDS = (
    ("hotel", "string"), ("is_canceled", "int"), ("lead_time", "int"), ("arrival_date_year", "int"),
    ("arrival_date_month", "string"), ("arrival_date_day_of_month", "int"), ("stays_in_weekend_nights", "int"),
    ("stays_in_week_nights", "int"), ("adults", "int"), ("children", "double"), ("babies", "int"),
    ("country", "string"), ("market_segment", "string"), ("adr", "double"),
)
MAY_BE_MISSING = ("children", "country")
PARSERS = {"string": lambda text: text, "int": parse_int32, "double": parse_double}


def _error(field: str, kind: str) -> Column:
    text, missing = F.col(f"__text.{field}"), F.lit(f"{field}: null")
    invalid = F.concat(F.lit(f"{field}: invalid {kind} '"), text, F.lit("'"))
    return F.when(text.isNull(), F.lit(None) if field in MAY_BE_MISSING else missing).when(F.col(field).isNull(), invalid)


def booking_records(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every row of text as a typed record with `total_nights`, `total_guests` and `errors`.

    A field that is missing or can't be read is null, and `errors` says so for
    each, in the order of `RECORD_FIELDS`; it is null for a valid row. Totals
    are null if a field that they need is invalid. Missing children count as
    none.
    """
    texts = F.struct(*[F.col(quote_name(field)) for field, _ in RECORD_FIELDS]).alias("__text")
    values = [PARSERS[kind](F.col(f"__text.{field}")).alias(field) for field, kind in RECORD_FIELDS]
    kept = [F.col(quote_name(k)) for k in keep]
    parsed = feed.select(F.struct(*kept).alias("__kept") if kept else F.lit(None).alias("__kept"), texts).select("__kept", "__text", *values)
    bad_children = F.col("__text.children").isNotNull() & F.col("children").isNull()
    return parsed.select(
        *[F.col("__kept")[k].alias(k) for k in keep], *[field for field, _ in RECORD_FIELDS],
        total_nights().alias("total_nights"),
        F.when(~bad_children, total_guests()).alias("total_guests"),
        joined_errors([_error(field, kind) for field, kind in RECORD_FIELDS]).alias("errors"),
    )
