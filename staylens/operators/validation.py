"""Row validation of raw booking text: typed values plus every error per row.

A row is checked field by field; all errors are kept, in field order, and the
derived total of nights exists only when both stay fields pass. Everything is
a projection of built-in expressions, so validation is a map-only stage that
runs in generated code and never leaves the JVM. Each field is parsed once
(`parsed_fields`) and later expressions refer to the parsed value; fields
that are already integers skip the text check, since their text is plain
decimal by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.measures import total_nights
from staylens.functions.parsing import parse_int32
from staylens.functions.text import quote_name

# The four fields a booking needs, in the order their errors are reported.
REQUIRED_FIELDS = (
    "is_canceled",
    "lead_time",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
)
ERROR_SEPARATOR = "; "
# The 32-bit range a valid field must fit.
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def select_as_text(
    df: DataFrame, columns: Sequence[str] = REQUIRED_FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """The given columns cast to text under their own names (null stays null)."""
    return df.select(*[F.col(quote_name(k)) for k in keep], *[F.col(c).cast("string").alias(c) for c in columns])


def field_text(df: DataFrame, name: str) -> Column:
    """A field as the validator sees it: its text (plain decimal for numbers)."""
    col = F.col(quote_name(name))
    return col if dict(df.dtypes)[name] == "string" else col.cast("string")


def field_value(df: DataFrame, name: str) -> Column:
    """The field's 32-bit value, or null when it is missing or invalid.

    Integer columns are valid by construction (their text is plain decimal),
    so they skip the text check; a 64-bit column only needs a range check.
    Text and other types go through the strict text parser.
    """
    dtype = dict(df.dtypes)[name]
    col = F.col(quote_name(name))
    if dtype in ("int", "smallint", "tinyint"):
        return col.cast("int")
    if dtype == "bigint":
        return F.when(col.between(INT_MIN, INT_MAX), col.cast("int"))
    return parse_int32(field_text(df, name))


def field_error(text: Column, value: Column, field: str) -> Column:
    """`<field>: null`, `<field>: invalid int '<raw>'`, or null when valid."""
    return F.when(text.isNull(), F.lit(f"{field}: null")).when(
        value.isNull(), F.concat(F.lit(f"{field}: invalid int '"), text, F.lit("'"))
    )


def parsed_fields(df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Keeps `keep` and adds, per field i, its text `__t<i>` and value `__v<i>`.

    Each field is parsed once here; later expressions refer to the parsed
    column, so the text check never runs twice for a row.
    """
    cols = [F.col(quote_name(k)) for k in keep]
    for i, f in enumerate(fields):
        cols += [field_text(df, f).alias(f"__t{i}"), field_value(df, f).alias(f"__v{i}")]
    return df.select(*cols)


def _t(i: int) -> Column:
    return F.col(f"__t{i}")


def _v(i: int) -> Column:
    return F.col(f"__v{i}")


def validate_int_column(df: DataFrame, column: str, field: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """`value` (32-bit integer or null) and `error` (message or null) per row.

    Exactly one of the two is null.
    """
    name = field or column
    staged = parsed_fields(df, [column], keep)
    return staged.select(*[F.col(quote_name(k)) for k in keep], _v(0).alias("value"), field_error(_t(0), _v(0), name).alias("error"))


def joined_errors(errors: Sequence[Column]) -> Column:
    """All non-null messages joined by '; ' in order; null when there are none."""
    any_error = F.lit(False)
    for e in errors:
        any_error = any_error | e.isNotNull()
    return F.when(any_error, F.concat_ws(ERROR_SEPARATOR, *errors))


def accumulate_errors(
    values: Sequence[Column], errors: Sequence[Column], derive
) -> tuple[Column, Column]:
    """Combine independent checks: (derived value, joined errors).

    `derive(*values)` is evaluated only when every value passed; otherwise the
    derived value is null. Errors keep the order of the checks.
    """
    all_valid = F.lit(True)
    for v in values:
        all_valid = all_valid & v.isNotNull()
    return F.when(all_valid, derive(*values)), joined_errors(errors)


def check_stay_nights(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Both stay fields checked on their own: `total_nights` and `errors`."""
    fields = ["stays_in_weekend_nights", "stays_in_week_nights"]
    staged = parsed_fields(df, fields, keep)
    nights, errors = accumulate_errors(
        [_v(0), _v(1)], [field_error(_t(i), _v(i), f) for i, f in enumerate(fields)], total_nights
    )
    return staged.select(*[F.col(quote_name(k)) for k in keep], nights.alias("total_nights"), errors.alias("errors"))


def _all_valid(n: int) -> Column:
    cond = F.lit(True)
    for i in range(n):
        cond = cond & _v(i).isNotNull()
    return cond


def _error_count(n: int) -> Column:
    total = F.lit(0)
    for i in range(n):
        total = total + F.when(_v(i).isNull(), 1).otherwise(0)
    return total


def _required(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return parsed_fields(df, REQUIRED_FIELDS, keep)


def _booking_values() -> list[Column]:
    return [
        _v(0).alias("is_canceled"),
        _v(1).alias("lead_time"),
        F.when(_v(2).isNotNull() & _v(3).isNotNull(), total_nights(_v(2), _v(3))).alias("total_nights"),
    ]


def _errors() -> Column:
    return joined_errors([field_error(_t(i), _v(i), f) for i, f in enumerate(REQUIRED_FIELDS)])


def validate_bookings(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every row with `is_canceled`, `lead_time`, `total_nights` and `errors`.

    Parsed values are null where their field fails; `total_nights` is the
    64-bit sum of the stay fields, null unless both pass; `errors` lists every
    failing field in order, null for a valid row.
    """
    staged = _required(df, keep)
    return staged.select(*[F.col(quote_name(k)) for k in keep], *_booking_values(), _errors().alias("errors"))


def valid_bookings(df: DataFrame) -> DataFrame:
    """Error-free rows as `(is_canceled, lead_time, total_nights)`; repeats stay.

    Filters on null tests of the parsed values, so no message text is built.
    """
    return _required(df).where(_all_valid(4)).select(*_booking_values())


def invalid_booking_messages(df: DataFrame) -> DataFrame:
    """One `value` per rejected row: its errors in field order, joined by '; '."""
    errors = [field_error(_t(i), _v(i), f) for i, f in enumerate(REQUIRED_FIELDS)]
    return _required(df).where(~_all_valid(4)).select(F.concat_ws(ERROR_SEPARATOR, *errors).alias("value"))


def validation_counts(df: DataFrame) -> DataFrame:
    """One row: total, valid, rejected and multi-error row counts, in one scan."""
    ok = _all_valid(4)
    return _required(df).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(ok).alias("valid_rows"),
        F.count_if(~ok).alias("rejected_rows"),
        F.count_if(_error_count(4) > 1).alias("multi_error_rows"),
    )


def reject_counts_by_field(df: DataFrame, fields: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Per field: rows where it is null, rows where it is present but invalid,
    and all rows checked. One scan; one row per field out."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, _ in enumerate(fields):
        aggs.append(F.count_if(_t(i).isNull()).alias(f"__null{i}"))
        aggs.append(F.count_if(_t(i).isNotNull() & _v(i).isNull()).alias(f"__bad{i}"))
    return parsed_fields(df, fields).agg(*aggs).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("field"),
                        F.col(f"__null{i}").alias("null_errors"),
                        F.col(f"__bad{i}").alias("invalid_errors"),
                        F.col("__rows").alias("rows_checked"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        )
    )


def reject_rate_by_group(df: DataFrame, key: str, label: str | None = None) -> DataFrame:
    """Rows, rejected rows and their share per group of a key column."""
    keep = [key] + ([label] if label else [])
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(~_all_valid(4)).alias("rejected")]
    if label:
        aggs.insert(0, F.min(label).alias(label))
    return (
        _required(df, keep)
        .groupBy(key)
        .agg(*aggs)
        .withColumn("reject_rate", F.col("rejected") / F.col("rows"))
    )


def segment_flags(df: DataFrame, min_lead: int, min_nights: int) -> DataFrame:
    """Adds `__valid` and `__in_segment` (valid, lead and nights at least the
    bounds) plus the parsed `__is_canceled`, each field parsed once."""
    staged = _required(df, df.columns)
    nights = total_nights(_v(2), _v(3))
    ok = _all_valid(4)
    return staged.select(
        *[F.col(quote_name(c)) for c in df.columns],
        ok.alias("__valid"),
        (ok & (_v(1) >= min_lead) & (nights >= min_nights)).alias("__in_segment"),
        _v(0).alias("__is_canceled"),
    )
