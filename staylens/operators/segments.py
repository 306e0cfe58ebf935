"""Booking features, segment filters and cancellation-rate reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.buckets import lead_time_bucket
from staylens.functions.measures import cancel_rate, cancelled_count, total_guests, total_nights
from staylens.operators.profiling import rows_from_wide


# --- numeric views of possibly-text columns ---------------------------------

# Plain decimal text: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"\A\s*[+-]?[0-9]+(\.[0-9]*)?\s*\z"


def whole_days(df: DataFrame, name: str) -> Column:
    """A day count as an integer. Text columns (a CSV read with inferred
    types can leave them text) accept plain decimal text, truncated toward
    zero; anything else, or a value outside 32 bits, is null."""
    col = F.col(name)
    if dict(df.dtypes)[name] == "string":
        return F.when(col.rlike(DECIMAL_TEXT), F.trim(col).try_cast("decimal(38,10)").try_cast("int"))
    return col


def as_number(df: DataFrame, name: str) -> Column:
    """A column as a double, with malformed text as null instead of an error."""
    col = F.col(name)
    return col.try_cast("double") if dict(df.dtypes)[name] == "string" else col


# --- derived columns -------------------------------------------------------

def with_lead_time_bucket(df: DataFrame, lead_time: str = "lead_time") -> DataFrame:
    """Adds `lead_time_bucket` (null lead time -> overflow bucket)."""
    return df.withColumn("lead_time_bucket", lead_time_bucket(whole_days(df, lead_time)))


def with_total_nights(df: DataFrame) -> DataFrame:
    """Adds `total_nights`, the 64-bit sum of weekend and week nights."""
    return df.withColumn("total_nights", total_nights())


def with_total_guests(df: DataFrame) -> DataFrame:
    """Adds `total_guests`: adults + babies + whole children (missing -> 0)."""
    return df.withColumn("total_guests", total_guests())


# --- filters ---------------------------------------------------------------

def long_lead(min_lead: int = 90, lead_time: str = "lead_time") -> Column:
    """Predicate: booked at least `min_lead` days ahead (inclusive)."""
    return F.col(lead_time) >= F.lit(min_lead)


def long_stay(min_nights: int = 4, nights: str = "total_nights") -> Column:
    """Predicate: at least `min_nights` nights in total (inclusive)."""
    return F.col(nights) >= F.lit(min_nights)


def all_of(*predicates: Column) -> Column:
    """Predicate holding when every given predicate holds (null -> dropped)."""
    cond = predicates[0]
    for p in predicates[1:]:
        cond = cond & p
    return cond


def filter_long_lead(df: DataFrame, min_lead: int = 90) -> DataFrame:
    """Rows booked at least `min_lead` days ahead; a null lead time is dropped."""
    return df.where(long_lead(min_lead))


def filter_long_stay(df: DataFrame, min_nights: int = 4) -> DataFrame:
    """Rows of at least `min_nights` nights; a null total is dropped."""
    return df.where(long_stay(min_nights))


def filter_all_of(df: DataFrame, *predicates: Column) -> DataFrame:
    """Rows meeting every predicate; their order does not matter."""
    return df.where(all_of(*predicates))


def filter_long_lead_and_stay(df: DataFrame, min_lead: int = 90, min_nights: int = 4) -> DataFrame:
    """The long-lead, long-stay segment of validated bookings."""
    return df.where(long_lead(min_lead) & long_stay(min_nights))


# --- rate reports ----------------------------------------------------------

def rate_by(df: DataFrame, keys: Sequence[str | Column], flag: str = "is_canceled") -> DataFrame:
    """`bookings`, `cancelled` and `cancel_rate` (cancelled / bookings) per key.

    Grouping keeps stored values exactly; null is a group of its own. Partial
    aggregation keeps a dominant key from landing in a single task.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("bookings"),
        cancelled_count(flag).alias("cancelled"),
    ).withColumn("cancel_rate", F.col("cancelled") / F.col("bookings"))


def cancel_rate_by_bucket(df: DataFrame) -> DataFrame:
    """Per lead-time bucket: `bookings` (all rows) and `cancel_rate` (mean of
    non-null flags). Empty buckets are absent."""
    labelled = df.select(
        lead_time_bucket(whole_days(df, "lead_time")).alias("lead_time_bucket"),
        as_number(df, "is_canceled").alias("is_canceled"),
    )
    return labelled.groupBy("lead_time_bucket").agg(
        F.count(F.lit(1)).alias("bookings"), cancel_rate().alias("cancel_rate")
    )


def order_by_rate(df: DataFrame) -> DataFrame:
    """Bucket report sorted by rate ascending, ties broken by label."""
    return df.orderBy(F.col("cancel_rate").asc(), F.col("lead_time_bucket").asc())


def cancel_rate_overall(df: DataFrame) -> DataFrame:
    """One row `cancel_rate` over the whole input (null for no rows)."""
    return df.agg(cancel_rate().alias("cancel_rate"))


def ranked_head(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """First `n` rows in the given order, numbered 1.. in `rank`.

    The sort and limit plan as a bounded top-k; the numbering window then runs
    over at most `n` rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def lowest_rate_buckets(df: DataFrame, n: int = 3) -> DataFrame:
    """The `n` buckets with the lowest cancellation rate (nulls last)."""
    report = cancel_rate_by_bucket(df)
    order = [F.col("cancel_rate").asc_nulls_last(), F.col("lead_time_bucket").asc()]
    return ranked_head(report, order, n).select("rank", "lead_time_bucket", "bookings", "cancel_rate")


def segment_grid(
    df: DataFrame,
    lead_bounds: Sequence[int] = (0, 30, 90, 180, 365),
    night_bounds: Sequence[int] = (1, 2, 4, 7, 14),
) -> DataFrame:
    """Bookings and cancellation rate for every (min lead, min nights) cell.

    All cells come from one global aggregation with a conditional count and
    mean per cell; empty cells have 0 bookings and a null rate.
    """
    nights = "(try_cast(stays_in_weekend_nights AS BIGINT) + try_cast(stays_in_week_nights AS BIGINT))"
    aggs, rows = [], []
    for i, ml in enumerate(lead_bounds):
        for j, mn in enumerate(night_bounds):
            cond = f"lead_time >= {int(ml)} AND {nights} >= {int(mn)}"
            aggs += [f"count_if({cond}) AS __n{i}_{j}", f"avg(CASE WHEN {cond} THEN is_canceled END) AS __r{i}_{j}"]
            rows.append((str(int(ml)), str(int(mn)), f"__n{i}_{j}", f"__r{i}_{j}"))
    fields = [("min_lead", "int"), ("min_nights", "int"), ("bookings", "bigint"), ("cancel_rate", "double")]
    return rows_from_wide(df.selectExpr(*aggs), fields, rows)


def cancel_rate_cube(df: DataFrame, dims: Sequence[str] = ("hotel", "lead_time_bucket")) -> DataFrame:
    """Rates for every combination of the dimensions, each alone, and overall.

    Totalled levels are null. Uses Spark's CUBE: the expansion happens before
    the partial aggregation, so only aggregated rows are shuffled.
    """
    return (
        with_lead_time_bucket(df)
        .cube(*dims)
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            cancelled_count().alias("cancelled"),
            cancel_rate().alias("cancel_rate"),
        )
    )


def factor_spread(
    df: DataFrame, factors: dict[str, Column], min_rows: int = 500
) -> DataFrame:
    """Per factor: how far the cancellation rate moves across its values.

    Each factor's values (null included) with at least `min_rows` rows count;
    `levels`, `min_rate`, `max_rate`, `spread`, and `rank` by spread
    (descending, nulls last, ties by name). One scan: rows are unpivoted into
    (factor, value) pairs and aggregated together.
    """
    pairs = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("factor"), expr.cast("string").alias("value"), F.col("is_canceled"))
                    for name, expr in factors.items()
                ]
            )
        )
    )
    per_value = pairs.groupBy("factor", "value").agg(
        F.count(F.lit(1)).alias("rows"), cancelled_count().alias("cancelled")
    )
    qualifying = per_value.where(F.col("rows") >= min_rows).withColumn(
        "rate", F.col("cancelled") / F.col("rows")
    )
    per_factor = qualifying.groupBy("factor").agg(
        F.count(F.lit(1)).alias("levels"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    )
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(n) for n in factors])).alias("factor"))
    full = names.join(per_factor, "factor", "left").select(
        "factor",
        F.coalesce(F.col("levels"), F.lit(0)).cast("bigint").alias("levels"),
        "min_rate",
        "max_rate",
        (F.col("max_rate") - F.col("min_rate")).alias("spread"),
    )
    order = Window.orderBy(F.col("spread").desc_nulls_last(), F.col("factor").asc())
    return full.withColumn("rank", F.row_number().over(order).cast("int"))
