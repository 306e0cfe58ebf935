"""Guest-level analytics and checks of the booking export's own history.

Per-guest work is shaped so that a guest (or booking number) holding a large
share of rows never forces all of them into one task: aggregates are
algebraic (partial aggregation first), joins meet one row per key, and the
one ordered computation splits each guest's timeline by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.measures import cancelled_count, hours_between, total_nights
from staylens.functions.text import normalise_code, normalise_tier, quote_name

EPOCH = "1970-01-01 00:00:00"


def _all_columns(df: DataFrame) -> list[Column]:
    return [F.col(quote_name(c)) for c in df.columns]


def duplicate_booking_rows(bookings: DataFrame) -> DataFrame:
    """Booking numbers on more than one row: `copies` and distinct `versions`.

    Rows are first collapsed to distinct full rows (nulls compare equal) with
    a count, then summed per booking number: two aggregations, both with
    partial aggregation, so a heavily repeated number stays cheap.
    """
    versions = bookings.groupBy(*_all_columns(bookings)).agg(F.count(F.lit(1)).alias("__n"))
    return (
        versions.groupBy("booking_id")
        .agg(F.sum("__n").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
    )


def latest_booking_rows(bookings: DataFrame, order: list[str], values: list[str]) -> DataFrame:
    """One row per booking_id: the values of its greatest row by `order`.

    A max over a struct is an aggregation, so it merges partial maxima map-side
    instead of sorting every row of a booking in one task.
    """
    ranked = F.struct(*[F.col(c) for c in order], *[F.col(v).alias(f"__v_{v}") for v in values])
    best = bookings.groupBy("booking_id").agg(F.max(ranked).alias("__best"))
    return best.select(
        "booking_id", *[F.col(f"__best.{c}").alias(c) for c in order],
        *[F.col(f"__best.__v_{v}").alias(v) for v in values if v not in order],
    )


def guest_booking_history(bookings: DataFrame) -> DataFrame:
    """Per guest: bookings, cancellations, nights stayed, hotels visited, first
    and last booking time, counting each booking number once by its latest row
    (latest ingested_at; ties by larger is_canceled, hotel_id, booked_at,
    guest_id)."""
    order = ["ingested_at", "is_canceled", "hotel_id", "booked_at", "guest_id"]
    latest = latest_booking_rows(
        bookings, order, ["stays_in_weekend_nights", "stays_in_week_nights"]
    )
    return latest.groupBy("guest_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        cancelled_count().alias("cancelled"),
        F.coalesce(F.sum(F.when(F.col("is_canceled") == 0, total_nights())), F.lit(0)).alias("nights_stayed"),
        F.count_distinct("hotel_id").alias("hotels"),
        F.min("booked_at").alias("first_booked_at"),
        F.max("booked_at").alias("last_booked_at"),
    )


def single_version_bookings(bookings: DataFrame, columns: list[str]) -> DataFrame:
    """`booking_id` and `columns` of the bookings whose rows are all
    identical, one row each; numbers with differing rows are left out.

    One aggregation both counts a number's versions and keeps its values.
    """
    return (
        bookings.distinct().groupBy("booking_id")
        .agg(F.count(F.lit(1)).alias("__versions"), *[F.any_value(c).alias(c) for c in columns])
        .where(F.col("__versions") == 1)
        .drop("__versions")
    )


def earlier_event_count(
    df: DataFrame, key: str, ts: str, flag: Column, name: str = "earlier"
) -> DataFrame:
    """Adds `name`: rows of the same key strictly earlier in `ts` where `flag`.

    Computed as a two-level prefix sum so that no key's whole timeline has to
    sit in one task: flags are totalled per (key, day), a running total over
    those daily rows gives everything before the day, and a window within
    (key, day), framed strictly before the row's time, adds earlier rows of
    the same day. Rows with equal timestamps never count each other. Time is
    ordered as microseconds from a fixed origin, independent of time zone.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col(ts))
    base = df.withColumn("__day", F.to_date(F.col(ts))).withColumn("__hit", F.when(flag, 1).otherwise(0))
    earlier_today = Window.partitionBy(key, "__day").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    windowed = base.withColumn("__same_day", F.coalesce(F.sum("__hit").over(earlier_today), F.lit(0)))
    # Day totals come from the windowed rows, which are already clustered by
    # (key, day), so totalling them needs no new shuffle.
    daily = windowed.groupBy(key, "__day").agg(F.sum("__hit").alias("__day_hits"))
    before_day = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.select(key, "__day", F.coalesce(F.sum("__day_hits").over(before_day), F.lit(0)).alias("__before"))
    return (
        windowed.join(daily, [key, "__day"], "left")
        .withColumn(name, (F.col("__before") + F.col("__same_day")).cast("bigint"))
        .drop("__day", "__hit", "__before", "__same_day")
    )


def declared_history_check(bookings: DataFrame) -> DataFrame:
    """Bookings whose declared earlier cancellations differ from the guest's
    cancelled bookings made strictly earlier in the table.

    Exact repeats count once; a booking number with differing rows is skipped.
    """
    single = single_version_bookings(bookings, ["guest_id", "booked_at", "is_canceled", "previous_cancellations"])
    counted = earlier_event_count(single, "guest_id", "booked_at", F.col("is_canceled") == 1, "counted")
    return counted.where(~F.col("previous_cancellations").eqNullSafe(F.col("counted"))).select(
        "booking_id", "guest_id", F.col("previous_cancellations").alias("declared"), "counted"
    )


def late_landing_report(bookings: DataFrame, late_after_hours: float = 48.0) -> DataFrame:
    """Per landing day: rows landed, rows landed late and the largest delay.

    A row is due at the later of its booking time and its status date; it is
    late when it landed more than `late_after_hours` after that.
    """
    due = F.greatest(F.col("booked_at"), F.col("reservation_status_date").cast("timestamp_ntz"))
    delay = hours_between(due, F.col("ingested_at"))
    return (
        bookings.select(F.to_date("ingested_at").alias("landing_day"), delay.alias("delay"))
        .groupBy("landing_day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay") > late_after_hours).alias("late_rows"),
            F.max("delay").alias("max_delay_hours"),
        )
    )


def guest_country_mismatch(bookings: DataFrame, guests: DataFrame) -> DataFrame:
    """Per normalised home country: joined bookings and the share whose stated
    country differs (a missing stated country counts as different).

    Bookings are pre-aggregated per (guest, stated country) before the join,
    so each guest meets the guests table once per distinct country.
    """
    per_guest = bookings.groupBy("guest_id", normalise_code("country").alias("country")).agg(
        F.count(F.lit(1)).alias("n")
    )
    home = guests.select("guest_id", normalise_code("home_country").alias("home_country")).where("home_country IS NOT NULL")
    joined = per_guest.join(home, "guest_id", "inner")
    differs = ~F.coalesce(F.col("country") == F.col("home_country"), F.lit(False))
    return (
        joined.groupBy("home_country")
        .agg(
            F.sum("n").alias("bookings"),
            F.coalesce(F.sum(F.when(differs, F.col("n"))), F.lit(0)).alias("mismatched"),
        )
        .withColumn("mismatch_rate", F.col("mismatched") / F.col("bookings"))
    )


def cancel_rate_by_loyalty_tier(bookings: DataFrame, guests: DataFrame) -> DataFrame:
    """Bookings, cancellations, rate and distinct guests per normalised tier.

    Bookings are totalled per guest first; the join then meets one row per
    guest on each side, and every guest belongs to exactly one tier, so
    distinct guests is a plain count of joined guest rows.
    """
    per_guest = bookings.groupBy("guest_id").agg(
        F.count(F.lit(1)).alias("n"), cancelled_count().alias("c")
    )
    tiers = guests.select("guest_id", normalise_tier("loyalty_tier").alias("tier"))
    joined = per_guest.join(tiers, "guest_id", "left")
    return (
        joined.groupBy("tier")
        .agg(
            F.count("guest_id").alias("guests"),
            F.sum("n").alias("bookings"),
            F.sum("c").alias("cancelled"),
        )
        .withColumn("cancel_rate", F.col("cancelled") / F.col("bookings"))
    )


def cancel_rate_by_country(bookings: DataFrame, min_rows: int = 100) -> DataFrame:
    """Bookings, cancellations and rate per normalised country (null and blank
    form one null group), for countries with at least `min_rows` rows."""
    return (
        bookings.groupBy(normalise_code("country").alias("country"))
        .agg(F.count(F.lit(1)).alias("bookings"), cancelled_count().alias("cancelled"))
        .where(F.col("bookings") >= min_rows)
        .withColumn("cancel_rate", F.col("cancelled") / F.col("bookings"))
    )
