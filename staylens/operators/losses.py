"""What cancellations cost, and what is left of a hotel's demand after them.

Both jobs spread bookings over the nights they cover. Rows are aggregated
first, so that only one row for each kind of stay is spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.calendar import arrival_date
from staylens.functions.measures import total_nights
from staylens.functions.text import quote_name


def different_rows(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """`columns` of each row, rows that are equal in all columns of `df` counted once.

    Rows are told apart by `columns` and a 64-bit hash of the whole row, so
    wide rows aren't shuffled.
    """
    whole = [part for c in df.columns for part in (F.col(quote_name(c)), F.col(quote_name(c)).isNull())]
    return df.select(*columns, F.xxhash64(*whole).alias("__row")).distinct().drop("__row")


def nights_covered(arrival: str = "arrival", nights: str = "nights") -> Column:
    """The dates of a stay's nights; null for one without any."""
    last = F.date_add(arrival, (F.col(nights) - 1).cast("int"))
    return F.when(F.col(nights) > 0, F.sequence(F.col(arrival), last))


def net_cancellation_loss(bookings: DataFrame) -> DataFrame:
    """Per hotel: cancelled rows, those replaced by a stay, and nights and revenue lost to the others.

    A cancelled row is replaced if its guest has a stay under another booking
    number, at any hotel, on at least one of its nights. For every guest and
    night the smallest and the largest number of the stays there tell whether
    one differs from the row's own, so a row meets one match a night however
    many stays there are. Equal rows count once; rows without a valid arrival
    date are left out.
    """
    stay = ["guest_id", "booking_id", arrival_date().alias("arrival"), total_nights().alias("nights")]
    stays = (
        bookings.where("is_canceled = 0").select(*stay).where("arrival IS NOT NULL")
        .select("guest_id", "booking_id", F.explode(nights_covered()).alias("night"))
        .groupBy("guest_id", "night").agg(F.min("booking_id").alias("first"), F.max("booking_id").alias("last"))
    )
    kind = ["hotel_id", "guest_id", "booking_id", "arrival", "nights"]
    cancelled = (
        different_rows(bookings.where("is_canceled = 1"), ["hotel_id", *stay, "adr"]).where("arrival IS NOT NULL")
        .groupBy(*kind).agg(F.count(F.lit(1)).alias("rows"), F.sum("adr").alias("rates"))
    )
    met = cancelled.withColumn("night", F.explode_outer(nights_covered())).join(stays, ["guest_id", "night"], "left")
    other = F.coalesce((F.col("first") != F.col("booking_id")) | (F.col("last") != F.col("booking_id")), F.lit(False))
    judged = met.groupBy(*kind, "rows", "rates").agg(F.bool_or(other).alias("replaced"))
    lost = F.when(F.col("replaced"), 0)
    return judged.groupBy("hotel_id").agg(
        F.sum("rows").alias("cancelled"),
        F.sum(F.when(F.col("replaced"), F.col("rows")).otherwise(0)).alias("replaced"),
        F.sum(lost.otherwise(F.col("rows") * F.col("nights"))).alias("lost_nights"),
        F.sum(lost.otherwise(F.col("rates") * F.col("nights"))).cast("double").alias("lost_revenue"),
    )


def room_demand(scored: DataFrame) -> DataFrame:
    """Per hotel and night: rooms booked, and how many of them will be filled.

    `scored` has a row for each booking: hotel_id, arrival, nights and
    cancel_probability.
    """
    stays = scored.where("arrival IS NOT NULL AND nights > 0").groupBy("hotel_id", "arrival", "nights").agg(
        F.count(F.lit(1)).alias("booked"), F.sum(1 - F.col("cancel_probability")).alias("expected")
    )
    return (
        stays.select("hotel_id", F.explode(nights_covered()).alias("night"), "booked", "expected")
        .groupBy("hotel_id", "night")
        .agg(F.sum("booked").alias("booked_rooms"), F.sum("expected").alias("expected"))
        # Sums of many shares may stray beyond the rooms by a rounding error.
        .select("hotel_id", "night", "booked_rooms", F.least("expected", "booked_rooms").alias("expected_rooms"))
    )
