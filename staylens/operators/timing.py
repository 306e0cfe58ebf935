"""When bookings are made and cancelled, seen from the booking and from the arrival."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.buckets import lead_time_bucket
from staylens.functions.calendar import arrival_date, month_number
from staylens.functions.measures import total_nights

# Days before arrival at which the books are looked at.
PACE_POINTS = (0, 7, 14, 30, 60, 90, 180, 365)


def cancellation_survival(bookings: DataFrame) -> DataFrame:
    """A life table per lead-time bucket: how many bookings are left each week after booking.

    A booking leaves in the week of its cancellation, or else of its arrival.
    Exits are counted per week first; only these counts, a few hundred weeks
    per bucket, are put in order.
    """
    cancelled = F.coalesce(F.col("reservation_status") == "Canceled", F.lit(False))
    days = F.when(cancelled, F.datediff("reservation_status_date", F.to_date("booked_at"))).otherwise(F.col("lead_time"))
    exits = (
        bookings.select(lead_time_bucket().alias("lead_time_bucket"), cancelled.alias("cancelled"),
                        F.floor(F.greatest(days, F.lit(0)) / 7).cast("int").alias("week"))
        .groupBy("lead_time_bucket", "week")
        .agg(F.count(F.lit(1)).alias("exits"), F.count_if("cancelled").alias("cancelled"))
    )
    weeks = exits.groupBy("lead_time_bucket").agg(F.max("week").alias("last")).select(
        "lead_time_bucket", F.explode(F.sequence(F.lit(0), "last")).alias("week")
    )
    onward = Window.partitionBy("lead_time_bucket").orderBy("week").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.partitionBy("lead_time_bucket").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        weeks.join(exits, ["lead_time_bucket", "week"], "left")
        .select("lead_time_bucket", "week", F.sum("exits").over(onward).alias("at_risk"),
                F.coalesce("cancelled", F.lit(0).cast("long")).alias("cancelled"))
        .withColumn("hazard", F.col("cancelled") / F.col("at_risk"))
        .withColumn("surviving", F.product(1 - F.col("hazard")).over(so_far))
    )


def booking_pace(bookings: DataFrame, points: Sequence[int] = PACE_POINTS) -> DataFrame:
    """Bookings on the books of each hotel and arrival month, so many days before arrival.

    A booking is on the books from `lead_time` days before arrival until the
    day of its cancellation; no-shows stay. All points come from one
    aggregation. Rows without a valid arrival date are left out.
    """
    gone = F.when((F.col("is_canceled") == 1) & (F.col("reservation_status") == "Canceled"),
                  F.datediff("arrival", "reservation_status_date"))
    rows = bookings.withColumn("arrival", arrival_date()).where("arrival IS NOT NULL").select(
        "hotel_id", F.col("arrival_date_year").alias("arrival_year"), month_number().alias("arrival_month"),
        "lead_time", total_nights().alias("nights"), "is_canceled",
        # Cancelled this many days before arrival; at that point it is off the books.
        gone.alias("gone"),
    )
    counts = []
    for i, days in enumerate(points):
        held = (F.col("lead_time") >= days) & (F.col("gone").isNull() | (F.col("gone") < days))
        counts += [F.count_if(held).alias(f"held{i}"), F.count_if(held & (F.col("is_canceled") == 0)).alias(f"stayed{i}"),
                   F.sum(F.when(held, F.col("nights")).otherwise(0)).alias(f"nights{i}")]
    return rows.groupBy("hotel_id", "arrival_year", "arrival_month").agg(*counts).select(
        "hotel_id", "arrival_year", "arrival_month",
        F.inline(F.array(*[
            F.struct(F.lit(days).alias("days_before"), F.col(f"held{i}").alias("on_books"),
                     F.col(f"nights{i}").alias("room_nights"), F.col(f"stayed{i}").alias("stayed"))
            for i, days in enumerate(points)
        ])),
    )
