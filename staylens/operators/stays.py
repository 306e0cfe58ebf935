"""Stay-level analytics: revenue, occupancy, room assignment and commission.

Large-table steps aggregate before they join or explode, so the wide booking
table is shuffled only as partial aggregates and lookup tables meet
already-aggregated rows. Joins carry no hints: Spark's planner and adaptive
execution broadcast a side only when its measured size is under the
configured threshold and fall back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.calendar import arrival_date, month_number, week_start
from staylens.functions.measures import cancel_rate, cancelled_count, total_guests, total_nights


def _stayed(df: DataFrame) -> DataFrame:
    return df.where(F.col("is_canceled") == 0)


def revenue_by_hotel_month(bookings: DataFrame) -> DataFrame:
    """Stayed bookings, room nights, revenue and mean daily rate per hotel and
    arrival month (rows with an unknown month name are dropped)."""
    nights = total_nights()
    return (
        _stayed(bookings)
        .select(
            "hotel_id",
            F.col("arrival_date_year").alias("arrival_year"),
            month_number().alias("arrival_month"),
            nights.alias("nights"),
            "adr",
        )
        .where(F.col("arrival_month").isNotNull())
        .groupBy("hotel_id", "arrival_year", "arrival_month")
        .agg(
            F.count(F.lit(1)).alias("stays"),
            F.sum("nights").alias("room_nights"),
            F.sum(F.col("adr") * F.col("nights")).alias("revenue"),
            F.avg("adr").alias("avg_adr"),
        )
    )


def cancel_rate_by_hotel_month(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Monthly bookings, cancellations, rate and non-cancelled nights per hotel,
    with the hotel's name joined after aggregation."""
    monthly = (
        bookings.select(
            "hotel_id",
            "is_canceled",
            F.col("arrival_date_year").alias("arrival_year"),
            month_number().alias("arrival_month"),
            F.when(F.col("is_canceled") != 1, total_nights()).alias("nights"),
        )
        .where(F.col("arrival_month").isNotNull())
        .groupBy("hotel_id", "arrival_year", "arrival_month")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            cancelled_count().alias("cancelled"),
            F.coalesce(F.sum("nights"), F.lit(0)).alias("nights_booked"),
        )
        .withColumn("cancel_rate", F.col("cancelled") / F.col("bookings"))
    )
    names = hotels.select("hotel_id", "hotel_name")
    return monthly.join(names, "hotel_id", "left").select(
        "hotel_id", "hotel_name", "arrival_year", "arrival_month",
        "bookings", "cancelled", "cancel_rate", "nights_booked",
    )


def room_nights_by_date(bookings: DataFrame) -> DataFrame:
    """Occupied rooms and guests per hotel and night, spreading each stay over
    the nights it covers (arrival .. arrival + nights - 1).

    Stays are first aggregated by (hotel, arrival, length), which bounds the
    rows to expand by hotels x days x lengths whatever the table size; only
    then is each group spread over its nights and summed again.
    """
    stays = (
        _stayed(bookings)
        .select(
            "hotel_id",
            arrival_date().alias("arrival"),
            total_nights().alias("n"),
            total_guests().alias("guests"),
        )
        .where(F.col("arrival").isNotNull() & (F.col("n") > 0))
        .groupBy("hotel_id", "arrival", "n")
        .agg(F.count(F.lit(1)).alias("rooms"), F.sum("guests").alias("guests"))
    )
    spread = stays.select(
        "hotel_id",
        F.explode(F.sequence(F.lit(0), (F.col("n") - 1).cast("int"))).alias("offset"),
        "arrival",
        "rooms",
        "guests",
    ).select("hotel_id", F.date_add("arrival", F.col("offset")).alias("night"), "rooms", "guests")
    return spread.groupBy("hotel_id", "night").agg(
        F.sum("rooms").alias("rooms_occupied"),
        F.sum("guests").cast("bigint").alias("guests"),
    )


def occupancy_by_hotel_date(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Occupied rooms over the hotel's room count per night; flags overbooking.

    Only hotels present in the hotels table are reported.
    """
    nightly = room_nights_by_date(bookings).select("hotel_id", "night", "rooms_occupied")
    rooms = hotels.select("hotel_id", "rooms")
    return nightly.join(rooms, "hotel_id", "inner").select(
        "hotel_id",
        "night",
        "rooms_occupied",
        "rooms",
        F.when(F.col("rooms") != 0, F.col("rooms_occupied") / F.col("rooms")).alias("occupancy"),
        (F.col("rooms_occupied") > F.col("rooms")).alias("overbooked"),
    )


def room_type_mismatch(bookings: DataFrame) -> DataFrame:
    """Per hotel and reserved room type: stays, stays given another type, their
    share, and the cancellation rate over all rows of the pair. One pass."""
    stayed = F.col("is_canceled") == 0
    same = F.coalesce(F.col("assigned_room_type") == F.col("reserved_room_type"), F.lit(False))
    return (
        bookings.groupBy("hotel_id", "reserved_room_type")
        .agg(
            F.count_if(stayed).alias("stays"),
            F.count_if(stayed & ~same).alias("changed"),
            cancel_rate().alias("cancel_rate_all"),
        )
        .where(F.col("stays") > 0)
        .select(
            "hotel_id", "reserved_room_type", "stays", "changed",
            (F.col("changed") / F.col("stays")).alias("change_rate"),
            "cancel_rate_all",
        )
    )


def agent_commission(bookings: DataFrame, agents: DataFrame) -> DataFrame:
    """Stays, revenue and commission owed per agent and arrival year.

    Aggregated per (agent, year) before the agents table is joined, so a
    dominant agent costs one aggregated row, not a skewed join partition.
    """
    per_year = (
        _stayed(bookings)
        .where(F.col("agent").isNotNull())
        .groupBy("agent", "arrival_date_year")
        .agg(
            F.count(F.lit(1)).alias("stays"),
            F.sum(F.col("adr") * total_nights()).alias("revenue"),
        )
    )
    pct = agents.select(F.col("agent_id").alias("agent"), "commission_pct")
    return per_year.join(pct, "agent", "left").select(
        "agent", "arrival_date_year", "stays", "revenue",
        (F.col("revenue") * F.col("commission_pct") / F.lit(100)).alias("commission"),
    )


def cancel_rate_by_agent(bookings: DataFrame, agents: DataFrame) -> DataFrame:
    """Bookings, cancellations, rate and share of all rows per agent (null agent
    is one group), with the agent's name and channel."""
    per_agent = bookings.groupBy("agent").agg(
        F.count(F.lit(1)).alias("bookings"), cancelled_count().alias("cancelled")
    )
    # The denominator is a scalar subquery (a row count reading no column
    # data), so no step gathers the per-agent rows into one task.
    all_rows = bookings.agg(F.count(F.lit(1))).scalar()
    per_agent = per_agent.withColumn("cancel_rate", F.col("cancelled") / F.col("bookings")).withColumn(
        "share", F.col("bookings") / all_rows
    )
    names = agents.select(F.col("agent_id").alias("agent"), "agent_name", "channel")
    return per_agent.join(names, "agent", "left").select(
        "agent", "agent_name", "channel", "bookings", "cancelled", "cancel_rate", "share"
    )


def rolling_cancel_rate_by_week(bookings: DataFrame, weeks: int = 4) -> DataFrame:
    """Weekly bookings and cancellations per hotel by arrival week, with the
    rate over a trailing window of `weeks` calendar weeks.

    The window runs over the weekly aggregates (one row per hotel and week),
    ordered by day number so that missing weeks add nothing.
    """
    weekly = (
        bookings.select("hotel_id", "is_canceled", arrival_date().alias("arrival"))
        .where(F.col("arrival").isNotNull())
        .groupBy("hotel_id", week_start("arrival").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("bookings"), cancelled_count().alias("cancelled"))
    )
    day = F.datediff(F.col("week_start"), F.lit("1970-01-01").cast("date"))
    trailing = Window.partitionBy("hotel_id").orderBy(day).rangeBetween(-7 * (weeks - 1), 0)
    return weekly.withColumn(
        "rolling_rate", F.sum("cancelled").over(trailing) / F.sum("bookings").over(trailing)
    )


def lead_time_histogram(bookings: DataFrame, width: int = 30) -> DataFrame:
    """Bookings and cancellation rate per `width`-day lead-time bin and hotel."""
    bin_start = (F.floor(F.col("lead_time") / F.lit(width)) * F.lit(width)).cast("int")
    return (
        bookings.where(F.col("lead_time").isNotNull())
        .groupBy("hotel", bin_start.alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("bookings"), cancel_rate().alias("cancel_rate"))
    )
