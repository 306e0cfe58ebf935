"""Partner feed handling: identifying lines, loading them once, and merging
feed corrections into the booking table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.measures import total_nights
from staylens.functions.parsing import parse_booking_number
from staylens.operators.validation import validate_bookings

LINE_KEY = ("file_name", "line_number")


def checked_feed_lines(feed: DataFrame) -> DataFrame:
    """Every feed row with its booking number, parsed fields, errors and a
    `valid` flag; nothing is dropped."""
    checked = validate_bookings(
        feed.withColumn("__booking_id", parse_booking_number("booking_ref")),
        keep=["feed_row_id", "batch_id", "file_name", "line_number", "received_at", "__booking_id"],
    )
    return checked.withColumnRenamed("__booking_id", "booking_id").withColumn(
        "valid", F.col("errors").isNull()
    )


def first_copy_per_line(feed: DataFrame) -> DataFrame:
    """One row per (file_name, line_number): the earliest received copy
    (ties: smaller feed_row_id). A min over a struct is a partial aggregate,
    so a file delivered many times is reduced map-side."""
    first = F.min(F.struct("received_at", "feed_row_id"))
    winners = feed.groupBy(*LINE_KEY).agg(first.alias("__first")).select(
        F.col("__first.feed_row_id").alias("feed_row_id")
    )
    return feed.join(winners, "feed_row_id", "left_semi")


INGESTED_COLUMNS = (
    "feed_row_id", "batch_id", "line_number", "booking_id",
    "is_canceled", "lead_time", "total_nights", "errors", "valid",
)


def feed_booking_updates(feed: DataFrame) -> DataFrame:
    """Valid feed rows naming a booking: the latest received row per booking
    (ties: larger feed_row_id) as (booking_id, is_canceled, lead_time,
    total_nights)."""
    checked = checked_feed_lines(feed).where(F.col("valid") & F.col("booking_id").isNotNull())
    latest = F.max(F.struct("received_at", "feed_row_id", "is_canceled", "lead_time", "total_nights"))
    return checked.groupBy("booking_id").agg(latest.alias("__w")).select(
        "booking_id",
        F.col("__w.is_canceled").alias("is_canceled"),
        F.col("__w.lead_time").alias("lead_time"),
        F.col("__w.total_nights").alias("total_nights"),
    )


def current_bookings(bookings: DataFrame) -> DataFrame:
    """One row per booking from the export: its latest ingested row (ties:
    larger is_canceled, lead_time, total_nights), tagged source 'bookings'."""
    latest = F.max(F.struct("ingested_at", "is_canceled", "lead_time", total_nights().alias("total_nights")))
    return bookings.groupBy("booking_id").agg(latest.alias("__w")).select(
        "booking_id",
        F.col("__w.is_canceled").alias("is_canceled"),
        F.col("__w.lead_time").alias("lead_time"),
        F.col("__w.total_nights").alias("total_nights"),
        F.lit("bookings").alias("source"),
    )


def upsert_bookings(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into a (booking_id, is_canceled, lead_time, total_nights,
    source) table: matching bookings take the update's values, new ones are
    inserted, the rest stay. Both sides hold one row per booking, so the
    full outer join has no hot key; merging the same updates twice gives the
    same table."""
    t = target.alias("t")
    u = updates.alias("u")
    joined = t.join(u, F.col("t.booking_id") == F.col("u.booking_id"), "full_outer")
    has_update = F.col("u.booking_id").isNotNull()

    def pick(name: str):
        return F.when(has_update, F.col(f"u.{name}")).otherwise(F.col(f"t.{name}")).alias(name)

    return joined.select(
        F.coalesce(F.col("u.booking_id"), F.col("t.booking_id")).alias("booking_id"),
        pick("is_canceled"),
        pick("lead_time"),
        pick("total_nights"),
        F.when(has_update, F.lit("feed")).otherwise(F.col("t.source")).alias("source"),
    )


COMPARED_FIELDS = ("is_canceled", "lead_time", "total_nights")


def feed_export_disagreement(feed: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per field: valid feed rows naming a booking of the export, how many of
    them disagree with that booking's current export row, and the share.

    The export is reduced to one current row per booking before the join, so
    every feed row meets exactly one export row; the per-field counts are one
    aggregation over the joined rows.
    """
    rows = checked_feed_lines(feed).where(F.col("valid") & F.col("booking_id").isNotNull())
    current = current_bookings(bookings).select(
        "booking_id", *[F.col(c).alias(f"__x_{c}") for c in COMPARED_FIELDS]
    )
    joined = rows.join(current, "booking_id", "inner")
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(COMPARED_FIELDS):
        aggs.append(F.count_if(~F.col(c).eqNullSafe(F.col(f"__x_{c}"))).alias(f"__d{i}"))
    return joined.agg(*aggs).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("field"),
                        F.col("__n").alias("compared"),
                        F.col(f"__d{i}").alias("disagreeing"),
                        F.try_divide(F.col(f"__d{i}"), F.col("__n")).alias("disagree_rate"),
                    )
                    for i, c in enumerate(COMPARED_FIELDS)
                ]
            )
        )
    )
