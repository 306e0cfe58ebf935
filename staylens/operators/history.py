"""Status history of bookings: which status held from when to when.

The history has one row for each change, so it can be read back as the changes
it was made from. A batch that arrives late is merged by doing the touched
bookings again from their stored and their new changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHANGE = ("change_id", "booking_id", "status", "changed_at")


def status_history(changes: DataFrame) -> DataFrame:
    """Per change: its status and the period in which that held, up to the booking's next change.

    Changes are put in order by time and then by number; copies of a change
    count once. A booking's changes are ordered day by day, and days among
    themselves, so one that makes up much of the log is shared out over tasks.
    All but the first shuffle of the days' first changes reuse the partitioning
    by booking and day.
    """
    daily = changes.select(*CHANGE, F.to_date("changed_at").alias("__day")).repartition("booking_id", "__day")
    daily = daily.dropDuplicates(["booking_id", "__day", "change_id"])
    in_day = Window.partitionBy("booking_id", "__day").orderBy("changed_at", "change_id")
    followed = daily.withColumn("__next", F.lead("changed_at").over(in_day))
    days = daily.groupBy("booking_id", "__day").agg(F.min("changed_at").alias("__first"))
    later = days.select(
        "booking_id", "__day", F.lead("__first").over(Window.partitionBy("booking_id").orderBy("__day")).alias("__later")
    )
    return followed.join(later, ["booking_id", "__day"]).select(
        "change_id", "booking_id", "status", F.col("changed_at").alias("valid_from"),
        F.coalesce("__next", "__later").alias("valid_to"),
        F.coalesce("__next", "__later").isNull().alias("is_current"),
    )


def merge_history(history: DataFrame, changes: DataFrame) -> DataFrame:
    """`history` with a batch of changes: bookings that it names are done again, all others stay as they are."""
    touched = changes.select("booking_id").distinct()
    stored = history.join(touched, "booking_id", "left_semi").select(
        "change_id", "booking_id", "status", F.col("valid_from").alias("changed_at")
    )
    redone = status_history(stored.unionByName(changes.select(*CHANGE)))
    return history.join(touched, "booking_id", "left_anti").unionByName(redone)


def status_at(history: DataFrame, moment: str) -> DataFrame:
    """(booking_id, status) of every booking that existed at a moment such as '2024-05-01 12:00:00'."""
    then = F.lit(moment).cast("timestamp_ntz")
    holds = (F.col("valid_from") <= then) & (F.col("is_current") | (F.col("valid_to") > then))
    return history.where(holds).select("booking_id", "status")
