"""Booking status change log: current status, latency, funnels and checks.

Replayed messages share a change_id and are exact copies. Where a result
counts changes, the log is first reduced to distinct changes (a shuffle
keyed by the change, so a busy booking spreads over many tasks); where it
only takes a minimum or maximum, copies cannot change the answer and no
de-duplication pass is spent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.measures import hours_between

# Status labels of the change log, as stored, with their output column names.
STATUS_COLUMNS = (
    ("Booked", "booked"),
    ("Modified", "modified"),
    ("Canceled", "canceled"),
    ("No-Show", "no_show"),
    ("Check-In", "check_in"),
    ("Check-Out", "check_out"),
)
CANCELLING_STATUSES = ("Canceled", "No-Show")


def distinct_changes(changes: DataFrame, *columns: str) -> DataFrame:
    """One row per change_id with the requested columns."""
    cols = ["change_id", *[c for c in columns if c != "change_id"]]
    return changes.select(*cols).distinct()


def current_status(changes: DataFrame) -> DataFrame:
    """Per booking: status and time of its latest change (ties: greater
    change_id), number of distinct changes, and whether any change cancelled
    it. Depends only on the set of distinct changes, not on arrival order."""
    distinct = distinct_changes(changes, "booking_id", "status", "changed_at")
    latest = F.max(F.struct("changed_at", "change_id", "status"))
    return distinct.groupBy("booking_id").agg(
        latest.alias("__latest"),
        F.count(F.lit(1)).alias("changes"),
        F.bool_or(F.col("status").isin(*CANCELLING_STATUSES)).alias("canceled"),
    ).select(
        "booking_id",
        F.col("__latest.status").alias("status"),
        F.col("__latest.changed_at").alias("last_changed_at"),
        "changes",
        "canceled",
    )


def merge_current_status(current: DataFrame, changes: DataFrame, change_table: DataFrame) -> DataFrame:
    """Upsert the current-status table with a batch of changes.

    Bookings touched by the batch are recomputed from the de-duplicated change
    table (which already holds the batch), and replace their old rows; other
    rows stay. Re-applying the same batch gives the same table, and an older
    change can never replace a newer one because the status comes from the
    full set of changes.
    """
    touched = changes.select("booking_id").distinct()
    recomputed = current_status(change_table.join(touched, "booking_id", "left_semi"))
    kept = current.join(touched, "booking_id", "left_anti")
    return kept.unionByName(recomputed)


def cancellation_latency(changes: DataFrame) -> DataFrame:
    """Per booking with both a Booked and a Canceled change: the earliest of
    each and the hours between them (negative when the log is out of order)."""
    booked = F.min(F.when(F.col("status") == "Booked", F.col("changed_at")))
    cancelled = F.min(F.when(F.col("status") == "Canceled", F.col("changed_at")))
    return (
        changes.where(F.col("status").isin("Booked", "Canceled"))
        .groupBy("booking_id")
        .agg(booked.alias("booked_at"), cancelled.alias("canceled_at"))
        .where(F.col("booked_at").isNotNull() & F.col("canceled_at").isNotNull())
        .withColumn("hours_to_cancel", hours_between("booked_at", "canceled_at"))
    )


def daily_status_funnel(changes: DataFrame) -> DataFrame:
    """One row per day: distinct changes of each known status, and the rest."""
    distinct = distinct_changes(changes, "status", "changed_at")
    known = [s for s, _ in STATUS_COLUMNS]
    return distinct.groupBy(F.to_date("changed_at").alias("day")).agg(
        *[F.count_if(F.col("status") == s).alias(name) for s, name in STATUS_COLUMNS],
        F.count_if(~F.coalesce(F.col("status").isin(*known), F.lit(False))).alias("other"),
    )


def status_snapshot_mismatch(changes: DataFrame, bookings: DataFrame) -> DataFrame:
    """Bookings whose latest logged status differs from a status on their
    export rows. Both sides are reduced to distinct (booking, status) pairs
    before the join."""
    log = current_status(changes).select("booking_id", F.col("status").alias("log_status"))
    snapshot = bookings.select(
        "booking_id", F.col("reservation_status").alias("snapshot_status")
    ).distinct()
    return (
        snapshot.join(log, "booking_id", "inner")
        .where(~F.col("snapshot_status").eqNullSafe(F.col("log_status")))
        .select("booking_id", "snapshot_status", "log_status")
    )


def cancellations_by_hotel_day(changes: DataFrame, bookings: DataFrame) -> DataFrame:
    """Distinct cancelled bookings per hotel and day of the cancelling change.

    A booking's hotel is the smallest hotel_id among its export rows (null when
    unknown); the export is reduced to one row per booking before the join.
    """
    hotel_of = bookings.groupBy("booking_id").agg(F.min("hotel_id").alias("hotel_id"))
    cancels = (
        changes.where(F.col("status") == "Canceled")
        .select("booking_id", F.to_date("changed_at").alias("day"))
        .distinct()
    )
    return (
        cancels.join(hotel_of, "booking_id", "left")
        .groupBy("hotel_id", "day")
        .agg(F.count(F.lit(1)).alias("cancellations"))
    )
