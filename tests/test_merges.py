"""Upserts: the current-status table and the feed merge are idempotent, and
an older change never replaces a newer one."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from staylens.operators import feed as feed_ops
from staylens.plans import changelog, feed

T0 = dt.datetime(2024, 3, 1, 9, 0, 0)
CHANGES = "change_id long, booking_id long, status string, changed_at timestamp_ntz"


def _changes(spark, rows):
    return spark.createDataFrame([(c, b, s, T0 + dt.timedelta(hours=h)) for c, b, s, h in rows], CHANGES)


def _table(df):
    return sorted(tuple(r) for r in df.collect())


def test_status_upsert_is_idempotent_and_keeps_newest(spark):
    root = tempfile.mkdtemp(prefix="status-merge-")
    first = _changes(spark, [(1, 10, "Booked", 0), (2, 10, "Canceled", 5), (3, 11, "Booked", 1)])
    v1 = changelog.apply_status_changes(spark, first, f"{root}/changes", f"{root}/v0", f"{root}/v1")
    again = changelog.apply_status_changes(spark, first, f"{root}/changes", f"{root}/v1", f"{root}/v2")
    assert _table(v1) == _table(again)
    # A late message carrying an older change of booking 10 arrives with a new booking.
    late = _changes(spark, [(4, 10, "Modified", 2), (5, 12, "Booked", 3)])
    v3 = changelog.apply_status_changes(spark, late, f"{root}/changes", f"{root}/v2", f"{root}/v3")
    rows = {r.booking_id: r for r in v3.collect()}
    assert rows[10].status == "Canceled" and rows[10].changes == 3 and rows[10].canceled
    assert rows[11].status == "Booked" and rows[12].changes == 1
    assert spark.read.parquet(f"{root}/changes").count() == 5


def test_feed_merge_twice_is_unchanged(spark, tables_dir):
    root = tempfile.mkdtemp(prefix="feed-merge-")
    bookings = spark.read.parquet(f"{tables_dir}/hotel_bookings.parquet")
    feed_rows = spark.read.parquet(f"{tables_dir}/booking_feed.parquet")
    feed_ops.current_bookings(bookings).write.parquet(f"{root}/v0")
    once = feed.merge_feed_into_table(spark, f"{root}/v0", feed_rows, f"{root}/v1")
    twice = feed.merge_feed_into_table(spark, f"{root}/v1", feed_rows, f"{root}/v2")
    assert _table(once) == _table(twice)
    assert once.select("booking_id").distinct().count() == once.count()
    assert once.where(F.col("source") == "feed").count() > 0
