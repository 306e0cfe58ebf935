"""Streaming jobs: new files land between runs; restarts lose and repeat nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from staylens.sources.tables import TABLE_SCHEMAS, stream_table
from staylens.streaming import jobs

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def _land(spark, root: str, table: str, rows, part: int) -> None:
    """Write one new part file into the table's folder, as a delivery would."""
    df = spark.createDataFrame(rows, TABLE_SCHEMAS[table])
    df.coalesce(1).write.mode("overwrite").parquet(f"{root}/landing-{part}")
    src = [f for f in os.listdir(f"{root}/landing-{part}") if f.endswith(".parquet")][0]
    os.makedirs(f"{root}/{table}.parquet", exist_ok=True)
    os.replace(f"{root}/landing-{part}/{src}", f"{root}/{table}.parquet/part-{part:05d}.parquet")


def _change(cid, bid, status, minutes):
    t = T0 + dt.timedelta(minutes=minutes)
    return (cid, bid, status, t, t + dt.timedelta(hours=1), "pms", None)


def test_change_ingest_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    _land(spark, root, "booking_status_changes", [_change(1, 10, "Booked", 0), _change(2, 10, "Canceled", 5),
                                                  _change(2, 10, "Canceled", 5)], 0)
    stream = stream_table(spark, root, "booking_status_changes")
    jobs.run_until_idle(jobs.ingest_status_changes(stream, f"{out}/t", f"{out}/c"))
    # Replays of change 1 and 2 arrive later, with one new change and one very late one.
    _land(spark, root, "booking_status_changes", [_change(1, 10, "Booked", 0), _change(3, 11, "Booked", 7),
                                                  _change(4, 12, "Booked", -5000)], 1)
    stream = stream_table(spark, root, "booking_status_changes")
    jobs.run_until_idle(jobs.ingest_status_changes(stream, f"{out}/t", f"{out}/c"))
    ids = sorted(r.change_id for r in spark.read.parquet(f"{out}/t").collect())
    assert ids == [1, 2, 3, 4]


def _booking(bid, lead, canceled, ingested_minutes):
    row = {f.name: None for f in TABLE_SCHEMAS["hotel_bookings"].fields}
    row.update(booking_id=bid, hotel_id=1, hotel="City Hotel", guest_id=1, is_canceled=canceled, lead_time=lead,
               ingested_at=T0 + dt.timedelta(minutes=ingested_minutes))
    return tuple(row[f.name] for f in TABLE_SCHEMAS["hotel_bookings"].fields)


def test_bucket_report_restart_does_not_recount(spark):
    root = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    _land(spark, root, "hotel_bookings", [_booking(1, 3, 1, 0), _booking(2, 3, 0, 1)], 0)
    jobs.run_until_idle(jobs.maintain_bucket_report(stream_table(spark, root, "hotel_bookings"), f"{out}/r", f"{out}/c"))
    jobs.run_until_idle(jobs.maintain_bucket_report(stream_table(spark, root, "hotel_bookings"), f"{out}/r", f"{out}/c"))
    _land(spark, root, "hotel_bookings", [_booking(2, 3, 0, 1), _booking(3, 400, None, 2)], 1)
    jobs.run_until_idle(jobs.maintain_bucket_report(stream_table(spark, root, "hotel_bookings"), f"{out}/r", f"{out}/c"))
    # The report before stays readable, and one that is still being written isn't read.
    assert spark.read.parquet(f"{out}/r/epoch=0").first().bookings == 2
    os.mkdir(f"{out}/r/epoch=99")
    report = {r.lead_time_bucket: (r.bookings, r.cancel_rate) for r in jobs.read_latest_snapshot(spark, f"{out}/r").collect()}
    assert report == {"0-7 (last minute)": (3, 1 / 3), "181+ (very long)": (1, None)}


def _feed_row(row_id, file_name, line, received_minutes, lead="5"):
    """A made-up partner feed row for the test."""
    row = {f.name: None for f in TABLE_SCHEMAS["booking_feed"].fields}
    row.update(feed_row_id=row_id, batch_id=hash(file_name) % 1000, file_name=file_name, line_number=line,
               received_at=T0 + dt.timedelta(minutes=received_minutes), booking_ref=f" {100 + line}",
               is_canceled="0", lead_time=lead, stays_in_weekend_nights="1", stays_in_week_nights="2")
    return tuple(row[f.name] for f in TABLE_SCHEMAS["booking_feed"].fields)


def test_feed_ingest_skips_redelivered_file(spark):
    root = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    _land(spark, root, "booking_feed", [_feed_row(1, "a.csv", 2, 0), _feed_row(2, "a.csv", 3, 0, "x")], 0)
    jobs.run_until_idle(jobs.ingest_feed_stream(stream_table(spark, root, "booking_feed"), f"{out}/o", f"{out}/c"))
    # The same file arrives again (new row ids, later time) next to a new file.
    _land(spark, root, "booking_feed", [_feed_row(3, "a.csv", 2, 9), _feed_row(4, "a.csv", 3, 9, "x"),
                                        _feed_row(5, "b.csv", 2, 9)], 1)
    jobs.run_until_idle(jobs.ingest_feed_stream(stream_table(spark, root, "booking_feed"), f"{out}/o", f"{out}/c"))
    loaded = jobs.read_epochs(spark, f"{out}/o/bookings").unionByName(jobs.read_epochs(spark, f"{out}/o/rejected"))
    rows = sorted((r.feed_row_id, r.valid, r.booking_id) for r in loaded.collect())
    assert rows == [(1, True, 102), (2, False, 103), (5, True, 102)]


def test_feed_validation_stream_writes_each_row_once(spark):
    root = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    _land(spark, root, "booking_feed", [_feed_row(1, "a.csv", 2, 0), _feed_row(2, "a.csv", 3, 0, "1.0")], 0)
    jobs.run_until_idle(jobs.validate_feed_stream(stream_table(spark, root, "booking_feed"), f"{out}/o", f"{out}/c"))
    jobs.run_until_idle(jobs.validate_feed_stream(stream_table(spark, root, "booking_feed"), f"{out}/o", f"{out}/c"))
    checked = jobs.read_epochs(spark, f"{out}/o/checked").orderBy("feed_row_id").collect()
    assert [(r.feed_row_id, r.errors) for r in checked] == [(1, None), (2, "lead_time: invalid int '1.0'")]
    assert [r.value for r in spark.read.text(f"{out}/o/audit").collect()] == ["lead_time: invalid int '1.0'"]


def test_watermarked_days_close(spark):
    root = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    day = 24 * 60
    _land(spark, root, "booking_status_changes",
          [_change(1, 1, "Canceled", 0), _change(1, 1, "Canceled", 0), _change(2, 2, "Canceled", 10)], 0)
    def run():
        stream = stream_table(spark, root, "booking_status_changes")
        jobs.run_until_idle(jobs.close_daily_cancellations(stream, f"{out}/t", f"{out}/c"))

    run()
    # Far later changes move the watermark past the first day and close it.
    _land(spark, root, "booking_status_changes", [_change(3, 3, "Canceled", 5 * day)], 1)
    run()
    _land(spark, root, "booking_status_changes", [_change(4, 4, "Booked", 6 * day)], 2)
    run()
    days = {r.day: r.cancellations for r in spark.read.parquet(f"{out}/t").collect()}
    assert days[dt.date(2024, 1, 1)] == 2


def test_export_dedupe_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    _land(spark, root, "hotel_bookings", [_booking(1, 3, 1, 0), _booking(1, 3, 1, 0), _booking(1, 4, 1, 0)], 0)
    jobs.run_until_idle(jobs.dedupe_booking_export(stream_table(spark, root, "hotel_bookings"), f"{out}/t", f"{out}/c"))
    # A re-send of an earlier row and a new version of the same booking arrive later.
    _land(spark, root, "hotel_bookings", [_booking(1, 3, 1, 0), _booking(1, 5, 0, 9)], 1)
    jobs.run_until_idle(jobs.dedupe_booking_export(stream_table(spark, root, "hotel_bookings"), f"{out}/t", f"{out}/c"))
    rows = sorted((r.lead_time, r.is_canceled) for r in jobs.read_epochs(spark, f"{out}/t").collect())
    assert rows == [(3, 1), (4, 1), (5, 0)]


def test_hourly_counts_and_hotel_days_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    hotels = spark.createDataFrame([(10, 1), (11, 2)], "booking_id long, hotel_id long")

    def run():
        jobs.run_until_idle(jobs.maintain_status_counts_hourly(
            stream_table(spark, root, "booking_status_changes"), f"{out}/h", f"{out}/hc"))
        jobs.run_until_idle(jobs.maintain_cancellations_by_hotel_day(
            stream_table(spark, root, "booking_status_changes"), hotels, f"{out}/d", f"{out}/dc"))

    _land(spark, root, "booking_status_changes", [_change(1, 10, "Canceled", 0), _change(2, 11, "Booked", 30)], 0)
    run()
    # A replay, a late change of an earlier hour, and a second cancel of booking 10 the same day.
    _land(spark, root, "booking_status_changes", [_change(1, 10, "Canceled", 0), _change(3, 11, "Canceled", -90),
                                                  _change(4, 10, "Canceled", 120), _change(5, 99, "Canceled", 1)], 1)
    run()
    hourly = {(r.window_start.hour, r.status): r.changes for r in jobs.read_latest_snapshot(spark, f"{out}/h").collect()}
    assert hourly == {(10, "Canceled"): 2, (10, "Booked"): 1, (8, "Canceled"): 1, (12, "Canceled"): 1}
    daily = {(r.hotel_id, r.day): r.cancellations for r in jobs.read_latest_snapshot(spark, f"{out}/d").collect()}
    assert daily == {(1, dt.date(2024, 1, 1)): 1, (2, dt.date(2024, 1, 1)): 1, (None, dt.date(2024, 1, 1)): 1}


def test_current_status_stream(spark):
    root = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")

    def run():
        jobs.run_until_idle(jobs.maintain_current_status(
            stream_table(spark, root, "booking_status_changes"), f"{out}/changes", f"{out}/current", f"{out}/c"))

    _land(spark, root, "booking_status_changes", [_change(1, 10, "Booked", 0), _change(2, 10, "Canceled", 60)], 0)
    run()
    # A replay and an older, late change of the same booking arrive with a new booking.
    _land(spark, root, "booking_status_changes", [_change(2, 10, "Canceled", 60), _change(3, 10, "Modified", 30),
                                                  _change(4, 11, "Booked", 5)], 1)
    run()
    current = {r.booking_id: r for r in jobs.read_latest_snapshot(spark, f"{out}/current").collect()}
    assert current[10].status == "Canceled" and current[10].changes == 3 and current[10].canceled
    assert current[11].status == "Booked" and current[11].changes == 1
    assert spark.read.parquet(f"{out}/changes").count() == 4


def test_state_partitions_leave_session_setting(spark):
    root = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    _land(spark, root, "booking_status_changes", [_change(1, 10, "Canceled", 0)], 0)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    query = jobs.maintain_status_counts_hourly(
        stream_table(spark, root, "booking_status_changes"), f"{out}/h", f"{out}/c", state_partitions=3
    )
    jobs.run_until_idle(query)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    states = [d for d in os.listdir(f"{out}/c/state/0") if d.isdigit()]
    assert len(states) == 3
