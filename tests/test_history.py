"""The status history table under late, repeated and far-apart changes."""

from __future__ import annotations

import datetime as dt
import glob
import os

from staylens.operators import history
from staylens.plans.changelog import update_status_history

SCHEMA = "change_id long, booking_id long, status string, changed_at timestamp_ntz, source string"


def at(hour: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)


def changes(spark, *rows):
    return spark.createDataFrame([(i, b, s, at(h), "pms") for i, b, s, h in rows], SCHEMA)


def periods(table):
    return sorted((r.booking_id, r.valid_from, r.change_id, r.status, r.valid_to, r.is_current) for r in table.collect())


def test_late_changes_correct_stored_periods(spark, tmp_path):
    path = str(tmp_path / "history")
    first = changes(spark, (1, 10, "Booked", 0), (4, 10, "Check-In", 90), (2, 20, "Booked", 5), (3, 2_000_020, "Booked", 5))
    update_status_history(spark, first, path)
    untouched = glob.glob(f"{path}/part=2/*.parquet")
    late = changes(spark, (5, 10, "Modified", 30), (6, 10, "Modified", 30), (6, 10, "Modified", 30))
    got = periods(update_status_history(spark, late, path))
    assert [p[2:] for p in got if p[0] == 10] == [
        (1, "Booked", at(30), False), (5, "Modified", at(30), False), (6, "Modified", at(90), False), (4, "Check-In", None, True)]
    assert [p[2:] for p in got if p[0] != 10] == [(2, "Booked", None, True), (3, "Booked", None, True)]
    # Parts without touched bookings aren't written again.
    assert untouched and glob.glob(f"{path}/part=2/*.parquet") == untouched and all(map(os.path.exists, untouched))
    for batch in (late, first):
        assert periods(update_status_history(spark, batch, path)) == got
    assert periods(history.status_history(first.unionByName(late))) == got


def test_status_at_a_past_moment(spark):
    table = history.status_history(changes(spark, (1, 10, "Booked", 0), (2, 10, "Canceled", 30), (3, 20, "Booked", 40)))
    assert [tuple(r) for r in history.status_at(table, "2024-01-02 05:59:59").collect()] == [(10, "Booked")]
    assert {tuple(r) for r in history.status_at(table, "2024-01-03 00:00:00").collect()} == {(10, "Canceled"), (20, "Booked")}
