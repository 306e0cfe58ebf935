"""Partner CSV files with quotes, commas and line breaks, and full records with their errors."""

from __future__ import annotations

from staylens.plans import validation
from staylens.sources import read_table
from staylens.sources.files import read_csv_text

HEADER = "remarks,is_canceled,lead_time,stays_in_weekend_nights,stays_in_week_nights,feed_row_id\n"
# Made-up records: the text in front is what tends to shift fields.
RECORDS = {
    1: ('"said ""late"", ok"', '0,"12",1,2', (0, 12, 3, None)),
    2: ('"two\nlines, and more"', '1,"7\r\n",1,2', (1, 7, 3, None)),
    3: ('"ends with \\"', '"","1\n0",1.0, ', (None, None, None, "is_canceled: null; lead_time: invalid int '1\n0'; "
        "stays_in_weekend_nights: invalid int '1.0'; stays_in_week_nights: invalid int ' '")),
    4: ("", " 1 ,+3,0,", (1, 3, None, "stays_in_week_nights: null")),
}


def test_records_stay_whole(spark, tmp_path):
    for name, ids in (("a.csv", (1, 2)), ("b.csv", (3, 4))):
        (tmp_path / "in").mkdir(exist_ok=True)
        text = HEADER + "".join(f"{RECORDS[i][0]},{RECORDS[i][1]},{i}\n" for i in ids)
        (tmp_path / "in" / name).write_text(text, newline="")
    paths = [str(tmp_path / name) for name in ("in", "valid", "audit")]
    result = validation.partner_csv_audit(spark, *paths)
    got = {int(r.feed_row_id): (r.is_canceled, r.lead_time, r.total_nights, r.errors) for r in result.checked.collect()}
    assert got == {i: wanted for i, (_, _, wanted) in RECORDS.items()}
    assert (result.valid_rows, result.rejected_rows) == (2, 2)
    assert spark.read.parquet(paths[1]).count() == 2 and spark.read.text(paths[2]).count() == 2
    assert {r.remarks for r in read_csv_text(spark, paths[0]).collect()} == {'said "late", ok', "two\nlines, and more", "ends with \\", None}
    # A later audit without rejected records replaces the earlier one.
    (tmp_path / "good.csv").write_text(HEADER + "x,0,1,2,3,9\n")
    assert validation.partner_csv_audit(spark, str(tmp_path / "good.csv"), *paths[1:]).rejected_rows == 0
    assert spark.read.text(paths[2]).count() == 0


def test_full_records_and_quarantine(spark, tables_dir, tmp_path):
    feed = read_table(spark, tables_dir, "booking_feed")
    loaded = validation.run_wide_booking_load(spark, feed, str(tmp_path / "bookings"), str(tmp_path / "quarantine"))
    bookings, held = spark.read.parquet(str(tmp_path / "bookings")), spark.read.parquet(str(tmp_path / "quarantine"))
    assert bookings.count() + held.count() == feed.count() == loaded.count()
    assert dict(bookings.dtypes)["adr"] == "double" and held.columns == [*feed.columns, "errors"]
    # Rows that were put right load like any other.
    again = held.drop("errors").fillna("0").replace("", "0")
    assert validation.run_wide_booking_load(spark, again, str(tmp_path / "b2"), str(tmp_path / "q2")).count() == held.count()
