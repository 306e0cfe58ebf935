"""Calendar, text and day-count helpers."""

from __future__ import annotations

import datetime as dt

from staylens.functions.calendar import arrival_date, month_number, week_start
from staylens.functions.text import normalise_code, normalise_tier
from staylens.operators import segments


def test_month_names(spark):
    df = spark.createDataFrame([(m,) for m in ["January", " july ", "DECEMBER", "\tMay\n", "Sept", "", None]], "m string")
    assert [r[0] for r in df.select(month_number("m")).collect()] == [1, 7, 12, 5, None, None, None]


def test_arrival_dates(spark):
    df = spark.createDataFrame(
        [(2024, "February", 29), (2023, "February", 29), (2023, "April", 31), (2022, "Junk", 1), (2022, "March", 1)],
        "arrival_date_year int, arrival_date_month string, arrival_date_day_of_month int",
    )
    got = [r[0] for r in df.select(arrival_date()).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, dt.date(2022, 3, 1)]


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 1, 8),), (dt.date(2024, 1, 1),)], "d date")
    assert [r[0] for r in df.select(week_start("d")).collect()] == [dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 1, 1)]


def test_code_and_tier_normalisation(spark):
    df = spark.createDataFrame([("prt ", "GOLD "), (" PRT", "gold"), ("  ", ""), (None, None), ("\tesp\n", "sIlVeR")],
                               "c string, t string")
    rows = df.select(normalise_code("c"), normalise_tier("t")).collect()
    assert [tuple(r) for r in rows] == [("PRT", "Gold"), ("PRT", "Gold"), (None, None), (None, None), ("ESP", "Silver")]


def test_text_lead_times_in_buckets(spark):
    df = spark.createDataFrame([("7.5", "1"), ("abc", "0"), (" 31 ", "1"), ("1e0", "0"), (None, None)],
                               "lead_time string, is_canceled string")
    rows = {r.lead_time_bucket: (r.bookings, r.cancel_rate) for r in segments.cancel_rate_by_bucket(df).collect()}
    assert rows == {"0-7 (last minute)": (1, 1.0), "31-90 (medium)": (1, 1.0), "181+ (very long)": (3, 0.0)}


def test_hour_start_ignores_the_session_time_zone(spark):
    from staylens.functions.calendar import hour_start

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        frame = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:15.5' AS at")
        assert str(frame.select(hour_start("at")).first()[0]) == "2024-03-10 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
