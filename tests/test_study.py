"""Cancellation losses, drivers, survival and demand on small made-up bookings and against other solvers."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from staylens.operators import drivers, losses, timing
from staylens.plans import study
from staylens.sources import read_table

STAY = ("booking_id long, hotel_id long, guest_id long, is_canceled int, arrival_date_year int, arrival_date_month string, "
        "arrival_date_day_of_month int, stays_in_weekend_nights int, stays_in_week_nights int, adr double")


def loss(spark, rows):
    """(cancelled, replaced, lost_nights, lost_revenue) by hotel of (booking, hotel, guest, cancelled, day of May, nights)."""
    frame = spark.createDataFrame([(b, h, g, c, 2024, " may", day, 0, n, 10.0) for b, h, g, c, day, n in rows], STAY)
    return {r.hotel_id: tuple(r)[1:] for r in losses.net_cancellation_loss(frame).collect()}


def test_a_cancelled_row_is_replaced_once(spark):
    cancelled = (1, 1, 7, 1, 10, 3)
    assert loss(spark, [cancelled]) == {1: (1, 0, 3, 30.0)}
    # Two stays on its nights, at another hotel; and a copy of the row.
    assert loss(spark, [cancelled, cancelled, (2, 5, 7, 0, 12, 4), (3, 5, 7, 0, 9, 2)]) == {1: (1, 1, 0, 0.0)}
    # A stay that begins on the day of leaving, one without nights, one of another guest, one under the same number.
    others = [(2, 1, 7, 0, 13, 2), (3, 1, 7, 0, 11, 0), (4, 1, 8, 0, 10, 3), (1, 1, 7, 0, 10, 3)]
    assert loss(spark, [cancelled, *others]) == {1: (1, 0, 3, 30.0)}
    # The row's own number among the stays doesn't hide another.
    assert loss(spark, [cancelled, others[3], (9, 1, 7, 0, 10, 1)]) == {1: (1, 1, 0, 0.0)}
    assert loss(spark, [(1, 1, 7, 1, 31, 0), (2, 1, 7, 0, 31, 1), (3, 2, 7, 1, 32, 1)]) == {1: (1, 0, 0, 0.0)}


def test_drivers_agree_with_another_solver(spark, tables_dir):
    bookings = read_table(spark, tables_dir, "hotel_bookings")
    factors = drivers.booking_factors()
    rows = bookings.select(*[c.alias(n) for n, c in factors.items()], F.col("is_canceled").cast("double").alias("label"))
    names = list(factors)
    indexer = StringIndexer(inputCols=names, outputCols=[f"{n}_i" for n in names]).fit(rows)
    hot = OneHotEncoder(inputCols=[f"{n}_i" for n in names], outputCols=[f"{n}_h" for n in names], dropLast=False)
    data = indexer.transform(rows)
    data = VectorAssembler(inputCols=[f"{n}_h" for n in names], outputCol="features").transform(hot.fit(data).transform(data)).cache()
    model = LogisticRegression(regParam=1 / data.count(), standardization=False, maxIter=1000, tol=1e-12).fit(data)
    levels = [(n, label) for n, labels in zip(names, indexer.labelsArray) for label in labels]
    wanted = dict(zip(levels, model.coefficients.toArray()))
    got = {(r.factor, r.level): r.odds_ratio for r in drivers.cancellation_drivers(bookings).collect()}
    data.unpersist()
    assert got.keys() == wanted.keys()
    import math
    assert all(abs(math.log(ratio) - wanted[level]) < 0.002 for level, ratio in got.items())


def test_drivers_of_one_outcome_or_none(spark, tables_dir):
    stayed = read_table(spark, tables_dir, "hotel_bookings").where("is_canceled = 0")
    assert {r.odds_ratio for r in drivers.cancellation_drivers(stayed).collect()} == {1.0}
    assert drivers.cancellation_drivers(stayed.limit(0)).count() == 0
    with pytest.raises(ValueError, match="combinations"):
        drivers.cancellation_drivers(stayed, {"id": F.col("booking_id").cast("string")}, max_kinds=100)


def test_survival_ends_where_all_are_cancelled(spark):
    day = dt.date(2024, 3, 1)
    rows = [("Canceled", 5, day, dt.datetime(2024, 2, 29, 23)), ("Canceled", 6, day, dt.datetime(2024, 3, 2)),
            ("Check-Out", 3, day, dt.datetime(2024, 2, 1)), ("Canceled", 7, dt.date(2024, 3, 22), dt.datetime(2024, 3, 1))]
    frame = spark.createDataFrame(rows, "reservation_status string, lead_time int, reservation_status_date date, booked_at timestamp_ntz")
    got = [tuple(r)[1:] for r in timing.cancellation_survival(frame).orderBy("week").collect()]
    assert got == [(0, 4, 2, 0.5, 0.5), (1, 1, 0, 0.0, 0.5), (2, 1, 0, 0.0, 0.5), (3, 1, 1, 1.0, 0.0)]


def test_demand_forecast_beats_a_flat_one(spark, tables_dir):
    bookings = read_table(spark, tables_dir, "hotel_bookings")
    found = {(r.hotel_id, r.night): (r.booked_rooms, r.expected_rooms) for r in study.room_demand_forecast(spark, tables_dir).collect()}
    rows = bookings.distinct().selectExpr(
        "hotel_id", "is_canceled", "arrival_date_year AS year", "stays_in_weekend_nights + stays_in_week_nights AS nights",
        "to_date(concat_ws(' ', arrival_date_year, arrival_date_month, arrival_date_day_of_month), 'yyyy MMMM d') AS arrival",
    ).collect()
    booked, filled = defaultdict(int), defaultdict(int)
    for row in rows:
        for night in range(row.nights if row.year == 2024 else 0):
            booked[row.hotel_id, row.arrival + dt.timedelta(night)] += 1
            filled[row.hotel_id, row.arrival + dt.timedelta(night)] += row.is_canceled == 0
    assert {key: rooms for key, (rooms, _) in found.items()} == booked
    assert all(0 <= expected <= rooms for rooms, expected in found.values())
    assert abs(sum(e for _, e in found.values()) / sum(filled.values()) - 1) < 0.05
    earlier = [row.is_canceled == 0 for row in rows if row.year < 2024]
    usual = sum(earlier) / len(earlier)
    errors = [sum((guess(key) - filled[key]) ** 2 for key in found) for guess in (lambda k: found[k][1], lambda k: usual * booked[k])]
    assert errors[0] <= 0.85 * errors[1]
