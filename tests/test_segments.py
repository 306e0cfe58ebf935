"""Buckets, filters, rates and the bucket report's file."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from staylens.functions.buckets import lead_time_bucket
from staylens.functions.measures import total_guests, total_nights
from staylens.operators import segments
from staylens.sources.files import write_report_csv

BOOKING = "is_canceled int, lead_time int, total_nights bigint"


def test_bucket_bounds(spark):
    df = spark.createDataFrame([(v,) for v in [-1, 0, 7, 8, 30, 31, 90, 91, 180, 181, None]], "lead_time int")
    got = [r[0] for r in df.select(lead_time_bucket()).collect()]
    assert got == [
        "0-7 (last minute)", "0-7 (last minute)", "0-7 (last minute)",
        "8-30 (short notice)", "8-30 (short notice)",
        "31-90 (medium)", "31-90 (medium)",
        "91-180 (long)", "91-180 (long)",
        "181+ (very long)", "181+ (very long)",
    ]


def test_lead_and_stay_predicates(spark):
    df = spark.createDataFrame([(0, 100, 2), (0, 10, 5), (0, 100, 5)], BOOKING)
    assert segments.filter_long_lead(df, 90).count() == 2
    assert segments.filter_long_lead(df, 101).count() == 0
    assert segments.filter_long_stay(df, 4).count() == 2
    assert segments.filter_long_stay(df, 6).count() == 0
    both = segments.filter_all_of(df, segments.long_lead(90), segments.long_stay(5))
    assert both.collect() == [(0, 100, 5)]
    assert segments.filter_all_of(df, segments.long_lead(101), segments.long_stay(5)).count() == 0
    swapped = segments.filter_all_of(df, segments.long_stay(5), segments.long_lead(90))
    assert swapped.collect() == both.collect()


def test_segment_bounds_inclusive(spark):
    df = spark.createDataFrame([(0, 90, 4), (0, 89, 4), (0, 90, 3), (1, None, 9)], BOOKING)
    assert segments.filter_long_lead_and_stay(df, 90, 4).collect() == [(0, 90, 4)]


def test_total_nights_widens(spark):
    df = spark.createDataFrame([(2147483647, 1), (None, 1)], "stays_in_weekend_nights int, stays_in_week_nights int")
    assert [r[0] for r in df.select(total_nights()).collect()] == [2147483648, None]


def test_total_guests(spark):
    df = spark.createDataFrame(
        [(2, 1, 1.9), (2, 1, None), (2, 1, float("nan")), (2, 1, 1e12), (None, 1, 1.0)],
        "adults int, babies int, children double",
    )
    assert [r[0] for r in df.select(total_guests()).collect()] == [4, 3, 3, 3, None]


def test_rate_skips_null_flags(spark):
    df = spark.createDataFrame([(1, 5), (0, 5), (None, 5)], "is_canceled int, lead_time int")
    row = segments.cancel_rate_by_bucket(df).first()
    assert (row.bookings, row.cancel_rate) == (3, 0.5)
    assert segments.cancel_rate_overall(spark.createDataFrame([], "is_canceled int")).collect() == [(None,)]


def test_equal_rates_order_by_label(spark):
    df = spark.createDataFrame([(1, 200), (0, 200), (1, 100), (0, 100)], "is_canceled int, lead_time int")
    rows = segments.order_by_rate(segments.cancel_rate_by_bucket(df)).collect()
    assert [r.lead_time_bucket for r in rows] == ["181+ (very long)", "91-180 (long)"]


def test_lowest_rate_buckets(spark):
    df = spark.createDataFrame(
        [(1, 1), (0, 20), (1, 20), (0, 50), (0, 100), (1, 300)], "is_canceled int, lead_time int"
    )
    rows = segments.lowest_rate_buckets(df, 3).collect()
    assert [(r.rank, r.lead_time_bucket) for r in rows] == [
        (1, "31-90 (medium)"), (2, "91-180 (long)"), (3, "8-30 (short notice)")
    ]


def test_segment_grid_monotone(spark):
    rows = [(i % 2, (i * 37) % 400, i % 3, i % 6) for i in range(300)]
    df = spark.createDataFrame(rows, "is_canceled int, lead_time int, stays_in_weekend_nights int, stays_in_week_nights int")
    grid = {(r.min_lead, r.min_nights): r for r in segments.segment_grid(df).collect()}
    assert len(grid) == 25
    for (ml, mn), r in grid.items():
        brute = [x for x in rows if x[1] >= ml and x[2] + x[3] >= mn]
        assert r.bookings == len(brute)
        if brute:
            assert abs(r.cancel_rate - sum(x[0] for x in brute) / len(brute)) < 1e-12
        else:
            assert r.cancel_rate is None


# Bucket sizes and cancellations of the published bucket report, one lead time per bucket.
GOLDEN = [
    ("0-7 (last minute)", 19746, 1902, 7),
    ("8-30 (short notice)", 18960, 5283, 30),
    ("31-90 (medium)", 29553, 11141, 90),
    ("91-180 (long)", 26439, 11821, 180),
    ("181+ (very long)", 24692, 14077, 181),
]
GOLDEN_CSV = """lead_time_bucket,bookings,cancel_rate
0-7 (last minute),19746,0.09632330598602248
8-30 (short notice),18960,0.2786392405063291
31-90 (medium),29553,0.37698372415660003
91-180 (long),26439,0.44710465600060517
181+ (very long),24692,0.57010367730439
"""


def test_golden_bucket_report_file(spark):
    counts = spark.createDataFrame([(lead, n, c) for _, n, c, lead in GOLDEN], "lead_time int, n int, c int")
    rows = counts.select(
        "lead_time", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i"), "c"
    ).select("lead_time", F.when(F.col("i") <= F.col("c"), 1).otherwise(0).alias("is_canceled"))
    out = os.path.join(tempfile.mkdtemp(prefix="report-"), "cancel_by_lead")
    write_report_csv(segments.order_by_rate(segments.cancel_rate_by_bucket(rows)), out)
    write_report_csv(segments.order_by_rate(segments.cancel_rate_by_bucket(rows)), out)  # overwrite
    parts = glob.glob(os.path.join(out, "part-*.csv"))
    assert len(parts) == 1
    with open(parts[0]) as fh:
        assert fh.read() == GOLDEN_CSV
