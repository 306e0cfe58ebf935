"""The same results with ANSI mode off: no expression relies on ANSI errors
or on non-ANSI coercions."""

from __future__ import annotations

import pytest

from staylens.plans import cancellation, profiling, report, stays, validation
from tests.compare import assert_same_rows, run_sql

CASES = [
    (validation.feed_validation_audit, validation.FEED_VALIDATION_AUDIT_SQL),
    (validation.row_counts, validation.ROW_COUNTS_SQL),
    (cancellation.lead_time_cancel_report, cancellation.LEAD_TIME_CANCEL_REPORT_SQL),
    (cancellation.total_guests, cancellation.TOTAL_GUESTS_SQL),
    (cancellation.cancel_rate_by_hotel_month, cancellation.CANCEL_RATE_BY_HOTEL_MONTH_SQL),
    (cancellation.rolling_cancel_rate_by_week, cancellation.ROLLING_CANCEL_RATE_BY_WEEK_SQL),
    (stays.room_nights_by_date, stays.ROOM_NIGHTS_BY_DATE_SQL),
    (stays.late_landing_report, stays.LATE_LANDING_REPORT_SQL),
    (profiling.null_percentages, profiling.NULL_PERCENTAGES_SQL),
    (profiling.detect_types, profiling.DETECT_TYPES_SQL),
    (report.cancellation_report, report.CANCELLATION_REPORT_SQL),
]


@pytest.fixture
def ansi_off(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_with_ansi_off(ansi_off, odd_dir, duck_odd, job, sql):
    rows, cols = run_sql(duck_odd, sql)
    assert_same_rows(job(ansi_off, odd_dir), rows, cols, ordered=job is cancellation.lead_time_cancel_report)
