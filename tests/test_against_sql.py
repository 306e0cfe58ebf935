"""Every job with a SQL statement gives the same rows as that SQL on DuckDB,
on the sf0.01 tables and on the small tables with nulls and repeated keys."""

from __future__ import annotations

import pytest

from staylens.plans import cancellation, changelog, feed, profiling, report, stays, study, validation
from staylens.streaming import tables as streams
from tests.compare import assert_same_rows, run_sql

CASES = [
    (cancellation.lead_time_buckets, cancellation.LEAD_TIME_BUCKETS_SQL),
    (cancellation.total_nights, cancellation.TOTAL_NIGHTS_SQL),
    (cancellation.total_guests, cancellation.TOTAL_GUESTS_SQL),
    (cancellation.filter_long_lead, cancellation.FILTER_LONG_LEAD_SQL),
    (cancellation.filter_long_stay, cancellation.FILTER_LONG_STAY_SQL),
    (cancellation.filter_all_of, cancellation.FILTER_ALL_OF_SQL),
    (cancellation.cancel_rate_overall, cancellation.CANCEL_RATE_OVERALL_SQL),
    (cancellation.lead_time_cancel_report, cancellation.LEAD_TIME_CANCEL_REPORT_SQL),
    (cancellation.bucket_report_file, cancellation.LEAD_TIME_CANCEL_REPORT_SQL),
    (validation.audit_file, validation.INVALID_BOOKING_MESSAGES_SQL),
    (cancellation.lowest_rate_buckets, cancellation.LOWEST_RATE_BUCKETS_SQL),
    (cancellation.cancel_rate_by_bucket, cancellation.CANCEL_RATE_BY_BUCKET_SQL),
    (cancellation.segment_grid_rates, cancellation.SEGMENT_GRID_RATES_SQL),
    (cancellation.cancel_rate_cube, cancellation.CANCEL_RATE_CUBE_SQL),
    (cancellation.cancel_factor_ranking, cancellation.CANCEL_FACTOR_RANKING_SQL),
    (cancellation.cancel_rate_by_market_segment, cancellation.CANCEL_RATE_BY_MARKET_SEGMENT_SQL),
    (cancellation.cancel_rate_by_deposit_type, cancellation.CANCEL_RATE_BY_DEPOSIT_TYPE_SQL),
    (cancellation.cancel_rate_by_previous_cancellations, cancellation.CANCEL_RATE_BY_PREVIOUS_CANCELLATIONS_SQL),
    (cancellation.cancel_rate_by_special_requests, cancellation.CANCEL_RATE_BY_SPECIAL_REQUESTS_SQL),
    (cancellation.cancel_rate_by_stay_length, cancellation.CANCEL_RATE_BY_STAY_LENGTH_SQL),
    (cancellation.cancel_rate_by_country, cancellation.CANCEL_RATE_BY_COUNTRY_SQL),
    (cancellation.cancel_rate_by_hotel_month, cancellation.CANCEL_RATE_BY_HOTEL_MONTH_SQL),
    (cancellation.cancel_rate_by_agent, cancellation.CANCEL_RATE_BY_AGENT_SQL),
    (cancellation.cancel_rate_by_loyalty_tier, cancellation.CANCEL_RATE_BY_LOYALTY_TIER_SQL),
    (cancellation.lead_time_histogram, cancellation.LEAD_TIME_HISTOGRAM_SQL),
    (cancellation.rolling_cancel_rate_by_week, cancellation.ROLLING_CANCEL_RATE_BY_WEEK_SQL),
    (stays.revenue_by_hotel_month, stays.REVENUE_BY_HOTEL_MONTH_SQL),
    (stays.room_nights_by_date, stays.ROOM_NIGHTS_BY_DATE_SQL),
    (stays.occupancy_by_hotel_date, stays.OCCUPANCY_BY_HOTEL_DATE_SQL),
    (stays.room_type_mismatch, stays.ROOM_TYPE_MISMATCH_SQL),
    (stays.agent_commission, stays.AGENT_COMMISSION_SQL),
    (stays.guest_booking_history, stays.GUEST_BOOKING_HISTORY_SQL),
    (stays.declared_history_check, stays.DECLARED_HISTORY_CHECK_SQL),
    (stays.late_landing_report, stays.LATE_LANDING_REPORT_SQL),
    (stays.guest_country_mismatch, stays.GUEST_COUNTRY_MISMATCH_SQL),
    (stays.duplicate_booking_rows, stays.DUPLICATE_BOOKING_ROWS_SQL),
    (validation.select_as_text, validation.SELECT_AS_TEXT_SQL),
    (validation.validate_int_column, validation.VALIDATE_INT_COLUMN_SQL),
    (validation.accumulate_errors, validation.ACCUMULATE_ERRORS_SQL),
    (validation.feed_validation_audit, validation.FEED_VALIDATION_AUDIT_SQL),
    (validation.valid_bookings, validation.VALID_BOOKINGS_SQL),
    (validation.invalid_booking_messages, validation.INVALID_BOOKING_MESSAGES_SQL),
    (validation.row_counts, validation.ROW_COUNTS_SQL),
    (validation.reject_counts_by_field, validation.REJECT_COUNTS_BY_FIELD_SQL),
    (validation.reject_rate_by_batch, validation.REJECT_RATE_BY_BATCH_SQL),
    (validation.long_lead_stay_segment, validation.LONG_LEAD_STAY_SEGMENT_SQL),
    (validation.long_lead_long_stay_rate, validation.LONG_LEAD_LONG_STAY_RATE_SQL),
    (validation.preview_segment_rows, validation.PREVIEW_SEGMENT_ROWS_SQL),
    (validation.cancel_rate_by_bucket_validated, validation.CANCEL_RATE_BY_BUCKET_VALIDATED_SQL),
    (profiling.null_percentages, profiling.NULL_PERCENTAGES_SQL),
    (profiling.sparse_column_percentages, profiling.SPARSE_COLUMN_PERCENTAGES_SQL),
    (profiling.describe_columns, profiling.DESCRIBE_COLUMNS_SQL),
    (profiling.distinct_values, profiling.DISTINCT_VALUES_SQL),
    (profiling.detect_types, profiling.DETECT_TYPES_SQL),
    (profiling.feed_type_profile_by_batch, profiling.FEED_TYPE_PROFILE_BY_BATCH_SQL),
    (profiling.null_profile_by_hotel, profiling.NULL_PROFILE_BY_HOTEL_SQL),
    (profiling.categorical_value_counts, profiling.CATEGORICAL_VALUE_COUNTS_SQL),
    (report.sparse_column_cleanup, report.SPARSE_COLUMN_CLEANUP_SQL),
    (report.cancellation_report, report.CANCELLATION_REPORT_SQL),
    (study.net_cancellation_loss, study.NET_CANCELLATION_LOSS_SQL),
    (study.cancellation_survival, study.CANCELLATION_SURVIVAL_SQL),
    (study.booking_pace, study.BOOKING_PACE_SQL),
    (study.cancel_rate_by_hotel_type_year, study.CANCEL_RATE_BY_HOTEL_TYPE_YEAR_SQL),
    (changelog.booking_status_history, changelog.BOOKING_STATUS_HISTORY_SQL),
    (validation.wide_booking_load, validation.WIDE_BOOKING_LOAD_SQL),
    (changelog.booking_status_merge, changelog.BOOKING_STATUS_MERGE_SQL),
    (changelog.cancellation_latency, changelog.CANCELLATION_LATENCY_SQL),
    (changelog.daily_status_funnel, changelog.DAILY_STATUS_FUNNEL_SQL),
    (changelog.status_snapshot_mismatch, changelog.STATUS_SNAPSHOT_MISMATCH_SQL),
    (feed.booking_feed_upsert, feed.BOOKING_FEED_UPSERT_SQL),
    (feed.feed_export_disagreement, feed.FEED_EXPORT_DISAGREEMENT_SQL),
    (streams.status_changes_stream_ingest, streams.STATUS_CHANGES_STREAM_INGEST_SQL),
    (streams.booking_export_stream_dedupe, streams.BOOKING_EXPORT_STREAM_DEDUPE_SQL),
    (streams.status_counts_hourly, streams.STATUS_COUNTS_HOURLY_SQL),
    (streams.streaming_bucket_report, streams.STREAMING_BUCKET_REPORT_SQL),
    (streams.cancellations_by_hotel_day, streams.CANCELLATIONS_BY_HOTEL_DAY_SQL),
    (streams.streaming_feed_validation, streams.STREAMING_FEED_VALIDATION_SQL),
    (streams.booking_feed_ingest, streams.BOOKING_FEED_INGEST_SQL),
]

ORDERED = {cancellation.lead_time_cancel_report, cancellation.bucket_report_file, cancellation.lowest_rate_buckets}
# Ties in the preview make equal rows interchangeable, so it is compared as a multiset.


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, duck, job, sql):
    rows, cols = run_sql(duck, sql)
    assert_same_rows(job(spark, tables_dir), rows, cols, ordered=job in ORDERED)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    rows, cols = run_sql(duck_odd, sql)
    assert_same_rows(job(spark, odd_dir), rows, cols, ordered=job in ORDERED)
