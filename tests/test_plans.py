"""Physical plans: no cartesian or nested-loop joins, no Python evaluation,
one scan per profile, and filters and column pruning reaching the scan."""

from __future__ import annotations

import pytest

from staylens.plans import cancellation, profiling, report, validation
from tests.test_against_sql import CASES

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
STREAMS = {"status_changes_stream_ingest", "booking_export_stream_dedupe", "status_counts_hourly",
           "streaming_bucket_report", "cancellations_by_hotel_day", "streaming_feed_validation",
           "booking_feed_ingest", "bucket_report_file", "audit_file"}


def _plan(df) -> str:
    # Scan metadata (pushed filters, read schema) is shortened in plan text
    # beyond spark.sql.maxMetadataStringLength; the session in tests sets it high.
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [c[0] for c in CASES if c[0].__name__ not in STREAMS],
                         ids=[c[0].__name__ for c in CASES if c[0].__name__ not in STREAMS])
def test_no_forbidden_operators(spark, tables_dir, job):
    plan = _plan(job(spark, tables_dir))
    for op in FORBIDDEN:
        assert op not in plan, op


@pytest.mark.parametrize("job", [profiling.null_percentages, profiling.detect_types, profiling.describe_columns,
                                 validation.row_counts, cancellation.segment_grid_rates, report.cancellation_report])
def test_profiles_scan_once(spark, tables_dir, job):
    assert _plan(job(spark, tables_dir)).count("FileScan parquet") == 1


def test_filters_and_pruning_reach_the_scan(spark, tables_dir):
    plan = _plan(cancellation.filter_all_of(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(hotel), IsNotNull(lead_time), EqualTo(hotel,Resort Hotel), GreaterThanOrEqual(lead_time,180)]" in plan
    assert "ReadSchema: struct<booking_id:bigint,hotel:string,lead_time:int>" in plan


def test_bucket_report_reads_two_columns(spark, tables_dir):
    plan = _plan(cancellation.lead_time_cancel_report(spark, tables_dir))
    assert "ReadSchema: struct<is_canceled:int,lead_time:int>" in plan


def test_validation_is_map_only(spark, tables_dir):
    plan = _plan(validation.valid_bookings(spark, tables_dir))
    assert "Exchange" not in plan
    # One generated stage (marked "*(1)") holds the filter and the projection.
    assert "*(1) Project" in plan and "*(1) Filter" in plan
    assert "ReadSchema: struct<is_canceled:string,lead_time:string,stays_in_weekend_nights:string,stays_in_week_nights:string>" in plan
