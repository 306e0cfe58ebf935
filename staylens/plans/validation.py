"""Validation jobs over the raw partner feed (every field still text)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import records, segments, validation
from staylens.plans.sql_text import (
    CHECKED_FEED_SQL, GUESTS_SQL, LEAD_BUCKET_SQL, REQUIRED, int_error_sql, parse_double_sql, parse_int_sql,
)
from staylens.sources.files import read_csv_text, write_text_lines
from staylens.sources.tables import read_table, work_dir


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "booking_feed")


def select_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking number and the four required columns as plain decimal text."""
    b = read_table(spark, tables_dir, "hotel_bookings")
    return validation.select_as_text(b, keep=["booking_id"])


def validate_int_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's lead-time text as an integer or an error, per row."""
    return validation.validate_int_column(_feed(spark, tables_dir), "lead_time", keep=["feed_row_id"])


def accumulate_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both stay fields checked, every error kept, total nights when both pass."""
    return validation.check_stay_nights(_feed(spark, tables_dir), keep=["feed_row_id"])


def checked_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with parsed fields, total nights and joined errors."""
    return validation.validate_bookings(_feed(spark, tables_dir), keep=["feed_row_id"])


def valid_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error-free feed rows as (is_canceled, lead_time, total_nights); repeats stay."""
    return validation.valid_bookings(_feed(spark, tables_dir))


def invalid_booking_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit message per rejected feed row, errors in field order."""
    return validation.invalid_booking_messages(_feed(spark, tables_dir))


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, valid, rejected and multi-error feed rows."""
    return validation.validation_counts(_feed(spark, tables_dir))


def reject_counts_by_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per required field: missing and malformed values in the feed."""
    return validation.reject_counts_by_field(_feed(spark, tables_dir))


def reject_rate_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected share of each delivered feed file."""
    return validation.reject_rate_by_group(_feed(spark, tables_dir), "batch_id", "file_name").select(
        "batch_id", "file_name", "rows", "rejected", "reject_rate"
    )


def long_lead_stay_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated feed bookings at least 90 days ahead and 4 nights long."""
    return segments.filter_long_lead_and_stay(valid_bookings(spark, tables_dir), 90, 4)


def long_lead_long_stay_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and cancellation rate of that segment, as one row."""
    return long_lead_stay_segment(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("bookings"), F.avg("is_canceled").alias("cancel_rate")
    )


def preview_segment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 15 segment rows by (is_canceled, lead_time, total_nights)."""
    order = [F.col("is_canceled").asc(), F.col("lead_time").asc(), F.col("total_nights").asc()]
    head = segments.ranked_head(long_lead_stay_segment(spark, tables_dir), order, 15)
    return head.select("rank", "is_canceled", "lead_time", "total_nights")


def cancel_rate_by_bucket_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bucket report computed over validated feed bookings."""
    return segments.cancel_rate_by_bucket(valid_bookings(spark, tables_dir))


class AuditResult(NamedTuple):
    checked: DataFrame
    valid_rows: int
    rejected_rows: int


def run_feed_validation_audit(
    spark: SparkSession, feed: DataFrame, valid_path: str, audit_path: str, keep: Sequence[str] = ("feed_row_id",)
) -> AuditResult:
    """Validate every feed row; write valid bookings (Parquet, repeats kept)
    and the audit text (one line per rejected row, replacing earlier output,
    written even when empty); report both counts.

    The checked rows are computed once and kept for the two writes and the
    counts; they are released before returning. The result's rows have the
    columns `keep` of the feed, where it has them.
    """
    keep = [c for c in keep if c in feed.columns]
    checked = validation.validate_bookings(feed, keep=keep).persist()
    try:
        checked.where(F.col("errors").isNull()).select(
            "is_canceled", "lead_time", "total_nights"
        ).write.mode("overwrite").parquet(valid_path)
        write_text_lines(checked.where(F.col("errors").isNotNull()).select(F.col("errors").alias("value")), audit_path)
        counts = checked.agg(
            F.count_if(F.col("errors").isNull()).alias("valid"),
            F.count_if(F.col("errors").isNotNull()).alias("rejected"),
        ).first()
    finally:
        checked.unpersist()
    return AuditResult(validation.validate_bookings(feed, keep=keep), counts.valid, counts.rejected)


def audit_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's audit text as written (one line per rejected row), read
    back; written under the session's shared work folder."""
    path = f"{work_dir(spark, 'feed-audit')}/audit"
    write_text_lines(invalid_booking_messages(spark, tables_dir), path)
    return spark.read.text(path)


def partner_csv_audit(spark: SparkSession, csv_path: str, valid_path: str, audit_path: str) -> AuditResult:
    """Audit the CSV files at `csv_path` as `run_feed_validation_audit` does a table.

    Every field is read as text, so a stray value rejects its own record and
    no other. Rows of the result name their `feed_row_id` and `file_name`, if
    the files do.
    """
    return run_feed_validation_audit(
        spark, read_csv_text(spark, csv_path), valid_path, audit_path, keep=("feed_row_id", "file_name")
    )


def run_wide_booking_load(spark: SparkSession, feed: DataFrame, booking_table: str, quarantine: str) -> DataFrame:
    """Load raw rows into the typed table at `booking_table`; return every row as read.

    Rejected rows go to the table at `quarantine` as they came, with their
    errors, so that they can be mended and loaded again. Reading a row is
    cheaper than keeping it, so both tables are written straight from the feed.
    """
    rows = records.booking_records(feed.withColumn("__raw", F.struct("*")), keep=["feed_row_id", "__raw"])
    rows.where("errors IS NULL").drop("__raw", "errors").write.mode("overwrite").parquet(booking_table)
    rows.where("errors IS NOT NULL").select("__raw.*", "errors").write.mode("overwrite").parquet(quarantine)
    return rows.drop("__raw")


def wide_booking_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row as a full booking record with its errors; both tables lie under the session's shared work folder."""
    root = work_dir(spark, "booking-load")
    return run_wide_booking_load(spark, _feed(spark, tables_dir), f"{root}/bookings", f"{root}/quarantine")


def feed_validation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed row: parsed is_canceled and lead_time, total nights and errors."""
    return checked_feed(spark, tables_dir)


# --- SQL statement of the jobs above (tables registered as views) ----------

SELECT_AS_TEXT_SQL = (
    "SELECT booking_id, " + ", ".join(f"CAST({f} AS VARCHAR) AS {f}" for f in REQUIRED) + " FROM hotel_bookings"
)
VALIDATE_INT_COLUMN_SQL = (
    f"SELECT feed_row_id, {parse_int_sql('lead_time')} AS value, {int_error_sql('lead_time', 'lead_time')} AS error "
    "FROM booking_feed"
)
ACCUMULATE_ERRORS_SQL = f"""
SELECT feed_row_id,
       CAST({parse_int_sql('stays_in_weekend_nights')} AS BIGINT)
         + CAST({parse_int_sql('stays_in_week_nights')} AS BIGINT) AS total_nights,
       NULLIF(concat_ws('; ', {int_error_sql('stays_in_weekend_nights', 'stays_in_weekend_nights')},
                        {int_error_sql('stays_in_week_nights', 'stays_in_week_nights')}), '') AS errors
FROM booking_feed
"""
FEED_VALIDATION_AUDIT_SQL = f"SELECT feed_row_id, is_canceled, lead_time, total_nights, errors FROM ({CHECKED_FEED_SQL})"
VALID_BOOKINGS_SQL = f"SELECT is_canceled, lead_time, total_nights FROM ({CHECKED_FEED_SQL}) WHERE errors IS NULL"
INVALID_BOOKING_MESSAGES_SQL = f"SELECT errors AS value FROM ({CHECKED_FEED_SQL}) WHERE errors IS NOT NULL"
ROW_COUNTS_SQL = f"""
SELECT count(*) AS total_rows, CAST(count_if(n = 0) AS BIGINT) AS valid_rows,
       CAST(count_if(n > 0) AS BIGINT) AS rejected_rows, CAST(count_if(n > 1) AS BIGINT) AS multi_error_rows
FROM (SELECT {' + '.join(f"CASE WHEN {parse_int_sql(f)} IS NULL THEN 1 ELSE 0 END" for f in REQUIRED)} AS n
      FROM booking_feed)
"""
REJECT_COUNTS_BY_FIELD_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS field, CAST(count_if({f} IS NULL) AS BIGINT) AS null_errors, "
    f"CAST(count_if({f} IS NOT NULL AND {parse_int_sql(f)} IS NULL) AS BIGINT) AS invalid_errors, "
    "count(*) AS rows_checked FROM booking_feed"
    for f in REQUIRED
)
REJECT_RATE_BY_BATCH_SQL = f"""
SELECT batch_id, min(file_name) AS file_name, count(*) AS rows, CAST(count_if(errors IS NOT NULL) AS BIGINT) AS rejected,
       count_if(errors IS NOT NULL) / count(*) AS reject_rate
FROM ({CHECKED_FEED_SQL}) GROUP BY batch_id
"""
LONG_LEAD_STAY_SEGMENT_SQL = f"SELECT * FROM ({VALID_BOOKINGS_SQL}) WHERE lead_time >= 90 AND total_nights >= 4"
LONG_LEAD_LONG_STAY_RATE_SQL = (
    f"SELECT count(*) AS bookings, avg(is_canceled) AS cancel_rate FROM ({LONG_LEAD_STAY_SEGMENT_SQL})"
)
PREVIEW_SEGMENT_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY is_canceled, lead_time, total_nights) AS INTEGER) AS rank,
       is_canceled, lead_time, total_nights
FROM ({LONG_LEAD_STAY_SEGMENT_SQL}) ORDER BY rank LIMIT 15
"""
CANCEL_RATE_BY_BUCKET_VALIDATED_SQL = f"""
SELECT {LEAD_BUCKET_SQL} AS lead_time_bucket, count(*) AS bookings, avg(is_canceled) AS cancel_rate
FROM ({VALID_BOOKINGS_SQL}) GROUP BY 1
"""
PARSED_SQL = {"string": str, "int": parse_int_sql, "double": parse_double_sql}


def _record_error_sql(field: str, kind: str) -> str:
    missing = "NULL" if field in records.MAY_BE_MISSING else f"'{field}: null'"
    return (f"CASE WHEN t_{field} IS NULL THEN {missing} "
            f"WHEN {field} IS NULL THEN '{field}: invalid {kind} ''' || t_{field} || '''' END")


WIDE_BOOKING_LOAD_SQL = f"""
WITH t AS (SELECT feed_row_id, {", ".join(f"{f} AS t_{f}" for f, _ in records.RECORD_FIELDS)} FROM booking_feed),
v AS (SELECT *, {", ".join(f"{PARSED_SQL[kind](f't_{f}')} AS {f}" for f, kind in records.RECORD_FIELDS)} FROM t)
SELECT feed_row_id, {", ".join(f for f, _ in records.RECORD_FIELDS)},
       CAST(stays_in_weekend_nights AS BIGINT) + stays_in_week_nights AS total_nights,
       CASE WHEN t_children IS NULL OR children IS NOT NULL THEN {GUESTS_SQL} END AS total_guests,
       NULLIF(concat_ws('; ', {", ".join(_record_error_sql(f, kind) for f, kind in records.RECORD_FIELDS)}), '') AS errors
FROM v
"""
