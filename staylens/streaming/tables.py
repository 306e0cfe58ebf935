"""Streaming jobs run over a table folder until no new data is left.

Each function starts its job with an available-now trigger on a fresh
output and checkpoint folder under the session's shared checkpoint folder,
waits for it to drain, and returns what the job wrote, read back in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.feed import INGESTED_COLUMNS
from staylens.plans.sql_text import CHECKED_FEED_SQL, LEAD_BUCKET_SQL
from staylens.sources.tables import TABLE_SCHEMAS, read_table, stream_table, work_dir
from staylens.streaming import jobs


def _per_core(spark: SparkSession) -> int:
    """One state partition per core of the cluster: state spreads over every
    executor, and small runs are not split into hundreds of tiny tasks."""
    return spark.sparkContext.defaultParallelism


def status_changes_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change table built from the change stream, one row per change_id."""
    root = work_dir(spark, "status-changes")
    stream = stream_table(spark, tables_dir, "booking_status_changes")
    query = jobs.ingest_status_changes(
        stream, f"{root}/table", f"{root}/checkpoint", state_partitions=_per_core(spark)
    )
    jobs.run_until_idle(query)
    return spark.read.schema(TABLE_SCHEMAS["booking_status_changes"]).parquet(f"{root}/table")


def booking_export_stream_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean booking table: every distinct export row once."""
    root = work_dir(spark, "export-dedupe")
    stream = stream_table(spark, tables_dir, "hotel_bookings")
    query = jobs.dedupe_booking_export(
        stream, f"{root}/table", f"{root}/checkpoint", state_partitions=_per_core(spark)
    )
    jobs.run_until_idle(query)
    return jobs.read_epochs(spark, f"{root}/table").select(*[f.name for f in TABLE_SCHEMAS["hotel_bookings"].fields])


def status_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct changes per status and hour, maintained from the stream."""
    root = work_dir(spark, "status-hourly")
    stream = stream_table(spark, tables_dir, "booking_status_changes")
    query = jobs.maintain_status_counts_hourly(
        stream, f"{root}/report", f"{root}/checkpoint", state_partitions=_per_core(spark)
    )
    jobs.run_until_idle(query)
    return jobs.read_latest_snapshot(spark, f"{root}/report")


def cancellations_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final daily cancellation counts, days closed by a 2-day watermark."""
    root = work_dir(spark, "cancellations-daily")
    stream = stream_table(spark, tables_dir, "booking_status_changes")
    query = jobs.close_daily_cancellations(
        stream, f"{root}/table", f"{root}/checkpoint", state_partitions=_per_core(spark)
    )
    jobs.run_until_idle(query)
    return spark.read.schema("day date, cancellations bigint").parquet(f"{root}/table")


def streaming_bucket_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lead-time bucket report kept current as booking rows land."""
    root = work_dir(spark, "bucket-report")
    stream = stream_table(spark, tables_dir, "hotel_bookings")
    query = jobs.maintain_bucket_report(
        stream, f"{root}/report", f"{root}/checkpoint", state_partitions=_per_core(spark)
    )
    jobs.run_until_idle(query)
    return jobs.read_latest_snapshot(spark, f"{root}/report")


def cancellations_by_hotel_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cancellations per hotel and day from the change stream joined
    to the booking table (one row per booking: its smallest hotel_id)."""
    root = work_dir(spark, "cancellations-hotel-day")
    hotel_of = (
        read_table(spark, tables_dir, "hotel_bookings")
        .groupBy("booking_id")
        .agg(F.min("hotel_id").alias("hotel_id"))
    )
    # Written once so each micro-batch joins a stored table, not a recomputation.
    hotel_of.write.parquet(f"{root}/hotel_of_booking")
    static = spark.read.parquet(f"{root}/hotel_of_booking")
    stream = stream_table(spark, tables_dir, "booking_status_changes")
    jobs.run_until_idle(
        jobs.maintain_cancellations_by_hotel_day(
            stream, static, f"{root}/report", f"{root}/checkpoint", state_partitions=_per_core(spark)
        )
    )
    return jobs.read_latest_snapshot(spark, f"{root}/report")


def streaming_feed_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row as validated by the streaming job, read back."""
    root = work_dir(spark, "feed-validation")
    stream = stream_table(spark, tables_dir, "booking_feed")
    query = jobs.validate_feed_stream(
        stream, f"{root}/out", f"{root}/checkpoint", state_partitions=_per_core(spark)
    )
    jobs.run_until_idle(query)
    return jobs.read_epochs(spark, f"{root}/out/checked")


def booking_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every identified feed line as loaded by the ingest job (valid lines
    and quarantined ones together)."""
    root = work_dir(spark, "feed-ingest")
    stream = stream_table(spark, tables_dir, "booking_feed")
    query = jobs.ingest_feed_stream(
        stream, f"{root}/out", f"{root}/checkpoint", state_partitions=_per_core(spark)
    )
    jobs.run_until_idle(query)
    loaded = jobs.read_epochs(spark, f"{root}/out/bookings").unionByName(
        jobs.read_epochs(spark, f"{root}/out/rejected")
    )
    return loaded.select(*INGESTED_COLUMNS)


# --- SQL statement of the final results (tables registered as views) --------

STATUS_CHANGES_STREAM_INGEST_SQL = "SELECT DISTINCT * FROM booking_status_changes"
BOOKING_EXPORT_STREAM_DEDUPE_SQL = "SELECT DISTINCT * FROM hotel_bookings"
STATUS_COUNTS_HOURLY_SQL = """
SELECT date_trunc('hour', changed_at) AS window_start, status, count(*) AS changes
FROM (SELECT DISTINCT change_id, status, changed_at FROM booking_status_changes) GROUP BY 1, 2
"""
STREAMING_BUCKET_REPORT_SQL = f"""
SELECT {LEAD_BUCKET_SQL} AS lead_time_bucket, count(*) AS bookings, avg(is_canceled) AS cancel_rate
FROM hotel_bookings GROUP BY 1
"""
CANCELLATIONS_BY_HOTEL_DAY_SQL = """
WITH c AS (SELECT DISTINCT booking_id, CAST(changed_at AS DATE) AS day FROM booking_status_changes
           WHERE status = 'Canceled'),
h AS (SELECT booking_id, min(hotel_id) AS hotel_id FROM hotel_bookings GROUP BY booking_id)
SELECT h.hotel_id, c.day, count(*) AS cancellations FROM c LEFT JOIN h ON c.booking_id = h.booking_id GROUP BY 1, 2
"""
STREAMING_FEED_VALIDATION_SQL = f"SELECT feed_row_id, is_canceled, lead_time, total_nights, errors FROM ({CHECKED_FEED_SQL})"
BOOKING_FEED_INGEST_SQL = f"""
SELECT feed_row_id, batch_id, line_number,
       TRY_CAST(NULLIF(regexp_extract(booking_ref, '^[\\x00-\\x20]*([0-9]+)[\\x00-\\x20]*$', 1), '') AS BIGINT)
         AS booking_id,
       is_canceled, lead_time, total_nights, errors, errors IS NULL AS valid
FROM ({CHECKED_FEED_SQL})
QUALIFY row_number() OVER (PARTITION BY file_name, line_number ORDER BY received_at, feed_row_id) = 1
"""
