"""Jobs over the booking status change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import changelog, history
from staylens.sources.tables import path_exists, read_table, work_dir


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "booking_status_changes")


def booking_status_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status per booking from the whole change log."""
    return changelog.current_status(_changes(spark, tables_dir))


def cancellation_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from a booking's first Booked change to its first Canceled change."""
    return changelog.cancellation_latency(_changes(spark, tables_dir))


def daily_status_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct changes per day and status, one column per status."""
    return changelog.daily_status_funnel(_changes(spark, tables_dir))


def status_snapshot_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings whose latest logged status disagrees with a status on their export rows."""
    return changelog.status_snapshot_mismatch(
        _changes(spark, tables_dir), read_table(spark, tables_dir, "hotel_bookings")
    )


def booking_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history table of the whole change log, written under the session's shared work folder and read back."""
    return update_status_history(spark, _changes(spark, tables_dir), f"{work_dir(spark, 'status-history')}/history")


# --- SQL statement of the jobs above (tables registered as views) ----------

BOOKING_STATUS_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT change_id, booking_id, status, changed_at FROM booking_status_changes)
SELECT change_id, booking_id, status, changed_at AS valid_from, lead(changed_at) OVER w AS valid_to,
       lead(change_id) OVER w IS NULL AS is_current
FROM d WINDOW w AS (PARTITION BY booking_id ORDER BY changed_at, change_id)
"""

BOOKING_STATUS_MERGE_SQL = """
WITH d AS (SELECT DISTINCT change_id, booking_id, status, changed_at FROM booking_status_changes)
SELECT booking_id, arg_max(status, (changed_at, change_id)) AS status, max(changed_at) AS last_changed_at,
       count(*) AS changes, bool_or(status IN ('Canceled', 'No-Show')) AS canceled
FROM d GROUP BY booking_id
"""
CANCELLATION_LATENCY_SQL = """
SELECT booking_id, b AS booked_at, c AS canceled_at, date_diff('microsecond', b, c) / 3600000000.0 AS hours_to_cancel
FROM (SELECT booking_id, min(changed_at) FILTER (WHERE status = 'Booked') AS b,
             min(changed_at) FILTER (WHERE status = 'Canceled') AS c
      FROM booking_status_changes GROUP BY booking_id)
WHERE b IS NOT NULL AND c IS NOT NULL
"""
DAILY_STATUS_FUNNEL_SQL = """
WITH d AS (SELECT DISTINCT change_id, status, changed_at FROM booking_status_changes)
SELECT CAST(changed_at AS DATE) AS day,
       CAST(count_if(status = 'Booked') AS BIGINT) AS booked, CAST(count_if(status = 'Modified') AS BIGINT) AS modified,
       CAST(count_if(status = 'Canceled') AS BIGINT) AS canceled, CAST(count_if(status = 'No-Show') AS BIGINT) AS no_show,
       CAST(count_if(status = 'Check-In') AS BIGINT) AS check_in, CAST(count_if(status = 'Check-Out') AS BIGINT) AS check_out,
       CAST(count_if(status IS NULL OR status NOT IN ('Booked', 'Modified', 'Canceled', 'No-Show', 'Check-In', 'Check-Out'))
            AS BIGINT) AS other
FROM d GROUP BY 1
"""
STATUS_SNAPSHOT_MISMATCH_SQL = f"""
WITH log AS (SELECT booking_id, status AS log_status FROM ({BOOKING_STATUS_MERGE_SQL})),
snap AS (SELECT DISTINCT booking_id, reservation_status AS snapshot_status FROM hotel_bookings)
SELECT snap.booking_id, snapshot_status, log_status
FROM snap JOIN log ON snap.booking_id = log.booking_id
WHERE snapshot_status IS DISTINCT FROM log_status
"""


def apply_status_changes(
    spark: SparkSession, changes: DataFrame, change_table: str, current_table: str, output_table: str
) -> DataFrame:
    """Upsert a batch of changes into the current-status table.

    The batch's new changes (by change_id) are appended to the change table
    at `change_table`; bookings touched by the batch are recomputed from it
    and replace their rows of the current table at `current_table`; the new
    current table is written to `output_table` (a new snapshot folder, since
    a table cannot be overwritten while it is read). Re-applying a batch
    appends nothing and gives the same table; a late, older change never
    replaces a newer status.
    """
    cols = ["change_id", "booking_id", "status", "changed_at"]
    batch = changes.select(*cols).distinct()
    if path_exists(spark, change_table):
        known = spark.read.parquet(change_table).select("change_id")
        batch_new = batch.join(known, "change_id", "left_anti")
    else:
        batch_new = batch
    batch_new.write.mode("append").parquet(change_table)
    all_changes = spark.read.parquet(change_table)
    if path_exists(spark, current_table):
        current = spark.read.parquet(current_table)
    else:
        current = changelog.current_status(all_changes.where(F.lit(False)))
    changelog.merge_current_status(current, batch, all_changes).write.mode("overwrite").parquet(output_table)
    return spark.read.parquet(output_table)


def update_status_history(
    spark: SparkSession, changes: DataFrame, history_table: str, bookings_per_part: int = 1_000_000
) -> DataFrame:
    """Bring the history table at `history_table` up to date with a batch of changes, and return it.

    The table is parted by booking number. Only parts that the batch touches
    are read and replaced, and in these only the bookings that it names are
    done again: late changes correct the periods stored before, and a batch
    applied twice changes nothing. Where there is no table yet, one is made.
    """
    part = F.floor(F.col("booking_id") / bookings_per_part).alias("part")
    if path_exists(spark, history_table):
        parts = changes.select(part).distinct()
        stored = spark.read.parquet(history_table).join(parts, "part", "left_semi").drop("part")
        merged = history.merge_history(stored, changes)
    else:
        merged = history.status_history(changes)
    (
        merged.select("*", part).hint("rebalance", "part").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(history_table)
    )
    return spark.read.parquet(history_table).drop("part")
