"""Feed merge job: apply valid partner corrections to the booking table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import feed
from staylens.plans.sql_text import CHECKED_FEED_SQL, NIGHTS_SQL
from staylens.sources.tables import read_table


def booking_feed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The booking table after merging valid feed rows by booking number.

    The target is the export reduced to one current row per booking; feed
    winners (latest received valid row per booking) update or insert.
    """
    target = feed.current_bookings(read_table(spark, tables_dir, "hotel_bookings"))
    updates = feed.feed_booking_updates(read_table(spark, tables_dir, "booking_feed"))
    return feed.upsert_bookings(target, updates)


def feed_export_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field: valid feed rows naming a known booking, and how many carry a
    value other than the booking's current export row (stale partner data)."""
    return feed.feed_export_disagreement(
        read_table(spark, tables_dir, "booking_feed"), read_table(spark, tables_dir, "hotel_bookings")
    )


def merge_feed_into_table(
    spark: SparkSession, target_path: str, feed_rows: DataFrame, output_path: str
) -> DataFrame:
    """Merge valid feed rows into the booking table stored at `target_path`
    and write the merged table to `output_path` (a new snapshot folder; the
    source snapshot is only read). Returns the written table."""
    target = spark.read.parquet(target_path)
    merged = feed.upsert_bookings(target, feed.feed_booking_updates(feed_rows))
    merged.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


# --- SQL statement of the job above (tables registered as views) -----------

BOOKING_FEED_UPSERT_SQL = f"""
WITH f AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(booking_ref, '^[\\x00-\\x20]*([0-9]+)[\\x00-\\x20]*$', 1), '') AS BIGINT)
           AS booking_id, received_at, feed_row_id, is_canceled, lead_time, total_nights
  FROM ({CHECKED_FEED_SQL}) WHERE errors IS NULL
), fw AS (
  SELECT * FROM f WHERE booking_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY received_at DESC, feed_row_id DESC) = 1
), bw AS (
  SELECT booking_id, is_canceled, lead_time, {NIGHTS_SQL} AS total_nights FROM hotel_bookings
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY ingested_at DESC, is_canceled DESC, lead_time DESC,
                             {NIGHTS_SQL} DESC) = 1
)
SELECT COALESCE(fw.booking_id, bw.booking_id) AS booking_id,
       CASE WHEN fw.booking_id IS NOT NULL THEN fw.is_canceled ELSE bw.is_canceled END AS is_canceled,
       CASE WHEN fw.booking_id IS NOT NULL THEN fw.lead_time ELSE bw.lead_time END AS lead_time,
       CASE WHEN fw.booking_id IS NOT NULL THEN fw.total_nights ELSE bw.total_nights END AS total_nights,
       CASE WHEN fw.booking_id IS NOT NULL THEN 'feed' ELSE 'bookings' END AS source
FROM fw FULL OUTER JOIN bw ON fw.booking_id = bw.booking_id
"""

FEED_EXPORT_DISAGREEMENT_SQL = f"""
WITH f AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(booking_ref, '^[\\x00-\\x20]*([0-9]+)[\\x00-\\x20]*$', 1), '') AS BIGINT)
           AS booking_id, is_canceled, lead_time, total_nights
  FROM ({CHECKED_FEED_SQL}) WHERE errors IS NULL
), bw AS (
  SELECT booking_id, is_canceled AS x_c, lead_time AS x_l, {NIGHTS_SQL} AS x_n FROM hotel_bookings
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY ingested_at DESC, is_canceled DESC, lead_time DESC,
                             {NIGHTS_SQL} DESC) = 1
), j AS (SELECT * FROM f JOIN bw USING (booking_id))
SELECT 'is_canceled' AS field, count(*) AS compared, CAST(count_if(is_canceled IS DISTINCT FROM x_c) AS BIGINT)
       AS disagreeing, CASE WHEN count(*) > 0 THEN count_if(is_canceled IS DISTINCT FROM x_c) / count(*) END
       AS disagree_rate FROM j
UNION ALL
SELECT 'lead_time', count(*), CAST(count_if(lead_time IS DISTINCT FROM x_l) AS BIGINT),
       CASE WHEN count(*) > 0 THEN count_if(lead_time IS DISTINCT FROM x_l) / count(*) END FROM j
UNION ALL
SELECT 'total_nights', count(*), CAST(count_if(total_nights IS DISTINCT FROM x_n) AS BIGINT),
       CASE WHEN count(*) > 0 THEN count_if(total_nights IS DISTINCT FROM x_n) / count(*) END FROM j
"""
