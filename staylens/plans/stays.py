"""Stay, revenue, guest and distribution jobs over the booking export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import approximate, guests, outliers, stays
from staylens.plans.sql_text import ARRIVAL_SQL, GUESTS_SQL, MONTH_SQL, NIGHTS_SQL, norm_code_sql
from staylens.sources.tables import read_table


def _bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hotel_bookings")


def revenue_by_hotel_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays, room nights, revenue and mean daily rate of stayed bookings per hotel and arrival month."""
    return stays.revenue_by_hotel_month(_bookings(spark, tables_dir))


def room_nights_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied rooms and guests per hotel and night, each stay spread over its nights."""
    return stays.room_nights_by_date(_bookings(spark, tables_dir))


def occupancy_by_hotel_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly occupancy against the hotel's room count, flagging overbooked nights."""
    return stays.occupancy_by_hotel_date(
        _bookings(spark, tables_dir), read_table(spark, tables_dir, "hotels")
    )


def room_type_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often stayed guests got another room type than reserved, per hotel and type."""
    return stays.room_type_mismatch(_bookings(spark, tables_dir))


def agent_commission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays, revenue and commission owed per agent and arrival year."""
    return stays.agent_commission(
        _bookings(spark, tables_dir), read_table(spark, tables_dir, "agents")
    )


def adr_outlier_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust daily-rate statistics per hotel after iterative 3-sigma trimming
    of stayed bookings' rates."""
    values = _bookings(spark, tables_dir).where(F.col("is_canceled") == 0).select("hotel_id", "adr")
    return outliers.trim_outliers(values, "hotel_id", "adr", 3.0)


def approx_lead_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate lead-time quartiles and 95th percentile per hotel (0.01% rank error)."""
    return approximate.lead_time_quantiles(_bookings(spark, tables_dir))


def approx_adr_percentiles_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile daily rate of stays per hotel type and month."""
    return approximate.adr_percentiles_by_month(_bookings(spark, tables_dir))


def approx_distinct_guests_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact bookings and estimated distinct guests per normalised country."""
    return approximate.distinct_guests_by_country(_bookings(spark, tables_dir))


def approx_heavy_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents holding at least 1% of all bookings, with counts and shares, in one pass."""
    return approximate.heavy_agents(_bookings(spark, tables_dir), 0.01)


def guest_booking_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per guest: bookings, cancellations, nights stayed, hotels and booking-time range."""
    return guests.guest_booking_history(_bookings(spark, tables_dir))


def declared_history_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings whose declared earlier cancellations disagree with the table's own history."""
    return guests.declared_history_check(_bookings(spark, tables_dir))


def late_landing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day: rows landed, rows landed more than two days late, largest delay."""
    return guests.late_landing_report(_bookings(spark, tables_dir))


def guest_country_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of bookings whose stated country differs from the booker's home country."""
    return guests.guest_country_mismatch(
        _bookings(spark, tables_dir), read_table(spark, tables_dir, "guests")
    )


def duplicate_booking_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking numbers on several rows, with their copies and distinct versions."""
    return guests.duplicate_booking_rows(_bookings(spark, tables_dir))


# --- SQL statement of the jobs above (tables registered as views) ----------

REVENUE_BY_HOTEL_MONTH_SQL = f"""
SELECT hotel_id, arrival_date_year AS arrival_year, {MONTH_SQL} AS arrival_month, count(*) AS stays,
       CAST(sum({NIGHTS_SQL}) AS BIGINT) AS room_nights, sum(adr * {NIGHTS_SQL}) AS revenue, avg(adr) AS avg_adr
FROM hotel_bookings WHERE is_canceled = 0 AND {MONTH_SQL} IS NOT NULL GROUP BY 1, 2, 3
"""
ROOM_NIGHTS_BY_DATE_SQL = f"""
WITH s AS (
  SELECT hotel_id, {ARRIVAL_SQL} AS arrival, {NIGHTS_SQL} AS n, {GUESTS_SQL} AS g
  FROM hotel_bookings WHERE is_canceled = 0
)
SELECT hotel_id, CAST(arrival + CAST(k AS INTEGER) AS DATE) AS night, count(*) AS rooms_occupied,
       CAST(sum(g) AS BIGINT) AS guests
FROM s, range(n) AS r(k) WHERE arrival IS NOT NULL AND n > 0 GROUP BY 1, 2
"""
OCCUPANCY_BY_HOTEL_DATE_SQL = f"""
SELECT r.hotel_id, r.night, r.rooms_occupied, h.rooms,
       CASE WHEN h.rooms <> 0 THEN r.rooms_occupied / h.rooms END AS occupancy,
       r.rooms_occupied > h.rooms AS overbooked
FROM ({ROOM_NIGHTS_BY_DATE_SQL}) AS r JOIN hotels AS h ON r.hotel_id = h.hotel_id
"""
ROOM_TYPE_MISMATCH_SQL = """
SELECT hotel_id, reserved_room_type, CAST(count_if(is_canceled = 0) AS BIGINT) AS stays,
       CAST(count_if(is_canceled = 0 AND NOT COALESCE(assigned_room_type = reserved_room_type, FALSE)) AS BIGINT) AS changed,
       count_if(is_canceled = 0 AND NOT COALESCE(assigned_room_type = reserved_room_type, FALSE))
         / count_if(is_canceled = 0) AS change_rate,
       avg(is_canceled) AS cancel_rate_all
FROM hotel_bookings GROUP BY 1, 2 HAVING count_if(is_canceled = 0) > 0
"""
AGENT_COMMISSION_SQL = f"""
SELECT b.agent, b.arrival_date_year, b.stays, b.revenue, b.revenue * a.commission_pct / 100 AS commission
FROM (SELECT agent, arrival_date_year, count(*) AS stays, sum(adr * {NIGHTS_SQL}) AS revenue
      FROM hotel_bookings WHERE is_canceled = 0 AND agent IS NOT NULL GROUP BY 1, 2) AS b
LEFT JOIN agents AS a ON a.agent_id = b.agent
"""
GUEST_BOOKING_HISTORY_SQL = f"""
WITH latest AS (
  SELECT * FROM hotel_bookings
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY ingested_at DESC, is_canceled DESC,
          hotel_id DESC, booked_at DESC, guest_id DESC, stays_in_weekend_nights DESC, stays_in_week_nights DESC) = 1
)
SELECT guest_id, count(*) AS bookings, CAST(count_if(is_canceled = 1) AS BIGINT) AS cancelled,
       CAST(COALESCE(sum(CASE WHEN is_canceled = 0 THEN {NIGHTS_SQL} END), 0) AS BIGINT) AS nights_stayed,
       count(DISTINCT hotel_id) AS hotels, min(booked_at) AS first_booked_at, max(booked_at) AS last_booked_at
FROM latest GROUP BY guest_id
"""
DECLARED_HISTORY_CHECK_SQL = """
WITH d AS (SELECT DISTINCT * FROM hotel_bookings),
s AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY booking_id) = 1),
c AS (
  SELECT a.booking_id, a.guest_id, a.previous_cancellations AS declared,
         (SELECT count(*) FROM s AS o WHERE o.guest_id = a.guest_id AND o.booked_at < a.booked_at
            AND o.is_canceled = 1) AS counted
  FROM s AS a
)
SELECT booking_id, guest_id, declared, counted FROM c WHERE declared IS DISTINCT FROM counted
"""
LATE_LANDING_REPORT_SQL = """
WITH r AS (
  SELECT CAST(ingested_at AS DATE) AS landing_day,
         date_diff('microsecond', greatest(booked_at, CAST(reservation_status_date AS TIMESTAMP)), ingested_at)
           / 3600000000.0 AS delay
  FROM hotel_bookings
)
SELECT landing_day, count(*) AS rows, CAST(count_if(delay > 48) AS BIGINT) AS late_rows, max(delay) AS max_delay_hours
FROM r GROUP BY 1
"""
GUEST_COUNTRY_MISMATCH_SQL = f"""
WITH j AS (
  SELECT {norm_code_sql('b.country')} AS country, {norm_code_sql('g.home_country')} AS home_country
  FROM hotel_bookings AS b JOIN guests AS g ON b.guest_id = g.guest_id
)
SELECT home_country, count(*) AS bookings,
       CAST(count_if(NOT COALESCE(country = home_country, FALSE)) AS BIGINT) AS mismatched,
       count_if(NOT COALESCE(country = home_country, FALSE)) / count(*) AS mismatch_rate
FROM j WHERE home_country IS NOT NULL GROUP BY 1
"""
DUPLICATE_BOOKING_ROWS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM hotel_bookings GROUP BY ALL)
SELECT booking_id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions FROM v GROUP BY booking_id HAVING sum(n) > 1
"""
