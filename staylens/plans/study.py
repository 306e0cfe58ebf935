"""Jobs that look deeper into cancellations: what they cost, what drives them and when they come."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.measures import cancelled_count
from staylens.operators import drivers, losses, risk, timing
from staylens.plans.sql_text import ARRIVAL_SQL, LEAD_BUCKET_SQL, MONTH_SQL, NIGHTS_SQL
from staylens.sources.tables import read_table


def _bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hotel_bookings")


def net_cancellation_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nights and revenue lost per hotel, without guests who stayed on another booking instead."""
    return losses.net_cancellation_loss(_bookings(spark, tables_dir))


def cancellation_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each booking attribute multiplies the odds of cancelling, others held equal."""
    return drivers.cancellation_drivers(_bookings(spark, tables_dir))


def cancellation_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of bookings left each week after booking, per lead-time bucket."""
    return timing.cancellation_survival(_bookings(spark, tables_dir))


def booking_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings on the books at set days before arrival, per hotel and arrival month."""
    return timing.booking_pace(_bookings(spark, tables_dir))


def cancel_rate_by_hotel_type_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings, cancellations and rate per hotel type and arrival year."""
    return (
        _bookings(spark, tables_dir).groupBy("hotel", "arrival_date_year")
        .agg(F.count(F.lit(1)).alias("bookings"), cancelled_count().alias("cancelled"))
        .withColumn("cancel_rate", F.col("cancelled") / F.col("bookings"))
    )


def forecast_room_demand(bookings: DataFrame, year: int = 2024) -> DataFrame:
    """Rooms booked and expected to be filled per hotel and night of arrivals in `year`.

    A model of earlier years' arrivals gives each booking its chance of being
    cancelled, from what is known when it is made. Equal rows count once.
    """
    model = risk.train_cancellation_model(bookings.where(F.col("arrival_date_year") < year).distinct(), year)
    features = risk.booking_features(bookings.where(F.col("arrival_date_year") == year).distinct())
    scored = model.transform(features).select(
        F.col("hotel_id").cast("bigint").alias("hotel_id"),
        F.expr("CAST(try_make_timestamp_ntz(arrival_date_year, CAST(arrival_month AS INT), "
               "CAST(arrival_date_day_of_month AS INT), 0, 0, 0) AS DATE)").alias("arrival"),
        (F.col("stays_in_weekend_nights") + F.col("stays_in_week_nights")).cast("bigint").alias("nights"),
        vector_to_array("probability")[1].alias("cancel_probability"),
    )
    return losses.room_demand(scored)


def room_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast for the nights of 2024 arrivals, learned from earlier years."""
    return forecast_room_demand(_bookings(spark, tables_dir))


# --- SQL statement of the jobs above (tables registered as views) ----------

NET_CANCELLATION_LOSS_SQL = f"""
WITH r AS (SELECT *, {ARRIVAL_SQL} AS arrival, {NIGHTS_SQL} AS n FROM (SELECT DISTINCT * FROM hotel_bookings)),
c AS (
  SELECT hotel_id, n, adr, EXISTS (
    SELECT 1 FROM r s
    WHERE s.is_canceled = 0 AND s.guest_id = r.guest_id AND s.booking_id <> r.booking_id AND s.n > 0 AND r.n > 0
      AND s.arrival < r.arrival + CAST(r.n AS INTEGER) AND r.arrival < s.arrival + CAST(s.n AS INTEGER)) AS replaced
  FROM r WHERE is_canceled = 1 AND arrival IS NOT NULL)
SELECT hotel_id, count(*) AS cancelled, CAST(count_if(replaced) AS BIGINT) AS replaced,
       CAST(sum(CASE WHEN replaced THEN 0 ELSE n END) AS BIGINT) AS lost_nights,
       CAST(sum(CASE WHEN replaced THEN 0 ELSE adr * n END) AS DOUBLE) AS lost_revenue
FROM c GROUP BY hotel_id
"""
CANCELLATION_SURVIVAL_SQL = f"""
WITH x AS (
  SELECT {LEAD_BUCKET_SQL} AS lead_time_bucket, reservation_status = 'Canceled' AS c,
         greatest(0, CASE WHEN reservation_status = 'Canceled'
                          THEN date_diff('day', CAST(booked_at AS DATE), reservation_status_date) ELSE lead_time END) // 7 AS w
  FROM hotel_bookings),
weeks AS (SELECT lead_time_bucket, CAST(unnest(range(0, max(w) + 1)) AS INTEGER) AS week FROM x GROUP BY 1),
t AS (
  SELECT weeks.lead_time_bucket, week, CAST(count_if(w >= week) AS BIGINT) AS at_risk, CAST(count_if(w = week AND c) AS BIGINT) AS cancelled
  FROM weeks JOIN x USING (lead_time_bucket) GROUP BY ALL)
SELECT *, cancelled / at_risk AS hazard,
       product(1 - cancelled / at_risk) OVER (PARTITION BY lead_time_bucket ORDER BY week) AS surviving
FROM t
"""
BOOKING_PACE_SQL = f"""
WITH r AS (SELECT *, {ARRIVAL_SQL} AS arrival, {MONTH_SQL} AS month, {NIGHTS_SQL} AS n FROM hotel_bookings),
p AS (SELECT *, unnest([0, 7, 14, 30, 60, 90, 180, 365]) AS days_before FROM r WHERE arrival IS NOT NULL),
h AS (SELECT *, lead_time >= days_before AND NOT (is_canceled = 1 AND reservation_status = 'Canceled'
                AND reservation_status_date <= arrival - days_before) AS held FROM p)
SELECT hotel_id, arrival_date_year AS arrival_year, month AS arrival_month, days_before,
       CAST(count_if(held) AS BIGINT) AS on_books, CAST(sum(CASE WHEN held THEN n ELSE 0 END) AS BIGINT) AS room_nights,
       CAST(count_if(held AND is_canceled = 0) AS BIGINT) AS stayed
FROM h GROUP BY ALL
"""
CANCEL_RATE_BY_HOTEL_TYPE_YEAR_SQL = """
SELECT hotel, arrival_date_year, count(*) AS bookings, CAST(count_if(is_canceled = 1) AS BIGINT) AS cancelled,
       count_if(is_canceled = 1) / count(*) AS cancel_rate
FROM hotel_bookings GROUP BY ALL
"""
