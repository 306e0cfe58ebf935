"""Cancellation analysis jobs over the typed booking export.

Each function takes the folder holding the tables and returns a lazy
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.buckets import lead_time_bucket, stay_bucket
from staylens.functions.measures import total_guests as guests_expr
from staylens.functions.measures import total_nights as nights_expr
from staylens.operators import guests as guest_ops
from staylens.operators import segments, stays
from staylens.plans.sql_text import (
    ARRIVAL_SQL,
    GUESTS_SQL,
    LEAD_BUCKET_SQL,
    MONTH_SQL,
    NIGHTS_SQL,
    norm_code_sql,
)
from staylens.sources.files import write_report_csv
from staylens.sources.tables import read_table, work_dir


def _bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hotel_bookings")


# --- row-level features and filters ---------------------------------------

def lead_time_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every booking row with its lead-time bucket label."""
    b = _bookings(spark, tables_dir)
    return b.select("booking_id", "lead_time", lead_time_bucket().alias("lead_time_bucket"))


def total_nights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every booking row with weekend + week nights as a 64-bit total."""
    return _bookings(spark, tables_dir).select("booking_id", nights_expr().alias("total_nights"))


def total_guests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every booking row with adults + babies + whole children."""
    return _bookings(spark, tables_dir).select("booking_id", guests_expr().alias("total_guests"))


def filter_long_lead(spark: SparkSession, tables_dir: str, min_lead: int = 90) -> DataFrame:
    """Booking rows made at least `min_lead` days ahead (pushed into the scan)."""
    b = _bookings(spark, tables_dir).select("booking_id", "lead_time", "is_canceled")
    return segments.filter_long_lead(b, min_lead)


def filter_long_stay(spark: SparkSession, tables_dir: str, min_nights: int = 4) -> DataFrame:
    """Booking rows of at least `min_nights` nights."""
    b = _bookings(spark, tables_dir).select(
        "booking_id", nights_expr().alias("total_nights"), "is_canceled"
    )
    return segments.filter_long_stay(b, min_nights)


def filter_all_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resort-hotel rows booked at least 180 days ahead: two predicates, both
    pushed down to the Parquet scan."""
    b = _bookings(spark, tables_dir).select("booking_id", "hotel", "lead_time")
    return segments.filter_all_of(b, F.col("hotel") == "Resort Hotel", segments.long_lead(180))


# --- rate reports ------------------------------------------------------------

def cancel_rate_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cancellation rate over every booking row."""
    return segments.cancel_rate_overall(_bookings(spark, tables_dir))


def cancel_rate_by_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lead-time bucket: bookings and cancellation rate, in no set order."""
    return segments.cancel_rate_by_bucket(_bookings(spark, tables_dir))


def lead_time_cancel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lead-time bucket: bookings and cancellation rate, sorted by rate."""
    return segments.order_by_rate(segments.cancel_rate_by_bucket(_bookings(spark, tables_dir)))


def write_lead_time_cancel_report(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """Writes the bucket report as one CSV part file with a header, replacing
    earlier output, and returns the report."""
    report = lead_time_cancel_report(spark, tables_dir)
    write_report_csv(report, output_path)
    return report


def bucket_report_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bucket report as written to its one CSV file, read back in file
    order (written under the session's shared work folder)."""
    path = f"{work_dir(spark, 'bucket-report-csv')}/cancel_by_lead"
    write_lead_time_cancel_report(spark, tables_dir, path)
    return spark.read.option("header", "true").schema(
        "lead_time_bucket string, bookings bigint, cancel_rate double"
    ).csv(path)


def lowest_rate_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three buckets with the lowest cancellation rate, ranked."""
    return segments.lowest_rate_buckets(_bookings(spark, tables_dir), 3)


def segment_grid_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates for every (minimum lead, minimum nights) cell of the grid."""
    return segments.segment_grid(_bookings(spark, tables_dir))


def cancel_rate_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates by hotel type and bucket with subtotals and a grand total."""
    return segments.cancel_rate_cube(_bookings(spark, tables_dir)).select(
        "hotel", "lead_time_bucket", "bookings", "cancelled", "cancel_rate"
    )


# Attributes ranked by cancel_factor_ranking, with how each is derived.
RANKED_FACTORS = (
    "hotel", "meal", "market_segment", "distribution_channel", "deposit_type",
    "customer_type", "reserved_room_type",
)


def cancel_factor_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributes ranked by the spread of cancellation rate over their values
    (values with at least 500 rows)."""
    factors = {name: F.col(name) for name in RANKED_FACTORS}
    factors["lead_time_bucket"] = lead_time_bucket()
    return segments.factor_spread(_bookings(spark, tables_dir), factors, 500)


def cancel_rate_by_market_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings, cancellations and rate per (market segment, distribution channel), labels as stored."""
    return segments.rate_by(_bookings(spark, tables_dir), ["market_segment", "distribution_channel"])


def cancel_rate_by_deposit_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings, cancellations, no-shows and rate per (hotel type, deposit type): how deposits relate to cancelling."""
    b = _bookings(spark, tables_dir)
    return (
        b.groupBy("hotel", "deposit_type")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.count_if(F.col("is_canceled") == 1).alias("cancelled"),
            F.count_if(F.col("reservation_status") == "No-Show").alias("noshow"),
        )
        .withColumn("cancel_rate", F.col("cancelled") / F.col("bookings"))
    )


def cancel_rate_by_previous_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate by repeat-guest flag and declared earlier cancellations (3 means 3 or more)."""
    b = _bookings(spark, tables_dir).withColumn("prior", F.least(F.col("previous_cancellations"), F.lit(3)))
    return segments.rate_by(b, ["is_repeated_guest", "prior"])


def cancel_rate_by_special_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate by number of special requests and whether parking was asked for."""
    b = _bookings(spark, tables_dir).withColumn("parking", F.col("required_car_parking_spaces") > 0)
    return segments.rate_by(b, ["total_of_special_requests", "parking"])


def cancel_rate_by_stay_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate and mean daily rate per hotel type and length-of-stay bucket."""
    b = _bookings(spark, tables_dir)
    return (
        b.groupBy("hotel", stay_bucket(nights_expr()).alias("stay_bucket"))
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.count_if(F.col("is_canceled") == 1).alias("cancelled"),
            F.avg("adr").alias("avg_adr"),
        )
        .withColumn("cancel_rate", F.col("cancelled") / F.col("bookings"))
        .select("hotel", "stay_bucket", "bookings", "cancelled", "cancel_rate", "avg_adr")
    )


def cancel_rate_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate per normalised guest country with at least 100 bookings."""
    return guest_ops.cancel_rate_by_country(_bookings(spark, tables_dir), 100)


def cancel_rate_by_hotel_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly bookings, cancellations, rate and non-cancelled nights per hotel, with its name."""
    return stays.cancel_rate_by_hotel_month(
        _bookings(spark, tables_dir), read_table(spark, tables_dir, "hotels")
    )


def cancel_rate_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings, cancellations, rate and share per booking agent (no agent is one group), with name and channel."""
    return stays.cancel_rate_by_agent(
        _bookings(spark, tables_dir), read_table(spark, tables_dir, "agents")
    )


def cancel_rate_by_loyalty_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate and distinct guests per normalised loyalty tier of the booker."""
    return guest_ops.cancel_rate_by_loyalty_tier(
        _bookings(spark, tables_dir), read_table(spark, tables_dir, "guests")
    ).select("tier", "guests", "bookings", "cancelled", "cancel_rate")


def lead_time_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings and rate per 30-day lead-time bin and hotel type."""
    return stays.lead_time_histogram(_bookings(spark, tables_dir), 30)


def rolling_cancel_rate_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly arrivals per hotel with the cancellation rate over the trailing four weeks."""
    return stays.rolling_cancel_rate_by_week(_bookings(spark, tables_dir), 4)


# --- SQL statement of the jobs above (tables registered as views) ----------

LEAD_TIME_BUCKETS_SQL = f"SELECT booking_id, lead_time, {LEAD_BUCKET_SQL} AS lead_time_bucket FROM hotel_bookings"
TOTAL_NIGHTS_SQL = f"SELECT booking_id, {NIGHTS_SQL} AS total_nights FROM hotel_bookings"
TOTAL_GUESTS_SQL = f"SELECT booking_id, {GUESTS_SQL} AS total_guests FROM hotel_bookings"
FILTER_LONG_LEAD_SQL = "SELECT booking_id, lead_time, is_canceled FROM hotel_bookings WHERE lead_time >= 90"
FILTER_LONG_STAY_SQL = (
    f"SELECT booking_id, {NIGHTS_SQL} AS total_nights, is_canceled FROM hotel_bookings WHERE {NIGHTS_SQL} >= 4"
)
FILTER_ALL_OF_SQL = (
    "SELECT booking_id, hotel, lead_time FROM hotel_bookings WHERE hotel = 'Resort Hotel' AND lead_time >= 180"
)
CANCEL_RATE_OVERALL_SQL = "SELECT avg(is_canceled) AS cancel_rate FROM hotel_bookings"
LEAD_TIME_CANCEL_REPORT_SQL = f"""
SELECT {LEAD_BUCKET_SQL} AS lead_time_bucket, count(*) AS bookings, avg(is_canceled) AS cancel_rate
FROM hotel_bookings GROUP BY 1 ORDER BY cancel_rate, lead_time_bucket
"""
CANCEL_RATE_BY_BUCKET_SQL = f"""
SELECT {LEAD_BUCKET_SQL} AS lead_time_bucket, count(*) AS bookings, avg(is_canceled) AS cancel_rate
FROM hotel_bookings GROUP BY 1
"""
LOWEST_RATE_BUCKETS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cancel_rate NULLS LAST, lead_time_bucket) AS INTEGER) AS rank,
       lead_time_bucket, bookings, cancel_rate
FROM ({LEAD_TIME_CANCEL_REPORT_SQL}) ORDER BY rank LIMIT 3
"""
SEGMENT_GRID_RATES_SQL = f"""
SELECT CAST(l AS INTEGER) AS min_lead, CAST(n AS INTEGER) AS min_nights,
       count(b.booking_id) AS bookings, avg(b.is_canceled) AS cancel_rate
FROM (SELECT unnest([0, 30, 90, 180, 365]) AS l) AS ls
CROSS JOIN (SELECT unnest([1, 2, 4, 7, 14]) AS n) AS ns
LEFT JOIN (SELECT booking_id, is_canceled, lead_time, {NIGHTS_SQL} AS nights FROM hotel_bookings) AS b
  ON b.lead_time >= l AND b.nights >= n
GROUP BY l, n
"""
CANCEL_RATE_CUBE_SQL = f"""
SELECT hotel, lead_time_bucket, count(*) AS bookings, CAST(count_if(is_canceled = 1) AS BIGINT) AS cancelled,
       avg(is_canceled) AS cancel_rate
FROM (SELECT hotel, is_canceled, {LEAD_BUCKET_SQL} AS lead_time_bucket FROM hotel_bookings)
GROUP BY CUBE (hotel, lead_time_bucket)
"""
CANCEL_FACTOR_RANKING_SQL = f"""
WITH pairs AS (
  {' UNION ALL '.join(f"SELECT '{f}' AS factor, CAST({f} AS VARCHAR) AS value, is_canceled FROM hotel_bookings" for f in RANKED_FACTORS)}
  UNION ALL SELECT 'lead_time_bucket', {LEAD_BUCKET_SQL}, is_canceled FROM hotel_bookings
), levels AS (
  SELECT factor, value, count(*) AS n, count_if(is_canceled = 1) / count(*) AS rate
  FROM pairs GROUP BY factor, value HAVING count(*) >= 500
), names AS (SELECT DISTINCT factor FROM pairs),
agg AS (
  SELECT names.factor, count(levels.value) AS levels, min(rate) AS min_rate, max(rate) AS max_rate
  FROM names LEFT JOIN levels ON names.factor = levels.factor GROUP BY names.factor
)
SELECT factor, levels, min_rate, max_rate, max_rate - min_rate AS spread,
       CAST(row_number() OVER (ORDER BY max_rate - min_rate DESC NULLS LAST, factor) AS INTEGER) AS rank
FROM agg
"""


def _rate_sql(keys: str, source: str = "hotel_bookings") -> str:
    return (
        f"SELECT {keys}, count(*) AS bookings, CAST(count_if(is_canceled = 1) AS BIGINT) AS cancelled, "
        f"count_if(is_canceled = 1) / count(*) AS cancel_rate FROM {source} GROUP BY ALL"
    )


CANCEL_RATE_BY_MARKET_SEGMENT_SQL = _rate_sql("market_segment, distribution_channel")
CANCEL_RATE_BY_DEPOSIT_TYPE_SQL = """
SELECT hotel, deposit_type, count(*) AS bookings, CAST(count_if(is_canceled = 1) AS BIGINT) AS cancelled,
       CAST(count_if(reservation_status = 'No-Show') AS BIGINT) AS noshow,
       count_if(is_canceled = 1) / count(*) AS cancel_rate
FROM hotel_bookings GROUP BY ALL
"""
CANCEL_RATE_BY_PREVIOUS_CANCELLATIONS_SQL = _rate_sql(
    "is_repeated_guest, CAST(least(previous_cancellations, 3) AS INTEGER) AS prior"
)
CANCEL_RATE_BY_SPECIAL_REQUESTS_SQL = _rate_sql(
    "total_of_special_requests, required_car_parking_spaces > 0 AS parking"
)
CANCEL_RATE_BY_STAY_LENGTH_SQL = f"""
SELECT hotel,
       CASE WHEN n = 0 THEN '0 nights' WHEN n <= 2 THEN '1-2' WHEN n <= 4 THEN '3-4'
            WHEN n <= 7 THEN '5-7' WHEN n <= 14 THEN '8-14' ELSE '15+' END AS stay_bucket,
       count(*) AS bookings, CAST(count_if(is_canceled = 1) AS BIGINT) AS cancelled,
       count_if(is_canceled = 1) / count(*) AS cancel_rate, avg(adr) AS avg_adr
FROM (SELECT *, {NIGHTS_SQL} AS n FROM hotel_bookings) GROUP BY ALL
"""
CANCEL_RATE_BY_COUNTRY_SQL = f"""
SELECT * FROM ({_rate_sql(norm_code_sql('country') + ' AS country')}) WHERE bookings >= 100
"""
CANCEL_RATE_BY_HOTEL_MONTH_SQL = f"""
SELECT b.hotel_id, h.hotel_name, b.arrival_year, b.arrival_month, b.bookings, b.cancelled, b.cancel_rate,
       b.nights_booked
FROM (
  SELECT hotel_id, arrival_date_year AS arrival_year, {MONTH_SQL} AS arrival_month, count(*) AS bookings,
         CAST(count_if(is_canceled = 1) AS BIGINT) AS cancelled, count_if(is_canceled = 1) / count(*) AS cancel_rate,
         CAST(COALESCE(sum(CASE WHEN is_canceled <> 1 THEN {NIGHTS_SQL} END), 0) AS BIGINT) AS nights_booked
  FROM hotel_bookings WHERE {MONTH_SQL} IS NOT NULL GROUP BY 1, 2, 3
) AS b LEFT JOIN hotels AS h ON b.hotel_id = h.hotel_id
"""
CANCEL_RATE_BY_AGENT_SQL = """
SELECT b.agent, a.agent_name, a.channel, b.bookings, b.cancelled, b.cancelled / b.bookings AS cancel_rate,
       b.bookings / sum(b.bookings) OVER () AS share
FROM (SELECT agent, count(*) AS bookings, CAST(count_if(is_canceled = 1) AS BIGINT) AS cancelled
      FROM hotel_bookings GROUP BY agent) AS b
LEFT JOIN agents AS a ON a.agent_id = b.agent
"""
CANCEL_RATE_BY_LOYALTY_TIER_SQL = """
WITH t AS (
  SELECT b.guest_id, b.is_canceled,
         CASE WHEN NULLIF(lower(regexp_replace(g.loyalty_tier, '^\\s+|\\s+$', '', 'g')), '') IS NULL THEN NULL
              ELSE upper(substr(lower(regexp_replace(g.loyalty_tier, '^\\s+|\\s+$', '', 'g')), 1, 1))
                   || substr(lower(regexp_replace(g.loyalty_tier, '^\\s+|\\s+$', '', 'g')), 2) END AS tier
  FROM hotel_bookings AS b LEFT JOIN guests AS g ON b.guest_id = g.guest_id
)
SELECT tier, count(DISTINCT guest_id) AS guests, count(*) AS bookings,
       CAST(count_if(is_canceled = 1) AS BIGINT) AS cancelled, count_if(is_canceled = 1) / count(*) AS cancel_rate
FROM t GROUP BY tier
"""
LEAD_TIME_HISTOGRAM_SQL = """
SELECT hotel, CAST(30 * floor(lead_time / 30) AS INTEGER) AS bin_start, count(*) AS bookings,
       avg(is_canceled) AS cancel_rate
FROM hotel_bookings WHERE lead_time IS NOT NULL GROUP BY ALL
"""
ROLLING_CANCEL_RATE_BY_WEEK_SQL = f"""
WITH w AS (
  SELECT hotel_id, CAST(date_trunc('week', d) AS DATE) AS week_start, count(*) AS bookings,
         CAST(count_if(is_canceled = 1) AS BIGINT) AS cancelled
  FROM (SELECT hotel_id, is_canceled, {ARRIVAL_SQL} AS d FROM hotel_bookings) WHERE d IS NOT NULL
  GROUP BY 1, 2
)
SELECT hotel_id, week_start, bookings, cancelled,
       sum(cancelled) OVER r / sum(bookings) OVER r AS rolling_rate
FROM w
WINDOW r AS (PARTITION BY hotel_id ORDER BY week_start RANGE BETWEEN INTERVAL 21 DAY PRECEDING AND CURRENT ROW)
"""
