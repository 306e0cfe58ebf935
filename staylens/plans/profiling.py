"""Profiling jobs: null shares, sparse columns, statistics and value types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.functions.measures import total_nights
from staylens.operators import profiling
from staylens.plans.sql_text import NIGHTS_SQL
from staylens.sources.tables import TABLE_SCHEMAS, read_table

# Label columns of the booking export whose value frequencies are reported.
LABEL_COLUMNS = (
    "hotel", "meal", "country", "market_segment", "distribution_channel",
    "reserved_room_type", "assigned_room_type", "deposit_type", "customer_type",
    "reservation_status",
)
DESCRIBED_COLUMNS = ("lead_time", "stays_in_weekend_nights", "stays_in_week_nights", "total_nights")


def null_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row of null shares of the booking export."""
    return profiling.null_percentages(read_table(spark, tables_dir, "hotel_bookings"))


def sparse_column_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking columns more than 10% null, with their null share."""
    return profiling.sparse_column_percentages(read_table(spark, tables_dir, "hotel_bookings"), 10.0)


def sparse_booking_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All booking rows of the columns more than 10% null."""
    return profiling.select_sparse_columns(read_table(spark, tables_dir, "hotel_bookings"), 10.0)


def bookings_without_sparse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All booking rows without the columns more than 10% null."""
    return profiling.drop_sparse_columns(read_table(spark, tables_dir, "hotel_bookings"), 10.0)


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min and max of lead time and the stay columns."""
    b = read_table(spark, tables_dir, "hotel_bookings")
    b = b.select("lead_time", "stays_in_weekend_nights", "stays_in_week_nights", total_nights().alias("total_nights"))
    return profiling.describe_columns(b, DESCRIBED_COLUMNS)


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 1,000 distinct raw lead-time texts of the feed, in code-point order."""
    return profiling.distinct_values(read_table(spark, tables_dir, "booking_feed"), "lead_time", 1000)


def detect_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A type label per feed column, judged on every value."""
    return profiling.detect_types(read_table(spark, tables_dir, "booking_feed"))


def feed_type_profile_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type labels of every text column of the feed, per delivered file."""
    feed = read_table(spark, tables_dir, "booking_feed")
    text_columns = [f.name for f in feed.schema.fields if f.dataType.typeName() == "string"]
    return profiling.detect_types_by_group(feed, "batch_id", text_columns)


def null_profile_by_hotel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null share of every booking column within each hotel."""
    return profiling.null_profile_by_group(read_table(spark, tables_dir, "hotel_bookings"), "hotel_id")


def categorical_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency and share of every value of the booking label columns."""
    return profiling.value_counts(read_table(spark, tables_dir, "hotel_bookings"), LABEL_COLUMNS)


# --- SQL statement of the jobs above (tables registered as views) ----------

_BOOKING_COLUMNS = [f.name for f in TABLE_SCHEMAS["hotel_bookings"].fields]
_FEED_COLUMNS = [f.name for f in TABLE_SCHEMAS["booking_feed"].fields]

NULL_PERCENTAGES_SQL = "SELECT " + ", ".join(
    f"count_if({c} IS NULL) / count(*) * 100 AS {c}" for c in _BOOKING_COLUMNS
) + " FROM hotel_bookings"
_NULL_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL) / count(*) * 100 AS null_pct FROM hotel_bookings"
    for c in _BOOKING_COLUMNS
)
SPARSE_COLUMN_PERCENTAGES_SQL = f"SELECT * FROM ({_NULL_ROWS_SQL}) WHERE null_pct > 10"
DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count({expr}) AS count, avg({expr}) AS mean, stddev_samp({expr}) AS stddev, "
    f"CAST(min({expr}) AS DOUBLE) AS min, CAST(max({expr}) AS DOUBLE) AS max FROM hotel_bookings"
    for name, expr in [
        ("lead_time", "lead_time"),
        ("stays_in_weekend_nights", "stays_in_weekend_nights"),
        ("stays_in_week_nights", "stays_in_week_nights"),
        ("total_nights", NIGHTS_SQL),
    ]
)
DISTINCT_VALUES_SQL = """
SELECT value FROM (SELECT DISTINCT lead_time AS value FROM booking_feed WHERE lead_time IS NOT NULL)
ORDER BY value COLLATE "C" LIMIT 1000
"""


def _type_rule_sql(text: str) -> str:
    return (
        f"CASE WHEN count({text}) = 0 THEN 'Integer' "
        f"WHEN bool_and({text} IN ('0', '1')) THEN 'Boolean' "
        f"WHEN bool_and(regexp_full_match({text}, '-?[0-9]+')) THEN 'Integer' "
        f"WHEN bool_and(regexp_full_match({text}, '-?[0-9]*[.][0-9]+')) THEN 'Double' ELSE 'String' END"
    )


DETECT_TYPES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_type_rule_sql(f'CAST({c} AS VARCHAR)')} AS detected_type FROM booking_feed"
    for c in _FEED_COLUMNS
)
FEED_TYPE_PROFILE_BY_BATCH_SQL = " UNION ALL ".join(
    f"SELECT batch_id, '{f.name}' AS column_name, {_type_rule_sql(f.name)} AS detected_type "
    "FROM booking_feed GROUP BY batch_id"
    for f in TABLE_SCHEMAS["booking_feed"].fields
    if f.dataType.typeName() == "string"
)
NULL_PROFILE_BY_HOTEL_SQL = " UNION ALL ".join(
    f"SELECT hotel_id, '{c}' AS column_name, count_if({c} IS NULL) / count(*) * 100 AS null_pct "
    "FROM hotel_bookings GROUP BY hotel_id"
    for c in _BOOKING_COLUMNS
    if c != "hotel_id"
)
CATEGORICAL_VALUE_COUNTS_SQL = "SELECT column_name, value, rows, rows / sum(rows) OVER (PARTITION BY column_name) AS share FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM hotel_bookings GROUP BY {c}"
    for c in LABEL_COLUMNS
) + ")"
