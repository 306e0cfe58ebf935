"""SQL text pieces shared by the SQL statements of the jobs.

The SQL statement of a job gives its result in plain SQL over the tables
(registered as views under their own names); tests run it on DuckDB and
compare with the Spark job. These pieces spell out the shared rules once.
"""

from __future__ import annotations


def parse_int_sql(col: str) -> str:
    """Strict 32-bit parse: padded optional sign and ASCII digits, else null."""
    return (
        f"TRY_CAST(NULLIF(regexp_extract({col}, '^[\\x00-\\x20]*([+-]?[0-9]+)[\\x00-\\x20]*$', 1), '') AS INTEGER)"
    )


def parse_double_sql(col: str) -> str:
    """Decimal number with the same padding, else null."""
    number = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    return f"TRY_CAST(NULLIF(regexp_extract({col}, '^[\\x00-\\x20]*({number})[\\x00-\\x20]*$', 1), '') AS DOUBLE)"


def int_error_sql(col: str, field: str) -> str:
    """The validation message of one field, or null when it is valid."""
    return (
        f"CASE WHEN {col} IS NULL THEN '{field}: null' "
        f"WHEN {parse_int_sql(col)} IS NULL THEN '{field}: invalid int ''' || {col} || '''' END"
    )


REQUIRED = ("is_canceled", "lead_time", "stays_in_weekend_nights", "stays_in_week_nights")

LEAD_BUCKET_SQL = (
    "CASE WHEN lead_time <= 7 THEN '0-7 (last minute)' "
    "WHEN lead_time <= 30 THEN '8-30 (short notice)' "
    "WHEN lead_time <= 90 THEN '31-90 (medium)' "
    "WHEN lead_time <= 180 THEN '91-180 (long)' "
    "ELSE '181+ (very long)' END"
)

MONTH_SQL = (
    "CASE lower(regexp_replace(arrival_date_month, '^\\s+|\\s+$', '', 'g')) "
    + " ".join(
        f"WHEN '{m}' THEN {i}"
        for i, m in enumerate(
            ["january", "february", "march", "april", "may", "june", "july", "august",
             "september", "october", "november", "december"],
            start=1,
        )
    )
    + " END"
)

ARRIVAL_SQL = (
    f"TRY_CAST(printf('%04d-%02d-%02d', arrival_date_year, {MONTH_SQL}, arrival_date_day_of_month) AS DATE)"
)

NIGHTS_SQL = "(CAST(stays_in_weekend_nights AS BIGINT) + CAST(stays_in_week_nights AS BIGINT))"

GUESTS_SQL = (
    "(CAST(adults AS BIGINT) + CAST(babies AS BIGINT) + "
    "COALESCE(CAST(TRY_CAST(CASE WHEN isnan(children) THEN NULL ELSE trunc(children) END AS INTEGER) AS BIGINT), 0))"
)


def norm_code_sql(col: str) -> str:
    """Trimmed, upper-cased code; null when empty."""
    return f"NULLIF(upper(regexp_replace({col}, '^\\s+|\\s+$', '', 'g')), '')"


# Validated feed rows: parsed values, total nights and joined errors per row.
CHECKED_FEED_SQL = f"""
SELECT feed_row_id, batch_id, file_name, line_number, received_at, booking_ref,
       {parse_int_sql('is_canceled')} AS is_canceled,
       {parse_int_sql('lead_time')} AS lead_time,
       CAST({parse_int_sql('stays_in_weekend_nights')} AS BIGINT)
         + CAST({parse_int_sql('stays_in_week_nights')} AS BIGINT) AS total_nights,
       NULLIF(concat_ws('; ', {', '.join(int_error_sql(f, f) for f in REQUIRED)}), '') AS errors
FROM booking_feed
"""
