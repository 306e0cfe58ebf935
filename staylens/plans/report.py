"""The whole batch job: profile, clean, report, validate, audit, segment.

`run_cancellation_report` is the entry point a scheduler calls with the input
path, output paths and thresholds. `cancellation_figures` is its result as
one lazy `(section, item, metric, value)` table.

Scans: every figure, the bucket report included, comes from one global
aggregation (one scan, map-side partial aggregation, bounded output of about
two rows per input column). The job collects those figures once, decides the
sparse columns and writes the bucket CSV from them, so the only other pass
over the input writes the audit text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.buckets import LEAD_TIME_BUCKETS, LEAD_TIME_OVERFLOW_LABEL, lead_time_bucket
from staylens.functions.text import quote_name
from staylens.operators import profiling, segments, validation
from staylens.operators.profiling import rows_from_wide, sql_text
from staylens.plans.sql_text import LEAD_BUCKET_SQL, NIGHTS_SQL
from staylens.sources.files import read_csv_inferred, write_report_csv, write_text_lines
from staylens.sources.tables import TABLE_SCHEMAS, read_table

SEGMENT_ITEM = "lead{lead}_nights{nights}"
BUCKET_LABELS = tuple(label for _, label in LEAD_TIME_BUCKETS) + (LEAD_TIME_OVERFLOW_LABEL,)
FIGURES_SCHEMA = "section string, item string, metric string, value double"


def _stats_sql(prefix: str, expr: str) -> list[str]:
    # Text input (an inferred CSV column) is read as numbers; malformed text
    # counts as missing rather than failing the job.
    x = f"try_cast({expr} AS DOUBLE)"
    return [
        f"count({x}) AS {prefix}_count",
        f"avg({x}) AS {prefix}_mean",
        f"stddev_samp({x}) AS {prefix}_stddev",
        f"min({x}) AS {prefix}_min",
        f"max({x}) AS {prefix}_max",
    ]


STAT_METRICS = ("count", "mean", "stddev", "min", "max")


def cancellation_figures(
    raw: DataFrame, threshold: float = 10.0, min_lead: int = 90, min_nights: int = 4
) -> DataFrame:
    """All figures of the job as `(section, item, metric, value)` rows.

    Sections: `null_pct` (every column), `dropped` (columns strictly above
    `threshold`), `lead_time` and `nights` statistics, `bucket` report,
    `validation` counts of the four required fields rendered as text, and the
    long-lead long-stay `segment`. Dropping columns removes no rows, so the
    statistics after the drop are computed on the same rows.
    """
    cols = raw.columns
    flagged = validation.segment_flags(raw, min_lead, min_nights).select(
        "*",
        lead_time_bucket(segments.whole_days(raw, "lead_time")).alias("__bucket"),
        segments.as_number(raw, "is_canceled").alias("__flag"),
    )
    aggs = [f"try_divide(count_if({quote_name(c)} IS NULL), count(1)) * 100 AS __null{i}" for i, c in enumerate(cols)]
    aggs += _stats_sql("__lead", "lead_time")
    night_cols = {
        "stays_in_weekend_nights": "stays_in_weekend_nights",
        "stays_in_week_nights": "stays_in_week_nights",
        "total_nights": "try_cast(stays_in_weekend_nights AS BIGINT) + try_cast(stays_in_week_nights AS BIGINT)",
    }
    for j, expr in enumerate(night_cols.values()):
        aggs += _stats_sql(f"__night{j}", expr)
    aggs += [
        "count_if(__valid) AS __valid",
        "count_if(NOT __valid) AS __rejected",
        "count_if(__in_segment) AS __seg_n",
        "avg(CASE WHEN __in_segment THEN __is_canceled END) AS __seg_rate",
    ]
    for k, label in enumerate(BUCKET_LABELS):
        aggs += [
            f"count_if(__bucket = {sql_text(label)}) AS __b{k}_n",
            f"avg(CASE WHEN __bucket = {sql_text(label)} THEN __flag END) AS __b{k}_rate",
        ]
    wide = flagged.selectExpr(*aggs)
    item = SEGMENT_ITEM.format(lead=min_lead, nights=min_nights)
    t = float(threshold)
    rows = [("'null_pct'", sql_text(c), "'null_pct'", f"__null{i}", "true") for i, c in enumerate(cols)]
    rows += [("'dropped'", sql_text(c), "'null_pct'", f"__null{i}", f"coalesce(__null{i} > {t!r}, false)")
             for i, c in enumerate(cols)]
    rows += [("'lead_time'", "'lead_time'", sql_text(m), f"__lead_{m}", "true") for m in STAT_METRICS]
    for j, name in enumerate(night_cols):
        rows += [("'nights'", sql_text(name), sql_text(m), f"__night{j}_{m}", "true") for m in STAT_METRICS]
    rows += [
        ("'validation'", "'rows'", "'valid'", "__valid", "true"),
        ("'validation'", "'rows'", "'rejected'", "__rejected", "true"),
        ("'segment'", sql_text(item), "'bookings'", "__seg_n", "true"),
        ("'segment'", sql_text(item), "'cancel_rate'", "__seg_rate", "true"),
    ]
    for k, label in enumerate(BUCKET_LABELS):
        rows += [
            ("'bucket'", sql_text(label), "'bookings'", f"__b{k}_n", f"__b{k}_n > 0"),
            ("'bucket'", sql_text(label), "'cancel_rate'", f"__b{k}_rate", f"__b{k}_n > 0"),
        ]
    fields = [("section", "string"), ("item", "string"), ("metric", "string"), ("value", "double"),
              ("__keep", "boolean")]
    return rows_from_wide(wide, fields, rows).where("__keep").drop("__keep")


class ReportResult(NamedTuple):
    figures: DataFrame
    dropped_columns: list[str]
    rejected_rows: int


def run_cancellation_report(
    spark: SparkSession,
    input_path: str,
    report_path: str,
    audit_path: str,
    threshold: float = 10.0,
    min_lead: int = 90,
    min_nights: int = 4,
    input_format: str = "csv",
    schema: str | None = None,
) -> ReportResult:
    """Run the whole job on a CSV (header, inferred types) or Parquet input.

    A CSV input is read with types inferred from its values, which costs one
    extra pass; pass a DDL `schema` (for example all columns as text) to skip
    it. The job then reads the input twice: one aggregation for every figure
    and one pass writing the audit.

    Fails at once, naming the column, when the sparse-column drop would
    remove a required column. Writes the bucket report as one CSV file with a
    header and the audit text (one line per rejected row, even when empty),
    both replacing earlier output.
    """
    if input_format == "csv":
        raw = read_csv_inferred(spark, input_path, schema)
    else:
        raw = spark.read.parquet(input_path)
    rows = cancellation_figures(raw, threshold, min_lead, min_nights).collect()
    dropped = [r.item for r in rows if r.section == "dropped"]
    needed = [c for c in validation.REQUIRED_FIELDS if c in dropped]
    if needed:
        raise ValueError(
            f"required column {needed[0]!r} is more than {threshold}% null and would be dropped"
        )
    figures = spark.createDataFrame(rows, FIGURES_SCHEMA)
    report = (
        figures.where(F.col("section") == "bucket")
        .groupBy(F.col("item").alias("lead_time_bucket"))
        .pivot("metric", ["bookings", "cancel_rate"])
        .agg(F.first("value"))
        .select("lead_time_bucket", F.col("bookings").cast("bigint"), "cancel_rate")
    )
    write_report_csv(segments.order_by_rate(report), report_path)
    # Fields are judged by their text; integer columns are valid by construction.
    write_text_lines(validation.invalid_booking_messages(raw), audit_path)
    rejected = next(int(r.value) for r in rows if r.section == "validation" and r.metric == "rejected")
    return ReportResult(figures, dropped, rejected)


def cancellation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job's figures over the booking export."""
    return cancellation_figures(read_table(spark, tables_dir, "hotel_bookings"), 10.0, 90, 4)


class CleanupResult(NamedTuple):
    profile: DataFrame
    dropped_count: int


def run_sparse_column_cleanup(
    spark: SparkSession, table: DataFrame, output_path: str, threshold: float = 10.0
) -> CleanupResult:
    """Measure null shares, write the table without the sparse columns (all
    rows, kept columns in order) and report how many columns were dropped."""
    dropped = profiling.sparse_columns(table, threshold)
    kept = [F.col(quote_name(c)) for c in table.columns if c not in set(dropped)]
    table.select(*kept).write.mode("overwrite").parquet(output_path)
    return CleanupResult(profiling.null_profile(table, threshold), len(dropped))


def sparse_column_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(column_name, null_pct, dropped)` for every booking column."""
    return profiling.null_profile(read_table(spark, tables_dir, "hotel_bookings"), 10.0)


__all__ = [
    "cancellation_figures",
    "cancellation_report",
    "run_cancellation_report",
    "run_sparse_column_cleanup",
    "sparse_column_cleanup",
]


# --- SQL statement of the cleanup profile (tables registered as views) ------

def _null_profile_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{c.name}' AS column_name, count_if({c.name} IS NULL) / count(*) * 100 AS null_pct, "
        f"COALESCE(count_if({c.name} IS NULL) / count(*) * 100 > 10, FALSE) AS dropped FROM hotel_bookings"
        for c in TABLE_SCHEMAS["hotel_bookings"].fields
    )


SPARSE_COLUMN_CLEANUP_SQL = _null_profile_sql()


def _figures_sql() -> str:
    cols = [c.name for c in TABLE_SCHEMAS["hotel_bookings"].fields]
    null_pct = " UNION ALL ".join(
        f"SELECT 'null_pct' AS section, '{c}' AS item, 'null_pct' AS metric, "
        f"count_if({c} IS NULL) / count(*) * 100 AS value FROM hotel_bookings"
        for c in cols
    )
    stats = " UNION ALL ".join(
        f"SELECT '{section}', '{item}', '{metric}', CAST({fn}({expr}) AS DOUBLE) FROM hotel_bookings"
        for section, item, expr in [
            ("lead_time", "lead_time", "lead_time"),
            ("nights", "stays_in_weekend_nights", "stays_in_weekend_nights"),
            ("nights", "stays_in_week_nights", "stays_in_week_nights"),
            ("nights", "total_nights", NIGHTS_SQL),
        ]
        for metric, fn in [("count", "count"), ("mean", "avg"), ("stddev", "stddev_samp"), ("min", "min"), ("max", "max")]
    )
    return f"""
WITH n AS ({null_pct})
SELECT * FROM n
UNION ALL SELECT 'dropped', item, 'null_pct', value FROM n WHERE value > 10
UNION ALL {stats}
UNION ALL SELECT 'bucket', b, 'bookings', CAST(count(*) AS DOUBLE)
  FROM (SELECT {LEAD_BUCKET_SQL} AS b FROM hotel_bookings) GROUP BY b
UNION ALL SELECT 'bucket', b, 'cancel_rate', avg(is_canceled)
  FROM (SELECT {LEAD_BUCKET_SQL} AS b, is_canceled FROM hotel_bookings) GROUP BY b
UNION ALL SELECT 'validation', 'rows', 'valid', CAST(count_if(ok) AS DOUBLE) FROM
  (SELECT is_canceled IS NOT NULL AND lead_time IS NOT NULL AND stays_in_weekend_nights IS NOT NULL
          AND stays_in_week_nights IS NOT NULL AS ok FROM hotel_bookings)
UNION ALL SELECT 'validation', 'rows', 'rejected', CAST(count_if(NOT ok) AS DOUBLE) FROM
  (SELECT is_canceled IS NOT NULL AND lead_time IS NOT NULL AND stays_in_weekend_nights IS NOT NULL
          AND stays_in_week_nights IS NOT NULL AS ok FROM hotel_bookings)
UNION ALL SELECT 'segment', 'lead90_nights4', 'bookings', CAST(count(*) AS DOUBLE) FROM hotel_bookings
  WHERE is_canceled IS NOT NULL AND lead_time >= 90 AND {NIGHTS_SQL} >= 4
UNION ALL SELECT 'segment', 'lead90_nights4', 'cancel_rate', avg(is_canceled) FROM hotel_bookings
  WHERE is_canceled IS NOT NULL AND lead_time >= 90 AND {NIGHTS_SQL} >= 4
"""


# The figures of the job over the typed booking table, whose four required
# columns are integers (so a row is valid exactly when all four are set).
CANCELLATION_REPORT_SQL = _figures_sql()
