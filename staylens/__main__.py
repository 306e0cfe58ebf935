"""Command line for the scheduled jobs: `python -m staylens <job> ...`.

The session takes its master and settings from the environment
(`spark-defaults.conf`, or `spark-submit` when this module's `main` is
submitted through a small launcher script).

Jobs:
  report    the whole batch job (profile, drop sparse columns, bucket report
            CSV, validation audit, long-lead long-stay rate)
  bucket-report  write the lead-time bucket report as one CSV file
  cleanup   write a table without its sparse columns
  audit     validate the partner feed (a table or CSV files), write valid bookings and the audit text
  merge-feed     merge valid feed rows into a booking table snapshot
  apply-changes  upsert a batch of status changes into the current-status table
  risk      train the cancellation model and write scores
  stream    run one streaming job until stopped (or until input is drained
            with --once)
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from staylens.plans import cancellation, changelog, feed, report, risk, validation
from staylens.sources.files import read_csv_text
from staylens.sources.tables import read_table, stream_table
from staylens.streaming import jobs

STREAM_JOBS = {
    "status-changes": ("booking_status_changes", jobs.ingest_status_changes),
    "export-dedupe": ("hotel_bookings", jobs.dedupe_booking_export),
    "status-hourly": ("booking_status_changes", jobs.maintain_status_counts_hourly),
    "bucket-report": ("hotel_bookings", jobs.maintain_bucket_report),
    "cancellations-daily": ("booking_status_changes", jobs.close_daily_cancellations),
    "feed-validation": ("booking_feed", jobs.validate_feed_stream),
    "feed-ingest": ("booking_feed", jobs.ingest_feed_stream),
    "cancellations-by-hotel-day": ("booking_status_changes", None),
    "current-status": ("booking_status_changes", None),
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="staylens", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    sub = p.add_subparsers(dest="job", required=True)

    r = sub.add_parser("report", help="whole batch job over a booking CSV or Parquet input")
    r.add_argument("--input", required=True)
    r.add_argument("--report", required=True, help="folder of the one-file bucket report CSV")
    r.add_argument("--audit", required=True, help="folder of the audit text")
    r.add_argument("--format", default="csv", choices=["csv", "parquet"])
    r.add_argument("--threshold", type=float, default=10.0)
    r.add_argument("--min-lead", type=int, default=90)
    r.add_argument("--min-nights", type=int, default=4)
    r.add_argument("--schema", help="DDL schema of the CSV input (skips type inference)")

    b = sub.add_parser("bucket-report", help="lead-time bucket report as one CSV file")
    b.add_argument("--tables", required=True)
    b.add_argument("--output", required=True)

    m = sub.add_parser("merge-feed", help="merge valid feed rows into a booking table snapshot")
    m.add_argument("--tables", required=True, help="folder holding booking_feed")
    m.add_argument("--target", required=True, help="current booking table snapshot (Parquet)")
    m.add_argument("--output", required=True, help="folder of the new snapshot")

    u = sub.add_parser("apply-changes", help="upsert status changes into the current-status table")
    u.add_argument("--changes", required=True, help="Parquet batch of status changes")
    u.add_argument("--change-table", required=True)
    u.add_argument("--current", required=True, help="current-status table snapshot")
    u.add_argument("--output", required=True, help="folder of the new snapshot")

    c = sub.add_parser("cleanup", help="drop columns more than --threshold percent null")
    c.add_argument("--input", required=True, help="Parquet table")
    c.add_argument("--output", required=True)
    c.add_argument("--threshold", type=float, default=10.0)

    a = sub.add_parser("audit", help="validate the partner feed")
    source = a.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding booking_feed")
    source.add_argument("--csv", help="partner CSV files with a header")
    a.add_argument("--single-line", action="store_true", help="no CSV field holds a line break, so files can be split")
    a.add_argument("--valid", required=True)
    a.add_argument("--audit", required=True)

    k = sub.add_parser("risk", help="train the cancellation model and score a year")
    k.add_argument("--tables", required=True)
    k.add_argument("--model", required=True)
    k.add_argument("--scores", required=True)
    k.add_argument("--year", type=int, default=2024)

    s = sub.add_parser("stream", help="run a streaming job")
    s.add_argument("name", choices=sorted(STREAM_JOBS))
    s.add_argument("--tables", required=True, help="folder watched for new files")
    s.add_argument("--output", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--once", action="store_true", help="stop when the available input is processed")
    s.add_argument("--bookings", help="booking table folder (cancellations-by-hotel-day only)")
    s.add_argument("--change-table", help="de-duplicated change table (current-status only)")
    return p


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run one job, print its counts as JSON."""
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"staylens-{args.job}").getOrCreate()
    if args.job == "report":
        result = report.run_cancellation_report(
            spark, args.input, args.report, args.audit, args.threshold, args.min_lead, args.min_nights,
            args.format, args.schema,
        )
        print(json.dumps({"dropped_columns": result.dropped_columns, "rejected_rows": result.rejected_rows}))
    elif args.job == "bucket-report":
        cancellation.write_lead_time_cancel_report(spark, args.tables, args.output)
    elif args.job == "merge-feed":
        feed.merge_feed_into_table(spark, args.target, read_table(spark, args.tables, "booking_feed"), args.output)
    elif args.job == "apply-changes":
        changelog.apply_status_changes(
            spark, spark.read.parquet(args.changes), args.change_table, args.current, args.output
        )
    elif args.job == "cleanup":
        result = report.run_sparse_column_cleanup(spark, spark.read.parquet(args.input), args.output, args.threshold)
        print(json.dumps({"dropped_columns": result.dropped_count}))
    elif args.job == "audit":
        if args.csv:
            rows = read_csv_text(spark, args.csv, multiLine=str(not args.single_line).lower())
        else:
            rows = read_table(spark, args.tables, "booking_feed")
        result = validation.run_feed_validation_audit(spark, rows, args.valid, args.audit)
        print(json.dumps({"valid_rows": result.valid_rows, "rejected_rows": result.rejected_rows}))
    elif args.job == "risk":
        bookings = read_table(spark, args.tables, "hotel_bookings")
        risk.run_cancellation_risk_model(spark, bookings, args.model, args.scores, args.year)
    elif args.job == "stream" and args.name == "cancellations-by-hotel-day":
        hotel_of = read_table(spark, args.bookings, "hotel_bookings").groupBy("booking_id").agg(
            F.min("hotel_id").alias("hotel_id")
        )
        changes = stream_table(spark, args.tables, "booking_status_changes")
        query = jobs.maintain_cancellations_by_hotel_day(
            changes, hotel_of, args.output, args.checkpoint, once=args.once
        )
        jobs.run_until_idle(query)
    elif args.job == "stream" and args.name == "current-status":
        changes = stream_table(spark, args.tables, "booking_status_changes")
        query = jobs.maintain_current_status(changes, args.change_table, args.output, args.checkpoint, once=args.once)
        jobs.run_until_idle(query)
    elif args.job == "stream":
        table, start = STREAM_JOBS[args.name]
        query = start(stream_table(spark, args.tables, table), args.output, args.checkpoint, once=args.once)
        jobs.run_until_idle(query)


if __name__ == "__main__":
    main()
