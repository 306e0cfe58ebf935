"""Whole jobs with their files: the cancellation report, cleanup and audit."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from staylens.operators import segments
from staylens.plans import report, validation
from staylens.sources.files import read_csv_inferred
from staylens.streaming.jobs import read_latest_snapshot
from tests.compare import run_sql

HEADER = "booking_id,hotel,is_canceled,lead_time,stays_in_weekend_nights,stays_in_week_nights,agent\n"


def _write_csv(lines: list[str]) -> str:
    """A made-up booking CSV export for the test, with a header row."""
    folder = tempfile.mkdtemp(prefix="bookings-csv-")
    with open(os.path.join(folder, "bookings.csv"), "w") as fh:
        fh.write(HEADER + "".join(lines))
    return folder


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="job-out-")


def test_report_job_writes_files(spark):
    lines = [f"{i},city,{i % 2},{i * 13 % 300},{i % 3},{i % 4},{'' if i % 3 else 5}\n" for i in range(60)]
    src = _write_csv(lines)
    out = _scratch()
    result = report.run_cancellation_report(spark, src, f"{out}/report", f"{out}/audit")
    assert result.dropped_columns == ["agent"]
    parts = glob.glob(f"{out}/report/part-*.csv")
    assert len(parts) == 1
    with open(parts[0]) as fh:
        text = fh.read().splitlines()
    assert text[0] == "lead_time_bucket,bookings,cancel_rate"
    assert sum(int(line.split(",")[1]) for line in text[1:]) == 60
    assert os.path.isdir(f"{out}/audit") and result.rejected_rows == 0
    direct = segments.order_by_rate(segments.cancel_rate_by_bucket(read_csv_inferred(spark, src)))
    expected = ["lead_time_bucket,bookings,cancel_rate"] + [
        f"{r.lead_time_bucket},{r.bookings},{r.cancel_rate}" for r in direct.collect()
    ]
    assert text == expected
    figures = {(r.section, r.item, r.metric): r.value for r in result.figures.collect()}
    assert figures[("validation", "rows", "valid")] == 60
    assert figures[("dropped", "agent", "null_pct")] > 10


def test_report_job_audits_rejects(spark):
    lines = ["1,city,1,5,1,1,\n", "2,city,0,10.0,1,1,\n", "3,city,0,abc,2,2,\n"]
    out = _scratch()
    result = report.run_cancellation_report(
        spark, _write_csv(lines), f"{out}/report", f"{out}/audit", threshold=100.0
    )
    audit = sorted(r.value for r in spark.read.text(f"{out}/audit").collect())
    # One non-integer lead time makes the inferred column text; each bad row is rejected on its own.
    assert audit == ["lead_time: invalid int '10.0'", "lead_time: invalid int 'abc'"]
    assert result.rejected_rows == 2


def test_report_job_fails_on_sparse_required_column(spark):
    lines = [f"{i},city,1,{'' if i < 5 else i},1,1,1\n" for i in range(10)]
    out = _scratch()
    with pytest.raises(ValueError, match="lead_time"):
        report.run_cancellation_report(spark, _write_csv(lines), f"{out}/r", f"{out}/a")


def test_inferred_csv_keeps_na_as_text(spark):
    src = _write_csv(["1,city,1,NA,1,1,\n", "2,city,1,,1,1,\n", "3,city,1,1,1,1,\n"])
    df = read_csv_inferred(spark, src)
    assert dict(df.dtypes)["lead_time"] == "string"
    assert df.where(F.col("lead_time").isNull()).count() == 1


def test_cleanup_job(spark, tables_dir):
    table = spark.read.parquet(f"{tables_dir}/hotel_bookings.parquet")
    out = _scratch()
    result = report.run_sparse_column_cleanup(spark, table, f"{out}/clean", 10.0)
    dropped = [r.column_name for r in result.profile.where("dropped").collect()]
    cleaned = spark.read.parquet(f"{out}/clean")
    assert result.dropped_count == len(dropped)
    assert cleaned.columns == [c for c in table.columns if c not in dropped]
    assert cleaned.count() == table.count()


def test_feed_audit_job(spark, tables_dir):
    feed = spark.read.parquet(f"{tables_dir}/booking_feed.parquet")
    out = _scratch()
    result = validation.run_feed_validation_audit(spark, feed, f"{out}/valid", f"{out}/audit")
    assert result.valid_rows + result.rejected_rows == feed.count()
    assert spark.read.parquet(f"{out}/valid").count() == result.valid_rows
    assert spark.read.text(f"{out}/audit").count() == result.rejected_rows


def test_empty_audit_is_written(spark):
    empty = spark.createDataFrame(
        [(1, "0", "5", "1", "1")],
        "feed_row_id long, is_canceled string, lead_time string, stays_in_weekend_nights string, stays_in_week_nights string",
    )
    out = _scratch()
    result = validation.run_feed_validation_audit(spark, empty, f"{out}/valid", f"{out}/audit")
    assert result.rejected_rows == 0 and os.path.isdir(f"{out}/audit")
    assert spark.read.text(f"{out}/audit").count() == 0


def test_report_figures_match_sql(spark, tables_dir, duck):
    figures = {
        (r.section, r.item, r.metric): r.value
        for r in report.cancellation_report(spark, tables_dir).collect()
    }
    rows, _ = run_sql(
        duck,
        "SELECT count(*), avg(lead_time), stddev_samp(lead_time), count_if(country IS NULL) / count(*) * 100 "
        "FROM hotel_bookings",
    )
    n, mean, sd, country_pct = rows[0]
    assert figures[("lead_time", "lead_time", "count")] == n
    assert abs(figures[("lead_time", "lead_time", "mean")] - mean) < 1e-9
    assert abs(figures[("lead_time", "lead_time", "stddev")] - sd) < 1e-6
    assert figures[("null_pct", "country", "null_pct")] == country_pct
    assert figures[("validation", "rows", "valid")] == n
    buckets = [k for k in figures if k[0] == "bucket" and k[2] == "bookings"]
    assert sum(figures[k] for k in buckets) == n


def test_sparse_split_of_bookings(spark, tables_dir):
    from staylens.operators import profiling as prof
    from staylens.plans import profiling

    table = spark.read.parquet(f"{tables_dir}/hotel_bookings.parquet")
    shares = {r.column_name: r.null_pct for r in prof.null_percentage_rows(table).collect()}
    sparse = profiling.sparse_booking_columns(spark, tables_dir)
    kept = profiling.bookings_without_sparse_columns(spark, tables_dir)
    assert sparse.columns == [c for c in table.columns if shares[c] > 10]
    assert kept.columns == [c for c in table.columns if shares[c] <= 10]
    assert sparse.count() == kept.count() == table.count()


def test_command_line_report(spark):
    from staylens.__main__ import main

    src = _write_csv([f"{i},city,{i % 2},{i},1,1,\n" for i in range(20)])
    out = _scratch()
    main(["report", "--input", src, "--report", f"{out}/r", "--audit", f"{out}/a", "--threshold", "100"])
    assert len(glob.glob(f"{out}/r/part-*.csv")) == 1
    assert spark.read.text(f"{out}/a").count() == 0


def test_inferred_double_column_rejects_every_row(spark):
    # One decimal makes the whole inferred column a double, rendered as N.0.
    out = _scratch()
    result = report.run_cancellation_report(
        spark, _write_csv(["1,city,1,5,1,1,1\n", "2,city,0,10.0,1,1,1\n"]), f"{out}/r", f"{out}/a"
    )
    audit = sorted(r.value for r in spark.read.text(f"{out}/a").collect())
    assert audit == ["lead_time: invalid int '10.0'", "lead_time: invalid int '5.0'"]
    assert result.rejected_rows == 2


def test_command_line_bucket_report_and_stream(spark, tables_dir):
    from staylens.__main__ import main

    out = _scratch()
    main(["bucket-report", "--tables", tables_dir, "--output", f"{out}/r"])
    assert len(glob.glob(f"{out}/r/part-*.csv")) == 1
    main(["stream", "cancellations-by-hotel-day", "--tables", tables_dir, "--bookings", tables_dir,
          "--output", f"{out}/d", "--checkpoint", f"{out}/c", "--once"])
    assert read_latest_snapshot(spark, f"{out}/d").count() > 0


def test_command_line_audits_csv_and_merges_feed(spark, tables_dir):
    from staylens.__main__ import main

    # Made-up rows with a padded number, a line break inside a field, and a missing one.
    src = _write_csv(["1,city,1, 5 ,1,1,\n", '2,city,0,"4\n2",1,1,\n', "3,city,0,7,1,,\n"])
    out = _scratch()
    main(["audit", "--csv", src, "--valid", f"{out}/v", "--audit", f"{out}/a"])
    valid, lines = spark.read.parquet(f"{out}/v").count(), [r.value for r in spark.read.text(f"{out}/a").collect()]
    assert valid + len(lines) == 3 and any("4\\n2" in line for line in lines)
    spark.createDataFrame([(-5, 1, 2, 3, "export")], "booking_id long, is_canceled int, lead_time int, total_nights long, source string").write.parquet(f"{out}/t")
    main(["merge-feed", "--tables", tables_dir, "--target", f"{out}/t", "--output", f"{out}/m"])
    assert spark.read.parquet(f"{out}/m").count() > 1


def test_report_job_with_text_schema(spark):
    # An all-text read keeps each field's raw text, so only the bad row is rejected.
    src = _write_csv(["1,city,1,5,1,1,\n", "2,city,0,10.0,1,1,\n"])
    out = _scratch()
    schema = ", ".join(f"{c} string" for c in HEADER.strip().split(","))
    result = report.run_cancellation_report(spark, src, f"{out}/r", f"{out}/a", threshold=100.0, schema=schema)
    assert [r.value for r in spark.read.text(f"{out}/a").collect()] == ["lead_time: invalid int '10.0'"]
    assert result.rejected_rows == 1
