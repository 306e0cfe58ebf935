"""Readers and writers: table files and folders, text CSV, audit text."""

from __future__ import annotations

import os
import tempfile

from staylens.sources import files, tables


def test_stream_reads_single_file_and_folder_tables(spark, tables_dir):
    # A single-file table is watched through its parent folder.
    stream = tables.stream_table(spark, tables_dir, "hotels")
    assert stream.isStreaming and stream.schema == tables.TABLE_SCHEMAS["hotels"]
    folder = tempfile.mkdtemp(prefix="tables-")
    spark.read.parquet(f"{tables_dir}/hotels.parquet").write.parquet(f"{folder}/hotels.parquet")
    assert tables.stream_table(spark, folder, "hotels").isStreaming
    assert tables.read_table(spark, folder, "hotels").count() == 24
    assert tables.path_exists(spark, f"{folder}/hotels.parquet")
    assert not tables.path_exists(spark, f"{folder}/missing.parquet")


def test_text_csv_keeps_padding_and_newlines(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # A made-up partner file: padded values, an embedded newline, an empty field.
    with open(os.path.join(folder, "feed.csv"), "w") as fh:
        fh.write('lead_time,remarks\n" 42 ","two\nlines"\n,"x"\n')
    df = files.read_csv_text(spark, folder, ["lead_time", "remarks"])
    rows = df.collect()
    assert [r.lead_time for r in rows] == [" 42 ", None]
    assert rows[0].remarks == "two\nlines"


def test_audit_text_written_when_empty(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="audit-"), "audit")
    files.write_text_lines(spark.createDataFrame([], "value string"), out)
    assert os.path.isdir(out) and spark.read.text(out).count() == 0
    files.write_text_lines(spark.createDataFrame([("a",), ("b",)], "value string"), out, single_file=True)
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["a", "b"]
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 1


def test_work_dir_under_checkpoint_folder(spark):
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    a, b = tables.work_dir(spark, "x"), tables.work_dir(spark, "x")
    assert a != b and a.startswith(root.rstrip("/"))


def test_text_lines_keep_one_row_on_one_line(spark, tmp_path):
    from staylens.sources.files import write_text_lines

    write_text_lines(spark.createDataFrame([("4\n2",), ("a\r\nb",)], "value string"), str(tmp_path / "audit"))
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "audit")).collect()) == ["4\\n2", "a\\r\\nb"]
