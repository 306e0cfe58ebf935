"""CSV and text files: the formats the booking job reads and writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read CSV files with a header row, inferring column types from values.

    Only empty fields become null (`NA` and `NULL` stay text). Inference costs
    an extra pass over the files; pass `schema` to skip it. Other reader
    options, such as `multiLine`, pass through.
    """
    reader = spark.read.option("header", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def read_csv_text(
    spark: SparkSession, path: str, columns: list[str] | None = None, **options: str
) -> DataFrame:
    """Read CSV files with every column as text, so validation sees raw values.

    Padding is kept (no trimming) and nothing but a missing field is null.
    Columns are named by the header, or by `columns` in the files' order.
    Fields may hold line breaks, for which each file is read by one task;
    `multiLine="false"` lets large files without such fields be split.
    """
    reader = (
        spark.read.option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("multiLine", "true")
        .option("escape", "\"")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType(), True) for c in columns]))
    return reader.csv(path)


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write a small sorted report as one CSV part file with a header.

    Replaces earlier output at `path`. `coalesce(1)` keeps the sort order; it
    is meant for reports of a handful of rows, never for a full table.
    """
    df.coalesce(1).write.mode("overwrite").option("header", "true").csv(path)


def one_line(column: str) -> Column:
    """The text with its line breaks written as `\\r` and `\\n`, so that it takes one line of a file."""
    return F.replace(F.replace(F.col(column), F.lit("\r"), F.lit("\\r")), F.lit("\n"), F.lit("\\n"))


def write_text_lines(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a one-string-column frame as text lines, replacing earlier output.

    The folder is written even when there are no rows. Files are written in
    parallel; `single_file` shuffles the (already filtered) rows into one task.
    """
    lines = df.select(one_line(df.columns[0]).alias(df.columns[0]))
    out = lines.repartition(1) if single_file else lines
    out.write.mode("overwrite").text(path)
