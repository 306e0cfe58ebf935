"""Readers and writers: Parquet tables, CSV files, text audits and streams."""

from staylens.sources.files import (
    read_csv_inferred,
    read_csv_text,
    write_report_csv,
    write_text_lines,
)
from staylens.sources.tables import (
    TABLE_SCHEMAS,
    read_table,
    stream_table,
    work_dir,
)

__all__ = [
    "TABLE_SCHEMAS",
    "read_csv_inferred",
    "read_csv_text",
    "read_table",
    "stream_table",
    "work_dir",
    "write_report_csv",
    "write_text_lines",
]
