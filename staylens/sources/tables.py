"""Parquet tables of the hotel data set, read in batch or as streams.

A table named `t` lives at `<base_dir>/t.parquet`, which may be a single file
or a folder of part files; both readers accept either.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_TS, _DATE, _B = T.TimestampNTZType(), T.DateType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Declared schemas, used by streaming readers (which cannot infer) and as the
# statement of what the batch jobs expect.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "hotel_bookings": _schema(
        ("booking_id", _L), ("hotel_id", _L), ("hotel", _S), ("guest_id", _L),
        ("is_canceled", _I), ("lead_time", _I), ("arrival_date_year", _I),
        ("arrival_date_month", _S), ("arrival_date_week_number", _I),
        ("arrival_date_day_of_month", _I), ("stays_in_weekend_nights", _I),
        ("stays_in_week_nights", _I), ("adults", _I), ("children", _D), ("babies", _I),
        ("meal", _S), ("country", _S), ("market_segment", _S), ("distribution_channel", _S),
        ("is_repeated_guest", _I), ("previous_cancellations", _I),
        ("previous_bookings_not_canceled", _I), ("reserved_room_type", _S),
        ("assigned_room_type", _S), ("booking_changes", _I), ("deposit_type", _S),
        ("agent", _L), ("company", _L), ("days_in_waiting_list", _I), ("customer_type", _S),
        ("adr", _D), ("required_car_parking_spaces", _I), ("total_of_special_requests", _I),
        ("reservation_status", _S), ("reservation_status_date", _DATE),
        ("booked_at", _TS), ("ingested_at", _TS), ("special_requests_note", _S),
    ),
    "booking_feed": _schema(
        ("feed_row_id", _L), ("batch_id", _L), ("file_name", _S), ("line_number", _L),
        ("received_at", _TS), ("booking_ref", _S), ("hotel", _S), ("is_canceled", _S),
        ("lead_time", _S), ("arrival_date_year", _S), ("arrival_date_month", _S),
        ("arrival_date_day_of_month", _S), ("stays_in_weekend_nights", _S),
        ("stays_in_week_nights", _S), ("adults", _S), ("children", _S), ("babies", _S),
        ("country", _S), ("market_segment", _S), ("adr", _S), ("agent", _S),
        ("company", _S), ("remarks", _S),
    ),
    "booking_status_changes": _schema(
        ("change_id", _L), ("booking_id", _L), ("status", _S), ("changed_at", _TS),
        ("ingested_at", _TS), ("source", _S), ("new_total_amount", _D),
    ),
    "guests": _schema(
        ("guest_id", _L), ("home_country", _S), ("loyalty_tier", _S), ("birth_year", _I),
        ("signup_date", _DATE), ("marketing_opt_in", _B),
    ),
    "hotels": _schema(
        ("hotel_id", _L), ("hotel_name", _S), ("hotel_type", _S), ("country", _S),
        ("rooms", _I), ("star_rating", _I), ("opened_on", _DATE),
    ),
    "agents": _schema(
        ("agent_id", _L), ("agent_name", _S), ("agency_country", _S), ("channel", _S),
        ("commission_pct", _D), ("active", _B),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Where table `name` lives under `base_dir`."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on its file system (any Hadoop-supported one)."""
    return _status(spark, path) is not None


def _is_directory(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def stream_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one table with its declared schema.

    A folder is watched for new part files. A single-file table is read by
    watching its parent folder through a glob filter on the file name, since
    file streams need a folder to list.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's outputs and streaming checkpoints.

    It lies under the cluster's shared checkpoint folder (`spark.checkpoint.dir`
    or the context's checkpoint folder), never on a machine-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir for the session"
        )
    return f"{root.rstrip('/')}/staylens/{purpose}-{uuid.uuid4().hex}"
