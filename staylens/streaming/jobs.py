"""Structured Streaming jobs over landing booking data.

Every job reads a table folder as a file stream, keeps its progress and
state in a checkpoint folder, and writes with exactly-once effect, so a job
stopped at any point (or losing executors) resumes without losing or
repeating rows:

- append sinks use Spark's file sink, whose commit log records each batch;
- `foreachBatch` sinks write each micro-batch into its own `epoch=<id>`
  folder with overwrite, so a batch replayed after a failure replaces its
  own earlier output instead of adding to it;
- full-report sinks overwrite the report with the complete aggregate state.

De-duplication by a narrow key (change_id) keeps one state entry per key for
the life of the stream; for large key spaces run with the RocksDB state store
(`spark.sql.streaming.stateStore.providerClass`). Whole-row de-duplication
instead merges each batch into its output table, which then serves as the
memory of what was seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.buckets import lead_time_bucket
from staylens.functions.calendar import hour_start
from staylens.operators import feed as feed_ops
from staylens.operators import validation
from staylens.plans.changelog import apply_status_changes
from staylens.sources.files import one_line
from staylens.sources.tables import path_exists

EPOCH = "epoch"


def _start(
    source: DataFrame, writer, checkpoint: str, once: bool, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a query with its checkpoint and trigger.

    `state_partitions` fixes the number of shuffle (and state store)
    partitions of the stream; Spark records it in the checkpoint when the
    stream first starts and keeps it for its life. The value is applied only
    while the query starts (each stream runs on its own copy of the session
    settings) and the caller's setting is restored at once.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    if not state_partitions:
        return writer.start()
    spark = source.sparkSession
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(int(state_partitions)))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def read_epochs(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All committed micro-batch outputs of an epoch-folder table."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).drop(EPOCH)


# --- append-only ingestion -------------------------------------------------

def ingest_status_changes(
    changes: DataFrame, table_path: str, checkpoint: str, once: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each distinct change (by change_id) of the change stream to a
    Parquet change table. Replays are dropped also across restarts (the seen
    ids live in the checkpointed state); late rows are kept."""
    distinct = changes.dropDuplicates(["change_id"])
    writer = distinct.writeStream.format("parquet").option("path", table_path).outputMode("append")
    return _start(changes, writer, checkpoint, once, state_partitions)


def dedupe_booking_export(
    bookings: DataFrame, table_path: str, checkpoint: str, once: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append every distinct row of the booking export (all columns equal,
    nulls equal) to a clean Parquet table; rows sharing a booking number but
    differing anywhere are all kept.

    An insert-only merge per micro-batch: the batch is de-duplicated, then
    rows already in the table are removed with a null-safe anti-join on every
    column, looking only at stored rows of the batch's booking numbers. The
    clean table itself is the memory of what was seen, so no state store
    holds a second copy of every row. Each batch writes its own `epoch=<id>`
    folder with overwrite, and a replayed batch ignores its own earlier
    output, so restarts neither lose nor repeat rows.
    """
    spark = bookings.sparkSession
    columns = bookings.columns

    def write(batch: DataFrame, epoch_id: int) -> None:
        fresh = batch.dropDuplicates(columns)
        if path_exists(spark, table_path):
            stored = spark.read.parquet(table_path).where(F.col(EPOCH) != epoch_id).select(*columns)
            ids = fresh.select(F.col("booking_id").alias("__id")).distinct()
            stored = stored.join(ids, F.col("booking_id").eqNullSafe(F.col("__id")), "left_semi")
            same = [fresh[c].eqNullSafe(stored[c]) for c in columns]
            fresh = fresh.join(stored, same, "left_anti")
        fresh.write.mode("overwrite").parquet(f"{table_path}/{EPOCH}={epoch_id}")

    return _start(bookings, bookings.writeStream.foreachBatch(write), checkpoint, once, state_partitions)


# --- continuously maintained reports --------------------------------------

def _publish(path: str) -> Callable[[DataFrame, int], None]:
    """Writes each report beside the earlier ones, so that `read_latest_snapshot` always finds a complete one."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{EPOCH}={epoch_id}")

    return write


def maintain_status_counts_hourly(
    changes: DataFrame, report_path: str, checkpoint: str, once: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Distinct changes per status and event-time hour; every change counts,
    however late. The full report is republished after each batch."""
    counts = (
        changes.dropDuplicates(["change_id"])
        .groupBy(hour_start("changed_at").alias("window_start"), "status")
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_publish(report_path))
    return _start(changes, writer, checkpoint, once, state_partitions)


def maintain_bucket_report(
    bookings: DataFrame, report_path: str, checkpoint: str, once: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """The lead-time bucket cancellation report over every landed row,
    republished in full after each batch; counts live in checkpointed state,
    so a restart never recounts rows."""
    agg = (
        bookings.select(lead_time_bucket().alias("lead_time_bucket"), "is_canceled")
        .groupBy("lead_time_bucket")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.sum("is_canceled").alias("__flag_sum"),
            F.count("is_canceled").alias("__flag_n"),
        )
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        rates = batch.select(
            "lead_time_bucket",
            "bookings",
            F.when(F.col("__flag_n") > 0, F.col("__flag_sum") / F.col("__flag_n")).alias("cancel_rate"),
        )
        _publish(report_path)(rates, epoch_id)

    writer = agg.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(bookings, writer, checkpoint, once, state_partitions)


def maintain_cancellations_by_hotel_day(
    changes: DataFrame, hotel_of_booking: DataFrame, report_path: str, checkpoint: str, once: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Distinct cancelled bookings per hotel and day of the change.

    `hotel_of_booking` is a static (booking_id, hotel_id) table with one row
    per booking; the stream joins it per batch (a stream-static join), keeps
    each (booking, day) once, and republishes the counts.
    """
    cancels = changes.where(F.col("status") == "Canceled").select(
        "booking_id", F.to_date("changed_at").alias("day")
    )
    counts = (
        cancels.dropDuplicates(["booking_id", "day"])
        .join(hotel_of_booking, "booking_id", "left")
        .groupBy("hotel_id", "day")
        .agg(F.count(F.lit(1)).alias("cancellations"))
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_publish(report_path))
    return _start(changes, writer, checkpoint, once, state_partitions)


def close_daily_cancellations(
    changes: DataFrame, table_path: str, checkpoint: str, lateness: str = "2 days", once: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Daily cancellations that are final: a day is written once the event-time
    watermark (latest change time minus `lateness`) passes its end, and
    changes arriving after that are dropped. Replays within the watermark are
    dropped too."""
    # The wall-clock time taken as UTC, so that days do not depend on the session's time zone.
    event_time = F.expr("timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', changed_at))")
    daily = (
        changes.withColumn("event_time", event_time)
        .withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["change_id"])
        .where(F.col("status") == "Canceled")
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("cancellations"))
        .select(F.expr("date_add(DATE'1970-01-01', CAST(floor(unix_micros(window.start) / 86400000000) AS INT))").alias("day"), "cancellations")
    )
    writer = daily.writeStream.format("parquet").option("path", table_path).outputMode("append")
    return _start(changes, writer, checkpoint, once, state_partitions)


def _latest_snapshot(spark: SparkSession, root: str, before: int) -> str | None:
    """Folder of the newest `epoch=<k>` snapshot under `root` with k < before."""
    if not path_exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    epochs = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{EPOCH}=") and name[len(EPOCH) + 1:].isdigit():
            k = int(name[len(EPOCH) + 1:])
            if k < before and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/_SUCCESS")):
                epochs.append(k)
    return f"{root}/{EPOCH}={max(epochs)}" if epochs else None


def maintain_current_status(
    changes: DataFrame, change_table: str, current_root: str, checkpoint: str, once: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the current-status table per booking as changes stream in.

    Each micro-batch is an upsert (see `plans.changelog.apply_status_changes`):
    new changes are appended to the change table, touched bookings are
    recomputed from it, and the result is written as the snapshot
    `current_root/epoch=<id>`, built from the newest earlier snapshot. A
    replayed batch appends no change twice and rewrites its own snapshot, so
    the newest snapshot is always the status of every change seen.
    """
    spark = changes.sparkSession

    def write(batch: DataFrame, epoch_id: int) -> None:
        previous = _latest_snapshot(spark, current_root, epoch_id)
        apply_status_changes(
            spark, batch, change_table, previous or f"{current_root}/none", f"{current_root}/{EPOCH}={epoch_id}"
        )

    return _start(changes, changes.writeStream.foreachBatch(write), checkpoint, once, state_partitions)


def read_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete snapshot of a report or of the current-status table."""
    latest = _latest_snapshot(spark, root, 2**62)
    if latest is None:
        raise FileNotFoundError(f"no snapshot under {root}")
    return spark.read.parquet(latest)


# --- feed validation and loading ------------------------------------------

def validate_feed_stream(
    feed: DataFrame, output_root: str, checkpoint: str, once: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Validate feed rows as files land. Per batch: every checked row to
    `checked/`, valid bookings to `valid/`, one audit line per rejected row to
    `audit/`, each in the batch's own epoch folder."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        checked = validation.validate_bookings(batch, keep=["feed_row_id"]).persist()
        try:
            checked.write.mode("overwrite").parquet(f"{output_root}/checked/{EPOCH}={epoch_id}")
            checked.where(F.col("errors").isNull()).select("is_canceled", "lead_time", "total_nights").write.mode(
                "overwrite"
            ).parquet(f"{output_root}/valid/{EPOCH}={epoch_id}")
            checked.where(F.col("errors").isNotNull()).select(one_line("errors").alias("value")).write.mode(
                "overwrite"
            ).text(f"{output_root}/audit/{EPOCH}={epoch_id}")
        finally:
            checked.unpersist()

    return _start(feed, feed.writeStream.foreachBatch(write), checkpoint, once, state_partitions)


def ingest_feed_stream(
    feed: DataFrame, output_root: str, checkpoint: str, once: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Load each feed file line once. Per batch: keep the earliest copy of
    each (file_name, line_number), skip lines loaded by earlier batches,
    append valid lines to `bookings/` and quarantine rejected ones with their
    errors in `rejected/`, each in the batch's epoch folder. A replayed batch
    ignores its own earlier output when looking for loaded lines."""
    spark = feed.sparkSession
    loaded_paths = [f"{output_root}/bookings", f"{output_root}/rejected"]

    def loaded_lines(epoch_id: int) -> DataFrame | None:
        frames = [
            spark.read.parquet(path).where(F.col(EPOCH) != epoch_id).select(*feed_ops.LINE_KEY)
            for path in loaded_paths
            if path_exists(spark, path)
        ]
        if not frames:
            return None
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def write(batch: DataFrame, epoch_id: int) -> None:
        first = feed_ops.first_copy_per_line(batch)
        seen = loaded_lines(epoch_id)
        if seen is not None:
            # Only lines of files present in this batch can be repeats; the
            # batch's file names are a small set, so this filter is cheap.
            files = batch.select("file_name").distinct()
            seen = seen.join(files, "file_name", "left_semi")
            first = first.join(seen, list(feed_ops.LINE_KEY), "left_anti")
        lines = feed_ops.checked_feed_lines(first).select(
            *feed_ops.LINE_KEY, *[c for c in feed_ops.INGESTED_COLUMNS if c != "line_number"]
        ).persist()
        try:
            lines.where("valid").write.mode("overwrite").parquet(f"{output_root}/bookings/{EPOCH}={epoch_id}")
            lines.where("not valid").write.mode("overwrite").parquet(f"{output_root}/rejected/{EPOCH}={epoch_id}")
        finally:
            lines.unpersist()

    return _start(feed, feed.writeStream.foreachBatch(write), checkpoint, once, state_partitions)


def run_until_idle(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, surfacing its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
