"""Iterative outlier trimming of daily rates, per hotel.

Each pass removes the values more than `k` sample deviations from the mean
of the values still kept, until no pass removes anything. Every row carries
the pass that removed it, so all state stays in the distributed table; only
whether a pass removed anything comes back to the driver. No hotel's values
are ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _moments(kept: DataFrame) -> DataFrame:
    """Per hotel the mean `m` and sample deviation `s` of (hotel_id, v, w) rows.

    Sums run over distances from the hotel's smallest value, so a hotel with
    one rate has exactly that mean and no deviation.
    """
    lowest = kept.groupBy(F.col("hotel_id").alias("of")).agg(F.min("v").alias("low"))
    return (
        kept.join(lowest, F.col("hotel_id").eqNullSafe(F.col("of")))
        .groupBy("hotel_id", "low")
        .agg(F.expr("sum(w) AS n"), F.expr("sum(w * (v - low)) AS s1"), F.expr("sum(w * (v - low) * (v - low)) AS s2"))
        .selectExpr(
            "hotel_id AS hotel", "n", "low + s1 / n AS m",
            "CASE WHEN n > 1 THEN sqrt(greatest(0D, (s2 - s1 * s1 / n) / (n - 1))) END AS s",
        )
    )


def trim_outliers(
    values: DataFrame, key: str = "hotel_id", value: str = "adr", k: float = 3.0, min_values: int = 3,
) -> DataFrame:
    """Per key: kept and removed counts, passes that removed something, and
    the mean and sample deviation of the kept values.

    `values` holds (key, value) rows. They are first reduced to distinct
    (key, value, count) rows, so every pass aggregates weighted moments over
    a table whose size is bounded by the number of distinct rates, not by the
    number of bookings. A key is done after a pass that removes nothing or
    when fewer than `min_values` remain; passes end when every key is done,
    as each removes at least one value. The table is checkpointed to the
    shared checkpoint folder after each pass.
    """
    rows = (
        values.select(F.col(key).cast("bigint").alias("hotel_id"), F.col(value).cast("double").alias("v"))
        .groupBy("hotel_id", "v")
        .agg(F.count(F.lit(1)).alias("w"), F.lit(None).cast("int").alias("removed_in"))
        .checkpoint()
    )
    number = 1
    while True:
        moments = _moments(rows.where("removed_in IS NULL"))
        rows = rows.join(moments, F.col("hotel_id").eqNullSafe(F.col("hotel")), "left").selectExpr(
            "hotel_id", "v", "w",
            f"CASE WHEN removed_in IS NULL AND n >= {min_values} AND abs(v - m) > {float(k)!r}D * s"
            f" THEN {number} ELSE removed_in END AS removed_in",
        ).checkpoint()
        if rows.where(F.col("removed_in") == number).isEmpty():
            break
        number += 1
    counts = rows.groupBy("hotel_id").agg(
        F.expr("sum(CASE WHEN removed_in IS NULL THEN w ELSE 0 END) AS kept"),
        F.expr("sum(CASE WHEN removed_in IS NULL THEN 0 ELSE w END) AS removed"),
        F.expr("coalesce(max(removed_in), 0) AS iterations"),
    )
    final = _moments(rows.where("removed_in IS NULL"))
    return counts.join(final, F.col("hotel_id").eqNullSafe(F.col("hotel")), "left").select(
        F.col("hotel_id").alias(key), "kept", "removed", "iterations",
        F.col("m").alias("mean_adr"), F.col("s").alias("sd_adr"),
    )
