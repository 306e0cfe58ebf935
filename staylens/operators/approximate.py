"""Approximate distribution summaries that stay one pass at any scale.

Quantiles use Spark's mergeable quantile sketch (`percentile_approx`), whose
answer is always a value of the group; distinct counts use HyperLogLog++.
Both are partial aggregates, so a dominant group is summarised map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.text import normalise_code

# Sketch accuracy: relative rank error is 1 / accuracy (0.01% here).
QUANTILE_ACCURACY = 10_000


def quantiles_by(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: dict[str, float],
    cast: str,
    count_name: str = "n",
) -> DataFrame:
    """Exact non-null count plus approximate quantiles of `value` per key."""
    sketch = F.percentile_approx(F.col(value), list(probs.values()), QUANTILE_ACCURACY)
    grouped = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name), sketch.alias("__q")
    )
    return grouped.select(
        *keys,
        count_name,
        *[F.col("__q")[i].cast(cast).alias(name) for i, name in enumerate(probs)],
    )


def lead_time_quantiles(bookings: DataFrame) -> DataFrame:
    """Quartiles and 95th percentile of lead time per hotel."""
    probs = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    return quantiles_by(bookings, ["hotel_id"], "lead_time", probs, "int")


def adr_percentiles_by_month(bookings: DataFrame) -> DataFrame:
    """Median and 90th percentile daily rate of stays per hotel type and month."""
    stays = bookings.where(F.col("is_canceled") == 0)
    probs = {"p50_adr": 0.5, "p90_adr": 0.9}
    # Rows with a null rate still count in n; the sketch ignores nulls.
    sketch = F.percentile_approx(F.col("adr"), list(probs.values()), QUANTILE_ACCURACY)
    keys = ["hotel", "arrival_date_year", "arrival_date_month"]
    grouped = stays.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), sketch.alias("__q"))
    return grouped.select(
        *keys, "n", *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(probs)]
    )


def distinct_guests_by_country(bookings: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Exact bookings and estimated distinct guests per normalised country."""
    return bookings.groupBy(normalise_code("country").alias("country")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.approx_count_distinct("guest_id", rsd=relative_error).cast("double").alias("distinct_guests"),
    )


def heavy_agents(bookings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Agents holding at least `min_share` of all rows, with counts and shares.

    One pass over the agent column: counts per agent are partial-aggregated
    map-side, so they are exact and a dominant agent costs one row per task.
    The total (rows with or without an agent) is a scalar subquery counting
    rows, which reads no column data.
    """
    per_agent = bookings.groupBy("agent").agg(F.count(F.lit(1)).cast("double").alias("rows_estimate"))
    total = bookings.agg(F.count(F.lit(1))).scalar()
    return (
        per_agent.withColumn("share_estimate", F.col("rows_estimate") / total)
        .where(F.col("agent").isNotNull() & (F.col("share_estimate") >= min_share))
        .select("agent", "rows_estimate", "share_estimate")
    )
