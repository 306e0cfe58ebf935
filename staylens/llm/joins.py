"""Joins against tables that are usually small but have no fixed bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(table: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """`table` with a broadcast hint if it is small, else as it is.

    Its rows are counted, so pass a checkpointed or written table of narrow
    rows. Beyond the bound Spark shuffles both sides of the join instead.
    """
    return F.broadcast(table) if table.count() <= max_rows else table
