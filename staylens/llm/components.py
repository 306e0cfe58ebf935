"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); a component is named by its smallest node.

    Each pass gives every node the smallest label among its neighbours', then
    follows that label one step further, so labels travel distances that
    double. Passes end when no label changes. Labels are checkpointed to the
    shared folder; only whether any changed reaches the driver. No edges give
    no rows.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.col("a"), F.min("b")).alias("component")
    ).checkpoint()
    while True:
        spread = (
            both.join(labels, both.b == labels.node)
            .groupBy("a").agg(F.min("component").alias("nearby"))
            .join(labels, F.col("a") == F.col("node"))
            .select("node", F.col("component").alias("before"), F.least("component", "nearby").alias("component"))
        ).checkpoint()
        onward = spread.select(F.col("node").alias("component"), F.col("component").alias("further"))
        new = spread.join(onward, "component").select("node", "before", F.least("component", "further").alias("component")).checkpoint()
        labels = new.select("node", "component")
        if new.where("component <> before").isEmpty():
            return labels
