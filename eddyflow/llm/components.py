"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (``a``, ``b``) with the smallest node it is connected to.

    Returns ``node``, ``component``.  In each round a node takes the smallest
    label among its neighbours and then that label's own label, so the rounds
    grow with the logarithm of the longest path.  Only a count of changes
    reaches the driver.  No edges give no rows.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select(
        "node", F.least("node", "m").alias("component")
    ).checkpoint()
    while True:
        near = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("c")
        )
        jump = labels.select(F.col("node").alias("c"), F.col("component").alias("next"))
        new = lower.join(jump, "c").select("node", "old", F.least("c", "next").alias("component")).checkpoint()
        if new.where("old <> component").isEmpty():
            return new.drop("old")
        labels = new.drop("old")
