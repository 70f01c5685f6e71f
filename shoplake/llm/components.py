"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for the ends of ``edges`` (``a, b``).

    Every node takes the smallest label among its neighbours, then the label of
    that label, until nothing changes. A node of many edges is no burden: its
    neighbours' labels are reduced in each task before the shuffle.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
        "node", F.least("node", "low").alias("component")).checkpoint()
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("low")))
        lower = labels.join(near, "node").select("node", "component", F.least("component", "low").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("component").alias("lowest"))
        moved = lower.join(jump, "low").select("node", "component", "lowest").checkpoint()
        labels = moved.select("node", F.col("lowest").alias("component"))
        if moved.where("component != lowest").isEmpty():
            return labels
