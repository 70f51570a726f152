"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gannet.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it can reach: node, label.

    Each round takes the smallest label among the neighbours and then the
    label of that label, so the distance covered about doubles every round.
    Labels are written after each round; nothing is gathered on the driver.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near")))
        stepped = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("label").alias("was"), F.least("label", "near").alias("label"))
        target = labels.select(F.col("node").alias("_node"), F.col("label").alias("_label"))
        moved = stored(stepped.join(target, stepped["label"] == target["_node"]).select(
            "node", F.least("label", "_label").alias("label"), "was"), "labels")
        labels = moved.select("node", "label")
        if moved.where("label < was").isEmpty():
            return labels
