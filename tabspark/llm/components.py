"""Connected components of a large graph, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm.staging import Staged


def components(staged: Staged, links: DataFrame, name: str) -> DataFrame:
    """(node, label) of every node of ``links`` (a, b); the label is the least node that it reaches.

    Each step takes the least label among the neighbours and then follows labels
    to their own labels, so paths halve and the steps grow with the logarithm of the longest one.
    """
    both = staged.write(links.select("a", "b").union(links.select("b", "a")).distinct(), f"{name}-links")
    labels = staged.write(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), f"{name}-0")
    step = 0
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node"))
                .agg(F.min("label").alias("near")))
        least = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("least"))
        ahead = labels.select(F.col("node").alias("least"), F.col("label").alias("ahead"))
        step += 1
        moved = staged.write(least.join(ahead, "least").select("node", F.least("least", "ahead").alias("label"),
                                                               (F.least("least", "ahead") < F.col("label")).alias("moved")),
                             f"{name}-{step}")
        labels = moved.select("node", "label")
        if moved.where("moved").isEmpty():
            return labels
