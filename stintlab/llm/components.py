"""Connected components of a link table, by label propagation with shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintlab.session import checkpoint


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of `links` (a, b), itself included: node, component.

    Each round gives every node the smallest label among its neighbours and itself, then the label of
    that label, so chains shorten by halves.  Nodes and links stay in Spark; only the number
    of changed nodes reaches the driver.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = checkpoint(both)
    labels = checkpoint(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        step = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        far = labels.select(F.col("node").alias("next"), F.col("component").alias("far"))
        step = step.join(far, "next").select("node", "component", F.least("next", "far").alias("next"))
        step = checkpoint(step)
        labels = step.select("node", F.col("next").alias("component"))
        if step.where("next < component").isEmpty():
            return labels
