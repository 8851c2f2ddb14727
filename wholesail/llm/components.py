"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wholesail.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links`` (long columns ``a``
    and ``b``); a component is named by its smallest node.

    Each round hooks every node to the smallest label around it, then follows
    labels of labels. Rounds grow with the logarithm of the longest chain,
    sums are taken before each shuffle, and nothing but one number per round
    reaches the driver. An empty table gives an empty table.
    """
    edges = stored(
        links.select("a", "b").union(links.select("b", "a")).distinct(), "component-links"
    )
    labels = edges.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("label")
    )
    while True:
        labels = stored(labels, "component-labels")
        around = (
            edges.join(labels, edges.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("near"))
        )
        hooked = labels.join(around, "node").select(
            "node", "label", F.least("label", "near").alias("near")
        )
        of_label = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        moved = stored(
            hooked.join(of_label, "near").select(
                "node", F.least("near", "far").alias("label"), (F.least("near", "far") < F.col("label")).alias("moved")
            ),
            "component-round",
        )
        labels = moved.select("node", "label")
        if moved.filter("moved").isEmpty():
            return labels.withColumnRenamed("label", "component")
