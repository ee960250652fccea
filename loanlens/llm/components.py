"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for all nodes in ``links``.

    ``links`` has columns ``a`` and ``b``.  Each round takes the smallest label
    among the neighbours and then the label of that label, so long chains
    shorten quickly.  Labels and links stay distributed.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    labels = stored(labels.withColumn("component", F.least("node", "component")), "labels")
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near")))
        lowered = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        roots = labels.select(F.col("node").alias("root"), F.col("component").alias("beyond"))
        jumped = stored(lowered.join(roots, lowered.component == roots.root, "left").select(
            "node", "before", F.least("component", "beyond").alias("component")), "labels")
        labels = jumped.select("node", "component")
        if jumped.where("component != before").isEmpty():
            return labels
