"""Connected components of a link table, computed by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a, b``); ``component`` is the smallest node reachable.

    Each round hooks every node to its smallest neighbour, follows those hooks to their roots and replaces
    the links by links between roots, so that their number falls quickly.  All tables stay distributed.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = stored(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node")), "labels")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parent = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "hooks")
        while True:
            up = parent.select(F.col("node").alias("root"), F.col("root").alias("next"))
            jumped = stored(parent.join(up, "root").select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), "hooks")
            parent = jumped.select("node", "root")
            if jumped.where("moved").isEmpty():
                break
        labels = stored(
            labels.join(parent.withColumnRenamed("node", "component"), "component", "left").select("node", F.coalesce("root", "component").alias("component")), "labels"
        )
        root_a, root_b = (parent.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab")
        links = stored(
            links.join(root_a, "a").join(root_b, "b").select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).where("a <> b").distinct(), "links"
        )
    return labels
