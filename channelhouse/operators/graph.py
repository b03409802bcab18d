"""Connected components of a bipartite graph, by label propagation.

Nodes (say channels) are linked through shared links (say authors).  Each
node starts labelled with its own id; every round, a link takes the least
label of its nodes and a node the least label of its links, then follows its
label's own label (pointer jumping) so long chains collapse in few rounds.
Rounds end when no label changes.  Each round is two grouped minimums and
two joins; labels are checkpointed every round so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges(node, link)`` -> ``(node, component)``, component = least node id."""
    edges = edges.select("node", "link").distinct().checkpoint()
    labels = edges.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        link_min = edges.join(labels, "node").groupBy("link").agg(F.min("label").alias("label"))
        node_min = edges.join(link_min, "link").groupBy("node").agg(F.min("label").alias("via"))
        step = labels.join(node_min, "node", "left").select(
            "node", F.least("label", F.coalesce("via", "label")).alias("label")
        )
        jumped = step.join(
            step.select(F.col("node").alias("label"), F.col("label").alias("up")), "label", "left"
        ).select("node", F.least("label", F.coalesce("up", "label")).alias("label"))
        new = jumped.checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").filter(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = new
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
