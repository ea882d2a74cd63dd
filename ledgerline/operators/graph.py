"""Connected components of a bipartite node-link graph, by distributed min-label propagation.

Nodes (record keys) are linked through shared link values (a customer id, an e-mail, a phone).
Every node starts labelled with itself; each round sends the smallest label of every link's nodes
back to all of them, and a pointer-jumping step (label of the label) shortens long chains. Rounds
repeat until no label changes, so components are complete however large they are. A link value of a single
node links nothing, so only shared ones, and the nodes that have them, take part in the rounds.

Scale notes: every step is an equi-join or a min-aggregation. Min combines map-side, so a link
shared by a third of all nodes still ships one partial minimum per partition. The join of edges
to that link's label is skewed towards the hot link; the labels are stored first, so that adaptive
execution can split the skewed partition of the edge side (it splits no join above an aggregate). Each round's labels are
checkpointed to the cluster's checkpoint folder, which cuts the growing lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.store import checkpoint_root


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): component is the smallest node id of the node's connected component.

    ``nodes`` has a ``node`` column; ``edges`` has ``node`` and ``link`` columns. Nodes without
    edges form components of their own.
    """
    checkpoint_root(spark)
    edges = edges.select("node", "link").distinct()
    shared = edges.groupBy("link").agg(F.count("*").alias("nodes")).filter(F.col("nodes") > 1).select("link")
    edges = edges.join(shared, "link", "left_semi").select("node", "link").checkpoint()
    linked = edges.select("node").distinct()
    everyone = nodes.select("node").distinct()
    labels = linked.withColumn("label", F.col("node")).checkpoint()
    while True:
        per_link = edges.join(labels, "node").groupBy("link").agg(F.min("label").alias("link_label")).checkpoint()
        per_node = edges.join(per_link, "link").groupBy("node").agg(F.min("link_label").alias("reached"))
        step = labels.join(per_node, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("reached"), F.col("label"))).alias("label")
        )
        jumped = (
            step.alias("a")
            .join(step.alias("b"), F.col("a.label") == F.col("b.node"), "left")
            .select(F.col("a.node").alias("node"), F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"))
            .checkpoint()
        )
        changed = (
            jumped.alias("n").join(labels.alias("o"), "node").filter(F.col("n.label") != F.col("o.label")).limit(1).count()
        )
        labels = jumped
        if changed == 0:
            found = everyone.join(labels, "node", "left")
            return found.select("node", F.coalesce("label", "node").alias("component"))
