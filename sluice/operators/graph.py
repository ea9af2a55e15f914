"""Connected components of an undirected graph held as DataFrames.

Minimum-label propagation with pointer jumping: every node starts with its own id as label,
then repeatedly takes the smallest label among itself and its neighbours and the label of its
label. Labels only decrease, and the smallest id of a component reaches all of its nodes in a
number of rounds that grows with the logarithm of the component's diameter in practice. Each
round is a few joins and grouped minimums (combined map-side, so a node with millions of
neighbours is not one task's work); lineage is cut every round with a reliable checkpoint to
the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(id)`` and ``edges(src, dst)`` -> ``(id, component)`` where ``component`` is the
    smallest id of the node's component. Isolated nodes are their own component; edge ends that
    are not in ``nodes`` are added."""
    checkpoint_dir(nodes.sparkSession)
    both = (
        edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
        .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct()
    ).checkpoint()
    ids = nodes.select(F.col("id")).unionByName(both.select(F.col("a").alias("id"))).distinct()
    labels = ids.select("id", F.col("id").alias("component")).checkpoint()
    while True:  # ends by itself: labels only fall
        neighbour_min = (
            both.join(labels, both["b"] == labels["id"])
            .groupBy(both["a"].alias("id"))
            .agg(F.min("component").alias("_m"))
        )
        spread = labels.join(neighbour_min, "id", "left").select(
            "id", F.least(F.col("component"), F.coalesce(F.col("_m"), F.col("component"))).alias("component")
        )
        parent = spread.select(F.col("id").alias("_pid"), F.col("component").alias("_pc"))
        jumped = spread.join(parent, spread["component"] == parent["_pid"], "left").select(
            "id", F.least(F.col("component"), F.coalesce(F.col("_pc"), F.col("component"))).alias("component")
        ).checkpoint()
        changed = (
            jumped.alias("n").join(labels.alias("o"), "id")
            .where(F.col("n.component") != F.col("o.component"))
            .limit(1).count()
        )
        labels = jumped
        if changed == 0:
            return labels
