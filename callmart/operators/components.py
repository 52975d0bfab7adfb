"""Connected components of a node-key graph, by iterated minimum labels.

Nodes are linked when they share a key.  A key is never expanded into all
pairs of its nodes: its members are dealt to up to ``SHARES`` groups, each group
points at its smallest member, and those point at the key's smallest member.
So a key costs one arc per node, not a square, and no task has to handle more
than a small share of a key that a third of all nodes hold.  Each round hands the smallest label along the arcs, then lets every
node jump to its label's label (pointer jumping), which shortens long chains.
Labels only decrease and always name a node of the same component, so at the
fixpoint every node carries its component's smallest node id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmart.session import reliable_checkpoint

SHARES = 256  # parts that the nodes of one key, or of one component, are dealt to


def _share(node: str) -> Column:
    return F.pmod(F.hash(node), F.lit(SHARES))


def _arcs(edges: DataFrame, node: str, keys: list[str]) -> DataFrame:
    """``(_s, _d)``: each node to the smallest of its share of a key, and those to the key's smallest."""
    dealt = edges.select(node, *keys, _share(node).alias("_share")).where(F.col(node).isNotNull()) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    centres = dealt.groupBy(*keys, "_share").agg(F.min(node).alias("_d")).persist(StorageLevel.MEMORY_AND_DISK)
    anchors = centres.groupBy(*keys).agg(F.min("_d").alias("_anchor"))
    inner = dealt.join(centres.hint("merge"), [*keys, "_share"]).select(F.col(node).alias("_s"), "_d")
    outer = centres.join(anchors.hint("merge"), keys).select(F.col("_d").alias("_s"), F.col("_anchor").alias("_d"))
    arcs = reliable_checkpoint(inner.unionByName(outer).where(F.col("_s") != F.col("_d")).distinct())
    dealt.unpersist()
    centres.unpersist()
    return arcs


def _labels_of_labels(step: DataFrame, node: str) -> DataFrame:
    """``(_l, _share, _pl)``: the label that each label in use has itself, once per share of its nodes."""
    used = step.select("_l", _share(node).alias("_share")).distinct()
    return used.join(step.select(F.col(node).alias("_l"), F.col("_l").alias("_pl")).hint("merge"), "_l")


def connected_components(nodes: DataFrame, edges: DataFrame, node: str,
                         key_cols: Sequence[str], label: str = "component") -> DataFrame:
    """``(node, label)`` for every node of ``nodes``; ``edges`` holds ``(node, *key_cols)``.

    Every node named in ``edges`` must also be in ``nodes``.  A node with no
    edge is its own component.  Labels travel along the arcs in both directions,
    followed by a pointer jump, until no label changes; the number of rounds
    grows with the logarithm of the longest chain in practice.  Each round's
    labels are checkpointed, which cuts the lineage of the loop.

    Both sides of every join grow with the graph, so all are merge joins: a side
    that looks small when compressed would otherwise pass through the driver.
    """
    star = _arcs(edges, node, list(key_cols))
    arcs = star.unionByName(star.select(F.col("_d").alias("_s"), F.col("_s").alias("_d")))
    nearest = star.groupBy(F.col("_s").alias(node)).agg(F.min("_d").alias("_n"))
    labels = reliable_checkpoint(
        nodes.select(node).distinct().join(nearest.hint("merge"), node, "left")
        .select(node, F.least(F.col(node), F.coalesce("_n", F.col(node))).alias("_l")))
    while True:
        offered = arcs.join(labels.select(F.col(node).alias("_s"), "_l").hint("merge"), "_s", "inner") \
            .groupBy(F.col("_d").alias(node)).agg(F.min("_l").alias("_offer"))
        step = labels.join(offered.hint("merge"), node, "left").select(
            node, F.col("_l").alias("_old"), F.least("_l", F.coalesce("_offer", "_l")).alias("_l")
        ).persist(StorageLevel.MEMORY_AND_DISK)
        jumped = reliable_checkpoint(
            step.withColumn("_share", _share(node)).join(_labels_of_labels(step, node).hint("merge"), ["_l", "_share"], "left")
            .select(node, "_old", F.least("_l", F.coalesce("_pl", "_l")).alias("_l")))
        step.unpersist()
        changed = jumped.where(F.col("_l") != F.col("_old")).limit(1).count()
        labels = jumped.select(node, "_l")
        if changed == 0:
            return labels.withColumnRenamed("_l", label)
