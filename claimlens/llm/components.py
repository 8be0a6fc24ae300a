"""Groups of linked nodes, found without ever holding a group in one task.

``connected_components`` labels the nodes of a link table.
``components_by_keys`` does so when links are only known as "nodes that share
a key may be linked": it compares each key's nodes with one pivot at a time
and stops looking inside groups that are already connected, so a large group
of copies costs one comparison per member instead of one per pair.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.workspace import Workspace

# Rounds that compare each key's nodes with one pivot before all pairs that are still open are compared.
PIVOT_ROUNDS = 2


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """(node, component) for every node of an edge, the component being its smallest node.

    ``edges`` has columns a and b. Each round hangs the larger neighbours of a
    node, then the smaller ones, below the smallest neighbour; the number of
    edges never grows, and rounds grow with the logarithm of the longest path.
    """
    greatest, least = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = work.keep(edges.where("a <> b").select(greatest, least).distinct(), f"{name}-0")
    before, step = _fingerprint(edges), 0
    while before[0]:
        step += 1
        both = edges.union(edges.select("b", "a").toDF("a", "b"))
        root = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        far = both.where("b > a").join(root, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        far = far.where("a <> b").distinct()
        root = far.groupBy("a").agg(F.min("b").alias("root"))
        near = far.join(root, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        near = near.union(root.select("a", F.col("root").alias("b")))
        edges = work.keep(near.where("a <> b").distinct(), f"{name}-{step}")
        work.drop(f"{name}-{step - 1}")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.union(edges.select("b", "b").distinct())


def components_by_keys(
    keys: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    work: Workspace,
    name: str,
    may_link: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """(node, component) for the nodes linked with another one.

    ``keys`` has columns key and node; linked nodes share at least one key.
    ``verify`` takes distinct pairs (a, b) and returns those that are linked.
    With ``may_link``, keys has a third column, detail: nodes are only compared
    under a key where may_link holds for their details, and the nodes with the
    smallest details are the first pivots.
    """
    if may_link is None:
        keys = keys.withColumn("detail", F.lit(0))
    labels = None
    for turn in range(PIVOT_ROUNDS + 1):
        if labels is None:
            members = keys.withColumn("component", F.col("node"))
        else:
            members = keys.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
        members = members.select("key", "node", "detail", "component")
        spread = [F.min("component").alias("low"), F.max("component").alias("high")]
        other = [F.col(c).alias(f"other_{c}") for c in ("node", "detail", "component")]
        if turn < PIVOT_ROUNDS:
            first = [F.col("detail").alias("least")] if turn == 0 else []
            order = F.struct(*first, F.xxhash64("node", F.lit(turn)).alias("rank"), "node", "detail", "component")
            pivots = members.groupBy("key").agg(*spread, F.min(order).alias("pivot")).where("low < high")
            others = pivots.select("key", *[F.col(f"pivot.{c}").alias(f"other_{c}") for c in ("node", "detail", "component")])
            different = F.col("component") != F.col("other_component")
        else:
            open_keys = members.groupBy("key").agg(*spread).where("low < high").select("key")
            members = members.join(open_keys, "key")
            others = members.select("key", *other)
            different = F.col("component") < F.col("other_component")
        possible = may_link(F.col("detail"), F.col("other_detail")) if may_link else F.lit(True)
        pairs = members.join(others, (members["key"] == others["key"]) & different & possible)
        pairs = pairs.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))
        linked = work.keep(verify(pairs.distinct()).select("a", "b"), f"{name}-links-{turn}")
        if labels is not None:
            linked = linked.union(labels.select("node", "component").toDF("a", "b"))
        labels = connected_components(linked, work, f"{name}-turn-{turn}")
    return labels
