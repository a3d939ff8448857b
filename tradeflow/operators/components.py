"""Connected components over links and over shared groups.

:func:`link_components` alternates two rewrites of the link set, "large star"
and "small star": every node's greater neighbours, then its lesser ones, are
linked to the least node in reach. The links shrink to one star per component
in a number of rounds that grows with the logarithm of its size, whatever its
shape. No pairs are made, and a node with many links is split by adaptive
skew-join handling, because the null-safe join gives both sides an exchange.

Each round is written to the shared checkpoint folder, which keeps the plan
short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lineage import stored


def _with_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """``(a, b, m)``: each link with the least node known for its ``a``."""
    return links.join(least.withColumnRenamed("a", "of"), F.col("a").eqNullSafe(F.col("of"))).select("a", "b", "m")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    greater = _with_least(both, least).where("b > a")
    return greater.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    lesser = _with_least(links, least).where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return lesser.unionAll(least.select("a", F.col("m").alias("b"))).distinct()


def link_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)`` except each
    component's least node, which names the component. Links are undirected;
    nulls and links of a node to itself are ignored."""
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        links = stored(_small_star(_large_star(links)))


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, group: str) -> DataFrame:
    """``(node, component)`` for every row of ``nodes`` (a one-column frame of
    distinct node ids), where nodes are linked when they share a group.
    ``edges`` holds ``(node, group)`` pairs. ``component`` is the least node id
    of the node's connected component. Within a group every node is linked to
    the group's least node only.
    """
    edges = stored(edges.select(F.col(node).alias("a"), F.col(group).alias("g")).distinct())
    least = edges.groupBy(F.col("g").alias("of")).agg(F.min("a").alias("b"))
    named = link_components(edges.join(least, F.col("g").eqNullSafe(F.col("of"))).select("a", "b"))
    return nodes.join(named, F.col(node).eqNullSafe(F.col("node")), "left").select(
        nodes[node], F.coalesce("component", nodes[node]).alias("component")
    )
