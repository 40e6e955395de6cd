"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.session import work_root


def _lowest(edges: DataFrame) -> DataFrame:
    """For every ``a`` the lowest node among itself and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a`` and ``b``), its lowest node reachable.

    Every round ties all higher neighbours of a node to its lowest one, then all
    lower neighbours likewise, until only stars are left; chains shrink by half
    or more each time. Minima are combined before the shuffle, so a node with very many
    neighbours is no bottleneck. Each round is written to the checkpoint folder.
    """
    work_root(edges.sparkSession)
    edges = edges.select("a", "b").filter("a <> b").distinct().checkpoint()
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        high = both.join(_lowest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        high = high.distinct()
        low = high.join(_lowest(high), "a")
        edges = (low.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b"))).filter("a <> b").distinct().checkpoint())
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))


def smallest_reachable(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component_id``: the smallest ``first_id`` among all ``nodes`` reachable over ``edges``.

    ``nodes`` has a row ``node, first_id`` for every node; nodes without edges keep their own id.
    """
    linked = connected_components(edges).select(F.col("node").alias("of"), "component")
    rooted = (nodes.join(linked, F.col("node") == F.col("of"), "left")
              .select("node", "first_id", F.coalesce("component", "node").alias("root")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(named, "root").select("node", "component_id")
