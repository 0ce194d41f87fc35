"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.plans.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for each node of ``edges (a long, b long)``; the root is the smallest node reachable.

    Alternates two steps until no edge changes: each node's larger neighbours
    are tied to its smallest neighbour, then each node's smaller neighbours
    are. Both only need the minimum of each neighbourhood, so a node with very
    many edges is folded before the shuffle, and the graph ends as stars
    around the roots after a logarithmic number of rounds.
    """
    pairs = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    pairs, before = materialize(pairs, "links"), None
    while True:
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
        pairs = materialize(small.select(F.col("e.v").alias("u"), F.col("e.m").alias("v")).where("u > v").distinct(), "links")
        after = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    roots = pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(pairs.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def smallest_reachable(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, root, component_id`` for ``nodes (node long, least_id)``: the smallest node and ``least_id`` that ``edges`` reach.

    Nodes without edges are components of their own.
    """
    roots = connected_components(edges).withColumnRenamed("node", "linked")
    grouped = nodes.join(roots, F.col("node") == F.col("linked"), "left").select(
        "node", "least_id", F.coalesce("root", "node").alias("root")
    )
    grouped = materialize(grouped, "groups")
    least = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return grouped.join(least, "root").select("node", "root", "component_id")
