"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cohortlab.session import cut_lineage


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge to its root, and roots have none."""
    ends = edges.select(F.expr("stack(2, u, 1, 0, v, 0, 1) AS (node, up, down)"))
    counts = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return counts.where("up + down > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (u, v); root is the component's smallest node.

    Alternates two steps until the edges form stars: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    Each step is one aggregation and one join, so no neighbour list is ever
    gathered, and edges never leave the executors. Self-loops and repeated
    edges are allowed; an empty table gives an empty result.
    """
    stars = cut_lineage(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                        .distinct())
    while not _are_stars(stars):
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.expr("stack(2, v, m, u, m) AS (u, v)"))
        stars = cut_lineage(small.where("u <> v").distinct())
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
