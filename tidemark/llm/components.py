"""Connected components of a graph too large for one machine, by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.sources.staging import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is tied to the least node around it instead."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every smaller neighbour of a node, and the node itself, is tied to the least of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v")
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    tied = down.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return tied.union(least.select("u", F.col("m").alias("v")))


def _all_stars(edges: DataFrame) -> bool:
    """Whether no node (u) is tied to two smaller ones (v), or to one that is tied further down."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("tied"), F.lit(0).alias("center")).union(edges.select("v", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("tied").alias("tied"), F.max("center").alias("center")).where("tied + center > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the edges (u, v): the least node it can reach.

    Loops (u = v), repeated edges and edges in either direction are welcome; edges with a
    null end are left out.  Both steps keep the components and pull nodes towards their
    least member; they end when every component is a star, at once if it was one already.
    """
    known = edges.where("u IS NOT NULL AND v IS NOT NULL")
    edges = staged(known.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    nodes = edges.select(F.col("u").alias("node")).union(edges.select("v"))
    stars = edges.where("u != v")
    while not _all_stars(stars):
        stars = staged(_small_star(_large_star(stars).distinct()).distinct())
    return (nodes.distinct().join(stars.select(F.col("u").alias("node"), F.col("v").alias("m")), "node", "left")
            .select("node", F.coalesce("m", "node").alias("component")))
