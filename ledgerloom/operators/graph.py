"""Connected components of an edge list, by alternating star contractions.

Two steps repeat until the edges form stars around the smallest node of each
component (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014). The large-star step links every larger neighbour of a node to the
smallest node near it; the small-star step does the same for the smaller
neighbours. Few rounds are needed, also on long chains, and the loop ends only
when every node hangs on exactly one root.

Per-node minima are aggregations, combined before the shuffle. A node with very
many neighbours is a skewed join key, which adaptive execution splits. Each
round's edges are written to the shared folder to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node to the smallest neighbour of its smaller end."""
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    nearest = both.groupBy(F.col("node").alias("root")).agg(F.least(F.min("root"), F.first("node")).alias("best"))
    return links.join(nearest, "root").select("node", F.col("best").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    nearest = links.groupBy("node").agg(F.min("root").alias("best"))
    moved = links.join(nearest, "node").where("root != best").select(F.col("root").alias("node"), F.col("best").alias("root"))
    return nearest.select("node", F.col("best").alias("root")).unionByName(moved).distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has one root and no root hangs on another node."""
    ends = links.select(F.col("node").alias("end"), F.lit(1).alias("as_node"), F.lit(0).alias("as_root")).unionByName(
        links.select(F.col("root").alias("end"), F.lit(0).alias("as_node"), F.lit(1).alias("as_root"))
    )
    mixed = ends.groupBy("end").agg((F.sum("as_node") + F.max("as_root")).alias("roles")).where("roles > 1")
    return mixed.isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) with component the smallest node id of the node's component.

    Edges with a null end and edges from a node to itself link nothing and are left out.
    """
    links = edges.where(F.col(src) != F.col(dst)).select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root"))
    stars = materialize(links.distinct(), "links")
    while not _all_stars(stars):
        stars = materialize(_small_star(_large_star(stars)), "links")
    roots = stars.select(F.col("root").alias("node"), "root").distinct()
    return stars.unionByName(roots).select("node", F.col("root").alias("component"))
