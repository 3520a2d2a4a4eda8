"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import discard, materialize


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has either a single link to a smaller node or none."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up")), F.struct(F.col("v").alias("node"), F.lit(0).alias("up")))).alias("e"))
    nodes = ends.groupBy("e.node").agg(F.sum("e.up").alias("up"), F.min("e.up").alias("least"))
    return nodes.where("up > 1 or up > 0 and least = 0").isEmpty()


def connected_components(links: DataFrame, low: str = "a", high: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``links``; the component is its
    smallest node.

    Each turn links the larger neighbours of every node to the smallest node
    around it, then does the same with the smaller neighbours, until all links
    lead to a smallest node. Nodes with many links are only aggregated and joined, never
    gathered, and every turn is written to the shared checkpoint folder.
    Nulls and links of a node to itself are ignored; an empty table gives none.
    """
    edges = links.select(F.greatest(low, high).alias("u"), F.least(low, high).alias("v"))
    edges = materialize(edges.where("u > v").distinct(), "component-links")
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = large.where("u > v")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(least, "u")
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v")
            .where("u > v")
            .distinct()
        )
        before, edges = edges, materialize(small, "component-links")
        discard(before)
    tops = edges.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(tops)
