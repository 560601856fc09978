"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with ``least``, the smallest of a and its neighbours."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node each node of the edges ``a``, ``b`` is connected to.

    Large and small stars take turns: first every larger neighbour of a node is
    tied to the node's smallest neighbour, then every smaller one is. Each turn
    keeps the components and brings them closer to one star each. Rounds grow
    with the logarithm of the graph's diameter. The least neighbour is found
    by a combining aggregate, so a node with very many edges doesn't land in
    one task. Self-loops, null ends and repeated edges are ignored.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = edges.checkpoint(), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _least_neighbour(large)
        edges = small.select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .unionByName(small.select("a", F.col("least").alias("b"))).where("a <> b").distinct().checkpoint()
        # a star has one edge for each node but its centre; the checksum tells whether anything moved
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
