"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it can reach.

    Returns ``(node, component)`` for the nodes that have an edge to another.
    Every round points each node's neighbours at the smallest of them, first
    the larger ones, then the smaller ones, until all edges lead to the
    components' smallest nodes.  Rounds grow with the logarithm of the number of
    nodes, and no round has more edges than there were.
    """
    stars = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a != b").distinct())
    before = None
    while True:
        # Larger neighbours of each node move to its smallest neighbour.
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Then the node itself and its smaller neighbours do.
        larger = larger.distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        joined = larger.join(smallest, "a")
        smaller = (joined.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .unionByName(smallest.select("a", F.col("m").alias("b"))))
        stars = cut_lineage(smaller.distinct())
        # A round that leaves the edges as they were has found the components.
        state = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
