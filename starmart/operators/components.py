"""Connected components of a link table, without gathering any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import freeze


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in `links` (a, b); the component is its smallest node.

    Each round links every node's neighbours to the smallest of them, first the larger
    neighbours and then the smaller ones, until only stars around the smallest nodes are left.  The number
    of rounds grows with the logarithm of the longest path.
    """
    edges = freeze(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a")
        smaller = smaller.select("a", F.col("low").alias("b")).union(
            smaller.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
        after = freeze(smaller.filter("a <> b").distinct(), "links")
        # Done when every node has one neighbour below it, and that one has none.
        tops = after.groupBy("a").agg(F.count("*").alias("n"))
        unfinished = tops.filter("n > 1").select("a").union(
            after.select(F.col("b").alias("a")).join(after.select("a"), "a", "left_semi"))
        edges = after
        if unfinished.isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
