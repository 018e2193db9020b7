"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.runtime import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b: long), the smallest node that it reaches: node, root.

    Every round hangs each node's neighbours, and the node, under the smallest of them. Links
    to a node's smaller neighbours and to its larger ones are treated in turn, so that
    a chain of n links takes a number of rounds that grows with log n, and no list of a node's
    neighbours is ever gathered. Each round is written to the shared checkpoint folder.
    """
    edges = stored(both_ways(links.where("a <> b").select("a", "b")).distinct(), "links")
    while True:
        # Larger neighbours go under the smallest one.
        low = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        hung = edges.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Then smaller neighbours, and the node itself.
        low = hung.groupBy("a").agg(F.min("b").alias("m"))
        small = hung.join(low, "a")
        new = small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(low.select("a", F.col("m").alias("b")))
        done = stored(new.where("a <> b").distinct(), "links")
        # A forest of stars: no node has two parents, and no parent has one.
        parents = done.groupBy("a").agg(F.count("*").alias("n"))
        tangled = parents.where("n > 1").limit(1).count() or done.join(done.select(F.col("a").alias("b")), "b", "left_semi").limit(1).count()
        if not tangled:
            roots = done.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(done.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        edges = both_ways(done)


def both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
