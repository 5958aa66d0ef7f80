"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.llm.tables import written


def print_of(edges: DataFrame) -> tuple:
    """Number and hash sums of distinct links; equal for equal sets of links."""
    return tuple(edges.agg(F.count("a"), *[
        F.sum(F.xxhash64(F.lit(seed), "a", "b").cast("decimal(38,0)")) for seed in (1, 2)]).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named
    after its smallest node.

    Each round first links the larger neighbours of every node to its smallest
    neighbour, then the smaller ones, until every component is a star around its
    smallest node.  Nothing but the number of changed links reaches the driver.
    """
    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    current = written(current, "component_links")
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.filter("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = (joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(joined.select("a", F.col("m").alias("b"))).filter("a != b").distinct())
        following = written(small, "component_links")
        before, after = print_of(current), print_of(following)
        current = following
        if before == after:
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select("b", F.col("b")).distinct())
