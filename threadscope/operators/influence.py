"""Standing of authors in the network of who replies to whom.

Each author passes 85 % of their standing on to the authors they reply to, in
proportion to the replies, and everyone gets the same base: PageRank on weighted
links.  Authors who never reply pass theirs to all alike, which scales every value
by one factor, so it is left to the final division by the sum.

The values only grow from step to step.  How much they grew in a block of steps
bounds what is still to come, and the steps end when that is within the tolerance
for every author.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.operators.threads import cut_lineage, replies

BLOCK = 8  # steps between two stored tables


def reply_network(nodes: DataFrame) -> DataFrame:
    """``(replier, author, n)``: replies from one author to another.  Replies to
    oneself and those from or to unknown or deleted accounts don't count."""
    known = lambda c: F.col(c).isNotNull() & (F.col(c) != "[deleted]")
    pairs = replies(nodes).filter(known("author") & known("parent_author") & (F.col("author") != F.col("parent_author")))
    return pairs.groupBy(F.col("author").alias("replier"), F.col("parent_author").alias("author")).agg(
        F.count(F.lit(1)).alias("n"))


def _step(values: DataFrame, shares: DataFrame, base: DataFrame) -> DataFrame:
    """Everyone's base of 1 plus what their repliers pass on."""
    passed = shares.join(values.withColumnRenamed("author", "replier"), "replier")
    return (passed.select("author", (F.col("share") * F.col("value")).alias("value")).unionByName(base)
            .groupBy("author").agg(F.sum("value").alias("value")))


def author_influence(nodes: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """``(author, influence, n_replies, n_repliers)`` for every author with a link.

    All influence adds up to 1; each value is within ``tolerance`` of its exact one,
    relative to it.  An empty network gives an empty result.
    """
    network = cut_lineage(reply_network(nodes))
    received = network.groupBy("author").agg(F.sum("n").alias("n_replies"), F.count(F.lit(1)).alias("n_repliers"))
    authors = network.select("author").union(network.select("replier")).distinct()
    # The steps pass on numbers, which take less room than names.
    names = cut_lineage(authors.select(F.col("author").alias("name"), F.monotonically_increasing_id().alias("author")))
    base = names.select("author", F.lit(1.0).alias("value"))
    sent = network.groupBy("replier").agg(F.sum("n").alias("sent"))
    numbered = lambda c: names.select(F.col("name").alias(c), F.col("author").alias(f"{c}_id"))
    shares = cut_lineage(
        network.join(sent, "replier").join(numbered("replier"), "replier").join(numbered("author"), "author")
        .select(F.col("replier_id").alias("replier"), F.col("author_id").alias("author"),
                (F.col("n") * damping / F.col("sent")).alias("share")))
    values, total = base, float(base.count())
    left = damping ** BLOCK / (1 - damping ** BLOCK)
    while True:
        for _ in range(BLOCK):
            values = _step(values, shares, base)
        values = cut_lineage(values)
        before, total = total, values.agg(F.sum("value")).first()[0] or 0.0
        # Every value is at least 1, so this bounds each relative error.
        if (total - before) * left <= tolerance:
            break
    return (values.join(names, "author").select(F.col("name").alias("author"), (F.col("value") / total).alias("influence"))
            .join(received, "author", "left")
            .select("author", "influence", F.coalesce("n_replies", F.lit(0)).alias("n_replies"),
                    F.coalesce("n_repliers", F.lit(0)).alias("n_repliers")))
