"""Reply trees that are kept up to date as comments arrive.

The stored forest has two parts.  Comments with a place in a tree never change, so
each batch only adds to them.  Comments whose chain of parents ends at a comment that
hasn't arrived are kept with that comment's name and their distance to it; these few
are written anew with each batch.  A batch is placed among its own comments and the
stored ones it touches, then the waiting comments that it completes are placed.

Below the forest's folder: ``placed/batch=N`` and ``open/batch=N``.  A batch counts
once its ``open`` part is complete, so a stopped one is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.operators.threads import CHAIN, cut_lineage, follow_chains, follow_once, reply_links
from threadscope.sources.storage import is_complete, list_dirs

FOREST = "name string, next string, steps bigint, root string, depth bigint, link_id string"
COLUMNS = [*CHAIN, "link_id"]


def _stored(spark: SparkSession, folder: str) -> tuple[int, DataFrame, DataFrame]:
    """Number of the last batch, the placed comments and the open ones."""
    done = [int(n.split("=")[1]) for n in list_dirs(spark, f"{folder}/open") if is_complete(spark, f"{folder}/open/{n}")]
    last = max(done, default=0)
    if not last:
        none = spark.createDataFrame([], FOREST)
        return 0, none, none
    placed = spark.read.schema(FOREST).parquet(*[f"{folder}/placed/batch={n}" for n in range(1, last + 1)])
    return last, placed, spark.read.schema(FOREST).parquet(f"{folder}/open/batch={last}")


def add_comments(spark: SparkSession, comments: DataFrame, folder: str) -> int:
    """Place new comments in the forest and return the number of its last batch.

    Comments that the forest has already are passed over; if all are, nothing is
    written.  Stored comments are read, but only those that the batch names are
    shuffled, if Spark finds the batch small enough to send it to them.
    """
    last, placed, waiting = _stored(spark, folder)
    nodes = comments.filter("name is not null").groupBy("name").agg(
        F.min("parent_id").alias("parent_id"), F.min("link_id").alias("link_id"))
    links = cut_lineage(reply_links(nodes))
    named = links.select("name").union(links.select("next")).distinct()
    touched = cut_lineage(placed.unionByName(waiting).join(named, "name", "left_semi").select(*CHAIN))
    new = links.join(touched.select("name"), "name", "left_anti")
    if new.isEmpty():
        return last
    solved = cut_lineage(follow_chains(follow_once(new, touched).select(*COLUMNS)).select(*COLUMNS))
    now = solved.unionByName(follow_once(waiting, solved).select(*COLUMNS)) if last else solved
    has_place = F.col("depth").isNotNull()
    now.filter(has_place).write.mode("overwrite").parquet(f"{folder}/placed/batch={last + 1}")
    now.filter(~has_place).write.mode("overwrite").parquet(f"{folder}/open/batch={last + 1}")
    return last + 1


def read_positions(spark: SparkSession, folder: str) -> DataFrame:
    """``(name, link_id, root, depth)`` of every comment that has arrived."""
    _, placed, waiting = _stored(spark, folder)
    return placed.unionByName(waiting).select("name", "link_id", "root", "depth")
