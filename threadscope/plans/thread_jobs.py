"""Reply-thread jobs over a folder of tables.

Every job places the comments in their reply trees first
(:func:`threadscope.operators.threads.thread_positions`); ``run_thread_positions``
also writes the positions as a Parquet table that later thread jobs can read
instead of recomputing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadscope.operators import threads as th
from threadscope.operators.influence import author_influence
from threadscope.plans.jobs import comments_of
from threadscope.session import fresh_output_dir


def _nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return th.thread_nodes(comments_of(spark, tables_dir))


def _positioned(spark: SparkSession, tables_dir: str, positions_dir: str | None) -> DataFrame:
    nodes = _nodes(spark, tables_dir)
    if positions_dir:
        pos = spark.read.parquet(positions_dir).select("name", "root", "depth")
        return nodes.join(pos, "name")
    return th.positioned_nodes(nodes)


def run_thread_positions(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Root and depth of every comment, written as a Parquet table."""
    path = out_dir or fresh_output_dir(spark, "thread_positions")
    th.thread_positions(_nodes(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("name", "link_id", "root", "depth")


def run_comments_per_root_by_subreddit(spark: SparkSession, tables_dir: str,
                                       positions_dir: str | None = None) -> DataFrame:
    """Mean tree size under each top-level comment, per subreddit."""
    return th.comments_per_root(_positioned(spark, tables_dir, positions_dir))


def run_score_by_depth(spark: SparkSession, tables_dir: str,
                       positions_dir: str | None = None) -> DataFrame:
    """Count and mean score per depth, overall and per subreddit."""
    positioned = _positioned(spark, tables_dir, positions_dir)
    return th.score_by_depth(comments_of(spark, tables_dir), positioned)


def run_depth_score_correlation(spark: SparkSession, tables_dir: str,
                                positions_dir: str | None = None) -> DataFrame:
    """Correlation of depth with mean score, overall and per subreddit."""
    from threadscope.operators.analyses import pearson
    points = run_score_by_depth(spark, tables_dir, positions_dir)
    return pearson(points, "depth", "avg_score")


def run_thread_subtree_sizes(spark: SparkSession, tables_dir: str,
                             positions_dir: str | None = None) -> DataFrame:
    """Size of the reply subtree under every placed comment."""
    return th.subtree_sizes(_positioned(spark, tables_dir, positions_dir))


def run_max_depth_by_subreddit(spark: SparkSession, tables_dir: str,
                               positions_dir: str | None = None) -> DataFrame:
    """Deepest comment, node and thread counts per subreddit."""
    return th.max_depth(_positioned(spark, tables_dir, positions_dir))


def run_reply_latency_by_subreddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from a comment to each direct reply, per subreddit."""
    return th.reply_latency(_nodes(spark, tables_dir))


def run_top_reply_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty author pairs with the most direct replies."""
    return th.top_reply_pairs(_nodes(spark, tables_dir))


def run_author_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors by their standing in the network of who replies to whom."""
    return author_influence(_nodes(spark, tables_dir))
