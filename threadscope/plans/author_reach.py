"""How many people a subreddit reached, for any span of months.

Each load of comments stores one small summary of its authors per subreddit and
month (a HyperLogLog sketch of at most 16 KB).  Spans are answered by merging
summaries; the comments aren't read again.  Merging counts nobody twice, so late
comments and repeated loads do no harm, and stored summaries are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.operators.analyses import utc_date
from threadscope.operators.grouping import require_columns
from threadscope.plans.jobs import comments_of
from threadscope.session import fresh_output_dir

PRECISION = 14  # 2^14 registers: a standard error of 0.8 %
SCHEMA = "grp string, authors binary, month string"


def add_comments(comments: DataFrame, folder: str) -> None:
    """Store the summaries of these comments' authors in ``folder``, a folder per month.

    Comments without subreddit, author or time and those of deleted accounts don't count."""
    require_columns(comments, "subreddit", "author", "created_utc")
    month = F.date_format(utc_date("created_utc"), "yyyy-MM")
    kept = (comments.select(F.col("subreddit").alias("grp"), "author", month.alias("month"))
            .filter("grp is not null and author != '[deleted]' and month is not null"))
    (kept.groupBy("grp", "month").agg(F.hll_sketch_agg(F.xxhash64("author"), PRECISION).alias("authors"))
     .write.mode("append").partitionBy("month").parquet(folder))


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """``(grp, month, authors)``: one summary per subreddit and month."""
    stored = spark.read.schema(SCHEMA).parquet(folder)
    return stored.groupBy("grp", "month").agg(F.hll_union_agg("authors").alias("authors"))


def reach_between(spark: SparkSession, folder: str, from_month: str, to_month: str) -> DataFrame:
    """``(grp, n_authors_est)`` for the months from ``from_month`` to ``to_month``, both
    included; only their summaries are read."""
    stored = spark.read.schema(SCHEMA).parquet(folder).filter(F.col("month").between(from_month, to_month))
    return stored.groupBy("grp").agg(F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("n_authors_est"))


def reach_by_span(summaries: DataFrame) -> DataFrame:
    """``(grp, from_month, to_month, n_authors_est)`` for every pair of a subreddit's months.

    From each first month on, one summary after the other is merged into the last result."""
    starts = summaries.select("grp", F.col("month").alias("from_month"))
    spans = starts.join(summaries, "grp").filter("from_month <= month")
    so_far = "hll_sketch_estimate(hll_union_agg(authors) OVER (PARTITION BY grp, from_month ORDER BY month))"
    return spans.select("grp", "from_month", F.col("month").alias("to_month"), F.expr(so_far).alias("n_authors_est"))


def run_author_reach_by_span(spark: SparkSession, tables_dir: str, summaries_dir: str | None = None) -> DataFrame:
    """People reached by each subreddit in every span of its months, from stored summaries."""
    folder = summaries_dir or fresh_output_dir(spark, "author_summaries")
    add_comments(comments_of(spark, tables_dir), folder)
    return reach_by_span(read_summaries(spark, folder))
