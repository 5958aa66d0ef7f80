"""Audit of stored result files: which of their values disagree with the comments.

Results of earlier jobs may be stale, or wrong where means of parts were averaged.
Each stored metric is held against its value computed afresh.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.operators.aggregates import metric_by
from threadscope.plans.jobs import comments_of
from threadscope.session import fresh_output_dir
from threadscope.sources.results import folder_kind, metric_lines
from threadscope.sources.tables import read_table

# Result folders with the metric that they hold and its grouping.
AUDITED = {
    "vote_count_subreddit": ("votes", "subreddit"),
    "gilded_count_author": ("n_gilded", "author"),
    "average_score_subreddit": ("avg_score", "subreddit"),
    "average_score_author": ("avg_score", "author"),
    "gild_percent_author": ("gild_rate", "author"),
}


def audit_folder(lines: DataFrame, comments: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(groups, skipped)`` of one folder.

    ``groups`` has a row per group found on either side: its stored lines with their
    least and greatest number, the fresh value, and the status ``same``, ``different``,
    ``missing`` (nothing stored) or ``extra`` (no comments).  ``skipped`` are lines that
    hold no metric, with the reason."""
    valid, skipped = metric_lines(lines.filter(F.col("folder") == folder), folder_kind(folder))
    number = F.col("metric").cast("double")
    stored = valid.groupBy("grp").agg(F.count(F.lit(1)).alias("n_lines"), F.min(number).alias("low"), F.max(number).alias("high"))
    fresh = metric_by(comments, *AUDITED[folder]).withColumnRenamed("value", "fresh")
    near = lambda c: F.abs(F.col(c) - F.col("fresh")) <= 1e-9 * F.abs("fresh")
    status = (F.when(F.col("low").isNull(), "missing").when(F.col("fresh").isNull(), "extra")
              .when(near("low") & near("high"), "same").otherwise("different"))
    groups = stored.join(fresh, "grp", "full").select(
        F.lit(folder).alias("folder"), "grp", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), "low", "high", "fresh",
        status.alias("status"))
    return groups, skipped.select(F.lit(folder).alias("folder"), "reason")


def run_audit_legacy_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit all metric folders of ``result_lines``.

    Below ``out_dir``: ``groups`` (returned), ``summary`` with the number of groups per
    folder and status, and ``skipped`` with the number of lines per folder and reason."""
    path = out_dir or fresh_output_dir(spark, "audit_legacy_results")
    lines, comments = read_table(spark, tables_dir, "result_lines"), comments_of(spark, tables_dir)
    groups, skipped = zip(*[audit_folder(lines, comments, folder) for folder in AUDITED])
    reduce(DataFrame.unionByName, groups).write.parquet(f"{path}/groups")
    audited = spark.read.parquet(f"{path}/groups")
    count = F.count(F.lit(1))
    audited.groupBy("folder", "status").agg(count.alias("n_groups")).write.parquet(f"{path}/summary")
    reduce(DataFrame.unionByName, skipped).groupBy("folder", "reason").agg(count.alias("n_lines")).write.parquet(f"{path}/skipped")
    return audited
