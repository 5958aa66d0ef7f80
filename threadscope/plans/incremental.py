"""Per-subreddit running totals kept up to date as monthly dump folders arrive.

The stored state is a Parquet table of per-folder partial totals,
partitioned by ``folder_month``.  Merging a folder computes its partial totals
from its good lines and writes them with *dynamic partition overwrite*, which
replaces only that folder's partition.  Hence:

* merging the same folder again replaces its partition with identical rows,
  so nothing is counted twice;
* a merge cut off by a stop leaves no committed partition (Spark commits a
  partition only when the write succeeds), and running it again completes it;
* the merged folders are recorded by the partitions present in the state.

The running totals are the sum of the partials over all merged folders, a
small aggregation over one row per (folder, subreddit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.functions.jsonfields import json_int, json_string
from threadscope.sources.dumps import folder_month, with_status
from threadscope.sources.storage import exists

TOTAL_COLUMNS = ["n_comments", "score_sum", "score_n", "n_gilded", "votes"]


def folder_partials(lines: DataFrame) -> DataFrame:
    """``(folder_month, grp, n_comments, score_sum, score_n, n_gilded, votes)``
    for the good lines of ``lines`` whose subreddit is a JSON string."""
    s = with_status(lines).filter(F.col("status") == "good")
    t = s.select(folder_month().alias("folder_month"),
                 json_string("v", "subreddit").alias("grp"),
                 json_int("v", "score").alias("score"),
                 json_int("v", "gilded").alias("gilded"),
                 json_int("v", "ups").alias("ups"),
                 json_int("v", "downs").alias("downs")).filter(F.col("grp").isNotNull())
    volume = F.try_add("ups", "downs")
    return t.groupBy("folder_month", "grp").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.coalesce(F.try_sum("score"), F.lit(0)).cast("bigint").alias("score_sum"),
        F.count("score").alias("score_n"),
        F.count(F.when(F.col("gilded") > 0, 1)).alias("n_gilded"),
        F.coalesce(F.try_sum(F.when(volume > 0, volume)), F.lit(0)).cast("bigint").alias("votes"),
    )


def merge_folders(spark: SparkSession, lines: DataFrame, months: list[str], state_dir: str) -> None:
    """Merge the lines of some monthly folders into the stored partial totals,
    in one scan.  Every month also gets a row without a group, which records
    it as merged even if it has no good line."""
    part = folder_partials(lines.filter(folder_month().isin(months)))
    marks = spark.createDataFrame([(m,) for m in months], "folder_month string")
    (part.unionByName(marks, allowMissingColumns=True)
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("folder_month").parquet(state_dir))


def merged_folders(spark: SparkSession, state_dir: str) -> list[str]:
    """Months already merged into the state."""
    if not exists(spark, state_dir):
        return []
    return [r["folder_month"] for r in
            spark.read.parquet(state_dir).select("folder_month").distinct().collect()]


def running_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(grp, n_comments, score_sum, score_n, n_gilded, votes)`` over every
    merged folder."""
    state = spark.read.parquet(state_dir).filter(F.col("grp").isNotNull())
    return state.groupBy("grp").agg(*[F.try_sum(c).cast("bigint").alias(c) for c in TOTAL_COLUMNS])


def folder_months(lines: DataFrame) -> list[str]:
    """The distinct monthly folders present in ``lines`` (a short list: one
    entry per month of dumps)."""
    return sorted(r[0] for r in lines.select(folder_month()).distinct().collect() if r[0])
