"""Structured Streaming versions of the comment jobs.

Sources are folders that new Parquet files land in; each query keeps its
progress and state in its own checkpoint folder, so a stopped query restarts
where it left off without losing or counting a row twice.  Sinks are written
per micro-batch with ``foreachBatch`` into a folder named by the batch id,
overwriting it: a batch that is delivered again after a failure replaces its
own earlier output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from threadscope.functions.text import token_array
from threadscope.operators.aggregates import vote_volume
from threadscope.operators.ranking import top_k
from threadscope.operators.upsert import latest_per_id
from threadscope.sources.dumps import parse_lines
from threadscope.sources.storage import list_dirs
from threadscope.sources.tables import COMMENT_SCHEMA

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files arriving in ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _start(df_writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


# --- top words per subreddit -------------------------------------------------

def word_counts_stream(comments: DataFrame) -> DataFrame:
    """Running ``(grp, term, n)`` counts of body tokens per subreddit."""
    kept = comments.filter(F.col("subreddit").isNotNull()).select(
        F.col("subreddit").alias("grp"), F.explode(token_array("body")).alias("term"))
    return kept.groupBy("grp", "term").agg(F.count(F.lit(1)).alias("n"))


def _previous_batch(spark: SparkSession, out_dir: str, batch_id: int) -> str | None:
    """The newest batch folder under ``out_dir`` older than ``batch_id``."""
    older = [int(n.split("=", 1)[1]) for n in list_dirs(spark, out_dir)
             if n.startswith("batch_id=") and int(n.split("=", 1)[1]) < batch_id]
    return _batch_dir(out_dir, max(older)) if older else None


def start_top_words(spark: SparkSession, source: str, checkpoint_dir: str, out_dir: str,
                    k: int = 10, max_files_per_trigger: int | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Keep the top ``k`` body words per subreddit up to date.

    Running counts live in the query's state store (checkpointed) and each
    batch receives only the counts it changed (update mode).  Counts only
    grow, so a term that is neither in a group's previous top ``k`` nor
    changed in this batch cannot enter it: the new ranking is the top ``k`` of
    the previous ranking and the changed counts, a set bounded by ``k`` per
    group plus the batch's own changes.  Each batch writes its ranking as
    its own folder; the newest folder is the current ranking, and a batch run
    again after a failure rebuilds its folder from the same inputs.
    """
    counts = word_counts_stream(read_stream(spark, source, COMMENT_SCHEMA, max_files_per_trigger))

    def publish(changed: DataFrame, batch_id: int) -> None:
        candidates = changed.select("grp", "term", "n")
        prev = _previous_batch(spark, out_dir, batch_id)
        if prev is not None:
            candidates = candidates.unionByName(spark.read.parquet(prev).select("grp", "term", "n"))
        latest = candidates.groupBy("grp", "term").agg(F.max("n").alias("n"))
        ranked = top_k(latest, k).select("grp", "term", "n", "rnk")
        ranked.write.mode("overwrite").parquet(_batch_dir(out_dir, batch_id))

    writer = counts.writeStream.outputMode("update").foreachBatch(publish)
    return _start(writer, checkpoint_dir, available_now)


# --- hourly counts and votes, late rows included --------------------------------

def hourly_votes_stream(comments: DataFrame) -> DataFrame:
    """Running ``(grp, window_start, n_comments, votes)`` per subreddit hour."""
    kept = comments.filter(F.col("created_utc").isNotNull() & F.col("subreddit").isNotNull())
    v = vote_volume()
    return kept.groupBy(F.col("subreddit").alias("grp"),
                        (F.col("created_utc") - F.pmod("created_utc", F.lit(3600))).alias("window_start")
                        ).agg(F.count(F.lit(1)).alias("n_comments"),
                              F.coalesce(F.sum(F.when(v > 0, v)), F.lit(0)).cast("bigint").alias("votes"))


def start_hourly_votes(spark: SparkSession, source: str, checkpoint_dir: str, out_dir: str,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Hourly counts per subreddit, a late row updating the hour it was posted
    in however late it arrives.  Each batch writes the windows it changed
    (update mode); the current value of a window is its row in the newest
    batch folder that holds it."""
    agg = hourly_votes_stream(read_stream(spark, source, COMMENT_SCHEMA, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(out_dir, batch_id))

    writer = agg.writeStream.outputMode("update").foreachBatch(publish)
    return _start(writer, checkpoint_dir, available_now)


def latest_windows(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """Current rows of an update-mode output: per key, the row of the newest
    batch folder holding it."""
    changes = spark.read.parquet(out_dir)
    cols = [c for c in changes.columns if c != "batch_id"]
    best = changes.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
    return best.select("r.*")


# --- hourly counts finalized after a lateness allowance --------------------------

def start_activity_watermarked(spark: SparkSession, source: str, checkpoint_dir: str,
                               out_dir: str, lateness: str = "2 days",
                               max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Hourly comment counts per subreddit, each hour written once, when the
    watermark (newest event time seen minus ``lateness``) passes its end.
    Rows arriving after their hour was finalized are dropped; window state is
    freed as hours finalize, so state stays bounded."""
    comments = read_stream(spark, source, COMMENT_SCHEMA, max_files_per_trigger)
    timed = (comments.filter(F.col("created_utc").isNotNull() & F.col("subreddit").isNotNull())
             .withColumn("event_time", F.timestamp_seconds("created_utc"))
             .withWatermark("event_time", lateness))
    agg = (timed.groupBy(F.col("subreddit").alias("grp"), F.window("event_time", "1 hour"))
           .agg(F.count(F.lit(1)).alias("n_comments"))
           .select("grp", F.unix_timestamp(F.col("window.start")).alias("window_start"),
                   "n_comments"))
    writer = agg.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    return _start(writer, checkpoint_dir, available_now)


# --- latest row per id ---------------------------------------------------------

def start_upsert_latest(spark: SparkSession, source: str, checkpoint_dir: str, out_dir: str,
                        columns: tuple[str, ...] = ("id", "retrieved_on", "score", "ups",
                                                    "body", "edited"),
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Merge streamed crawls into a one-row-per-id table, newest retrieval
    winning.  Each batch's rows are reduced to one per id and written as that
    batch's change set; :func:`current_latest` merges all change sets with
    the same rule, which is order-free and idempotent, so an older row never
    overwrites a newer one and a re-delivered batch changes nothing."""
    comments = read_stream(spark, source, COMMENT_SCHEMA, max_files_per_trigger)
    kept = comments.select(*columns)

    def publish(batch: DataFrame, batch_id: int) -> None:
        latest_per_id(batch).write.mode("overwrite").parquet(_batch_dir(out_dir, batch_id))

    writer = kept.writeStream.outputMode("append").foreachBatch(publish)
    return _start(writer, checkpoint_dir, available_now)


def current_latest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The merged table of all change sets written by
    :func:`start_upsert_latest`."""
    changes = spark.read.parquet(out_dir)
    return latest_per_id(changes.drop("batch_id"))


# --- parse arriving dump lines ----------------------------------------------------

def start_ingest_lines(spark: SparkSession, source: str, checkpoint_dir: str, out_dir: str,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Parse arriving dump lines; each batch appends its typed rows to
    ``out_dir/comments`` and its rejected lines (with a reason) to
    ``out_dir/rejects``, in folders named by batch id."""
    lines = read_stream(spark, source, LINE_SCHEMA, max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        good, rejects = parse_lines(batch)
        good.write.mode("overwrite").parquet(_batch_dir(f"{out_dir}/comments", batch_id))
        rejects.write.mode("overwrite").parquet(_batch_dir(f"{out_dir}/rejects", batch_id))

    writer = lines.writeStream.outputMode("append").foreachBatch(publish)
    return _start(writer, checkpoint_dir, available_now)


def newest_batch(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows of the newest batch folder under ``out_dir``."""
    names = [n for n in list_dirs(spark, out_dir) if n.startswith("batch_id=")]
    if not names:
        raise ValueError(f"no batch output under {out_dir!r}")
    newest = max(names, key=lambda n: int(n.split("=", 1)[1]))
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{newest}")
