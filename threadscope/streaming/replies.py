"""Reply times per subreddit, kept up to date while comments stream in.

A comment and its replies meet under the comment's name, in whichever order they
arrive: a join of two streams keeps when each comment was posted and which replies
were seen.  Nothing expires, as a parent may arrive months late.
The state lives in RocksDB on the executors' disks and in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadscope.sources.tables import COMMENT_SCHEMA
from threadscope.streaming.jobs import _batch_dir, _previous_batch, _start, newest_batch, read_stream

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def reply_times(comments: DataFrame) -> DataFrame:
    """``(grp, latency)``: a stream with one row per reply whose parent is known."""
    named = comments.filter("name is not null")
    posted = (named.filter("created_utc is not null").select(F.col("name").alias("parent"), F.col("created_utc").alias("posted"))
              .dropDuplicates(["parent"]))
    rows = named.filter(F.col("parent_id").startswith("t1_")).select(
        F.col("parent_id").alias("parent"), "name", F.col("subreddit").alias("grp"), "created_utc")
    # Replies without a time or subreddit wait for a row that has them.
    completed = (rows.filter("grp is not null and created_utc is null").select("parent", "name", "grp")
                 .join(rows.filter("grp is null and created_utc is not null").select("parent", "name", "created_utc"),
                       ["parent", "name"]))
    replies = (rows.filter("grp is not null and created_utc is not null").unionByName(completed)
               .dropDuplicates(["parent", "name"]))
    return replies.join(posted, "parent").select("grp", (F.col("created_utc") - F.col("posted")).alias("latency"))


def start_reply_latency(spark: SparkSession, source: str, checkpoint_dir: str, out_dir: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep ``(grp, n_replies, avg_latency, max_latency)`` of each subreddit up to date.

    A batch adds its new pairs to the totals of the batch before and writes them to a
    folder of its own, so a batch run again after a stop counts nothing twice.  A reply
    counts once however often its row comes; those without a time or subreddit wait
    for a row that has them.  Read the totals with :func:`latest_reply_latency`."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting, None)
    pairs = reply_times(read_stream(spark, source, COMMENT_SCHEMA, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        totals = batch.select("grp", F.lit(1).cast("long").alias("n_replies"), F.col("latency").alias("seconds"),
                              F.col("latency").alias("max_latency"))
        last = _previous_batch(spark, out_dir, batch_id)
        if last is not None:
            totals = totals.unionByName(spark.read.schema(totals.schema).parquet(last))
        (totals.groupBy("grp").agg(F.sum("n_replies").alias("n_replies"), F.sum("seconds").alias("seconds"),
                                   F.max("max_latency").alias("max_latency"))
         .write.mode("overwrite").parquet(_batch_dir(out_dir, batch_id)))

    spark.conf.set(setting, STATE_STORE)
    try:
        return _start(pairs.writeStream.outputMode("append").foreachBatch(publish), checkpoint_dir, available_now)
    finally:  # a started query keeps its own copy of the settings
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def latest_reply_latency(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current row of every subreddit with a reply."""
    return newest_batch(spark, out_dir).select("grp", "n_replies", (F.col("seconds") / F.col("n_replies")).alias("avg_latency"),
                                               "max_latency")
