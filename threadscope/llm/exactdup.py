"""Exact duplicates by a stream with keyed state.

Every text leaves a fingerprint: the digest of its characters without white space,
its id, its length and the place of its row in the files.  A stream reads the
fingerprints and keeps, per digest and without expiry, how often it came and which
row stays.  The state lies on the executors' disks and is saved in the shared
checkpoint folder, so a stopped stream goes on where it was, and later documents
meet all earlier ones.  Texts whose digest came more than once are then compared
in full.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm.hotkeys import join_groups
from threadscope.llm.tables import written
from threadscope.session import fresh_output_dir

SPACES = " \t\n\x0b\x0c\r"
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Without this every partition sets aside 4 MB of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "300",
}


def without_spaces(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for c in SPACES:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def sha256_of(content: Column) -> Column:
    return F.unhex(F.sha2(content.cast("binary"), 256))


def _located(spark: SparkSession, path: str, doc_id: str, text: str) -> DataFrame:
    """Id, text and place of every document.  ``rank`` orders equal documents: the
    longest is the greatest, and of equally long ones that with the smallest id."""
    docs = spark.read.parquet(path)
    rank = F.struct(F.char_length(F.coalesce(docs[text], F.lit(""))).alias("n_chars"),
                    F.bitwise_not(docs[doc_id].cast("long")).alias("id_from_end"),
                    F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"), rank.alias("rank"))


def seen_digests(spark: SparkSession, fingerprints: str, state: str, files_per_batch: int = 10_000) -> DataFrame:
    """Bring the digests' state up to date with all new files of ``fingerprints``.

    Returns one row per digest that was ever seen: ``n``, how often, and ``keep``,
    the rank of the row that stays.  ``state`` is a folder that belongs to this
    stream; each batch adds the changed digests to its ``changes``.
    """
    changes = f"{state}/changes"
    schema = spark.read.parquet(fingerprints).schema
    arriving = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(fingerprints)
    seen = arriving.groupBy("digest").agg(F.max("rank").alias("keep"), F.count(F.lit(1)).alias("n"))

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{changes}/batch={batch}")

    before = {k: spark.conf.get(k, None) for k in STATE_STORE}
    for k, v in STATE_STORE.items():
        spark.conf.set(k, v)
    try:
        query = (seen.writeStream.outputMode("update").foreachBatch(save)
                 .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start())
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    query.awaitTermination()
    stored = spark.read.schema(seen.schema).parquet(f"{changes}/batch=*")
    # Counts only grow, so a digest's latest change has its highest count.
    latest = stored.groupBy("digest").agg(F.max(F.struct("n", "keep")).alias("last"))
    return latest.select("digest", "last.*")


def exact_duplicates(spark: SparkSession, path: str, doc_id: str = "doc_id", text: str = "text",
                     digest: Callable[[Column], Column] = sha256_of) -> DataFrame:
    """Which of equal texts stays, for every document of the Parquet files ``path``.

    Texts are equal if they are identical without ASCII white space.  The longest
    original stays, of equally long ones that with the smallest id.  One row per
    input row: ``doc_id``, ``digest``, ``keep_id``, ``group_size``, ``kept``, and
    ``file`` and ``row``, where the text that stays is found.  Null texts count as
    empty ones, all of which are equal.  Of repeated rows, exactly one is kept.
    ``digest`` may be any function of the text without white space: texts that share
    a digest but not all characters are told apart.
    """
    docs = _located(spark, path, doc_id, text)
    keyed = docs.withColumn("digest", digest(without_spaces(F.col("text"))))
    arrived = fresh_output_dir(spark, "fingerprints")
    keyed.drop("text").write.parquet(arrived)
    prints = spark.read.parquet(arrived)
    seen = written(seen_digests(spark, arrived, fresh_output_dir(spark, "seen_digests")), "digests")
    total = prints.count()
    found = join_groups(prints, seen, "digest", "n", total)
    mixed = written(_differing(keyed, seen, total), "differing_texts")
    if not mixed.isEmpty():
        digests = mixed.select("digest").distinct()
        again = keyed.join(digests, "digest", "left_semi").withColumn("content", without_spaces(F.col("text")))
        groups = again.groupBy("digest", "content").agg(F.max("rank").alias("keep"), F.count(F.lit(1)).alias("n"))
        apart = again.join(groups, ["digest", "content"]).select(found.columns)
        found = found.join(digests, "digest", "left_anti").unionByName(apart)
    return found.select(
        "doc_id", "digest", F.bitwise_not("keep.id_from_end").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("rank") == F.col("keep")).alias("kept"), "keep.file", "keep.row")


def _differing(keyed: DataFrame, seen: DataFrame, total: int) -> DataFrame:
    """Digests that came more than once and whose texts aren't all equal to the one
    at the stored place.  Equal texts are merged within each task before they are
    shuffled, so a text with many copies burdens no task."""
    hits = join_groups(keyed, seen.filter("n > 1"), "digest", "n", total)
    here = F.max((F.col("rank.file") == F.col("keep.file")) & (F.col("rank.row") == F.col("keep.row")))
    texts = hits.groupBy("digest", without_spaces(F.col("text")).alias("content")).agg(here.alias("stays"))
    return texts.filter(~F.col("stays")).select("digest")
