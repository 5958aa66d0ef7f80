"""Corpus jobs over a folder of tables, one function of ``(spark, tables_dir)`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm import (
    alignment, archives, chat, exactdup, jaccard, language, mixing, neighbours, packing, quality, toxicity, whitening)
from threadscope.llm.bpe import Tokenizer
from threadscope.llm.tables import corpus_table, written
from threadscope.session import fresh_output_dir


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document's text and whether the quality rules keep it."""
    judged = quality.judge_quality(corpus_table(spark, tables_dir, "documents").drop("n_chars"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "lang", "source",
                         *quality.MEASURES)


def run_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of their decoding."""
    tokenizer = Tokenizer(spark)
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    ids = docs.select("doc_id", tokenizer.encode("text").alias("ids"))
    return ids.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode("ids").cast("binary"), 256).alias("decoded_sha256"))


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of training."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    models = language.train_language_models(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language.identify_language(docs, models).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        "found.score", "found.rejected")


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out of training."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = corpus_table(spark, tables_dir, "labels").filter(~held_out)
    model = toxicity.train_toxicity(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         toxicity.toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def run_nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, among all embeddings."""
    vectors = corpus_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def run_packed_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids."""
    return packing.packed_token_rows(corpus_table(spark, tables_dir, "documents"))


def run_page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC packages and list the records read back from them."""
    pages = corpus_table(spark, tables_dir, "pages")
    packages = archives.write_archives(pages, fresh_output_dir(spark, "page_archives"))
    records = archives.read_archives(packages)
    digest = F.when(F.col("payload").isNotNull(), F.sha2("payload", 256)).otherwise(F.col("digest"))
    return records.select(F.col("id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"),
                          "record_type", "refers_to", "url")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and return what their formatted text reads back as."""
    return chat.read_back(chat.format_conversations(conversations))


def run_near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to."""
    return jaccard.near_duplicate_classes(corpus_table(spark, tables_dir, "documents"))


def run_source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate of every document that brings the languages to tempered token shares;
    the documents of the labels table are the labelled ones."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    labelled = docs.join(corpus_table(spark, tables_dir, "labels").select("doc_id"), "doc_id", "left_semi")
    mixed = mixing.mix_documents(docs, labelled)
    return mixed.select("doc_id", "source", "tokens", "shares", "rate", "copies")


def run_embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along the four leading components of their distinct vectors."""
    return whitening.by_component(whitening.whiten(corpus_table(spark, tables_dir, "embeddings")))


def run_tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    aligned = alignment.aligned_texts(corpus_table(spark, tables_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    stored = written(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned_texts")
    return alignment.with_link_counts(stored)


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    found = exactdup.exact_duplicates(spark, f"{tables_dir.rstrip('/')}/documents.parquet")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"),
                        "file", "row")
