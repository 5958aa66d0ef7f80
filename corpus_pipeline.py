"""From raw documents to token ids: the stages of a training corpus.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written
as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm import jaccard, mixing, quality, toxicity
from threadscope.llm.bpe import Tokenizer
from threadscope.llm.tables import corpus_table, written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep; null, empty and short texts go."""
    whole = docs.select(F.struct("*").alias("document"), "text", "lang", "source")
    return quality.judge_quality(whole).filter("kept").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, null and empty texts among them."""
    model = toxicity.train_toxicity(docs, corpus_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity_score(docs, model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each class of near duplicates.

    Null and blank texts are in no class and stay."""
    return jaccard.one_of_each_class(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of rarer languages more often.

    Null and empty texts count for no language and stay once."""
    whole = docs.select(F.struct("*").alias("document"), "doc_id", "text", "lang")
    labelled = whole.join(corpus_table(spark, sf_dir, "labels").select("doc_id"), "doc_id", "left_semi")
    mixed = mixing.mix_documents(whole, labelled, least_rate=1.0)
    return mixed.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text; null and
    empty texts have no ids."""
    encoded = docs.select("*", Tokenizer(spark).encode_and_decode("text").alias("tokens_of_text"))
    return encoded.select(
        "doc_id", "lang", "source", F.expr("octet_length(tokens_of_text.ids) div 4").alias("n_tokens"),
        F.col("tokens_of_text.ids").alias("token_ids"),
        (F.col("tokens_of_text.decoded") == F.coalesce("text", F.lit(""))).alias("decodes"))


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("language mix", mix_languages),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after another, over the documents of a folder of tables."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
