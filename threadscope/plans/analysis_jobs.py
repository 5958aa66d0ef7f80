"""Analysis jobs over a folder of tables.

Each ``run_*`` function takes a session and the folder holding
``comments.parquet`` (and ``term_lists.parquet`` where a term list is used)
and returns the analysis as a DataFrame.  Jobs whose output is meant to be
kept (token tables, full counts) write it below ``out_dir`` (by default a
fresh folder under the session's checkpoint root) and return it read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from threadscope.operators import analyses as an
from threadscope.operators import models
from threadscope.operators import phrases
from threadscope.operators.spreading import spreading_phrases
from threadscope.plans.jobs import comments_of, keywords_of
from threadscope.session import fresh_output_dir

log = logging.getLogger(__name__)


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or fresh_output_dir(spark, job)


def run_top_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten commonest two-word sequences over all bodies."""
    return an.top_ngrams(comments_of(spark, tables_dir), "body", 2, "*")


def run_top_trigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten commonest three-word sequences over all bodies."""
    return an.top_ngrams(comments_of(spark, tables_dir), "body", 3, "*")


def run_top_fourgrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten commonest four-word sequences over all bodies."""
    return an.top_ngrams(comments_of(spark, tables_dir), "body", 4, "*")


def run_top_bigrams_by_subreddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten commonest two-word sequences per subreddit."""
    return an.top_ngrams(comments_of(spark, tables_dir), "body", 2, "subreddit")


def run_comment_tokens(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       buckets: int = 16) -> DataFrame:
    """The token table, written as Parquet partitioned by a hash bucket of
    the term so that later per-term scans read only their bucket."""
    from pyspark.sql import functions as F
    path = _out(spark, out_dir, "comment_tokens")
    tokens = an.comment_tokens(comments_of(spark, tables_dir))
    (tokens.withColumn("term_bucket", F.pmod(F.xxhash64("term"), F.lit(buckets)))
     .write.mode("overwrite").partitionBy("term_bucket").parquet(path))
    return spark.read.parquet(path).select("id", "subreddit", "pos", "term")


def run_term_gild_lift(spark: SparkSession, tables_dir: str, min_comments: int = 50) -> DataFrame:
    """Gild rate of comments containing each word relative to the overall rate."""
    return an.term_gild_lift(comments_of(spark, tables_dir), min_comments)


def run_controversy_profile_by_subreddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Controversial versus other comments per subreddit."""
    return an.controversy_profile(comments_of(spark, tables_dir), "subreddit")


def run_vote_tendency_by_subreddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total ups, downs and upvote share per subreddit."""
    return an.vote_tendency(comments_of(spark, tables_dir), "subreddit")


def run_keyword_score_by_subreddit(spark: SparkSession, tables_dir: str,
                                   keyword: str = "AMAZING!") -> DataFrame:
    """Mean score with and without a phrase per subreddit."""
    return an.keyword_score(comments_of(spark, tables_dir), keyword, "subreddit")


def run_title_keyword_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score of titles with and without each phrase of the 'keywords' list."""
    return an.title_keyword_score(comments_of(spark, tables_dir), keywords_of(spark, tables_dir))


def run_distinct_authors_by_subreddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct authors per subreddit."""
    return an.distinct_authors(comments_of(spark, tables_dir), "subreddit")


def run_approx_distinct_authors_by_subreddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct authors per subreddit."""
    return an.approx_distinct_authors(comments_of(spark, tables_dir), "subreddit")


def run_approx_score_quantiles_by_subreddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of score per subreddit."""
    return an.approx_score_quantiles(comments_of(spark, tables_dir), "subreddit")


def run_approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent body words in one pass with bounded memory."""
    return an.approx_top_terms(comments_of(spark, tables_dir), "body")


def run_sample_comments_by_subreddit(spark: SparkSession, tables_dir: str, k: int = 100,
                                     seed: int = 7) -> DataFrame:
    """Uniform sample of up to ``k`` comments per subreddit."""
    return an.sample_per_group(comments_of(spark, tables_dir), k, "subreddit", seed)


def run_score_by_body_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per body length over all comments."""
    return an.score_by_length(comments_of(spark, tables_dir), "*")


def run_score_by_body_length_by_subreddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per body length within each subreddit."""
    return an.score_by_length(comments_of(spark, tables_dir), "subreddit")


def run_score_by_title_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per title length over all comments."""
    return an.score_by_length(comments_of(spark, tables_dir), "*", title=True)


def run_score_by_title_length_by_subreddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per title length within each subreddit."""
    return an.score_by_length(comments_of(spark, tables_dir), "subreddit", title=True)


def run_body_length_score_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of body length with mean score per subreddit."""
    return an.length_score_correlation(comments_of(spark, tables_dir), "subreddit")


def run_title_length_score_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of title length with mean score over all comments."""
    return an.length_score_correlation(comments_of(spark, tables_dir), "*", title=True)


def run_subreddit_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per subreddit."""
    return an.subreddit_scorecard(comments_of(spark, tables_dir))


def run_author_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per author."""
    return an.author_scorecard(comments_of(spark, tables_dir))


def run_monthly_activity_by_subreddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly comments, authors and mean score per subreddit."""
    return an.monthly_activity(comments_of(spark, tables_dir))


def run_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments and mean score by UTC weekday and hour."""
    return an.hourly_activity(comments_of(spark, tables_dir))


def run_deleted_share_by_subreddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of deleted authors and removed bodies per subreddit."""
    return an.deleted_share(comments_of(spark, tables_dir))


def run_top_repeated_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty most repeated normalized bodies."""
    return an.top_repeated_bodies(comments_of(spark, tables_dir))


def run_subreddit_author_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared authors and Jaccard overlap for every pair of subreddits."""
    return an.subreddit_author_overlap(comments_of(spark, tables_dir))


def run_word_cooccurrence_top_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty word pairs found together in the most comments."""
    return an.word_cooccurrence(comments_of(spark, tables_dir))


def run_score_drift_between_crawls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score change between first and last crawl of re-crawled comments."""
    return an.score_drift(comments_of(spark, tables_dir))


def run_controversy_classifier(spark: SparkSession, tables_dir: str,
                               model_dir: str | None = None) -> DataFrame:
    """Train the controversy model on comments whose id does not end in a
    digit, save it, log its held-out ROC AUC and score every comment."""
    path = _out(spark, model_dir, "controversy_model")
    model, auc = models.train_controversy(comments_of(spark, tables_dir), f"{path}/model")
    spark.createDataFrame([("held_out_roc_auc", float(auc))], "metric string, value double") \
        .coalesce(1).write.mode("overwrite").json(f"{path}/metrics")
    log.info("controversy model saved to %s; held-out ROC AUC %.4f", path, auc)
    return models.score_controversy(model, comments_of(spark, tables_dir))


def run_gild_term_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-word effect on the odds of being gilded, controlling for subreddit
    and length."""
    return models.gild_term_effects(comments_of(spark, tables_dir))


def run_top_trigrams_by_subreddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten commonest three-word sequences of each subreddit."""
    return an.top_ngrams(comments_of(spark, tables_dir), "body", 3, "subreddit")


def run_author_retention_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each month's new authors are active in every later month."""
    return an.author_retention(comments_of(spark, tables_dir))


def run_distinctive_words_by_subreddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that set each subreddit apart from all others."""
    return an.distinctive_terms(comments_of(spark, tables_dir))


def run_keyword_score_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score difference of comments with each listed phrase, with its range of certainty."""
    return phrases.keyword_score_ranges(comments_of(spark, tables_dir), keywords_of(spark, tables_dir)
                                        .withColumnRenamed("term", "keyword"))


def run_repeated_phrases(spark: SparkSession, tables_dir: str, min_authors: int = 3) -> DataFrame:
    """The longest phrases that at least ``min_authors`` authors use."""
    return spreading_phrases(comments_of(spark, tables_dir), min_authors)
