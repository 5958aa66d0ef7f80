"""Report jobs over a folder of tables: read, compute, write, read back.

Each ``run_*`` function takes a session and the folder holding
``comments.parquet`` (and ``term_lists.parquet`` where a term list is used),
writes its report below ``out_dir`` (by default a fresh folder under the
session's checkpoint root) and returns the written report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadscope.operators import aggregates
from threadscope.plans import reports
from threadscope.plans.publish import publish_ranked, publish_term_counts, publish_top_terms
from threadscope.session import fresh_output_dir
from threadscope.sources.tables import read_comments, read_term_list, table_path


def comments_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_comments(spark, table_path(tables_dir, "comments"))


def acronyms_of(spark: SparkSession, tables_dir: str):
    return read_term_list(spark, table_path(tables_dir, "term_lists"), "acronyms")


def keywords_of(spark: SparkSession, tables_dir: str):
    return read_term_list(spark, table_path(tables_dir, "term_lists"), "keywords")


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or fresh_output_dir(spark, job)


def _top(spark, result, out_dir, job):
    return publish_top_terms(spark, result, _out(spark, out_dir, job))


def _ranked(spark, result, out_dir, job, metric, dtype):
    return publish_ranked(spark, result, _out(spark, out_dir, job), metric, dtype)


def run_top_authors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten most active authors overall, names normalized as tokens."""
    return _top(spark, reports.top_authors(comments_of(spark, tables_dir)), out_dir, "top_authors")


def run_top_authors_by_subreddit(spark: SparkSession, tables_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Ten most active authors per subreddit, names normalized as tokens."""
    return _top(spark, reports.top_authors_by_subreddit(comments_of(spark, tables_dir)),
                out_dir, "top_authors_by_subreddit")


def run_top_words(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten most frequent body words overall."""
    return _top(spark, reports.top_words(comments_of(spark, tables_dir)), out_dir, "top_words")


def run_top_words_by_subreddit(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Ten most frequent body words per subreddit (the flagship report)."""
    return _top(spark, reports.top_words_by_subreddit(comments_of(spark, tables_dir)),
                out_dir, "top_words_by_subreddit")


def run_top_acronyms(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Most frequent acronyms of the 'acronyms' term list overall."""
    result = reports.top_acronyms(comments_of(spark, tables_dir), acronyms_of(spark, tables_dir))
    return _top(spark, result, out_dir, "top_acronyms")


def run_top_acronyms_by_subreddit(spark: SparkSession, tables_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Most frequent acronyms of the 'acronyms' term list per subreddit."""
    result = reports.top_acronyms_by_subreddit(comments_of(spark, tables_dir),
                                               acronyms_of(spark, tables_dir))
    return _top(spark, result, out_dir, "top_acronyms_by_subreddit")


def run_top_subreddits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten subreddits with the most comments, names normalized as tokens."""
    return _top(spark, reports.top_subreddits(comments_of(spark, tables_dir)), out_dir,
                "top_subreddits")


def run_body_term_counts_by_subreddit(spark: SparkSession, tables_dir: str,
                                      out_dir: str | None = None) -> DataFrame:
    """Full body word counts per subreddit (the first stage of the ranking)."""
    result = reports.body_term_counts_by_subreddit(comments_of(spark, tables_dir))
    return publish_term_counts(spark, result, _out(spark, out_dir, "body_term_counts_by_subreddit"))


def run_avg_score_by_author(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Authors ranked by mean score, names as written."""
    return _ranked(spark, reports.avg_score_by_author(comments_of(spark, tables_dir)), out_dir,
                   "avg_score_by_author", "avg_score", "double")


def run_avg_score_by_subreddit(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Subreddits ranked by mean score."""
    return _ranked(spark, reports.avg_score_by_subreddit(comments_of(spark, tables_dir)), out_dir,
                   "avg_score_by_subreddit", "avg_score", "double")


def run_gilded_total(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number of gilded comments in the whole archive."""
    return _ranked(spark, reports.gilded_total(comments_of(spark, tables_dir)), out_dir,
                   "gilded_total", "n_gilded", "bigint")


def run_gilded_by_author(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Authors ranked by number of gilded comments."""
    return _ranked(spark, reports.gilded_by_author(comments_of(spark, tables_dir)), out_dir,
                   "gilded_by_author", "n_gilded", "bigint")


def run_gilded_by_subreddit(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Subreddits ranked by number of gilded comments."""
    return _ranked(spark, reports.gilded_by_subreddit(comments_of(spark, tables_dir)), out_dir,
                   "gilded_by_subreddit", "n_gilded", "bigint")


def run_gild_rate_by_author(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Authors ranked by the share of their comments that were gilded."""
    return _ranked(spark, reports.gild_rate_by_author(comments_of(spark, tables_dir)), out_dir,
                   "gild_rate_by_author", "gild_rate", "double")


def run_gild_rate_by_subreddit(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Subreddits ranked by the share of their comments that were gilded."""
    return _ranked(spark, reports.gild_rate_by_subreddit(comments_of(spark, tables_dir)), out_dir,
                   "gild_rate_by_subreddit", "gild_rate", "double")


def run_votes_total(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total positive vote volume of the whole archive."""
    return _ranked(spark, reports.votes_total(comments_of(spark, tables_dir)), out_dir,
                   "votes_total", "votes", "bigint")


def run_votes_by_author(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Authors ranked by total positive vote volume."""
    return _ranked(spark, reports.votes_by_author(comments_of(spark, tables_dir)), out_dir,
                   "votes_by_author", "votes", "bigint")


def run_votes_by_subreddit(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Subreddits ranked by total positive vote volume."""
    return _ranked(spark, reports.votes_by_subreddit(comments_of(spark, tables_dir)), out_dir,
                   "votes_by_subreddit", "votes", "bigint")


def run_gildings_by_author(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Authors ranked by total gildings received."""
    return _ranked(spark, reports.gildings_by_author(comments_of(spark, tables_dir)), out_dir,
                   "gildings_by_author", "gildings", "bigint")


def run_top_terms_by_field(spark: SparkSession, tables_dir: str, field: str = "body",
                           by: str = "subreddit", out_dir: str | None = None) -> DataFrame:
    """The general word-count job: top ten tokens of ``field`` per ``by``."""
    result = reports.top_terms(comments_of(spark, tables_dir), field, by)
    return _top(spark, result, out_dir, "top_terms_by_field")


def run_ranked_metric_by_field(spark: SparkSession, tables_dir: str, metric: str = "votes",
                               by: str = "author", out_dir: str | None = None) -> DataFrame:
    """The general metric job: one metric per ``by`` group, ranked."""
    result = reports.ranked_metric(comments_of(spark, tables_dir), metric, by)
    return _ranked(spark, result, out_dir, "ranked_metric_by_field", "value", "double")


def term_list_counts(comments: DataFrame, terms: DataFrame, field: str, by: str) -> DataFrame:
    """``(grp, term, n)``: occurrences of every listed term in a text column;
    an empty list is an error."""
    if terms.isEmpty():
        raise ValueError("the term list is empty or unknown")
    return aggregates.term_counts(comments, field, by, terms)


def run_term_list_counts(spark: SparkSession, tables_dir: str, list_name: str = "acronyms",
                         field: str = "body", by: str = "author", out_dir: str | None = None) -> DataFrame:
    """Counts of all terms of one list in any text column, by any column."""
    terms = read_term_list(spark, table_path(tables_dir, "term_lists"), list_name)
    return publish_term_counts(spark, term_list_counts(comments_of(spark, tables_dir), terms, field, by),
                               _out(spark, out_dir, "term_list_counts"))
