"""The standard comment reports, as functions of the comment table.

Term reports count normalized tokens of one text column and keep the ten most
frequent per group.  A counted field is normalized but a group key is not, so
``top_authors`` merges ``Ab_Cd`` with ``abcd`` and counts ``[deleted]`` as
``deleted``, while ``avg_score_by_author`` keeps all three names as written.

Metric reports compute one measure per group and rank every group by it,
largest first, ties by group ascending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.operators import aggregates as agg
from threadscope.operators.ranking import rank_groups, top_k
from threadscope.sources.tables import DEFAULT_ACRONYMS

TOP_K = 10
TERM_COLUMNS = ["grp", "term", "n", "rnk"]


def top_terms(comments: DataFrame, field: str, by: str, k: int = TOP_K,
              vocabulary: DataFrame | list[str] | None = None) -> DataFrame:
    """``(grp, term, n, rnk)``: the ``k`` most frequent tokens of ``field``
    per group of ``by`` (a column or ``'*'``)."""
    counts = agg.term_counts(comments, field, by, vocabulary)
    return top_k(counts, k).select(*TERM_COLUMNS)


def ranked_metric(comments: DataFrame, metric: str, by: str) -> DataFrame:
    """``(grp, value)`` for a metric of :data:`aggregates.METRICS`, ranked."""
    return rank_groups(agg.metric_by(comments, metric, by), "value")


def rank_groups_by(comments: DataFrame, metric: str, by: str) -> DataFrame:
    """``(grp, <metric>)`` ranked, the metric column keeping its own name and
    type (``avg_score``, ``n_gilded``, ``gild_rate``, ``votes``)."""
    if metric not in agg.METRICS:
        raise ValueError(f"unknown metric {metric!r}; choose one of {sorted(agg.METRICS)}")
    return rank_groups(agg.METRICS[metric](comments, by), metric)


def top_authors(comments: DataFrame) -> DataFrame:
    return top_terms(comments, "author", "*")


def top_authors_by_subreddit(comments: DataFrame) -> DataFrame:
    return top_terms(comments, "author", "subreddit")


def top_words(comments: DataFrame) -> DataFrame:
    return top_terms(comments, "body", "*")


def top_words_by_subreddit(comments: DataFrame) -> DataFrame:
    return top_terms(comments, "body", "subreddit")


def top_acronyms(comments: DataFrame, acronyms: DataFrame | list[str] | None = None) -> DataFrame:
    return top_terms(comments, "body", "*", vocabulary=DEFAULT_ACRONYMS if acronyms is None else acronyms)


def top_acronyms_by_subreddit(comments: DataFrame,
                              acronyms: DataFrame | list[str] | None = None) -> DataFrame:
    return top_terms(comments, "body", "subreddit", vocabulary=DEFAULT_ACRONYMS if acronyms is None else acronyms)


def top_subreddits(comments: DataFrame) -> DataFrame:
    return top_terms(comments, "subreddit", "*")


def body_term_counts_by_subreddit(comments: DataFrame) -> DataFrame:
    """``(grp, term, n)``: full body word counts per subreddit, no limit."""
    return agg.term_counts(comments, "body", "subreddit").select("grp", "term", "n")


def avg_score_by_author(comments: DataFrame) -> DataFrame:
    return rank_groups(agg.average_score(comments, "author"), "avg_score")


def avg_score_by_subreddit(comments: DataFrame) -> DataFrame:
    return rank_groups(agg.average_score(comments, "subreddit"), "avg_score")


def gilded_total(comments: DataFrame) -> DataFrame:
    return rank_groups(agg.gilded_count(comments, "*"), "n_gilded")


def gilded_by_author(comments: DataFrame) -> DataFrame:
    return rank_groups(agg.gilded_count(comments, "author"), "n_gilded")


def gilded_by_subreddit(comments: DataFrame) -> DataFrame:
    return rank_groups(agg.gilded_count(comments, "subreddit"), "n_gilded")


def gild_rate_by_author(comments: DataFrame) -> DataFrame:
    return rank_groups(agg.gild_rate(comments, "author"), "gild_rate")


def gild_rate_by_subreddit(comments: DataFrame) -> DataFrame:
    return rank_groups(agg.gild_rate(comments, "subreddit"), "gild_rate")


def votes_total(comments: DataFrame) -> DataFrame:
    return rank_groups(agg.vote_total(comments, "*"), "votes")


def votes_by_author(comments: DataFrame) -> DataFrame:
    return rank_groups(agg.vote_total(comments, "author"), "votes")


def votes_by_subreddit(comments: DataFrame) -> DataFrame:
    return rank_groups(agg.vote_total(comments, "subreddit"), "votes")


def gildings_by_author(comments: DataFrame) -> DataFrame:
    """Total gildings per author, counting every gilding of a comment."""
    return rank_groups(agg.gildings_total(comments, "author"), "gildings")


# The seventeen standard reports: name -> (kind, field or metric, by, vocabulary).
STANDARD_REPORTS = {
    "top_authors": ("terms", "author", "*", None),
    "top_authors_by_subreddit": ("terms", "author", "subreddit", None),
    "top_words": ("terms", "body", "*", None),
    "top_words_by_subreddit": ("terms", "body", "subreddit", None),
    "top_acronyms": ("terms", "body", "*", "acronyms"),
    "top_acronyms_by_subreddit": ("terms", "body", "subreddit", "acronyms"),
    "top_subreddits": ("terms", "subreddit", "*", None),
    "avg_score_by_author": ("metric", "avg_score", "author", None),
    "avg_score_by_subreddit": ("metric", "avg_score", "subreddit", None),
    "gilded_total": ("metric", "n_gilded", "*", None),
    "gilded_by_author": ("metric", "n_gilded", "author", None),
    "gilded_by_subreddit": ("metric", "n_gilded", "subreddit", None),
    "gild_rate_by_author": ("metric", "gild_rate", "author", None),
    "gild_rate_by_subreddit": ("metric", "gild_rate", "subreddit", None),
    "votes_total": ("metric", "votes", "*", None),
    "votes_by_author": ("metric", "votes", "author", None),
    "votes_by_subreddit": ("metric", "votes", "subreddit", None),
}

METRIC_TYPES = {"avg_score": "double", "n_gilded": "bigint", "gild_rate": "double",
                "votes": "bigint", "gildings": "bigint", "value": "double"}


def metric_column(result: DataFrame) -> str:
    """The metric column of a ranked metric report."""
    return next(c for c in result.columns if c != "grp")


def as_float(result: DataFrame) -> DataFrame:
    return result.select("grp", F.col(metric_column(result)).cast("double").alias("value"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each report returns, over views
# named after the tables.  Tests compare the reports with these.

_TOKENS_SQL = (
    "regexp_extract_all(lower(regexp_replace({field}, '[^0-9A-Za-z \\t\\n\\r\\f]', '', 'g')),"
    " '[0-9a-z]+')"
)

_TERM_REPORT_SQL = """
WITH src AS (
  SELECT {grp} AS grp, unnest({tokens}) AS term
  FROM comments WHERE {field} IS NOT NULL {grp_filter}
), counts AS (
  SELECT grp, term, count(*) AS n FROM src {vocab_filter} GROUP BY grp, term
), ranked AS (
  SELECT grp, term, n,
         CAST(row_number() OVER (PARTITION BY grp ORDER BY n DESC, term ASC) AS BIGINT) AS rnk
  FROM counts
)
SELECT grp, term, n, rnk FROM ranked WHERE rnk <= 10
"""


def _term_sql(field: str, by: str, vocab: bool = False) -> str:
    return _TERM_REPORT_SQL.format(
        grp="'ALL'" if by == "*" else by,
        grp_filter="" if by == "*" else f"AND {by} IS NOT NULL",
        field=field,
        tokens=_TOKENS_SQL.format(field=field),
        vocab_filter=("WHERE term IN (SELECT term FROM term_lists WHERE list_name = 'acronyms')"
                      if vocab else ""),
    )


TOP_AUTHORS_SQL = _term_sql("author", "*")
TOP_AUTHORS_BY_SUBREDDIT_SQL = _term_sql("author", "subreddit")
TOP_WORDS_SQL = _term_sql("body", "*")
TOP_WORDS_BY_SUBREDDIT_SQL = _term_sql("body", "subreddit")
TOP_ACRONYMS_SQL = _term_sql("body", "*", vocab=True)
TOP_ACRONYMS_BY_SUBREDDIT_SQL = _term_sql("body", "subreddit", vocab=True)
TOP_SUBREDDITS_SQL = _term_sql("subreddit", "*")

BODY_TERM_COUNTS_BY_SUBREDDIT_SQL = f"""
SELECT grp, term, count(*) AS n FROM (
  SELECT subreddit AS grp, unnest({_TOKENS_SQL.format(field="body")}) AS term
  FROM comments WHERE body IS NOT NULL AND subreddit IS NOT NULL
) GROUP BY grp, term
"""

_METRIC_SQL = {
    "avg_score": ("avg(CAST(score AS DOUBLE))", "score IS NOT NULL"),
    "n_gilded": ("count(*)", "gilded > 0"),
    "gild_rate": ("avg(CASE WHEN gilded > 0 THEN 1.0 ELSE 0.0 END)", "gilded IS NOT NULL"),
    "votes": ("CAST(sum(ups + downs) AS BIGINT)",
              "ups IS NOT NULL AND downs IS NOT NULL AND ups + downs > 0"),
    "gildings": ("CAST(sum(gilded) AS BIGINT)", "gilded > 0"),
}


def _metric_sql(metric: str, by: str) -> str:
    expr, where = _METRIC_SQL[metric]
    grp = "'ALL'" if by == "*" else by
    grp_filter = "" if by == "*" else f" AND {by} IS NOT NULL"
    return (f"SELECT {grp} AS grp, {expr} AS {metric} FROM comments "
            f"WHERE {where}{grp_filter} GROUP BY 1 ORDER BY {metric} DESC, grp ASC")


AVG_SCORE_BY_AUTHOR_SQL = _metric_sql("avg_score", "author")
AVG_SCORE_BY_SUBREDDIT_SQL = _metric_sql("avg_score", "subreddit")
GILDED_TOTAL_SQL = _metric_sql("n_gilded", "*")
GILDED_BY_AUTHOR_SQL = _metric_sql("n_gilded", "author")
GILDED_BY_SUBREDDIT_SQL = _metric_sql("n_gilded", "subreddit")
GILD_RATE_BY_AUTHOR_SQL = _metric_sql("gild_rate", "author")
GILD_RATE_BY_SUBREDDIT_SQL = _metric_sql("gild_rate", "subreddit")
VOTES_TOTAL_SQL = _metric_sql("votes", "*")
VOTES_BY_AUTHOR_SQL = _metric_sql("votes", "author")
VOTES_BY_SUBREDDIT_SQL = _metric_sql("votes", "subreddit")
GILDINGS_BY_AUTHOR_SQL = _metric_sql("gildings", "author")
TOP_BODY_TERMS_BY_SUBREDDIT_SQL = TOP_WORDS_BY_SUBREDDIT_SQL
VOTES_AS_VALUE_BY_AUTHOR_SQL = (
    "SELECT grp, CAST(votes AS DOUBLE) AS value FROM (" + VOTES_BY_AUTHOR_SQL + ")"
    " ORDER BY value DESC, grp ASC")
