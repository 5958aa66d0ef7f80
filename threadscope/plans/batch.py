"""The seventeen standard reports in one resumable job.

The comment columns the reports need are read from the source once and kept
(memory, spilling to disk) for all of them, and the reports share their heavy
intermediates: body and author tokens are counted once per (subreddit, term),
and every grouping's metrics come from one aggregation.  Each report is
written to its own folder below the output root; a folder holding Spark's ``_SUCCESS`` marker is
a finished report and is skipped when the job is run again, while a folder
without it (a report cut off by a stop) is written again from scratch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.functions.text import token_array
from threadscope.operators.aggregates import vote_volume
from threadscope.operators.grouping import ALL_GROUP, with_group
from threadscope.operators.ranking import rank_groups, top_k
from threadscope.plans import reports
from threadscope.plans.publish import publish_ranked, publish_top_terms, read_ranked, read_top_terms
from threadscope.sources.storage import is_complete

BATCH_COLUMNS = ["author", "subreddit", "body", "score", "ups", "downs", "gilded"]
UNION_SCHEMA = "report string, grp string, term string, rnk bigint, value double"


def run_report(comments: DataFrame, name: str, acronyms) -> DataFrame:
    """One standard report by name, computed on its own."""
    kind, field, by, vocab = reports.STANDARD_REPORTS[name]
    if kind == "terms":
        return reports.top_terms(comments, field, by, vocabulary=acronyms if vocab else None)
    return reports.rank_groups_by(comments, field, by)


def _term_counts(kept: DataFrame, field: str) -> DataFrame:
    """``(subreddit, term, n)`` token counts of ``field`` per subreddit, the
    NULL subreddit kept as its own group (it counts toward 'ALL' only)."""
    return (kept.select("subreddit", F.explode(token_array(field)).alias("term"))
            .groupBy("subreddit", "term").agg(F.count(F.lit(1)).alias("n")))


def _by_subreddit(counts: DataFrame) -> DataFrame:
    return counts.filter(F.col("subreddit").isNotNull()).select(
        F.col("subreddit").alias("grp"), "term", "n")


def _overall(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term").agg(F.sum("n").alias("n")).select(
        F.lit(ALL_GROUP).alias("grp"), "term", "n")


def _metrics(kept: DataFrame, by: str) -> DataFrame:
    """All four metrics of one grouping in a single aggregation, with the
    row counts that decide which groups each report keeps."""
    grouped = with_group(kept, by)
    volume = vote_volume()
    return grouped.groupBy("grp").agg(
        F.avg(F.col("score").cast("double")).alias("avg_score"),
        F.count("score").alias("_score_n"),
        F.count(F.when(F.col("gilded") > 0, 1)).alias("n_gilded"),
        F.avg(F.when(F.col("gilded").isNotNull(), (F.col("gilded") > 0).cast("double"))).alias("gild_rate"),
        F.count("gilded").alias("_gilded_n"),
        F.sum(F.when(volume > 0, volume)).alias("votes"),
    )


_KEEP = {"avg_score": "_score_n", "n_gilded": "n_gilded", "gild_rate": "_gilded_n", "votes": "votes"}


def standard_reports(kept: DataFrame, acronyms) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """The seventeen standard reports over one comment frame, built on shared
    intermediates: body tokens are counted once per (subreddit, term) for the
    four word reports, author tokens once for the two author reports, and
    each grouping's four metrics come from one aggregation.  Returns the
    reports and the intermediates to persist."""
    body = _term_counts(kept, "body")
    authors = _term_counts(kept, "author")
    vocab = list(acronyms) if isinstance(acronyms, list) else None
    in_vocab = (F.col("term").isin(vocab) if vocab is not None else None)
    body_acr = body.filter(in_vocab) if in_vocab is not None else body.join(
        acronyms.select("term").distinct(), "term", "left_semi")
    metrics = {by: _metrics(kept, by) for by in ("author", "subreddit", "*")}
    shared = [body, authors, *metrics.values()]
    out = {
        "top_authors": top_k(_overall(authors)),
        "top_authors_by_subreddit": top_k(_by_subreddit(authors)),
        "top_words": top_k(_overall(body)),
        "top_words_by_subreddit": top_k(_by_subreddit(body)),
        "top_acronyms": top_k(_overall(body_acr)),
        "top_acronyms_by_subreddit": top_k(_by_subreddit(body_acr)),
        "top_subreddits": reports.top_terms(kept, "subreddit", "*"),
    }
    for name, (kind, metric, by, _) in reports.STANDARD_REPORTS.items():
        if kind == "metric":
            m = metrics[by].filter(F.col(_KEEP[metric]) > 0).select(
                "grp", F.col(metric).cast(reports.METRIC_TYPES[metric]).alias(metric))
            out[name] = rank_groups(m, metric)
    return {k: v.select(*reports.TERM_COLUMNS) if "term" in v.columns else v
            for k, v in out.items()}, shared


def report_batch(spark: SparkSession, comments: DataFrame, acronyms, out_root: str,
                 names: list[str] | None = None) -> DataFrame:
    """Write the standard reports (all unless ``names``) below ``out_root``,
    skipping finished ones, and return their union, tagged with the report
    name: ``(report, grp, term, rnk, value)``."""
    names = names or list(reports.STANDARD_REPORTS)
    unknown = sorted(set(names) - set(reports.STANDARD_REPORTS))
    if unknown:
        raise ValueError(f"unknown reports {unknown}; choose from {sorted(reports.STANDARD_REPORTS)}")
    kept = comments.select(*BATCH_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    built, shared = standard_reports(kept, acronyms)
    for df in shared:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    parts = []
    try:
        for name in names:
            kind, field, _, _ = reports.STANDARD_REPORTS[name]
            path = f"{out_root.rstrip('/')}/{name}"
            if kind == "terms":
                if not is_complete(spark, path):
                    publish_top_terms(spark, built[name], path)
                back = read_top_terms(spark, path)
                parts.append(back.select(F.lit(name).alias("report"), "grp", "term", "rnk",
                                         F.col("n").cast("double").alias("value")))
            else:
                dtype = reports.METRIC_TYPES[field]
                if not is_complete(spark, path):
                    publish_ranked(spark, built[name], path, field, dtype)
                back = read_ranked(spark, path, field, dtype)
                parts.append(back.select(F.lit(name).alias("report"), "grp",
                                         F.lit(None).cast("string").alias("term"),
                                         F.lit(None).cast("bigint").alias("rnk"),
                                         F.col(field).cast("double").alias("value")))
    finally:
        for df in shared:
            df.unpersist()
        kept.unpersist()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
