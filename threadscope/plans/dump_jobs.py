"""Jobs over raw dump lines, legacy result files and table maintenance.

Each ``run_*`` function takes a session and the folder holding the tables
(``comment_lines.parquet``, ``result_lines.parquet``, ``comments.parquet``,
``term_lists.parquet``).  Output folders default to fresh folders under the
session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.operators import aggregates as agg
from threadscope.operators.ranking import rank_groups
from threadscope.operators.upsert import merge_latest
from threadscope.plans import incremental, reports
from threadscope.plans.batch import report_batch
from threadscope.plans.jobs import acronyms_of, comments_of
from threadscope.plans.publish import publish_ranked, publish_top_terms
from threadscope.sources import dumps, results
from threadscope.sources.convert import check_disjoint, read_jsonl, write_jsonl
from threadscope.sources.storage import is_complete, list_dirs
from threadscope.sources.tables import COMMENT_SCHEMA, DEFAULT_ACRONYMS, read_table
from threadscope.session import fresh_output_dir


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or fresh_output_dir(spark, job)


def lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comment_lines").select("file_name", "line_no", "line")


def result_lines_of(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    return (read_table(spark, tables_dir, "result_lines")
            .filter(F.col("folder") == folder).select("file_name", "line_no", "line"))


# --- dump lines ----------------------------------------------------------------

def run_parse_comment_lines(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Parse dump lines into the typed comment table and set bad lines aside with
    their reason, in one pass; ``dumps.read_by_status`` reads both from ``out_dir``."""
    path = _out(spark, out_dir, "parse_comment_lines")
    return dumps.store_by_status(dumps.typed_lines(lines_of(spark, tables_dir)), path)[0]


def run_bad_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable lines per dump file."""
    return dumps.bad_line_report(lines_of(spark, tables_dir))


def run_late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines filed under a later (or earlier) month than they were posted."""
    return dumps.late_line_report(lines_of(spark, tables_dir))


def run_dedupe_dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct line text at its first occurrence."""
    return dumps.dedupe_lines(lines_of(spark, tables_dir))


def run_extract_comment_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields with defaults from good dump lines."""
    return dumps.extract_comment_fields(lines_of(spark, tables_dir))


def compact_dump_files(spark: SparkSession, src: str, dst: str, num_files: int) -> DataFrame:
    """Merge the text files under ``src`` into ``num_files`` files in ``dst``.

    Each line is read from its own file (a file without a final newline never
    runs into the next), redistributed, and written unchanged; the sources
    stay in place.  The write commits only when every task has succeeded, so
    a stopped run leaves no partial output and a rerun replaces it whole.
    Returns the written lines read back.
    """
    check_disjoint(src, dst)
    if num_files < 1:
        raise ValueError("num_files must be at least 1")
    lines = spark.read.option("lineSep", "\n").text(src)
    lines.repartition(num_files).write.mode("overwrite").option("lineSep", "\n").text(dst)
    return spark.read.option("lineSep", "\n").text(dst).select(F.col("value").alias("line"))


def _skipped(spark: SparkSession, skipped: DataFrame, path: str) -> None:
    skipped.write.mode("overwrite").parquet(path)


def _from_dumps_metric(spark, tables_dir, out_dir, job, strings, ints, compute, metric, dtype):
    path = _out(spark, out_dir, job)
    kept, _ = dumps.store_by_status(dumps.needed_fields(lines_of(spark, tables_dir), strings, ints), f"{path}/lines")
    return publish_ranked(spark, compute(kept), f"{path}/report", metric, dtype)


def run_avg_score_by_subreddit_from_dumps(spark: SparkSession, tables_dir: str,
                                          out_dir: str | None = None) -> DataFrame:
    """Mean score per subreddit straight from dump lines, ranked."""
    return _from_dumps_metric(
        spark, tables_dir, out_dir, "avg_score_by_subreddit_from_dumps", ["subreddit"], ["score"],
        lambda k: rank_groups(agg.average_score(k, "subreddit"), "avg_score"), "avg_score", "double")


def run_votes_by_subreddit_from_dumps(spark: SparkSession, tables_dir: str,
                                      out_dir: str | None = None) -> DataFrame:
    """Positive vote volume per subreddit straight from dump lines, ranked."""
    return _from_dumps_metric(
        spark, tables_dir, out_dir, "votes_by_subreddit_from_dumps", ["subreddit"], ["ups", "downs"],
        lambda k: rank_groups(agg.vote_total(k, "subreddit"), "votes"), "votes", "bigint")


def run_gilded_by_author_from_dumps(spark: SparkSession, tables_dir: str,
                                    out_dir: str | None = None) -> DataFrame:
    """Gilded comments per author straight from dump lines, ranked."""
    return _from_dumps_metric(
        spark, tables_dir, out_dir, "gilded_by_author_from_dumps", ["author"], ["gilded"],
        lambda k: rank_groups(agg.gilded_count(k, "author"), "n_gilded"), "n_gilded", "bigint")


def run_gild_rate_by_subreddit_from_dumps(spark: SparkSession, tables_dir: str,
                                          out_dir: str | None = None) -> DataFrame:
    """Share of gilded comments per subreddit straight from dump lines, ranked."""
    return _from_dumps_metric(
        spark, tables_dir, out_dir, "gild_rate_by_subreddit_from_dumps", ["subreddit"], ["gilded"],
        lambda k: rank_groups(agg.gild_rate(k, "subreddit"), "gild_rate"), "gild_rate", "double")


def run_top_words_by_subreddit_from_dumps(spark: SparkSession, tables_dir: str,
                                          out_dir: str | None = None) -> DataFrame:
    """The flagship ranking straight from dump lines."""
    path = _out(spark, out_dir, "top_words_by_subreddit_from_dumps")
    lines = dumps.needed_fields(lines_of(spark, tables_dir), ["subreddit", "body"], [])
    kept, _ = dumps.store_by_status(lines, f"{path}/lines")
    return publish_top_terms(spark, reports.top_words_by_subreddit(kept), f"{path}/report")


# --- legacy result files ------------------------------------------------------------

def run_rank_term_count_files(spark: SparkSession, tables_dir: str,
                              folder: str = "wc_body_group_by_subreddit",
                              out_dir: str | None = None) -> DataFrame:
    """Top ten terms per group from first-stage term-count files."""
    path = _out(spark, out_dir, "rank_term_count_files")
    valid, invalid = results.term_count_lines(result_lines_of(spark, tables_dir, folder))
    _skipped(spark, invalid, f"{path}/invalid")
    return publish_top_terms(spark, results.rank_term_counts(valid), f"{path}/report")


def run_rank_integer_metric_files(spark: SparkSession, tables_dir: str,
                                  folder: str = "vote_count_subreddit",
                                  out_dir: str | None = None) -> DataFrame:
    """Every line of first-stage integer metric files, ranked."""
    path = _out(spark, out_dir, "rank_integer_metric_files")
    valid, invalid = results.metric_lines(result_lines_of(spark, tables_dir, folder), "bigint")
    _skipped(spark, invalid, f"{path}/invalid")
    return publish_ranked(spark, results.rank_metrics(valid), f"{path}/report", "metric", "bigint")


def run_rank_decimal_metric_files(spark: SparkSession, tables_dir: str,
                                  folder: str = "average_score_subreddit",
                                  out_dir: str | None = None) -> DataFrame:
    """Every line of first-stage decimal metric files, ranked."""
    path = _out(spark, out_dir, "rank_decimal_metric_files")
    valid, invalid = results.metric_lines(result_lines_of(spark, tables_dir, folder), "double")
    _skipped(spark, invalid, f"{path}/invalid")
    return publish_ranked(spark, results.rank_metrics(valid), f"{path}/report", "metric", "double")


def rank_result_folders(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Rank every result folder below ``src`` into one file each below ``dst/ranked``.

    A folder's name tells what its lines hold (``results.folder_kind``); invalid lines go to ``dst/invalid``.  Returns
    all rankings as ``(folder, grp, term, rnk, value)``.
    """
    check_disjoint(src, dst)
    out = spark.createDataFrame([], "folder string, grp string, term string, rnk bigint, value double")
    for folder in list_dirs(spark, src):
        lines = results.read_lines(spark, f"{src}/{folder}")
        kind = results.folder_kind(folder)
        if kind is None:
            continue
        if kind == "terms":
            valid, invalid = results.term_count_lines(lines)
            ranked = publish_top_terms(spark, results.rank_term_counts(valid), f"{dst}/ranked/{folder}")
            ranked = ranked.withColumnRenamed("n", "value")
        else:
            valid, invalid = results.metric_lines(lines, kind)
            ranked = publish_ranked(spark, results.rank_metrics(valid), f"{dst}/ranked/{folder}", "metric", kind)
            ranked = ranked.withColumnRenamed("metric", "value")
        _skipped(spark, invalid, f"{dst}/invalid/{folder}")
        out = out.unionByName(ranked.withColumns({"folder": F.lit(folder), "value": F.col("value").cast("double")}),
                              allowMissingColumns=True)
    return out


# --- table maintenance ----------------------------------------------------------------

def upsert_into(spark: SparkSession, target_dir: str, batch: DataFrame, version: int) -> DataFrame:
    """Merge ``batch`` into the table at ``target_dir`` and commit the result
    as snapshot ``version`` (a new folder; the previous snapshot is read, never
    written).  Returns the new snapshot."""
    done = sorted((int(n.split("=", 1)[1]) for n in list_dirs(spark, target_dir)
                   if n.startswith("version=") and is_complete(spark, f"{target_dir}/{n}")))
    prior = [v for v in done if v < version]
    current = spark.read.parquet(f"{target_dir}/version={prior[-1]}") if prior else None
    path = f"{target_dir}/version={version}"
    merge_latest(current, batch.select(*COMMENT_SCHEMA.fieldNames())) \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_upsert_latest_comments(spark: SparkSession, tables_dir: str,
                               target_dir: str | None = None) -> DataFrame:
    """Merge the comment table into a one-row-per-id table (newest crawl
    wins), committed as the next snapshot of ``target_dir``."""
    path = _out(spark, target_dir, "latest_comments")
    versions = [int(n.split("=", 1)[1]) for n in list_dirs(spark, path) if n.startswith("version=")]
    nxt = max(versions, default=0) + 1
    return upsert_into(spark, path, comments_of(spark, tables_dir), nxt).select(
        *COMMENT_SCHEMA.fieldNames())


def run_incremental_subreddit_totals(spark: SparkSession, tables_dir: str,
                                     state_dir: str | None = None) -> DataFrame:
    """Merge every monthly dump folder not yet merged into the stored totals
    and return the running totals."""
    path = _out(spark, state_dir, "subreddit_totals")
    lines = lines_of(spark, tables_dir)
    done = set(incremental.merged_folders(spark, path))
    new = [m for m in incremental.folder_months(lines) if m not in done]
    if new:
        incremental.merge_folders(spark, lines, new, path)
    return incremental.running_totals(spark, path)


def run_report_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The seventeen standard reports in one resumable job."""
    path = _out(spark, out_dir, "report_batch")
    return report_batch(spark, comments_of(spark, tables_dir), acronyms_of(spark, tables_dir), path)


def run_reports_from_dumps(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The seventeen standard reports straight from dump lines."""
    return reports_from_lines(spark, lines_of(spark, tables_dir), _out(spark, out_dir, "reports_from_dumps"),
                              acronyms=acronyms_of(spark, tables_dir))


def reports_from_lines(spark: SparkSession, lines: DataFrame, out_dir: str, names: list[str] | None = None,
                       acronyms: DataFrame | list[str] | None = None) -> DataFrame:
    """Standard reports (all unless ``names``) over raw dump lines, each in its own
    folder below ``out_dir/reports``; bad lines with their reason are kept in
    ``out_dir/lines``.  ``acronyms`` are the terms that the acronym reports count.

    Every line is parsed once: typed comments and bad lines are written together,
    in folders by status, and the reports read the comment columns they need.
    """
    split = dumps.with_status(lines)
    bad_line = F.when(F.col("status") != "good", F.struct(*lines.columns)).alias("bad_line")
    split = split.select(bad_line, *dumps.typed_fields(), "status")
    split.write.mode("overwrite").partitionBy("status").parquet(f"{out_dir}/lines")
    written = spark.read.schema(split.schema).parquet(f"{out_dir}/lines")
    return report_batch(spark, written.filter("status = 'good'"), DEFAULT_ACRONYMS if acronyms is None else acronyms,
                        f"{out_dir}/reports", names)


def run_dump_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the good dump lines of each month and the kinds of their values."""
    return dumps.schema_profile(spark, lines_of(spark, tables_dir))


def run_export_comments_jsonl(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None,
                              fields: tuple[str, ...] = ("id", "author", "subreddit", "body",
                                                         "score", "created_utc")) -> DataFrame:
    """Export chosen comment fields as JSON lines (NULLs written as null)."""
    path = _out(spark, out_dir, "export_comments_jsonl")
    comments = comments_of(spark, tables_dir)
    write_jsonl(comments, path, list(fields))
    schema = comments.select(*fields).schema
    return read_jsonl(spark, path, schema)
