"""Tab-separated result files of earlier first-stage jobs.

Term-count files hold ``GROUP_TERM<TAB>COUNT`` (the term follows the last
``_``, since groups may contain ``_`` but terms never do); metric files hold
``GROUP<TAB>NUMBER``.  Here they are a table of ``(folder, file_name,
line_no, line)`` rows, or read from a folder of files with
:func:`read_lines`.  Lines that do not fit the layout are set aside
with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.operators.ranking import top_k

_DIGITS = r"^[0-9]+\z"
_SIGNED = r"^-?[0-9]+\z"
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"


# What the folders of first-stage jobs hold, by the start of their names.
FOLDER_KINDS = {"wc_": "terms", "vote_count": "bigint", "gilded_count": "bigint",
                "average_score": "double", "gild_percent": "double"}


def folder_kind(folder: str) -> str | None:
    """``terms``, or the number type of a metric folder; None for other folders."""
    return next((kind for start, kind in FOLDER_KINDS.items() if folder.startswith(start)), None)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` from a folder of text files, compressed or
    not; finding line numbers would take a shuffle, so they are NULL."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"))


def _fields(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), "\t", -1)
    return lines.select("file_name", "line_no", "line",
                        F.size(parts).alias("_nf"),
                        parts.getItem(0).alias("_f1"),
                        F.when(F.size(parts) > 1, parts.getItem(1)).alias("_f2"))


def term_count_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, invalid)``: valid ``(grp, term, n)`` candidates and the other
    lines with a reason."""
    f = _fields(lines)
    cut = F.length("_f1") - F.length(F.substring_index("_f1", "_", -1))
    grp = F.expr("substring(_f1, 1, length(_f1) - length(substring_index(_f1, '_', -1)) - 1)")
    term = F.substring_index("_f1", "_", -1)
    n = F.col("_f2").try_cast("bigint")
    reason = (F.when(F.col("_nf") != 2, F.lit("field_count"))
              .when(~F.col("_f1").contains("_"), F.lit("no_underscore"))
              .when(term == "", F.lit("empty_term"))
              .when(~F.col("_f2").rlike(_DIGITS) | n.isNull(), F.lit("bad_count")))
    t = f.select("file_name", "line_no", "line", grp.alias("grp"), term.alias("term"),
                 n.alias("n"), reason.alias("reason"), cut.alias("_cut"))
    return (t.filter(F.col("reason").isNull()).select("grp", "term", "n"),
            t.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"))


def metric_lines(lines: DataFrame, dtype: str) -> tuple[DataFrame, DataFrame]:
    """``(valid, invalid)``: valid ``(grp, metric)`` rows (``bigint`` or
    ``double``) and the other lines with a reason."""
    f = _fields(lines)
    if dtype == "bigint":
        metric = F.col("_f2").try_cast("bigint")
        ok = F.col("_f2").rlike(_SIGNED) & metric.isNotNull()
    elif dtype == "double":
        metric = F.col("_f2").try_cast("double")
        ok = F.col("_f2").rlike(_DECIMAL) & metric.isNotNull() & ~F.isnan(metric) \
            & (F.abs(metric) != F.lit(float("inf")))
    else:
        raise ValueError(f"unsupported metric type {dtype!r}")
    reason = (F.when(F.col("_nf") != 2, F.lit("field_count"))
              .when(~ok, F.lit("bad_number")))
    t = f.select("file_name", "line_no", "line", F.col("_f1").alias("grp"),
                 metric.alias("metric"), reason.alias("reason"))
    return (t.filter(F.col("reason").isNull()).select("grp", "metric"),
            t.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"))


def rank_term_counts(valid: DataFrame, k: int = 10) -> DataFrame:
    """``(grp, term, n, rnk)``: the ``k`` largest candidates per group, ties by
    term; candidates are not re-summed."""
    return top_k(valid, k).select("grp", "term", "n", "rnk")


def rank_metrics(valid: DataFrame) -> DataFrame:
    """Every line, ordered by metric descending, ties by group ascending."""
    return valid.orderBy(F.col("metric").desc(), F.col("grp").asc())
