"""Per-group aggregates over the comment table.

Each takes ``by``, a column name or ``'*'`` for the single group 'ALL'.  Rows
whose measure is NULL are dropped *before* grouping, so a group with no usable
rows is absent rather than reported with a NULL metric, and empty input gives
no rows even for 'ALL'.  Spark plans every one as a partial (map-side) hash
aggregate, an exchange on the group key and a final aggregate; a hot group
such as 'ALL' therefore ships one partial row per task, never its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.functions.text import token_array
from threadscope.operators.grouping import require_columns, with_group


def explode_terms(df: DataFrame, field: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence of ``field`` (column ``term``)."""
    require_columns(df, field)
    return df.select(*keep, F.explode(token_array(field)).alias("term"))


def term_counts(df: DataFrame, field: str, by: str,
                vocabulary: DataFrame | list[str] | None = None) -> DataFrame:
    """``(grp, term, n)``: occurrences of each normalized token of ``field``.

    ``vocabulary`` restricts the count to a fixed term list: a Python list is
    applied as an ``IN`` filter before the shuffle; a DataFrame with a
    ``term`` column is applied as a semi join.
    """
    needed = [field] if by in ("*", field) else [field, by]
    require_columns(df, *needed)
    grouped = with_group(df.select(*needed), by)
    tokens = explode_terms(grouped, field, keep=("grp",))
    if isinstance(vocabulary, list):
        tokens = tokens.filter(F.col("term").isin(vocabulary))
    elif vocabulary is not None:
        tokens = tokens.join(vocabulary.select("term").distinct(), "term", "left_semi")
    return tokens.groupBy("grp", "term").agg(F.count(F.lit(1)).alias("n"))


def is_gilded(gilded: str = "gilded"):
    """``gilded > 0``; NULL gilded is not gilded."""
    return F.coalesce(F.col(gilded) > 0, F.lit(False))


def vote_volume(ups: str = "ups", downs: str = "downs"):
    """``ups + downs`` in 64 bits; NULL when either is NULL or the sum is out of range."""
    return F.try_add(F.col(ups).cast("bigint"), F.col(downs).cast("bigint"))


def average_score(df: DataFrame, by: str, score: str = "score") -> DataFrame:
    """``(grp, avg_score)``: mean of non-null scores; negatives count."""
    require_columns(df, score)
    kept = with_group(df.filter(F.col(score).isNotNull()), by)
    return kept.groupBy("grp").agg(F.avg(F.col(score).cast("double")).alias("avg_score"))


def gilded_count(df: DataFrame, by: str, gilded: str = "gilded") -> DataFrame:
    """``(grp, n_gilded)``: gilded *comments* (gilded = 3 counts once)."""
    require_columns(df, gilded)
    kept = with_group(df.filter(F.col(gilded) > 0), by)
    return kept.groupBy("grp").agg(F.count(F.lit(1)).alias("n_gilded"))


def gildings_total(df: DataFrame, by: str, gilded: str = "gilded") -> DataFrame:
    """``(grp, gildings)``: sum of gilded over rows with gilded > 0."""
    require_columns(df, gilded)
    kept = with_group(df.filter(F.col(gilded) > 0), by)
    return kept.groupBy("grp").agg(F.sum(F.col(gilded).cast("bigint")).alias("gildings"))


def gild_rate(df: DataFrame, by: str, gilded: str = "gilded") -> DataFrame:
    """``(grp, gild_rate)``: share of rows with gilded > 0, from 0 to 1."""
    require_columns(df, gilded)
    kept = with_group(df.filter(F.col(gilded).isNotNull()), by)
    return kept.groupBy("grp").agg(
        F.avg((F.col(gilded) > 0).cast("double")).alias("gild_rate"))


def vote_total(df: DataFrame, by: str, ups: str = "ups", downs: str = "downs") -> DataFrame:
    """``(grp, votes)``: sum of positive per-row ``ups + downs``."""
    require_columns(df, ups, downs)
    kept = with_group(df.withColumn("_volume", vote_volume(ups, downs))
                      .filter(F.col("_volume") > 0), by)
    return kept.groupBy("grp").agg(F.sum("_volume").alias("votes"))


METRICS = {
    "avg_score": average_score,
    "n_gilded": gilded_count,
    "gild_rate": gild_rate,
    "votes": vote_total,
}


def metric_by(df: DataFrame, metric: str, by: str) -> DataFrame:
    """``(grp, value)`` for one of :data:`METRICS`, the value as a double."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; choose one of {sorted(METRICS)}")
    out = METRICS[metric](df, by)
    return out.select("grp", F.col(metric).cast("double").alias("value"))
