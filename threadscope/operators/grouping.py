"""Group keys: one column chosen at run time, or the constant group 'ALL'."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL = "*"
ALL_GROUP = "ALL"


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ``ValueError`` naming any column that ``df`` lacks."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown column(s) {missing}; available: {df.columns}")


def group_column(df: DataFrame, by: str) -> Column:
    """``lit('ALL')`` for ``'*'``, else the column as text (case kept)."""
    if by == ALL:
        return F.lit(ALL_GROUP)
    require_columns(df, by)
    return F.col(by).cast("string")


def with_group(df: DataFrame, by: str, name: str = "grp") -> DataFrame:
    """Add the group column and drop rows whose group is NULL."""
    g = group_column(df, by)
    out = df.withColumn(name, g)
    return out if by == ALL else out.filter(F.col(name).isNotNull())
