"""Top-k per group and total orderings.

``top_k`` numbers rows within each group with ``row_number`` and keeps the
first ``k``.  Catalyst turns the filter into a ``WindowGroupLimit`` that runs
partially in every task before the exchange, so even a group holding a third
of all rows ships at most ``k`` rows per task to the final ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int = 10, group: str = "grp", value: str = "n",
          tie: str = "term", rank: str = "rnk") -> DataFrame:
    """Keep at most ``k`` rows per ``group``: larger ``value`` first, ties by
    ``tie`` ascending in byte order; ``rank`` numbers them 1, 2, ..."""
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(tie).asc())
    return (df.withColumn(rank, F.row_number().over(w).cast("bigint"))
              .filter(F.col(rank) <= k))


def top_overall(df: DataFrame, k: int, order: list, rank: str = "rnk") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` (a list of sort columns),
    numbered from 1.  Planned as a partial top-k in every task
    (``TakeOrderedAndProject``), then a numbering of at most ``k`` rows."""
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank, F.row_number().over(w).cast("bigint"))


def rank_groups(df: DataFrame, metric: str, group: str = "grp") -> DataFrame:
    """Every row, ordered by ``metric`` descending, ties by ``group`` ascending."""
    return df.orderBy(F.col(metric).desc(), F.col(group).asc())
