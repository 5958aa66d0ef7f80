"""Keep one current row per comment id, the most recently crawled winning.

The merge is a single aggregation by id that keeps the greatest row by
``(retrieved_on is known, retrieved_on, whole row)``.  ``max`` is associative,
commutative and idempotent, so merging batches in any order or split, or
merging the same batch again, gives the same table; ties at the greatest
``retrieved_on`` are broken by the row's content, deterministically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.operators.grouping import require_columns


def latest_per_id(rows: DataFrame, key: str = "id", version: str = "retrieved_on") -> DataFrame:
    """One row per non-null ``key``: the row with the greatest ``version``
    (NULL ranks lowest), all columns taken whole from that row."""
    require_columns(rows, key, version)
    cols = rows.columns
    rank = F.struct(F.col(version).isNotNull().alias("_known"), F.col(version).alias("_v"),
                    *[F.col(c).alias(f"_c{i}") for i, c in enumerate(cols)])
    best = (rows.filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.max(rank).alias("_best")))
    return best.select(*[F.col(f"_best._c{i}").alias(c) for i, c in enumerate(cols)])


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str = "id",
                 version: str = "retrieved_on") -> DataFrame:
    """The table after merging ``batch`` into ``current``: an incoming row
    replaces the stored row of its id only when it ranks higher; new ids are
    inserted."""
    rows = batch if current is None else current.unionByName(batch.select(*current.columns))
    return latest_per_id(rows, key, version)
