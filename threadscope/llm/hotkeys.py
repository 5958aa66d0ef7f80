"""Joining rows with facts about their group, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 200


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """``rows`` (of which there are ``total``) with the columns of their group.

    ``groups`` has one row per ``key`` and its number of rows in ``size``.  Fewer
    than ``SHARES`` groups can each hold more than one part in ``SHARES`` of all
    rows, so these are broadcast.  The others are joined by a shuffle, in which no
    key brings more than that part to a task.  Rows without a group are left out.
    """
    large = F.col(size) * SHARES > F.lit(total)
    hot = F.broadcast(groups.filter(large))
    return rows.join(hot, key).unionByName(
        rows.join(hot.select(key), key, "left_anti").join(groups.filter(~large), key))
