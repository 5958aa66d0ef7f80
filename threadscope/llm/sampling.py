"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(labelled: DataFrame, docs: DataFrame, doc_id: str, text: str, label: str,
                    per_label: int) -> DataFrame:
    """``label`` and ``text`` of at most ``per_label`` documents of each label.

    ``labelled`` has ids and labels, ``docs`` the texts; rows without a label or a
    text are left out.  The choice follows a hash of the id, so it is the same on
    every cluster.  Each label first keeps about twice the wanted number of ids,
    those whose hash lies below a bound that its count gives, so a common label is
    never sorted whole.  The chosen ids, bounded in number, then go to the texts,
    which are not shuffled.
    """
    ids = labelled.filter(F.col(label).isNotNull()).select(F.col(doc_id).alias("id"), F.col(label).alias("label"))
    # One row per label; models hold every label in memory, so there are few.
    bounds = ids.groupBy("label").agg((2.0 * per_label / F.count(F.lit(1))).alias("bound"))
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / float(1 << 40)
    near = ids.withColumn("place", place).join(F.broadcast(bounds), "label").filter("place < bound")
    order = Window.partitionBy("label").orderBy("place", "id")
    chosen = (near.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_label)
              .select("id", "label").distinct())
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).filter("text is not null")
    return texts.join(F.broadcast(chosen), "id").select("id", "label", "text")
