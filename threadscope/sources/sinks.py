"""Tab-separated text output, the format of every report.

Lines are headerless, fields are separated by one tab, and the output folder is
replaced.  A value holding a tab, CR or LF would corrupt the line layout, so it
fails the write (inside the JVM) instead of being written.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.session import checkpoint_root

_LAYOUT_BREAKERS = "[\t\r\n]"


def _field(df: DataFrame, name: str):
    text = F.col(name).cast("string")
    safe = F.when(
        text.rlike(_LAYOUT_BREAKERS),
        F.raise_error(F.concat(F.lit(f"tab or line break in column {name}: "), text)),
    ).otherwise(text)
    return F.coalesce(safe, F.lit(""))


def tsv_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """One ``value`` column: the chosen columns joined by tabs."""
    return df.select(F.concat_ws("\t", *[_field(df, c) for c in columns]).alias("value"))


def write_tsv(df: DataFrame, path: str, columns: list[str], single_file: bool = False,
              few_rows: bool = False) -> None:
    """Replace ``path`` with tab-separated text of ``columns``.

    ``single_file`` writes one file in the frame's order.  The lines are first
    sorted and saved in many tasks, each with its own range of them; the last
    task only joins these parts in order.  With ``few_rows`` it sorts them itself.
    """
    lines = tsv_lines(df, columns)
    if single_file and few_rows:
        lines = lines.coalesce(1)
    elif single_file:
        checkpoint_root(df.sparkSession)
        sorted_lines = lines.persist(StorageLevel.MEMORY_AND_DISK)  # so that saving doesn't sort twice
        lines = sorted_lines.checkpoint().coalesce(1)
        sorted_lines.unpersist()
    lines.write.mode("overwrite").option("lineSep", "\n").text(path)


def read_tsv(spark: SparkSession, path: str, schema: list[tuple[str, str]]) -> DataFrame:
    """Read headerless tab-separated text back into typed columns.

    ``schema`` lists ``(name, spark_type)`` in file order.  Lines keep file
    order, so a single-file ranked report reads back in rank order.
    """
    parts = F.split(F.col("value"), "\t", -1)
    cols = []
    for i, (name, dtype) in enumerate(schema):
        raw = parts.getItem(i)
        cols.append((raw if dtype == "string" else F.nullif(raw, F.lit("")).cast(dtype)).alias(name))
    return spark.read.option("lineSep", "\n").text(path).select(*cols)
