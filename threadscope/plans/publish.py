"""Write a report as tab-separated text and read it back as the job's result.

Every job ends here: the result is materialized once into its output folder in
the standard line layouts, and the returned DataFrame is that folder read back
with typed columns.  Callers that collect the result therefore read a finished
report instead of recomputing the plan.

Layouts:

* top-k terms: ``group<TAB>count<TAB>term``, one file, by group then rank;
* ranked metrics: ``metric<TAB>group``, one file, in rank order;
* full term counts: ``group<TAB>term<TAB>count``, many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadscope.sources.sinks import read_tsv, write_tsv


def publish_top_terms(spark: SparkSession, result: DataFrame, path: str) -> DataFrame:
    """Write ``(grp, term, n, rnk)`` and read it back with ``rnk`` renumbered
    from the file (ties were already broken by term).  A group has a few terms only."""
    write_tsv(result.orderBy("grp", "rnk"), path, ["grp", "n", "term"], single_file=True, few_rows=True)
    return read_top_terms(spark, path)


def read_top_terms(spark: SparkSession, path: str) -> DataFrame:
    """A written top-k terms report as ``(grp, term, n, rnk)``."""
    back = read_tsv(spark, path, [("grp", "string"), ("n", "bigint"), ("term", "string")])
    w = Window.partitionBy("grp").orderBy(F.col("n").desc(), F.col("term").asc())
    return back.select("grp", "term", "n", F.row_number().over(w).cast("bigint").alias("rnk"))


def publish_ranked(spark: SparkSession, result: DataFrame, path: str,
                   metric: str, dtype: str, group: str = "grp") -> DataFrame:
    """Write ``metric<TAB>group`` in rank order to one file; read it back."""
    write_tsv(result, path, [metric, group], single_file=True)
    return read_ranked(spark, path, metric, dtype, group)


def read_ranked(spark: SparkSession, path: str, metric: str, dtype: str,
                group: str = "grp") -> DataFrame:
    """A written ranked metric report as ``(group, metric)``, in file order."""
    back = read_tsv(spark, path, [(metric, dtype), (group, "string")])
    return back.select(group, metric)


def publish_term_counts(spark: SparkSession, result: DataFrame, path: str) -> DataFrame:
    """Write ``group<TAB>term<TAB>count`` in parallel files; read it back."""
    write_tsv(result, path, ["grp", "term", "n"])
    return read_tsv(spark, path, [("grp", "string"), ("term", "string"), ("n", "bigint")])
