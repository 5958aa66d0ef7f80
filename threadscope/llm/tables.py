"""Reading the corpus tables and cutting lineage with written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadscope.session import fresh_output_dir


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` computed once, written as Parquet and read back.

    The table goes to a fresh folder below the session's shared checkpoint
    folder, so later steps neither repeat the work nor depend on files that
    only one executor holds.
    """
    path = fresh_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
