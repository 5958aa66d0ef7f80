"""The typed comment table and the term lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 21 fields of a crawled comment, in dump order.
COMMENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("link_id", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("subreddit_id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("ups", T.LongType()),
    T.StructField("downs", T.LongType()),
    T.StructField("gilded", T.LongType()),
    T.StructField("controversiality", T.LongType()),
    T.StructField("created_utc", T.LongType()),
    T.StructField("retrieved_on", T.LongType()),
    T.StructField("archived", T.BooleanType()),
    T.StructField("score_hidden", T.BooleanType()),
    T.StructField("edited", T.BooleanType()),
    T.StructField("distinguished", T.StringType()),
    T.StructField("author_flair_text", T.StringType()),
    T.StructField("author_flair_css_class", T.StringType()),
])

COMMENT_COLUMNS = [f.name for f in COMMENT_SCHEMA.fields]
STRING_FIELDS = [f.name for f in COMMENT_SCHEMA.fields if f.dataType == T.StringType()]
INT_FIELDS = [f.name for f in COMMENT_SCHEMA.fields if f.dataType == T.LongType()]
BOOL_FIELDS = [f.name for f in COMMENT_SCHEMA.fields if f.dataType == T.BooleanType()]

# Internet acronyms counted by the acronym reports, used when no term list is given.
DEFAULT_ACRONYMS = ["lol", "afaik", "ama", "ccw", "cmv", "dae", "imo", "wip", "rofl", "smh"]

# Case-sensitive phrases whose effect on score the keyword analyses measure.
DEFAULT_KEYWORDS = ["AMAZING!", "Spread the word!"]


def table_path(tables_dir: str, name: str) -> str:
    """``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_comments(spark: SparkSession, path: str) -> DataFrame:
    """The typed comment table (Parquet), columns in dump order."""
    df = spark.read.parquet(path)
    missing = [c for c in COMMENT_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks comment columns {missing}")
    return df


def read_term_list(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """The terms of one list of a ``(list_name, term)`` table, as ``term``."""
    return (spark.read.parquet(path).filter(F.col("list_name") == list_name)
            .select("term").distinct())


def read_terms(spark: SparkSession, path: str) -> DataFrame:
    """The distinct lines of a text file that are not empty, as ``term``."""
    return spark.read.text(path).select(F.col("value").alias("term")).filter("term != ''").distinct()
