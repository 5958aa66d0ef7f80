"""threadscope: forum-comment analytics on Apache Spark.

The package is a set of plain functions from DataFrame to DataFrame:

* ``threadscope.functions`` - column expressions: the comment tokenizer,
  titles, n-grams and strict readers for fields of raw JSON lines.
* ``threadscope.sources`` - readers and writers: the typed comment table,
  raw JSON-lines dumps, tab-separated result files, format conversions.
* ``threadscope.operators`` - grouping, aggregation, top-k, ranking, reply
  threads, approximate summaries, upserts and models.
* ``threadscope.plans`` - the end-to-end reports and jobs built from them.
* ``threadscope.streaming`` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
