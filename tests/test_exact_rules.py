"""Number, time and sampling rules that must hold on any cluster layout."""

import json

from pyspark.sql import functions as F

from threadscope.operators import analyses as an
from threadscope.operators.models import gild_term_effects
from threadscope.sources.results import metric_lines

# Made-up dump lines.
FILE = "dumps/comments_2014-02/a.jsonl"


def lines_of(spark, objects):
    return spark.createDataFrame([(FILE, i, json.dumps(o)) for i, o in enumerate(objects)],
                                 "file_name string, line_no long, line string")


def test_sample_is_the_same_for_any_partitioning(spark):
    df = spark.range(300).select(F.lit("s").alias("subreddit"), (F.col("id") % 150).alias("n"))
    draw = lambda parts: sorted(r["n"] for r in an.sample_per_group(
        df.repartition(parts), 40, columns=("subreddit", "n")).collect())
    assert draw(2) == draw(7) and len(draw(2)) == 40


def test_frequent_terms_are_found_in_one_pass(spark):
    df = spark.createDataFrame([("a a a b b c",), ("a b",)], "body string")
    assert [tuple(r) for r in an.approx_top_terms(df, k=2).collect()] == [("a", 4, 1), ("b", 3, 2)]


def test_every_word_has_a_gild_effect(spark):
    words = [f"w{i}" for i in range(500)]
    rows = [(f"{w} lucky", int(i % 2 == 0), "s") for i, w in enumerate(words)]
    rows += [(f"{w} plainn", int(i % 10 == 0), "s") for i, w in enumerate(words)]
    effects = {r["term"]: r for r in gild_term_effects(
        spark.createDataFrame(rows, "body string, gilded long, subreddit string")).collect()}
    assert set(words) < set(effects)
    assert effects["lucky"]["odds_ratio"] > 3 > 1 > effects["plainn"]["odds_ratio"]
