"""Finding phrases of a list in texts, and what they do to scores.

A few phrases are looked for in every text.  With a longer list, a text meets only
those phrases of which it holds a certain rare run of a few characters.  So the work
follows the texts and the phrases found, not texts times phrases.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadscope.operators.grouping import require_columns
from threadscope.operators.threads import cut_lineage

RUN = 4  # characters of a run; shorter phrases are runs themselves
SHORT_LIST = 50  # phrases that are faster to look for one by one
SHOWN = 0.01  # share of the texts that show how common runs are


def _runs(text: str, size: int) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.col(text), F.lit(f"(?s)(?=(.{{{size}}}))"), F.lit(1)))


def rows_with_phrases(df: DataFrame, text: str, phrases: DataFrame) -> DataFrame:
    """Rows of ``df`` once for each distinct phrase in column ``keyword`` of
    ``phrases`` that their ``text`` holds, exactly as written.

    An empty phrase is in every text; null texts and null phrases match nothing.
    """
    wanted = cut_lineage(phrases.select("keyword").filter("keyword is not null").distinct())
    few = [r[0] for r in wanted.limit(SHORT_LIST + 1).collect()]
    if not few:
        return df.limit(0).withColumn("keyword", F.lit(None).cast("string"))
    if len(few) <= SHORT_LIST:
        held = F.array(*[F.when(F.col(text).contains(F.lit(p)), F.lit(p)) for p in few])
        return df.select("*", F.explode(F.array_compact(held)).alias("keyword"))
    size = F.least(F.length("keyword"), F.lit(RUN))
    sizes = [r[0] for r in wanted.select(size).distinct().collect()]  # at most five numbers
    of_phrases = reduce(DataFrame.union, [
        wanted.filter(size == n).select("keyword", F.explode(_runs("keyword", n)).alias("text_run")) for n in sizes])
    in_texts = F.explode(F.array_distinct(F.concat(*[_runs(text, n) for n in sizes]))).alias("text_run")

    # A few texts show which runs are rare. That only saves work: any run of a phrase finds it.
    known = cut_lineage(of_phrases)
    common = df.sample(SHOWN, seed=1).select(in_texts).groupBy("text_run").agg(F.count(F.lit(1)).alias("n"))
    keys = cut_lineage(known.join(common, "text_run", "left").groupBy("keyword").agg(
        F.min_by("text_run", F.struct(F.coalesce("n", F.lit(0)), -F.length("text_run"), "text_run")).alias("text_run")))
    return df.select("*", in_texts).join(keys, "text_run").filter(F.col(text).contains(F.col("keyword"))).drop("text_run")


def _resample(kinds: DataFrame, draws: int, seed: int) -> DataFrame:
    """Sums of each draw of threads: ``(keyword, grp, draw, n_with, s_with, n_without, s_without)``.

    Every thread comes as often as a Poisson number of mean 1 says, so ``threads``
    equal ones come as often as one number of that mean.  A number depends only on
    the seed and the kind of thread, not on where its row lies."""
    values = ["n_with", "s_with", "n_without", "s_without"]

    def draw(batches):
        import numpy as np
        import pandas as pd
        for batch in batches:
            for (keyword, grp), rows in batch.groupby(["keyword", "grp"], sort=False):
                sums = np.zeros((len(values), draws))
                for code, threads, *row in rows[["code", "threads", *values]].itertuples(index=False):
                    times = np.random.default_rng([seed, int(code) % 2**64]).poisson(threads, draws)
                    sums += np.outer(row, times)
                yield pd.DataFrame({"keyword": keyword, "grp": grp, "draw": range(draws), **dict(zip(values, sums))})

    coded = kinds.withColumn("code", F.xxhash64("keyword", "grp", *values))
    # Large groups, such as that of all comments, are spread over several tasks.
    spread = coded.repartition("keyword", "grp", F.pmod("code", F.lit(32))).sortWithinPartitions("keyword", "grp")
    drawn = spread.mapInPandas(draw, "keyword string, grp string, draw int, " + ", ".join(f"{v} double" for v in values))
    return drawn.groupBy("keyword", "grp", "draw").agg(*[F.sum(v).alias(v) for v in values])


def keyword_score_ranges(comments: DataFrame, keywords: DataFrame, least_threads: int = 20,
                         draws: int = 2000, seed: int = 1) -> DataFrame:
    """``(keyword, grp, n_with, n_without, diff, low, high)``: by how much the mean score
    of comments with a phrase differs from that of the others, and the range that
    holds 95 % of the differences when threads are drawn anew.

    Whole threads are drawn, as comments of one thread resemble each other.  Groups
    are all comments and each subreddit; both sides need ``least_threads`` threads.
    Comments without body, score or thread don't count.
    """
    require_columns(comments, "body", "score", "link_id", "subreddit")
    kept = (comments.filter("body is not null and score is not null and link_id is not null")
            .select("body", "link_id", F.array_compact(F.array(F.lit("ALL"), "subreddit")).alias("groups"),
                    F.col("score").cast("decimal(38,0)").alias("score")))
    each = F.explode("groups").alias("grp")
    threads = cut_lineage(kept.select("link_id", "score", each).groupBy("grp", "link_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("s")))
    holding = cut_lineage(
        rows_with_phrases(kept, "body", keywords).select("keyword", "link_id", "score", each)
        .groupBy("keyword", "grp", "link_id").agg(F.count(F.lit(1)).alias("n_with"), F.sum("score").alias("s_with"))
        .join(threads, ["grp", "link_id"])
        .select("keyword", "grp", "n", "s", "n_with", "s_with", (F.col("n") - F.col("n_with")).alias("n_without"),
                (F.col("s") - F.col("s_with")).alias("s_without")))

    totals = threads.groupBy("grp").agg(F.count(F.lit(1)).alias("threads"), F.sum("n").alias("n"), F.sum("s").alias("s"))
    sides = holding.groupBy("keyword", "grp").agg(
        F.count(F.lit(1)).alias("holding"), F.count_if(F.col("n_without") == 0).alias("full"),
        F.sum("n_with").alias("n_with"), F.sum("s_with").alias("s_with")).join(totals, "grp")
    mean = lambda s, n: s.cast("double") / n
    n_without = F.col("n") - F.col("n_with")
    judged = cut_lineage(
        sides.filter((F.col("holding") >= least_threads) & (F.col("threads") - F.col("full") >= least_threads))
        .select("keyword", "grp", "n_with", n_without.alias("n_without"),
                (mean(F.col("s_with"), F.col("n_with")) - mean(F.col("s") - F.col("s_with"), n_without)).alias("diff")))

    # Equal threads are counted, not listed.  Those without the phrase are all threads
    # of the group less those that hold it.
    pairs = judged.select("keyword", "grp")
    held = holding.join(pairs, ["keyword", "grp"], "left_semi")
    less = held.groupBy("keyword", "grp", "n", "s").agg((-F.count(F.lit(1))).alias("threads"))
    every = pairs.join(threads.groupBy("grp", "n", "s").agg(F.count(F.lit(1)).alias("threads")), "grp")
    lacking = every.unionByName(less).groupBy("keyword", "grp", "n", "s").agg(F.sum("threads").alias("threads"))
    as_double = lambda *names: [F.col(c).cast("double").alias(a) for c, a in names]
    kinds = (held.groupBy("keyword", "grp", "n_with", "s_with", "n_without", "s_without")
             .agg(F.count(F.lit(1)).alias("threads"))
             .select("keyword", "grp", "threads", *as_double(*[(c, c) for c in ("n_with", "s_with", "n_without", "s_without")]))
             .unionByName(lacking.filter("threads > 0").select(
                 "keyword", "grp", "threads", F.lit(0.0).alias("n_with"), F.lit(0.0).alias("s_with"),
                 *as_double(("n", "n_without"), ("s", "s_without")))))
    drawn = _resample(kinds, draws, seed).filter("n_with > 0 and n_without > 0")
    diff = F.col("s_with") / F.col("n_with") - F.col("s_without") / F.col("n_without")
    ends = drawn.groupBy("keyword", "grp").agg(
        F.percentile(diff, F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    return judged.join(ends, ["keyword", "grp"]).select(
        "keyword", "grp", "n_with", "n_without", "diff", F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"))
