"""Comment analyses beyond the standard reports: n-grams, lifts, profiles,
length and keyword effects, scorecards, time series, copy-paste texts and
author overlap.

All of them are declarative DataFrame plans.  Aggregations run partially in
every task before their exchange, so a hot group (one subreddit with a large
share of the rows, the constant group 'ALL', the '[deleted]' author) ships
partial rows only.  Distinct counts first reduce to distinct ``(group,
value)`` pairs, which Spark spreads over the cluster by both columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadscope.functions.text import body_title, ngrams, token_array
from threadscope.operators.aggregates import is_gilded, term_counts, vote_volume
from threadscope.operators.grouping import require_columns, with_group
from threadscope.operators.phrases import rows_with_phrases
from threadscope.operators.ranking import top_k, top_overall
from threadscope.operators.threads import cut_lineage

TOP_K = 10
TEXTS_A_TASK = 50_000  # counting their runs of three words takes up to some 540 MB
COMMON_WORDS = 40  # whose pairs show how common a pair must be
LISTED_WORDS = 500  # that are looked for in each text without a join


def utc_date(seconds: str) -> Column:
    """The UTC day of epoch seconds, whatever the session's time zone; NULL
    outside the years 1 to 9999."""
    t = F.col(seconds).cast("bigint")
    days = F.when(t.between(-62135596800, 253402300799), F.floor(t / 86400).cast("int"))
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def tasks_for(df: DataFrame) -> int:
    """Tasks among which the texts of ``df`` are ``TEXTS_A_TASK`` each at most."""
    return math.ceil(df.count() / TEXTS_A_TASK)


def in_small_tasks(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """The rows of texts dealt out so that no task gets many more than ``TEXTS_A_TASK``.

    A task holds or sorts what it makes of its texts, which is many times their size.
    """
    tasks = tasks_for(df) if tasks is None else tasks
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism)) if tasks > 1 else df


def ngram_counts(df: DataFrame, field: str, n: int, by: str) -> DataFrame:
    """``(grp, term, n)``: occurrences of each run of ``n`` tokens of ``field``.

    Most runs are rare, so the counts are nearly as many as the words.  Where the
    session's shuffle partitions are too few for them, they get as many as the texts.
    """
    require_columns(df, field)
    needed = [field] if by in ("*", field) else [field, by]
    tasks = tasks_for(df)
    grouped = with_group(in_small_tasks(df.select(*needed), tasks), by)
    tokens = grouped.select("grp", token_array(field).alias("tokens"))  # once per text
    grams = tokens.select("grp", F.explode(ngrams(F.col("tokens"), n)).alias("term"))
    if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        grams = grams.repartition(tasks, "term")  # also parts the pairs of group and run
    return grams.groupBy("grp", "term").agg(F.count(F.lit(1)).alias("n"))


def top_ngrams(df: DataFrame, field: str, n: int, by: str, k: int = TOP_K) -> DataFrame:
    """``(grp, term, n, rnk)``: the ``k`` commonest ``n``-grams per group."""
    return top_k(ngram_counts(df, field, n, by), k).select("grp", "term", "n", "rnk")


def comment_tokens(df: DataFrame, field: str = "body") -> DataFrame:
    """``(id, subreddit, pos, term)``: one row per token occurrence, ``pos``
    counting from 1 within its text."""
    require_columns(df, field, "id", "subreddit")
    return in_small_tasks(df.select("id", "subreddit", field)).select(
        "id", "subreddit",
        F.posexplode(token_array(field)).alias("pos", "term"),
    ).select("id", "subreddit", (F.col("pos") + 1).cast("bigint").alias("pos"), "term")


def term_gild_lift(df: DataFrame, min_comments: int = 50, field: str = "body") -> DataFrame:
    """``(term, n_comments, n_gilded, gild_rate, lift)`` for terms found in at
    least ``min_comments`` comments; lift is the term's gild rate over the rate
    of all considered comments (NULL when that rate is 0).

    The overall rate is a one-row aggregate joined by a constant key, so it is
    broadcast by construction (its size is one row).
    """
    require_columns(df, field, "gilded")
    kept = df.filter(F.col(field).isNotNull() & F.col("gilded").isNotNull())
    flagged = kept.select(F.array_distinct(token_array(field)).alias("terms"),
                          (F.col("gilded") > 0).cast("long").alias("g"))
    per_term = (flagged.select(F.explode("terms").alias("term"), "g")
                .groupBy("term")
                .agg(F.count(F.lit(1)).alias("n_comments"), F.sum("g").alias("n_gilded"))
                .filter(F.col("n_comments") >= min_comments))
    overall = flagged.agg(F.avg(F.col("g").cast("double")).alias("base_rate"))
    rate = F.col("n_gilded") / F.col("n_comments")
    return (per_term.crossJoin(F.broadcast(overall))
            .select("term", "n_comments", F.col("n_gilded").cast("bigint").alias("n_gilded"),
                    rate.alias("gild_rate"),
                    F.when(F.col("base_rate") > 0, rate / F.col("base_rate")).alias("lift")))


def controversy_profile(df: DataFrame, by: str = "subreddit") -> DataFrame:
    """Per group and controversial flag: rows, mean body length in code
    points, mean score and gild rate."""
    require_columns(df, "controversiality", "body", "score", "gilded")
    kept = with_group(df.filter(F.col("controversiality").isNotNull()), by)
    return kept.groupBy("grp", (F.col("controversiality") > 0).alias("controversial")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.char_length("body").cast("double")).alias("avg_length"),
        F.avg(F.col("score").cast("double")).alias("avg_score"),
        F.avg(F.when(F.col("gilded").isNotNull(), is_gilded().cast("double"))).alias("gild_rate"),
    )


def vote_tendency(df: DataFrame, by: str = "subreddit") -> DataFrame:
    """``(grp, total_ups, total_downs, up_share)`` over rows with both votes."""
    require_columns(df, "ups", "downs")
    kept = with_group(df.filter(F.col("ups").isNotNull() & F.col("downs").isNotNull()), by)
    out = kept.groupBy("grp").agg(F.sum(F.col("ups").cast("bigint")).alias("total_ups"),
                                  F.sum(F.col("downs").cast("bigint")).alias("total_downs"))
    total = F.col("total_ups") + F.col("total_downs")
    return out.withColumn("up_share", F.when(total != 0, F.col("total_ups") / total))


def keyword_score(df: DataFrame, keyword: str = "AMAZING!", by: str = "subreddit",
                  field: str = "body") -> DataFrame:
    """``(grp, has_keyword, n, avg_score)``: case-sensitive substring test."""
    require_columns(df, field, "score")
    kept = with_group(df.filter(F.col(field).isNotNull() & F.col("score").isNotNull()), by)
    return kept.groupBy("grp", F.col(field).contains(F.lit(keyword)).alias("has_keyword")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("score").cast("double")).alias("avg_score"))


def title_keyword_score(df: DataFrame, keywords: DataFrame) -> DataFrame:
    """``(keyword, has_keyword, n, avg_score)`` over comment titles (first
    lines) for each phrase in column ``term`` of ``keywords``.

    Only titles that hold a phrase are joined with it, found by short runs of
    characters; the others follow from the totals of all titles.
    """
    require_columns(df, "body", "score")
    phrases = keywords.select(F.col("term").alias("keyword")).filter("keyword is not null").distinct()
    titled = (df.filter(F.col("body").isNotNull() & F.col("score").isNotNull())
              .select(body_title("body").alias("title"), F.col("score").cast("decimal(38,0)").alias("score")))
    sums = [F.count(F.lit(1)).alias("n"), F.sum("score").alias("s")]
    found = rows_with_phrases(titled, "title", phrases).groupBy("keyword").agg(*sums)
    total = titled.agg(F.count(F.lit(1)).alias("all_n"), F.sum("score").alias("all_s"))  # one row
    both = phrases.join(found, "keyword", "left").join(F.broadcast(total))
    n, s = F.coalesce("n", F.lit(0)), F.coalesce("s", F.lit(0))
    sides = F.array(F.struct(F.lit(True).alias("has_keyword"), n.alias("n"), s.alias("s")),
                    F.struct(F.lit(False).alias("has_keyword"), (F.col("all_n") - n).alias("n"),
                             (F.col("all_s") - s).alias("s")))
    return (both.select("keyword", F.inline(sides)).filter("n > 0")
            .select("keyword", "has_keyword", "n", (F.col("s").cast("double") / F.col("n")).alias("avg_score")))


def distinct_authors(df: DataFrame, by: str = "subreddit") -> DataFrame:
    """``(grp, n_authors)``: exact distinct author names, case-sensitive.

    Planned as two aggregations: distinct ``(grp, author)`` pairs (spread by
    both columns, so a hot group is split over many tasks), then a count per
    group of those pairs.
    """
    require_columns(df, "author")
    kept = with_group(df.filter(F.col("author").isNotNull()), by)
    pairs = kept.select("grp", "author").distinct()
    return pairs.groupBy("grp").agg(F.count(F.lit(1)).alias("n_authors"))


def approx_distinct_authors(df: DataFrame, by: str = "subreddit", rsd: float = 0.01) -> DataFrame:
    """``(grp, n_authors_est)``: HyperLogLog++ estimate with relative standard
    deviation ``rsd``; one fixed-size sketch per group and task."""
    require_columns(df, "author")
    kept = with_group(df.filter(F.col("author").isNotNull()), by)
    return kept.groupBy("grp").agg(
        F.approx_count_distinct("author", rsd).cast("bigint").alias("n_authors_est"))


def approx_score_quantiles(df: DataFrame, by: str = "subreddit",
                           accuracy: int = 10_000) -> DataFrame:
    """``(grp, n, p50, p90, p99)``: Greenwald-Khanna quantile sketches of
    score per group (rank error about ``1 / accuracy``), merged across tasks.
    Each returned value is a score present in the group."""
    require_columns(df, "score")
    kept = with_group(df.filter(F.col("score").isNotNull()), by)
    q = F.percentile_approx(F.col("score"), [0.5, 0.9, 0.99], accuracy)
    out = kept.groupBy("grp").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("grp", "n", *[F.col("q")[i].cast("bigint").alias(name)
                                    for i, name in enumerate(["p50", "p90", "p99"])])


def approx_top_terms(df: DataFrame, field: str = "body", k: int = TOP_K,
                     items_tracked: int = 1 << 16) -> DataFrame:
    """``(term, n_est, rnk)``: estimates of the ``k`` most frequent tokens from
    one pass with a frequent-items sketch.

    Sketches hold at most ``items_tracked`` terms and are merged across tasks.  A
    count is off by a few of the tokens' ``1 / items_tracked`` at most.
    """
    require_columns(df, field)
    terms = df.select(F.explode(token_array(field)).alias("term"))
    sketch = terms.agg(F.expr(f"approx_top_k(term, {int(k)}, {int(items_tracked)})").alias("top"))
    found = sketch.select(F.inline("top")).toDF("term", "n_est")
    ranked = top_overall(found, k, [F.col("n_est").desc(), F.col("term").asc()])
    return ranked.select("term", "n_est", "rnk")


def sample_per_group(df: DataFrame, k: int = 100, by: str = "subreddit", seed: int = 7,
                     columns: tuple[str, ...] = ("id", "subreddit", "author", "body", "score")
                     ) -> DataFrame:
    """Up to ``k`` rows per group, uniformly without replacement.

    A row's key is a seeded hash of its content and, for repeated rows, the
    number of the copy, so the same rows are drawn however the table is
    partitioned.  The ``k`` smallest keys per group are kept, which tasks do
    among their own rows before the shuffle.
    """
    require_columns(df, *columns)
    kept = with_group(df, by).select("grp", *columns)
    copies = (kept.groupBy("grp", *columns).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n")))))
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns], "_copy")
    w = Window.partitionBy("grp").orderBy("_key", *columns)
    return (copies.withColumn("_key", key)
            .withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") <= k)
            .select(*columns))


def _length_points(df: DataFrame, by: str, text: Column) -> DataFrame:
    kept = with_group(df.filter(F.col("body").isNotNull() & F.col("score").isNotNull()), by)
    return kept.groupBy("grp", F.char_length(text).cast("bigint").alias("length")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("score").cast("double")).alias("avg_score"))


def score_by_length(df: DataFrame, by: str = "*", title: bool = False) -> DataFrame:
    """``(grp, length, n, avg_score)``: mean score per body (or title) length
    in Unicode code points."""
    require_columns(df, "body", "score")
    text = body_title("body") if title else F.col("body")
    return _length_points(df, by, text)


def pearson(points: DataFrame, x: str, y: str, group: str = "grp",
            n_name: str = "n_points") -> DataFrame:
    """``(grp, n_points, corr)``: Pearson correlation of equally weighted
    points; NULL with fewer than two points or when x or y does not vary."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    out = points.groupBy(group).agg(
        F.count(F.lit(1)).alias(n_name),
        F.covar_samp(xs, ys).alias("_cov"),
        F.stddev_samp(xs).alias("_sx"),
        F.stddev_samp(ys).alias("_sy"),
    )
    denom = F.col("_sx") * F.col("_sy")
    corr = F.when((F.col(n_name) >= 2) & (denom > 0), F.col("_cov") / denom)
    return out.select(group, F.col(n_name).cast("bigint").alias(n_name), corr.alias("corr"))


def length_score_correlation(df: DataFrame, by: str = "subreddit", title: bool = False) -> DataFrame:
    """Correlation of length with mean score over the points of
    :func:`score_by_length`."""
    return pearson(score_by_length(df, by, title), "length", "avg_score")


def _sum_positive_votes() -> Column:
    v = vote_volume()
    return F.coalesce(F.sum(F.when(v > 0, v)), F.lit(0)).cast("bigint")


def subreddit_scorecard(df: DataFrame, by: str = "subreddit") -> DataFrame:
    """One summary row per group: comments, distinct authors, mean score,
    gild rate, positive vote volume and upvote share.

    The distinct author count is an exact ``count(DISTINCT)``, which Spark
    rewrites into an aggregation over distinct ``(grp, author)`` pairs, so no
    group's author set is ever held in one place.
    """
    require_columns(df, "author", "score", "gilded", "ups", "downs")
    kept = with_group(df, by)
    both = F.col("ups").isNotNull() & F.col("downs").isNotNull()
    out = kept.groupBy("grp").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.countDistinct("author").alias("n_authors"),
        F.avg(F.col("score").cast("double")).alias("avg_score"),
        F.avg(F.when(F.col("gilded").isNotNull(), is_gilded().cast("double"))).alias("gild_rate"),
        _sum_positive_votes().alias("votes"),
        F.sum(F.when(both, F.col("ups").cast("bigint"))).alias("_ups"),
        F.sum(F.when(both, F.col("downs").cast("bigint"))).alias("_downs"),
    )
    total = F.col("_ups") + F.col("_downs")
    return out.select("grp", "n_comments", F.col("n_authors").cast("bigint").alias("n_authors"),
                      "avg_score", "gild_rate", "votes",
                      F.when(total != 0, F.col("_ups") / total).alias("up_share"))


def author_scorecard(df: DataFrame, by: str = "author") -> DataFrame:
    """One summary row per author: comments, distinct subreddits, mean score,
    gilded comments, total gildings and first and last comment time."""
    require_columns(df, "subreddit", "score", "gilded", "created_utc")
    kept = with_group(df, by)
    return kept.groupBy("grp").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.countDistinct("subreddit").cast("bigint").alias("n_subreddits"),
        F.avg(F.col("score").cast("double")).alias("avg_score"),
        F.count(F.when(F.col("gilded") > 0, F.lit(1))).alias("n_gilded"),
        F.sum(F.col("gilded").cast("bigint")).alias("total_gildings"),
        F.min("created_utc").alias("first_seen"),
        F.max("created_utc").alias("last_seen"),
    )


def monthly_activity(df: DataFrame, by: str = "subreddit") -> DataFrame:
    """``(grp, month, n_comments, n_authors, avg_score)``, month as 'YYYY-MM'
    in UTC."""
    require_columns(df, "created_utc", "author", "score")
    kept = with_group(df.filter(F.col("created_utc").isNotNull()), by)
    month = F.date_format(utc_date("created_utc"), "yyyy-MM")
    return kept.groupBy("grp", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.countDistinct("author").cast("bigint").alias("n_authors"),
        F.avg(F.col("score").cast("double")).alias("avg_score"),
    )


def hourly_activity(df: DataFrame) -> DataFrame:
    """``(weekday, hour, n_comments, avg_score)`` in UTC; weekday 1 is Monday.

    Derived arithmetically from epoch seconds (1970-01-01 was a Thursday), so
    the result does not depend on the session time zone.
    """
    require_columns(df, "created_utc", "score")
    t = F.col("created_utc").cast("bigint")
    days = F.floor(t / 86400)
    weekday = (F.pmod(days + 3, F.lit(7)) + 1).cast("bigint")
    hour = F.floor(F.pmod(t, F.lit(86400)) / 3600).cast("bigint")
    kept = df.filter(F.col("created_utc").isNotNull())
    return kept.groupBy(weekday.alias("weekday"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.avg(F.col("score").cast("double")).alias("avg_score"),
    )


def deleted_share(df: DataFrame, by: str = "subreddit") -> DataFrame:
    """``(grp, n_comments, deleted_author_share, removed_body_share)``."""
    require_columns(df, "author", "body")
    kept = with_group(df, by)
    deleted_author = F.coalesce(F.col("author") == "[deleted]", F.lit(False))
    removed_body = F.coalesce(F.col("body").isin("[deleted]", "[removed]"), F.lit(False))
    return kept.groupBy("grp").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.avg(deleted_author.cast("double")).alias("deleted_author_share"),
        F.avg(removed_body.cast("double")).alias("removed_body_share"),
    )


def top_repeated_bodies(df: DataFrame, k: int = 20) -> DataFrame:
    """``(text, n_ids, n_authors, n_subreddits, rnk)``: the ``k`` normalized
    texts used by the most distinct comment ids.

    Rows sharing an id count once per text.  Texts are compared through their
    normalized form.  Authors and subreddits are counted for the ``k`` texts alone.
    """
    require_columns(df, "id", "body", "author", "subreddit")
    text = F.array_join(token_array("body"), " ")
    t = (df.filter(F.col("body").isNotNull())
         .select(text.alias("text"), "id", "author", "subreddit")
         .filter((F.col("text") != "") & ~F.col("text").isin("deleted", "removed")))
    ids = t.groupBy("text").agg(F.countDistinct("id").cast("bigint").alias("n_ids"))
    ranked = top_overall(ids, k, [F.col("n_ids").desc(), F.col("text").asc()])
    users = t.join(F.broadcast(ranked.select("text")), "text").groupBy("text").agg(  # k texts
        F.countDistinct("author").cast("bigint").alias("n_authors"),
        F.countDistinct("subreddit").cast("bigint").alias("n_subreddits"))
    return ranked.join(users, "text").select("text", "n_ids", "n_authors", "n_subreddits", "rnk")


def _one_order(x: str, y: str):
    """Keep each unordered pair once: within a block both orders meet, so keep
    ``x < y``; across blocks each pair meets once, in either order."""
    return ((F.col("_bl") == F.col("_br")) & (F.col(x) < F.col(y))) | \
        ((F.col("_bl") < F.col("_br")) & (F.col(x) != F.col(y)))


def _blocked_pairs(items: DataFrame, key: str, item: str, block: int) -> DataFrame:
    """``(key, a, b)`` for every pair ``a < b`` of items sharing ``key``.

    A key with ``m`` items is cut into ``ceil(m / block)`` blocks; each block
    pair is its own join key, so no task handles more than ``block * block``
    pairs of one key, however many items a hot key holds.  Rows are replicated
    once per block pair they take part in (``ceil(m / block)`` times).
    """
    counts = items.groupBy(key).agg(F.count(F.lit(1)).alias("_m"))
    sized = items.join(counts, key)
    nb = F.greatest(F.ceil(F.col("_m") / F.lit(block)), F.lit(1)).cast("int")
    blocked = sized.select(key, item, nb.alias("_nb"),
                           F.pmod(F.xxhash64(item), nb).cast("int").alias("_blk"))
    # Both sides are copied into every pair of blocks that they take part in.
    left = blocked.select(key, F.col(item).alias("x"), F.col("_blk").alias("_bl"),
                          F.explode(F.sequence(F.col("_blk"), F.col("_nb") - 1)).alias("_br"))
    right = blocked.select(key, F.col(item).alias("y"), F.col("_blk").alias("_br"),
                           F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_bl"))
    return (left.join(right, [key, "_bl", "_br"])
            .filter(_one_order("x", "y"))
            .select(key, F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))


def subreddit_author_overlap(df: DataFrame, block: int = 256) -> DataFrame:
    """``(sub_a, sub_b, shared, jaccard)`` for every pair of subreddits that
    share at least one author ('[deleted]' excluded).

    Distinct ``(author, subreddit)`` pairs are paired per author in blocks
    (see :func:`_blocked_pairs`), partially counted per subreddit pair, and
    joined to the per-subreddit author counts for the union size.
    """
    require_columns(df, "author", "subreddit")
    pairs = (df.filter(F.col("author").isNotNull() & F.col("subreddit").isNotNull()
                       & (F.col("author") != "[deleted]"))
             .select("author", "subreddit").distinct())
    sizes = pairs.groupBy("subreddit").agg(F.count(F.lit(1)).alias("size"))
    shared = (_blocked_pairs(pairs, "author", "subreddit", block)
              .groupBy(F.col("a").alias("sub_a"), F.col("b").alias("sub_b"))
              .agg(F.count(F.lit(1)).alias("shared")))
    sa = sizes.select(F.col("subreddit").alias("sub_a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col("subreddit").alias("sub_b"), F.col("size").alias("size_b"))
    out = shared.join(sa, "sub_a").join(sb, "sub_b")
    union = F.col("size_a") + F.col("size_b") - F.col("shared")
    return out.select("sub_a", "sub_b", "shared", (F.col("shared") / union).alias("jaccard"))


def _pair_counts(texts: DataFrame) -> DataFrame:
    """``(w1, w2, n)`` from sorted ``terms``: texts that hold both words."""
    pairs = F.flatten(F.transform("terms", lambda x, i: F.transform(
        F.slice("terms", i + 2, F.size("terms")), lambda y: F.struct(x.alias("w1"), y.alias("w2")))))
    return (texts.filter(F.size("terms") > 1).select(F.inline(pairs))
            .groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("n")))


def word_cooccurrence(df: DataFrame, k: int = 20, field: str = "body") -> DataFrame:
    """``(w1, w2, n, rnk)``: the ``k`` word pairs found together in the most
    comments.

    The pairs of the commonest words are counted first.  Their ``k``-th count is a
    lower bound, and words in fewer comments than that cannot be in the result, so
    only the remaining words are paired, within each comment.
    """
    require_columns(df, field)
    # Stored, as finding the words takes longer than counting their pairs.
    docs = cut_lineage(df.filter(F.col(field).isNotNull())
                       .select(F.sort_array(F.array_distinct(token_array(field))).alias("terms")))
    found_in = cut_lineage(docs.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df")))

    def among(words: list[str]) -> DataFrame:
        chosen = F.lit(words) if words else F.array().cast("array<string>")
        return _pair_counts(docs.select(F.sort_array(F.array_intersect("terms", chosen)).alias("terms")))

    order = [F.col("n").desc(), F.col("w1").asc(), F.col("w2").asc()]
    few = max(COMMON_WORDS, math.ceil((1 + math.sqrt(1 + 8 * k)) / 2))  # words with at least k pairs
    common = [r[0] for r in found_in.orderBy(F.desc("df"), "term").limit(few).collect()]
    pairs = cut_lineage(among(common))
    known = [r["n"] for r in pairs.orderBy(*order).limit(k).collect()]
    least = known[-1] if len(known) == k else 1
    words = found_in.filter(F.col("df") >= least).select("term")
    listed = [r[0] for r in words.limit(LISTED_WORDS + 1).collect()]
    if len(listed) <= LISTED_WORDS and set(listed) <= set(common):
        counts = pairs
    elif len(listed) <= LISTED_WORDS:
        counts = among(listed)
    else:  # common words hardly ever meet, so these may be all words and stay a table
        kept = (docs.withColumn("doc", F.monotonically_increasing_id()).select("doc", F.explode("terms").alias("term"))
                .join(words, "term", "left_semi").groupBy("doc").agg(F.sort_array(F.collect_list("term")).alias("terms")))
        counts = _pair_counts(kept)
    return top_overall(counts, k, order).select("w1", "w2", "n", "rnk")


def score_drift(df: DataFrame) -> DataFrame:
    """``(id, n_crawls, first_score, last_score, drift, body_changed)`` for
    ids crawled at two or more distinct times.

    One aggregation per id: ``min_by`` / ``max_by`` pick the score and body of
    the earliest and latest crawl without sorting any id's rows.
    """
    require_columns(df, "id", "retrieved_on", "score", "body")
    kept = df.filter(F.col("id").isNotNull() & F.col("retrieved_on").isNotNull())
    crawl = F.struct(F.col("score").alias("score"), F.col("body").alias("body"))
    out = kept.groupBy("id").agg(
        F.countDistinct("retrieved_on").cast("bigint").alias("n_crawls"),
        F.min_by(crawl, "retrieved_on").alias("first"),
        F.max_by(crawl, "retrieved_on").alias("last"),
    ).filter(F.col("n_crawls") >= 2)
    return out.select(
        "id", "n_crawls",
        F.col("first.score").alias("first_score"),
        F.col("last.score").alias("last_score"),
        (F.col("last.score") - F.col("first.score")).alias("drift"),
        (~F.col("first.body").eqNullSafe(F.col("last.body"))).alias("body_changed"),
    )


def author_retention(df: DataFrame) -> DataFrame:
    """``(cohort, months_since, n_authors, cohort_size, retention)``: of the
    authors first seen in each month, how many comment in every later month.

    '[deleted]' stands for many people and is left out.
    """
    require_columns(df, "author", "created_utc")
    day = utc_date("created_utc")
    active = (df.filter(F.col("author") != "[deleted]")
              .select("author", (F.year(day) * 12 + F.month(day) - 1).cast("bigint").alias("m"))
              .filter(F.col("m").isNotNull()).distinct())
    first = active.groupBy("author").agg(F.min("m").alias("c"))
    counts = (active.join(first, "author").groupBy("c", (F.col("m") - F.col("c")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("n_authors")))
    sizes = counts.filter("months_since = 0").select("c", F.col("n_authors").alias("cohort_size"))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("c") / 12), F.pmod(F.col("c"), F.lit(12)) + 1)
    return counts.join(sizes, "c").select(cohort.alias("cohort"), "months_since", "n_authors", "cohort_size",
                                          (F.col("n_authors") / F.col("cohort_size")).alias("retention"))


def distinctive_terms(df: DataFrame, field: str = "body", by: str = "subreddit", k: int = TOP_K) -> DataFrame:
    """``(grp, term, n, score, rnk)``: the ``k`` terms that are most clearly more
    frequent in a group than in all others, by log-likelihood ratio."""
    counts = term_counts(df, field, by)
    terms = counts.groupBy("term").agg(F.sum("n").alias("term_n"))
    groups = counts.groupBy("grp").agg(F.sum("n").alias("grp_n"))
    total = groups.agg(F.sum("grp_n").alias("all_n"))  # one row
    n, size = F.col("n").cast("double"), F.col("grp_n").cast("double")
    m, rest = F.col("term_n") - n, F.col("all_n") - size
    share = F.col("term_n") / F.col("all_n")
    score = 2 * (n * F.ln(n / (size * share)) + F.when(m > 0, m * F.ln(m / (rest * share))).otherwise(0.0))
    scored = (counts.join(terms, "term").join(groups, "grp").join(F.broadcast(total))
              .filter(n * rest > m * size).select("grp", "term", "n", score.alias("score")))
    w = Window.partitionBy("grp").orderBy(F.desc("score"), "term")
    return scored.withColumn("rnk", F.row_number().over(w).cast("bigint")).filter(F.col("rnk") <= k)
