"""Phrases found in texts, and the certainty of their effect on scores."""

import numpy as np
import pandas as pd
import pytest

from threadscope.operators.phrases import keyword_score_ranges, rows_with_phrases
from threadscope.plans.analysis_jobs import run_keyword_score_ranges


def _found(spark, texts, phrases):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, title string")
    listed = spark.createDataFrame([(p,) for p in phrases], "keyword string")
    return rows_with_phrases(df, "title", listed)


@pytest.mark.parametrize("others", [0, 100])  # a short list and a long one
def test_phrases_equal_a_plain_search(spark, others):
    texts = ["AMAZING! AMAZING!", "amazing!", "", None, "a\nb\r\nab", "x😀y😀z", "(.*)\\d$1", "Spread the word!", "abcab", "abcab"]
    phrases = ["AMAZING!", "a", "ab", "", None, "b\r\na", "😀y😀", "😀", ".*)\\", "the wor", "abcabc", "ab", "not in any"]
    phrases += [f"other {i}" for i in range(others)]
    got = sorted((r["i"], r["keyword"]) for r in _found(spark, texts, phrases).collect())
    want = sorted((i, p) for i, t in enumerate(texts) for p in {p for p in phrases if p is not None} if t is not None and p in t)
    assert got == want
    assert _found(spark, texts, []).count() == 0


def test_a_hundred_thousand_phrases_need_no_nested_loop(spark):
    titles = spark.range(3000).selectExpr("concat('about item ', id * 40, ' again') as title")
    phrases = spark.range(100_000).selectExpr("concat('item ', id, ' a') as keyword")
    found = rows_with_phrases(titles, "title", phrases)
    assert "NestedLoop" not in found._jdf.queryExecution().toString()
    assert found.count() == 2500


def _ranges_by_hand(comments, keyword, draws=4000):
    """{grp: (n_with, n_without, diff, low, high)} by drawing the threads themselves."""
    rng, out = np.random.default_rng(5), {}
    kept = comments.dropna(subset=["body", "score", "link_id"])
    for grp, rows in [("ALL", kept), *kept.groupby("subreddit")]:
        has = rows.body.str.contains(keyword, regex=False)
        cols = pd.DataFrame({"link": rows.link_id, "a": has * 1.0, "b": rows.score.where(has, 0).astype(float),
                             "c": (~has) * 1.0, "d": rows.score.where(~has, 0).astype(float)})
        sums = cols.groupby("link").sum().to_numpy()
        if min((sums[:, 0] > 0).sum(), (sums[:, 2] > 0).sum()) < 20:
            continue
        diff = lambda s: s[..., 1] / s[..., 0] - s[..., 3] / s[..., 2]
        drawn = np.array([rng.multinomial(len(sums), np.full(len(sums), 1 / len(sums))) @ sums for _ in range(draws)])
        out[grp] = (has.sum(), (~has).sum(), diff(sums.sum(axis=0)), *np.quantile(diff(drawn), [0.025, 0.975]))
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_ranges_equal_those_of_drawn_threads(spark, data_root, tables):
    got = run_keyword_score_ranges(spark, f"{data_root}/{tables}").collect()
    comments = pd.read_parquet(f"{data_root}/{tables}/comments.parquet")
    for keyword in ("AMAZING!", "Spread the word!"):
        want = _ranges_by_hand(comments, keyword)
        rows = {r["grp"]: r for r in got if r["keyword"] == keyword}
        assert rows.keys() == want.keys()
        for grp, (n_with, n_without, diff, low, high) in want.items():
            r = rows[grp]
            assert (r["n_with"], r["n_without"]) == (n_with, n_without) and abs(r["diff"] - diff) < 1e-9
            assert max(abs(r["low"] - low), abs(r["high"] - high)) <= 0.1 * (high - low)


def test_ranges_hold_the_true_difference(spark):
    # Made up: 40 subreddits in which the phrase adds exactly 2 to a score, with noise per thread.
    rng, rows = np.random.default_rng(3), []
    for sub in range(40):
        for thread in range(60):
            mood = rng.normal(0, 3)
            for _ in range(4):
                has = bool(rng.random() < 0.5)
                rows.append(("wow" if has else "so", int(round(10 * (2 * has + mood + rng.normal()))), f"t{sub}_{thread}", f"s{sub}"))
    comments = spark.createDataFrame(rows, "body string, score long, link_id string, subreddit string")
    phrases = spark.createDataFrame([("wow",)], "keyword string")
    got = keyword_score_ranges(comments, phrases).filter("grp != 'ALL'").collect()
    assert len(got) == 40 and sum(r["low"] <= 20 <= r["high"] for r in got) >= 34
    assert keyword_score_ranges(comments.limit(0), phrases).count() == 0
