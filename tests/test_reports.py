"""The standard reports against DuckDB and on hand-made comments."""

import pytest
from pyspark.sql import Row

from threadscope.plans import jobs, reports
from threadscope.sources.tables import COMMENT_SCHEMA

from tablecheck import duck, norm

REPORTS = [
    ("run_top_words_by_subreddit", "TOP_WORDS_BY_SUBREDDIT_SQL", False),
    ("run_top_words", "TOP_WORDS_SQL", True),
    ("run_top_authors", "TOP_AUTHORS_SQL", True),
    ("run_top_authors_by_subreddit", "TOP_AUTHORS_BY_SUBREDDIT_SQL", False),
    ("run_top_acronyms", "TOP_ACRONYMS_SQL", True),
    ("run_top_acronyms_by_subreddit", "TOP_ACRONYMS_BY_SUBREDDIT_SQL", False),
    ("run_top_subreddits", "TOP_SUBREDDITS_SQL", True),
    ("run_body_term_counts_by_subreddit", "BODY_TERM_COUNTS_BY_SUBREDDIT_SQL", False),
    ("run_avg_score_by_author", "AVG_SCORE_BY_AUTHOR_SQL", True),
    ("run_avg_score_by_subreddit", "AVG_SCORE_BY_SUBREDDIT_SQL", True),
    ("run_gilded_total", "GILDED_TOTAL_SQL", True),
    ("run_gilded_by_author", "GILDED_BY_AUTHOR_SQL", True),
    ("run_gilded_by_subreddit", "GILDED_BY_SUBREDDIT_SQL", True),
    ("run_gild_rate_by_author", "GILD_RATE_BY_AUTHOR_SQL", True),
    ("run_gild_rate_by_subreddit", "GILD_RATE_BY_SUBREDDIT_SQL", True),
    ("run_votes_total", "VOTES_TOTAL_SQL", True),
    ("run_votes_by_author", "VOTES_BY_AUTHOR_SQL", True),
    ("run_votes_by_subreddit", "VOTES_BY_SUBREDDIT_SQL", True),
    ("run_gildings_by_author", "GILDINGS_BY_AUTHOR_SQL", True),
    ("run_ranked_metric_by_field", "VOTES_AS_VALUE_BY_AUTHOR_SQL", True),
]


@pytest.mark.parametrize("job,sql,ordered", REPORTS)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, tables, job, sql, ordered):
    folder = f"{data_root}/{tables}"
    got = norm(tuple(r) for r in getattr(jobs, job)(spark, folder).collect())
    want = norm(duck(folder).execute(getattr(reports, sql)).fetchall())
    if ordered:
        assert got == want
    else:
        assert sorted(got) == sorted(want)


def _comments(spark, rows):
    full = [{f.name: r.get(f.name) for f in COMMENT_SCHEMA.fields} for r in rows]
    return spark.createDataFrame([Row(**r) for r in full], COMMENT_SCHEMA)


GOLDEN = [
    dict(id="a", link_id="t3_x", parent_id="t3_x", subreddit="cats", author="Ann_B",
         body="LOL, the cat!", score=10, ups=10, downs=0, gilded=2),
    dict(id="b", link_id="t3_x", parent_id="t1_a", subreddit="cats", author="annb",
         body="the cat\nlol lol", score=-3, ups=-3, downs=0, gilded=0),
    dict(id="c", link_id="t3_x", parent_id="t1_b", subreddit="cats", author="[deleted]",
         body="[deleted]", score=2, ups=5, downs=3, gilded=0),
    dict(id="d", link_id="t3_y", parent_id="t3_y", subreddit="dog_pics", author="Cy",
         body="I.M.O. don't -- café", score=4, ups=4, downs=0, gilded=1),
    dict(id="e", link_id="t3_y", parent_id="t1_gone", subreddit="dog_pics", author="Cy",
         body="!!!", score=1, ups=0, downs=0, gilded=0),
    dict(id="f", link_id="t3_z", parent_id="t3_z", subreddit=None, author="Di",
         body="the", score=7, ups=7, downs=0, gilded=1),
    dict(id="g", link_id="t3_w", parent_id="t3_w", subreddit="fish", author="Di",
         body=None, ups=1, gilded=0),
]


def test_golden_term_reports(spark):
    c = _comments(spark, GOLDEN)
    q4 = [(r.grp, r.term, r.n, r.rnk) for r in reports.top_words_by_subreddit(c)
          .orderBy("grp", "rnk").collect()]
    assert q4 == [("cats", "lol", 3, 1), ("cats", "cat", 2, 2), ("cats", "the", 2, 3),
                  ("cats", "deleted", 1, 4), ("dog_pics", "caf", 1, 1),
                  ("dog_pics", "dont", 1, 2), ("dog_pics", "imo", 1, 3)]
    q1 = [(r.term, r.n) for r in reports.top_authors(c).orderBy("rnk").collect()]
    assert q1 == [("annb", 2), ("cy", 2), ("di", 2), ("deleted", 1)]
    q7 = [(r.term, r.n) for r in reports.top_subreddits(c).orderBy("rnk").collect()]
    assert q7 == [("cats", 3), ("dogpics", 2), ("fish", 1)]
    q5 = [(r.term, r.n) for r in reports.top_acronyms(c).orderBy("rnk").collect()]
    assert q5 == [("lol", 3), ("imo", 1)]


def test_golden_metric_reports(spark):
    c = _comments(spark, GOLDEN)
    assert [tuple(r) for r in reports.gilded_total(c).collect()] == [("ALL", 3)]
    assert [tuple(r) for r in reports.votes_total(c).collect()] == [("ALL", 29)]
    assert [tuple(r) for r in reports.votes_by_subreddit(c).collect()] == [
        ("cats", 18), ("dog_pics", 4)]
    rates = [(r.grp, round(r.gild_rate, 6)) for r in reports.gild_rate_by_subreddit(c).collect()]
    assert rates == [("dog_pics", 0.5), ("cats", 0.333333), ("fish", 0.0)]
    avg = [(r.grp, r.avg_score) for r in reports.avg_score_by_author(c).collect()]
    assert avg == [("Ann_B", 10.0), ("Di", 7.0), ("Cy", 2.5), ("[deleted]", 2.0), ("annb", -3.0)]


def test_ties_keep_first_ten_by_term(spark):
    rows = [dict(id=str(i), subreddit="s", body=w) for i, w in enumerate("lkjihgfedcba")]
    got = [r.term for r in reports.top_words_by_subreddit(_comments(spark, rows))
           .orderBy("rnk").collect()]
    assert got == list("abcdefghij")


def test_true_mean_across_partitions(spark):
    rows = [dict(id="1", author="x", score=10), dict(id="2", author="x", score=-3),
            dict(id="3", author="x", score=2)]
    c = _comments(spark, rows).repartition(3)
    assert reports.avg_score_by_author(c).first().avg_score == 3.0


def test_empty_input_gives_no_rows(spark):
    c = _comments(spark, []).limit(0)
    for fn in (reports.top_words, reports.gilded_total, reports.votes_total,
               reports.avg_score_by_subreddit, reports.top_acronyms):
        assert fn(c).count() == 0


def test_unknown_column_raises(spark):
    c = _comments(spark, GOLDEN)
    with pytest.raises(ValueError):
        reports.top_terms(c, "bodyy", "*")
    with pytest.raises(ValueError):
        reports.ranked_metric(c, "votes", "nope")
    with pytest.raises(ValueError):
        reports.ranked_metric(c, "karma", "author")
