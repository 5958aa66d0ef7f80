"""Analysis and reply-thread jobs against their DuckDB reference SQL, on the
regular tables and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from threadscope.operators import analyses as an
from threadscope.plans import analysis_jobs as aj
from threadscope.plans import analysis_sql as sql
from threadscope.plans import dump_jobs as dj
from threadscope.plans import thread_jobs as tj

from tablecheck import duck, rows_of, same_rows

CASES = [
    (aj.run_top_bigrams, sql.TOP_BIGRAMS_SQL),
    (aj.run_top_trigrams, sql.TOP_TRIGRAMS_SQL),
    (aj.run_top_fourgrams, sql.TOP_FOURGRAMS_SQL),
    (aj.run_top_bigrams_by_subreddit, sql.TOP_BIGRAMS_BY_SUBREDDIT_SQL),
    (aj.run_comment_tokens, sql.COMMENT_TOKENS_SQL),
    (aj.run_term_gild_lift, sql.TERM_GILD_LIFT_SQL),
    (aj.run_controversy_profile_by_subreddit, sql.CONTROVERSY_PROFILE_BY_SUBREDDIT_SQL),
    (aj.run_vote_tendency_by_subreddit, sql.VOTE_TENDENCY_BY_SUBREDDIT_SQL),
    (aj.run_keyword_score_by_subreddit, sql.KEYWORD_SCORE_BY_SUBREDDIT_SQL),
    (aj.run_title_keyword_score, sql.TITLE_KEYWORD_SCORE_SQL),
    (aj.run_distinct_authors_by_subreddit, sql.DISTINCT_AUTHORS_BY_SUBREDDIT_SQL),
    (aj.run_score_by_body_length, sql.SCORE_BY_BODY_LENGTH_SQL),
    (aj.run_score_by_body_length_by_subreddit, sql.SCORE_BY_BODY_LENGTH_BY_SUBREDDIT_SQL),
    (aj.run_score_by_title_length, sql.SCORE_BY_TITLE_LENGTH_SQL),
    (aj.run_score_by_title_length_by_subreddit, sql.SCORE_BY_TITLE_LENGTH_BY_SUBREDDIT_SQL),
    (aj.run_body_length_score_correlation, sql.BODY_LENGTH_SCORE_CORRELATION_SQL),
    (aj.run_title_length_score_correlation, sql.TITLE_LENGTH_SCORE_CORRELATION_SQL),
    (aj.run_subreddit_scorecard, sql.SUBREDDIT_SCORECARD_SQL),
    (aj.run_author_scorecard, sql.AUTHOR_SCORECARD_SQL),
    (aj.run_monthly_activity_by_subreddit, sql.MONTHLY_ACTIVITY_BY_SUBREDDIT_SQL),
    (aj.run_hourly_activity, sql.HOURLY_ACTIVITY_SQL),
    (aj.run_deleted_share_by_subreddit, sql.DELETED_SHARE_BY_SUBREDDIT_SQL),
    (aj.run_top_repeated_bodies, sql.TOP_REPEATED_BODIES_SQL),
    (aj.run_subreddit_author_overlap, sql.SUBREDDIT_AUTHOR_OVERLAP_SQL),
    (aj.run_word_cooccurrence_top_pairs, sql.WORD_COOCCURRENCE_TOP_PAIRS_SQL),
    (tj.run_thread_positions, sql.THREAD_POSITIONS_SQL),
    (tj.run_comments_per_root_by_subreddit, sql.COMMENTS_PER_ROOT_BY_SUBREDDIT_SQL),
    (tj.run_score_by_depth, sql.SCORE_BY_DEPTH_SQL),
    (tj.run_depth_score_correlation, sql.DEPTH_SCORE_CORRELATION_SQL),
    (tj.run_thread_subtree_sizes, sql.THREAD_SUBTREE_SIZES_SQL),
    (tj.run_max_depth_by_subreddit, sql.MAX_DEPTH_BY_SUBREDDIT_SQL),
    (tj.run_reply_latency_by_subreddit, sql.REPLY_LATENCY_BY_SUBREDDIT_SQL),
    (tj.run_top_reply_pairs, sql.TOP_REPLY_PAIRS_SQL),
    (aj.run_top_trigrams_by_subreddit, sql.TOP_TRIGRAMS_BY_SUBREDDIT_SQL),
    (aj.run_author_retention_by_cohort, sql.AUTHOR_RETENTION_BY_COHORT_SQL),
    (aj.run_distinctive_words_by_subreddit, sql.DISTINCTIVE_WORDS_BY_SUBREDDIT_SQL),
    (dj.run_rank_term_count_files, sql.RANK_TERM_COUNT_FILES_SQL),
    (dj.run_rank_integer_metric_files, sql.RANK_INTEGER_METRIC_FILES_SQL),
    (dj.run_rank_decimal_metric_files, sql.RANK_DECIMAL_METRIC_FILES_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, tables, job, reference):
    folder = f"{data_root}/{tables}"
    got = rows_of(job(spark, folder))
    want = duck(folder).execute(reference).fetchall()
    assert same_rows(got, want)


@pytest.mark.parametrize("common,listed", [(40, 500), (2, 500), (2, 1)])
def test_word_pairs_do_not_depend_on_how_many_words_are_listed(spark, monkeypatch, common, listed):
    monkeypatch.setattr(an, "COMMON_WORDS", common)
    monkeypatch.setattr(an, "LISTED_WORDS", listed)
    df = spark.createDataFrame([(t,) for t in ["a b c", "B a", "d e", "e d", "e d a", None, ""]], "body string")
    assert [tuple(r) for r in an.word_cooccurrence(df, k=2).orderBy("rnk").collect()] == [("d", "e", 3, 1), ("a", "b", 2, 2)]


@pytest.mark.parametrize("job", [
    an.comment_tokens,
    lambda df: an.ngram_counts(df, "body", 4, "*"),
    lambda df: an.ngram_counts(df, "body", 3, "*"),
    lambda df: an.ngram_counts(df, "body", 3, "subreddit"),
])
def test_many_texts_are_dealt_out_to_small_tasks(spark, monkeypatch, job):
    rows = [(str(i), "s", f"a b c d e{i % 3}") for i in range(60)]
    df = spark.createDataFrame(rows, "id string, subreddit string, body string").coalesce(1)
    whole = sorted(job(df).collect())
    monkeypatch.setattr(an, "TEXTS_A_TASK", 5)
    spread = job(df)
    assert "Repartition 12" in spread._jdf.queryExecution().analyzed().toString()
    assert sorted(spread.collect()) == whole


@pytest.mark.parametrize("by", ["*", "subreddit"])
def test_counts_of_many_texts_are_spread_beyond_the_shuffle_partitions(spark, monkeypatch, by):
    df = spark.createDataFrame([("s", f"a b c d e{i}") for i in range(60)], "subreddit string, body string")
    monkeypatch.setattr(an, "TEXTS_A_TASK", 5)
    counts = an.ngram_counts(df, "body", 3, by)
    assert counts.rdd.getNumPartitions() == 12 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {r.term: r.n for r in counts.collect()} == {"a b c": 60, "b c d": 60} | {f"c d e{i}": 1 for i in range(60)}


def test_a_task_gets_fifty_thousand_texts_at_most(spark):
    assert [an.tasks_for(spark.range(n)) for n in (0, 50_000, 50_001, 200_000)] == [0, 1, 2, 4]
