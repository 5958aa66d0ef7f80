"""Stored metrics held against fresh ones, compared with DuckDB's values of both."""

from collections import defaultdict

import pytest

from threadscope.plans import analysis_sql, reports
from threadscope.plans.audit import audit_folder, run_audit_legacy_results

from tablecheck import duck

FOLDERS = {
    "vote_count_subreddit": reports.VOTES_BY_SUBREDDIT_SQL,
    "gilded_count_author": reports.GILDED_BY_AUTHOR_SQL,
    "average_score_subreddit": reports.AVG_SCORE_BY_SUBREDDIT_SQL,
    "average_score_author": reports.AVG_SCORE_BY_AUTHOR_SQL,
    "gild_percent_author": reports.GILD_RATE_BY_AUTHOR_SQL,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_audit_equals_plain_comparison(spark, data_root, out_dir, tables):
    con, want = duck(f"{data_root}/{tables}"), {}
    for folder, sql in FOLDERS.items():
        lines = (analysis_sql.RANK_INTEGER_METRIC_FILES_SQL if "count" in folder else analysis_sql.RANK_DECIMAL_METRIC_FILES_SQL)
        for name in ("vote_count_subreddit", "average_score_subreddit"):
            lines = lines.replace(f"'{name}'", f"'{folder}'")
        stored, fresh = defaultdict(list), {r[0]: float(r[1]) for r in con.execute(sql).fetchall()}
        for grp, number in con.execute(lines).fetchall():
            stored[grp].append(float(number))
        for grp in stored.keys() | fresh.keys():
            s, f = stored.get(grp), fresh.get(grp)
            status = ("missing" if not s else "extra" if f is None
                      else "same" if all(abs(x - f) <= 1e-9 * abs(f) for x in s) else "different")
            want[folder, grp] = (len(s or []), min(s or [], default=None), max(s or [], default=None), status)
    rows = run_audit_legacy_results(spark, f"{data_root}/{tables}", f"{out_dir}/audit").collect()
    assert {(r["folder"], r["grp"]): (r["n_lines"], r["low"], r["high"], r["status"]) for r in rows} == want
    assert len(rows) == len(want)
    assert sum(r["n_groups"] for r in spark.read.parquet(f"{out_dir}/audit/summary").collect()) == len(rows)
    # Every stored line is either in a group or counted as skipped.
    n_lines = con.execute(f"SELECT count(*) FROM result_lines WHERE folder IN {tuple(FOLDERS)}").fetchone()[0]
    skipped = sum(r["n_lines"] for r in spark.read.parquet(f"{out_dir}/audit/skipped").collect())
    assert skipped == n_lines - sum(r["n_lines"] for r in rows)


def test_statuses_and_skipped_lines(spark):
    # Made up: a spoiled mean, a group nobody wrote in, one without a stored line, and lines without a metric.
    lines = ["a\t2.0", "b\t9", "gone\t1", "b\tmany", "no tab", "a\t1\t2"]
    stored = spark.createDataFrame([("average_score_author", "f", i, x) for i, x in enumerate(lines)],
                                   "folder string, file_name string, line_no long, line string")
    comments = spark.createDataFrame([("a", 1), ("a", 3), ("b", 4), ("c", 0)], "author string, score long")
    groups, skipped = audit_folder(stored, comments, "average_score_author")
    assert {r["grp"]: r["status"] for r in groups.collect()} == {"a": "same", "b": "different", "gone": "extra", "c": "missing"}
    assert sorted(r["reason"] for r in skipped.collect()) == ["bad_number", "field_count", "field_count"]
