"""Dump-line jobs against a brute-force Python reading of the same lines."""

from collections import Counter, defaultdict
from datetime import datetime, timezone

import pandas as pd
import pytest

from threadscope.plans import dump_jobs as dj

import linegrammar as lg

TABLES = ["sf0.01", "odd"]


def _lines(folder):
    return pd.read_parquet(f"{folder}/comment_lines.parquet")[["file_name", "line_no", "line"]]


def _month(t):
    return datetime.fromtimestamp(t, tz=timezone.utc).strftime("%Y-%m")


@pytest.mark.parametrize("tables", TABLES)
def test_bad_line_report(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    got = {r.file_name: (r.n_lines, r.n_not_json, r.n_not_object, r.n_good)
           for r in dj.run_bad_line_report(spark, folder).collect()}
    want = defaultdict(lambda: [0, 0, 0, 0])
    for fn, _, line in _lines(folder).itertuples(index=False):
        status, _ = lg.parse(line)
        w = want[fn]
        w[0] += 1
        w[{"not_json": 1, "not_object": 2, "good": 3}[status]] += 1
    assert got == {k: tuple(v) for k, v in want.items()}


@pytest.mark.parametrize("tables", TABLES)
def test_late_line_report(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    got = {r.folder_month: (r.n_good, r.n_no_time, r.n_late, r.n_early)
           for r in dj.run_late_line_report(spark, folder).collect()}
    want = defaultdict(lambda: [0, 0, 0, 0])
    for fn, _, line in _lines(folder).itertuples(index=False):
        status, obj = lg.parse(line)
        if status != "good":
            continue
        fm = fn.split("comments_", 1)[1][:7]
        w = want[fm]
        w[0] += 1
        t = lg.as_int(obj.get("created_utc"))
        if t is None:
            w[1] += 1
        elif _month(t) < fm:
            w[2] += 1
        elif _month(t) > fm:
            w[3] += 1
    assert got == {k: tuple(v) for k, v in want.items()}


@pytest.mark.parametrize("tables", TABLES)
def test_dedupe_keeps_first_occurrence(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    got = {r.line: (r.file_name, r.line_no) for r in dj.run_dedupe_dump_lines(spark, folder).collect()}
    want = {}
    for fn, ln, line in sorted(_lines(folder).itertuples(index=False), key=lambda r: (r[0], r[1])):
        want.setdefault(line, (fn, ln))
    assert got == want


@pytest.mark.parametrize("tables", TABLES)
def test_extract_comment_fields(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    got = {(r.file_name, r.line_no): (r.id, r.created_utc, r.is_edited, r.edited_at, r.gilded)
           for r in dj.run_extract_comment_fields(spark, folder).collect()}
    want = {}
    for fn, ln, line in _lines(folder).itertuples(index=False):
        status, obj = lg.parse(line)
        if status != "good":
            continue
        e = obj.get("edited")
        number = isinstance(e, (int, float)) and not isinstance(e, bool)
        gilded = lg.as_int(obj.get("gilded"))
        want[(fn, ln)] = (lg.as_str(obj.get("id")), lg.as_int(obj.get("created_utc")),
                          e is True or number, lg.as_int(e) if number else None,
                          0 if gilded is None else gilded)
    assert got == want


def _from_dumps(folder, strings, ints):
    for _, _, line in _lines(folder).itertuples(index=False):
        status, obj = lg.parse(line)
        if status != "good":
            continue
        vals = [lg.as_str(obj.get(f)) for f in strings] + [lg.as_int(obj.get(f)) for f in ints]
        if all(v is not None for v in vals):
            yield vals


@pytest.mark.parametrize("tables", TABLES)
def test_metrics_from_dumps(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    sums = defaultdict(lambda: [0, 0])
    for grp, score in _from_dumps(folder, ["subreddit"], ["score"]):
        sums[grp][0] += score
        sums[grp][1] += 1
    want = sorted(((g, s / n) for g, (s, n) in sums.items()), key=lambda r: (-r[1], r[0]))
    got = [(r.grp, r.avg_score) for r in dj.run_avg_score_by_subreddit_from_dumps(spark, folder).collect()]
    assert [g for g, _ in got] == [g for g, _ in want]
    assert all(abs(a - b) < 1e-9 for (_, a), (_, b) in zip(got, want))

    votes = Counter()
    for grp, ups, downs in _from_dumps(folder, ["subreddit"], ["ups", "downs"]):
        if ups + downs > 0:
            votes[grp] += ups + downs
    got = [(r.grp, r.votes) for r in dj.run_votes_by_subreddit_from_dumps(spark, folder).collect()]
    assert got == sorted(votes.items(), key=lambda r: (-r[1], r[0]))

    gilded = Counter(a for a, g in _from_dumps(folder, ["author"], ["gilded"]) if g > 0)
    got = [(r.grp, r.n_gilded) for r in dj.run_gilded_by_author_from_dumps(spark, folder).collect()]
    assert got == sorted(gilded.items(), key=lambda r: (-r[1], r[0]))


@pytest.mark.parametrize("tables", TABLES)
def test_top_words_from_dumps(spark, data_root, tables):
    import re
    folder = f"{data_root}/{tables}"
    counts = defaultdict(Counter)
    for grp, body in _from_dumps(folder, ["subreddit", "body"], []):
        for piece in re.split(r"[ \t\n\r\f]+", body):
            tok = re.sub(r"[^0-9A-Za-z]", "", piece).lower()
            if tok:
                counts[grp][tok] += 1
    want = set()
    for grp, c in counts.items():
        for rnk, (term, n) in enumerate(sorted(c.items(), key=lambda r: (-r[1], r[0]))[:10], 1):
            want.add((grp, term, n, rnk))
    got = {tuple(r) for r in dj.run_top_words_by_subreddit_from_dumps(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("tables", TABLES)
def test_incremental_totals_equal_one_pass(spark, data_root, tables, out_dir):
    from threadscope.plans import incremental
    folder = f"{data_root}/{tables}"
    lines = dj.lines_of(spark, folder)
    months = incremental.folder_months(lines)
    state = f"{out_dir}/state"
    # Merge in reverse order, then merge one folder again: nothing may double.
    for m in reversed(months):
        incremental.merge_folders(spark, lines, [m], state)
    incremental.merge_folders(spark, lines, months[:2], state)
    got = {r.grp: tuple(r)[1:] for r in incremental.running_totals(spark, state).collect()}
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for _, _, line in _lines(folder).itertuples(index=False):
        status, obj = lg.parse(line)
        grp = lg.as_str(obj.get("subreddit")) if status == "good" else None
        if grp is None:
            continue
        w = want[grp]
        score, gilded = lg.as_int(obj.get("score")), lg.as_int(obj.get("gilded"))
        ups, downs = lg.as_int(obj.get("ups")), lg.as_int(obj.get("downs"))
        w[0] += 1
        if score is not None:
            w[1] += score
            w[2] += 1
        if gilded is not None and gilded > 0:
            w[3] += 1
        if ups is not None and downs is not None and ups + downs > 0:
            w[4] += ups + downs
    assert got == {k: tuple(v) for k, v in want.items()}
    assert sorted(incremental.merged_folders(spark, state)) == months


def test_compact_keeps_every_line(spark, out_dir, tmp_path):
    src = tmp_path / "dumps"
    src.mkdir()
    # Made-up dump files: the first lacks a final newline, one holds a blank
    # line and a repeated line.
    (src / "a.jsonl").write_text('{"id":"1"}\n{"id":"2"}')
    (src / "b.jsonl").write_text('{"id":"3"}\n\n{"id":"1"}\n')
    got = dj.compact_dump_files(spark, str(src), f"{out_dir}/compacted", 2)
    assert Counter(r.line for r in got.collect()) == Counter(
        ['{"id":"1"}', '{"id":"2"}', '{"id":"3"}', "", '{"id":"1"}'])
    files = [p for p in (tmp_path / "dumps").iterdir()]
    assert len(files) == 2
    with pytest.raises(ValueError):
        dj.compact_dump_files(spark, str(src), str(src / "out"), 2)
