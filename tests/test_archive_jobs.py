"""Jobs that read whole archives: XML files, nested threads, result folders,
reports and key profiles of raw dumps."""

import glob
import json
import os
import xml.etree.ElementTree as ET
from collections import Counter

import pandas as pd
import pytest

import linegrammar as lg
from tablecheck import rows_of, same_rows
from threadscope.plans import dump_jobs, jobs, reports
from threadscope.sources import convert

TABLES = ["sf0.01", "odd"]


def test_xml_is_strict_and_keeps_every_character(spark, out_dir):
    # Made up for the test: every control character, and texts that look like escapes.
    odd = "".join(map(chr, [*range(0, 0x20), *range(0x7F, 0xA1), 0x2028, 0xFFFE, 0xFFFF]))
    texts = [odd, "\\u000B", "\\\\u000B \\u005C", "\\\v\\", "\\u\x0b", " a <b>&amp; \"'\r\n\t ", "", None, "é中😀", "x\x01002\x02"]
    rows = spark.createDataFrame(list(zip(texts, texts)), "id string, body string")
    want = Counter(map(tuple, rows.collect()))
    convert.write_jsonl(rows, f"{out_dir}/jsonl")
    got = convert.jsonl_to_xml(spark, f"{out_dir}/jsonl", f"{out_dir}/xml", "comment", rows.schema)
    assert Counter(map(tuple, got.collect())) == want
    records = [r for f in glob.glob(f"{out_dir}/xml/part-*") for r in ET.parse(f).getroot()]
    assert len(records) == len(texts)
    convert.write_xml(rows, f"{out_dir}/attributes", "comment", "comments", attributes=("id",))
    back = convert.xml_to_jsonl(spark, f"{out_dir}/attributes", f"{out_dir}/back", "comment", rows.schema, escaped=True)
    assert Counter(map(tuple, back.collect())) == want


def test_flatten_threads(spark, out_dir):
    # Made up for the test.
    comments = [{"id": "a", "author": None, "body": " x\x0b\n", "score": 3}, {"id": "a", "author": "", "body": None, "score": None}]
    threads = [{"link_id": "t3_1", "comments": comments}, {"link_id": "t3_2", "comments": []}]
    with open(f"{out_dir}/threads.json", "w", encoding="utf-8") as out:
        out.writelines(json.dumps(t) + "\n" for t in threads)
    assert rows_of(convert.flatten_threads(spark, out_dir)) == [
        ("t3_1", i, *c.values()) for i, c in enumerate(comments)]


@pytest.mark.parametrize("tables", TABLES)
def test_schema_profile(spark, data_root, tables):
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}
    lines = pd.read_parquet(f"{data_root}/{tables}/comment_lines.parquet")
    good, seen = Counter(), Counter()
    for name, line in zip(lines.file_name, lines.line):
        status, obj = lg.parse(line)
        if status == "good":
            month = name.split("comments_")[1][:7]
            good[month] += 1
            seen.update((month, k, kinds[type(v)]) for k, v in obj.items())
    want = set()
    for month, key in {(m, k) for m, k, _ in seen}:
        counts = [seen[month, key, k] for k in ["string", "number", "boolean", "null", "object", "array"]]
        want.add((month, key, *counts, good[month] - sum(counts)))
    assert set(rows_of(dump_jobs.run_dump_schema_profile(spark, f"{data_root}/{tables}"))) == want


@pytest.mark.parametrize("tables", TABLES)
def test_reports_from_dumps_equal_reports_over_parsed_comments(spark, data_root, tables, out_dir):
    folder = f"{data_root}/{tables}"
    lines = dump_jobs.lines_of(spark, folder)
    names = ["top_acronyms", "top_words_by_subreddit", "avg_score_by_author", "votes_total"]
    got = dump_jobs.reports_from_lines(spark, lines, out_dir, names)
    comments = dump_jobs.run_parse_comment_lines(spark, folder)
    want = []
    for name in names:
        kind, field, by, vocab = reports.STANDARD_REPORTS[name]
        if kind == "terms":
            rows = reports.top_terms(comments, field, by, vocabulary=reports.DEFAULT_ACRONYMS if vocab else None)
            want += [(name, r.grp, r.term, r.rnk, float(r.n)) for r in rows.collect()]
        else:
            want += [(name, r.grp, None, None, float(r[1])) for r in reports.rank_groups_by(comments, field, by).collect()]
    assert same_rows(rows_of(got), want)
    bad = spark.read.parquet(f"{out_dir}/lines").filter("status != 'good'")
    assert bad.count() + comments.count() == lines.count()
    assert bad.filter("bad_line.line is null").count() == 0
    with pytest.raises(ValueError):
        dump_jobs.reports_from_lines(spark, lines.limit(0), f"{out_dir}/x", ["top_everything"])


def test_term_list_counts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    comments = jobs.comments_of(spark, folder)
    everything = reports.top_terms(comments, "body", "author", k=10**9)
    want = [(r.grp, r.term, r.n) for r in everything.filter(everything.term.isin(reports.DEFAULT_ACRONYMS)).collect()]
    assert same_rows(rows_of(jobs.run_term_list_counts(spark, folder)), want)
    for wrong in ({"list_name": "verbs"}, {"field": "bodyy"}, {"by": "writer"}):
        with pytest.raises(ValueError):
            jobs.run_term_list_counts(spark, folder, **wrong)


def test_rank_result_folders(spark, out_dir):
    # Made up for the test, broken lines included.
    files = {"wc_author": "ALL_a\t5\nALL_b\t7\nALL_c\t7\r\nbroken\n", "vote_count_subreddit": "x\t-1\ny\t4\ny\t1.5\n",
             "gild_percent_author": "z\t0.25\nw\t1\n", "notes": "n\t1\n"}
    for name, text in files.items():
        os.makedirs(f"{out_dir}/results/{name}")
        with open(f"{out_dir}/results/{name}/part-r-00000", "w", encoding="utf-8", newline="") as out:
            out.write(text)
    got = dump_jobs.rank_result_folders(spark, f"{out_dir}/results", f"{out_dir}/ranked")
    assert same_rows(rows_of(got), [
        ("wc_author", "ALL", "b", 1, 7.0), ("wc_author", "ALL", "a", 2, 5.0),
        ("vote_count_subreddit", "y", None, None, 4.0), ("vote_count_subreddit", "x", None, None, -1.0),
        ("gild_percent_author", "w", None, None, 1.0), ("gild_percent_author", "z", None, None, 0.25)])
    assert spark.read.parquet(f"{out_dir}/ranked/invalid/wc_author").count() == 2
