"""The comment archive against a brute-force reading of the dump lines."""

import json
from collections import Counter

import pandas as pd
import pytest

import linegrammar as lg
from threadscope.plans import archive
from threadscope.plans.dump_jobs import lines_of
from threadscope.sources.tables import BOOL_FIELDS, COMMENT_SCHEMA, INT_FIELDS


def _value(name, v):
    return lg.as_int(v) if name in INT_FIELDS else lg.as_bool(v) if name in BOOL_FIELDS else lg.as_str(v)


def _month(t):
    if t is None:
        return None
    day = pd.Timestamp(t, unit="s")
    return f"{day.year:04d}-{day.month:02d}"


def _brute(lines):
    """Newest version per id as (month, fields...), and lines set aside by reason."""
    best, aside = {}, Counter()
    for name, number, line in lines:
        status, obj = lg.parse(line)
        row = [_value(f, obj.get(f)) for f in COMMENT_SCHEMA.fieldNames()] if status == "good" else None
        if row is None or row[0] is None:
            aside[status if row is None else "missing_id"] += 1
            continue
        fields = dict(zip(COMMENT_SCHEMA.fieldNames(), row))
        time = fields["retrieved_on"]
        age = (time is None, -(time or 0), name.encode(), number)
        if row[0] not in best or age < best[row[0]][0]:
            best[row[0]] = age, (_month(fields["created_utc"]), *row)
    return {r for _, r in best.values()}, aside


def _files(spark, folder):
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return {(r["path"], r["modificationTime"]) for r in files.select("path", "modificationTime").collect()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_archive_equals_brute_force_in_one_or_more_loads(spark, data_root, tables, out_dir):
    lines = lines_of(spark, f"{data_root}/{tables}")
    want, aside = _brute([tuple(r) for r in lines.collect()])
    report = archive.load_dumps(spark, lines, f"{out_dir}/one")
    assert {tuple(r) for r in archive.read_archive(spark, f"{out_dir}/one").collect()} == want
    assert report.set_aside == dict(aside) and report.kept == report.changed == len(want)
    assert report.kept + report.superseded + sum(aside.values()) == report.lines == lines.count()
    before = _files(spark, f"{out_dir}/one")
    again = archive.load_dumps(spark, lines, f"{out_dir}/one")
    assert again.changed == 0 and again.kept == report.kept and _files(spark, f"{out_dir}/one") == before

    late = "file_name >= 'dumps/comments_2014-09'"
    for part in (lines.filter(late), lines.filter(f"not ({late})")):
        archive.load_dumps(spark, part, f"{out_dir}/two")
    got = archive.read_archive(spark, f"{out_dir}/two")
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
    assert archive.read_set_aside(spark, f"{out_dir}/two").count() == archive.read_set_aside(spark, f"{out_dir}/one").count()


def test_newer_versions_move_between_months(spark, out_dir):
    # Made-up lines: comment a moves from January to February, b has no time, c isn't touched.
    def lines(*rows):
        return spark.createDataFrame([(f, n, json.dumps(r)) for f, n, r in rows], "file_name string, line_no bigint, line string")

    january, february, march = 1_390_000_000, 1_392_000_000, 1_395_000_000
    archive.load_dumps(spark, lines(("f", 1, {"id": "a", "created_utc": january, "retrieved_on": 5}), ("f", 2, {"id": "b"}),
                                    ("f", 3, {"id": "c", "created_utc": march, "retrieved_on": 5})), out_dir)
    untouched = {f for f in _files(spark, f"{out_dir}/comments") if "2014-03" in f[0]}
    newer = lines(("g", 1, {"id": "a", "created_utc": february, "retrieved_on": 6}), ("g", 2, {"id": "c", "retrieved_on": 4}),
                  ("e", 9, {"id": "b", "score": 1}))
    report = archive.load_dumps(spark, newer, out_dir)
    got = {(r["id"], r["month"], r["score"]) for r in archive.read_archive(spark, out_dir).collect()}
    assert got == {("a", "2014-02", None), ("b", None, 1), ("c", "2014-03", None)}
    assert (report.lines, report.kept, report.superseded, report.changed) == (3, 2, 1, 2)
    assert untouched <= _files(spark, f"{out_dir}/comments")
    assert archive.load_dumps(spark, newer.limit(0), out_dir).lines == 0
