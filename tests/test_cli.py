"""The command-line entry points: exit codes and written files."""

import os

from threadscope import cli


def _read(path):
    parts = [f for f in sorted(os.listdir(path)) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0]), encoding="utf-8") as fh:
        return fh.read().splitlines()


def test_cli_exit_codes_and_output(spark, sf001, out_dir):
    src = f"{sf001}/comments.parquet"
    assert cli.run([]) == 2
    assert cli.run(["top-terms", src, out_dir]) == 2
    assert cli.run(["bogus", "a", "b", "c", "d"]) == 2
    assert cli.run(["top-terms", src, f"{out_dir}/t", "bodyy", "*"]) == 1
    assert cli.run(["ranked-metric", src, f"{out_dir}/m", "karma", "author"]) == 1
    assert cli.run(["top-terms", src, f"{out_dir}/t", "body", "subreddit"]) == 0
    lines = _read(f"{out_dir}/t")
    assert lines and all(len(line.split("\t")) == 3 for line in lines)
    assert cli.run(["ranked-metric", src, f"{out_dir}/m", "votes", "author"]) == 0
    values = [float(line.split("\t")[0]) for line in _read(f"{out_dir}/m")]
    assert values == sorted(values, reverse=True)
    assert cli.run(["report", "gilded_total", src, f"{out_dir}/g"]) == 0
    assert len(_read(f"{out_dir}/g")) == 1


def test_reports_from_compressed_dumps(spark, sf001, out_dir):
    lines = spark.read.parquet(f"{sf001}/comment_lines.parquet")
    lines.select("line").write.option("compression", "bzip2").text(f"{out_dir}/dumps")
    with open(f"{out_dir}/terms.txt", "w", encoding="utf-8") as out:
        out.write("the\nlol\n")
    names = "votes_total,top_acronyms"
    assert cli.run(["dump-reports", f"{out_dir}/dumps", f"{out_dir}/r", names, f"{out_dir}/terms.txt"]) == 0
    assert len(_read(f"{out_dir}/r/reports/votes_total")) == 1
    assert {line.split("\t")[2] for line in _read(f"{out_dir}/r/reports/top_acronyms")} == {"the", "lol"}
    assert cli.run(["dump-reports", f"{out_dir}/dumps", f"{out_dir}/x", "bogus"]) == 1
    assert cli.run(["compact-dumps", f"{out_dir}/dumps", f"{out_dir}/one", "1"]) == 0
    assert len(_read(f"{out_dir}/one")) == lines.count()
    assert cli.run(["term-counts", f"{sf001}/comments.parquet", f"{out_dir}/c", f"{out_dir}/terms.txt", "body", "*"]) == 0
