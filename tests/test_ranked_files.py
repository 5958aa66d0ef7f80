"""Ranked reports of many partitions come out as one file in order."""

import glob

from threadscope.operators.ranking import rank_groups
from threadscope.sources.sinks import write_tsv


def test_sorted_parts_are_joined_in_order(spark, out_dir):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(20_000).selectExpr("cast(hash(id) % 5000 as bigint) as votes", "concat('g', id) as grp").repartition(7)
        ranked = rank_groups(rows, "votes")
        assert ranked.rdd.getNumPartitions() > 1
        write_tsv(ranked, f"{out_dir}/ranked", ["votes", "grp"], single_file=True)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    [path] = glob.glob(f"{out_dir}/ranked/part-*")
    with open(path, encoding="utf-8") as file:
        got = [line.rstrip("\n").split("\t") for line in file]
    assert len(got) == 20_000 and got == sorted(got, key=lambda r: (-int(r[0]), r[1]))
