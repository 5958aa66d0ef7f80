"""Hand-made inputs for the cases the tables rarely show: deep chains and
loops, hot keys split into blocks, sketches within their error bounds,
samples, upserts in any batch split, and report resumption."""

import math
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from threadscope.operators import analyses as an
from threadscope.operators import threads as th
from threadscope.operators.upsert import merge_latest
from threadscope.plans import analysis_jobs as aj
from threadscope.plans import batch, reports
from threadscope.sources.tables import COMMENT_SCHEMA


def _comments(spark, rows):
    full = [{f.name: r.get(f.name) for f in COMMENT_SCHEMA.fields} for r in rows]
    return spark.createDataFrame([Row(**r) for r in full], COMMENT_SCHEMA)


def _node(name, parent, link="t3_x", sub="s", author="a", t=0):
    return dict(id=name[3:], name=name, parent_id=parent, link_id=link, subreddit=sub,
                author=author, created_utc=t, score=1)


def test_deep_chain_loop_and_orphan(spark):
    rows = [_node("t1_c0", "t3_x")]
    rows += [_node(f"t1_c{i}", f"t1_c{i - 1}") for i in range(1, 150)]
    rows += [_node("t1_l1", "t1_l2"), _node("t1_l2", "t1_l1"),    # a two-comment loop
             _node("t1_o1", "t1_gone"), _node("t1_o2", "t1_o1"),  # parent never crawled
             _node("t1_self", "t1_self")]
    nodes = th.thread_nodes(_comments(spark, rows))
    pos = {r.name: (r.root, r.depth) for r in th.thread_positions(nodes).collect()}
    assert pos["t1_c149"] == ("t1_c0", 149)
    assert all(pos[f"t1_c{i}"] == ("t1_c0", i) for i in range(150))
    for name in ("t1_l1", "t1_l2", "t1_o1", "t1_o2", "t1_self"):
        assert pos[name] == (None, None)
    sizes = {r.name: r.subtree_size for r in th.subtree_sizes(th.positioned_nodes(nodes)).collect()}
    assert sizes == {f"t1_c{i}": 150 - i for i in range(150)}


def test_subtree_sizes_of_a_bushy_tree(spark):
    rnd = random.Random(3)
    rows, parent = [_node("t1_n0", "t3_x")], {"t1_n0": None}
    for i in range(1, 400):
        p = f"t1_n{rnd.randrange(i)}"
        rows.append(_node(f"t1_n{i}", p))
        parent[f"t1_n{i}"] = p
    want = Counter()
    for n in parent:
        cur = n
        while cur is not None:
            want[cur] += 1
            cur = parent[cur]
    nodes = th.thread_nodes(_comments(spark, rows))
    got = {r.name: r.subtree_size for r in th.subtree_sizes(th.positioned_nodes(nodes)).collect()}
    assert got == dict(want)


def test_blocked_overlap_matches_brute_force(spark):
    rnd = random.Random(5)
    # One very active author (a hot key) and many light ones.
    rows = [dict(author="hot", subreddit=f"s{i}") for i in range(40)]
    rows += [dict(author=f"u{rnd.randrange(30)}", subreddit=f"s{rnd.randrange(40)}") for _ in range(300)]
    rows += [dict(author="[deleted]", subreddit="s1"), dict(author=None, subreddit="s2")]
    df = _comments(spark, rows)
    got = {(r.sub_a, r.sub_b): (r.shared, round(r.jaccard, 9))
           for r in an.subreddit_author_overlap(df, block=3).collect()}
    members = defaultdict(set)
    for r in rows:
        if r["author"] not in (None, "[deleted]"):
            members[r["subreddit"]].add(r["author"])
    want = {}
    for a, b in combinations(sorted(members), 2):
        shared = len(members[a] & members[b])
        if shared:
            want[(a, b)] = (shared, round(shared / len(members[a] | members[b]), 9))
    assert got == want


def test_cooccurrence_matches_brute_force(spark):
    rnd = random.Random(9)
    words = [f"w{i}" for i in range(25)]
    bodies = [" ".join(rnd.choice(words) for _ in range(rnd.randrange(1, 30))) for _ in range(80)]
    df = _comments(spark, [dict(body=b) for b in bodies] + [dict(body=None)])
    got = [tuple(r) for r in an.word_cooccurrence(df, k=20).collect()]
    pairs = Counter()
    for b in bodies:
        for p in combinations(sorted(set(b.split())), 2):
            pairs[p] += 1
    ranked = sorted(pairs.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert sorted(got, key=lambda r: r[3]) == [(a, b, n, i + 1) for i, ((a, b), n) in enumerate(ranked)]


def test_sketches_stay_within_their_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    comments = spark.read.parquet(f"{folder}/comments.parquet")
    exact = {r.grp: r.n_authors for r in an.distinct_authors(comments).collect()}
    est = {r.grp: r.n_authors_est for r in an.approx_distinct_authors(comments).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[g] - d) <= 0.05 * d + 2 for g, d in exact.items())

    scores = defaultdict(list)
    for r in comments.select("subreddit", "score").collect():
        if r.subreddit is not None and r.score is not None:
            scores[r.subreddit].append(r.score)
    for r in an.approx_score_quantiles(comments).collect():
        values = scores[r.grp]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            target = math.ceil(q * n)
            assert sum(x < v for x in values) <= target + 0.01 * n
            assert sum(x <= v for x in values) >= target - 0.01 * n


def test_approx_top_words_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = aj.run_approx_top_words(spark, folder).collect()
    exact = {r.term: r.n for r in reports.body_term_counts_by_subreddit(
        spark.read.parquet(f"{folder}/comments.parquet").withColumn("subreddit", F.lit("x"))).collect()}
    c10 = sorted(exact.values(), reverse=True)[9]
    assert [r.rnk for r in got] == list(range(1, 11))
    for r in got:
        assert exact[r.term] >= 0.98 * c10
        assert abs(r.n_est - exact[r.term]) <= 0.01 * exact[r.term]
    returned = {r.term for r in got}
    assert all(t in returned for t, c in exact.items() if c > 1.02 * c10)


def test_sample_sizes_and_repeatability(spark, data_root):
    folder = f"{data_root}/sf0.01"
    comments = spark.read.parquet(f"{folder}/comments.parquet")
    sizes = Counter(r.subreddit for r in comments.select("subreddit").collect() if r.subreddit)
    first = an.sample_per_group(comments, k=5, seed=11).collect()
    again = an.sample_per_group(comments, k=5, seed=11).collect()
    got = Counter(r.subreddit for r in first)
    assert got == {g: min(5, m) for g, m in sizes.items()}
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)
    source = Counter(tuple(r) for r in comments.select("id", "subreddit", "author", "body", "score").collect())
    assert all(source[tuple(r)] > 0 for r in first)


def test_upsert_is_order_free_and_idempotent(spark, data_root):
    folder = f"{data_root}/odd"
    comments = spark.read.parquet(f"{folder}/comments.parquet")
    whole = {tuple(r) for r in merge_latest(None, comments).collect()}
    a, b, c = comments.randomSplit([0.3, 0.3, 0.4], seed=1)
    step = merge_latest(merge_latest(merge_latest(None, c), a), b)
    assert {tuple(r) for r in step.collect()} == whole
    assert {tuple(r) for r in merge_latest(step, b).collect()} == whole
    best = {}
    for r in comments.select("id", "retrieved_on").collect():
        if r.id is not None:
            cur = best.get(r.id, "unset")
            if cur == "unset" or (r.retrieved_on is not None and (cur is None or r.retrieved_on > cur)):
                best[r.id] = r.retrieved_on
    got = {r[0]: r[14] for r in whole}
    assert got == best


def test_report_batch_resumes(spark, data_root, out_dir):
    folder = f"{data_root}/sf0.01"
    comments = spark.read.parquet(f"{folder}/comments.parquet")
    acronyms = ["lol", "afaik", "ama", "ccw", "cmv", "dae", "imo", "wip", "rofl", "smh"]
    first = {tuple(r) for r in batch.report_batch(spark, comments, acronyms, out_dir).collect()}
    # A report cut off by a stop: its folder exists without the success marker.
    os.remove(f"{out_dir}/votes_total/_SUCCESS")
    stamp = os.path.getmtime(f"{out_dir}/top_words")
    again = {tuple(r) for r in batch.report_batch(spark, comments, acronyms, out_dir).collect()}
    assert again == first
    assert os.path.exists(f"{out_dir}/votes_total/_SUCCESS")
    assert os.path.getmtime(f"{out_dir}/top_words") == stamp
    assert {r[0] for r in first} == set(reports.STANDARD_REPORTS)


def test_report_batch_equals_single_reports(spark, data_root, out_dir):
    from threadscope.plans import jobs
    folder = f"{data_root}/odd"
    got = Counter(tuple(r) for r in jobs.comments_of(spark, folder).transform(
        lambda c: batch.report_batch(spark, c, jobs.acronyms_of(spark, folder), out_dir)).collect())
    want = Counter()
    for name, (kind, field, by, vocab) in reports.STANDARD_REPORTS.items():
        result = batch.run_report(jobs.comments_of(spark, folder), name, jobs.acronyms_of(spark, folder))
        for r in result.collect():
            if kind == "terms":
                want[(name, r.grp, r.term, r.rnk, float(r.n))] += 1
            else:
                want[(name, r.grp, None, None, float(r[field]))] += 1
    assert got == want
