"""Influence of authors against an exact solution of its equations."""

import numpy as np
import pandas as pd
import pytest

from threadscope.operators.influence import author_influence
from threadscope.operators.threads import thread_nodes
from threadscope.plans.jobs import comments_of


def _exact(comments):
    """{author: (influence, replies, repliers)} by solving the linear equations."""
    least = lambda values: min(values.dropna(), default=None)
    nodes = comments.groupby("name")[["parent_id", "author"]].agg(least).reset_index()
    both = nodes.merge(nodes[["name", "author"]], left_on="parent_id", right_on="name", suffixes=("", "_parent"))
    both = both[both.author.notna() & both.author_parent.notna() & (both.author != both.author_parent)
                & (both.author != "[deleted]") & (both.author_parent != "[deleted]")]
    names = sorted({*both.author, *both.author_parent})
    at, n = {a: i for i, a in enumerate(names)}, len(names)
    weight = np.zeros((n, n))
    np.add.at(weight, (both.author_parent.map(at), both.author.map(at)), 1)
    sent = weight.sum(axis=0)
    passed = np.where(sent > 0, weight / np.maximum(sent, 1), 1 / n)
    influence = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    return {a: (influence[i], weight[i].sum(), (weight[i] > 0).sum()) for a, i in at.items()}


def _same(got, comments):
    want = _exact(comments)
    rows = {r["author"]: (r["influence"], r["n_replies"], r["n_repliers"]) for r in got.collect()}
    assert rows.keys() == want.keys() and len(rows) > 1
    assert abs(sum(r[0] for r in rows.values()) - 1) < 1e-9
    for author, (influence, *counts) in want.items():
        assert abs(rows[author][0] / influence - 1) <= 1e-3 and list(rows[author][1:]) == counts


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_influence_equals_the_exact_solution(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    _same(author_influence(thread_nodes(comments_of(spark, folder))), pd.read_parquet(f"{folder}/comments.parquet"))


def test_two_authors_who_reply_to_each_other(spark):
    # Made up: a loop that keeps all it gets, a bystander, a deleted author and a reply to oneself.
    rows = [("1", None, "ann"), ("2", "1", "bob"), ("3", "2", "ann"), ("4", "3", "cat"), ("5", "4", "cat"), ("6", "5", "[deleted]")]
    comments = pd.DataFrame(rows, columns=["name", "parent_id", "author"])
    nodes = spark.createDataFrame([(*r, "t3", "s", 1) for r in rows],
                                  "name string, parent_id string, author string, link_id string, subreddit string, created_utc long")
    _same(author_influence(nodes), comments)
    assert author_influence(nodes.limit(0)).count() == 0
