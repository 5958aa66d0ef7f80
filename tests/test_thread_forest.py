"""Reply trees placed batch by batch equal those placed at once."""

import random

import pytest

from threadscope.operators import threads
from threadscope.plans import thread_forest
from threadscope.plans.jobs import comments_of
from threadscope.sources.storage import list_dirs


def _walk(parents):
    """(root, depth) of every node by following its parents one by one."""
    out = {}
    for name in parents:
        at, steps, seen = name, 0, set()
        while at in parents and at not in seen and parents[at] != "t3":
            seen.add(at)
            at, steps = parents[at], steps + 1
        out[name] = (at, steps) if parents.get(at) == "t3" else (None, None)
    return out


def _frame(spark, parents):
    return spark.createDataFrame([(n, p, "t3", None, None, None) for n, p in parents.items()],
                                 "name string, parent_id string, link_id string, subreddit string, author string, created_utc long")


def _places(df):
    return {r["name"]: (r["root"], r["depth"]) for r in df.collect()}


def _tangle(seed):
    """A made-up forest with long chains, missing parents, loops and null parents."""
    rng = random.Random(seed)
    parents = {"a0": "t3"} | {f"a{i}": f"a{i - 1}" for i in range(1, 70)}
    parents |= {f"l{i}": f"l{(i + 1) % 7}" for i in range(7)} | {"self": "self", "under": "l3", "none": None, "below": "none"}
    for i in range(300):
        parents[f"r{i}"] = rng.choice(["t3", "gone", *[f"r{rng.randrange(300)}" for _ in range(8)]])
    return parents


def test_positions_equal_a_walk(spark):
    parents = _tangle(1)
    assert _places(threads.thread_positions(_frame(spark, parents))) == _walk(parents)


@pytest.mark.parametrize("seed", [2, 3])
def test_batches_in_any_order_equal_one_pass(spark, out_dir, seed):
    parents = _tangle(seed)
    names = list(parents)
    random.Random(seed).shuffle(names)
    cuts = [0, 40, 41, 250, len(names)]
    for a, b in zip(cuts, cuts[1:]):
        batch = _frame(spark, {n: parents[n] for n in names[a:b]})
        number = thread_forest.add_comments(spark, batch, out_dir)
        have = {n: parents[n] for n in names[:b]}
        assert _places(thread_forest.read_positions(spark, out_dir)) == _walk(have)
    assert thread_forest.add_comments(spark, batch, out_dir) == number == len(list_dirs(spark, f"{out_dir}/placed"))


def test_batches_of_the_table_equal_one_pass(spark, odd_dir, out_dir):
    comments = comments_of(spark, odd_dir)
    early = "created_utc < 1410000000"
    for part in (comments.filter(f"not coalesce({early}, false)"), comments.filter(early)):
        thread_forest.add_comments(spark, part, out_dir)
    want = threads.thread_positions(threads.thread_nodes(comments))
    assert _places(thread_forest.read_positions(spark, out_dir)) == _places(want)
