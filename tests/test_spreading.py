"""Phrases of any length against a search through all runs of words."""

import random
import re
from collections import defaultdict

import pandas as pd

from threadscope.operators.spreading import _frequent, spreading_phrases
from threadscope.plans.jobs import comments_of


def _by_hand(rows, least=3, words=5):
    texts = [([w for w in (re.sub("[^0-9A-Za-z]", "", p).lower() for p in re.split("[ \t\n\r\f]", body)) if w], author, time)
             for body, author, time in rows if body is not None and author not in (None, "[deleted]")]
    places, out = [(i, p) for i, (t, _, _) in enumerate(texts) for p in range(len(t) - words + 1)], {}
    previous, n = {}, words
    while places or previous:
        runs = defaultdict(list)
        for i, p in places:
            if p + n <= len(texts[i][0]):
                runs[tuple(texts[i][0][p:p + n])].append((i, p))
        runs = {r: at for r, at in runs.items() if len({texts[i][1] for i, _ in at}) >= least}
        inner = {part for r in runs for part in (r[1:], r[:-1])}
        for r, at in previous.items():
            if r not in inner:
                times = [texts[i][2] for i, _ in at if texts[i][2] is not None]
                out[" ".join(r)] = (n - 1, len({texts[i][1] for i, _ in at}), min(times, default=None))
        places, previous, n = [at for found in runs.values() for at in found], runs, n + 1
    return out


def _same(got, rows):
    got, want = got.collect(), _by_hand(rows)
    assert len(got) == len(want) and want
    assert {r["phrase"]: (r["n_words"], r["n_authors"], r["first_utc"]) for r in got} == want


def _comments(spark, rows):
    return spark.createDataFrame(rows, "body string, author string, created_utc long")


def test_small_texts(spark):
    # Made up: few different words, a long passage with changes, a word said many times, odd rows.
    rnd = random.Random(4)
    rows = [(" ".join(rnd.choices("abc", k=rnd.randrange(0, 30))), f"u{rnd.randrange(12)}", rnd.randrange(99)) for _ in range(60)]
    passage = [f"w{i}" for i in range(300)]
    for who in range(7):
        copy = list(passage)
        copy[40 * who] = "other"
        rows.append((f"by {who} " + " ".join(copy), f"p{who}", None))
    rows += [("Ha! " * n, f"h{n}", 5) for n in (6, 8, 9, 11)]
    rows += [(None, "x", 1), ("a b a b a", None, 1), ("never to be seen again", "[deleted]", 1), rows[0]]
    _same(spreading_phrases(_comments(spark, rows)), rows)
    assert spreading_phrases(_comments(spark, rows[:1])).count() == 0


def test_comments(spark, data_root):
    folder = f"{data_root}/sf0.01"
    table = pd.read_parquet(f"{folder}/comments.parquet", columns=["body", "author", "created_utc"])
    rows = [tuple(None if pd.isna(v) else v for v in r) for r in table.itertuples(index=False)]
    _same(spreading_phrases(comments_of(spark, folder)), rows)


def test_only_runs_found_in_enough_texts_are_carried_on(spark):
    texts = [(i, f"u{i}", f"x{i} a b c y{i}".split()) for i in range(3)]
    got = _frequent(spark.createDataFrame(texts, "id long, author string, tokens array<string>"), 3, 3)
    assert sorted(tuple(r) for r in got.collect()) == [(i, f"u{i}", f"x{i}", 1, "a b c") for i in range(3)]
