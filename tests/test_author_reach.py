"""People reached in spans of months, against exact counts."""

import pandas as pd
import pytest

from threadscope.plans.author_reach import add_comments, reach_between, reach_by_span, read_summaries
from threadscope.plans.jobs import comments_of


def _exact(folder):
    c = pd.read_parquet(f"{folder}/comments.parquet", columns=["subreddit", "author", "created_utc"]).dropna()
    c = c[c.author != "[deleted]"]
    c["month"] = pd.to_datetime(c.created_utc.astype("int64"), unit="s").dt.strftime("%Y-%m")
    out = {}
    for grp, rows in c.groupby("subreddit"):
        sets = sorted((m, set(a)) for m, a in rows.groupby("month").author)
        for i, (first, _) in enumerate(sets):
            seen = set()
            for last, authors in sets[i:]:
                seen |= authors
                out[grp, first, last] = len(seen)
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_spans_are_within_the_error_bound(spark, data_root, out_dir, tables):
    folder, want = f"{data_root}/{tables}", _exact(f"{data_root}/{tables}")
    comments = comments_of(spark, folder)
    # Two loads that share rows: nobody may count twice.
    add_comments(comments.filter("created_utc < 1410000000"), f"{out_dir}/authors")
    add_comments(comments.filter("created_utc > 1405000000"), f"{out_dir}/authors")
    rows = reach_by_span(read_summaries(spark, f"{out_dir}/authors")).collect()
    got = {(r["grp"], r["from_month"], r["to_month"]): r["n_authors_est"] for r in rows}
    assert len(got) == len(rows) and got.keys() == want.keys()
    assert all(abs(got[k] - d) <= 0.05 * d + 2 for k, d in want.items())
    one = {r["grp"]: r["n_authors_est"] for r in reach_between(spark, f"{out_dir}/authors", "2014-03", "2014-08").collect()}
    exact = {g: d for (g, a, b), d in want.items() if (a, b) == ("2014-03", "2014-08")}
    assert exact and all(abs(one[g] - d) <= 0.05 * d + 2 for g, d in exact.items())
