"""Comparison of query results with DuckDB."""

from __future__ import annotations

import duckdb


def duck(tables_dir: str, names=("comments", "term_lists", "comment_lines", "result_lines")):
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


def norm(rows, places: int = 9):
    return [tuple(round(x, places) if isinstance(x, float) else x for x in r) for r in rows]


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def same_rows(got, want, places: int = 6) -> bool:
    key = lambda r: tuple((x is None, str(x)) for x in r)
    return sorted(norm(got, places), key=key) == sorted(norm(want, places), key=key)
