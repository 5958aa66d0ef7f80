"""Exact nearest neighbours of a query set by blocks of int8 vectors.

Queries and candidates are dealt into cells of bounded size, and every cell of
queries meets every cell of candidates in a group of its own.  There each vector
is rounded to int8 with its own scale and the exact length of its rounding error.
One matrix product of the int8 values gives all distances of two blocks with an
error bound, and only the pairs that the bound leaves open are computed in double
precision.  The best candidates of all cells are ranked together at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 2048
PAIRS_AT_ONCE = 100_000
CELL_VALUES = 1 << 22  # components of the vectors of one cell: 32 MB in double precision
# Products of int8 values are exact in single precision over this many components.
EXACT_WIDTH = 1024


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, the scale of each vector and the length of its rounding error."""
    scales = np.abs(vectors).max(1) / 127.0
    codes = np.rint(vectors / scales[:, None]).astype(np.int8)
    errors = np.sqrt(((vectors - codes * scales[:, None]) ** 2).sum(1))
    return codes, scales, errors


class _Block:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        codes, self.scales, self.errors = quantise(vectors)
        codes = codes.astype(np.float32)
        self.codes = [codes[:, i:i + EXACT_WIDTH] for i in range(0, codes.shape[1], EXACT_WIDTH)]
        self.squares = (vectors ** 2).sum(1)


def _blocks(cell: pa.Table) -> list[_Block]:
    """The rows (id, vector) of a cell, whose vectors have one size, as blocks."""
    ids = cell["id"].to_numpy()
    vectors = cell["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    return [_Block(ids[i:i + BLOCK_ROWS], vectors[i:i + BLOCK_ROWS]) for i in range(0, len(ids), BLOCK_ROWS)]


def nearest_in_block(query: _Block, other: _Block, k: int, within: np.ndarray) -> tuple[np.ndarray, ...]:
    """(query row, row, distance) for a set of pairs that holds each query's ``k``
    nearest of the other block, the query itself left out.  Pairs farther apart than
    ``within``, one distance per query, may be missing."""
    product = sum(a.astype(np.float64) if len(query.codes) > 1 else a
                  for a in (q @ o.T for q, o in zip(query.codes, other.codes)))
    product = product * (2 * query.scales)[:, None]
    product *= other.scales
    lengths = np.sqrt(query.squares)[:, None], np.sqrt(other.squares)[None, :]
    # |xy - x'y'| <= |x - x'| |y| + |x'| |y - y'|, and |x'| <= |x| + |x - x'|.
    slack = (query.errors[:, None] * lengths[1]
             + (lengths[0] + query.errors[:, None]) * other.errors[None, :])
    slack = 2 * slack + 1e-9 * (lengths[0] + lengths[1]) ** 2
    square = query.squares[:, None] + other.squares[None, :] - product
    own = query.ids[:, None] == other.ids[None, :]
    limit = within[:, None] ** 2
    if not np.isfinite(limit).all():
        upper = square + slack
        upper[own] = np.inf
        n = min(k, upper.shape[1])
        limit = np.minimum(limit, np.partition(upper, n - 1, axis=1)[:, n - 1:n])
    rows, columns = np.nonzero((square - slack <= limit) & ~own)
    exact = [np.sqrt(((query.vectors[rows[i:i + PAIRS_AT_ONCE]] - other.vectors[columns[i:i + PAIRS_AT_ONCE]]) ** 2).sum(1))
             for i in range(0, len(rows), PAIRS_AT_ONCE)]
    return rows, columns, np.concatenate(exact) if exact else np.empty(0)


def _nearest_in_cell(query: _Block, others: list[_Block], k: int) -> pa.Table:
    """(query_id, vec_id, score) of the ``k`` nearest of all blocks for each query."""
    rows, ids, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    within = np.full(len(query.ids), np.inf)
    for other in others:
        found, columns, distances = nearest_in_block(query, other, k, within)
        rows, ids = np.concatenate([rows, found]), np.concatenate([ids, other.ids[columns]])
        scores = np.concatenate([scores, distances])
        order = np.lexsort((ids, scores, rows))
        rows, ids, scores = rows[order], ids[order], scores[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        within[rows[rank == k - 1]] = scores[rank == k - 1]
        rows, ids, scores = rows[rank < k], ids[rank < k], scores[rank < k]
    return pa.table({"query_id": query.ids[rows], "vec_id": ids, "score": scores})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", stripes: int | None = None) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's ``k`` nearest vectors by
    Euclidean distance, ties to the smaller id, the query's own id left out.

    Exact.  Null, empty and zero vectors and those with null or non-finite
    components take no part; vectors meet only vectors of the same size.  Of
    equal vectors only the ``k + 1`` smallest ids are compared, as no other can be
    among the nearest.  Candidates are spread over ``stripes`` cells (as many as the
    session's shuffle partitions, unless given), or more where those would be too large.
    """
    stripes = stripes or int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector_col).cast("array<double>")
        fine = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (df.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), v.alias("vector"))
                .filter(fine & F.exists("vector", lambda x: x != 0)))

    def cells(df: DataFrame, least: int) -> int:
        rows, values = df.agg(F.count(F.lit(1)), F.sum(F.size(vector_col).cast("long"))).first()
        return max(1, min(least, -(-rows // BLOCK_ROWS)), -(-(values or 0) // CELL_VALUES))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    alike = Window.partitionBy("vector").orderBy("id")
    candidates = usable(vectors).withColumn("n", F.row_number().over(alike)).filter(F.col("n") <= k + 1)
    n_candidates, n_queries = cells(vectors, stripes), cells(queries, 1)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["stripe", "part", "size"]
    size = F.size("vector").alias("size")
    others = candidates.select(dealt(n_candidates).alias("stripe"), every(n_queries).alias("part"), size, "id", "vector")
    asked = usable(queries)
    asked = asked.select(every(n_candidates).alias("stripe"), dealt(n_queries).alias("part"), size, "id", "vector")

    def search(asked: pa.Table, others: pa.Table) -> pa.Table:
        blocks = _blocks(others) if len(asked) and len(others) else []
        found = [_nearest_in_cell(query, blocks, k) for query in _blocks(asked)] if blocks else []
        return pa.concat_tables(found) if found else pa.table(
            {"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})

    found = asked.groupBy(*key).cogroup(others.groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
