"""Whitening of embeddings by the covariance of their distinct vectors.

Vectors are first put on an integer grid, which makes equal vectors comparable
and their sums exact.  Identical grid vectors form one group; each group enters
the covariance once, or as often as it has rows.  A group is whitened once and
its result is joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.llm.hotkeys import join_groups
from threadscope.llm.tables import written

# Whole numbers from here on may not fit into 64 bits.
TOO_LARGE = 2.0 ** 63 * (1 - 1e-9)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def grid_vectors(vectors: DataFrame, vec_id: str, embedding: str, scale: int) -> DataFrame:
    """``vec_id`` and ``x``, every entry c as the whole number floor(scale * c).

    Null and empty vectors and those with null or non-finite entries are left out.
    """
    entry = lambda c: c.cast("double")
    finite = lambda c: c.isNotNull() & (F.abs(entry(c)) < float("inf"))
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("v"))
    return rows.filter(F.forall("v", finite) & (F.size("v") > 0)).select(
        "vec_id", F.transform("v", lambda c: F.floor(entry(c) * scale)).alias("x"))


def _sums(distinct: DataFrame) -> tuple[int, int, np.ndarray]:
    """Rows, total weight and the exact weighted sum of each dimension, for the
    most common dimension (the largest of equally common ones)."""
    sizes = distinct.groupBy(F.size("x").alias("d")).agg(F.sum("n_rows").alias("n_rows"), F.sum("weight").alias("w"))
    common = sizes.orderBy(F.desc("n_rows"), F.desc("d")).first()
    if common is None:
        return 0, 0, np.zeros(0, np.int64)
    sums = (distinct.filter(F.size("x") == common["d"]).select("weight", F.posexplode("x"))
            .groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)") * F.col("weight")).alias("s")))
    return common["n_rows"], common["w"], np.array([int(r["s"]) for r in sums.orderBy("pos").collect()], object)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """n * x - sums as whole numbers, and which rows are free of overflow."""
    near = np.abs(x.astype(float) * n) + np.abs(sums.astype(float))
    fits = near < TOO_LARGE
    whole = np.array([int(s) if abs(s) < TOO_LARGE else 0 for s in sums], np.int64)
    return np.where(fits, x, 0) * np.int64(n) - whole, fits.all(axis=1)


def _covariance(distinct: DataFrame, n: int, mean: np.ndarray) -> np.ndarray:
    """Weighted covariance: every task multiplies its centred vectors and hands on
    one row of the product per dimension; these are then added up by dimension."""
    d = len(mean)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d))
        for batch in batches:
            if len(batch):
                y = _matrix(batch["x"]) - mean
                total += (y * batch["weight"].to_numpy()[:, None]).T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(d)), pa.array(list(total))], ["i", "row"])

    def add(table: pa.Table) -> pa.Table:
        rows = _matrix(table["row"].combine_chunks())
        return pa.table({"i": table["i"][:1], "row": pa.array([rows.sum(axis=0)])})

    schema = "i long, row array<double>"
    parts = distinct.select("x", "weight").mapInArrow(multiply, schema)
    rows = parts.groupBy("i").applyInArrow(add, schema).orderBy("i").collect()
    return np.array([r["row"] for r in rows]) / n


def whiten(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = 256,
           components: int = 4, count_copies: bool = False) -> DataFrame:
    """Whitened coordinates of every vector along the leading components.

    Each row has ``vec_id``; ``n``, the weight of all distinct vectors (their
    number, or the number of rows with ``count_copies``); ``deviation``, the sum
    over dimensions of (n * x - sum of all x)^2, null where 64 bits don't hold it;
    ``whitened``, one coordinate per component by falling eigenvalue; ``explained``,
    each component's share of the variance; and ``identity_error``, the largest
    difference between the whitened covariance and the identity, measured on the
    whitened vectors.

    Left out are null and empty vectors, vectors with null or non-finite entries,
    and those of another dimension than most.  Repeated rows keep their own rows.
    Directions without variance have no component, so equal vectors alone, like an
    empty table, give arrays without entries or no rows.
    """
    rows = grid_vectors(vectors, vec_id, embedding, scale)
    groups = rows.groupBy("x").agg(F.count(F.lit(1)).alias("n_rows"))
    distinct = written(groups.withColumn("weight", F.col("n_rows") if count_copies else F.lit(1).cast("long")),
                       "distinct_vectors")
    n_rows, n, sums = _sums(distinct)
    distinct = distinct.filter(F.size("x") == len(sums))
    mean = np.array([float(s) / n for s in sums])
    values, axes = np.linalg.eigh(_covariance(distinct, n, mean)) if n else (np.zeros(0), np.zeros((0, 0)))
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > 1e-12 * max(values.max(initial=0), 1e-300)]
    explained = (values[order] / values.sum()).tolist()
    project = axes[:, order] / np.sqrt(values[order])

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch["x"])
            y, exact = _centred(x, n, sums)
            exact &= (y.astype(float) ** 2).sum(axis=1) < TOO_LARGE
            centred = np.where(exact[:, None], y / n, x - mean)
            yield pa.RecordBatch.from_arrays(
                [batch["x"], batch["n_rows"], batch["weight"], pa.array((y * y).sum(axis=1), mask=~exact),
                 pa.array(list(centred @ project), pa.list_(pa.float64()))],
                ["x", "n_rows", "weight", "deviation", "whitened"])

    white = written(distinct.mapInArrow(
        transform, "x array<long>, n_rows long, weight long, deviation long, whitened array<double>"), "whitened_vectors")
    facts = [F.lit(n).cast("long").alias("n"), "deviation", "whitened",
             F.lit(explained).cast("array<double>").alias("explained"),
             F.lit(_identity_error(white, n, len(order))).alias("identity_error")]
    return join_groups(rows, white.drop("weight"), "x", "n_rows", n_rows).select("vec_id", *facts)


def _identity_error(white: DataFrame, n: int, k: int) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity."""
    if not n or not k:
        return 0.0
    entry = [F.col("whitened")[i] for i in range(k)]
    mean = lambda c: F.sum(c * F.col("weight")) / n
    off = [F.abs(mean(entry[i] * entry[j]) - mean(entry[i]) * mean(entry[j]) - float(i == j))
           for i in range(k) for j in range(i, k)]
    return white.agg(F.greatest(*off, F.lit(0.0))).first()[0]


def by_component(whitened: DataFrame) -> DataFrame:
    """One row per vector and component, components numbered from 1."""
    each = F.arrays_zip("whitened", "explained")
    return whitened.select("vec_id", "n", "deviation", "identity_error", F.posexplode(each)).select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained",
        "identity_error")
