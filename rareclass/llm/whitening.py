"""Whitening of embeddings: uncorrelated components of unit variance.

The covariance of all vectors is measured in two passes, means first, and
centred before anything is multiplied.  Its pivoted Cholesky factor ``L`` has as
many columns as the vectors have independent dimensions.  One-sided Jacobi
rotates the columns of ``L`` until they are orthogonal: their squared norms are
then the eigenvalues and, scaled to length one, they are the components.  The
driver holds matrices of the size of one vector squared, never rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.session import ship_package

#: Entries are counted in steps of 1/1024, from this offset, so that sums are exact.
STEPS, OFFSET = 1024, 100_000


class Whitening(NamedTuple):
    """How many vectors were fitted, their sum per dimension, the components (one
    column each, largest eigenvalue first) and the total variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total: float


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == matrix`` for a positive semidefinite ``matrix``,
    with a column per independent dimension.  The rows keep the order of
    ``matrix``; in the order of the pivots they form a triangle."""
    rest = np.array(matrix, dtype=float)
    negligible = len(rest) * np.finfo(float).eps * max(np.diag(rest).max(initial=0), 0)
    columns = []
    for _ in range(len(rest)):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= negligible:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        columns.append(column)
        rest -= np.outer(column, column)
        rest[pivot], rest[:, pivot] = 0, 0
    return np.array(columns).reshape(len(columns), len(rest)).T


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """One-sided Jacobi: rotates pairs of columns until all are orthogonal.  A
    round rotates disjoint pairs at once; a sweep meets every pair."""
    u = factor.copy()
    k = u.shape[1]
    order = np.arange(k + k % 2)
    for _ in range(sweeps):
        turned = False
        for _ in range(len(order) - 1):
            i, j = order[:len(order) // 2], order[len(order) // 2:][::-1]
            real = (i < k) & (j < k)
            i, j = i[real], j[real]
            a, b = u[:, i], u[:, j]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            skew = np.abs(ab) > 1e-15 * np.sqrt(aa * bb)
            if skew.any():
                turned = True
                i, j, a, b = i[skew], j[skew], a[:, skew], b[:, skew]
                ratio = (bb[skew] - aa[skew]) / (2 * ab[skew])
                tan = np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1, ratio))
                cos = 1 / np.hypot(1, tan)
                u[:, i], u[:, j] = cos * (a - tan * b), cos * (b + tan * a)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if not turned:
            break
    return u


def whole_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows of ``table`` whose ``vector`` holds only finite numbers, with its
    entries as whole steps in the column ``steps`` (array<bigint>).  Vectors
    of another length than most are left out (of two equally common lengths
    the greater one counts)."""
    entries = F.col(vector).cast("array<double>")
    fine = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf"))))
    rows = table.where(fine & (F.size(entries) > 0))
    most = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    steps = F.transform(entries, lambda c: F.floor(F.lit(STEPS) * c) + F.lit(OFFSET)).cast("array<bigint>")
    return rows.where(F.size(vector) == (most["size"] if most else 0)).withColumn("steps", steps)


def _total(rows: DataFrame, measure) -> np.ndarray:
    """The sum over all rows of the matrix that ``measure`` makes of some of them.
    Tasks add up their own rows first; then each line of the matrix is summed apart."""
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(measure(np.stack(batch["steps"].to_numpy()).astype(float)) for batch in batches if len(batch))
        if np.ndim(total):
            yield pd.DataFrame({"line": np.arange(len(total)), "entries": list(total)})

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, entries in zip(batch["line"], batch["entries"]):
                lines[line] = lines.get(line, 0) + np.asarray(entries)
        if lines:
            yield pd.DataFrame({"line": list(lines), "entries": list(lines.values())})

    schema = "line long, entries array<double>"
    found = rows.select("steps").mapInPandas(measured, schema).repartition("line").mapInPandas(added, schema).collect()
    return np.array([r["entries"] for r in sorted(found, key=lambda r: r["line"])])


def fit_whitening(vectors: DataFrame, components: int | None = None) -> Whitening:
    """Fits the largest ``components`` (default: all) on every row of ``vectors``,
    which come from :func:`whole_vectors`.  Equal vectors, or none, have no
    component."""
    ship_package(vectors.sparkSession)
    first = _total(vectors, lambda x: np.concatenate([[len(x)], x.sum(0)])[None, :])
    if not first.size:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    n, sums = int(first[0, 0]), first[0, 1:]
    mean = sums / n

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    variance = _total(vectors, scatter) / n
    turned = orthogonal_columns(pivoted_cholesky(variance))
    eigenvalues = (turned ** 2).sum(0)
    order = np.argsort(-eigenvalues, kind="stable")[:components]
    return Whitening(n, sums, turned[:, order] / np.sqrt(eigenvalues[order]), eigenvalues[order], float(np.trace(variance)))


def _projected(x: np.ndarray, fitted: Whitening) -> np.ndarray:
    return (x - fitted.sums / fitted.n) @ fitted.components / np.sqrt(fitted.eigenvalues)


def whitening_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity, at
    its worst entry."""
    def scatter(x: np.ndarray) -> np.ndarray:
        white = _projected(x, fitted)
        return white.T @ white

    if not len(fitted.eigenvalues):
        return 0.0
    return float(np.abs(_total(vectors, scatter) / fitted.n - np.eye(len(fitted.eigenvalues))).max())


def whiten(vectors: DataFrame, fitted: Whitening, key: str = "vec_id") -> DataFrame:
    """``key``, ``whitened`` (array<double>, an entry per component) and
    ``deviation`` of each row of ``vectors``: the squared distance of ``n`` times
    the vector from the sum of all, in whole steps (null beyond a long)."""
    ship_package(vectors.sparkSession)
    sums = [int(s) for s in fitted.sums]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            steps = np.stack(batch["steps"].to_numpy())
            apart = fitted.n * steps - np.array(sums)
            far = (apart.astype(float) ** 2).sum(1) >= 2.0 ** 63
            yield pd.DataFrame({"key": batch["key"], "whitened": list(_projected(steps.astype(float), fitted)),
                                "deviation": pd.Series((apart ** 2).sum(1), dtype="Int64", index=batch.index).mask(far)})

    rows = vectors.select(F.col(key).alias("key"), "steps")
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(run, f"key {kind}, whitened array<double>, deviation long").withColumnRenamed("key", key)
