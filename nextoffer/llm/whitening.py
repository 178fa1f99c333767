"""Whiten vectors of whole numbers: centred, uncorrelated and of unit variance.

Spark sums the distinct vectors exactly, then their centred products. The small matrix of these
(dimensions by dimensions) is factored by a Cholesky decomposition that takes the largest
remaining diagonal entry first. Jacobi rotations between pairs of the factor's columns make them
orthogonal: their squared lengths are the eigenvalues of the covariance, and their directions its
components. Working on the factor keeps small eigenvalues as exact as large ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from nextoffer.workspace import run_dir


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with L L^T = matrix, with as many columns as the matrix has rank."""
    rest = np.array(matrix, np.float64)
    least = len(rest) * np.finfo(np.float64).eps * max(0.0, rest.diagonal().max(initial=0))
    columns, left = [], np.ones(len(rest), bool)
    while left.any():
        i = int(np.argmax(np.where(left, rest.diagonal(), -np.inf)))
        if rest[i, i] <= least:
            break
        column = np.where(left, rest[:, i], 0) / np.sqrt(rest[i, i])
        rest -= np.outer(column, column)
        left[i] = False
        columns.append(column)
    return np.array(columns).T.reshape(len(rest), len(columns))


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; factor @ factor.T stays the same."""
    columns = factor.T.copy()
    n = len(columns)
    if n % 2:
        columns = np.vstack([columns, np.zeros(columns.shape[1])])
    ring = np.arange(len(columns))
    for _ in range(sweeps):
        largest = 0.0
        for _ in range(len(ring) - 1):  # every pair meets once, half the columns with the others at a time
            i, j = ring[: len(ring) // 2], ring[: len(ring) // 2 - 1 : -1]
            a, b = columns[i], columns[j]
            aa, bb, ab = (np.einsum("ij,ij->i", x, y) for x, y in ((a, a), (b, b), (a, b)))
            off = np.abs(ab) > 1e-16 * np.sqrt(aa * bb)
            largest = max(largest, np.max(np.abs(ab[off]) / np.sqrt(aa * bb)[off], initial=0))
            zeta = (bb - aa) / np.where(off, 2 * ab, 1)
            tangent = np.where(off, np.where(zeta >= 0, 1, -1) / (np.abs(zeta) + np.sqrt(1 + zeta**2)), 0)
            cosine = 1 / np.sqrt(1 + tangent**2)
            sine = cosine * tangent
            columns[i], columns[j] = cosine[:, None] * a - sine[:, None] * b, sine[:, None] * a + cosine[:, None] * b
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
        if largest < 1e-15 * len(ring):
            break
    order = np.argsort(-np.einsum("ij,ij->i", columns, columns), kind="stable")
    return columns[order[:n]].T


@dataclass
class Whitening:
    """Exact sums of n distinct vectors, and the components of their covariance by falling eigenvalue."""

    n: int
    sums: list[int]
    trace: float
    eigenvalues: np.ndarray
    components: np.ndarray  # components x dimensions

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less the mean; whole parts are taken off before anything is rounded."""
        whole = [s // self.n for s in self.sums]
        rest = [(s - w * self.n) / self.n for s, w in zip(self.sums, whole, strict=True)]
        return (vectors - np.array(whole, np.int64)).astype(np.float64) - np.array(rest)

    def whitened(self, vectors: np.ndarray, components: int) -> np.ndarray:
        k = min(components, len(self.eigenvalues))
        return self.centred(vectors) @ self.components[:k].T / np.sqrt(self.eigenvalues[:k])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _summed(vectors: DataFrame, values: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> np.ndarray:
    """Sum over all rows of a function that makes an array of sums from some vectors."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = values(_matrix(batch.column(0), width))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["i", "v"])

    rows = vectors.select("vector").mapInArrow(partial, f"i long, v {kind}").groupBy("i").agg(F.sum("v").alias("v")).orderBy("i").toArrow()
    return rows["v"].to_numpy()


def _products(centred: np.ndarray) -> np.ndarray:
    return centred.T @ centred


def distinct_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Every different vector once, written to the shared folder, and the vectors' length.

    Null vectors and vectors with a null have no part, nor have those of another length than most
    (of equally frequent lengths the smallest counts).
    """
    good = vectors.where("vector is not null and size(vector) > 0 and forall(vector, x -> x is not null)")
    path = f"{run_dir(vectors.sparkSession, 'distinct-vectors')}/vectors"
    good.select(F.col("vector").cast("array<long>").alias("vector")).distinct().write.parquet(path)
    written = vectors.sparkSession.read.parquet(path)
    first = written.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = first["width"] if first else 0
    return written.where(F.size("vector") == width), width


def fit_whitening(distinct: DataFrame, width: int) -> Whitening | None:
    """Components of the covariance (with divisor n) of distinct vectors; None if there are none.

    Components without variance are left out. The driver gets dimensions x dimensions numbers.
    """
    n = distinct.count() if width else 0
    if not n:
        return None
    sums = [int(s) for s in _summed(distinct, lambda x: x.sum(axis=0), width, "long")]
    model = Whitening(n, sums, 0.0, np.zeros(0), np.zeros((0, width)))
    covariance = _summed(distinct, lambda x: _products(model.centred(x)), width, "double").reshape(width, width) / n
    columns = orthogonal_columns(pivoted_cholesky((covariance + covariance.T) / 2))
    norms = np.linalg.norm(columns, axis=0)
    model.trace, model.eigenvalues, model.components = float(covariance.trace()), norms**2, (columns / norms).T
    return model


def identity_error(distinct: DataFrame, width: int, model: Whitening, components: int) -> float:
    """Largest entry, in size, of the whitened vectors' covariance less the identity."""
    k = min(components, len(model.eigenvalues))
    if not k:
        return 0.0
    found = _summed(distinct, lambda x: _products(model.whitened(x, k)), width, "double").reshape(k, k) / model.n
    return float(np.abs(found - np.eye(k)).max())


def whiten(vectors: DataFrame, model: Whitening | None, components: int = 16) -> DataFrame:
    """Add whitened, a list of at most so many numbers, to a table with a column vector.

    Vectors that are null, hold a null or have another length than the model's get null, as all do
    without a model. A column of the same name is replaced.
    """
    kept = vectors.drop("whitened")
    schema = StructType([*kept.schema.fields, StructField("whitened", ArrayType(DoubleType()))])
    at, width = kept.columns.index("vector"), len(model.sums) if model else -1

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(at)
            good = (pc.list_value_length(column).fill_null(-1).to_numpy() == width) & (width > 0)
            good[pc.list_parent_indices(column).filter(column.flatten().is_null()).to_numpy()] = False
            found: list = [None] * batch.num_rows
            if good.any():
                values = model.whitened(_matrix(column.filter(pa.array(good)), width), components)
                for i, row in zip(np.flatnonzero(good).tolist(), values.tolist(), strict=True):
                    found[i] = row
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.float64()))], names=schema.names)

    return kept.mapInArrow(apply, schema)
