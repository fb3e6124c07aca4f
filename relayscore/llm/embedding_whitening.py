"""Whiten vectors: project them on the directions in which they differ most, each with a variance of 1.

The covariance is summed up over all tasks from centred vectors. Its eigenvectors
are first computed in single precision. The iteration of Ogita and Aishima then
corrects them in double precision, with matrix products alone, and about doubles the
number of right digits each time. It can't separate eigenvalues that lie too close
to each other; the eigenvectors of such a cluster are turned by the solution of a
small problem of their own.

Only the covariance and the components pass through the driver. Their size is the
square of the vectors' length, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayscore.session import scratch

COMPONENTS = 4
MOST_STEPS = 12
PRECISION = np.finfo(np.float64).eps


class Whitening(NamedTuple):
    """``n`` vectors with their sums, the first components as columns, their variances and shares of the whole."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Whole-numbered vectors less their mean; the whole part of the mean is taken off before any rounding."""
    whole = np.array([s // n for s in sums.tolist()], dtype=np.int64)
    rest = np.array([s % n / n for s in sums.tolist()])
    return (vectors - whole) - rest


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """The sum of ``part(matrix of vectors)`` over all vectors, added up by Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(_matrix(batch["vector"])).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "value"])

    parts = vectors.select("vector").mapInArrow(run, f"cell long, value {'long' if kind is np.int64 else 'double'}")
    table = parts.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    cells = np.zeros(len(table), dtype=kind)
    cells[table["cell"].to_numpy()] = table["value"].to_numpy()
    return cells


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, from the largest down, and unit eigenvectors of a symmetric matrix, to double precision."""
    size = np.abs(matrix).max(initial=0.0)
    if size == 0:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    a = matrix / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    correction = np.inf
    for _ in range(MOST_STEPS):
        r = np.eye(len(a)) - x.T @ x
        s = x.T @ a @ x
        s = (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        # Eigenvalues closer than this can't be told apart at the precision reached so far, or
        # rounding errors divided by their gap would turn the vectors out of their right angles.
        close = max(2 * (np.linalg.norm(s - np.diag(values)) + np.linalg.norm(r)), PRECISION**0.5)
        gaps = values - values[:, None]
        apart = np.abs(gaps) > close
        e = np.where(apart, (s + values * r) / np.where(apart, gaps, 1), r / 2)
        x = x + x @ e
        before, correction = correction, np.abs(e).max()
        x = _clusters_turned(a, x, values, close)
        if correction <= 4 * PRECISION or (correction < 1e-12 and correction >= before / 2):
            break
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, x[:, order] / np.linalg.norm(x[:, order], axis=0)


def _clusters_turned(a: np.ndarray, x: np.ndarray, values: np.ndarray, close: float) -> np.ndarray:
    """``x`` with the eigenvectors of each cluster of eigenvalues turned towards those of ``a``."""
    order = np.argsort(values)
    for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > close) + 1):
        if len(cluster) > 1:
            basis = np.linalg.qr(x[:, cluster])[0]
            # Less their mean, so that small differences keep their digits.
            shifted = basis.T @ (a @ basis - values[cluster].mean() * basis)
            x[:, cluster] = basis @ np.linalg.eigh((shifted + shifted.T) / 2)[1]
    return x


def _projected(vectors: np.ndarray, w: Whitening) -> np.ndarray:
    """Whitened vectors; NaN where a component has no variance."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return _centred(vectors, w.n, w.sums) @ w.components / np.where(w.variances > 0, np.sqrt(np.abs(w.variances)), np.nan)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of ``vectors``, each different one counted once, or None without vectors.

    ``vectors`` has vector, lists of whole numbers of one length. Components are
    numbered by falling variance. ``identity_error`` is the largest difference
    between the whitened vectors' covariance and the identity.
    """
    with scratch(vectors.sparkSession, "whitening") as keep:
        different = keep(vectors.select("vector").distinct())
        n = different.count()
        if not n:
            return None
        sums = _summed(different, lambda x: x.sum(axis=0), np.int64)
        size = len(sums)

        def products(x: np.ndarray) -> np.ndarray:
            centred = _centred(x, n, sums)
            return centred.T @ centred

        covariance = _summed(different, products, np.float64).reshape(size, size) / n
        values, directions = eigenvectors((covariance + covariance.T) / 2)
        whole = np.trace(covariance)
        # A variance this small is only what rounding leaves of none.
        kept = np.where(values > size * PRECISION * values.max(initial=0), values, 0.0)[:components]
        share = kept / whole if whole > 0 else np.full(len(kept), np.nan)
        found = Whitening(n, sums, directions[:, :components], kept, share, None)

        def whitened_products(x: np.ndarray) -> np.ndarray:
            y = _projected(x, found)[:, kept > 0]
            return y.T @ y

        if not (kept > 0).any():
            return found
        k = int((kept > 0).sum())
        own = _summed(different, whitened_products, np.float64).reshape(k, k) / n
        return found._replace(identity_error=float(np.abs(own - np.eye(k)).max()))


def _deviations(vectors: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """The squared length of n times each vector less the sums, exactly; None if it needs more than 64 bits."""
    largest = n * int(np.abs(vectors).max(initial=0)) + int(np.abs(sums).max(initial=0))
    if largest**2 * vectors.shape[1] < 2**63:
        return ((n * vectors - sums) ** 2).sum(axis=1).tolist()
    exact = [sum((n * x - s) ** 2 for x, s in zip(v, sums.tolist())) for v in vectors.tolist()]
    return [d if d < 2**63 else None for d in exact]


def _whiten(w: Whitening):
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(w.variances)
        for batch in batches:
            vectors, rows = _matrix(batch["vector"]) if len(batch) else np.zeros((0, len(w.sums)), np.int64), len(batch)
            deviations = pa.array(_deviations(vectors, w.n, w.sums), pa.int64())
            columns = [
                batch["vec_id"].take(pa.array(np.repeat(np.arange(rows), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * k, w.n)),
                deviations.take(pa.array(np.repeat(np.arange(rows), k))),
                pa.array(_projected(vectors, w).ravel(), from_pandas=True),
                pa.array(np.tile(w.explained, rows), from_pandas=True),
                pa.array([w.identity_error] * (rows * k), pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, up to ``components``, fitted on the vectors themselves.

    ``vectors`` has vec_id and vector, lists of whole numbers. ``whitened`` is the
    vector less the mean, projected on the component and divided by its standard
    deviation; ``explained`` is the component's share of all variance,
    ``deviation`` the squared length of n * vector - sums, exactly, where ``n`` counts
    the different vectors and their sums are taken by dimension. Vectors that are
    null, empty or hold a null take no part, nor do those of another length than
    most (the longer of two lengths that are equally frequent). Repeated rows are
    whitened one by one. A component without variance has null in ``whitened``, and
    ``deviation`` is null beyond 64 bits. Other columns of ``vectors`` aren't read.
    """
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    usable = vectors.where("size(vector) > 0 and forall(vector, x -> x is not null)").select(
        "vec_id", F.col("vector").cast("array<long>").alias("vector")
    )
    usual = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    usable = usable.where(F.size("vector") == usual["size"])
    return usable.mapInArrow(_whiten(fit(usable, components)), schema)
