"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Spark sums up the covariance of all distinct vectors. Its eigenvectors are found in two precisions: a quick solution in single
precision is corrected by the iteration of Ogita and Aishima, which needs only matrix products in double precision and squares
the error each time. The correction divides by the distance of two eigenvalues, so eigenvectors whose eigenvalues lie too close
together for that are told apart by a small solve within their own space.

The driver handles one matrix of the size of the vectors, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.tables import stored
from pedalflow.llm.vectors import complete, matrix

_OUT = "vector_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _clusters(values: np.ndarray, reach: float) -> list[np.ndarray]:
    """Places of values that lie within ``reach`` of their neighbour, two or more together."""
    order = np.argsort(values)
    runs = np.split(order, np.flatnonzero(np.diff(values[order]) > reach) + 1)
    return [run for run in runs if len(run) > 1]


def eigenvectors(symmetric: np.ndarray, most_steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    size = np.abs(symmetric).max(initial=0)
    if size == 0:
        return np.zeros(len(symmetric)), np.eye(len(symmetric))
    a = symmetric / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    norm, last = np.linalg.norm(a, 2), np.inf
    for _ in range(most_steps):
        missing = np.eye(len(a)) - x.T @ x
        turned = x.T @ a @ x
        turned = (turned + turned.T) / 2  # else rounding would cost orthogonality where eigenvalues are close
        values = np.diag(turned) / (1 - np.diag(missing))
        reach = 2 * (np.linalg.norm(turned - np.diag(values), 2) + norm * np.linalg.norm(missing, 2))
        apart = values[None, :] - values[:, None]
        near = np.abs(apart) <= reach
        change = np.where(near, missing / 2, (turned + values * missing) / np.where(near, 1, apart))
        x = x + x @ change
        together = _clusters(values, reach)
        for run in together:
            own = x[:, run]
            x[:, run] = own @ np.linalg.eigh(own.T @ (a @ own - values[run].mean() * own))[1]
        step = np.abs(change).max()
        if step < 1e-14 or (step < 1e-10 and step >= last):
            break
        last = step
    x /= np.linalg.norm(x, axis=0)
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, x[:, order]


def _summed(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all tasks of a small matrix that ``of`` makes of a block of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(matrix(batch.column(0), np.int64))
                total = part if total is None else total + part
        if total is not None:
            flat = total.reshape(-1)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["place", "value"])

    parts = rows.mapInArrow(run, f"place long, value {kind}")
    sums = parts.groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")
    return sums["value"].to_numpy()


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Sum of (n x - S)^2 over the dimensions, exact; raises OverflowError where it exceeds 64 bits."""
    if float(n) * (np.abs(x).max(initial=0) + np.abs(sums).max() / n + 1) * x.shape[1] ** 0.5 < 2.0 ** 31.4:
        return ((n * x - sums) ** 2).sum(axis=1)
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return np.array([int(v) for v in exact], np.int64)


def whiten(vectors: DataFrame, scale: int, components: int, vector_id: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """Every vector on the strongest components of the whitened vectors, one row per vector and component.

    Entries are taken as whole numbers, ``floor(scale * entry)``. Mean and covariance are those of the ``n`` distinct vectors.
    Returns vector_id, component (from 1), n, deviation (the exact squared distance from the mean, times n squared), the
    ``whitened`` value, the share of the variance that the component explains, and ``identity_error``: how far the covariance
    of the whitened values is from the identity, at most.

    Null or empty vectors and those that hold null or non-finite entries are left out; shorter ones are filled up with zeros.
    Repeated rows appear as often as in the input. Components without variance are left out, so a table whose vectors are all
    equal gives no rows, nor does an empty one. Other columns are ignored.
    """
    whole = F.transform(F.col(vector), lambda c: F.floor(c.cast("double") * scale).cast("long"))
    rows = vectors.filter(complete(F.col(vector))).select(F.col(vector_id).cast("long").alias("vector_id"), whole.alias("x"))
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))))
    fit = stored(rows.select("x").distinct(), "distinct_vectors")
    n = fit.count()
    empty = vectors.sparkSession.createDataFrame([], _OUT)
    if not n:
        return empty
    sums = _summed(fit, lambda x: x.sum(axis=0), "long")
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _summed(fit, products, "double").reshape(width, width) / n
    values, directions = eigenvectors((covariance + covariance.T) / 2)
    strong = int((values[:components] > 1e-12 * max(values[0], 0)).sum())
    if not strong:
        return empty
    onto = directions[:, :strong] / np.sqrt(values[:strong])
    explained = values[:strong] / np.trace(covariance)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ onto
        return white.T @ white

    spread = _summed(fit, whitened_products, "double").reshape(strong, strong) / n
    error = float(np.abs(spread - np.eye(strong)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), np.int64)
            count = len(x) * strong
            if count:
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), strong))),
                    pa.array(np.tile(np.arange(1, strong + 1, dtype=np.int32), len(x))), pa.array(np.full(count, n)),
                    pa.array(np.repeat(_deviations(x, n, sums), strong)), pa.array(((x - mean) @ onto).reshape(-1)),
                    pa.array(np.tile(explained, len(x))), pa.array(np.full(count, error))],
                    names=[c.split()[0] for c in _OUT.split(", ")])

    return rows.mapInArrow(run, _OUT)
