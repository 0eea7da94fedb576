"""Whitening of embeddings: principal components with unit variance.

Tasks add up the covariance of the different vectors; its size depends on their dimension alone. Its
eigenvectors are first found in single precision. They are then corrected in extended
precision by the iteration of Ogita and Aishima, which needs only matrix products and
doubles the number of right digits each time. Where eigenvalues lie too close together for it, the
vectors found span the right space but are mixed; a small eigenproblem within that space separates them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from montelake.llm.common import Batches, map_batches, stored

#: Corrections at most; from single precision three are enough unless eigenvalues are close.
ROUNDS = 12


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` found.

    ``n`` different vectors with the sum ``sums`` in each dimension; ``axes`` are the components, one a column, with
    their ``variances``; ``total_variance`` is that of all dimensions. The mean is ``centre + rest``:
    ``centre`` has few digits, so that subtracting it loses none. ``identity_error`` is the largest
    difference between the covariance of the whitened vectors and the identity.
    """

    n: int
    sums: list
    centre: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre - self.rest) @ (self.axes / np.sqrt(self.variances))


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors of a symmetric matrix, right to double precision."""
    a = matrix.astype(np.longdouble)
    size = np.abs(a).max() or np.longdouble(1)
    a = a / size
    one = np.eye(len(a), dtype=np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)

    def errors():
        away, turned = one - x.T @ x, x.T @ a @ x
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(away))
        return away, turned, values, 2 * (np.linalg.norm(turned - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(away))

    for _ in range(ROUNDS):
        away, turned, values, unsure = errors()
        if unsure < np.finfo(np.float64).eps / 2:
            break
        order = np.argsort(values)
        close = np.split(order, np.nonzero(np.diff(values[order]) > unsure)[0] + 1)
        if any(len(group) > 1 for group in close):
            for group in close:
                inner = np.ix_(group, group)
                within = turned[inner] - values[group].mean() * (one[inner] - away[inner])
                x[:, group] = x[:, group] @ np.linalg.eigh(within.astype(np.float64))[1]
            away, turned, values, unsure = errors()
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > unsure
        change = np.where(apart, (turned + values * away) / np.where(apart, gap, 1), away / 2)
        x = x + x @ change
    x, values = x / np.sqrt((x ** 2).sum(axis=0)), errors()[2]
    order = np.argsort(-values)
    return (values[order] * size).astype(np.float64), x[:, order].astype(np.float64)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _products(transform, dimension: int):
    """Sums of the transformed vectors of a task and of their products, a row for each dimension."""
    def run(batches: Batches) -> Batches:
        sums, products = np.zeros(dimension), np.zeros((dimension, dimension))
        for batch in batches:
            if len(batch):
                vectors = transform(_matrix(batch.column("vector")))
                sums += vectors.sum(axis=0)
                products += vectors.T @ vectors
        cells = np.column_stack([sums, products]).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "amount"])
    return run


def _covariance(vectors: DataFrame, n: int, transform, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of the transformed vectors, which should be centred but for a small rest."""
    cells = (map_batches(vectors, _products(transform, dimension), "cell long, amount double")
             .groupBy("cell").agg(F.sum("amount").alias("amount")).collect())
    table = np.zeros(dimension * (dimension + 1), np.longdouble)
    for cell, amount in cells:
        table[cell] = amount
    table = table.reshape(dimension, dimension + 1) / n
    return table[:, 0], table[:, 1:] - np.outer(table[:, 0], table[:, 0])


def usable_vectors(df: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is neither null nor empty, holds no null, NaN or infinity, and has the commonest length."""
    vector = F.col(column)
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v.cast("double")) | (F.abs(v.cast("double")) == float("inf")))
    whole = df.where(vector.isNotNull() & (F.size(vector) > 0) & ~bad)
    lengths = whole.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(vector) == lengths["length"]) if lengths else whole


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = 16) -> Whitening:
    """The first ``components`` principal components of the different vectors in ``column``; without vectors there are none.

    Repeated vectors count once. ``vectors`` should hold usable vectors only. Sums of whole numbers are exact.
    Components without variance can't be scaled and are left out.
    """
    different = stored(vectors.select(F.col(column).alias("vector")).distinct())
    rows = (different.select(F.posexplode("vector").alias("at", "v")).groupBy("at")
            .agg(F.count("*").alias("n"), F.sum("v").alias("total")).orderBy("at").collect())
    if not rows:
        return Whitening(0, [], np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    n, sums, dimension = rows[0].n, [r.total for r in rows], len(rows)
    mean = np.array(sums, np.longdouble) / n
    centre = mean.astype(np.float32).astype(np.float64)
    rest, covariance = _covariance(different, n, lambda v: v - centre, dimension)
    variances, axes = eigenvectors(covariance)
    kept = min(components, int((variances > variances[0] * dimension * np.finfo(np.float64).eps).sum()))
    fitted = Whitening(n, sums, centre, rest.astype(np.float64), axes[:, :kept], variances[:kept], float(np.trace(covariance)))
    if not kept:
        return fitted
    _, after = _covariance(different, n, fitted.apply, kept)
    return Whitening(**{**vars(fitted), "identity_error": float(np.abs(after - np.eye(kept)).max())})


def whiten(df: DataFrame, fitted: Whitening, column: str = "vector", output: str = "whitened") -> DataFrame:
    """``df`` with each vector's place on the components, in standard deviations, as the array ``output``.

    A column of that name is replaced; all others and all rows stay. ``df`` should hold usable vectors only.
    """
    kept = df.drop(output)
    schema = kept.limit(0).withColumn(output, F.array(F.lit(0.0))).schema

    def run(batches: Batches) -> Batches:
        for batch in batches:
            places = fitted.apply(_matrix(batch.column(column))) if len(batch) else np.zeros((0, len(fitted.variances)))
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(fitted.variances)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(places.ravel()))], [*batch.schema.names, output])

    return map_batches(kept, run, schema)
