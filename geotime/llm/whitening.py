"""Whitening of embeddings by a distributed, incremental eigendecomposition.

Each task keeps the eigenvalues and eigenvectors of its own vectors' scatter matrix. A vector,
centred on the mean of all, changes that matrix by rank one: the new eigenvalues are
the roots of a secular equation, one between each two old ones. Directions that the vector doesn't
touch, and one of each two equal eigenvalues, are deflated: they stay as they are. The tasks'
spectra are combined in the same way, one eigenvector after the other. A last pass over
the vectors (Rayleigh-Ritz) takes the scatter in the basis found, which removes what rounding
errors the many updates have left.

Only d x d numbers reach the driver, d being the length of a vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotime.llm.common import shuffle_partitions

_EPSILON = float(np.finfo(float).eps)


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots r of 1 + sum(weights / (poles - r)), and the matrix of poles[i] - r[j].

    ``poles`` ascend and differ, ``weights`` are positive. A root lies after each pole.
    It is measured from the nearer pole, so that close roots keep their digits.
    """
    k = len(poles)
    after = np.append(poles[1:], poles[-1] + weights.sum())
    gap = after - poles
    upper = (1 + (weights[:, None] / (poles[:, None] - (poles + gap / 2))).sum(0) < 0) & (np.arange(k) < k - 1)
    nearer = np.arange(k) + upper
    away = poles[:, None] - poles[nearer]
    low, high = np.where(upper, -gap / 2, 0.0), np.where(upper, 0.0, np.where(np.arange(k) < k - 1, gap / 2, gap))
    root = (low + high) / 2
    before_weights = np.triu(np.broadcast_to(weights[:, None], (k, k)))
    ends = np.where(upper, -gap, 0.0)
    for _ in range(60):
        inverse = 1 / (away - root)
        value = 1 + weights @ inverse
        inverse *= inverse
        before, total = (before_weights * inverse).sum(0), weights @ inverse
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        # The function is replaced by one with a pole on each side that has its value and slopes here.
        one, two = ends - root, ends + gap - root
        c = value - one * before - two * (total - before)
        a, b = (one + two) * value - one * two * total, one * two * value
        square = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            new = root + np.where(a <= 0, (a - square) / (2 * c), 2 * b / (a + square))
        new = np.where((new >= low) & (new <= high) & (new != 0), new, (low + high) / 2)
        moved, root = np.abs(new - root), new
        if (moved <= 1e-13 * np.abs(root)).all():
            break
    return poles[nearer] + root, away - root


class Spectrum:
    """Eigenvalues (ascending) and orthonormal eigenvectors of a growing sum of outer products."""

    def __init__(self, size: int):
        self.values, self.vectors = np.empty(0), np.empty((size, 0))

    def add(self, vector: np.ndarray, weight: float = 1.0) -> None:
        """Add ``weight`` times the outer product of ``vector`` with itself."""
        parts = self.vectors.T @ vector
        if len(self.values) < len(vector):
            rest = vector - self.vectors @ parts
            again = self.vectors.T @ rest
            rest, parts = rest - self.vectors @ again, parts + again
            size = float(np.sqrt(rest @ rest))
            if size > 1e-12 * float(np.sqrt(vector @ vector)):
                self.vectors = np.column_stack([rest / size, self.vectors])
                self.values, parts = np.append(0.0, self.values), np.append(size, parts)
        whole = float(parts @ parts)
        if not whole * weight > 0:
            return
        scale, parts = weight * whole, parts / np.sqrt(whole)
        tiny = 8 * _EPSILON * max(float(self.values[-1]), scale)
        for i in np.flatnonzero(np.diff(self.values) <= tiny):
            # Equal eigenvalues: turn their eigenvectors so that the vector touches the second only.
            length = float(np.hypot(parts[i], parts[i + 1]))
            if length:
                s, c = parts[i] / length, parts[i + 1] / length
                self.vectors[:, [i, i + 1]] = self.vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
                parts[i], parts[i + 1] = 0.0, length
        touched = np.flatnonzero(scale * np.abs(parts) > tiny)
        poles = self.values[touched]
        roots, apart = secular_roots(poles, scale * parts[touched] ** 2)
        # The vector for which these roots are exact: it keeps the eigenvectors orthogonal.
        between = poles - poles[:, None]
        np.fill_diagonal(between, 1.0)
        exact = np.copysign(np.sqrt(np.abs((-apart / between).prod(1))), parts[touched])
        turn = exact[:, None] / apart
        turn /= np.sqrt((turn * turn).sum(0))
        self.values[touched] = roots
        self.vectors[:, touched] = self.vectors[:, touched] @ turn
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """The ``components`` (columns, by falling ``variances``) of ``count`` vectors around ``mean``.

    ``identity_error`` is the largest entry of the whitened vectors' covariance minus the identity.
    """

    count: int
    mean: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened coordinates of the rows of ``vectors``; NaN on components without variance."""
        scale = np.where(self.variances > 1e-12 * self.total_variance, self.variances, np.nan)
        return (vectors - self.mean) @ self.components / np.sqrt(scale)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        if len(batch):
            values = batch["vector"].flatten().to_numpy(zero_copy_only=False)
            yield values.reshape(len(batch), -1)


def _folded(rows: DataFrame, size: int, own: Callable[[Iterator[np.ndarray]], np.ndarray], merge: Callable[[Iterator[np.ndarray]], np.ndarray]) -> np.ndarray:
    """One matrix from all rows: ``own`` folds a task's vectors, ``merge`` the tasks' matrices in two steps."""
    def task(fold):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = fold(_matrices(batches))
            if found.size:
                yield pa.RecordBatch.from_arrays([pa.array([found.ravel()], pa.list_(pa.float64()))], ["vector"])
        return run

    def merged(matrices: Iterator[np.ndarray]) -> np.ndarray:
        return merge(m.reshape(-1, size) for batch in matrices for m in batch)

    schema, spread = "vector array<double>", shuffle_partitions(rows.sparkSession)
    parts = rows.mapInArrow(task(own), schema).repartition(spread).mapInArrow(task(merged), schema)
    found = parts.repartition(1).mapInArrow(task(merged), schema).first()
    return np.array(found["vector"] if found else []).reshape(-1, size)


def _sum(matrices: Iterator[np.ndarray]) -> np.ndarray:
    total = np.empty(0)
    for matrix in matrices:
        total = total + matrix if total.size else matrix
    return total


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """``vectors`` without rows whose ``column`` is null or empty, or holds a null, NaN or infinity.

    If lengths differ, the most frequent one stays, of equally frequent ones the greatest.
    """
    finite = F.forall(column, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(v.cast("double")))
    kept = vectors.where((F.size(column) > 0) & finite)
    length = kept.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return kept.where(F.size(column) == (length["n"] if length else 0))


def fit(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Learn the whitening of ``vectors`` (vector: array<double>, all of one length); None without rows."""
    means = vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.avg("col").alias("mean"), F.count(F.lit(1)).alias("n")).orderBy("pos").collect()
    if not means:
        return None
    mean, count, size = np.array([r["mean"] for r in means]), means[0]["n"], len(means)

    def updates(matrices: Iterator[np.ndarray]) -> np.ndarray:
        spectrum = Spectrum(size)
        for matrix in matrices:
            for vector in matrix - mean:
                spectrum.add(vector)
        return (spectrum.vectors * np.sqrt(np.maximum(spectrum.values, 0))).T

    def combine(spectra: Iterator[np.ndarray]) -> np.ndarray:
        # Each row is an eigenvector times the root of its eigenvalue.
        spectrum = Spectrum(size)
        for matrix in spectra:
            for vector in matrix:
                spectrum.add(vector)
        return (spectrum.vectors * np.sqrt(np.maximum(spectrum.values, 0))).T

    scaled = _folded(vectors, size, updates, combine)
    # An orthonormal basis from the eigenvectors found; directions without variance complete it.
    basis = np.linalg.qr(np.concatenate([scaled[::-1], np.eye(size)]).T)[0]

    def scatter(project: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[np.ndarray]], np.ndarray]:
        return lambda matrices: _sum(p.T @ p for p in map(project, matrices))

    within = _folded(vectors, size, scatter(lambda m: (m - mean) @ basis), _sum) / count
    values, turn = np.linalg.eigh((within + within.T) / 2)
    top = slice(None, -1 - min(components, size), -1)
    found = Whitening(count, mean, np.maximum(values[top], 0), basis @ turn[:, top], float(np.trace(within)))
    spread = found.variances > 1e-12 * found.total_variance
    if not spread.any():
        return found
    whitened = _folded(vectors, int(spread.sum()), scatter(lambda m: found.apply(m)[:, spread]), _sum) / count
    return Whitening(*list(vars(found).values())[:-1], float(np.abs(whitened - np.eye(len(whitened))).max()))


def whitened(found: Whitening) -> Callable[[Column], Column]:
    """A column function: the whitened coordinates of an array<double> column; null without variance."""
    @F.arrow_udf("array<double>")
    def apply(vectors: pa.Array) -> pa.Array:
        size = len(found.mean)
        values = found.apply(vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size))
        flat = pa.array(values.ravel(), from_pandas=True)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1) * values.shape[1], pa.int32()), flat)

    return apply
