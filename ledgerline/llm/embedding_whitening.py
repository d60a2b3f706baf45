"""Whitens embeddings: their main components, uncorrelated and each of variance one.

Covariances are found from variances alone (polarisation): the variance of the sum of two dimensions,
less the variance of each, is twice their covariance. So one pass adds up squares for every dimension
and every sum of two. Entries are whole numbers of steps, which makes these sums exact however the
rows are spread over tasks. Only the sums, whose number depends on the dimensions, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import written

STEPS = 256  # in a unit
LARGEST = float(1 << 31)  # larger entries count as not finite, so that sums fit 38 digits
_PORTION = 1 << 22  # numbers worked on at once


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` distinct vectors with entry sums ``sums``.

    ``axes`` holds a unit eigenvector per column, by falling variance ``variances``; ``explained`` is
    each one's share of the whole variance. ``identity_error`` is how far the covariance of the
    whitened vectors is from the identity, in its worst entry.
    """

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def whiten(self, steps: np.ndarray) -> np.ndarray:
        mean = np.array([total / self.n for total in self.sums])
        return (steps - mean) @ self.axes / np.sqrt(self.variances)


def in_steps(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vectors`` with the entries of ``column`` in whole steps, rounded down, as ``steps``.

    Rows whose vector is null, or has an entry that is null or not finite, are left out. So are rows
    whose number of dimensions isn't the most frequent one.
    """
    entries = F.col(column)
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < F.lit(LARGEST), F.lit(False)))
    found = vectors.where(entries.isNotNull() & usable)
    usual = found.groupBy(F.size(entries).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    steps = F.transform(entries, lambda c: F.floor(c.cast("double") * STEPS))
    return found.where(F.size(entries) == (usual["size"] if usual else 0)).withColumn("steps", steps)


def _matrices(column: pa.ListArray) -> Iterator[np.ndarray]:
    if len(column):
        rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
        height = max(1, _PORTION // max(1, rows.shape[1]))
        for at in range(0, len(rows), height):
            yield rows[at : at + height]


def _exact(numbers: np.ndarray, terms: int) -> np.ndarray:
    """``numbers`` as integers that ``terms`` squares of sums of two can't overflow."""
    peak = 2 * int(max(numbers.max(initial=0), -numbers.min(initial=0)))
    return numbers if peak * peak * terms < 1 << 63 else numbers.astype(object)


def _summed(vectors: DataFrame, kind: str, sums_of: Callable[[np.ndarray], np.ndarray]) -> list:
    """The sums that ``sums_of`` returns for matrices of rows, added up over all rows of ``steps``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for rows in _matrices(batch.column(0)):
                found = sums_of(rows)
                total = found if total is None else total + found
        if total is not None:
            values = pa.array(total.tolist(), pa.float64() if kind == "double" else pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), values], ["place", "value"])

    parts = vectors.select("steps").mapInArrow(add, f"place long, value {kind}")
    return [r.value for r in parts.groupBy("place").agg(F.sum("value").cast(kind).alias("value")).orderBy("place").collect()]


def pair_squares(centred: np.ndarray) -> np.ndarray:
    """Sums over the rows of the square of each dimension, each followed by those of its sums with later ones."""
    columns = np.ascontiguousarray(_exact(centred, len(centred)).T)
    found = []
    for k, column in enumerate(columns):
        found += [(columns[k : k + 1] ** 2).sum(axis=1), ((column + columns[k + 1 :]) ** 2).sum(axis=1)]
    return np.concatenate(found).astype(object)


def covariance(n: int, rest: list[int], squares: list[int]) -> np.ndarray:
    """Covariances of ``n`` rows from :func:`pair_squares` of the rows less whole numbers near their means.

    ``rest`` is what the sums of these differences leave; taking its part off centres the squares exactly.
    """
    size, at = len(rest), 0
    exact = np.zeros((size, size), object)
    for k in range(size):
        for j in range(k, size):
            off = rest[k] + (rest[j] if j > k else 0)
            exact[k, j] = n * squares[at] - off * off
            at += 1
    variances = exact.diagonal()
    result = np.zeros((size, size))
    for k in range(size):
        result[k, k] = variances[k] / (n * n)
        for j in range(k + 1, size):
            result[k, j] = result[j, k] = (exact[k, j] - variances[k] - variances[j]) / (2 * n * n)
    return result


def fit(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Learn the whitening from each distinct ``steps`` vector once, however often it occurs.

    Components without variance are left out, so there may be fewer than ``components``. ``None`` if
    there are no vectors.
    """
    distinct = written(vectors.select("steps").distinct())
    n = distinct.count()
    if not n:
        return None
    sums = [int(s) for s in _summed(distinct, "decimal(38,0)", lambda rows: _exact(rows, len(rows)).sum(axis=0).astype(object))]
    near = [(2 * s + n) // (2 * n) for s in sums]
    centre = np.array(near, np.int64)
    squares = [int(s) for s in _summed(distinct, "decimal(38,0)", lambda rows: pair_squares(rows - centre))]
    found = covariance(n, [s - n * c for s, c in zip(sums, near, strict=True)], squares)
    variances, axes = np.linalg.eigh(found)
    trace = float(np.trace(found))
    used = [k for k in reversed(range(len(sums))) if variances[k] > trace * len(sums) * np.finfo(float).eps][:components]
    model = Whitening(n, sums, axes[:, used], variances[used], variances[used] / (trace or 1.0))
    if not used:
        return model

    def products(rows: np.ndarray) -> np.ndarray:
        white = model.whiten(rows)
        return (white.T @ white).ravel()

    measured = np.array(_summed(distinct, "double", products)).reshape(len(used), -1) / n
    return Whitening(n, sums, model.axes, model.variances, model.explained, float(np.abs(measured - np.eye(len(used))).max()))


def with_whitened(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """``vectors`` with ``white``: the ``whitened`` components and the ``deviation`` from the mean.

    ``deviation`` is the squared distance of a vector in steps from the mean, times the square of
    ``model.n``, which makes it a whole number. Both are null without a model.
    """
    kind = "struct<whitened:array<double>,deviation:decimal(38,0)>"
    if model is None:
        return vectors.withColumn("white", F.lit(None).cast(kind))
    n, sums = model.n, model.sums

    @F.arrow_udf(kind)
    def whiten(steps: pa.Array) -> pa.Array:
        white, far = [], []
        for rows in _matrices(steps):
            white += model.whiten(rows).tolist()
            largest = n * (int(np.abs(rows).max(initial=0)) + 1)
            # The sums themselves are at most n times the largest entry of any row.
            fits = len(sums) * (largest + max(map(abs, sums), default=0)) ** 2 < 1 << 63
            from_mean = (rows if fits else rows.astype(object)) * n - np.array(sums, np.int64 if fits else object)
            far += (from_mean**2).sum(axis=1).tolist()
        return pa.StructArray.from_arrays([pa.array(white, pa.list_(pa.float64())), pa.array(far, pa.decimal128(38, 0))], ["whitened", "deviation"])

    return vectors.withColumn("white", whiten("steps"))
