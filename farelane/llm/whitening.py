"""Whiten vectors along their leading principal components.

The spectrum of the scatter matrix is kept up to date vector by vector: each
is a centred rank-one update, whose eigenvalues are the roots of a secular
equation between the old ones; parts of the vector that change nothing are
deflated. Spectra of partitions are combined by such updates too, one for
each component and one for the distance of the means. Leading eigenvalues can
lie close together, so one distributed Rayleigh-Ritz step over the basis
found brings the components to double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.llm.tables import stored
from farelane.llm.vectors import matrix, width_of

#: Steps into which an entry of 1 is divided before anything is computed.
STEPS = 256
COMPONENTS = 4
#: Tasks that combine the partitions' results before a last one does.
COMBINERS = 32

_EPS = np.finfo(float).eps
_RESULT = T.StructType([T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))])


def _roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """poles[j] - root[i] for the roots of 1 + sum(weights / (poles - x)), one above each pole.

    Each root is found as its distance from the nearer pole, so that small
    distances keep their digits. Steps follow a model with the poles on both
    sides and fall back to halving the interval.
    """
    n = len(poles)
    above = np.append(poles[1:], poles[-1] + weights.sum())
    half = (above - poles) / 2
    upper = 1 + (weights[:, None] / (poles[:, None] - (poles + half))).sum(axis=0) < 0
    upper[-1] = False
    origin = np.where(upper, above, poles)
    apart = poles[:, None] - origin
    low, high = np.where(upper, -half, 0.0), np.where(upper, 0.0, half)
    high[-1] = 2 * half[-1]
    x = (low + high) / 2
    below = np.arange(n)[:, None] <= np.arange(n)
    for _ in range(60):
        gaps = apart - x
        terms = weights[:, None] / gaps
        f = 1 + terms.sum(axis=0)
        slopes = terms / gaps
        left, right = np.where(below, slopes, 0).sum(axis=0), np.where(below, 0, slopes).sum(axis=0)
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        a, b = poles - origin - x, above - origin - x
        c = f - a * left - b * right
        s, p = c * (a + b) + a * a * left + b * b * right, a * b * f
        r = np.sqrt(np.maximum(s * s - 4 * p * c, 0))
        step = np.where(s > 0, 2 * p / (s + r), (s - r) / (2 * c))
        new = x + step
        new = np.where((new > low) & (new < high), new, (low + high) / 2)
        small = np.abs(f) <= n * _EPS * (1 + np.abs(terms).sum(axis=0))
        done = small | (np.abs(new - x) <= 2 * _EPS * np.abs(x))
        if done.all():
            break
        x = np.where(small, x, new)
    return apart - x


def rank_one(values: np.ndarray, vectors: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors after step step' is added to a matrix that has these."""
    z = step @ vectors
    length = np.sqrt(z @ z)
    least = 8 * _EPS * max(values[-1], length * length)
    close = np.flatnonzero(np.diff(values) <= least)
    if len(close):
        vectors = vectors.copy()
    for i in close:  # of equal eigenvalues one takes the whole step
        r = np.hypot(z[i], z[i + 1])
        if r > 0:
            c, s = z[i + 1] / r, z[i] / r
            z[i], z[i + 1] = 0, r
            vectors[:, i], vectors[:, i + 1] = c * vectors[:, i] - s * vectors[:, i + 1], s * vectors[:, i] + c * vectors[:, i + 1]
    live = np.abs(z) * length > least
    if not live.any():
        return values, vectors
    poles, z = values[live], z[live]
    with np.errstate(all="ignore"):
        gaps = _roots(poles, z * z)
        # The step for which the roots are exact keeps the new vectors orthogonal.
        between = poles - poles[:, None]
        np.fill_diagonal(between, 1)
        exact = np.copysign(np.sqrt(np.abs(np.prod(-gaps / between, axis=1))), z)
        turn = exact[:, None] / gaps
        turn /= np.sqrt((turn * turn).sum(axis=0))
    found = np.concatenate([values[~live], poles - np.diagonal(gaps)])
    order = np.argsort(found, kind="stable")
    return found[order], np.concatenate([vectors[:, ~live], vectors[:, live] @ turn], axis=1)[:, order]


# A spectrum is one matrix: the number of vectors, their mean, eigenvalues, eigenvectors.
def _no_spectrum(width: int) -> np.ndarray:
    return np.concatenate([np.zeros((3, width)), np.eye(width)])


def add_vectors(spectrum: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The spectrum with these vectors too."""
    n, mean, values, vectors = spectrum[0, 0], spectrum[1].copy(), spectrum[2], spectrum[3:]
    for row in x:
        apart = row - mean
        values, vectors = rank_one(values, vectors, apart * np.sqrt(n / (n + 1)))
        n += 1
        mean += apart / n
    return np.concatenate([np.full((1, len(mean)), n), mean[None], values[None], vectors])


def add_spectra(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The spectrum of the vectors of both."""
    n, m = a[0, 0], b[0, 0]
    if not n or not m:
        return a if n else b
    apart, values, vectors = b[1] - a[1], a[2], a[3:]
    for step in [apart * np.sqrt(n * m / (n + m)), *(np.sqrt(np.maximum(b[2], 0)) * b[3:]).T]:
        values, vectors = rank_one(values, vectors, step)
    return np.concatenate([np.full((1, len(apart)), n + m), (a[1] + apart * m / (n + m))[None], values[None], vectors])


def _gathered(rows: DataFrame, width: int, start: np.ndarray, absorb: Callable, merge: Callable = np.add) -> np.ndarray:
    """`absorb` all vectors of each partition, then `merge` the results in two steps."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = start
        for batch in batches:
            state = absorb(state, np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64).reshape(-1, width))
        yield pa.RecordBatch.from_pydict({"state": [state.tobytes()]})

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = start
        for batch in batches:
            for other in batch.column(0).to_pylist():
                state = merge(state, np.frombuffer(other, start.dtype).reshape(start.shape))
        yield pa.RecordBatch.from_pydict({"state": [state.tobytes()]})

    parts = rows.mapInArrow(read, "state binary")
    for tasks in (COMBINERS, 1):
        parts = parts.repartition(tasks).mapInArrow(combine, "state binary")
    found = parts.first()
    return np.frombuffer(found[0], start.dtype).reshape(start.shape) if found else start


def _steps(values: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(STEPS * values), -(2.0**62), 2.0**62).astype(np.int64)


@dataclass(frozen=True)
class Whitening:
    """What `fit_whitening` found. `components` has a column for each component with some variance."""

    width: int
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float

    def apply(self, vector: Column) -> Column:
        """Struct of deviation and whitened; null for vectors that take no part.

        deviation is the squared distance from the mean, times the square of
        the number of vectors: exact, and null where a long can't hold it.
        """
        scale = self.components / np.sqrt(self.variances)

        @F.arrow_udf(_RESULT)
        def whiten(vectors: pa.Array) -> pa.Array:
            at, values = matrix(vectors, self.width)
            x = _steps(values)
            white = (x - self.sums / max(self.n, 1)) @ scale
            out: list[dict | None] = [None] * len(vectors)
            rough = np.square(self.n * x.astype(float) - self.sums).sum(axis=1)
            exact = np.square(self.n * x - self.sums).sum(axis=1)
            for i, place in enumerate(at.tolist()):
                out[place] = {"deviation": int(exact[i]) if rough[i] < 2**63 * (1 - 1e-9) else None, "whitened": white[i].tolist()}
            return pa.array(out, pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))]))

        return whiten(vector)


def fit_whitening(rows: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening:
    """Mean and leading principal components of the distinct vectors of a column.

    Entries are taken in steps of 1 / STEPS, rounded down. Vectors that are
    null, hold null or non-finite entries, or are shorter than the longest
    take no part. Copies count once. Components without variance are left
    out; there are none for fewer than two distinct vectors.
    """
    width = width_of(rows, vector)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _steps(matrix(batch.column(0), width)[1])
            yield pa.RecordBatch.from_pydict({"x": pa.array([row.tobytes() for row in x], pa.binary())})

    if not width:
        return Whitening(0, 0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    fit = stored(rows.select(F.col(f"`{vector}`")).mapInArrow(convert, "x binary").distinct(), "vectors")
    n, *sums = _gathered(fit, width, np.zeros(width + 1, np.int64), lambda s, x: s + [len(x), *x.sum(axis=0)])
    sums, n = np.array(sums), int(n)
    basis = _gathered(fit, width, _no_spectrum(width), add_vectors, add_spectra)[3:]

    def covariance(directions: np.ndarray) -> np.ndarray:
        def absorb(state: np.ndarray, x: np.ndarray) -> np.ndarray:
            y = ((n * x - sums) / n) @ directions
            return state + y.T @ y

        size = directions.shape[1]
        return _gathered(fit, width, np.zeros((size, size)), absorb) / max(n, 1)

    projected = covariance(basis)
    values, turn = np.linalg.eigh(projected)
    total = float(np.trace(projected))
    kept = [i for i in range(width - 1, -1, -1) if values[i] > width * _EPS * total][:components]
    found, values = basis @ turn[:, kept], values[kept]
    found = found / np.sqrt(np.square(found).sum(axis=0))
    error = np.abs(covariance(found / np.sqrt(values)) - np.eye(len(kept))).max(initial=0.0) if kept else 0.0
    return Whitening(width, n, sums, found, values, total, float(error))
