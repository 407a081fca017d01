"""Whitening embeddings by contour integration of their covariance.

Components are the leading eigenvectors of the covariance matrix. They are found
interval by interval: a contour around an interval of eigenvalues, sampled at a few
complex points, gives a filter that keeps only the eigenvectors inside; solving the
shifted covariance at these points applies it to a block of random vectors. A small
eigenproblem within the filtered block (Rayleigh-Ritz) separates the eigenvectors.
The inertia of the covariance, shifted to both ends of the interval, counts how many
there must be, so none is missed.

Vectors are rounded to whole steps, so sums and products of all rows are exact
integers and do not depend on how Spark divides the rows. Only matrices as wide as
a vector are sent to the driver or to the tasks.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Points of the quadrature on half the contour; the other half mirrors them.
POINTS = 8
#: Eigenvalues that one contour should enclose at most.
ENCLOSED = 12
#: A component whose share of the variance is below this has none but rounding.
NO_VARIANCE = 1e-13
ROUNDS = 60


def quantised(embeddings: DataFrame, steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """vec_id and x, each component as floor(steps * c) + offset. Rows whose
    embedding is null or holds null or non-finite components are left out."""
    bad = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    fine = F.col("embedding").isNotNull() & ~F.coalesce(F.exists("embedding", bad), F.lit(False))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps).cast("long") + offset)
    return embeddings.where(fine).select("vec_id", whole.alias("x"))


def eigenvalues_below(matrix: np.ndarray, bound: float) -> int:
    """By Sylvester's law: as many as there are negative pivots in the elimination
    of the matrix shifted by ``bound``."""
    rest = matrix - bound * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(rest).max(), np.finfo(float).tiny)
    below = 0
    while len(rest):
        # The largest pivot first keeps the elimination steady.
        k = int(np.argmax(np.abs(np.diag(rest))))
        rest[[0, k]] = rest[[k, 0]]
        rest[:, [0, k]] = rest[:, [k, 0]]
        pivot = rest[0, 0] if abs(rest[0, 0]) > tiny else -tiny
        off = np.abs(rest[0, 1:])
        if len(off) and off.max() > 8 * abs(pivot):
            # A 2 x 2 pivot: with so small a diagonal it has one eigenvalue of each sign.
            j = 1 + int(np.argmax(off))
            rest[[1, j]] = rest[[j, 1]]
            rest[:, [1, j]] = rest[:, [j, 1]]
            block, side = rest[:2, :2], rest[2:, :2]
            below += int((np.linalg.eigvalsh(block) < 0).sum())
            rest = rest[2:, 2:] - side @ np.linalg.solve(block, side.T)
        else:
            below += pivot < 0
            rest = rest[1:, 1:] - np.outer(rest[1:, 0], rest[0, 1:]) / pivot
    return below


def _enclosed(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, and their eigenvectors."""
    size = len(matrix)
    middle, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    angles = np.pi * (1 + nodes) / 2
    shifts = middle + radius * np.exp(1j * angles)
    factors = weights * np.exp(1j * angles) * radius / 2
    width = min(size, count + max(4, count // 2))
    block = np.random.default_rng(0).standard_normal((size, width))
    scale = np.abs(matrix).max()
    best = None
    for _ in range(ROUNDS):
        filtered = np.zeros((size, width))
        for shift, factor in zip(shifts, factors):
            filtered += (factor * np.linalg.solve(shift * np.eye(size) - matrix, block.astype(complex))).real
        basis, _ = np.linalg.qr(filtered)
        values, mixing = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ mixing
        # Of the values found, those inside; rounding may put one on the rim.
        inside = np.sort(np.argsort(np.abs(values - middle), kind="stable")[:count])
        error = np.abs(matrix @ vectors[:, inside] - vectors[:, inside] * values[inside]).max()
        if best is not None and error >= best[0] / 2 and best[0] <= 1e-12 * scale * size:
            break
        if best is None or error < best[0]:
            best = error, values[inside], vectors[:, inside]
        block = vectors
    error, values, vectors = best
    slack = 1e-9 * scale
    if error > 1e-9 * scale * size or values.min() < low - slack or values.max() > high + slack:
        raise ArithmeticError(f"the eigenvalues between {low} and {high} did not settle")
    return values, vectors


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` eigenvalues of a covariance, falling, and a column of
    unit length for each. Those without variance are left out."""
    size = len(matrix)
    scale = np.trace(matrix)
    if size == 0 or scale <= 0:
        return np.zeros(0), np.zeros((size, 0))
    floor, top = NO_VARIANCE * scale, float(np.abs(matrix).sum(axis=1).max()) * (1 + 1e-9)
    below = {floor: eigenvalues_below(matrix, floor), top: size}
    values, vectors, high = [], [], top
    spans = [(floor, top)]
    while spans and sum(map(len, values)) < count:
        low, high = spans.pop()
        held = below[high] - below[low]
        if held > ENCLOSED and high - low > 1e-10 * scale:
            middle = (low + high) / 2
            below[middle] = eigenvalues_below(matrix, middle)
            spans += [(low, middle), (middle, high)]
        elif held:
            found, columns = _enclosed(matrix, low, high, held)
            values.append(found[::-1])
            vectors.append(columns[:, ::-1])
    if not values:
        return np.zeros(0), np.zeros((size, 0))
    # Intervals share no eigenvalue, so a last pass only removes rounding between them.
    basis, _ = np.linalg.qr(np.hstack(vectors))
    found, mixing = np.linalg.eigh(basis.T @ matrix @ basis)
    return found[::-1][:count], (basis @ mixing)[:, ::-1][:, :count]


@dataclasses.dataclass(frozen=True)
class Whitening:
    """What whitens a vector: it does not grow with the number of vectors."""

    n: int
    sums: np.ndarray  # of x, whole numbers
    values: np.ndarray  # variances along the components
    vectors: np.ndarray  # a column for each component
    total: float  # variance along all dimensions

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x - sums / n without first rounding the mean."""
        whole, rest = np.divmod(self.sums, self.n)
        return (x - whole).astype(float) - rest / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.vectors / np.sqrt(self.values))

    def deviations(self, x: np.ndarray) -> list[int]:
        """Sum of (n * x - sums) ** 2 over the dimensions, exactly."""
        whole, rest = np.divmod(self.sums, self.n)
        away = (x - whole).astype(object) * self.n - rest.astype(object)
        if len(x) and int(np.abs(x - whole).max() + 1) * self.n < (1 << 31) // max(1, x.shape[1]):
            away = away.astype(np.int64)
        return (away * away).sum(axis=1).tolist()


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        x = batch["x"]
        flat = x.flatten().to_numpy(zero_copy_only=False)
        if len(x):
            if len(flat) % len(x) or len(set(x.value_lengths().to_pylist())) > 1:
                raise ValueError("embeddings of different lengths")
            yield batch["vec_id"], flat.reshape(len(x), -1)


def _summed(rows: DataFrame, products, kind: str = "long") -> dict[tuple[int, int], int]:
    """Sums over all rows of the matrices that ``products`` makes of a batch. Each
    task sends one matrix."""

    def run(batches):
        total = None
        for _, x in _matrices(batches):
            part = products(x)
            total = part if total is None else total + part
        if total is not None:
            rows, columns = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (rows, columns, total)], ["row", "column", "value"])

    partial = rows.mapInArrow(run, f"row long, column long, value {kind}")
    found = partial.groupBy("row", "column").agg(F.sum("value").alias("value")).collect()
    return {(r["row"], r["column"]): r["value"] for r in found}


def _square(entries: dict, kind=float) -> np.ndarray:
    size = max((r for r, _ in entries), default=-1) + 1, max((c for _, c in entries), default=-1) + 1
    out = np.zeros(size, kind)
    for at, value in entries.items():
        out[at] = value
    return out


def fit(vectors: DataFrame, count: int = 32) -> Whitening | None:
    """Learn the components from all of ``vectors`` (vec_id, x); None without any."""

    def sums(x):
        return np.vstack([x.sum(axis=0), np.full(x.shape[1], len(x))])

    totals = _square(_summed(vectors, sums), np.int64)
    if not totals.size:
        return None
    n, totals = int(totals[1, 0]), totals[0]
    middle = totals // n

    def products(x):
        near = x - middle
        return near.T @ near

    scatter = _square(_summed(vectors, products), object)
    # The vectors were centred on whole numbers; what is left of the mean is below one.
    rest = (totals - n * middle).astype(object)
    exact = n * scatter - np.outer(rest, rest)
    covariance = np.array([[int(v) / (n * n) for v in row] for row in exact])
    values, components = leading_components(covariance, count)
    return Whitening(n, totals, values, components, float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity."""
    width = len(model.values)

    def products(x):
        out = model.apply(x)
        return np.vstack([out.T @ out, out.sum(axis=0)])

    if not width:
        return 0.0
    found = _square(_summed(vectors, products, "double")) / model.n
    return float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(width)).max())


def whiten(vectors: DataFrame, count: int = 32) -> DataFrame:
    """Every vector's coordinates along the leading components, each with variance 1.

    ``vectors`` has vec_id and x (whole numbers, equally many in each row). The result
    has a row for each vector and component: vec_id, component (from 1, falling
    variance), n, deviation, whitened, explained (share of the variance) and
    identity_error. Repeated rows count as often as they occur. Without vectors, or
    if all are the same, there is nothing to whiten and the result is empty.
    """
    shape = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    vectors = vectors.select("vec_id", "x")
    model = fit(vectors, count)
    if model is None or not len(model.values):
        return vectors.sparkSession.createDataFrame([], shape)
    error, width = identity_error(vectors, model), len(model.values)

    def run(batches):
        for ids, x in _matrices(batches):
            each = np.repeat(np.arange(len(x)), width)
            columns = [
                ids.take(pa.array(each)),
                pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), model.n)),
                pa.array(model.deviations(x), pa.decimal128(38, 0)).take(pa.array(each)),
                pa.array(model.apply(x).ravel()),
                pa.array(np.tile(model.values / model.total, len(x))),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(run, shape)
