"""Whitening of embeddings: principal components by FEAST contour integration.

Entries are put on a grid of 1/256, so that counts, sums and deviations are exact
integers. Spark removes repeated vectors, adds up their sums and then their
centred products; only a matrix of dimension x dimension reaches the driver.

There the eigenvalues of an interval are found together. A contour around the
interval is integrated by quadrature: every node is a point in the complex plane
for which one shifted system is solved. That projects a random block onto the
wanted eigenvectors, and a Rayleigh-Ritz step extracts them. The inertia of the
covariance, shifted to the interval's ends, says how many eigenvalues lie inside,
so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.storage import stored

GRID = 256
QUADRATURE_NODES = 8
# Eigenvalues below this share of the trace count as zero: their directions hold no variance.
LEAST_SHARE = 1e-12
_MAX_ROUNDS = 60
_LARGEST_LONG = float(2**63)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues
    as a symmetric one, by Householder reflections."""
    rest = matrix.astype(float)
    diagonal, beside = np.zeros(len(rest)), np.zeros(max(len(rest) - 1, 0))
    for k in range(len(diagonal)):
        diagonal[k] = rest[0, 0]
        column, rest = rest[1:, 0], rest[1:, 1:]
        if not len(column):
            break
        beside[k] = -np.copysign(np.linalg.norm(column), column[0])
        mirror = column.copy()
        mirror[0] -= beside[k]
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            turned = rest @ mirror
            turned -= (mirror @ turned) * mirror
            rest = rest - 2 * (np.outer(mirror, turned) + np.outer(turned, mirror))
    return diagonal, beside


def eigenvalues_below(reduced: tuple[np.ndarray, np.ndarray], shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues are smaller than each shift: the negative pivots of the
    shifted tridiagonal matrix (Sylvester's law of inertia)."""
    diagonal, beside = reduced
    below, pivot = np.zeros(len(shifts), np.int64), np.ones(len(shifts))
    least = np.finfo(float).eps * (np.abs(diagonal).max(initial=0) + np.abs(beside).max(initial=0)) + np.finfo(float).tiny
    for d, b in zip(diagonal, np.append(0.0, beside), strict=True):
        pivot = d - shifts - b * b / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        below += pivot < 0
    return below


def eigenpairs_within(matrix: np.ndarray, low: float, high: float, inside: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``inside`` eigenvalues of a symmetric matrix in [low, high), falling,
    and their unit eigenvectors as columns. ArithmeticError if not all are found."""
    size = len(matrix)
    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE_NODES)
    angles = np.pi / 2 * (1 - nodes)  # upper half of the circle; the lower one is its mirror image
    around = (high - low) / 2 * np.exp(1j * angles)
    block = np.random.default_rng(0).normal(size=(size, min(size, inside + inside // 2 + 4)))
    for _ in range(_MAX_ROUNDS):
        projected = np.zeros_like(block)
        for step, weight in zip(around, weights, strict=True):
            solved = np.linalg.solve(((low + high) / 2 + step) * np.eye(size) - matrix, block.astype(complex))
            projected += weight / 2 * (step * solved).real
        basis = np.linalg.qr(projected)[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ turned
        within = (values >= low) & (values < high)
        error = np.linalg.norm(matrix @ block[:, within] - block[:, within] * values[within], axis=0)
        if within.sum() == inside and error.max() <= 8 * np.finfo(float).eps * size * np.abs(matrix).max():
            return values[within][::-1], block[:, within][:, ::-1]
    raise ArithmeticError(f"{inside} eigenvalues lie in [{low}, {high}), {int(within.sum())} were found")


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors;
    fewer if the rest hold no variance.

    Intervals are taken from the top, each reaching down to about half its upper
    end. Of many places for the lower end, the middle of the widest gap between
    eigenvalues is taken, so that none lies close to the contour.
    """
    trace, reduced = float(np.trace(covariance)), tridiagonal(covariance)
    found, axes, high = np.zeros(0), np.zeros((len(covariance), 0)), trace * (1 + 1e-9)
    while len(found) < count and high > LEAST_SHARE * trace:
        places = high * np.linspace(0.35, 0.65, 121)
        below = eigenvalues_below(reduced, np.append(places, high))
        starts = np.flatnonzero(np.diff(below[:-1], prepend=-1))
        ends = np.append(starts[1:], len(places))
        widest = int(np.argmax(ends - starts))
        middle = (starts[widest] + ends[widest] - 1) // 2
        low, inside = max(places[middle], LEAST_SHARE * trace), int(below[-1] - below[middle])
        if inside:
            values, vectors = eigenpairs_within(covariance, low, high, inside)
            found, axes = np.append(found, values), np.hstack([axes, vectors])
        high = low
    return found[:count], axes[:, :count]


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def centred_products(vectors: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """Sum of the outer products of ``x - sums / n`` over the rows of ``x``, added
    up within each batch first, so that each leaves one row per dimension."""
    mean = np.array([s / n for s in sums])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((len(mean), len(mean))), 0
        for batch in batches:
            x = _matrix(batch["x"], len(mean)) - mean
            total, rows = total + x.T @ x, rows + len(batch)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(mean)), pa.int32()), pa.array(list(total))], ["i", "products"])

    place = F.posexplode("products").alias("j", "product")
    cells = vectors.select("x").mapInArrow(run, "i int, products array<double>").select("i", place).groupBy("i", "j").agg(
        F.sum("product").alias("product"))
    out = np.zeros((len(mean), len(mean)))
    for i, j, product in cells.collect():  # one cell for each pair of dimensions
        out[i, j] = product
    return (out + out.T) / 2


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error).

    Every row of ``vectors`` gives one row per component, numbered from 1 by
    falling variance. Entries become ``x = floor(256 * entry)``, and the mean and
    covariance are those of the ``n`` distinct x. ``whitened`` is the centred x
    along the component, divided by its standard deviation; ``deviation`` is the
    exact squared distance of ``n * x`` from the sum of all x, or null if that
    exceeds a long. ``explained`` is the component's share of all variance, and
    ``identity_error`` how far the covariance of the whitened vectors is from the
    identity.

    Rows whose embedding is null, empty or holds null or non-finite entries give
    nothing. All others must be equally long, else ValueError is raised.
    Directions without variance are no components, so equal vectors alone, or an
    empty table, give no rows. Repeated rows and null ids are kept; other columns
    are ignored.
    """
    entry = F.col("embedding")
    usable = (F.size(entry) > 0) & F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.filter(usable).select("vec_id", F.transform(entry, lambda c: F.floor(c.cast("double") * GRID).cast("long")).alias("x"))
    distinct = stored(rows.select("x").distinct(), "grid-vectors")
    shape = distinct.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
    n, dimensions = shape[0], shape[1]
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if n and dimensions != shape[2]:
        raise ValueError(f"embeddings have {dimensions} to {shape[2]} entries")
    sums = [int(r[1]) for r in distinct.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(
        F.sum(F.col("v").cast("decimal(38,0)"))).orderBy("i").collect()]  # one number per dimension
    covariance = centred_products(distinct, n, sums) / n if n else np.zeros((0, 0))
    values, axes = leading_components(covariance, components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = axes / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, mean = np.array(sums, object), np.array([s / n for s in sums])
        small = max(map(abs, sums), default=0) < 2**62
        for batch in batches:
            x = _matrix(batch["x"], dimensions)
            about = ((n * x.astype(float) - mean * n) ** 2).sum(axis=1)
            if small and about.max(initial=0) < _LARGEST_LONG / 2 and n * np.abs(x).max(initial=0) < 2**62:
                squares = pa.array(((n * x - total.astype(np.int64)) ** 2).sum(axis=1))
            else:
                exact = (((n * row.astype(object) - total) ** 2).sum() for row in x)
                squares = pa.array([v if v < 2**63 else None for v in exact], pa.int64())
            whitened = (x - mean) @ scaled
            for k in range(len(values)):
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], pa.array(np.full(len(x), k + 1, np.int32)), pa.array(np.full(len(x), n)), squares,
                     pa.array(whitened[:, k]), pa.array(np.full(len(x), explained[k])), pa.array(np.full(len(x), error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, schema)
