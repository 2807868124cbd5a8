"""Whitening of vectors: principal components of unit variance, found by contour integration.

The sums over all vectors are computed by Spark; what is left is a symmetric
matrix as large as a vector is long. Its spectrum is cut into intervals by
counting how many eigenvalues lie above a value (the inertia of the shifted
matrix). For each interval, random vectors are projected onto its eigenvectors
by integrating the resolvent along a circle around it, and the Rayleigh-Ritz
method extracts the eigenpairs. An interval is done when it has as many as its
inertia counts say, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POINTS = 8
EIGENVALUES_PER_INTERVAL = 12
# Eigenvalues under this share of the largest are taken for zero: such components cannot be scaled to variance one.
LEAST_SHARE = 1e-12


def count_above(matrix: np.ndarray, value: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed a value: positive pivots of the shifted matrix."""
    rest = matrix - value * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(matrix).max(), abs(value), 1e-300)
    above = 0
    while len(rest):
        at = int(np.abs(rest.diagonal()).argmax())
        off = np.abs(rest - np.diag(rest.diagonal()))
        i, j = np.unravel_index(off.argmax(), off.shape)
        # A pivot of two rows, with one eigenvalue on either side, where the diagonal is too small for one of one row.
        if abs(rest[at, at]) < 0.6 * off[i, j]:
            block, above = [i, j], above + 1
        else:
            block, above = [at], above + bool(rest[at, at] > tiny)
        others = np.setdiff1d(np.arange(len(rest)), block)
        pivot = rest[np.ix_(block, block)]
        across = rest[np.ix_(others, block)]
        rest = rest[np.ix_(others, others)]
        if np.abs(pivot).max() > tiny:
            rest = rest - across @ np.linalg.solve(pivot, across.T)
    return above


def _interval(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenpairs in (low, high], as many as the inertia says there are."""
    size = len(matrix)
    random = np.random.default_rng(5)
    basis = random.standard_normal((size, min(size, max(count + 4, count * 3 // 2))))
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    centre, radius = (low + high) / 2, (high - low) / 2
    scale = max(abs(low), abs(high))
    for step in range(60):
        if step % 6 == 5:  # eigenvalues close outside need room of their own
            more = min(size, 2 * basis.shape[1]) - basis.shape[1]
            basis = np.column_stack([basis, random.standard_normal((size, more))])
        projected = np.zeros_like(basis)
        for node, weight in zip(nodes, weights):
            turn = np.exp(1j * np.pi * (1 + node) / 2)
            solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, basis.astype(complex))
            projected += weight / 2 * (radius * turn * solved).real
        basis = np.linalg.qr(projected)[0]
        values, turns = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turns
        inside = (values > low) & (values <= high)
        left = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0)
        if inside.sum() == count and left <= 1e-14 * size * scale:
            break
    if inside.sum() != count:
        raise ArithmeticError(f"{inside.sum()} of {count} eigenvalues found between {low} and {high}")
    return values[inside], basis[:, inside]


def _bracket(matrix: np.ndarray, rank: int, low: float, high: float) -> tuple[float, float]:
    """Two close values with the eigenvalue of this rank, from the largest, between them."""
    while high > low * 1.0001:
        middle = float(np.sqrt(low * high))
        low, high = (middle, high) if count_above(matrix, middle) >= rank else (low, middle)
    return low, high


def largest_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` eigenvalues above zero, falling, and their unit eigenvectors as columns."""
    top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * 1.01
    floor = top * LEAST_SHARE
    positive = count_above(matrix, floor) if top else 0
    count = min(count, positive)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    high, taken = _bracket(matrix, 1, floor, top)[1] * 1.001 if count else top, 0
    while taken < count:
        # Intervals end where two eigenvalues lie apart, so equal ones stay together.
        end = min(taken + EIGENVALUES_PER_INTERVAL, count)
        above = _bracket(matrix, end, floor, high)[0]
        while end < positive and (below := _bracket(matrix, end + 1, floor, high)[1]) >= above:
            end += 1
            above = _bracket(matrix, end, floor, high)[0]
        low = (above + below) / 2 if end < positive else max(floor, above / 2)
        found.append(_interval(matrix, low, high, end - taken))
        high, taken = low, end
    if not found:
        return np.zeros(0), np.zeros((len(matrix), 0))
    # Vectors of different intervals are made orthogonal to the last digit together.
    basis = np.linalg.qr(np.concatenate([v for _, v in found], axis=1))[0]
    values, turns = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:count], (basis @ turns)[:, ::-1][:, :count]


class Sums(NamedTuple):
    """Number of vectors and exact sum of each dimension."""

    count: int
    total: list[int]

    def offset(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as a whole number and the fraction missing to it, so that little is lost when it is taken off."""
        whole = [(2 * t + self.count) // (2 * self.count) for t in self.total]
        return np.array(whole, "i8"), np.array([(t - self.count * w) / self.count for t, w in zip(self.total, whole)])


def finite(vector: Column) -> Column:
    """Whether a vector takes part: not null, not empty, all components finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.coalesce(bad, F.lit(True))


def column_sums(vectors: DataFrame) -> Sums:
    """Count and sums of the vectors in ``x`` (arrays of long of one length); as many numbers as a vector has."""
    rows = (vectors.select(F.posexplode("x")).groupBy("pos")
            .agg(F.count("col").alias("n"), F.sum(F.col("col").cast("decimal(20,0)")).alias("total")).orderBy("pos").collect())
    if len({r["n"] for r in rows}) > 1:
        raise ValueError("the vectors differ in length")
    return Sums(rows[0]["n"] if rows else 0, [int(r["total"]) for r in rows])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def covariance(vectors: DataFrame, sums: Sums, turn: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the vectors in ``x``, or of what ``turn`` makes of them once they are centred; divisor n.

    Each task sends one matrix, and those are added row by row before the driver reads one.
    """
    whole, rest = sums.offset()

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, mean = 0.0, 0.0
        for batch in batches:
            centred = (_matrix(batch.column("x")) - whole) - rest
            centred = centred if turn is None else centred @ turn
            total, mean = total + centred.T @ centred, mean + centred.sum(axis=0)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total) + 1)),
                                              pa.array(list(np.vstack([total, mean])))], ["row", "values"])

    parts = vectors.select("x").mapInArrow(products, "row long, values array<double>")
    added = (parts.select("row", F.posexplode("values")).groupBy("row", "pos").agg(F.sum("col").alias("value"))
             .orderBy("row", "pos").collect())
    values = np.array([r["value"] for r in added]).reshape(-1, len(whole) if turn is None else turn.shape[1]) / sums.count
    return values[:-1] - np.outer(values[-1], values[-1])


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whitened components of each vector: one row per vector and component, with how well the whole was done.

    ``vectors`` has vec_id and ``x``, an array of long. Returns vec_id; component,
    from 1 by falling eigenvalue; n, the number of vectors; deviation, the sum
    over dimensions of (n * x - sum)^2, exact; whitened, the centred vector
    projected on the component, scaled to variance one; explained, the
    component's share of the variance; and identity_error, the largest entry by
    which the covariance of all whitened vectors differs from the identity.
    There are fewer components if the vectors are shorter or vary in fewer
    directions, and none if all are equal. Repeated rows count each; vectors of
    different lengths fail the job; other columns are ignored.
    """
    spark = vectors.sparkSession
    key = vectors.schema["vec_id"].dataType.simpleString()
    vectors = vectors.select("vec_id", "x")
    schema = (f"vec_id {key}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    sums = column_sums(vectors)
    if not sums.count:
        return spark.createDataFrame([], schema)
    matrix = covariance(vectors, sums)
    values, basis = largest_eigenpairs(matrix, components)
    if not len(values):
        return spark.createDataFrame([], schema)
    turn, share = basis / np.sqrt(values), values / matrix.trace()
    error = float(np.abs(covariance(vectors, sums, turn) - np.eye(len(values))).max())
    whole, rest = sums.offset()
    missing = [t - sums.count * int(w) for t, w in zip(sums.total, whole)]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _matrix(batch.column("x")) - whole
            # In whole numbers of any size where those of 64 bits might not do.
            reach = sums.count * (int(np.abs(near).max(initial=0)) + 1)
            kind = "i8" if reach * reach * len(whole) < 1 << 63 else object
            apart = near.astype(kind) * sums.count - np.array(missing, kind)
            deviation = [Decimal(int(d)) for d in (apart * apart).sum(axis=1)]
            size = len(share)
            again = np.repeat(np.arange(len(near)), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(again)), pa.array(np.tile(np.arange(1, size + 1, dtype="i4"), len(near))),
                 pa.array(np.full(len(again), sums.count)), pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(again)),
                 pa.array(((near - rest) @ turn).ravel()), pa.array(np.tile(share, len(near))),
                 pa.array(np.full(len(again), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)
