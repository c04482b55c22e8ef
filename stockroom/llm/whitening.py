"""Whitening of embeddings by their leading principal components.

Vectors are whole numbers (scale fractions first), so counts and sums are exact in any
order.  Spark adds up the sums of each dimension, then the covariance of the centred
vectors; both are reduced per partition first, so what moves depends on the dimension and
not on the number of vectors.

The components come from the covariance by contour integration: shifted complex systems are
solved at points of a circle around the wanted eigenvalues, and their weighted sum projects
a few trial vectors onto the wanted space.  A small eigenproblem inside that space gives the
components.  The number of eigenvalues above a shift, read from the signs of a factorization
(the inertia), sets the circle beforehand and proves afterwards that none was missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.session import materialize

POINTS = 16
SECTIONS = 256
ROUNDS = 200


def is_finite(vector: str) -> Column:
    """True for a vector that is set and holds neither NULL nor a value that is not finite."""
    return F.col(vector).isNotNull() & F.forall(
        vector, lambda entry: F.coalesce(F.abs(entry.cast("double")) < float("inf"), F.lit(False)))


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared neighbours of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    rest = matrix.copy()
    for at in range(len(rest) - 2):
        mirror = rest[at + 1:, at].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        if size:
            mirror /= size
            rest[at + 1:, at:] -= 2 * np.outer(mirror, mirror @ rest[at + 1:, at:])
            rest[at:, at + 1:] -= 2 * np.outer(rest[at:, at + 1:] @ mirror, mirror)
    return np.diag(rest).copy(), np.diag(rest, 1) ** 2


class Inertia:
    """Counts the eigenvalues of a symmetric matrix above given shifts."""

    def __init__(self, matrix: np.ndarray):
        self.diagonal, self.squares = _tridiagonal(matrix)
        self.bound = float(np.abs(matrix).sum(axis=1).max(initial=0.0))

    def above(self, shifts: np.ndarray) -> np.ndarray:
        """Signs of the pivots of ``matrix - shift``, for all shifts at once."""
        least = np.finfo(float).eps * max(self.bound, np.finfo(float).tiny)
        pivot, count = np.full(len(shifts), np.inf), np.zeros(len(shifts), dtype=int)
        for entry, square in zip(self.diagonal, np.append(0.0, self.squares)):
            pivot = entry - shifts - square / pivot
            pivot = np.where(np.abs(pivot) < least, -least, pivot)
            count += pivot > 0
        return count

    def value(self, rank: int) -> float:
        """The eigenvalue of that rank from the top (from 1), up to rounding."""
        low, high = -1.001 * self.bound, 1.001 * self.bound
        while high - low > 4 * np.finfo(float).eps * self.bound:
            shifts = np.linspace(low, high, SECTIONS)
            last = np.flatnonzero(self.above(shifts) >= rank).max(initial=0)
            if last + 1 == len(shifts) or (shifts[last], shifts[last + 1]) == (low, high):
                break
            low, high = shifts[last], shifts[last + 1]
        return (low + high) / 2


def project_interval(matrix: np.ndarray, low: float, high: float, inside: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``inside`` eigenvalues between ``low`` and ``high``, falling, and their unit eigenvectors as columns."""
    size = len(matrix)
    middle, radius = (low + high) / 2, (high - low) / 2
    turns = np.exp(1j * np.pi * (np.arange(POINTS // 2) + 0.5) / (POINTS // 2))  # the lower half mirrors the upper
    space = np.random.default_rng(0).normal(size=(size, min(size, 2 * inside + 4)))
    error, spare, best = np.inf, 0, None
    for _ in range(ROUNDS):
        projected = sum((radius * turn * np.linalg.solve((middle + radius * turn) * np.eye(size) - matrix, space)).real
                        for turn in turns) * 2 / POINTS
        basis, _ = np.linalg.qr(projected)
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ inner
        found = np.flatnonzero((values > low) & (values < high))[::-1]
        if len(found) != inside:  # trial vectors still mix in neighbours from outside
            continue
        off = np.linalg.norm(matrix @ space[:, found] - space[:, found] * values[found], axis=0).max()
        if off < error / 2:
            error, spare, best = off, 0, (values[found], space[:, found])
        else:
            spare += 1
        if spare == 3:  # rounding is reached
            break
    if error > 1e-10 * np.abs(matrix).sum(axis=1).max():
        raise ArithmeticError(f"{inside} eigenvalues lie between {low} and {high}, but not all were found (error {error})")
    return best


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Fewer come back where fewer are above rounding.  Equal eigenvalues at the end of the
    list are solved together, so any orthonormal choice among them is a right one.
    """
    size = len(covariance)
    inertia = Inertia(covariance)
    noise = 8 * size * np.finfo(float).eps * inertia.bound
    count = min(count, int(inertia.above(np.array([noise]))[0]))
    if not count:
        return np.empty(0), np.empty((size, 0))
    known = [inertia.value(rank) for rank in range(1, count + 1)]
    while len(known) < size and known[-1] - (below := inertia.value(len(known) + 1)) <= 1e-9 * known[0]:
        known.append(below)
    known.append(below if len(known) < size else -known[0])

    # A circle for each run of eigenvalues of one magnitude, so that small ones are not lost beside large ones.
    cuts = [0, *(rank for rank in range(1, len(known) - 1) if known[rank] < known[rank - 1] / 2), len(known) - 1]
    values, components = [], []
    for first, last in zip(cuts[:-1], cuts[1:]):
        low = (known[last - 1] + known[last]) / 2
        high = known[first] + max(known[last - 1] - low, (known[first] - low) / 4)
        high = min(high, (known[first] + known[first - 1]) / 2) if first else high
        inside = int(-np.diff(inertia.above(np.array([low, high])))[0])
        part, vectors = project_interval(covariance, low, high, inside)
        values.append(part)
        components.append(vectors)
    return np.concatenate(values)[:count], np.concatenate(components, axis=1)[:, :count]


@dataclass
class Whitening:
    """What whitening needs to know of the vectors it was fitted on."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    trace: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """One row per vector, one column per component."""
        return (rows - self.sums / max(self.count, 1)) @ self.components / np.sqrt(self.values)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count and sums of the vectors of each length in a partition."""
    totals: dict[int, list] = {}
    for batch in batches:
        sizes = np.diff(batch["vector"].offsets.to_numpy())
        for size in np.unique(sizes):
            rows = _matrix(batch.filter(pa.array(sizes == size))["vector"])
            total = totals.setdefault(int(size), [0, np.zeros(size, np.int64)])
            total[0] += len(rows)
            total[1] += rows.sum(axis=0)
    yield pa.RecordBatch.from_arrays(
        [pa.array(totals.keys(), pa.int32()), pa.array([count for count, _ in totals.values()], pa.int64()),
         pa.array([total for _, total in totals.values()], pa.list_(pa.int64()))], names=["size", "count", "sums"])


def _products(batches: Iterable[pa.RecordBatch], centre: np.ndarray, change) -> Iterator[pa.RecordBatch]:
    """Sum of the products of each two entries of a partition's centred vectors, one row per entry."""
    total = np.zeros((len(centre), len(centre)))
    for batch in batches:
        rows = change(_matrix(batch["vector"])) - centre
        total += rows.T @ rows
    yield pa.RecordBatch.from_arrays([pa.array(range(len(centre)), pa.int32()),
                                      pa.array(list(total), pa.list_(pa.float64()))], names=["line", "products"])


def _add_lines(lines: pa.Table) -> pa.Table:
    """The sum of one line over all partitions."""
    total = _matrix(lines["products"].combine_chunks()).sum(axis=0)
    return pa.table({"line": lines["line"][:1], "products": pa.array([total], pa.list_(pa.float64()))})


def covariance_of(vectors: DataFrame, count: int, centre: np.ndarray, change=lambda rows: rows) -> np.ndarray:
    """Covariance (divisor ``count``) of ``change`` of the column ``vector``, centred before multiplying."""
    schema = "line int, products array<double>"
    found = (vectors.select("vector").mapInArrow(partial(_products, centre=centre, change=change), schema)
             .groupBy("line").applyInArrow(_add_lines, schema).collect())  # as many rows as the vectors have entries
    matrix = np.zeros((len(centre), len(centre)))
    for row in found:
        matrix[row.line] = np.array(row.products) / count
    return (matrix + matrix.T) / 2


def fit_whitening(vectors: DataFrame, count: int = 8) -> Whitening:
    """Fit up to ``count`` components on the column ``vector`` (array of BIGINT) of all rows.

    Only the most frequent length (ties: the longest) counts; other lengths cannot share a covariance.
    """
    sums = materialize(vectors.select("vector").mapInArrow(_sums, "size int, count bigint, sums array<bigint>"), "sums")
    most = sums.groupBy("size").agg(F.sum("count").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if most is None or not most["size"]:
        return Whitening(0, np.zeros(0, np.int64), np.empty(0), np.empty((0, 0)), 0.0)
    total = (sums.where(F.col("size") == most["size"]).select(F.posexplode("sums").alias("place", "sum"))
             .groupBy("place").agg(F.sum("sum").alias("sum")).orderBy("place").collect())
    total = np.array([row["sum"] for row in total], np.int64)
    same = vectors.where(F.size("vector") == len(total))
    covariance = covariance_of(same, most["n"], total / most["n"])
    values, components = leading_components(covariance, count)
    return Whitening(most["n"], total, values, components, float(np.trace(covariance)))


def squared_deviations(rows: np.ndarray, count: int, sums: np.ndarray) -> pa.Array:
    """Exact sums of (count * entry - sum)² per vector."""
    off = rows * count - sums
    if len(off) and float(np.abs(off).max(initial=0)) ** 2 * off.shape[1] >= 2 ** 62:
        off = off.astype(object)  # whole numbers of any size
    return pa.array((off ** 2).sum(axis=1).tolist(), pa.int64() if off.dtype != object else None).cast(pa.decimal128(38, 0))


def whiten(vectors: DataFrame, count: int = 8) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    ``vectors`` has ``vec_id`` and ``vector`` (array of BIGINT); other columns are ignored.
    Rows without a vector or with a NULL in it are left out, and so are vectors of another
    length than most.  ``component`` counts from 1 by falling variance, ``n`` is the number of
    vectors fitted on, ``deviation`` the exact squared distance of n times the vector from the
    sum of all, ``explained`` the component's share of all variance.  ``identity_error``, equal
    in all rows, tells how far the covariance of the result is from the identity.  Directions
    without variance have no component: equal vectors, or a single one, give no rows.
    """
    usable = vectors.where(is_finite("vector")).select("vec_id", "vector")
    model = fit_whitening(usable, count)
    usable = usable.where(F.size("vector") == len(model.sums))
    size = len(model.values)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    if not size:
        return vectors.sparkSession.createDataFrame([], schema)
    error = float(np.abs(covariance_of(usable, model.count, np.zeros(size), model.apply) - np.eye(size)).max())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch["vector"])
            again = pa.array(np.repeat(np.arange(len(rows)), size))
            full = len(rows) * size
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(again), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(rows))),
                 pa.array(np.full(full, model.count)), squared_deviations(rows, model.count, model.sums).take(again),
                 pa.array(model.apply(rows).ravel()), pa.array(np.tile(model.values / model.trace, len(rows))),
                 pa.array(np.full(full, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(run, schema)
