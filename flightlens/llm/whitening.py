"""Whitened embeddings: components by spectral divide and conquer, applied to every vector."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Vectors turned at a time in a task, which bounds its memory.
ROWS = 4096
#: Entries of this size and more would overflow when they are multiplied.
TOO_LARGE = 1e100
_EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """The components of ``n`` vectors, by falling variance.

    ``sums`` has the sum of each place of the vectors, exact for whole numbers.  The columns of
    ``directions`` are unit vectors; ``variances`` are the variances along them, and ``explained``
    their shares of the total variance.
    """

    n: int
    sums: list
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector can take part.

    Left out are null and empty vectors, those with a null, NaN or infinite entry (or one of 1e100
    and more), and those of another length than most (of the shorter length, if two are as common).
    """
    v = F.col(column)
    sound = vectors.where(
        v.isNotNull()
        & (F.size(v) > 0)
        & F.forall(v, lambda x: F.coalesce(F.abs(x.cast("double")) < TOO_LARGE, F.lit(False)))
    )
    lengths = sound.groupBy((-F.size(v)).alias("shorter")).agg(F.count("*").alias("n"))
    usual = lengths.agg(F.max(F.struct("n", "shorter"))).first()[0]
    return sound.where(F.size(v) == (-usual.shorter if usual else 0))


def fitted_whitening(usable: DataFrame, column: str = "embedding", components: int = 32) -> Whitening:
    """Find the first ``components`` principal directions of a table of ``usable_vectors``.

    Sums and products are added up by task and then by place, so only totals, whose number depends
    on the length of the vectors alone, come to the driver; there the covariance matrix is split.
    Directions without variance are left out, as nothing can be scaled to one along them.
    """
    n, sums = _totals(usable, column)
    matrix = _covariance(usable, column, n, sums)
    variances, directions = spectral_components(matrix)
    found = variances > max(variances.max(initial=0), 0) * len(sums) * _EPS
    variances, directions = variances[found][:components], directions[:, found][:, :components]
    total = np.trace(matrix)
    return Whitening(n, sums, directions, variances, variances / total if total else variances)


def whitened_vectors(usable: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Add ``whitened``: each vector's place along the components, each with mean 0 and variance 1.

    All columns stay, but a column named ``whitened`` is replaced.  The directions, a table of the
    vectors' length times the number of components, are sent to the tasks once.
    """
    if not model.n:
        nothing = F.expr("cast(array() as array<double>)")
        return usable.withColumn("whitened", nothing)
    lean = usable.drop("whitened")
    schema = T.StructType([*lean.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    centred = _centring(model.n, model.sums)
    scaled = model.directions / np.sqrt(model.variances)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            places = centred(batch[column]) @ scaled
            offsets = np.arange(len(places) + 1, dtype=np.int32) * scaled.shape[1]
            values = pa.ListArray.from_arrays(offsets, places.ravel())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, values], [*batch.schema.names, "whitened"]
            )

    return lean.mapInArrow(turn, schema)


def distance_from_identity(whitened: DataFrame, column: str = "whitened") -> float:
    """The largest entry, by size, of the vectors' covariance matrix less the identity."""
    n, sums = _totals(whitened, column)
    matrix = _covariance(whitened, column, n, sums)
    return float(np.abs(matrix - np.eye(len(sums))).max(initial=0))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def _totals(vectors: DataFrame, column: str) -> tuple[int, list]:
    """How many vectors there are, and the sum of each place."""
    whole = isinstance(vectors.schema[column].dataType.elementType, T.IntegralType)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        for batch in _slices(batches):
            entries = batch[column].flatten().to_numpy().reshape(batch.num_rows, -1)
            n, sums = n + batch.num_rows, sums + entries.sum(axis=0, dtype=np.int64 if whole else float)
        if n:
            places = np.arange(len(sums), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(places), pa.array(np.full(len(sums), n)), pa.array(sums)], ["place", "n", "total"]
            )

    totals = (
        vectors.select(column)
        .mapInArrow(add, f"place int, n long, total {'long' if whole else 'double'}")
        .groupBy("place")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    rows = sorted(totals.collect())  # one for each place of a vector
    return (rows[0].n, [r.total for r in rows]) if rows else (0, [])


def _centring(n: int, sums: list) -> Callable[[pa.Array], np.ndarray]:
    """Vectors less their mean.  Whole numbers first lose a whole number, which rounds nothing."""
    whole = all(isinstance(s, int) for s in sums)
    base = np.array([s // n if whole else s / n for s in sums], float)
    rest = np.array([s % n / n if whole else 0.0 for s in sums])
    return lambda vectors: (vectors.flatten().to_numpy().reshape(len(vectors), -1) - base) - rest


def _covariance(vectors: DataFrame, column: str, n: int, sums: list) -> np.ndarray:
    """The covariance matrix (divisor ``n``), from the products of centred entries."""
    size = len(sums)
    matrix = np.zeros((size, size))
    if not n:
        return matrix
    centred, (row, place) = _centring(n, sums), np.triu_indices(size)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in _slices(batches):
            entries = centred(batch[column])
            products += entries.T @ entries
        cells = pa.array(np.arange(len(row), dtype=np.int64))
        yield pa.RecordBatch.from_arrays([cells, pa.array(products[row, place])], ["cell", "total"])

    cells = vectors.select(column).mapInArrow(multiply, "cell long, total double")
    for cell, total in cells.groupBy("cell").agg(F.sum("total")).collect():  # half a matrix
        matrix[row[cell], place[cell]] = matrix[place[cell], row[cell]] = total / n
    return matrix


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a matrix, by dynamically weighted Halley steps with QR.

    Each step moves all singular values towards 1; the weights follow a lower bound of them, so six
    steps do for any matrix that is not singular to double precision.
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    low = _EPS
    for _ in range(12):
        gap = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + gap) + np.sqrt(8 - 4 * gap + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + gap))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))
        before = factor
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        low = min(low * (a + b * low**2) / (1 + c * low**2), 1.0)
        if np.linalg.norm(factor - before) < np.cbrt(_EPS) and 1 - low < 10 * _EPS:
            break
    return factor


def spectral_components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns.

    The orthogonal polar factor of the matrix less a shift has the eigenvalues -1 and 1, so it
    gives the projector onto the eigenvectors above the shift.  The matrix is restricted to that
    subspace and to its complement, and each part is split again until parts have one row.
    """
    size, norm = len(matrix), np.linalg.norm(matrix)
    basis = np.eye(size)
    parts, done = [(basis, matrix)] if size else [], []
    while parts:
        own, part = parts.pop()
        middle = np.trace(part) / len(part)
        if len(part) == 1 or np.linalg.norm(part - middle * np.eye(len(part))) <= size * _EPS * norm:
            done.append(own)  # any basis of equal eigenvalues is one of eigenvectors
            continue
        for side in _split(part, norm):
            within = side.T @ part @ side
            parts.append((own @ side, (within + within.T) / 2))
    if done:
        basis = np.hstack(done)
    values = np.einsum("ij,ij->j", basis, matrix @ basis)
    order = np.argsort(-values, kind="stable")
    return values[order], basis[:, order]


def _split(part: np.ndarray, norm: float) -> tuple[np.ndarray, np.ndarray]:
    """Bases of two invariant subspaces that together fill the space."""
    size, diagonal = len(part), np.sort(np.diag(part))
    spread = np.linalg.norm(part - np.trace(part) / size * np.eye(size))
    best = None
    # A shift that hits an eigenvalue splits badly; then one beside it is taken.
    for aside in (0, 0.01, -0.013, 0.05, -0.07, 0.17, -0.19):
        shift = (np.median(diagonal) if abs(aside) < 0.1 else np.mean(diagonal)) + aside * spread
        projector = (polar_factor(part - shift * np.eye(size)) + np.eye(size)) / 2
        rank = int(round(np.trace(projector)))
        if not 0 < rank < size:
            continue
        start = np.random.default_rng(size).standard_normal((size, rank))
        first, _ = np.linalg.qr(projector @ start)
        every, _ = np.linalg.qr(projector @ first, mode="complete")
        sides = every[:, :rank], every[:, rank:]
        left = np.linalg.norm(sides[1].T @ part @ sides[0])
        if best is None or left < best[0]:
            best = left, sides
        if left <= 10 * size * _EPS * norm:
            break
    if best is None:
        raise ArithmeticError("no shift splits the covariance matrix")
    return best[1]
