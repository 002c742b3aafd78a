"""Whitening of embeddings by singular values of their centred rows.

The directions come from a singular value decomposition, never from a covariance matrix, which would
square the condition of the data. Spark reduces the centred rows block by block to one small triangular
factor (QR). On that factor, whose size depends on the dimensions alone:

1. Householder reflections make it bidiagonal;
2. the differential quotient-difference iteration with shifts (dqds) finds its singular values, the
   small ones as accurately as the large;
3. a twisted factorisation at each singular value gives its direction, carried back by the reflections.

Entries are put on a grid first, so that sums over any number of rows are exact and reruns agree.
Rows without a vector, or with a null, infinite or NaN entry in it, take no part, nor do vectors whose
length is not the commonest one. Repeated vectors count once in the fit, and each of their rows is
whitened. Directions along which the vectors do not vary are left out; without any there are no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.lake import table_path
from orderlake.llm.tables import stored

STEPS_PER_UNIT = 64
GRID_ORIGIN = 1_000_000
MOST_COMPONENTS = 16
# Triangular factors are combined by so many at a time, so none gathers more than that many.
FACTORS_PER_TASK = 64
# Singular values under this part of the largest are rounding errors of exact zeros.
NEGLIGIBLE = 1e-12
# Neighbouring eigenvalues this close, relative to their size, get directions made orthogonal to each other.
CLUSTER_GAP = 1e-3
EPSILON = np.finfo(float).eps


# --- small matrices ---------------------------------------------------------------------------------


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of ``U' matrix V``, and ``V``, by Householder reflections."""
    a = np.array(matrix, float)
    d = a.shape[1]
    right = np.eye(d)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        length = np.linalg.norm(x)
        if length == 0:
            return None
        v = x / length
        v[0] += 1.0 if v[0] >= 0 else -1.0
        return v / np.linalg.norm(v)

    for k in range(d):
        if (v := reflector(a[k:, k])) is not None:
            a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < d - 2 and (v := reflector(a[k, k + 1 :])) is not None:
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix without zeros, largest first, by dqds.

    Each sweep subtracts a shift below the smallest value left. A shift that was too large turns a
    pivot negative; the sweep is then done again with a smaller one, at last with none.
    """
    q, e = diagonal**2, np.append(upper**2, 0.0)
    found, removed = [], 0.0
    while len(q):
        if len(q) == 1:
            found.append(q[0] + removed)
            break
        if e[len(q) - 2] <= EPSILON**2 * (removed + q[-1]) or q[-1] + e[len(q) - 2] <= EPSILON**2 * removed:
            found.append(q[-1] + removed)
            q, e = q[:-1], e[: len(q) - 1]
            e[-1] = 0.0
            continue
        shift = _shift_below(q, e)
        while True:
            swept = _sweep(q, e, shift)
            if swept is not None:
                break
            shift = shift / 4 if shift > EPSILON * q.min() else 0.0
        q, e = swept
        removed += shift
    return np.sort(found)[::-1]


def _shift_below(q: np.ndarray, e: np.ndarray) -> float:
    """A guess just below the smallest eigenvalue, from the last two rows."""
    a, b, c = q[-2] + e[len(q) - 2], q[-1], q[-1] * e[len(q) - 2]
    middle = (a + b) / 2
    least = (q[-2] * q[-1]) / (middle + np.sqrt(max(0.0, ((a - b) / 2) ** 2 + c)))
    return max(0.0, least * (1 - 1e-8) if e[len(q) - 2] < 1e-3 * q[-1] else least / 2)


def _sweep(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One differential quotient-difference transform; none if the shift was too large."""
    new_q, new_e = np.empty_like(q), np.zeros_like(e)
    d = q[0] - shift
    for i in range(len(q) - 1):
        if d < 0:
            return None
        new_q[i] = max(d + e[i], np.finfo(float).tiny)
        ratio = q[i + 1] / new_q[i]
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
    if d < 0:
        return None
    new_q[-1] = d
    return new_q, new_e


def twisted_direction(diagonal: np.ndarray, upper: np.ndarray, value: float, against: list[np.ndarray]) -> np.ndarray:
    """Unit eigenvector of ``B'B`` at the eigenvalue ``value``, orthogonal to the vectors ``against``.

    The tridiagonal matrix less ``value`` is factored from the top and from the bottom. Where the
    two meet with the smallest remainder, both recurrences of the vector start. Should that direction
    already be taken by an equal eigenvalue, the next best meeting point serves.
    """
    n = len(diagonal)
    along = diagonal**2 + np.append(0.0, upper**2)
    beside = diagonal[:-1] * upper
    tiny = EPSILON * max(along.max(), np.finfo(float).tiny)
    top, bottom = np.empty(n), np.empty(n)
    top[0], bottom[-1] = along[0] - value, along[-1] - value
    for i in range(1, n):
        top[i] = along[i] - value - beside[i - 1] ** 2 / (top[i - 1] or tiny)
        j = n - 1 - i
        bottom[j] = along[j] - value - beside[j] ** 2 / (bottom[j + 1] or tiny)
    remainder = np.abs(top + bottom - (along - value))
    best = None
    for meeting in np.argsort(remainder, kind="stable"):
        z = np.zeros(n)
        z[meeting] = 1.0
        for i in range(meeting - 1, -1, -1):
            z[i] = -beside[i] * z[i + 1] / (top[i] or tiny)
        for i in range(meeting + 1, n):
            z[i] = -beside[i - 1] * z[i - 1] / (bottom[i] or tiny)
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in against:
                z -= (other @ z) * other
        left = np.linalg.norm(z)
        if best is None or left > np.linalg.norm(best):
            best = z
        if left > 0.1:
            break
    return best / np.linalg.norm(best)


def principal_directions(factor: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest squared singular values of a square matrix and their right singular vectors, as columns."""
    diagonal, upper, right = bidiagonal(factor)
    scale = np.abs(np.concatenate([diagonal, upper])).max(initial=0.0)
    if scale == 0:
        return np.zeros(0), np.zeros((len(factor), 0))
    diagonal, upper, turned = _without_zeros(diagonal / scale, upper / scale)
    right = right @ turned
    found = []
    edges = [0, *(np.flatnonzero(upper == 0) + 1), len(diagonal)]
    for start, end in zip(edges, edges[1:]):
        d, u = diagonal[start:end], upper[start : end - 1]
        if len(d) == 1:
            found.append((d[0] ** 2, np.ones(1), start))
            continue
        near: list[tuple[float, np.ndarray]] = []
        for value in squared_singular_values(d, u)[:most]:
            near = [(v, z) for v, z in near if v - value <= CLUSTER_GAP * v]
            near.append((value, twisted_direction(d, u, value, [z for _, z in near])))
            found.append((value, near[-1][1], start))
    found = sorted((f for f in found if f[0] > NEGLIGIBLE**2), key=lambda f: -f[0])[:most]
    directions = np.zeros((len(factor), len(found)))
    for k, (_, z, start) in enumerate(found):
        directions[:, k] = right[:, start : start + len(z)] @ z
    return np.array([f[0] for f in found]) * scale**2, directions


def _without_zeros(diagonal: np.ndarray, upper: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bidiagonal matrix with negligible entries set to zero and no block with a zero diagonal.

    A zero on the diagonal is a direction without variance. Rotations of rows and columns free its row
    and its column, so that it stands alone; the third result holds the rotations of the columns.
    """
    n = len(diagonal)
    b = np.diag(diagonal) + np.diag(upper, 1)
    turned = np.eye(n)
    for k in range(n):
        if abs(b[k, k]) > NEGLIGIBLE:
            continue
        b[k, k] = 0.0
        for j in range(k + 1, n):  # clear the row to the right, by rows
            if b[k, j]:
                length = np.hypot(b[j, j], b[k, j])
                c, s = b[j, j] / length, b[k, j] / length
                b[[j, k]] = np.array([[c, s], [-s, c]]) @ b[[j, k]]
                b[k, j] = 0.0
        for j in range(k - 1, -1, -1):  # clear the column above, by columns
            if b[j, k]:
                length = np.hypot(b[j, j], b[j, k])
                turn = np.array([[b[j, j], -b[j, k]], [b[j, k], b[j, j]]]) / length
                b[:, [j, k]] = b[:, [j, k]] @ turn
                turned[:, [j, k]] = turned[:, [j, k]] @ turn
                b[j, k] = 0.0
    upper = np.diag(b, 1).copy()
    upper[np.abs(upper) <= EPSILON] = 0.0
    return np.diag(b).copy(), upper, turned


# --- distributed fit --------------------------------------------------------------------------------


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: rows counted, sums per dimension, directions over their spread, shares."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Rows less their mean, each entry rounded once."""
        return (self.count * vectors - self.sums) / self.count

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.directions


def on_grid(vector: Column) -> Column:
    """The entries as whole numbers: steps of 1/64 above an origin far below all of them."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT).cast("bigint") + F.lit(GRID_ORIGIN))


def usable(vector: Column) -> Column:
    """Whether the vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def matrix_of(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    """Equally long vectors of an Arrow batch as the rows of a matrix."""
    values = batch.column(column)
    flat = values.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(values), -1) if len(values) else np.zeros((0, 0), np.int64)


def _packed(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array([value]) for name, value in columns.items()})


def _totals(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Rows and exact sums per dimension."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _packed(n=batch.num_rows, s=matrix_of(batch).sum(axis=0))

    parts = vectors.select("x").mapInArrow(summed, "n bigint, s array<bigint>")
    sums = parts.select("n", F.posexplode("s").alias("dimension", "s")).groupBy("dimension").agg(F.sum("n"), F.sum("s"))
    rows = sums.orderBy("dimension").collect()
    return (rows[0][1] if rows else 0), np.array([r[2] for r in rows], np.int64)


def _triangular(vectors: DataFrame, model: Whitening) -> np.ndarray:
    """The triangular factor of all centred rows: of each block, then of ever fewer stacked factors."""
    size = len(model.sums)

    def reduced(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, size))
        for block in blocks:
            factor = np.linalg.qr(np.vstack([factor, block]), mode="r")
        if len(factor):
            yield _packed(r=factor.ravel())

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(model.centred(matrix_of(b)) for b in batches if b.num_rows)

    def of_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(row.reshape(-1, size) for b in batches for row in map(np.array, b.column("r").to_pylist()))

    factors = stored(vectors.select("x").mapInArrow(of_rows, "r array<double>"))
    while (blocks := factors.count()) > FACTORS_PER_TASK:
        factors = stored(factors.repartition(-(-blocks // FACTORS_PER_TASK)).mapInArrow(of_factors, "r array<double>"))
    stacked = np.vstack([np.zeros((size, size)), *[np.array(r["r"]).reshape(-1, size) for r in factors.collect()]])
    return np.linalg.qr(stacked, mode="r")


def fitted(vectors: DataFrame, most: int = MOST_COMPONENTS) -> Whitening:
    """The whitening of the stored vectors ``x``, all of one length."""
    count, sums = _totals(vectors)
    plain = Whitening(count, sums, np.zeros((len(sums), 0)), np.zeros(0))
    if count < 2:
        return plain
    factor = _triangular(vectors, plain)
    squares, directions = principal_directions(factor, most)
    return Whitening(count, sums, directions * np.sqrt(count / squares), squares / (factor**2).sum())


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    size = model.directions.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                rows = model.whitened(matrix_of(batch))
                total += rows.T @ rows
        yield _packed(p=total.ravel())

    parts = vectors.select("x").mapInArrow(products, "p array<double>").select(F.posexplode("p").alias("entry", "p"))
    sums = np.array([r[1] for r in parts.groupBy("entry").agg(F.sum("p")).orderBy("entry").collect()])
    return float(np.abs(sums.reshape(size, size) / model.count - np.eye(size)).max(initial=0.0))


def gridded(embeddings: DataFrame, vector: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the vector ``x`` on the grid, for the rows that can be whitened."""
    rows = embeddings.where(usable(F.col(vector)))
    lengths = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size(vector) == (lengths["length"] if lengths else 0)).select(*keep, on_grid(F.col(vector)).alias("x"))


def whitened_components(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per embedding and component, numbered from 1 by falling variance.

    ``n`` distinct vectors were fitted. ``deviation`` is the exact squared distance from their mean, times
    ``n`` squared; ``whitened`` the vector's place along the component, in standard deviations; ``explained``
    the component's share of all variance; ``identity_error`` how far the whitened vectors' covariance is from
    the identity.
    """
    rows = gridded(embeddings, vector, [key])
    distinct = stored(rows.select("x").distinct())
    model = fitted(distinct)
    error = identity_error(distinct, model)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix_of(batch)
            apart = model.count * vectors - model.sums
            if (apart.astype(float) ** 2).sum(axis=1).max() >= 2.0**63:
                raise OverflowError("squared deviations from the mean do not fit in 64 bits")
            places = pa.array(model.whitened(vectors).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array((apart**2).sum(axis=1)), places], [key, "deviation", "places"])

    key_type = rows.schema[key].dataType.simpleString()
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return (
        rows.mapInArrow(placed, f"`{key}` {key_type}, deviation bigint, places array<double>")
        .select(key, "deviation", F.posexplode("places").alias("place", "whitened"))
        .select(
            key,
            (F.col("place") + 1).alias("component"),
            F.lit(model.count).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("place")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )


def whitened_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the 16 directions of largest variance."""
    return whitened_components(spark.read.parquet(table_path(tables_dir, "embeddings")))
