"""Whitening of embeddings: leading principal components scaled to unit variance.

Spark sums the covariance of all vectors, centred before multiplying; only one matrix of the
vectors' dimension reaches the driver.  There Householder reflections make it tridiagonal, counts of
sign changes in its Sturm sequence bisect the leading eigenvalues, and inverse iteration gives their
vectors, made orthogonal within clusters of close eigenvalues.  The components are then broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legajo.llm.tables import free_name, stored

COMPONENTS = 8
# Eigenvalues closer than this share of the largest one have their vectors made orthogonal.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the unit vectors of the
    Householder reflections that lead to it, one row for each column cleared."""
    a = matrix.astype(np.float64).copy()
    size = len(a)
    mirrors = np.zeros((max(size - 2, 0), size))
    for k in range(size - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        norm = np.linalg.norm(v)
        if norm == 0:
            continue
        v /= norm
        mirrors[k, k + 1:] = v
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
        a[k, k + 1:] = a[k + 1:, k]
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        p -= v * (v @ p)
        rest -= 2 * (np.outer(v, p) + np.outer(p, v))
    return np.diag(a).copy(), np.diag(a, 1).copy(), mirrors


def eigenvalues_below(diagonal: np.ndarray, off: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each limit: the negative terms of the Sturm sequence."""
    tiny = np.finfo(float).tiny
    term = np.full(len(limits), 1.0)
    count = np.zeros(len(limits), dtype=np.int64)
    with np.errstate(over="ignore"):
        for value, beside in zip(diagonal, np.append(0.0, off)):
            term = value - limits - beside ** 2 / term
            term[np.abs(term) < tiny] = -tiny
            count += term < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, bisected together to double precision."""
    size = len(diagonal)
    radius = np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    low = np.full(count, (diagonal - radius).min())
    high = np.full(count, (diagonal + radius).max())
    wanted = size - 1 - np.arange(count)
    for _ in range(200):
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            break
        above = eigenvalues_below(diagonal, off, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def inverse_iteration(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix, one column for each of ``values``."""
    size, rng = len(diagonal), np.random.default_rng(3)
    matrix = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    norm = max(np.abs(matrix).sum(1).max(), np.finfo(float).tiny)
    vectors = np.zeros((size, len(values)))
    for k, value in enumerate(values):
        close = vectors[:, :k][:, values[:k] - value <= CLUSTER * norm]
        # Equal eigenvalues are told apart by a few units in the last place.
        shifted = matrix - np.eye(size) * (value + (k + 1) * 4 * np.finfo(float).eps * norm)
        v = rng.normal(size=size)
        for _ in range(4):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            for _ in range(2):
                v -= close @ (close.T @ v)
        vectors[:, k] = v / np.linalg.norm(v)
    return vectors


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors in columns."""
    count = min(count, len(covariance))
    if not covariance.any():
        return np.zeros(count), np.eye(len(covariance))[:, :count]
    diagonal, off, mirrors = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, count)
    vectors = inverse_iteration(diagonal, off, values)
    for v in mirrors[::-1]:
        vectors -= 2 * np.outer(v, v @ vectors)
    return values, vectors


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def column_sums(rows: DataFrame, column: str, size: int) -> tuple[int, np.ndarray]:
    """Number of rows and the sum of each place of an array column; whole numbers sum exactly."""
    whole = isinstance(rows.schema[column].dataType.elementType, T.LongType)

    def run(batches):
        count, total = 0, np.zeros(size, dtype=np.int64 if whole else np.float64)
        for batch in batches:
            count += batch.num_rows
            total += _rows(batch.column(0), size).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total), pa.array(np.full(size, count))],
                                         names=["place", "total", "n"])

    sums = rows.select(column).mapInArrow(run, f"place long, total {'long' if whole else 'double'}, n long")
    found = sums.groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("place").collect()
    return found[0]["n"], np.array([r["total"] for r in found])


def centred_covariance(rows: DataFrame, column: str, count: int, sums: np.ndarray) -> np.ndarray:
    """Covariance of an array column with divisor ``count``; each task sends one matrix."""
    size = len(sums)
    upper = np.triu_indices(size)

    def run(batches):
        total = np.zeros((size, size))
        for batch in batches:
            centred = centre(_rows(batch.column(0), size), count, sums)
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(upper[0]), pa.array(upper[1]), pa.array(total[upper])], names=["i", "j", "total"])

    cells = (rows.select(column).mapInArrow(run, "i long, j long, total double")
             .groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow())
    out = np.zeros((size, size))
    i, j = cells["i"].to_numpy(), cells["j"].to_numpy()
    out[i, j] = out[j, i] = cells["total"].to_numpy() / count
    return out


def centre(x: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Rows less the mean, which whole numbers lose no digit by."""
    return (count * x - sums) / count


@dataclass
class Whitening:
    """Vectors scaled to the leading components, and what they were fitted on.

    ``rows`` has the id, ``deviation`` and ``whitened``; ``count`` vectors with the given ``sums``
    were fitted.  ``explained`` is each component's share of the whole variance, and
    ``identity_error`` the largest entry of the whitened vectors' covariance less the identity.
    """
    rows: DataFrame
    count: int
    sums: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float


def _squares(deviation: np.ndarray) -> list[Decimal]:
    largest = int(np.abs(deviation).max(initial=0))
    if largest ** 2 * deviation.shape[1] >= 1 << 63:
        deviation = deviation.astype(object)
    return [Decimal(int(s)) for s in (deviation * deviation).sum(1)]


def whiten_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   components: int = COMPONENTS) -> Whitening | None:
    """Project vectors of whole numbers (``array<bigint>``) on their leading components.

    Components are numbered by falling variance and come with either sign.  ``whitened`` holds one
    value of unit variance for each component, null where a component has no variance, as with one
    row or equal rows.  ``deviation`` is the squared distance of ``count`` times the vector from the
    sums of all vectors, exactly.  Null vectors, those with a null entry and those not of the
    commonest length (of equally common ones the longest) are left out; repeated rows count as often
    as they occur.  Without any vector left the result is None.
    """
    vectors = vectors.select(F.col(id_col).alias(free_name(vectors, "id")), F.col(vector_col).alias("vector"))
    key = vectors.columns[0]
    vectors = vectors.filter(F.forall("vector", lambda v: v.isNotNull()) & (F.size("vector") > 0))
    lengths = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return None
    size = lengths["size"]
    vectors = vectors.filter(F.size("vector") == size)
    count, sums = column_sums(vectors, "vector", size)
    covariance = centred_covariance(vectors, "vector", count, sums)
    variances, axes = leading_components(covariance, components)
    varies = variances > size * np.finfo(float).eps * variances.max()
    shared = vectors.sparkSession.sparkContext.broadcast(axes[:, varies] / np.sqrt(variances[varies]))

    def project(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                x = _rows(part.column("vector"), size)
                values = centre(x, count, sums) @ shared.value
                cuts = np.arange(0, values.size + 1, values.shape[1] or 1, dtype=np.int32)
                values = (pa.ListArray.from_arrays(cuts, pa.array(values.ravel())) if values.size
                          else pa.array([[]] * len(x), pa.list_(pa.float64())))
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), pa.array(_squares(count * x - sums), pa.decimal128(38, 0)), values],
                    names=[key, "deviation", "whitened"])

    rows = stored(vectors.mapInArrow(project, T.StructType([
        vectors.schema[key], T.StructField("deviation", T.DecimalType(38, 0)),
        T.StructField("whitened", T.ArrayType(T.DoubleType()))])), "whitened_vectors")
    error = 0.0
    if varies.any():
        _, drift = column_sums(rows, "whitened", int(varies.sum()))
        error = float(np.abs(centred_covariance(rows, "whitened", count, drift) - np.eye(int(varies.sum()))).max())
    explained = variances / np.trace(covariance) if varies.any() else np.zeros(len(variances))
    return Whitening(rows.withColumnRenamed(key, id_col), count, sums, axes, explained, error)


def component_rows(whitening: Whitening, id_col: str = "vec_id") -> DataFrame:
    """One row for each vector and component, numbered from 1, with the figures of the fit."""
    places = F.explode(F.array(*[F.struct(F.lit(k + 1).alias("component"), F.lit(float(share)).alias("explained"))
                                 for k, share in enumerate(whitening.explained)])).alias("place")
    rows = whitening.rows.select(F.col(id_col), "deviation", "whitened", places)
    return rows.select(
        id_col, F.col("place.component"), F.lit(whitening.count).cast("long").alias("n"), F.expr("try_cast(deviation AS bigint)").alias("deviation"),
        F.get("whitened", F.col("place.component") - 1).alias("whitened"), F.col("place.explained"),
        F.lit(whitening.identity_error).alias("identity_error"))
