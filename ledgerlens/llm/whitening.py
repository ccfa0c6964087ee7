"""Whitening of embeddings by an incremental eigendecomposition.

Every partition keeps the mean and the eigenpairs of the rows it has seen.  New
rows, centred, enter as rank-one updates: the new eigenvalues are the roots of a
secular equation, and directions that an update leaves alone are set aside
(deflation).  A batch of rows is first reduced to at most as many rows as there
are dimensions, with the same scatter.  The spectra of the partitions are joined
in the same way, eigenpair by eigenpair, in a tree of small groups.

Rounding adds up over many updates, so one more pass over the rows projects them
on the joined basis and solves the small projected problem (Rayleigh-Ritz), which
gives eigenvectors to double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.lattice import usable
from ledgerlens.llm.storage import materialize, read_table

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 16
ROWS_AT_ONCE = 8192
# Spectra joined by one task; three levels take GROUP ** 3 partitions.
GROUP, LEVELS = 64, 3
TINY = 1e-14
# Larger entries count as this, so that sums of whole numbers stay exact.
LARGEST = 2.0 ** 40


def add_direction(values: np.ndarray, vectors: np.ndarray, update: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs (ascending) of ``vectors · diag(values) · vectorsᵀ + update · updateᵀ``."""
    z = vectors.T @ update
    scale = max(values[-1], z @ z)
    if scale <= 0:
        return values, vectors
    values, vectors = values.copy(), vectors.copy()
    # Deflation: of equal eigenvalues only one direction takes part, turned towards the update.
    for i in range(len(z) - 1):
        if values[i + 1] - values[i] <= TINY * scale and z[i] != 0:
            r = np.hypot(z[i], z[i + 1])
            c, s = z[i + 1] / r, z[i] / r
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0.0, r
    live = np.flatnonzero(np.abs(z) > TINY * np.sqrt(scale))
    if len(live):
        poles, weights = values[live], z[live]
        gaps = poles[None, :] - poles[:, None]  # pole i seen from pole k
        low, high = np.zeros(len(live)), np.append(np.diff(poles), weights @ weights)
        for _ in range(50):  # halve the interval of each root; the last pass over the rows refines the rest
            middle = (low + high) / 2
            with np.errstate(divide="ignore"):
                below = 1 + (weights ** 2 / (gaps - middle[:, None])).sum(axis=1) < 0
            low, high = np.where(below, middle, low), np.where(below, high, middle)
        roots = np.maximum((low + high) / 2, np.finfo(float).tiny)
        turned = weights / (gaps - roots[:, None])
        turned /= np.linalg.norm(turned, axis=1, keepdims=True)
        vectors[:, live] = vectors[:, live] @ turned.T
        values[live] = poles + roots
    order = np.argsort(values)
    return values[order], vectors[:, order]


class Spectrum:
    """Number, mean and scatter (as eigenpairs) of a set of rows."""

    def __init__(self, size: int):
        self.n, self.mean, self.values, self.vectors = 0, np.zeros(size), np.zeros(size), np.eye(size)

    def join(self, n: int, mean: np.ndarray, directions: np.ndarray) -> None:
        """Take in ``n`` rows with the given mean and with the scatter ``directionsᵀ · directions``."""
        shift = (mean - self.mean) * np.sqrt(self.n * n / max(self.n + n, 1))
        for update in (*directions, shift):
            self.values, self.vectors = add_direction(self.values, self.vectors, update)
        self.vectors = np.linalg.qr(self.vectors)[0]  # keep rounding from piling up
        self.mean = self.mean + (mean - self.mean) * (n / max(self.n + n, 1))
        self.n += n

    def add_rows(self, rows: np.ndarray) -> None:
        mean = rows.mean(axis=0)
        self.join(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def as_row(self, part: int) -> pa.RecordBatch:
        return pa.record_batch({"part": [part], "n": [self.n], "mean": [self.mean], "directions": [
            (np.sqrt(np.maximum(self.values, 0)) * self.vectors).T.ravel()]})


SPECTRUM = "part bigint, n bigint, mean array<double>, directions array<double>"


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    """The vectors of ``x`` without their common shift, exactly, in blocks of at most ``ROWS_AT_ONCE`` rows."""
    for batch in batches:
        rows = _matrix(batch.column(0), size) - SHIFT
        for at in range(0, len(rows), ROWS_AT_ONCE):
            yield rows[at:at + ROWS_AT_ONCE]


def joined_basis(fit: DataFrame, size: int) -> np.ndarray:
    """Orthonormal columns near the eigenvectors of the covariance of ``fit``'s ``x``."""

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum(size)
        for rows in _blocks(batches, size):
            spectrum.add_rows(rows.astype(float))
        if spectrum.n:
            yield spectrum.as_row(TaskContext.get().partitionId())

    def join(spectra: pa.Table) -> pa.Table:
        joined = Spectrum(size)
        spectra = spectra.sort_by("part")
        for n, mean, directions in zip(*[spectra[c].to_pylist() for c in ("n", "mean", "directions")]):
            joined.join(n, np.array(mean), np.reshape(directions, (size, size)))
        return pa.Table.from_batches([joined.as_row(spectra["part"][0].as_py() // GROUP)])

    spectra = fit.select("x").mapInArrow(partition, SPECTRUM)
    for _ in range(LEVELS):
        spectra = spectra.groupBy(F.floor(F.col("part") / GROUP)).applyInArrow(join, SPECTRUM)
    final = Spectrum(size)
    for row in spectra.orderBy("part").collect():  # one row for up to GROUP ** LEVELS partitions
        final.join(row["n"], np.array(row["mean"]), np.reshape(row["directions"], (size, size)))
    return final.vectors


def _total(fit: DataFrame, size: int, sums: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``sums(rows)``, a flat array of fixed length, over all blocks of ``fit``."""

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(sums, _blocks(batches, size)))
        if np.ndim(total):
            yield pa.record_batch({"at": np.arange(len(total), dtype=np.int32), "value": total})

    rows = fit.select("x").mapInArrow(partition, f"at int, value {kind}").groupBy("at").agg(F.sum("value")).collect()
    return np.array([v for _, v in sorted(map(tuple, rows))])


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error`` for every usable row of ``id, vector``.

    Entries count as whole numbers, ``floor(64 · c) + 1000000``.  Mean and
    covariance are those of the different vectors, each counted once.

    Null and empty vectors and vectors with null or non-finite entries are left
    out.  Repeated rows and ids each give their own results.  Only components
    with variance are returned, so fewer than ``components`` where the vectors
    span less, and no rows for an empty table or a single vector.  All vectors
    must have as many entries as the first; others fail the job.  Equal
    eigenvalues may give any basis of their directions, the same for all rows.
    """
    whole = F.transform("vector", lambda c: F.floor(F.greatest(F.least(
        c.cast("double") * SCALE, F.lit(LARGEST)), F.lit(-LARGEST))).cast("long") + SHIFT)
    rows = vectors.where(usable("vector")).select("id", whole.alias("x"))
    fit = materialize(rows.select("x").distinct(), "different-vectors")
    first, kind = fit.first(), vectors.schema["id"].dataType.simpleString()
    schema = (f"id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    if first is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size = len(first["x"])
    basis = joined_basis(fit, size)
    count_and_sums = _total(fit, size, lambda x: np.append(len(x), x.sum(axis=0)), "bigint")
    n, sums = int(count_and_sums[0]), count_and_sums[1:]
    mean = sums / n

    def scatter(matrix: np.ndarray) -> np.ndarray:
        """Covariance of the centred rows projected on the columns of ``matrix``."""
        def of(x: np.ndarray) -> np.ndarray:
            projected = (x - mean) @ matrix
            return (projected.T @ projected).ravel()
        return _total(fit, size, of, "double").reshape(matrix.shape[1], -1) / n

    values, turn = np.linalg.eigh(scatter(basis))
    total = values.sum()
    order = [i for i in np.argsort(-values)[:components] if values[i] > 1e-12 * total]
    if not order:
        return vectors.sparkSession.createDataFrame([], schema)
    project = (basis @ turn)[:, order] / np.sqrt(values[order])
    error = float(np.abs(scatter(project) - np.eye(len(order))).max())
    explained, k = values[order] / total, len(order)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), size) - SHIFT
            away = n * x - sums
            if len(away) and np.square(away.astype(float)).sum(axis=1).max() > 2.0 ** 62:
                raise OverflowError("the squared deviation of a row exceeds 64 bits")
            m = len(x)
            yield pa.record_batch([
                batch.column(0).take(pa.array(np.repeat(np.arange(m), k))), pa.array(np.tile(np.arange(1, k + 1), m), pa.int32()),
                pa.array(np.full(m * k, n)), pa.array(np.repeat(np.square(away).sum(axis=1), k)),
                pa.array(((x - mean) @ project).ravel()), pa.array(np.tile(explained, m)), pa.array(np.full(m * k, error))],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(transform, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first components of every vector in ``embeddings``, each with variance one over the different vectors."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return whiten(vectors).withColumnRenamed("id", "vec_id")
