"""Near-duplicate vectors by hashing to cells of the E8 lattice.

Each table projects the vectors to eight random dimensions and takes the
nearest point of the E8 lattice as the cell.  Vectors that point almost the
same way mostly share a cell or lie in neighbouring ones; the exact cosine of
every candidate pair decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.storage import materialize, read_table

LEAST_COSINE = 0.98
TABLES = 6
# Neighbouring cells that are searched besides a vector's own.
PROBES = 6
# Size of a cell, as a share of the length of the projected unit vectors.
CELL = 0.3


@cache
def shortest_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8: the steps from a lattice point to its neighbours."""
    whole = [[s if i == a else t if i == b else 0 for i in range(8)]
             for a, b in combinations(range(8), 2) for s, t in product((-1, 1), repeat=2)]
    half = [signs for signs in product((-0.5, 0.5), repeat=8) if sum(signs) % 2 == 0]
    return np.array(whole + half, dtype=np.float64)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum: the worst rounded coordinate is rounded the other way if needed."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    error = x[odd] - near[odd]
    worst = np.abs(error).argmax(axis=1)
    near[odd, worst] += np.where(error[np.arange(len(odd)), worst] < 0, -1, 1)
    return near


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of every row: the better of the even integer points and those shifted by a half."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def cells(vectors: np.ndarray, table: int, probes: int = PROBES, size: float = CELL) -> np.ndarray:
    """Hashed cells of unit vectors in one table: the own cell, then the nearest neighbouring ones."""
    dimensions = vectors.shape[1]
    axes = np.random.default_rng([table, dimensions]).standard_normal((dimensions, 8)) / size / np.sqrt(8)
    x = vectors @ axes
    home = nearest_points(x)
    steps = shortest_vectors()
    order = np.argpartition(-((x - home) @ steps.T), probes, axis=1)[:, :probes]
    points = np.concatenate([home[:, None], home[:, None] + steps[order]], axis=1)
    codes = np.rint(2 * points).astype(np.int64)
    mix = np.random.default_rng(table).integers(1, 2 ** 62, 8) | 1
    return (codes * mix).sum(axis=2) ^ table


def usable(vector: str) -> Column:
    """True for vectors that are not null or empty and hold finite numbers only."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x) < float("inf"))), F.lit(False))


def cell_entries(vectors: DataFrame) -> DataFrame:
    """``id, label, cell, own``: the cells in which each of ``id, label, vector`` lies or looks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column(2).offsets.to_numpy())
            values = batch.column(2).flatten().to_numpy().astype(np.float64)
            ends = np.cumsum(lengths)
            for size in np.unique(lengths):
                rows = np.flatnonzero(lengths == size)
                x = values[(ends[rows] - size)[:, None] + np.arange(size)]
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                found = np.concatenate([cells(x, table) for table in range(TABLES)], axis=1)
                own = np.tile(np.arange(PROBES + 1) == 0, TABLES * len(rows))
                at = pa.array(np.repeat(rows, found.shape[1]))
                yield pa.record_batch([batch.column(0).take(at), batch.column(1).take(at), pa.array(found.ravel()),
                                       pa.array(own)], names=["id", "label", "cell", "own"])

    return vectors.select("id", "label", "vector").mapInArrow(
        run, f"id long, label {vectors.schema['label'].dataType.simpleString()}, cell long, own boolean")


def verified(pairs: DataFrame, least_cosine: float) -> DataFrame:
    """The pairs ``a, b`` of ``a, b, left, right`` whose vectors have at least this cosine, in double precision."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            sizes = np.diff(left.offsets.to_numpy())
            x, y = (v.flatten().to_numpy().astype(np.float64) for v in (left, right))
            starts = np.cumsum(sizes) - sizes
            dot, xx, yy = (np.add.reduceat(v, starts) for v in (x * y, x * x, y * y)) if len(x) else (np.zeros(0),) * 3
            yield batch.select([0, 1]).filter(pa.array(dot / (np.sqrt(xx) * np.sqrt(yy)) >= least_cosine))

    return pairs.where(F.size("left") == F.size("right")).select("a", "b", "left", "right").mapInArrow(
        run, "a long, b long")


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``id, links, component`` for every vector.

    Vectors of one label link when their cosine reaches ``least_cosine``.
    ``links`` counts the others linked directly, ``component`` is the smallest
    id that links reach.  Null, empty and zero vectors, those with null or
    non-finite numbers and those without a label link with nothing.  Equal
    vectors of a label are searched as one.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).alias("vector"))
    fit = usable("vector") & F.col("label").isNotNull() & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False))
    copies = materialize(rows.where(fit).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")),
                         "distinct-vectors")
    entries = materialize(cell_entries(copies), "lattice-cells")
    homes = entries.where("own").select("label", "cell", F.col("id").alias("other"))
    pairs = (entries.join(homes, ["label", "cell"]).where("id != other")
             .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())
    pairs = (pairs.join(copies.select(F.col("id").alias("a"), F.col("vector").alias("left")), "a")
             .join(copies.select(F.col("id").alias("b"), F.col("vector").alias("right")), "b"))
    links = materialize(verified(pairs, least_cosine), "vector-links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = (both.join(copies.select(F.col("id").alias("b"), "copies"), "b").groupBy(F.col("a").alias("id"))
              .agg(F.sum("copies").alias("others")))
    groups = connected_components(links).withColumnRenamed("node", "id")
    known = materialize(copies.join(others, "id", "left").join(groups, "id", "left").select(
        "label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "id").alias("component")), "vector-groups")
    return rows.join(known, ["label", "vector"], "left").select(
        "id", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "id").alias("component"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings; each group keeps its smallest id."""
    found = near_vectors(read_table(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"),
                        F.col("id").eqNullSafe(F.col("component")).alias("kept"))
