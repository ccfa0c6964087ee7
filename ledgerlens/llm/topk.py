"""Exact top-k search by inner product over an impact-ordered index, score at a time.

Vectors are dealt to index blocks.  A block keeps, for every dimension, its
rows ordered by value and cut into segments of equal quantised value.  A query
adds up segments by descending impact, and stops when the rest cannot bring
more than a few rows into its top k; those are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.lattice import usable
from ledgerlens.llm.storage import materialize, read_table

SCALE = 1024
QUERY_STEP = 100
RESULTS = 10
ROWS_PER_BLOCK = 8192
# Values of one segment differ by less than this.
SEGMENT = 16
ROUNDS = 8
FEW_ROWS = 64


class ImpactIndex:
    """One block of integer vectors with its impact-ordered segments."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T.copy()
        self.levels = np.take_along_axis(vectors.T // SEGMENT, self.order, axis=1)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows other than the query's own; ties go to smaller ids.

        A row's sum so far misses at most ``rest`` from segments still to come
        and ``error`` from quantisation, on top of what every row has.
        """
        others = np.flatnonzero(self.ids != query_id)
        if len(others) > k:
            # Impact: what a segment adds beyond the least that its dimension gives to any row.
            signs = np.sign(query)
            lowest = np.where(signs > 0, self.levels[:, 0], self.levels[:, -1])
            reach = np.abs(query) * SEGMENT * (self.levels[:, -1] - self.levels[:, 0])
            error = float(np.abs(query).sum() * (SEGMENT - 1))
            sums = np.zeros(len(self.ids))
            done = np.where(signs > 0, self.levels.shape[1], 0)
            for turn in range(1, ROUNDS + 1):
                bar = reach.max() * (1 - turn / ROUNDS) ** 2
                rows, impacts = [], []
                for d in np.flatnonzero(reach):
                    step = abs(int(query[d])) * SEGMENT
                    levels = math.ceil(bar / step)
                    if signs[d] > 0:
                        at = int(np.searchsorted(self.levels[d], lowest[d] + levels)) if levels else 0
                        part = slice(at, done[d])
                        done[d] = min(at, done[d])
                    else:
                        at = int(np.searchsorted(self.levels[d], lowest[d] - levels, "right")) if levels else len(sums)
                        part = slice(done[d], at)
                        done[d] = max(at, done[d])
                    rows.append(self.order[d, part])
                    impacts.append(np.abs(self.levels[d, part] - lowest[d]) * step)
                if rows:
                    sums += np.bincount(np.concatenate(rows), np.concatenate(impacts), minlength=len(sums))
                rest = float(np.minimum(reach, bar).sum())
                sure = np.partition(sums[others], len(others) - k)[len(others) - k]
                possible = others[sums[others] + rest + error >= sure]
                if len(possible) <= FEW_ROWS:
                    break
            others = possible
        scores = self.vectors[others] @ query
        best = np.lexsort((self.ids[others], -scores))[:k]
        return self.ids[others][best], scores[best]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(len(batch), -1)


def _index(parts: list[pa.RecordBatch]) -> ImpactIndex:
    return ImpactIndex(np.concatenate([part.column("id").to_numpy() for part in parts]),
                       np.concatenate([_matrix(part) for part in parts]))


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch cut where the block changes or its queries begin."""
    marks = np.stack([batch.column(name).to_numpy() for name in ("width", "block", "asks")])
    cuts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1), len(batch)]
    return (batch.slice(start, end - start) for start, end in pairwise(cuts) if start < end)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` best rows of ``vectors`` for every row of ``queries``.

    Both have ``id, vector`` with integer vectors; only vectors of one length
    meet.  Rows without an id or a vector take no part.  A repeated query id
    counts once; every row of a repeated id is found by itself.

    The vectors are shuffled once and each block's index is built once.  The
    queries are sent to every block and follow its vectors in batches, so a task
    holds one block and one batch of queries at a time.
    """
    vectors, queries = (rows.select("id", "vector").dropna().withColumn("width", F.size("vector")) for rows in (vectors, queries))
    blocks = max(1, math.ceil(vectors.count() / ROWS_PER_BLOCK))
    indexed = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("asks", F.lit(0))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))
    asking = queries.dropDuplicates(["id"]).withColumn("block", every_block).withColumn("asks", F.lit(1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, index = None, [], None
        for run in (run for batch in batches for run in _runs(batch)):
            here = run.column("width")[0].as_py(), run.column("block")[0].as_py()
            if here != block:
                block, parts, index = here, [], None
            if not run.column("asks")[0].as_py():
                parts.append(run)
            elif parts:
                index = index or _index(parts)
                asked = run.column("id").to_pylist()
                found = [index.search(query_id, query, k) for query_id, query in zip(asked, _matrix(run))]
                ids, scores = (np.concatenate(column) for column in zip(*found))
                yield pa.record_batch([pa.array(np.repeat(asked, [len(best) for best, _ in found]), pa.int64()),
                                       pa.array(ids, pa.int64()), pa.array(scores, pa.int64())], names=["query_id", "id", "score"])

    best = (indexed.unionByName(asking).repartition("width", "block").sortWithinPartitions("width", "block", "asks")
            .mapInArrow(search, "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others, by integer inner product."""
    vectors = materialize(
        read_table(spark, folder, "embeddings").where(usable("embedding")).select(
            F.col("vec_id").alias("id"),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")), "integer-vectors")
    found = top_k(vectors, vectors.where(F.col("id") % QUERY_STEP == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
