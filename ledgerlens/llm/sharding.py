"""Assign rows to shards on a consistent-hash ring with bounded loads.

Shards own many virtual nodes on a ring.  A row belongs to the next virtual
node clockwise from its hash; rows that find a shard full continue clockwise.
The bounds add up to exactly the number of rows, so row counts differ by at
most one, and most rows stay where they are when a shard is added.
"""

from __future__ import annotations

import zlib
from collections import deque

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import read_table

SHARDS = 24
VIRTUAL_NODES = 256
# The ring is cut into this many arcs; only their row counts reach the driver.
ARC_BITS = 16


def ring_owners(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[int]:
    """The shard that owns each arc, by the next virtual node clockwise."""
    arcs = 1 << ARC_BITS
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            nodes.setdefault(zlib.crc32(f"shard {shard} node {node}".encode()) >> (32 - ARC_BITS), shard)
    owners, owner = [0] * arcs, nodes[min(nodes)]
    for arc in reversed(range(arcs)):
        owner = nodes.get(arc, owner)
        owners[arc] = owner
    return owners


def bounded_loads(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of every arc go: ``(arc, first_rank, end_rank, shard, first_slot)``.

    Each shard first takes the rows of its own arcs, in ring order, up to its
    bound.  What is left over continues clockwise to the next arcs whose
    shards have room.
    """
    total, owners = sum(counts.values()), ring_owners(shards)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    taken = [0] * shards
    plan: list[tuple[int, int, int, int, int]] = []

    def give(arc: int, first: int, end: int, shard: int) -> int:
        rows = min(end - first, room[shard] - taken[shard])
        if rows:
            plan.append((arc, first, first + rows, shard, taken[shard]))
            taken[shard] += rows
        return first + rows

    over: dict[int, tuple[int, int]] = {}
    for arc in sorted(counts):
        first = give(arc, 0, counts[arc], owners[arc])
        if first < counts[arc]:
            over[arc] = first, counts[arc]
    waiting: deque[tuple[int, int, int]] = deque()
    for step in range(2 * len(owners)):
        arc = step % len(owners)
        if step < len(owners) and arc in over:
            waiting.append((arc, *over[arc]))
        while waiting and taken[owners[arc]] < room[owners[arc]]:
            source, first, end = waiting.popleft()
            first = give(source, first, end, owners[arc])
            if first < end:
                waiting.appendleft((source, first, end))
    return plan


def assign_shards(rows: DataFrame, key: str, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to ``rows``.

    Keys are hashed as text, so a null key has a place of its own.  Rows with
    one key share an arc but may continue to other shards; use a key that is
    unique or nearly so.  Columns named ``shard`` or ``slot`` are replaced.
    """
    position = F.xxhash64(F.coalesce(F.col(key).cast("string"), F.lit("")))
    arc = F.shiftrightunsigned(position, 64 - ARC_BITS).cast("int")
    counts = {r.arc: r["count"] for r in rows.select(arc.alias("arc")).groupBy("arc").count().collect()}
    plan = rows.sparkSession.createDataFrame(
        bounded_loads(counts, shards),
        "`ring arc` int, `first rank` long, `end rank` long, `ring shard` int, `first slot` long")
    ranks = F.row_number().over(Window.partitionBy("ring place").orderBy("ring position", key)) - 1
    return (rows.drop("shard", "slot").withColumn("ring position", position).withColumn("ring place", arc)
            .withColumn("ring rank", ranks)
            # At most one row per arc and per shard that fills up, however large the input.
            .join(F.broadcast(plan), (F.col("ring place") == F.col("ring arc")) & (F.col("ring rank") >= F.col("first rank"))
                  & (F.col("ring rank") < F.col("end rank")))
            .withColumn("shard", F.col("ring shard"))
            .withColumn("slot", F.col("first slot") + F.col("ring rank") - F.col("first rank"))
            .drop("ring position", "ring place", "ring rank", *plan.columns))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by at most one.

    ``size`` is the text's length in bytes plus 8 for its id; a null text has
    no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(rows, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
