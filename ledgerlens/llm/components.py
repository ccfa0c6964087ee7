"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``node, component`` for every node of ``links``.

    ``component`` is the smallest node that can be reached.  Each turn points
    the larger neighbours of every node at its smallest neighbour, then the
    smaller ones, so a chain of n links takes about log n turns.  Minima are
    combined before the shuffle and joined back, so a node with very many
    links is never gathered in one group.  Self-links, repeated links and
    links with a null end are ignored.
    """
    edges = materialize(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct(), "links")
    state = _digest(edges)
    while state[0]:
        edges = materialize(_small_star(_large_star(edges)), "links")
        before, state = state, _digest(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _digest(edges: DataFrame) -> tuple:
    """Row count and an order-free hash sum: equal exactly when a turn changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the node's smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("low"))
    return (both.where("v > u").join(low, "u")
            .select(F.col("v").alias("u"), F.least("low", "u").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    rest = edges.join(low, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return rest.unionByName(low.select("u", F.col("low").alias("v"))).distinct()
