"""Keyed merges: last line wins, upsert and partial upsert.

All are aggregations keyed by the table key, so Spark combines each key's
lines inside every input partition before the shuffle; a key repeated in
many lines costs one row per partition in the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_row_per_key(batch: DataFrame, keys: Sequence[str], seq: str = "feed_seq",
                     columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: all values from the line with the greatest ``seq``.

    Lines with an equal ``seq`` are copies of one line, so each column can be
    taken on its own and the values still come from one line.  Taking them
    one by one lets Spark drop the columns a caller does not use, down to the
    scan.  ``columns`` (default: all but ``seq``) are returned after the keys.
    """
    values = [c for c in (columns or batch.columns) if c not in keys and c != seq]
    return batch.groupBy(*keys).agg(*[F.max_by(c, F.col(seq)).alias(c) for c in values])


def last_and_first_per_key(batch: DataFrame, keys: Sequence[str], last_cols: Sequence[str],
                           seq: str = "feed_seq") -> DataFrame:
    """One row per key: ``last_cols`` from the latest line, the rest from the earliest."""
    first_cols = [c for c in batch.columns if c not in keys and c != seq and c not in last_cols]
    return (
        batch.groupBy(*keys)
        .agg(*[F.max_by(c, F.col(seq)).alias(c) for c in last_cols],
             *[F.min_by(c, F.col(seq)).alias(c) for c in first_cols])
    )


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], seq: str = "feed_seq") -> DataFrame:
    """New table contents: the batch's last line per key replaces the stored row.

    Keys absent from the batch keep their stored row.  The result has the
    target's columns.
    """
    latest = last_row_per_key(batch, keys, seq, columns=target.columns)
    kept = target.join(latest.select(*keys), list(keys), "left_anti")
    return kept.unionByName(latest.select(*target.columns))


def upsert_partial(target: DataFrame, batch: DataFrame, keys: Sequence[str], update_cols: Sequence[str],
                   seq: str = "feed_seq") -> DataFrame:
    """Upsert where a repeated key overwrites only ``update_cols``.

    The stored row counts as the earliest line of its key, so its other
    columns survive; within the batch the first line gives them and the last
    line gives ``update_cols``.
    """
    lowest = F.lit(None).cast(batch.schema[seq].dataType)
    stored = target.select(*target.columns, lowest.alias(seq))
    lines = batch.select(*target.columns, F.col(seq))
    # NULL sequence sorts before every line: the stored row is the first line.
    ordered = stored.unionByName(lines).withColumn("_o", F.struct(F.col(seq).isNotNull(), F.col(seq)))
    merged = last_and_first_per_key(ordered.drop(seq), keys, update_cols, seq="_o")
    return merged.select(*target.columns)
