"""Incremental posting load, one delivery file after another.

A delivery file is the set of posting lines with one ``feed_date``.  Files are
appended to the detail posting table in ascending ``feed_date``, each in
partitions of its own, so writing a file again replaces it instead of adding
its lines twice.  After a batch of files is written their dates are recorded; a
restart skips recorded files and rewrites any file that was written but not
recorded.  Several files go into one Spark job.

Records name the version of the posting table they belong to, so a full
refresh, which publishes a new version, also replaces the list of loaded files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.runlog import RunLog, _now
from ledgerlens.sources.warehouse import Warehouse


def record_deliveries(wh: Warehouse, version: str, files: DataFrame) -> None:
    """Record (feed_date, rows_loaded) rows as loaded into a version of the posting table."""
    wh.append(schemas.POSTING_DELIVERIES, files.select(
        F.lit(version).alias("version"), "feed_date", "rows_loaded", F.lit(_now()).alias("finished_at")).coalesce(1))


def pending_deliveries(wh: Warehouse, feed: DataFrame) -> list[dt.date]:
    """Delivery dates of ``feed`` not yet recorded, ascending (one small row per file)."""
    wh.ensure(schemas.POSTINGS)
    wh.ensure(schemas.POSTING_DELIVERIES)
    done = wh.read(schemas.POSTING_DELIVERIES).where(
        F.col("version") == wh.current_version(schemas.POSTINGS)).select("feed_date")
    todo = feed.select("feed_date").distinct().join(done, "feed_date", "left_anti").orderBy("feed_date")
    return [r["feed_date"] for r in todo.collect()]


def loaded_lines(wh: Warehouse, deliveries: list[dt.date]) -> DataFrame:
    """Stored postings of the given delivery files, with ``feed_date``; the filter prunes partitions."""
    return (wh.read_stored(schemas.POSTINGS).where(F.col("delivery").isin([str(d) for d in deliveries]))
            .withColumn("feed_date", F.to_date("delivery")))


def load_deliveries(wh: Warehouse, log: RunLog, feed: DataFrame, files_per_job: int = 16,
                    on_batch: Callable[[list], None] | None = None) -> int:
    """Append every unrecorded delivery file of ``feed`` in order; returns files written."""
    pending = pending_deliveries(wh, feed)
    for i in range(0, len(pending), files_per_job):
        batch = pending[i:i + files_per_job]
        rows = feed.where(F.col("feed_date").isin(batch)).withColumn("delivery", F.col("feed_date").cast("string"))
        with log.run(schemas.POSTINGS) as run:
            run.rows_loaded = wh.write_partitions(schemas.POSTINGS, rows)
            # Counted in the new files' footers, not in the feed again.
            record_deliveries(wh, wh.current_version(schemas.POSTINGS), loaded_lines(wh, batch).groupBy("feed_date")
                              .agg(F.count(F.lit(1)).alias("rows_loaded")))
        if on_batch:
            on_batch(batch)
    return len(pending)


def delivery_report(wh: Warehouse) -> DataFrame:
    """Per delivery file: lines, earliest and latest business day, distinct business days.

    The earliest business day is where the marts must be recomputed from.
    Only partition names and file footers are read.
    """
    files = wh.read_stored(schemas.POSTINGS).withColumn("feed_date", F.try_to_date("delivery", "yyyy-MM-dd"))
    return files.where(F.col("feed_date").isNotNull()).groupBy("feed_date").agg(
        F.count(F.lit(1)).alias("rows_loaded"), F.min("oper_date").alias("min_oper_date"),
        F.max("oper_date").alias("max_oper_date"), F.countDistinct("oper_date").alias("oper_days"))
