"""Feed loads into the detail layer.

A load validates the whole feed in one aggregation before it writes
anything; a broken rule rejects the feed, leaves the table as it was and
logs the error.  Keyed feeds are upserted: the last line of each key (by its
sequence) replaces the stored row, keys absent from the feed stay.  The
ledger feed updates only chapter, name and end date of a stored key.
Postings have no key and are replaced in full, partitioned by business date;
readers see the old postings until the new ones are complete.
The run log's row count is the number of feed lines, repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schemas
from ledgerlens.functions.columns import zero
from ledgerlens.operators.merge import upsert, upsert_partial
from ledgerlens.operators.validation import require_valid
from ledgerlens.plans.incremental import record_deliveries
from ledgerlens.runlog import RunLog
from ledgerlens.schemas import NARROW, WIDE
from ledgerlens.sources.csv_feeds import LINE_SEQ, FeedFiles
from ledgerlens.sources.feeds import FeedTables, prepare_batch
from ledgerlens.sources.warehouse import Warehouse

LOAD_RESULT_SCHEMA = "table_name string, status string, rows_loaded bigint"


def load_feed(wh: Warehouse, log: RunLog, table: str, feed: DataFrame, seq: str = "feed_seq",
              extra_rules: dict[str, Column] | None = None) -> int:
    """Load one feed into its detail table; returns the number of feed lines."""
    spec = schemas.FEEDS[table]
    with log.run(table) as run:
        lines = require_valid(feed, spec, extra_rules)
        batch = prepare_batch(feed, spec, seq)
        wh.ensure(table)
        if not spec.keys:
            refresh_postings(wh, feed, batch)
        elif spec.update_columns:
            wh.overwrite(table, upsert_partial(wh.read(table), batch, spec.keys, spec.update_columns, seq))
        elif spec.partition_by:
            touched = F.broadcast(batch.select(*spec.partition_by).distinct())  # one row per snapshot day
            stored = wh.read(table).join(touched, list(spec.partition_by), "left_semi")
            wh.write_partitions(table, upsert(stored, batch, spec.keys, seq))
        else:
            wh.overwrite(table, upsert(wh.read(table), batch, spec.keys, seq))
        run.rows_loaded = lines
    return lines


def refresh_postings(wh: Warehouse, feed: DataFrame, batch: DataFrame) -> None:
    """Replace all postings.  The delivery dates among the lines, if the feed has them, count as loaded."""
    record = None
    delivered_on = schemas.FEEDS[schemas.POSTINGS].delivered_on
    if delivered_on in feed.columns:
        def record(version: str) -> None:
            record_deliveries(wh, version, feed.groupBy(delivered_on).agg(F.count(F.lit(1)).alias("rows_loaded")))
    wh.overwrite(schemas.POSTINGS, batch.withColumn("delivery", F.lit(schemas.FULL_REFRESH)), before_publish=record,
                 in_place=True)


def load_delivery(wh: Warehouse, log: RunLog, feeds: FeedTables | FeedFiles, table: str) -> int:
    """Load one table from its delivery: a feed table, or a CSV file with its own rule for unreadable values."""
    if not isinstance(feeds, FeedFiles):
        return load_feed(wh, log, table, feeds.feed(table))
    try:
        lines, rules = feeds.lines(table)
    except Exception:
        with log.run(table):
            raise
    return load_feed(wh, log, table, lines, LINE_SEQ, rules)


def load_detail_layer(wh: Warehouse, log: RunLog, feeds: FeedTables | FeedFiles,
                      tables: tuple[str, ...] = schemas.LOAD_ORDER) -> list[tuple[str, str, int]]:
    """Run the loads in order and stop at the first failure.

    Creates the detail tables if absent.  Returns (table, status, rows) for
    every load that ran; earlier loads stay in place after a failure.
    """
    wh.ensure_all(tables)
    results = []
    for table in tables:
        try:
            results.append((table, "success", load_delivery(wh, log, feeds, table)))
        except Exception:
            # The run log holds the error; the caller sees which load failed.
            results.append((table, "error", 0))
            break
    return results


def failed(results: list[tuple[str, str, int]]) -> bool:
    return any(status != "success" for _, status, _ in results)


# ------------------------------------------------------------------ queries

def _load_one(spark: SparkSession, folder: str, table: str) -> DataFrame:
    wh = Warehouse.fresh(spark)
    load_feed(wh, RunLog(wh), table, FeedTables(spark, folder).feed(table))
    return wh.read(table)


def load_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Balance snapshots upserted by (on_date, account_rk)."""
    return _load_one(spark, folder, schemas.BALANCES)


def load_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of the posting table; repeated postings are kept."""
    return _load_one(spark, folder, schemas.POSTINGS)


def load_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Account versions upserted by (data_actual_date, account_rk)."""
    return _load_one(spark, folder, schemas.ACCOUNTS)


def load_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """Currency versions with both codes cut to three characters."""
    return _load_one(spark, folder, schemas.CURRENCIES)


def load_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rate versions upserted by (data_actual_date, currency_rk)."""
    return _load_one(spark, folder, schemas.RATES)


def load_ledger_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Chart of ledger accounts; a repeated key updates chapter, name and end date only."""
    return _load_one(spark, folder, schemas.LEDGER)


def load_detail_layer_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load all six feeds in order into a new warehouse; one row per load that ran."""
    wh = Warehouse.fresh(spark)
    results = load_detail_layer(wh, RunLog(wh), FeedTables(spark, folder))
    return spark.createDataFrame(results, LOAD_RESULT_SCHEMA)


def table_row_count_rows(wh: Warehouse, tables: tuple[str, ...]) -> DataFrame:
    """COUNT(*) of each listed table, as (table_name, row_count)."""
    counts = None
    for table in tables:
        one = wh.read(table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def loaded_tables(wh: Warehouse, results: list[tuple[str, str, int]]) -> DataFrame:
    """What each table holds after its load ran: rows, the sum of all decimal columns, and characters of all text columns."""
    rows = None
    for table, status, lines in results:
        fields = schemas.FEEDS[table].schema.fields
        amounts = [F.coalesce(F.sum(f.name), zero(WIDE)).cast(NARROW) for f in fields if isinstance(f.dataType, T.DecimalType)]
        texts = [F.coalesce(F.sum(F.length(f.name)), F.lit(0)) for f in fields if isinstance(f.dataType, T.StringType)]
        one = wh.read(table).agg(F.count(F.lit(1)).alias("row_count"),
                                 sum(amounts, zero(NARROW)).cast(WIDE).alias("amount_total"),
                                 sum(texts, F.lit(0)).cast("long").alias("text_length")).select(
            F.lit(table).alias("table_name"), F.lit(status).alias("status"), F.lit(lines).cast("long").alias("rows_loaded"),
            "row_count", "amount_total", "text_length")
        rows = one if rows is None else rows.unionByName(one)
    return rows


def load_outcome(wh: Warehouse, log: RunLog, tables: tuple[str, ...] = schemas.LOAD_ORDER) -> DataFrame:
    """Every table of a load chain with its logged status and line count, NULL if its load did not run, and its rows."""
    runs = log.runs().select("table_name", "status", "rows_loaded")
    return table_row_count_rows(wh, tables).join(runs, "table_name", "left").select(
        "table_name", "status", "rows_loaded", "row_count")


def postings_per_day(wh: Warehouse) -> DataFrame:
    """Rows and credit total of the detail posting table per business day."""
    return wh.read(schemas.POSTINGS).groupBy("oper_date").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("credit_amount"), zero(WIDE)).cast(WIDE).alias("credit"))
