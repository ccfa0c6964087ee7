"""The delivered feeds as Parquet tables, and the detail tables they load into.

A feed folder holds one Parquet table per feed (``posting_feed.parquet``,
``account_feed.parquet``, ...).  Keyed feeds carry ``feed_seq``, the line's
position in the delivery; the detail tables keep the last line of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas
from ledgerlens.functions.columns import cut_code
from ledgerlens.operators.merge import last_and_first_per_key, last_row_per_key

RUN_LOG_FEED = "run_log"


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """One delivered feed table, read with its declared schema."""
    schema = schemas.FEED_BY_NAME[feed].feed_schema if feed in schemas.FEED_BY_NAME else schemas.DELIVERED_RUN_LOG_SCHEMA
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{feed}.parquet").select(*schema.fieldNames())


def feed_for(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_feed(spark, folder, schemas.FEEDS[table].feed)


def prepare_batch(feed: DataFrame, spec: schemas.FeedSpec, seq: str = "feed_seq") -> DataFrame:
    """Feed lines typed to the detail table, with the codes cut where the table requires it."""
    cols = []
    for f in spec.schema.fields:
        c = cut_code(f.name) if f.name in spec.cut_to_three else feed[f.name]
        cols.append(c.cast(f.dataType).alias(f.name))
    if spec.keys:
        cols.append(feed[seq].alias(seq))
    return feed.select(*cols)


def detail_from_feed(feed: DataFrame, spec: schemas.FeedSpec, seq: str = "feed_seq") -> DataFrame:
    """What a load of ``feed`` into an empty detail table gives."""
    batch = prepare_batch(feed, spec, seq)
    if not spec.keys:
        return batch
    if spec.update_columns:
        merged = last_and_first_per_key(batch, spec.keys, spec.update_columns, seq)
    else:
        merged = last_row_per_key(batch, spec.keys, seq)
    return merged.select(*spec.columns)


class FeedTables:
    """Detail tables derived on the fly from a folder of feeds."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def feed(self, table: str) -> DataFrame:
        return feed_for(self.spark, self.folder, table)

    def detail(self, table: str) -> DataFrame:
        return detail_from_feed(self.feed(table), schemas.FEEDS[table])

    def postings(self) -> DataFrame:
        return self.detail(schemas.POSTINGS)

    def balances(self) -> DataFrame:
        return self.detail(schemas.BALANCES)

    def accounts(self) -> DataFrame:
        return self.detail(schemas.ACCOUNTS)

    def currencies(self) -> DataFrame:
        return self.detail(schemas.CURRENCIES)

    def rates(self) -> DataFrame:
        return self.detail(schemas.RATES)

    def ledger(self) -> DataFrame:
        return self.detail(schemas.LEDGER)

    def run_log(self) -> DataFrame:
        return read_feed(self.spark, self.folder, RUN_LOG_FEED)
