"""Loads, partition replacement, the run log and the report's CSV round trip."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import example
from ledgerlens import schemas
from ledgerlens.operators.validation import FeedRejected
from ledgerlens.plans import loads, report
from ledgerlens.runlog import RunLog
from ledgerlens.sources.feeds import FeedTables
from ledgerlens.sources.report_csv import read_csv_by_header, write_csv
from ledgerlens.sources.warehouse import Warehouse

D = dt.date


def _balance_feed(spark, rows):
    return spark.createDataFrame(rows, "on_date date, account_rk long, currency_rk long, "
                                       "balance_out decimal(23,8), feed_seq long")


def test_upsert_keeps_absent_keys_and_is_idempotent(spark):
    wh = Warehouse.fresh(spark, "upsert")
    log = RunLog(wh)
    first = _balance_feed(spark, [(D(2018, 1, 1), 1, 34, Decimal(1), 1), (D(2018, 1, 1), 2, 34, Decimal(2), 2)])
    second = _balance_feed(spark, [(D(2018, 1, 1), 2, 34, Decimal(20), 1), (D(2018, 1, 1), 2, 34, Decimal(21), 2)])
    assert loads.load_feed(wh, log, schemas.BALANCES, first) == 2
    assert loads.load_feed(wh, log, schemas.BALANCES, second) == 2
    loads.load_feed(wh, log, schemas.BALANCES, second)
    got = sorted((r["account_rk"], r["balance_out"]) for r in wh.read(schemas.BALANCES).collect())
    assert got == [(1, 1), (2, 21)]


def test_posting_refresh_writes_lines_where_they_are_read(spark):
    wh = Warehouse.fresh(spark, "in-place")
    amount = F.lit(1).cast(schemas.MONEY)
    lines = spark.range(0, 6, 1, 3).select(
        F.lit(D(2018, 1, 9)).alias("oper_date"), F.col("id").alias("credit_account_rk"), F.lit(7).cast("long").alias("debet_account_rk"),
        amount.alias("credit_amount"), amount.alias("debet_amount"))
    loads.load_feed(wh, RunLog(wh), schemas.POSTINGS, lines)
    stored = wh.read(schemas.POSTINGS)
    assert sorted(r["credit_account_rk"] for r in stored.collect()) == [0, 1, 2, 3, 4, 5]
    assert len(stored.inputFiles()) == 3  # one per reading task: a shuffle by day would bring them together


def test_rejected_feed_leaves_the_table_and_logs_an_error(spark):
    wh = Warehouse.fresh(spark, "reject")
    log = RunLog(wh)
    loads.load_feed(wh, log, schemas.BALANCES, _balance_feed(spark, [(D(2018, 1, 1), 1, 34, Decimal(1), 1)]))
    bad = _balance_feed(spark, [(D(2018, 1, 1), 1, 34, Decimal(9), 2), (D(2018, 1, 2), None, 34, Decimal(9), 3)])
    with pytest.raises(FeedRejected):
        loads.load_feed(wh, log, schemas.BALANCES, bad)
    assert [r["balance_out"] for r in wh.read(schemas.BALANCES).collect()] == [1]
    statuses = sorted((r["status"], r["rows_loaded"]) for r in log.runs().collect())
    assert statuses == [("error", 0), ("success", 1)]


def test_account_feed_length_limits_reject(spark):
    wh = Warehouse.fresh(spark, "limits")
    rows = [(D(2018, 1, 1), D(2050, 12, 31), 1, "3" * 21, "А", 34, "643", 1)]
    feed = spark.createDataFrame(rows, "data_actual_date date, data_actual_end_date date, account_rk long, "
                                       "account_number string, char_type string, currency_rk long, "
                                       "currency_code string, feed_seq long")
    with pytest.raises(FeedRejected, match="long_account_number"):
        loads.load_feed(wh, RunLog(wh), schemas.ACCOUNTS, feed)


def test_currency_codes_cut_to_three_characters(spark):
    wh = Warehouse.fresh(spark, "codes")
    rows = [(1, D(2008, 1, 1), None, "840 ", "USDX", 1), (2, D(2008, 1, 1), None, "036", "aud", 2),
            (3, D(2008, 1, 1), None, None, None, 3)]
    feed = spark.createDataFrame(rows, "currency_rk long, data_actual_date date, data_actual_end_date date, "
                                       "currency_code string, code_iso_char string, feed_seq long")
    loads.load_feed(wh, RunLog(wh), schemas.CURRENCIES, feed)
    got = sorted((r["currency_rk"], r["currency_code"], r["code_iso_char"]) for r in wh.read(schemas.CURRENCIES).collect())
    assert got == [(1, "840", "USD"), (2, "036", "aud"), (3, None, None)]


def test_replace_days_empties_a_day_and_keeps_others(spark):
    wh = Warehouse.fresh(spark, "days")

    def rows(*days):
        return spark.createDataFrame([(d, 1, Decimal(1), Decimal(1)) for d in days], schemas.BALANCE_MART_SCHEMA)

    wh.replace_days(schemas.BALANCE_MART, rows(D(2018, 1, 1), D(2018, 1, 2), D(2018, 1, 3)), D(2018, 1, 1), D(2018, 1, 3))
    wh.replace_days(schemas.BALANCE_MART, rows(D(2018, 1, 2)), D(2018, 1, 1), D(2018, 1, 2))
    days = sorted(r["on_date"] for r in wh.read(schemas.BALANCE_MART).collect())
    assert days == [D(2018, 1, 2), D(2018, 1, 3)]


def test_report_csv_round_trip_keeps_values_nulls_and_spaces(spark, tmp_path):
    rows = [(D(2018, 1, 1), D(2018, 1, 31), None, " 301 ", "П", *([Decimal("0")] * 3),
             *([None] * 9))]
    df = spark.createDataFrame(rows, schemas.F101_SCHEMA)
    path = str(tmp_path / "report")
    write_csv(df, path, single_file=True)
    back = read_csv_by_header(spark, path, schemas.F101_SCHEMA).collect()
    assert back == df.collect()


def test_import_appends_by_name_every_run(spark):
    wh = Warehouse.fresh(spark, "import")
    log = RunLog(wh)
    inputs = example.Inputs(spark)
    from ledgerlens.plans import marts as jobs
    jobs.backfill(wh, log, inputs, D(2018, 1, 1), D(2018, 1, 31), D(2017, 12, 31))
    report.f101_job(wh, log, inputs, D(2018, 2, 1))
    path = f"{wh.root}/exports/f101"
    report.export_f101(wh, path)
    # The copy file lacks one column and has an extra one.
    edited = read_csv_by_header(spark, path, schemas.F101_SCHEMA).drop("turn_cre_val").withColumn("note", F.lit("x"))
    write_csv(edited, f"{wh.root}/exports/edited", single_file=True)
    report.import_f101(wh, log, f"{wh.root}/exports/edited")
    report.import_f101(wh, log, f"{wh.root}/exports/edited")
    copy = wh.read(schemas.F101_COPY)
    assert copy.count() == 8
    assert copy.where(F.col("turn_cre_val").isNotNull()).count() == 0
    assert report.report_diff(copy, wh.read(schemas.F101)).count() == 0


class _FeedsWithOneBroken:
    """The test folder's feeds, with a NULL-key line added to one of them."""

    def __init__(self, spark, folder, broken):
        self.feeds = FeedTables(spark, folder)
        self.broken = broken

    def feed(self, table):
        feed = self.feeds.feed(table)
        if table != self.broken:
            return feed
        bad = feed.limit(1).withColumn("account_rk", F.lit(None).cast("long"))
        return feed.unionByName(bad)


def test_detail_layer_load_stops_at_the_first_rejected_feed(spark, small_dir):
    wh = Warehouse.fresh(spark, "layer")
    log = RunLog(wh)
    broken = schemas.LOAD_ORDER[2]
    results = loads.load_detail_layer(wh, log, _FeedsWithOneBroken(spark, small_dir, broken))
    assert [(t, s) for t, s, _ in results] == [(schemas.LOAD_ORDER[0], "success"),
                                               (schemas.LOAD_ORDER[1], "success"), (broken, "error")]
    assert loads.failed(results)
    for table in schemas.LOAD_ORDER[:2]:
        assert wh.read(table).count() > 0
    for table in schemas.LOAD_ORDER[2:]:
        assert wh.read(table).count() == 0
    logged = sorted((r["table_name"], r["status"]) for r in log.runs().collect())
    assert logged == sorted([(schemas.LOAD_ORDER[0], "success"), (schemas.LOAD_ORDER[1], "success"),
                             (broken, "error")])
