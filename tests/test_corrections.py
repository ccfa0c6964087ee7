"""Late postings and corrected balances in built marts, safe posting refreshes, and streams that stop."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import example
from ledgerlens import schemas
from ledgerlens.plans import closing, incremental, loads, marts
from ledgerlens.runlog import RunLog
from ledgerlens.sources.warehouse import Warehouse

D, OPEN, JAN1, END = dt.date, schemas.OPENING_DAY, dt.date(2018, 1, 1), dt.date(2018, 1, 20)
# A late line between accounts 1 and 3; account 3 closes on 2018-01-15 and opens again on 2018-01-18.
LATE = [(D(2018, 1, 9), 1, 3, Decimal(11), Decimal(7))]


def accounts(spark):
    gap = [(D(2018, 1, 1), D(2018, 1, 15), 3, "30114840000000000003", example.A, 35, "840"),
           (D(2018, 1, 18), example.OPEN, 3, "30114840000000000003", example.A, 35, "840")]
    return example.accounts(spark).where("account_rk != 3").unionByName(spark.createDataFrame(gap, schemas.ACCOUNT_SCHEMA))


def both(wh):
    return [sorted(map(tuple, wh.read(t).collect())) for t in (schemas.TURNOVER, schemas.BALANCE_MART)]


@pytest.fixture
def rebalanced(spark, monkeypatch):
    """The columns by which rows were rebalanced, in order."""
    frame, seen = type(spark.range(1)), []
    hint = frame.hint

    def noted(self, name, *columns):
        seen.append(columns)
        return hint(self, name, *columns)

    monkeypatch.setattr(frame, "hint", noted)
    return seen


def test_marts_are_built_without_a_shuffle_for_the_write(spark, rebalanced):
    wh = Warehouse.fresh(spark, "in-place")
    inputs = example.Inputs(spark, accounts=accounts(spark))
    marts.turnover_job(wh, RunLog(wh), inputs, JAN1, END)
    marts.balance_job(wh, RunLog(wh), inputs, JAN1, END)
    assert rebalanced == []


def feed(spark, *days):
    rows = [(day, 1, 2, Decimal(1), Decimal(1), day) for day in days]
    return spark.createDataFrame(rows, schemas.FEEDS[schemas.POSTINGS].feed_schema)


def test_failed_refresh_leaves_the_old_postings(spark, monkeypatch):
    wh = Warehouse.fresh(spark, "refresh")
    log = RunLog(wh)
    loads.load_feed(wh, log, schemas.POSTINGS, feed(spark, JAN1))
    broken = feed(spark, JAN1, END)
    with monkeypatch.context() as patch:
        patch.setattr(loads, "record_deliveries", lambda *a: 1 / 0)  # after the new files, before they are published
        with pytest.raises(ZeroDivisionError):
            loads.load_feed(wh, log, schemas.POSTINGS, broken)
    assert wh.read(schemas.POSTINGS).count() == 1
    loads.load_feed(wh, log, schemas.POSTINGS, broken)
    assert wh.read(schemas.POSTINGS).count() == 2 and len(wh.superseded(schemas.POSTINGS)) == 2


def test_full_refresh_counts_its_delivery_files_as_loaded(spark):
    wh = Warehouse.fresh(spark, "mixed")
    log = RunLog(wh)
    loads.load_feed(wh, log, schemas.POSTINGS, feed(spark, JAN1, END))
    assert incremental.load_deliveries(wh, log, feed(spark, JAN1, D(2018, 1, 5), END)) == 1
    assert wh.read(schemas.POSTINGS).count() == 3


def test_incremental_load_stopped_between_write_and_record(spark, monkeypatch):
    wh = Warehouse.fresh(spark, "stopped")
    log, lines = RunLog(wh), feed(spark, JAN1, D(2018, 1, 2), D(2018, 1, 2), END)
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "record_deliveries", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.load_deliveries(wh, log, lines, files_per_job=2)
    assert wh.read(schemas.POSTINGS).count() == 3
    incremental.load_deliveries(wh, log, lines, files_per_job=2)
    assert wh.read(schemas.POSTINGS).count() == 4


def test_days_closed_one_by_one_together_or_after_a_stop_are_equal(spark, monkeypatch):
    first, last = D(2018, 1, 13), D(2018, 1, 18)  # account 3 is not valid on the 16th and 17th
    lines = spark.createDataFrame(
        [(day, 1, 3, Decimal(n), Decimal(2 * n), delivered) for n, (day, delivered) in enumerate([
            (first, D(2018, 1, 14)), (first, D(2018, 1, 16)), (D(2018, 1, 14), D(2018, 1, 19)), (D(2018, 1, 15), D(2018, 1, 15)),
            (last, D(2018, 1, 19)), (D(2018, 1, 14), D(2018, 1, 17))], 1)], schemas.FEEDS[schemas.POSTINGS].feed_schema)

    def closes(together, stop=False):
        wh = Warehouse.fresh(spark, "closes")
        wh.overwrite(schemas.ACCOUNTS, accounts(spark))
        wh.overwrite(schemas.RATES, example.rates(spark))
        wh.overwrite(schemas.BALANCES, example.balances(spark).withColumn("on_date", F.lit(D(2018, 1, 12))))
        if stop:
            with monkeypatch.context() as patch:
                patch.setattr(closing, "balances_by_side", lambda *a: 1 / 0)  # postings and marts are stored, the close is not
                with pytest.raises(ZeroDivisionError):
                    closing.close_days(wh, RunLog(wh), lines, first, last, 2)
            closing.close_days(wh, RunLog(wh), lines, first, D(2018, 1, 15), 2)
        closing.close_days(wh, RunLog(wh), lines, first, last, together)
        done = RunLog(wh).runs().where(F.col("table_name") == schemas.DAY_CLOSES).groupBy("status").count().collect()
        assert dict(done) == ({"success": 6, "error": 2} if stop else {"success": 6})
        return sorted(map(tuple, wh.read(schemas.DAY_CLOSES).collect())), both(wh)

    assert closes(1) == closes(6) == closes(2, stop=True)
