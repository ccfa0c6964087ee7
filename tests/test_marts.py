"""The marts and Form 101 on the hand-checked example."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

import example
from ledgerlens import schemas
from ledgerlens.plans import marts as jobs
from ledgerlens.plans import report
from ledgerlens.runlog import RunLog
from ledgerlens.sources.warehouse import Warehouse

JAN1, JAN31, OPEN = dt.date(2018, 1, 1), dt.date(2018, 1, 31), dt.date(2017, 12, 31)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def built(spark):
    wh = Warehouse.fresh(spark, "example")
    log = RunLog(wh)
    inputs = example.Inputs(spark)
    jobs.backfill(wh, log, inputs, JAN1, JAN31, OPEN)
    report.f101_job(wh, log, inputs, dt.date(2018, 2, 1))
    return wh, log


def test_turnover(built):
    wh, _ = built
    got = _rows(wh.read(schemas.TURNOVER), "on_date", "account_rk", "credit_amount", "credit_amount_rub",
                "debet_amount", "debet_amount_rub")
    d9, d10 = dt.date(2018, 1, 9), dt.date(2018, 1, 10)
    expected = [(d9, 1, 120, 120, 200, 200), (d9, 2, 200, 200, 0, 0), (d9, 3, 0, 0, 2, 120),
                (d10, 2, 0, 0, 60, 60), (d10, 3, 1, 1, 0, 0)]
    assert got == [tuple(v if isinstance(v, dt.date) or i == 1 else Decimal(v) for i, v in enumerate(r))
                   for r in expected]


def test_balances(built):
    wh, _ = built
    bal = wh.read(schemas.BALANCE_MART)
    assert bal.count() == 5 + 4 * 31
    last = {r["account_rk"]: (r["balance_out"], r["balance_out_rub"])
            for r in bal.where(bal.on_date == JAN31).collect()}
    assert last == {1: (1080, 1080), 2: (640, 640), 3: (11, 129), 4: (70, 70)}
    # The unknown account keeps only its opening row.
    assert _rows(bal.where(bal.account_rk == 9), "on_date") == [(OPEN,)]


def test_opening_not_converted_before_the_account_opens(built):
    wh, _ = built
    bal = wh.read(schemas.BALANCE_MART)
    assert _rows(bal.where((bal.account_rk == 3) & (bal.on_date == OPEN)), "balance_out_rub") == [(10,)]


def test_f101(built):
    wh, _ = built
    rows = {(r["chapter"], r["ledger_account"], r["characteristic"]): tuple(r[m] for m in schemas.F101_MEASURES)
            for r in wh.read(schemas.F101).collect()}
    A, P = schemas.ACTIVE, schemas.PASSIVE
    assert rows == {
        (A, "30102", A): (1000, 0, 1000, 200, 0, 200, 120, 0, 120, 1080, 0, 1080),
        (A, "30111", P): (500, 0, 500, 60, 0, 60, 200, 0, 200, 640, 0, 640),
        (A, "30114", A): (0, 10, 10, 0, 120, 120, 0, 1, 1, 0, 129, 129),
        (None, "30126", P): (70, 0, 70, None, 0, 0, None, 0, 0, 70, 0, 70),
    }


def test_runs_are_logged(built):
    _, log = built
    runs = {(r["table_name"], r["status"], r["rows_loaded"]) for r in log.runs().collect()}
    assert (schemas.TURNOVER, "success", 5) in runs
    assert (schemas.BALANCE_MART, "success", 124) in runs
    assert (schemas.F101, "success", 4) in runs


def test_rerun_is_idempotent(spark, built):
    wh, log = built
    before = sorted(wh.read(schemas.BALANCE_MART).collect())
    jobs.turnover_job(wh, log, example.Inputs(spark), JAN1, JAN31)
    jobs.balance_job(wh, log, example.Inputs(spark), JAN1, JAN31)
    assert sorted(wh.read(schemas.BALANCE_MART).collect()) == before


def test_range_equals_day_by_day(spark):
    """One job over the range gives the same mart as one job per day in order."""
    inputs = example.Inputs(spark)
    end = dt.date(2018, 1, 12)
    whole, daily = Warehouse.fresh(spark, "whole"), Warehouse.fresh(spark, "daily")
    jobs.backfill(whole, RunLog(whole), inputs, JAN1, end, OPEN)
    log = RunLog(daily)
    jobs.opening_job(daily, log, inputs, OPEN)
    for i in range((end - JAN1).days + 1):
        day = JAN1 + dt.timedelta(days=i)
        jobs.turnover_job(daily, log, inputs, day, day)
        jobs.balance_job(daily, log, inputs, day, day)
    for table in (schemas.TURNOVER, schemas.BALANCE_MART):
        assert sorted(whole.read(table).collect()) == sorted(daily.read(table).collect())
