"""One test per business rule of the marts and the loads."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

import example
from ledgerlens import schemas
from ledgerlens.functions.columns import reporting_period
from ledgerlens.operators import marts
from ledgerlens.operators.merge import last_and_first_per_key, last_row_per_key
from ledgerlens.operators.temporal import OverlappingVersionsError, require_no_overlaps
from ledgerlens.plans import marts as jobs
from ledgerlens.runlog import RunLog
from ledgerlens.sources.warehouse import Warehouse

D = dt.date
JAN1, JAN31 = D(2018, 1, 1), D(2018, 1, 31)
A, P = schemas.ACTIVE, schemas.PASSIVE


def _turnover(spark, **tables):
    i = example.Inputs(spark, **tables)
    return {(r["on_date"], r["account_rk"]): r for r in
            marts.account_turnover(i.postings(), i.accounts(), i.rates(), JAN1, JAN31).collect()}


def _balances(spark, accounts, postings):
    i = example.Inputs(spark, accounts=accounts, postings=postings)
    turnover = marts.account_turnover(i.postings(), i.accounts(), i.rates(), JAN1, JAN31)
    opening = marts.opening_balances(i.balances(), i.accounts(), i.rates(), D(2017, 12, 31))
    rows = marts.roll_balances(i.accounts(), turnover, opening, JAN1, JAN31).collect()
    return {(r["on_date"], r["account_rk"]): (r["balance_out"], r["balance_out_rub"]) for r in rows}


def test_rate_applies_only_on_its_start_day(spark):
    # Rate 60 starts on 9 January and covers the 10th, but only the 9th converts.
    t = _turnover(spark)
    assert t[(D(2018, 1, 9), 3)]["debet_amount_rub"] == 120
    assert t[(D(2018, 1, 10), 3)]["credit_amount_rub"] == 1


def test_latin_letter_never_moves_the_balance(spark):
    acc = example.accounts(spark, [(D(2017, 12, 1), D(2050, 12, 31), 1, "30102810000000000001", "A", 34, "643")])
    b = _balances(spark, acc, example.postings(spark, [(D(2018, 1, 9), 7, 1, Decimal(5), Decimal(5))]))
    assert b[(JAN31, 1)] == (1000, 1000)


def test_balance_restarts_after_a_gap(spark):
    acc = example.accounts(spark, [
        (D(2017, 12, 1), D(2018, 1, 10), 1, "30102810000000000001", A, 34, "643"),
        (D(2018, 1, 20), D(2050, 12, 31), 1, "30102810000000000001", A, 34, "643")])
    b = _balances(spark, acc, example.postings(spark, [(D(2018, 1, 20), 7, 1, Decimal(5), Decimal(5))]))
    assert b[(D(2018, 1, 10), 1)] == (1000, 1000)
    assert (D(2018, 1, 15), 1) not in b
    assert b[(D(2018, 1, 20), 1)] == (5, 5)


def test_side_change_between_adjacent_versions_carries_the_balance(spark):
    acc = example.accounts(spark, [
        (D(2017, 12, 1), D(2018, 1, 15), 1, "30102810000000000001", A, 34, "643"),
        (D(2018, 1, 16), D(2050, 12, 31), 1, "30102810000000000001", P, 34, "643")])
    b = _balances(spark, acc, example.postings(spark, [(D(2018, 1, 20), 7, 1, Decimal(5), Decimal(5))]))
    assert b[(D(2018, 1, 16), 1)] == (1000, 1000)
    assert b[(D(2018, 1, 20), 1)] == (995, 995)


def test_account_opening_mid_range_starts_from_zero(spark):
    acc = example.accounts(spark, [(D(2018, 1, 10), D(2050, 12, 31), 1, "30102810000000000001", A, 34, "643")])
    b = _balances(spark, acc, example.postings(spark, [(D(2018, 1, 12), 7, 1, Decimal(5), Decimal(5))]))
    assert b[(D(2018, 1, 10), 1)] == (0, 0)
    assert b[(D(2018, 1, 12), 1)] == (5, 5)


def test_overlapping_versions_fail_the_mart(spark):
    acc = example.accounts(spark, [
        (D(2017, 12, 1), D(2018, 1, 20), 1, "30102810000000000001", A, 34, "643"),
        (D(2018, 1, 15), D(2050, 12, 31), 1, "30102810000000000001", A, 34, "643")])
    with pytest.raises(OverlappingVersionsError):
        require_no_overlaps(acc)
    wh = Warehouse.fresh(spark, "overlap")
    log = RunLog(wh)
    with pytest.raises(OverlappingVersionsError):
        jobs.turnover_job(wh, log, example.Inputs(spark, accounts=acc), JAN1, JAN31)
    assert [r["status"] for r in log.runs().collect()] == ["error"]


def test_decimal_sums_are_exact(spark):
    rows = [(D(2018, 1, 9), 1, 2, Decimal("0.1"), Decimal("0.1")), (D(2018, 1, 9), 1, 2, Decimal("0.2"), Decimal("0.2"))]
    t = _turnover(spark, postings=example.postings(spark, rows))
    assert t[(D(2018, 1, 9), 1)]["credit_amount"] == Decimal("0.3")


def test_identical_postings_both_count_and_same_account_on_both_legs(spark):
    rows = [(D(2018, 1, 9), 1, 1, Decimal(5), Decimal(7))] * 2
    t = _turnover(spark, postings=example.postings(spark, rows))
    assert (t[(D(2018, 1, 9), 1)]["credit_amount"], t[(D(2018, 1, 9), 1)]["debet_amount"]) == (10, 14)


def test_null_amount_side_counts_as_zero(spark):
    rows = [(D(2018, 1, 9), 1, 2, None, None)]
    t = _turnover(spark, postings=example.postings(spark, rows))
    assert t[(D(2018, 1, 9), 1)]["credit_amount"] == 0 and t[(D(2018, 1, 9), 2)]["debet_amount"] == 0


def test_mid_month_argument_gives_a_long_period():
    assert reporting_period(D(2018, 2, 15)) == (D(2018, 1, 1), D(2018, 2, 14), D(2017, 12, 31))
    assert reporting_period(D(2018, 1, 1)) == (D(2017, 12, 1), D(2017, 12, 31), D(2017, 11, 30))


def test_versions_counted_once_each_in_f101(spark):
    acc = example.accounts(spark, [
        (D(2017, 12, 1), D(2018, 1, 15), 1, "30102810000000000001", A, 34, "643"),
        (D(2018, 1, 16), D(2050, 12, 31), 1, "30102810000000000001", A, 34, "643")])
    i = example.Inputs(spark, accounts=acc)
    turnover = marts.account_turnover(i.postings(), acc, i.rates(), JAN1, JAN31)
    opening = marts.opening_balances(i.balances(), acc, i.rates(), D(2017, 12, 31))
    balances = opening.unionByName(marts.roll_balances(acc, turnover, opening, JAN1, JAN31))
    row = marts.f101_report(acc, i.ledger(), balances, turnover, D(2018, 2, 1)).collect()[0]
    assert row["balance_in_total"] == 2000


def test_last_line_wins_and_null_overwrites(spark):
    rows = [(D(2018, 1, 1), 1, 34, Decimal(1), 1), (D(2018, 1, 1), 1, None, None, 2)]
    batch = spark.createDataFrame(rows, "on_date date, account_rk long, currency_rk long, balance_out decimal(23,8), feed_seq long")
    out = last_row_per_key(batch, ["on_date", "account_rk"]).collect()
    assert [(r["currency_rk"], r["balance_out"]) for r in out] == [(None, None)]


def test_partial_update_keeps_first_values(spark):
    rows = [("А", "first", 1), ("Б", "second", 2)]
    batch = spark.createDataFrame([(1, *r) for r in rows], "k int, chapter string, section_name string, feed_seq long")
    out = last_and_first_per_key(batch, ["k"], ["chapter"]).collect()[0]
    assert (out["chapter"], out["section_name"]) == ("Б", "first")
