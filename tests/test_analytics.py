"""Analyses on small invented rows whose results can be checked by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import example
from ledgerlens import schemas
from ledgerlens.plans import analytics
from ledgerlens.schemas import ACTIVE

d = dt.date.fromisoformat


def _version(start, end, key, number="30102810000000000001"):
    return d(start), d(end), key, number, ACTIVE, 34, "643"


def test_valid_days_count_every_day_once(spark):
    versions = [
        ("2018-01-01", "2018-02-10", 1), ("2018-02-05", "2018-02-07", 1), ("2018-02-10", "2018-02-12", 1),  # overlapping
        ("2018-02-01", "2018-02-03", 2), ("2018-02-04", "2018-02-04", 2), ("2018-02-28", "9999-12-31", 2),  # adjacent, gap
        ("2018-02-20", "2018-02-20", 3), ("2018-02-20", "2018-02-20", 3),  # repeated
        ("2018-02-20", "2018-02-15", 4),  # ends before it starts
        ("2018-03-01", "2018-03-31", 5),  # outside
    ]
    accounts = example.accounts(spark, [_version(*v) for v in versions])
    got = {r.account_rk: (r.versions, r.valid_days)
           for r in analytics.accounts_active(accounts, d("2018-02-01"), d("2018-02-28")).collect()}
    assert got == {1: (3, 12), 2: (3, 5), 3: (2, 1), 4: (1, 0)}


def test_flow_matrix_equals_a_plain_count(spark):
    accounts = example.accounts(spark, [
        _version("2018-01-01", "2018-01-10", 1), _version("2018-01-11", "2050-12-31", 1, "40702810000000000001"),
        _version("2018-01-01", "2050-12-31", 2, "30111810000000000002"), _version("2018-01-01", "2050-12-31", 3)])
    # Account 1 is debited most of the time; account 9 is in no version.
    legs = [(f"2018-01-{5 + n % 10:02}", 2 + n % 2, 1, None if n % 7 == 0 else n) for n in range(60)]
    legs += [("2018-02-01", 9, 1, 5), ("2018-02-01", 1, 9, 6), ("2018-02-02", 1, 1, None)]
    postings = example.postings(spark, [(d(day), cre, deb, Decimal(1), None if x is None else Decimal(x)) for day, cre, deb, x in legs])

    def ledger(key, day):
        return {1: "30102" if day < "2018-01-11" else "40702", 2: "30111", 3: "30102"}.get(key)

    count, total = Counter(), Counter()
    for day, cre, deb, amount in legs:
        key = d(day[:8] + "01"), ledger(deb, day), ledger(cre, day)
        count[key] += 1
        total[key] += amount or 0
    rows = analytics.ledger_flow_matrix(postings, accounts, schemas.RANGE_START, schemas.RANGE_END).collect()
    assert {(r.month, r.debit_ledger, r.credit_ledger): (r.postings, r.debit_total) for r in rows} == {
        key: (n, total[key]) for key, n in count.items()}
    assert len(rows) == len(count)


def test_heavy_accounts_have_their_share_of_all_legs(spark):
    rows = [(d("2018-01-05"), 100 + n, 1, Decimal(1), Decimal(1)) for n in range(98)]
    rows += [(d("2018-01-06"), 2, 2, Decimal(1), Decimal(1))] * 2 + [(d("2018-03-01"), 3, 4, None, None)]
    got = {(str(r.month), r.account_rk): r.leg_share for r in analytics.heavy_accounts(
        example.postings(spark, rows), schemas.RANGE_START, schemas.RANGE_END).collect()}
    assert got == {("2018-01-01", 1): 0.49, ("2018-01-01", 2): 0.02, ("2018-03-01", 3): 0.5, ("2018-03-01", 4): 0.5}
