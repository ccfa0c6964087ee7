"""A small hand-checked bank, made up for the tests.

Four accounts (two rouble, one dollar, one passive rouble account whose
ledger account is missing from the chart), an opening snapshot that also
names an unknown account 9, two dollar rates and three postings.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from ledgerlens import schemas

A, P = schemas.ACTIVE, schemas.PASSIVE
D = dt.date
OPEN = D(2050, 12, 31)


def accounts(spark: SparkSession, rows=None):
    rows = rows or [
        (D(2017, 12, 1), OPEN, 1, "30102810000000000001", A, 34, "643"),
        (D(2017, 12, 1), OPEN, 2, "30111810000000000002", P, 34, "810"),
        (D(2018, 1, 1), D(2018, 1, 31), 3, "30114840000000000003", A, 35, "840"),
        (D(2017, 12, 1), OPEN, 4, "30126810000000000004", P, 34, "810"),
    ]
    return spark.createDataFrame(rows, schemas.ACCOUNT_SCHEMA)


def rates(spark: SparkSession):
    rows = [(D(2017, 12, 31), D(2018, 1, 8), 35, Decimal("50"), "840"),
            (D(2018, 1, 9), D(2018, 1, 10), 35, Decimal("60"), "840")]
    return spark.createDataFrame(rows, schemas.RATE_SCHEMA)


def balances(spark: SparkSession):
    day = D(2017, 12, 31)
    rows = [(day, 1, 34, Decimal(1000)), (day, 2, 34, Decimal(500)), (day, 3, 35, Decimal(10)),
            (day, 4, 34, Decimal(70)), (day, 9, 34, Decimal(5))]
    return spark.createDataFrame(rows, schemas.BALANCE_SCHEMA)


def postings(spark: SparkSession, rows=None):
    rows = rows or [(D(2018, 1, 9), 2, 1, Decimal(200), Decimal(200)),
                    (D(2018, 1, 9), 1, 3, Decimal(120), Decimal(2)),
                    (D(2018, 1, 10), 3, 2, Decimal(1), Decimal(60))]
    return spark.createDataFrame(rows, schemas.POSTING_SCHEMA)


def ledger(spark: SparkSession):
    rows = [(A, "Балансовые", 1, "Раздел", None, int(str(n)[:3]), "Счета", n, f"Счёт {n}", A, D(2008, 1, 1), None)
            for n in (30102, 30111, 30114)]
    return spark.createDataFrame(rows, schemas.LEDGER_SCHEMA)


class Inputs:
    """Detail tables for the mart jobs, overridable per test."""

    def __init__(self, spark: SparkSession, **tables):
        self.spark = spark
        self.tables = tables

    def _get(self, name, default):
        return self.tables.get(name) or default(self.spark)

    def postings(self):
        return self._get("postings", postings)

    def accounts(self):
        return self._get("accounts", accounts)

    def rates(self):
        return self._get("rates", rates)

    def balances(self):
        return self._get("balances", balances)

    def ledger(self):
        return self._get("ledger", ledger)
