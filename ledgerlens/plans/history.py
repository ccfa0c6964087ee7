"""Balances and turnover over time: value intervals, statements entry by entry, and turnover as it was known."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.columns import date_lit, side_sign, to_roubles, zero
from ledgerlens.operators import marts
from ledgerlens.operators.temporal import join_rate_on_start, join_version_on_day
from ledgerlens.plans.analytics import MartFrames
from ledgerlens.schemas import MONEY
from ledgerlens.sources.feeds import read_feed
from ledgerlens.sources.warehouse import Warehouse, small_scans


def balances_on(intervals: DataFrame, days: list[dt.date]) -> DataFrame:
    """The balance mart's rows of some days, looked up in value intervals."""
    wanted = F.filter(F.array(*[date_lit(d) for d in days]), lambda d: d.between(F.col("from_date"), F.col("to_date")))
    return intervals.select(F.explode(wanted).alias("on_date"), "account_rk", *marts.BALANCES)


def turnover_as_known(lines: DataFrame, accounts: DataFrame, rates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The turnover mart on two time axes: business day, and the days on which a state was the latest known.

    ``lines`` are postings with ``feed_date``, the day each became known.  Every
    delivery that touches a (day, account) starts a new state with the running
    totals; the state before it ends the day before.
    """
    legs = marts.posting_legs(lines, start, end, "feed_date").groupBy("on_date", "account_rk", "feed_date").agg(
        *[F.coalesce(F.sum(side), zero()).alias(side) for side in ("credit", "debit")])
    states = Window.partitionBy("on_date", "account_rk").orderBy("feed_date")
    upto = states.rowsBetween(Window.unboundedPreceding, 0)
    known = legs.select(
        "on_date", "account_rk", F.col("feed_date").alias("known_from"),
        F.date_sub(F.lead("feed_date").over(states), 1).alias("known_to"),
        F.sum("credit").over(upto).cast(MONEY).alias("credit_amount"),
        F.sum("debit").over(upto).cast(MONEY).alias("debet_amount"))
    with_currency = join_version_on_day(known, accounts, "account_rk", "on_date", ["currency_rk"])
    rated = join_rate_on_start(with_currency, rates, "currency_rk", "on_date")
    return rated.withColumns({f"{a}_rub": to_roubles(a, "rate") for a in ("credit_amount", "debet_amount")}).select(
        *schemas.TURNOVER_KNOWN_SCHEMA.fieldNames())


def turnover_known_on(known: DataFrame, day: dt.date) -> DataFrame:
    """The turnover mart as it was known on ``day``."""
    current = (F.col("known_from") <= date_lit(day)) & (F.col("known_to").isNull() | (F.col("known_to") >= date_lit(day)))
    return known.where(current).select(*marts.TURNOVER_COLUMNS)


def posting_statements(lines: DataFrame, accounts: DataFrame, intervals: DataFrame,
                       start: dt.date, end: dt.date) -> DataFrame:
    """Every account's entries of ``[start, end]`` in order, each with the balance after it.

    A line gives a debit entry and a credit entry.  Entries of a day are ordered
    by delivery, counter-account, side (debits first) and amount.  The balance is
    NULL where the account has no valid version.

    ``intervals`` are those of ``marts.balance_intervals``: one starts on every
    day on which a valid account has entries.  The balance after an entry is the
    day's closing balance less what the later entries bring, so the entries are
    shuffled once, by account and day.
    """
    entry = [F.struct(F.col(f"{own}_account_rk").alias("account_rk"), F.col(f"{other}_account_rk").alias("counter_account_rk"),
                      F.lit(debit).alias("_debit"), F.col(f"{own}_amount").alias("amount"))
             for own, other, debit in (("debet", "credit", True), ("credit", "debet", False))]
    entries = (lines.where(F.col("oper_date").between(date_lit(start), date_lit(end)))
               .select(F.col("oper_date").alias("on_date"), "feed_date", F.inline(F.array(*entry)))
               .repartition("account_rk", "on_date"))  # before more columns are derived
    amount = F.coalesce("amount", zero())
    effect = F.when(F.col("_debit"), amount).otherwise(-amount).cast(MONEY)
    day = Window.partitionBy("account_rk", "on_date")
    order = day.orderBy("feed_date", "counter_account_rk", F.desc("_debit"), F.asc_nulls_first("amount"))
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = entries.select("*", F.row_number().over(order).cast("long").alias("line_no"),
                              F.sum(effect).over(upto).cast(MONEY).alias("_moved"), F.sum(effect).over(day).cast(MONEY).alias("_total"))
    sign = side_sign().cast("decimal(1,0)")  # the narrow type keeps all decimals in products
    closing = join_version_on_day(intervals.withColumnRenamed("from_date", "on_date"), accounts, "account_rk", "on_date",
                                  ["char_type"]).select("account_rk", "on_date", "balance_out", sign.alias("_side"))
    to_come = F.col("_total") - F.col("_moved")
    return numbered.join(closing, ["account_rk", "on_date"], "left").select(
        "account_rk", "on_date", "line_no", "counter_account_rk", F.when(F.col("_debit"), "debit").otherwise("credit").alias("side"), "amount",
        (F.col("balance_out") - F.col("_side") * to_come).cast(MONEY).alias("balance_after"))


# ------------------------------------------------------------------ queries

def q_balance_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Store the daily balances as intervals of unchanged value."""
    wh = Warehouse.fresh(spark)
    intervals = marts.merge_equal_intervals(MartFrames(spark, folder).intervals())
    with small_scans(spark):
        wh.overwrite(schemas.BALANCE_INTERVALS, intervals)
    return wh.read(schemas.BALANCE_INTERVALS)


def q_turnover_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Store the turnover mart with the days on which each of its states was known."""
    wh, m = Warehouse.fresh(spark), MartFrames(spark, folder)
    wh.overwrite(schemas.TURNOVER_KNOWN, turnover_as_known(
        read_feed(spark, folder, "posting_feed"), m.accounts(), m.feeds.rates(), m.start, m.end))
    return wh.read(schemas.TURNOVER_KNOWN)


def q_posting_statements(spark: SparkSession, folder: str) -> DataFrame:
    m = MartFrames(spark, folder)
    return posting_statements(read_feed(spark, folder, "posting_feed"), m.accounts(), m.intervals(), m.start, m.end)
