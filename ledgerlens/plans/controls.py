"""Accounting controls: double entry, revaluation of foreign balances, and the bank's own balances against the mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.columns import date_lit, is_local_currency, money_sum, to_roubles, zero
from ledgerlens.operators.temporal import covers, join_rate_on_start, join_version_on_day
from ledgerlens.plans.analytics import MartFrames
from ledgerlens.plans.history import balances_on
from ledgerlens.schemas import MONEY, WIDE

MONTH_ENDS = [dt.date(2018, 1, 31), dt.date(2018, 2, 28), dt.date(2018, 3, 31)]


def double_entry_check(postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Debits against credits per business day and pair of currencies.

    With equal currencies any difference is a posting error; otherwise it comes
    from the exchange between them.  Lines are combined before each of the two
    account joins, so a hot account costs one row per day and counterpart.
    """
    unequal = (~F.col("debet_amount").eqNullSafe(F.col("credit_amount"))).cast("long")
    pairs = postings.groupBy(F.col("oper_date").alias("on_date"), "debet_account_rk", "credit_account_rk").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(unequal).alias("unequal_lines"),
        F.sum("debet_amount").alias("debit"), F.sum("credit_amount").alias("credit"))
    sums = [F.sum(c).alias(c) for c in ("lines", "unequal_lines", "debit", "credit")]
    for side, others in (("credit", ["debet_account_rk"]), ("debet", ["credit_currency_rk"])):
        key = f"{side}_account_rk"
        versions = accounts.select(F.col("account_rk").alias(key), F.col("currency_rk").alias(f"{side}_currency_rk"),
                                   "data_actual_date", "data_actual_end_date")
        pairs = join_version_on_day(pairs, versions, key, "on_date", [f"{side}_currency_rk"]).groupBy(
            "on_date", f"{side}_currency_rk", *others).agg(*sums)
    rated = join_rate_on_start(pairs, rates, "debet_currency_rk", "on_date", "debit_rate")
    rated = join_rate_on_start(rated, rates, "credit_currency_rk", "on_date", "credit_rate")
    roubles = rated.select(
        F.col("on_date").alias("oper_date"), "debet_currency_rk", "credit_currency_rk", "lines", "unequal_lines",
        *[to_roubles(F.coalesce(a, zero(WIDE)), r).alias(n)
          for a, r, n in (("debit", "debit_rate", "debet_rub"), ("credit", "credit_rate", "credit_rub"))])
    return roubles.withColumn("difference", F.col("debet_rub") - F.col("credit_rub")).select(
        "oper_date", "debet_currency_rk", "credit_currency_rk", "lines", "unequal_lines",
        *[F.col(c).cast(WIDE).alias(c) for c in ("debet_rub", "credit_rub", "difference")])


def covering_rates(rates: DataFrame, days: list[dt.date]) -> DataFrame:
    """Per currency and day, the rate with the latest start whose validity covers the day."""
    on_days = F.explode(F.filter(F.array(*[date_lit(d) for d in days]), lambda d: covers(d, open_ended=True)))
    return rates.select("currency_rk", "data_actual_date", "reduced_cource", on_days.alias("on_date")).groupBy(
        "currency_rk", "on_date").agg(F.max_by("reduced_cource", "data_actual_date").alias("rate"))


def currency_revaluation(intervals: DataFrame, accounts: DataFrame, rates: DataFrame, days: list[dt.date]) -> DataFrame:
    """Foreign balances at the rate valid on each of ``days``, beside the rouble balances of the mart.

    The mart's rouble balances accumulate roubles at the rates of the posting
    days; ``revaluation`` is what they are off.  It is NULL without a rate.
    """
    rows = join_version_on_day(balances_on(intervals, days), accounts, "account_rk", "on_date",
                               ["currency_rk", "currency_code", "char_type"], how="inner")
    valued = rows.where(~is_local_currency()).join(covering_rates(rates, days), ["currency_rk", "on_date"], "left")
    product = (F.col("balance_out") * F.col("rate")).cast(MONEY)
    return valued.groupBy("on_date", "currency_rk", F.col("char_type").alias("characteristic")).agg(
        money_sum("balance_out").alias("balance"), money_sum("balance_out_rub").alias("book_rub"),
        money_sum(product).alias("revalued_rub"),
        money_sum((product - F.col("balance_out_rub")).cast(MONEY)).alias("revaluation"))


def snapshot_reconciliation(delivered: DataFrame, intervals: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Delivered balances of ``[start, end]`` that disagree with the computed ones, both in account currency.

    NULL disagrees with any value; ``computed`` is NULL too where the mart has no row.
    """
    snapshots = delivered.where(F.col("on_date").between(date_lit(start), date_lit(end))).select(
        "on_date", "account_rk", F.col("balance_out").alias("delivered"))
    computed = intervals.select(F.col("account_rk").alias("_account"), "from_date", "to_date",
                                F.col("balance_out").alias("computed"))
    same = (F.col("account_rk") == F.col("_account")) & F.col("on_date").between(F.col("from_date"), F.col("to_date"))
    return snapshots.join(computed, same, "left").where(~F.col("delivered").eqNullSafe(F.col("computed"))).select(
        "on_date", "account_rk", "delivered", "computed",
        (F.col("delivered") - F.col("computed")).cast(WIDE).alias("difference"))


# ------------------------------------------------------------------ queries

def q_double_entry_check(spark: SparkSession, folder: str) -> DataFrame:
    m = MartFrames(spark, folder)
    return double_entry_check(m.feeds.postings(), m.accounts(), m.feeds.rates())


def q_currency_revaluation(spark: SparkSession, folder: str) -> DataFrame:
    m = MartFrames(spark, folder)
    return currency_revaluation(m.intervals(), m.accounts(), m.feeds.rates(), MONTH_ENDS)


def q_snapshot_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    m = MartFrames(spark, folder)
    return snapshot_reconciliation(m.feeds.balances(), m.intervals(), schemas.RANGE_START, schemas.RANGE_END)
