"""Analyses over the marts: period totals, rankings, statements and sketches.

Each analysis is a transform over mart rows and dimensions.  The query
functions feed them with marts computed lazily from a folder of feeds
(``MartFrames``), so Spark plans the analysis and the marts as one job.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.columns import (
    currency_class, date_lit, ledger_prefix, month_start, money_sum, zero,
)
from ledgerlens.operators import marts
from ledgerlens.operators.temporal import join_version_on_day, require_no_overlaps, versions_as_of, versions_overlapping
from ledgerlens.schemas import MONEY, WIDE
from ledgerlens.sources.feeds import FeedTables

FEB = (dt.date(2018, 2, 1), dt.date(2018, 2, 28))


class MartFrames:
    """Turnover and balance marts for a range, as lazy DataFrames over feeds.

    The first use of the account versions fails if any of them overlap,
    because such versions would double the sums.

    With ``account_rk``, the marts hold that account only, and the scan of the
    postings already leaves out those of other accounts.
    """

    def __init__(self, spark: SparkSession, folder: str, start: dt.date = schemas.RANGE_START,
                 end: dt.date = schemas.RANGE_END, opening_day: dt.date = schemas.OPENING_DAY,
                 account_rk: int | None = None):
        self.feeds = FeedTables(spark, folder)
        self.start, self.end, self.opening_day = start, end, opening_day
        self.account_rk = account_rk
        self._checked = False

    def _mine(self, rows: DataFrame, *keys: str) -> DataFrame:
        """The rows that name the chosen account in any of ``keys``; all rows if none was chosen."""
        if self.account_rk is None:
            return rows
        return rows.where(reduce(Column.__or__, (F.col(key) == F.lit(self.account_rk) for key in keys)))

    def accounts(self) -> DataFrame:
        accounts = self.feeds.accounts()
        if not self._checked:
            require_no_overlaps(accounts)
            self._checked = True
        return self._mine(accounts, "account_rk")

    def turnover(self) -> DataFrame:
        postings = self._mine(self.feeds.postings(), "credit_account_rk", "debet_account_rk")
        rows = marts.account_turnover(postings, self.accounts(), self.feeds.rates(), self.start, self.end)
        return self._mine(rows, "account_rk")

    def opening(self) -> DataFrame:
        balances = self._mine(self.feeds.balances(), "account_rk")
        return marts.opening_balances(balances, self.accounts(), self.feeds.rates(), self.opening_day)

    def balances(self) -> DataFrame:
        """Opening rows plus the rolled daily balances."""
        opening = self.opening()
        rolled = marts.roll_balances(self.accounts(), self.turnover(), opening, self.start, self.end)
        return opening.unionByName(rolled)

    def intervals(self) -> DataFrame:
        """The same balances as value intervals, the opening day included."""
        opening = self.opening()
        rolled = marts.balance_intervals(self.accounts(), self.turnover(), opening, self.start, self.end)
        day = F.col("on_date")
        return opening.select("account_rk", day.alias("from_date"), day.alias("to_date"), *marts.BALANCES).unionByName(rolled)


# ------------------------------------------------------------------ transforms

def period_turnover(turnover: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Rouble debit and credit turnover per account over ``[lo, hi]``, with its number of days."""
    return (turnover.where(F.col("on_date").between(date_lit(lo), date_lit(hi)))
            .groupBy("account_rk")
            .agg(money_sum("debet_amount_rub").alias("turn_deb"), money_sum("credit_amount_rub").alias("turn_cre"),
                 F.count(F.lit(1)).alias("days")))


def with_version(rows: DataFrame, accounts: DataFrame, how: str = "left") -> DataFrame:
    """Mart rows with the number, side and currency of the version valid on their day."""
    return join_version_on_day(rows, accounts, "account_rk", "on_date",
                               ["account_number", "char_type", "currency_code", "currency_rk"], how=how)


def daily_ledger_turnover(turnover: DataFrame, accounts: DataFrame) -> DataFrame:
    """Daily rouble turnover per ledger account and currency class."""
    rows = with_version(turnover.drop("currency_rk"), accounts)
    return (rows.groupBy("on_date", ledger_prefix().alias("ledger_account"),
                         currency_class().alias("currency_class"))
            .agg(F.count(F.lit(1)).alias("accounts"), money_sum("debet_amount_rub").alias("turn_deb"),
                 money_sum("credit_amount_rub").alias("turn_cre")))


def account_statement(balances: DataFrame, turnover: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Day-by-day statement from the mart rows of one account: opening, debit, credit, closing."""
    days = balances.where(F.col("on_date").between(date_lit(lo), date_lit(hi)))
    prev = balances.select(F.date_add("on_date", 1).alias("on_date"), F.col("balance_out").alias("opening"))
    moves = turnover.select("on_date", F.col("debet_amount").alias("debit"), F.col("credit_amount").alias("credit"))
    return (days.join(prev, "on_date", "left").join(moves, "on_date", "left")
            .select("on_date", F.col("opening").cast(MONEY).alias("opening"),
                    F.coalesce("debit", zero()).alias("debit"), F.coalesce("credit", zero()).alias("credit"),
                    F.col("balance_out").alias("closing"), F.col("balance_out_rub").alias("closing_rub")))


def top_accounts_by_turnover(turnover: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` accounts with the largest rouble turnover; ties to the smaller key.

    The rank filter lets Spark keep only the top ``k`` of every input
    partition before the shuffle by month.
    """
    monthly = (turnover.groupBy(month_start("on_date").alias("month"), "account_rk")
               .agg((F.sum("debet_amount_rub") + F.sum("credit_amount_rub")).cast(WIDE).alias("turnover")))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("turnover"), F.asc("account_rk")))
    return (monthly.withColumn("rank_no", rank).where(F.col("rank_no") <= k)
            .select("month", F.col("rank_no").cast("int"), "account_rk", "turnover"))


def monthly_turnover_by_currency(turnover: DataFrame, accounts: DataFrame) -> DataFrame:
    rows = with_version(turnover, accounts)
    return (rows.groupBy(month_start("on_date").alias("month"), "currency_code")
            .agg(money_sum("debet_amount").alias("debit"), money_sum("credit_amount").alias("credit"),
                 money_sum("debet_amount_rub").alias("debit_rub"), money_sum("credit_amount_rub").alias("credit_rub"),
                 F.countDistinct("account_rk").alias("accounts")))


def dormant_accounts(accounts: DataFrame, turnover: DataFrame, balances: DataFrame,
                     lo: dt.date, hi: dt.date) -> DataFrame:
    """Accounts valid in ``[lo, hi]`` without any turnover row then, with their closing balance."""
    valid = versions_overlapping(accounts, lo, hi).select("account_rk").distinct()
    active = turnover.where(F.col("on_date").between(date_lit(lo), date_lit(hi))).select("account_rk")
    closing = balances.where(F.col("on_date") == date_lit(hi)).select(
        "account_rk", F.col("balance_out").alias("closing"))
    return valid.join(active, "account_rk", "left_anti").join(closing, "account_rk", "left")


def negative_balances(balances: DataFrame, accounts: DataFrame, day: dt.date) -> DataFrame:
    rows = with_version(balances.where(F.col("on_date") == date_lit(day)), accounts, how="inner")
    return rows.where(F.col("balance_out") < 0).select(
        "account_rk", "char_type", "currency_code", "balance_out", "balance_out_rub")


def ledger_flow_matrix(postings: DataFrame, accounts: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Monthly postings between each pair of debit and credit ledger accounts.

    Postings are combined per (day, debit account, credit account), and again
    per credit ledger account before they meet the debit accounts.  A debit
    account that takes part in a large share of all postings then has one row
    per day and credit ledger account left, so its join needs no large task.
    """
    totals = [F.sum("postings").alias("postings"), F.sum("debit_total").alias("debit_total")]
    pairs = (postings.where(F.col("oper_date").between(date_lit(lo), date_lit(hi)))
             .groupBy(F.col("oper_date").alias("on_date"), "debet_account_rk", "credit_account_rk")
             .agg(F.count(F.lit(1)).alias("postings"), F.sum("debet_amount").alias("debit_total")))

    def with_ledger(rows: DataFrame, key: str) -> DataFrame:
        versions = accounts.withColumn("ledger", ledger_prefix()).withColumnRenamed("account_rk", key)
        return join_version_on_day(rows, versions, key, "on_date", ["ledger"])

    credited = (with_ledger(pairs, "credit_account_rk")
                .groupBy("on_date", "debet_account_rk", F.col("ledger").alias("credit_ledger")).agg(*totals))
    return (with_ledger(credited, "debet_account_rk")
            .groupBy(month_start("on_date").alias("month"), F.col("ledger").alias("debit_ledger"), "credit_ledger")
            .agg(F.sum("postings").cast("long").alias("postings"),
                 F.coalesce(F.sum("debit_total").cast(WIDE), zero(WIDE)).alias("debit_total")))


def all_legs(postings: DataFrame) -> DataFrame:
    """(oper_date, account_rk, amount) for both legs of every posting."""
    legs = F.array(F.struct(F.col("credit_account_rk").alias("account_rk"), F.col("credit_amount").alias("amount")),
                   F.struct(F.col("debet_account_rk").alias("account_rk"), F.col("debet_amount").alias("amount")))
    return postings.select("oper_date", F.inline(legs))


def approx_active_accounts(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per business day, a HyperLogLog++ estimate of the distinct accounts on either leg."""
    return all_legs(postings).groupBy("oper_date").agg(
        F.approx_count_distinct("account_rk", rsd).cast("long").alias("active_accounts"))


def approx_amount_quantiles(postings: DataFrame, lo: dt.date, hi: dt.date, accuracy: int = 10000) -> DataFrame:
    """Per month, sketched 50th, 90th and 99th percentiles of credit amounts."""
    q = F.percentile_approx("credit_amount", [0.5, 0.9, 0.99], accuracy)
    return (postings.where(F.col("oper_date").between(date_lit(lo), date_lit(hi)) & F.col("credit_amount").isNotNull())
            .groupBy(month_start("oper_date").alias("month")).agg(q.alias("q"))
            .select("month", *[F.col("q")[i].cast(MONEY).alias(n) for i, n in enumerate(("q50", "q90", "q99"))]))


def heavy_accounts(postings: DataFrame, lo: dt.date, hi: dt.date, share: float = 0.01) -> DataFrame:
    """Per month, the accounts on at least ``share`` of all posting legs, with their share.

    Leg counts are combined per input partition before the shuffle, so the
    exchange carries one row per (month, account) and partition.  The monthly
    totals are summed from the same counts.
    """
    legs = all_legs(postings.where(F.col("oper_date").between(date_lit(lo), date_lit(hi)))) \
        .select(month_start("oper_date").alias("month"), "account_rk")
    per_account = legs.groupBy("month", "account_rk").agg(F.count(F.lit(1)).alias("legs"))
    per_month = per_account.groupBy("month").agg(F.sum("legs").alias("total"))
    return (per_account.join(per_month, "month")
            .where(F.col("legs") >= F.lit(share) * F.col("total"))
            .select("month", "account_rk", (F.col("legs") / F.col("total")).alias("leg_share")))


def accounts_active(accounts: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Accounts with a version touching ``[lo, hi]``: versions, and days covered by any of them.

    Each version adds the days after the latest end of the versions that began
    before it, so no day is spelled out or counted twice.
    """
    since, until = F.greatest("data_actual_date", date_lit(lo)), F.least("data_actual_end_date", date_lit(hi))
    touching = versions_overlapping(accounts, lo, hi).select("account_rk", since.alias("since"), until.alias("until"))
    earlier = Window.partitionBy("account_rk").orderBy("since", "until").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("until").over(earlier), date_lit(lo - dt.timedelta(days=1)))
    new_days = F.greatest(F.date_diff("until", F.greatest(F.date_sub("since", 1), covered)), F.lit(0))
    return (touching.select("account_rk", new_days.alias("days")).groupBy("account_rk")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("days").cast("int").alias("valid_days")))


# ------------------------------------------------------------------ queries

def q_period_turnover(spark: SparkSession, folder: str) -> DataFrame:
    return period_turnover(MartFrames(spark, folder).turnover(), *FEB)


def q_daily_ledger_turnover(spark: SparkSession, folder: str) -> DataFrame:
    m = MartFrames(spark, folder)
    return daily_ledger_turnover(m.turnover(), m.accounts())


def q_account_statement(spark: SparkSession, folder: str, account_rk: int = 24033) -> DataFrame:
    m = MartFrames(spark, folder, account_rk=account_rk)
    return account_statement(m.balances(), m.turnover(), m.start, m.end)


def q_top_accounts_by_turnover(spark: SparkSession, folder: str) -> DataFrame:
    return top_accounts_by_turnover(MartFrames(spark, folder).turnover())


def q_monthly_turnover_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    m = MartFrames(spark, folder)
    return monthly_turnover_by_currency(m.turnover(), m.accounts())


def q_dormant_accounts(spark: SparkSession, folder: str) -> DataFrame:
    m = MartFrames(spark, folder)
    return dormant_accounts(m.accounts(), m.turnover(), m.balances(), *FEB)


def q_negative_balances(spark: SparkSession, folder: str) -> DataFrame:
    m = MartFrames(spark, folder)
    return negative_balances(m.balances(), m.accounts(), m.end)


def q_ledger_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    f = FeedTables(spark, folder)
    return ledger_flow_matrix(f.postings(), f.accounts(), schemas.RANGE_START, schemas.RANGE_END)


def q_approx_active_accounts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return approx_active_accounts(FeedTables(spark, folder).postings())


def q_approx_posting_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_amount_quantiles(FeedTables(spark, folder).postings(), schemas.RANGE_START, schemas.RANGE_END)


def q_approx_heavy_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_accounts(FeedTables(spark, folder).postings(), schemas.RANGE_START, schemas.RANGE_END)


def q_account_versions_as_of(spark: SparkSession, folder: str, day: dt.date = dt.date(2018, 2, 15)) -> DataFrame:
    return versions_as_of(FeedTables(spark, folder).accounts(), day)


def q_accounts_active_in_period(spark: SparkSession, folder: str) -> DataFrame:
    return accounts_active(FeedTables(spark, folder).accounts(), *FEB)


def q_rows_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Turnover mart rows per business day, in date order."""
    return (MartFrames(spark, folder).turnover().groupBy("on_date").agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy("on_date"))


def q_lookup_balance(spark: SparkSession, folder: str, account_rk: int = 24017) -> DataFrame:
    """Stored balance snapshots of one account."""
    return (FeedTables(spark, folder).balances().where(F.col("account_rk") == F.lit(account_rk))
            .select("on_date", "currency_rk", "balance_out"))


