"""Data-quality checks on the feeds and detail tables.

They find what the marts would silently absorb: repeated and conflicting
keys, lines that would reject a load, account versions that overlap or
leave gaps, side letters that never move a balance, postings and balances
of unknown accounts, codes that disagree between dimensions and turnover
that passed unconverted for want of a rate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.columns import date_lit, is_local_currency, ledger_number, ledger_prefix, open_end, zero
from ledgerlens.operators.temporal import (
    covers, join_version_on_day, overlap_pairs, version_gaps, versions_overlapping,
)
from ledgerlens.operators.validation import rule_conditions
from ledgerlens.plans.analytics import MartFrames, all_legs
from ledgerlens.schemas import ACTIVE, PASSIVE, WIDE
from ledgerlens.sources.feeds import FeedTables

JAN = (dt.date(2018, 1, 1), dt.date(2018, 1, 31))


def nonstandard_char_types(accounts: DataFrame) -> DataFrame:
    """Versions whose side letter is neither Cyrillic А nor П, with its first code point."""
    c = F.col("char_type")
    return (accounts.where(~c.isin(ACTIVE, PASSIVE))
            .select("account_rk", "data_actual_date", "char_type",
                    F.when(F.length(c) > 0, F.ascii(c)).cast("int").alias("code_point")))


def late_postings(postings_feed: DataFrame) -> DataFrame:
    """Per business day: lines, lines arriving more than a day late, longest delay, last delivery."""
    delay = F.datediff("feed_date", "oper_date")
    return postings_feed.groupBy("oper_date").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(delay > 1, 1)).alias("late_lines"),
        F.max(delay).cast("int").alias("max_delay"), F.max("feed_date").alias("last_feed_date"))


def duplicate_postings(postings_feed: DataFrame) -> DataFrame:
    """Feed lines that occur more than once (NULLs equal), with their number of copies."""
    cols = ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount", "feed_date"]
    return postings_feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def currency_code_mismatch(accounts: DataFrame, currencies: DataFrame) -> DataFrame:
    """Account versions whose code differs from the currency version covering their start."""
    cur = currencies.select(F.col("currency_rk").alias("_cur"), F.col("data_actual_date").alias("_s"),
                            F.col("data_actual_end_date").alias("_e"), F.col("currency_code").alias("dimension_code"))
    cond = (F.col("currency_rk") == F.col("_cur")) & (F.col("_s") <= F.col("data_actual_date")) \
        & (F.col("data_actual_date") <= open_end("_e"))
    joined = accounts.join(cur, cond, "left")
    return (joined.where(F.col("dimension_code").isNull() | (F.col("dimension_code") != F.col("currency_code")))
            .select("account_rk", "data_actual_date", "currency_rk", F.col("currency_code").alias("account_code"),
                    "dimension_code"))


def balance_currency_mismatch(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    matched = join_version_on_day(balances.withColumnRenamed("currency_rk", "balance_currency_rk"), accounts,
                                  "account_rk", "on_date", [F.col("currency_rk").alias("account_currency_rk")],
                                  how="inner")
    return (matched.where(F.col("balance_currency_rk").isNull()
                          | (F.col("balance_currency_rk") != F.col("account_currency_rk")))
            .select("on_date", "account_rk", "balance_currency_rk", "account_currency_rk"))


def ledger_chart_as_of(ledger: DataFrame, day: dt.date) -> DataFrame:
    return (ledger.where(covers(day, "start_date", "end_date", open_ended=True))
            .select("ledger_account", "start_date", "end_date", "chapter", "characteristic", "ledger_account_name"))


def ledger_prefix_coverage(accounts: DataFrame, ledger: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Prefixes of accounts in ``[lo, hi]`` that the chart does not list on ``lo``."""
    versions = versions_overlapping(accounts, lo, hi).select(ledger_prefix().alias("ledger_account"))
    chart = ledger_chart_as_of(ledger, lo).select(F.col("ledger_account").alias("_n")).distinct()
    uncovered = versions.join(chart, ledger_number(F.col("ledger_account")) == F.col("_n"), "left_anti")
    return uncovered.groupBy("ledger_account").agg(F.count(F.lit(1)).alias("versions"))


def rate_days(rates: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """(currency_rk, on_date, data_actual_date, reduced_cource) for every day of ``[lo, hi]`` a rate covers.

    Each interval expands only to the days it covers inside the range.
    """
    clipped = rates.where((F.col("data_actual_date") <= date_lit(hi)) & (open_end("data_actual_end_date") >= date_lit(lo)))
    first = F.greatest("data_actual_date", date_lit(lo))
    last = F.least(open_end("data_actual_end_date"), date_lit(hi))
    return (clipped.where(first <= last)
            .select("currency_rk", "data_actual_date", "reduced_cource", F.explode(F.sequence(first, last)).alias("on_date")))


def currency_days(rates: DataFrame, spark: SparkSession, lo: dt.date, hi: dt.date) -> DataFrame:
    """Every (currency_rk, day) of the range for the currencies of the rate dimension."""
    return rates.select("currency_rk").distinct().select(
        "currency_rk", F.explode(F.sequence(date_lit(lo), date_lit(hi))).alias("on_date"))


def daily_rate_table(rates: DataFrame, spark: SparkSession, lo: dt.date, hi: dt.date) -> DataFrame:
    """Per currency and day: the rate starting that day and the latest rate covering it."""
    covering = rate_days(rates, lo, hi).groupBy("currency_rk", "on_date").agg(
        F.max_by("reduced_cource", "data_actual_date").alias("rate_covering"))
    applied = rates.select("currency_rk", F.col("data_actual_date").alias("on_date"),
                           F.col("reduced_cource").alias("rate_applied"))
    return (currency_days(rates, spark, lo, hi).join(applied, ["currency_rk", "on_date"], "left")
            .join(covering, ["currency_rk", "on_date"], "left")
            .select("currency_rk", "on_date", "rate_applied", "rate_covering"))


def rate_coverage_gaps(rates: DataFrame, spark: SparkSession, lo: dt.date, hi: dt.date) -> DataFrame:
    covered = rate_days(rates, lo, hi).select("currency_rk", "on_date").distinct()
    return currency_days(rates, spark, lo, hi).join(covered, ["currency_rk", "on_date"], "left_anti")


def _reason(accounts: DataFrame, rows: DataFrame) -> DataFrame:
    known = accounts.select("account_rk").distinct().withColumn("_known", F.lit(True))
    return rows.join(known, "account_rk", "left").withColumn(
        "reason", F.when(F.col("_known"), F.lit("not_valid")).otherwise(F.lit("unknown"))).drop("_known")


def unmatched_posting_legs(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Legs whose account has no version covering the posting day.

    Legs are combined per (account, day) first, so the version join sees one
    row per account and day however many postings a hot account has.
    """
    legs = (all_legs(postings).groupBy("account_rk", F.col("oper_date").alias("on_date"))
            .agg(F.count(F.lit(1)).alias("legs"), F.sum("amount").alias("amount")))
    valid = join_version_on_day(legs, accounts, "account_rk", "on_date", [F.lit(True).alias("_valid")])
    unmatched = valid.where(F.col("_valid").isNull()).drop("_valid")
    return _reason(accounts, unmatched).select(
        "account_rk", F.col("on_date").alias("oper_date"), "reason", "legs",
        F.coalesce(F.col("amount").cast(WIDE), zero(WIDE)).alias("amount"))


def orphan_balances(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    valid = join_version_on_day(balances, accounts, "account_rk", "on_date", [F.lit(True).alias("_valid")])
    orphans = valid.where(F.col("_valid").isNull()).select("on_date", "account_rk", "balance_out")
    return _reason(accounts, orphans).select("on_date", "account_rk", "balance_out", "reason")


def missing_rate_days(turnover: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Foreign-currency turnover converted at rate 1 because no rate started on its day."""
    matched = join_version_on_day(turnover, accounts, "account_rk", "on_date", ["currency_rk", "currency_code"],
                                  how="inner")
    foreign = matched.where(~is_local_currency("currency_code"))
    started = rates.where(F.col("reduced_cource").isNotNull()).select(
        "currency_rk", F.col("data_actual_date").alias("on_date"))
    return (foreign.join(started, ["currency_rk", "on_date"], "left_anti")
            .groupBy("on_date", "currency_rk")
            .agg(F.count(F.lit(1)).alias("accounts"), F.sum("debet_amount").cast(WIDE).alias("debet_amount"),
                 F.sum("credit_amount").cast(WIDE).alias("credit_amount")))


def key_duplicates(feed: DataFrame, spec: schemas.FeedSpec, name: str) -> DataFrame:
    """Lines, distinct keys, repeated keys, conflicting keys and superseded lines of a keyed feed.

    Conflicts are counted exactly: lines are first grouped by key and full
    content (NULLs equal), then keys with more than one distinct content are
    counted.
    """
    keys = list(spec.keys)
    content = [c for c in feed.columns if c != "feed_seq"]
    per_content = feed.groupBy(*content).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_content.groupBy(*keys).agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("contents"))
    return per_key.agg(
        F.sum("lines").cast("long").alias("lines"), F.count(F.lit(1)).alias("distinct_keys"),
        F.count(F.when(F.col("lines") > 1, 1)).alias("repeated_keys"),
        F.count(F.when(F.col("contents") > 1, 1)).alias("conflicting_keys"),
    ).select(F.lit(name).alias("feed"), F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
             "distinct_keys", "repeated_keys", "conflicting_keys",
             (F.coalesce("lines", F.lit(0)) - F.col("distinct_keys")).cast("long").alias("superseded_lines"))


KEYED_FEEDS = (schemas.BALANCES, schemas.ACCOUNTS, schemas.CURRENCIES, schemas.RATES, schemas.LEDGER)


def feed_validation_rows(feeds: FeedTables, tables=schemas.LOAD_ORDER) -> DataFrame:
    """Per feed and load rule, the number of lines that break it (zeros included).

    Each feed is checked in one aggregation; the result is one small row per
    feed, so the union of the per-feed results stays tiny.
    """
    out = None
    for table in tables:
        spec = schemas.FEEDS[table]
        rules = rule_conditions(spec)
        aggs = [F.coalesce(F.sum(cond.cast("long")), F.lit(0)).alias(rule) for rule, cond in rules.items()]
        stack = F.inline(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("violations"))
                                   for rule in rules]))
        one = feeds.feed(table).agg(*aggs).select(F.lit(spec.feed).alias("feed"), stack)
        out = one if out is None else out.unionByName(one)
    return out


# ------------------------------------------------------------------ queries

def q_nonstandard_char_types(spark: SparkSession, folder: str) -> DataFrame:
    return nonstandard_char_types(FeedTables(spark, folder).accounts())


def q_late_postings(spark: SparkSession, folder: str) -> DataFrame:
    return late_postings(FeedTables(spark, folder).feed(schemas.POSTINGS))


def q_duplicate_postings(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_postings(FeedTables(spark, folder).feed(schemas.POSTINGS))


def q_currency_code_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    f = FeedTables(spark, folder)
    return currency_code_mismatch(f.accounts(), f.currencies())


def q_balance_currency_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    f = FeedTables(spark, folder)
    return balance_currency_mismatch(f.balances(), f.accounts())


def q_ledger_prefix_coverage(spark: SparkSession, folder: str) -> DataFrame:
    f = FeedTables(spark, folder)
    return ledger_prefix_coverage(f.accounts(), f.ledger(), *JAN)


def q_ledger_chart_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_chart_as_of(FeedTables(spark, folder).ledger(), JAN[0])


def q_daily_rate_table(spark: SparkSession, folder: str) -> DataFrame:
    return daily_rate_table(FeedTables(spark, folder).rates(), spark, schemas.RANGE_START, schemas.RANGE_END)


def q_rate_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return rate_coverage_gaps(FeedTables(spark, folder).rates(), spark, schemas.RANGE_START, schemas.RANGE_END)


def q_account_version_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    return overlap_pairs(FeedTables(spark, folder).accounts())


def q_account_version_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return version_gaps(FeedTables(spark, folder).accounts())


def q_unmatched_posting_legs(spark: SparkSession, folder: str) -> DataFrame:
    f = FeedTables(spark, folder)
    return unmatched_posting_legs(f.postings(), f.accounts())


def q_orphan_balances(spark: SparkSession, folder: str) -> DataFrame:
    f = FeedTables(spark, folder)
    return orphan_balances(f.balances(), f.accounts())


def q_missing_rate_days(spark: SparkSession, folder: str) -> DataFrame:
    m = MartFrames(spark, folder)
    return missing_rate_days(m.turnover(), m.accounts(), m.feeds.rates())


def q_feed_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    f = FeedTables(spark, folder)
    out = None
    for table in KEYED_FEEDS:
        spec = schemas.FEEDS[table]
        one = key_duplicates(f.feed(table), spec, spec.feed)
        out = one if out is None else out.unionByName(one)
    return out


def q_feed_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return feed_validation_rows(FeedTables(spark, folder))


