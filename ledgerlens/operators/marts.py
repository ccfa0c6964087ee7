"""The marts as pure DataFrame transforms.

* ``account_turnover`` — daily debit and credit totals per account, in the
  account's currency and in roubles.
* ``opening_balances`` — the balance mart's seed from a balance snapshot.
* ``balance_intervals`` and ``roll_balances`` — each valid account's balance
  for every day of a range, chained from the previous day's balance.
* ``f101_report`` — the monthly trial balance per ledger account.

Rules shared by the marts:

* A rate converts an amount only on the day the rate *starts*; on any other
  day, or without a valid account version, the amount passes at rate 1.
* Only ``А`` (Cyrillic, U+0410) and ``П`` (Cyrillic, U+041F) accounts move;
  any other side letter, Latin look-alikes included, carries the balance
  forward unchanged.
* A balance is chained from the previous day's row only.  After a gap in the
  account's validity, or when it opens inside the range, it restarts at 0.
* The rouble balance accumulates rouble turnover and is never revalued.
* In Form 101 an account with several versions in the period counts once per
  version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (
    date_lit, is_local_currency, ledger_number, ledger_prefix, money_sum, open_end, reporting_period,
    side_sign, to_roubles, zero,
)
from ledgerlens.operators.temporal import (
    END as VERSION_END, START as VERSION_START, covers, join_rate_on_start, join_version_on_day, versions_overlapping,
)
from ledgerlens.schemas import F101_MEASURES, MONEY, WIDE

TURNOVER_COLUMNS = ["on_date", "account_rk", "credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"]
BALANCES = ["balance_out", "balance_out_rub"]
BALANCE_COLUMNS = ["on_date", "account_rk", *BALANCES]


def posting_legs(postings: DataFrame, start: dt.date, end: dt.date, *keep: str) -> DataFrame:
    """Each posting of ``[start, end]`` as its credit leg and its debit leg.

    One scan of the postings; the legs carry their amount on their own side
    and NULL on the other.  An account on both legs gives two legs.  Columns
    named in ``keep`` are passed on.
    """
    none = F.lit(None).cast(MONEY)
    legs = F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"), F.col("credit_amount").cast(MONEY).alias("credit"),
                 none.alias("debit")),
        F.struct(F.col("debet_account_rk").alias("account_rk"), none.alias("credit"),
                 F.col("debet_amount").cast(MONEY).alias("debit")),
    )
    return (postings.where(F.col("oper_date").between(date_lit(start), date_lit(end)))
            .select(F.col("oper_date").alias("on_date"), *keep, F.inline(legs)))


def account_rates(accounts: DataFrame, rates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The rates that convert each account's amounts: one row per account and day of ``[start, end]`` on which one starts."""
    starting = rates.where(F.col(VERSION_START).between(date_lit(start), date_lit(end))).select(
        F.col("currency_rk").alias("_currency"), F.col(VERSION_START).alias("on_date"), F.col("reduced_cource").alias("rate"))
    versions = versions_overlapping(accounts, start, end).select("account_rk", "currency_rk", VERSION_START, VERSION_END)
    return versions.join(starting, (F.col("currency_rk") == F.col("_currency")) & covers("on_date")).select(
        "on_date", "account_rk", "rate")


def account_turnover(postings: DataFrame, accounts: DataFrame, rates: DataFrame,
                     start: dt.date, end: dt.date) -> DataFrame:
    """Turnover mart rows for every day of ``[start, end]``.

    One row per (day, account) that is a leg of a posting that day.  Sums
    are taken first (NULL amounts skipped, an empty side is 0) and then
    converted with the rate of the account's currency that starts that day.
    The aggregation is partial per input partition, so hot accounts are
    combined before the shuffle.  It also brings the accounts' rates to their
    sums, so these are not shuffled again to be joined with the accounts.
    """
    legs = posting_legs(postings, start, end).withColumn("_leg", F.lit(True))
    with_rate = (legs.unionByName(account_rates(accounts, rates, start, end), allowMissingColumns=True)
                 .groupBy("on_date", "account_rk")
                 .agg(F.coalesce(F.sum("credit"), zero()).cast(MONEY).alias("credit_amount"),
                      F.coalesce(F.sum("debit"), zero()).cast(MONEY).alias("debet_amount"),
                      F.max("rate").alias("rate"), F.max("_leg").alias("_leg"))
                 .where("_leg").drop("_leg"))
    return with_rate.select(
        "on_date", "account_rk", "credit_amount",
        to_roubles("credit_amount", "rate").alias("credit_amount_rub"),
        "debet_amount",
        to_roubles("debet_amount", "rate").alias("debet_amount_rub"),
    )


def opening_balances(balances: DataFrame, accounts: DataFrame, rates: DataFrame, day: dt.date) -> DataFrame:
    """Balance mart seed for ``day`` from the detail balance snapshots.

    Every snapshot row of the day is kept, unknown accounts included.  The
    rouble value uses the currency of the account version valid that day and
    the rate starting that day; the snapshot's own currency is not used.
    """
    snap = balances.where(F.col("on_date") == date_lit(day)).select("on_date", "account_rk", "balance_out")
    with_currency = join_version_on_day(snap, accounts, "account_rk", "on_date", ["currency_rk"])
    with_rate = join_rate_on_start(with_currency, rates, "currency_rk", "on_date")
    return with_rate.select("on_date", "account_rk", F.col("balance_out").cast(MONEY).alias("balance_out"),
                            to_roubles("balance_out", "rate").alias("balance_out_rub"))


def balance_intervals(accounts: DataFrame, turnover: DataFrame, previous: DataFrame,
                      start: dt.date, end: dt.date) -> DataFrame:
    """Balances of ``[start, end]`` as intervals (``from_date``, ``to_date``, inclusive) between two events.

    ``previous`` holds the balance rows of ``start − 1`` (the opening
    snapshot, or stored mart rows).  For each account version valid on a
    day: balance = previous day's balance (0 if none or NULL) + sign ×
    (debit − credit), separately for native and rouble amounts.

    The day-by-day chain is a running sum over the few days on which something
    happens: the opening value, the start of a version, a turnover row.  Only
    these events are shuffled and sorted, once, by account and day; days are
    spelled out later.  A
    run of back-to-back versions that begins on ``start`` starts from
    ``previous``; a run that begins after a gap starts from 0.  Turnover on days
    without a valid version is ignored.  Versions must not overlap.

    The chain is linear, so changes of turnover and opening balances give the
    changes of the balances.
    """
    opening, version, move = 0, 1, 2  # order of the events of one day
    clipped = versions_overlapping(accounts, start, end).select(
        "account_rk", F.greatest(F.col(VERSION_START), date_lit(start)).alias("on_date"), F.lit(version).alias("_kind"),
        F.least(F.col(VERSION_END), date_lit(end)).alias("_valid_to"), side_sign().alias("_sign"))
    base = previous.select(
        "account_rk", date_lit(start).alias("on_date"), F.lit(opening).alias("_kind"),
        *[F.coalesce(F.col(c).cast(MONEY), zero()).alias(f"_base_{c}") for c in BALANCES])
    moves = turnover.where(F.col("on_date").between(date_lit(start), date_lit(end))).select(
        "account_rk", "on_date", F.lit(move).alias("_kind"),
        (F.col("debet_amount") - F.col("credit_amount")).alias("_move_balance_out"),
        (F.col("debet_amount_rub") - F.col("credit_amount_rub")).alias("_move_balance_out_rub"))
    events = clipped.unionByName(base, allowMissingColumns=True).unionByName(moves, allowMissingColumns=True)

    order = Window.partitionBy("account_rk").orderBy("on_date", "_kind")
    before, upto = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, 0)
    ended = F.last("_valid_to", ignorenulls=True).over(before)
    new_run = (F.col("_kind") == version) & (ended.isNull() | (ended < F.date_sub("on_date", 1)))
    known = (events.withColumn("_new_run", F.when(new_run, F.col("on_date")))
             .select("account_rk", "on_date", "_kind", *[f"_move_{c}" for c in BALANCES],
                     F.last("_new_run", ignorenulls=True).over(upto).alias("_run"),
                     *[F.last(c, ignorenulls=True).over(upto).alias(c)
                       for c in ("_valid_to", "_sign", *[f"_base_{b}" for b in BALANCES])])
             .where((F.col("_kind") != opening) & (F.col("on_date") <= F.col("_valid_to"))))
    # Sums run over all of an account's events, in the order they have; what came before a run is taken off.
    moved = known.withColumns({f"_move_{c}": (F.col("_sign") * F.coalesce(f"_move_{c}", zero())).cast(MONEY) for c in BALANCES})
    summed = moved.select("*", F.lead("on_date").over(order).alias("_next"),
                          (~F.lag("_run").over(order).eqNullSafe(F.col("_run"))).alias("_first"),
                          *[F.sum(f"_move_{c}").over(upto).alias(f"_sum_{c}") for c in BALANCES])
    from_start = F.col("_run") == date_lit(start)
    values = [
        (F.when(from_start, F.coalesce(f"_base_{c}", zero())).otherwise(zero()) + F.col(f"_sum_{c}")
         - F.last(F.when(F.col("_first"), F.col(f"_sum_{c}") - F.col(f"_move_{c}")), ignorenulls=True).over(upto))
        .cast(MONEY).alias(c) for c in BALANCES]
    until = F.least("_valid_to", F.date_sub("_next", 1))
    return (summed.select("account_rk", F.col("on_date").alias("from_date"), until.alias("to_date"), *values)
            .where(F.col("from_date") <= F.col("to_date")))


def spell_out_days(intervals: DataFrame) -> DataFrame:
    """One row per day of each interval, made where the interval is: neither is shuffled."""
    values = [c for c in intervals.columns if c not in ("from_date", "to_date")]
    return intervals.select(F.explode(F.sequence("from_date", "to_date")).alias("on_date"), *values)


def roll_balances(accounts: DataFrame, turnover: DataFrame, previous: DataFrame,
                  start: dt.date, end: dt.date) -> DataFrame:
    """Balance mart rows for every day of ``[start, end]`` (see ``balance_intervals``)."""
    return spell_out_days(balance_intervals(accounts, turnover, previous, start, end)).select(*BALANCE_COLUMNS)


def merge_equal_intervals(intervals: DataFrame) -> DataFrame:
    """Join intervals of one account that follow each other without a gap and hold equal values, NULLs included."""
    order = Window.partitionBy("account_rk").orderBy("from_date")
    continues = F.lag("to_date").over(order) == F.date_sub("from_date", 1)
    for c in BALANCES:
        continues = continues & F.lag(c).over(order).eqNullSafe(F.col(c))
    first = intervals.withColumn("_first", F.when(~F.coalesce(continues, F.lit(False)), F.col("from_date")))
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    return (first.withColumn("_first", F.last("_first", ignorenulls=True).over(upto))
            .groupBy("account_rk", F.col("_first").alias("from_date"))
            .agg(F.max("to_date").alias("to_date"), *[F.first(c).alias(c) for c in BALANCES]))


def report_members(accounts: DataFrame, ledger: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Account versions that take part in the report of ``[from_date, to_date]``.

    One row per version overlapping the period, with its ledger prefix,
    side letter and currency class, and the chapter of each ledger version of
    that prefix valid on ``from_date`` (NULL if none).
    """
    members = versions_overlapping(accounts, from_date, to_date).select(
        "account_rk",
        ledger_prefix().alias("ledger_account"),
        F.col("char_type").alias("characteristic"),
        is_local_currency("currency_code").alias("is_rub"),
    )
    chart = ledger.where((F.col("start_date") <= date_lit(from_date)) & (open_end("end_date") >= date_lit(from_date))) \
        .select(F.col("ledger_account").alias("_ledger"), "chapter")
    return members.join(chart, ledger_number(F.col("ledger_account")) == F.col("_ledger"), "left").drop("_ledger")


def f101_report(accounts: DataFrame, ledger: DataFrame, balances: DataFrame, turnover: DataFrame,
                on_date: dt.date) -> DataFrame:
    """Form 101 for the period ending the day before ``on_date``.

    Per (chapter, ledger account, side letter): opening balance (the balance
    mart on the day before the period), debit and credit turnover over the
    period and closing balance (on its last day), all in roubles.  Each is
    split into rouble accounts (``_rub``), foreign-currency accounts
    (``_val``) and all (``_total``).  ``_rub`` and ``_val`` count the other
    class as 0 and skip NULLs, so they are NULL only when every member is of
    the class and has no value; ``_total`` treats NULL as 0.
    """
    from_date, to_date, opening_day = reporting_period(on_date)
    members = report_members(accounts, ledger, from_date, to_date)
    bal_in = balances.where(F.col("on_date") == date_lit(opening_day)) \
        .select("account_rk", F.col("balance_out_rub").alias("balance_in"))
    bal_out = balances.where(F.col("on_date") == date_lit(to_date)) \
        .select("account_rk", F.col("balance_out_rub").alias("balance_out"))
    turns = (turnover.where(F.col("on_date").between(date_lit(from_date), date_lit(to_date)))
             .groupBy("account_rk")
             .agg(money_sum("debet_amount_rub").alias("turn_deb"), money_sum("credit_amount_rub").alias("turn_cre")))
    values = (members.join(bal_in, "account_rk", "left").join(turns, "account_rk", "left")
              .join(bal_out, "account_rk", "left"))
    sums = []
    for measure in ("balance_in", "turn_deb", "turn_cre", "balance_out"):
        x = F.col(measure).cast(WIDE)
        sums += [
            F.sum(F.when(F.col("is_rub"), x).otherwise(zero(WIDE))).cast(WIDE).alias(f"{measure}_rub"),
            F.sum(F.when(~F.col("is_rub"), x).otherwise(zero(WIDE))).cast(WIDE).alias(f"{measure}_val"),
            F.sum(F.coalesce(x, zero(WIDE))).cast(WIDE).alias(f"{measure}_total"),
        ]
    grouped = values.groupBy("chapter", "ledger_account", "characteristic").agg(*sums)
    return grouped.select(date_lit(from_date).alias("from_date"), date_lit(to_date).alias("to_date"),
                          "chapter", "ledger_account", "characteristic", *F101_MEASURES)
