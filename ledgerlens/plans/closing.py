"""The daily close: every morning the books of the day before are closed on the postings delivered so far.

A close of day ``d`` takes the delivery of ``d + 1`` into the posting table,
brings both marts up to date from the earliest business day that it touches,
and stores the day's balances as they stand then.  Late postings change the
marts afterwards but not what a close has stored, so the two can be compared.

When several mornings were missed, their days can be closed together: the marts
are updated once, and what a day's close would not have known yet is taken off
its balances.

A day counts as closed once its balances are stored, which is a close's last
step.  Every step replaces what an earlier attempt wrote, so a job that stopped
goes on with the first day not closed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.columns import money_sum, side_sign, zero
from ledgerlens.operators.temporal import clip_and_label_runs, covers, join_version_on_day
from ledgerlens.plans.history import turnover_as_known
from ledgerlens.plans.incremental import load_deliveries
from ledgerlens.plans.loads import load_detail_layer
from ledgerlens.plans.marts import ONE_DAY, DetailTables, balance_job, opening_job, turnover_job
from ledgerlens.runlog import RunLog
from ledgerlens.schemas import MONEY
from ledgerlens.sources.feeds import FeedTables
from ledgerlens.sources.warehouse import Warehouse

# Days that a replay of past deliveries closes in one go.
DAYS_TOGETHER = 31


def first_open_day(wh: Warehouse, start: dt.date) -> dt.date:
    """The day after the last closed one; ``start`` if none is closed."""
    wh.ensure(schemas.DAY_CLOSES)
    last = wh.read(schemas.DAY_CLOSES).agg(F.max("on_date")).first()[0]
    return last + ONE_DAY if last else start


def balances_by_side(wh: Warehouse, first: dt.date, last: dt.date) -> DataFrame:
    """Accounts and rouble balance per day and side letter of the account version valid that day."""
    rows = join_version_on_day(wh.read_days(schemas.BALANCE_MART, first, last), wh.read(schemas.ACCOUNTS),
                               "account_rk", "on_date", ["char_type"])
    return rows.groupBy("on_date", F.col("char_type").alias("characteristic")).agg(
        F.count(F.lit(1)).alias("accounts"), money_sum("balance_out_rub").alias("balance_rub"))


def take_deliveries(wh: Warehouse, log: RunLog, lines: DataFrame, start: dt.date, first: dt.date, end: dt.date) -> None:
    """Store newly delivered ``lines`` and build both marts up to ``end``, from ``first`` or an earlier day they touch.

    The marts begin on ``start``.
    """
    load_deliveries(wh, log, lines)
    touched = lines.where(F.col("oper_date") >= F.lit(start)).agg(F.min("oper_date")).first()[0]
    first, detail = min(touched or first, first), DetailTables(wh)
    turnover_job(wh, log, detail, first, end, check_versions=False)
    balance_job(wh, log, detail, first, end, check_versions=False)


def not_yet_known(lines: DataFrame, accounts: DataFrame, rates: DataFrame, start: dt.date,
                  first: dt.date, last: dt.date) -> DataFrame:
    """What to add to the rows of ``balances_by_side`` to leave out lines delivered after each day's close.

    Covers the closes of ``[first, last]``, where ``lines`` holds all postings
    delivered by the morning after ``last``.  A late change of a business day's
    turnover moves the balances from that day to the end of the account's
    unbroken validity, but closes before its delivery did not see it.
    """
    order = Window.partitionBy("on_date", "account_rk").orderBy("known_from")
    total = F.col("debet_amount_rub") - F.col("credit_amount_rub")
    change = (total - F.coalesce(F.lag(total).over(order), zero())).cast(MONEY)
    late = turnover_as_known(lines, accounts, rates, start, last).select(
        "account_rk", F.col("on_date").alias("_moved_on"), "known_from", change.alias("_change")).where(
        F.col("known_from") > F.greatest(F.date_add("_moved_on", 1), F.lit(first + ONE_DAY)))
    runs = clip_and_label_runs(accounts, start, last)
    lasting = runs.groupBy("account_rk", "run_start").agg(F.max("valid_to").alias("_run_end"))
    versions = runs.join(lasting, ["account_rk", "run_start"]).select(
        F.col("account_rk").alias("_account"), "valid_from", "valid_to", "_run_end", side_sign().alias("_sign"))
    moved = late.join(versions, (F.col("account_rk") == F.col("_account")) & covers("_moved_on", "valid_from", "valid_to"))
    since = F.greatest("_moved_on", F.lit(first))
    until = F.least(F.date_sub("known_from", 2), "_run_end")
    days = moved.where(since <= until).select("account_rk", F.explode(F.sequence(since, until)).alias("on_date"),
                                              (-F.col("_sign") * F.col("_change")).cast(MONEY).alias("_taken_off"))
    return (join_version_on_day(days, accounts, "account_rk", "on_date", ["char_type"])
            .groupBy("on_date", F.col("char_type").alias("characteristic")).agg(
                F.lit(0).cast("long").alias("accounts"), money_sum("_taken_off").alias("balance_rub")))


def close_days(wh: Warehouse, log: RunLog, lines: DataFrame, start: dt.date, end: dt.date, together: int = 1) -> None:
    """Close every open day of ``[start, end]`` in order, each on the ``lines`` delivered by the next morning.

    ``lines`` are postings with ``feed_date``, the day of their delivery.
    Balances, accounts and rates are read from the detail layer.  The day before
    ``start`` is seeded from its balance snapshot.  Up to ``together`` days are
    closed in one go.
    """
    first, detail = first_open_day(wh, start), DetailTables(wh)
    if first == start:
        opening_job(wh, log, detail, start - ONE_DAY)
    while first <= end:
        last = min(end, first + (together - 1) * ONE_DAY)
        with log.run_together(schemas.DAY_CLOSES, (last - first).days + 1) as runs:
            delivered = lines.where(F.col("feed_date") <= F.lit(last + ONE_DAY))
            new = delivered if first == start else delivered.where(F.col("feed_date") > F.lit(first))
            take_deliveries(wh, log, new, start, first, last)
            closed = balances_by_side(wh, first, last)
            if last > first:
                unknown = not_yet_known(delivered, detail.accounts(), detail.rates(), start, first, last)
                closed = closed.unionByName(unknown).groupBy("on_date", "characteristic").agg(
                    F.sum("accounts").alias("accounts"), money_sum("balance_rub").alias("balance_rub"))
            wh.replace_days(schemas.DAY_CLOSES, closed.withColumnRenamed("balance_rub", "first_close_rub"), first, last)
            rows = dict(wh.read_days(schemas.DAY_CLOSES, first, last).groupBy("on_date").count().collect())
            for n, run in enumerate(runs):
                run.rows_loaded = rows.get(first + n * ONE_DAY, 0)
        first = last + ONE_DAY


def first_and_final_balances(wh: Warehouse, start: dt.date, end: dt.date) -> DataFrame:
    """Each day's balances per side letter at its close, beside those in the mart now."""
    now = balances_by_side(wh, start, end).select("on_date", "characteristic", F.col("balance_rub").alias("final_rub"))
    return wh.read_days(schemas.DAY_CLOSES, start, end).join(now, ["on_date", "characteristic"]).select(
        "on_date", "characteristic", "accounts", "first_close_rub", "final_rub")


# ------------------------------------------------------------------ queries

def daily_close(spark: SparkSession, folder: str) -> DataFrame:
    """Close every day of the range on the postings delivered by then, load the rest, and compare the balances."""
    wh, feeds = Warehouse.fresh(spark), FeedTables(spark, folder)
    log, start, end = RunLog(wh), schemas.RANGE_START, schemas.RANGE_END
    load_detail_layer(wh, log, feeds, (schemas.BALANCES, schemas.ACCOUNTS, schemas.RATES))
    lines = feeds.feed(schemas.POSTINGS)
    close_days(wh, log, lines, start, end, together=DAYS_TOGETHER)
    take_deliveries(wh, log, lines.where(F.col("feed_date") > F.lit(end + ONE_DAY)), start, end, end)
    return first_and_final_balances(wh, start, end)
