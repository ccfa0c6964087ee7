"""Mart jobs: turnover, balances, backfills and recomputation.

Each job reads its inputs, computes a whole date range in one plan, replaces
exactly the days of that range in its mart and logs one run.  Inputs come
from anything with ``postings()``, ``accounts()``, ``rates()`` and
``balances()``: the stored detail layer (``DetailTables``) or feeds read on
the fly (``FeedTables``).

The balance job reads the previous day from the stored balance mart, so a
range can start anywhere once the day before it is stored.  A backfill
builds its range in chunks of days and records every finished day, so a
stopped backfill resumes from the first day without a record.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.columns import day_spine, money_sum
from ledgerlens.operators import marts
from ledgerlens.operators.temporal import require_no_overlaps
from ledgerlens.runlog import RunLog, _now
from ledgerlens.sources.feeds import FeedTables
from ledgerlens.sources.warehouse import Warehouse, small_frame, small_scans

ONE_DAY = dt.timedelta(days=1)


class DetailTables:
    """The stored detail layer of a warehouse."""

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def postings(self) -> DataFrame:
        return self.wh.read(schemas.POSTINGS)

    def balances(self) -> DataFrame:
        return self.wh.read(schemas.BALANCES)

    def accounts(self) -> DataFrame:
        return self.wh.read(schemas.ACCOUNTS)

    def currencies(self) -> DataFrame:
        return self.wh.read(schemas.CURRENCIES)

    def rates(self) -> DataFrame:
        return self.wh.read(schemas.RATES)

    def ledger(self) -> DataFrame:
        return self.wh.read(schemas.LEDGER)


def turnover_job(wh: Warehouse, log: RunLog, inputs, start: dt.date, end: dt.date,
                 check_versions: bool = True) -> int:
    """Replace every day of ``[start, end]`` in the turnover mart.

    Fails, and logs the failure, when account versions overlap;
    ``check_versions=False`` skips that check for a caller that made it.
    """
    with log.run(schemas.TURNOVER) as run:
        accounts = inputs.accounts()
        if check_versions:
            require_no_overlaps(accounts)
        rows = marts.account_turnover(inputs.postings(), accounts, inputs.rates(), start, end)
        with small_scans(wh.spark):
            run.rows_loaded = wh.replace_days(schemas.TURNOVER, rows, start, end, in_place=True)
    return run.rows_loaded


def opening_job(wh: Warehouse, log: RunLog, inputs, day: dt.date) -> int:
    """Seed the balance mart's ``day`` from the balance snapshots of that day.

    Fails before any write, and logs the failure, when account versions overlap.
    """
    with log.run(schemas.BALANCE_MART) as run:
        accounts = inputs.accounts()
        require_no_overlaps(accounts)
        rows = marts.opening_balances(inputs.balances(), accounts, inputs.rates(), day)
        run.rows_loaded = wh.replace_days(schemas.BALANCE_MART, rows, day, day)
    return run.rows_loaded


def balance_job(wh: Warehouse, log: RunLog, inputs, start: dt.date, end: dt.date,
                check_versions: bool = True) -> int:
    """Replace every day of ``[start, end]`` in the balance mart.

    Chains from the stored balance rows of ``start − 1`` and the stored
    turnover of the range.  Later days are not touched.
    """
    with log.run(schemas.BALANCE_MART) as run:
        accounts = inputs.accounts()
        if check_versions:
            require_no_overlaps(accounts)
        wh.ensure(schemas.BALANCE_MART)
        wh.ensure(schemas.TURNOVER)
        previous = wh.read_days(schemas.BALANCE_MART, start - ONE_DAY, start - ONE_DAY)
        turnover = wh.read_days(schemas.TURNOVER, start, end)
        rows = marts.roll_balances(accounts, turnover, previous, start, end)
        run.rows_loaded = wh.replace_days(schemas.BALANCE_MART, rows, start, end, in_place=True)
    return run.rows_loaded


def _chunks(start: dt.date, end: dt.date, chunk_days: int | None):
    size = chunk_days or (end - start).days + 1
    lo = start
    while lo <= end:
        hi = min(end, lo + dt.timedelta(days=size - 1))
        yield lo, hi
        lo = hi + ONE_DAY


def record_days(wh: Warehouse, backfill_id: str, start: dt.date, end: dt.date, lo: dt.date, hi: dt.date) -> None:
    """Record the days ``[lo, hi]`` of a backfill of ``[start, end]`` as finished in both marts."""
    spark = wh.spark
    days = day_spine(spark, lo, hi).select(
        F.lit(backfill_id).alias("backfill_id"), F.lit(start).alias("range_start"), F.lit(end).alias("range_end"),
        "on_date", F.lit(_now()).alias("finished_at"))
    wh.append(schemas.MART_PROGRESS, days.coalesce(1))


def _record_start(wh: Warehouse, start: dt.date, end: dt.date, done_before: dt.date | None = None) -> str:
    """Record a new backfill before it changes anything; returns its id.

    Only the days before ``done_before`` (default: none) count as finished.
    """
    backfill_id, now = uuid.uuid4().hex, _now()
    kept = ((done_before or start) - start).days
    rows = [(backfill_id, start, end, day, now) for day in [None, *[start + i * ONE_DAY for i in range(kept)]]]
    wh.append(schemas.MART_PROGRESS, small_frame(wh.spark, rows, schemas.MART_PROGRESS_SCHEMA))
    return backfill_id


def build_days(wh: Warehouse, log: RunLog, inputs, start: dt.date, end: dt.date, first: dt.date,
               backfill_id: str, chunk_days: int | None = None, check_versions: bool = True,
               on_chunk: Callable[[dt.date, dt.date], None] | None = None, until: dt.date | None = None) -> str:
    """Build both marts for ``[first, until]`` (default: to ``end``) of the backfill range ``[start, end]``.

    Works chunk by chunk in date order: turnover, then balances, then a
    record of the chunk's days.  ``on_chunk`` is called after each record.
    """
    checked = not check_versions
    for lo, hi in _chunks(first, until or end, chunk_days):
        turnover_job(wh, log, inputs, lo, hi, check_versions=not checked)
        checked = True
        balance_job(wh, log, inputs, lo, hi, check_versions=False)
        record_days(wh, backfill_id, start, end, lo, hi)
        if on_chunk:
            on_chunk(lo, hi)
    return backfill_id


def backfill(wh: Warehouse, log: RunLog, inputs, start: dt.date, end: dt.date,
             opening_day: dt.date | None = None, chunk_days: int | None = None,
             on_chunk: Callable[[dt.date, dt.date], None] | None = None) -> str:
    """Opening balances, then both marts for every day of ``[start, end]``.

    ``opening_day`` (default: the day before ``start``) is seeded from the
    balance snapshots.  Returns the backfill's id.
    """
    wh.ensure(schemas.MART_PROGRESS)
    backfill_id = _record_start(wh, start, end)
    opening_job(wh, log, inputs, opening_day or start - ONE_DAY)
    return build_days(wh, log, inputs, start, end, start, backfill_id, chunk_days, check_versions=False, on_chunk=on_chunk)


def first_unfinished_day(wh: Warehouse, start: dt.date, end: dt.date) -> tuple[str | None, dt.date | None]:
    """The latest backfill of ``[start, end]`` and its first day without a record."""
    wh.ensure(schemas.MART_PROGRESS)
    progress = wh.read(schemas.MART_PROGRESS).where(
        (F.col("range_start") == F.lit(start)) & (F.col("range_end") == F.lit(end)))
    latest = progress.groupBy("backfill_id").agg(F.max("finished_at").alias("t")).orderBy(F.desc("t")).first()
    if latest is None:
        return None, start
    done = progress.where(F.col("backfill_id") == latest["backfill_id"]).where(
        F.col("on_date").isNotNull()).select("on_date").distinct()
    missing = day_spine(wh.spark, start, end).join(done, "on_date", "left_anti").agg(F.min("on_date")).first()[0]
    return latest["backfill_id"], missing


def resume_backfill(wh: Warehouse, log: RunLog, inputs, start: dt.date, end: dt.date,
                    opening_day: dt.date | None = None, chunk_days: int | None = None) -> dt.date | None:
    """Finish a stopped backfill of ``[start, end]`` from its first unfinished day.

    Half-written days after the last recorded one are replaced.  Returns the
    day it resumed from, or None when the backfill had finished.
    """
    backfill_id, first = first_unfinished_day(wh, start, end)
    if first is None:
        return None
    wh.ensure(schemas.MART_PROGRESS)
    backfill_id = backfill_id or _record_start(wh, start, end)
    if first == start:
        opening_job(wh, log, inputs, opening_day or start - ONE_DAY)
    build_days(wh, log, inputs, start, end, first, backfill_id, chunk_days)
    return first


def recompute_from_day(wh: Warehouse, log: RunLog, inputs, first: dt.date, end: dt.date,
                       start: dt.date | None = None) -> None:
    """Rebuild both marts from ``first`` to ``end`` after the postings changed.

    Days before ``first`` are kept; the balance chain restarts from the stored
    balances of ``first − 1``.  ``start`` is the first day of the range that the
    marts hold (default: ``first``).  If the job stops, ``resume_backfill`` of
    that range finishes it.
    """
    start = start or first
    wh.ensure(schemas.MART_PROGRESS)
    backfill_id = _record_start(wh, start, end, done_before=first)
    build_days(wh, log, inputs, start, end, first, backfill_id)


def rows_per_day_report(wh: Warehouse, start: dt.date, end: dt.date) -> DataFrame:
    """Per calendar day: rows of each mart and the day's rouble balance total."""
    turnover = wh.read_days(schemas.TURNOVER, start, end).groupBy("on_date").agg(
        F.count(F.lit(1)).alias("turnover_rows"))
    balances = wh.read_days(schemas.BALANCE_MART, start, end).groupBy("on_date").agg(
        F.count(F.lit(1)).alias("balance_rows"),
        money_sum(F.coalesce("balance_out_rub", F.lit(0).cast(schemas.MONEY))).alias("balance_rub_total"))
    zero = F.lit(0).cast(schemas.WIDE)
    return (day_spine(wh.spark, start, end).join(turnover, "on_date", "left").join(balances, "on_date", "left")
            .select("on_date", F.coalesce("turnover_rows", F.lit(0)).cast("long").alias("turnover_rows"),
                    F.coalesce("balance_rows", F.lit(0)).cast("long").alias("balance_rows"),
                    F.coalesce("balance_rub_total", zero).alias("balance_rub_total")))


# ------------------------------------------------------------------ queries
# Each takes a session and a folder of feeds, runs its job in a new warehouse
# under the session's shared folder and returns the resulting table.

S, E, OPEN = schemas.RANGE_START, schemas.RANGE_END, schemas.OPENING_DAY


def _setup(spark: SparkSession, folder: str):
    wh = Warehouse.fresh(spark)
    return wh, RunLog(wh), FeedTables(spark, folder)


def account_turnover_range(spark: SparkSession, folder: str) -> DataFrame:
    """Daily turnover per account for the whole data range."""
    wh, log, feeds = _setup(spark, folder)
    turnover_job(wh, log, feeds, S, E)
    return wh.read(schemas.TURNOVER)


def account_turnover_day(spark: SparkSession, folder: str, day: dt.date = dt.date(2018, 1, 31)) -> DataFrame:
    """Recompute one day of the turnover mart over a mart that holds the whole range."""
    wh, log, feeds = _setup(spark, folder)
    turnover_job(wh, log, feeds, S, E)
    turnover_job(wh, log, feeds, day, day)
    return wh.read_days(schemas.TURNOVER, day, day)


def opening_balances(spark: SparkSession, folder: str) -> DataFrame:
    """The balance mart's opening day, seeded from the year-end snapshot."""
    wh, log, feeds = _setup(spark, folder)
    opening_job(wh, log, feeds, OPEN)
    return wh.read(schemas.BALANCE_MART)


def account_balance_range(spark: SparkSession, folder: str) -> DataFrame:
    """Opening rows plus the daily balances of every valid account for the range."""
    wh, log, feeds = _setup(spark, folder)
    backfill(wh, log, feeds, S, E, OPEN)
    return wh.read(schemas.BALANCE_MART)


def account_balance_day(spark: SparkSession, folder: str, day: dt.date = dt.date(2018, 1, 31)) -> DataFrame:
    """One day's balances from the stored previous day and that day's turnover."""
    wh, log, feeds = _setup(spark, folder)
    opening_job(wh, log, feeds, OPEN)
    turnover_job(wh, log, feeds, S, E)
    balance_job(wh, log, feeds, S, day - ONE_DAY)
    balance_job(wh, log, feeds, day, day)
    return wh.read_days(schemas.BALANCE_MART, day, day)


def backfill_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build both marts for the range in one job; report rows per day."""
    wh, log, feeds = _setup(spark, folder)
    backfill(wh, log, feeds, S, E, OPEN)
    return rows_per_day_report(wh, S, E)


def mart_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Days of the range on which either mart has no rows."""
    wh, log, feeds = _setup(spark, folder)
    backfill(wh, log, feeds, S, E, OPEN)
    return (rows_per_day_report(wh, S, E)
            .where((F.col("turnover_rows") == 0) | (F.col("balance_rows") == 0))
            .select("on_date", "turnover_rows", "balance_rows"))
