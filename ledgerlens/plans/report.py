"""Form 101: the monthly trial balance, its CSV round trip and its checks."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.columns import (
    date_lit, is_local_currency, ledger_prefix, reporting_period, zero,
)
from ledgerlens.operators import marts
from ledgerlens.operators.temporal import join_version_on_day
from ledgerlens.plans.loads import failed, load_detail_layer, table_row_count_rows
from ledgerlens.plans.marts import DetailTables, backfill
from ledgerlens.runlog import RunLog
from ledgerlens.schemas import ACTIVE, NARROW, PASSIVE, WIDE
from ledgerlens.sources.feeds import FeedTables
from ledgerlens.sources.report_csv import read_csv_by_header, write_csv
from ledgerlens.sources.warehouse import Warehouse

REPORT_KEY = ["from_date", "to_date", "chapter", "ledger_account", "characteristic"]
MONTH_ARGUMENTS = (dt.date(2018, 2, 1), dt.date(2018, 3, 1), dt.date(2018, 4, 1))


def f101_job(wh: Warehouse, log: RunLog, inputs, *on_dates: dt.date) -> int:
    """Compute Form 101 for the period of each of ``on_dates``, in one Spark job, and replace these periods only."""
    with log.run(schemas.F101) as run:
        wh.ensure_all([schemas.BALANCE_MART, schemas.TURNOVER])
        balances, turnover = wh.read(schemas.BALANCE_MART), wh.read(schemas.TURNOVER)
        accounts, ledger = inputs.accounts(), inputs.ledger()
        rows = reduce(DataFrame.unionByName,
                      [marts.f101_report(accounts, ledger, balances, turnover, d) for d in on_dates])
        periods = [dict(zip(("from_date", "to_date"), reporting_period(d))) for d in on_dates]
        run.rows_loaded = wh.replace_partitions(schemas.F101, rows, periods)
    return run.rows_loaded


def read_period(wh: Warehouse, on_date: dt.date) -> DataFrame:
    from_date, to_date, _ = reporting_period(on_date)
    return wh.read(schemas.F101).where((F.col("from_date") == date_lit(from_date)) &
                                       (F.col("to_date") == date_lit(to_date)))


def export_f101(wh: Warehouse, path: str, single_file: bool = True) -> None:
    """Export every stored period, in report column order, to a CSV with a header."""
    write_csv(wh.read(schemas.F101), path, single_file=single_file)


def import_f101(wh: Warehouse, log: RunLog, path: str) -> int:
    """Append an exported report file to the copy table by column name; no deduplication."""
    with log.run(schemas.F101_COPY) as run:
        wh.ensure(schemas.F101_COPY)
        run.rows_loaded = wh.append_by_name(schemas.F101_COPY, read_csv_by_header(wh.spark, path, schemas.F101_SCHEMA))
    return run.rows_loaded


def report_diff(copy: DataFrame, original: DataFrame, column: str = "balance_in_rub") -> DataFrame:
    """Pairs of copy and stored rows with equal period, ledger account and side whose ``column`` differs.

    Chapter is not compared; a pair with a NULL value on either side is not
    listed.
    """
    keys = ["from_date", "to_date", "ledger_account", "characteristic"]
    a = copy.select(*keys, F.col(column).alias(f"{column}_copy"))
    b = original.select(*keys, F.col(column).alias(f"{column}_original"))
    return a.join(b, keys, "inner").where(F.col(f"{column}_copy") != F.col(f"{column}_original"))


def identity_check(report: DataFrame) -> DataFrame:
    """Rows whose closing total differs from opening total plus signed turnover."""
    c = F.col("characteristic")
    # Narrowed so that two additions stay exact at 8 decimals.
    b, d, k = (F.col(n).cast(NARROW) for n in ("balance_in_total", "turn_deb_total", "turn_cre_total"))
    expected = (F.when(c == F.lit(ACTIVE), b + d - k).when(c == F.lit(PASSIVE), b - d + k)
                .otherwise(b)).cast(WIDE)
    return (report.select(*REPORT_KEY, expected.alias("expected_out"), "balance_out_total")
            .where(F.col("balance_out_total") != F.col("expected_out"))
            .withColumn("difference", (F.col("balance_out_total").cast(NARROW) - F.col("expected_out").cast(NARROW))
                        .cast(WIDE)))


def chapter_totals(report: DataFrame) -> DataFrame:
    """Per period, chapter and side: ledger accounts and the four totals."""
    return report.groupBy("from_date", "to_date", "chapter", "characteristic").agg(
        F.count(F.lit(1)).alias("ledger_accounts"),
        *[F.sum(f"{m}_total").cast(WIDE).alias(m) for m in ("balance_in", "turn_deb", "turn_cre", "balance_out")])


def period_compare(report: DataFrame) -> DataFrame:
    """Closing totals of each ledger account in consecutive periods, side by side."""
    periods = report.select("from_date", "to_date").distinct()
    order = Window.orderBy("from_date", "to_date")  # over the handful of stored periods
    pairs = periods.select("from_date", "to_date", F.lag("from_date").over(order).alias("prev_from"),
                           F.lag("to_date").over(order).alias("prev_to")).where(F.col("prev_from").isNotNull())
    key = ["chapter", "ledger_account", "characteristic"]
    curr = report.join(pairs, ["from_date", "to_date"]).select(
        F.col("from_date").alias("month"), *[F.col(k).alias(f"c_{k}") for k in key],
        F.col("balance_out_total").alias("curr_out"))
    prev = (report.withColumnsRenamed({"from_date": "prev_from", "to_date": "prev_to"})
            .join(pairs.select("prev_from", "prev_to", F.col("from_date").alias("p_month")), ["prev_from", "prev_to"])
            .select("p_month", *[F.col(k).alias(f"p_{k}") for k in key], F.col("balance_out_total").alias("prev_out")))
    cond = F.col("month") == F.col("p_month")
    for k in key:
        cond = cond & F.col(f"c_{k}").eqNullSafe(F.col(f"p_{k}"))
    return curr.join(prev, cond, "full").select(
        F.coalesce("month", "p_month").alias("month"),
        *[F.coalesce(f"c_{k}", f"p_{k}").alias(k) for k in key],
        "prev_out", "curr_out",
        (F.coalesce("curr_out", zero(WIDE)).cast(NARROW) - F.coalesce("prev_out", zero(WIDE)).cast(NARROW))
        .cast(WIDE).alias("change"))


def balance_sheet(balances: DataFrame, accounts: DataFrame, day: dt.date) -> DataFrame:
    """Closing rouble balances on ``day`` per ledger account and side, split by currency class."""
    rows = balances.where(F.col("on_date") == date_lit(day))
    matched = join_version_on_day(rows, accounts, "account_rk", "on_date",
                                  ["account_number", "char_type", "currency_code"], how="inner")
    x = F.coalesce(F.col("balance_out_rub").cast(WIDE), zero(WIDE))
    rub = is_local_currency("currency_code")
    return matched.groupBy(ledger_prefix().alias("ledger_account"), F.col("char_type").alias("characteristic")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum(F.when(rub, x).otherwise(zero(WIDE))).cast(WIDE).alias("rub_balance"),
        F.sum(F.when(~rub, x).otherwise(zero(WIDE))).cast(WIDE).alias("val_balance"),
        F.sum(x).cast(WIDE).alias("total_balance"))


def monthly_close(wh: Warehouse, log: RunLog, feeds: FeedTables, on_date: dt.date = dt.date(2018, 2, 1),
                  start: dt.date = schemas.RANGE_START, end: dt.date = schemas.RANGE_END,
                  export_path: str | None = None) -> None:
    """Load all feeds, build both marts, compute Form 101 for ``on_date`` and export it.

    A failed load stops before any mart is changed.  Rerunning gives the same
    tables and file.
    """
    results = load_detail_layer(wh, log, feeds)
    if failed(results):
        raise RuntimeError(f"load failed, marts not built: {results[-1][0]}")
    detail = DetailTables(wh)
    backfill(wh, log, detail, start, end, schemas.OPENING_DAY)
    f101_job(wh, log, detail, on_date)
    with log.run(schemas.F101_EXPORT) as run:
        export_f101(wh, export_path or f"{wh.root}/exports/f101")
        run.rows_loaded = wh.read(schemas.F101).count()


# ------------------------------------------------------------------ queries

def _marts_until(spark: SparkSession, folder: str, end: dt.date):
    wh = Warehouse.fresh(spark)
    log, feeds = RunLog(wh), FeedTables(spark, folder)
    backfill(wh, log, feeds, schemas.RANGE_START, end, schemas.OPENING_DAY)
    return wh, log, feeds


def stored_months(spark: SparkSession, folder: str):
    """A warehouse whose report holds January to March 2018."""
    wh, log, feeds = _marts_until(spark, folder, schemas.RANGE_END)
    f101_job(wh, log, feeds, *MONTH_ARGUMENTS)
    return wh, log, feeds


def stored_january(spark: SparkSession, folder: str):
    """A warehouse whose report holds January 2018."""
    on_date = MONTH_ARGUMENTS[0]
    wh, log, feeds = _marts_until(spark, folder, reporting_period(on_date)[1])
    f101_job(wh, log, feeds, on_date)
    return wh, log, feeds


def f101_report(spark: SparkSession, folder: str) -> DataFrame:
    """Form 101 for January 2018."""
    wh, _, _ = stored_january(spark, folder)
    return read_period(wh, MONTH_ARGUMENTS[0])


def f101_report_all_months(spark: SparkSession, folder: str) -> DataFrame:
    """Form 101 for January, February and March 2018, stored side by side."""
    wh, _, _ = stored_months(spark, folder)
    return wh.read(schemas.F101)


def export_f101_file(spark: SparkSession, folder: str) -> DataFrame:
    """Export all stored periods and read the file back by header."""
    wh, _, _ = stored_months(spark, folder)
    path = f"{wh.root}/exports/f101"
    export_f101(wh, path)
    return read_csv_by_header(spark, path, schemas.F101_SCHEMA)


def import_f101_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Export January, import the file twice into the copy table, return the copy."""
    wh, log, _ = stored_january(spark, folder)
    path = f"{wh.root}/exports/f101"
    export_f101(wh, path)
    import_f101(wh, log, path)
    import_f101(wh, log, path)
    return wh.read(schemas.F101_COPY)


def f101_identity_check(spark: SparkSession, folder: str) -> DataFrame:
    wh, _, _ = stored_months(spark, folder)
    return identity_check(wh.read(schemas.F101))


def f101_chapter_totals(spark: SparkSession, folder: str) -> DataFrame:
    wh, _, _ = stored_months(spark, folder)
    return chapter_totals(wh.read(schemas.F101))


def f101_period_compare(spark: SparkSession, folder: str) -> DataFrame:
    wh, _, _ = stored_months(spark, folder)
    return period_compare(wh.read(schemas.F101))


def f101_mid_month_period(spark: SparkSession, folder: str) -> DataFrame:
    """Form 101 run for 2018-02-01 and for 2018-02-15, both stored.

    The mid-month run covers 2018-01-01 to 2018-02-14; it has its own
    period key, so it is stored beside January instead of replacing it.
    """
    mid = dt.date(2018, 2, 15)
    wh, log, feeds = _marts_until(spark, folder, reporting_period(mid)[1])
    f101_job(wh, log, feeds, MONTH_ARGUMENTS[0], mid)
    return wh.read(schemas.F101)


def preview_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the stored report."""
    wh, _, _ = stored_months(spark, folder)
    return wh.read(schemas.F101).limit(n)


def balance_sheet_on_date(spark: SparkSession, folder: str, day: dt.date = schemas.RANGE_END) -> DataFrame:
    wh, _, feeds = _marts_until(spark, folder, day)
    return balance_sheet(wh.read_days(schemas.BALANCE_MART, day, day), feeds.accounts(), day)


def monthly_close_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the month-end chain and return the stored January report."""
    wh = Warehouse.fresh(spark)
    monthly_close(wh, RunLog(wh), FeedTables(spark, folder))
    return read_period(wh, MONTH_ARGUMENTS[0])


ALL_TABLES = (schemas.BALANCES, schemas.POSTINGS, schemas.ACCOUNTS, schemas.CURRENCIES, schemas.RATES,
              schemas.LEDGER, schemas.TURNOVER, schemas.BALANCE_MART, schemas.F101)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of every detail table and mart after the month-end chain."""
    wh = Warehouse.fresh(spark)
    monthly_close(wh, RunLog(wh), FeedTables(spark, folder))
    return table_row_count_rows(wh, ALL_TABLES)
