"""Column expressions shared by the jobs.  All are built-in Spark functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.schemas import ACTIVE, LOCAL_CURRENCY_CODES, MONEY, OPEN_END, PASSIVE, RATE, WIDE


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(d: dt.date | str) -> Column:
    """A typed DATE literal."""
    return F.lit(dt.date.fromisoformat(d) if isinstance(d, str) else d)


def parse_date(c: Column | str, fmt: str) -> Column:
    """Parse a date text with a Java pattern; NULL when it does not parse.

    Patterns with single letters (``d.M.yyyy``) accept both ``9.1.2018`` and
    ``09.01.2018``; impossible dates such as ``31.02.2018`` become NULL so
    that validation can count them.
    """
    return F.try_to_date(col_or_name(c), fmt)


def cut_code(c: Column | str, n: int = 3) -> Column:
    """First ``n`` characters of a code, with nothing trimmed first."""
    return F.substring(col_or_name(c), 1, n)


def empty_to_null(c: Column | str) -> Column:
    return F.nullif(col_or_name(c), F.lit(""))


def ledger_prefix(account_number: Column | str = "account_number") -> Column:
    """Second-order ledger account: the first five characters of the account number."""
    return F.substring(col_or_name(account_number), 1, 5)


def ledger_number(prefix: Column) -> Column:
    """The ledger prefix as an integer, NULL when it is not a number."""
    return prefix.try_cast("int")


def open_end(c: Column | str) -> Column:
    """An end date where NULL means open."""
    return F.coalesce(col_or_name(c), date_lit(OPEN_END))


def is_local_currency(code: Column | str = "currency_code") -> Column:
    return col_or_name(code).isin(*LOCAL_CURRENCY_CODES)


def currency_class(code: Column | str = "currency_code") -> Column:
    """'rub' for rouble accounts, 'val' for other codes, NULL when unknown."""
    code = col_or_name(code)
    return F.when(code.isNull(), F.lit(None).cast("string")).when(is_local_currency(code), "rub").otherwise("val")


def side_sign(char_type: Column | str = "char_type") -> Column:
    """+1 for an active account, -1 for a passive one, 0 for any other letter."""
    c = col_or_name(char_type)
    return F.when(c == F.lit(ACTIVE), F.lit(1)).when(c == F.lit(PASSIVE), F.lit(-1)).otherwise(F.lit(0))


def signed_movement(debit: Column | str, credit: Column | str, char_type: Column | str = "char_type") -> Column:
    """Balance change of a day: debit − credit for active, credit − debit for passive accounts."""
    delta = F.coalesce(col_or_name(debit), zero()) - F.coalesce(col_or_name(credit), zero())
    return (side_sign(char_type) * delta).cast(MONEY)


def zero(t=MONEY) -> Column:
    return F.lit(0).cast(t)


def unit_rate() -> Column:
    """Rate 1, typed so that amount × rate keeps all 16 decimals."""
    return F.lit(1).cast(RATE)


def to_roubles(amount: Column | str, rate: Column | str) -> Column:
    """amount × rate (1 when missing), rounded half away from zero to 8 decimals."""
    product = col_or_name(amount).cast(MONEY) * F.coalesce(col_or_name(rate), unit_rate())
    return product.cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column, as decimal(38,8)."""
    return F.sum(col_or_name(c)).cast(WIDE)


def reporting_period(on_date: dt.date) -> tuple[dt.date, dt.date, dt.date]:
    """(from_date, to_date, opening_day) of the report run on ``on_date``.

    from_date is the first day of the previous month, to_date the day before
    the argument and the opening day the day before from_date.  A mid-month
    argument therefore gives a period longer than a month.
    """
    first = on_date.replace(day=1)
    from_date = (first - dt.timedelta(days=1)).replace(day=1)
    to_date = on_date - dt.timedelta(days=1)
    return from_date, to_date, from_date - dt.timedelta(days=1)


def day_spine(spark, start: dt.date, end: dt.date, name: str = "on_date") -> DataFrame:
    """One row per calendar day from start to end, weekends included."""
    if end < start:
        return spark.range(0).select(date_lit(start).alias(name)).limit(0)
    return spark.range(1).select(F.explode(F.sequence(date_lit(start), date_lit(end))).alias(name))


def month_start(c: Column | str) -> Column:
    return F.trunc(col_or_name(c), "month").cast("date")
