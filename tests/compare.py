"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ("posting_feed", "balance_feed", "account_feed", "currency_feed", "rate_feed", "ledger_feed", "run_log")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    names, expected = sql_rows(con, sql)
    if [n.lower() for n in names] != [c.lower() for c in df.columns]:
        return f"columns differ: spark {df.columns} sql {names}"
    got = spark_rows(df)
    if got == expected:
        return None
    missing = list((expected - got).elements())[:limit]
    extra = list((got - expected).elements())[:limit]
    return (f"rows spark={sum(got.values())} sql={sum(expected.values())}; "
            f"missing {missing}; extra {extra}")
