"""Table schemas, keys, limits and business constants."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(23, 8)
RATE = T.DecimalType(14, 8)
WIDE = T.DecimalType(38, 8)
# Sums narrowed before they are added or subtracted: decimal(38,8) + decimal(38,8) would lose decimals, decimal(36,8)
# sums stay exact (the amounts fit in 28 integer digits).
NARROW = T.DecimalType(36, 8)

# Side letters of an account: Cyrillic "А" (U+0410) marks an active account,
# Cyrillic "П" (U+041F) a passive one.  Look-alike Latin letters are neither.
ACTIVE = "А"
PASSIVE = "П"

# Numeric currency codes that mean roubles (the old and the current code).
LOCAL_CURRENCY_CODES = ("810", "643")

# End date that stands for an open validity interval.
OPEN_END = dt.date(9999, 12, 31)

# Default business calendar of the data set.
OPENING_DAY = dt.date(2017, 12, 31)
RANGE_START = dt.date(2018, 1, 1)
RANGE_END = dt.date(2018, 3, 31)

# Stored table names, as used in the run log.
BALANCES = "ds.ft_balance_f"
POSTINGS = "ds.ft_posting_f"
ACCOUNTS = "ds.md_account_d"
CURRENCIES = "ds.md_currency_d"
RATES = "ds.md_exchange_rate_d"
LEDGER = "ds.md_ledger_account_s"
TURNOVER = "dm.dm_account_turnover_f"
BALANCE_MART = "dm.dm_account_balance_f"
F101 = "dm.dm_f101_round_f"
F101_COPY = "dm.dm_f101_round_f_v2"
# Name of the report file's exports in the run log.
F101_EXPORT = "export.dm_f101_round_f"
RUN_LOG = "logs.etl_log"
MART_PROGRESS = "logs.mart_progress"
POSTING_DELIVERIES = "logs.posting_deliveries"
MART_CHANGES = "logs.mart_changes"
TURNOVER_CHANGES = "dm.dm_account_turnover_changes"
BALANCE_CHANGES = "dm.dm_account_balance_changes"
F101_CHANGES = "dm.dm_f101_round_changes"
TURNOVER_KNOWN = "dm.dm_account_turnover_known_f"
BALANCE_INTERVALS = "dm.dm_account_balance_intervals_f"
DAY_CLOSES = "dm.dm_day_closes_f"


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


S, L, D, I = T.StringType(), T.LongType(), T.DateType(), T.IntegerType()

BALANCE_SCHEMA = _struct(
    ("on_date", D, False), ("account_rk", L, False), ("currency_rk", L, True), ("balance_out", MONEY, True)
)
POSTING_SCHEMA = _struct(
    ("oper_date", D, False), ("credit_account_rk", L, False), ("debet_account_rk", L, False),
    ("credit_amount", MONEY, True), ("debet_amount", MONEY, True),
)
ACCOUNT_SCHEMA = _struct(
    ("data_actual_date", D, False), ("data_actual_end_date", D, False), ("account_rk", L, False),
    ("account_number", S, False), ("char_type", S, False), ("currency_rk", L, False), ("currency_code", S, False),
)
CURRENCY_SCHEMA = _struct(
    ("currency_rk", L, False), ("data_actual_date", D, False), ("data_actual_end_date", D, True),
    ("currency_code", S, True), ("code_iso_char", S, True),
)
RATE_SCHEMA = _struct(
    ("data_actual_date", D, False), ("data_actual_end_date", D, True), ("currency_rk", L, False),
    ("reduced_cource", RATE, True), ("code_iso_num", S, True),
)
LEDGER_SCHEMA = _struct(
    ("chapter", S, True), ("chapter_name", S, True), ("section_number", I, True), ("section_name", S, True),
    ("subsection_name", S, True), ("ledger1_account", I, True), ("ledger1_account_name", S, True),
    ("ledger_account", I, False), ("ledger_account_name", S, True), ("characteristic", S, True),
    ("start_date", D, False), ("end_date", D, True),
)
TURNOVER_SCHEMA = _struct(
    ("on_date", D, True), ("account_rk", L, False), ("credit_amount", MONEY, True),
    ("credit_amount_rub", MONEY, True), ("debet_amount", MONEY, True), ("debet_amount_rub", MONEY, True),
)
BALANCE_MART_SCHEMA = _struct(
    ("on_date", D, True), ("account_rk", L, False), ("balance_out", MONEY, True), ("balance_out_rub", MONEY, True)
)
# The turnover mart on two time axes: business day, and the days on which each state was the latest known.
TURNOVER_KNOWN_SCHEMA = T.StructType(TURNOVER_SCHEMA.fields[:2] + [
    T.StructField("known_from", D, False), T.StructField("known_to", D)] + TURNOVER_SCHEMA.fields[2:])
BALANCE_INTERVALS_SCHEMA = _struct(
    ("account_rk", L, False), ("from_date", D, False), ("to_date", D, False), ("balance_out", MONEY, True),
    ("balance_out_rub", MONEY, True),
)
# Balances per side letter as they stood when the day was closed.
DAY_CLOSES_SCHEMA = _struct(
    ("on_date", D, False), ("characteristic", S, True), ("accounts", L, False), ("first_close_rub", WIDE, True),
)
F101_MEASURES = tuple(
    f"{m}_{c}" for m in ("balance_in", "turn_deb", "turn_cre", "balance_out") for c in ("rub", "val", "total")
)
F101_SCHEMA = _struct(
    ("from_date", D, True), ("to_date", D, True), ("chapter", S, True), ("ledger_account", S, True),
    ("characteristic", S, True), *[(m, WIDE, True) for m in F101_MEASURES],
)
RUN_LOG_SCHEMA = _struct(
    ("log_id", S, False), ("start_time", T.TimestampType(), True), ("end_time", T.TimestampType(), True),
    ("table_name", S, True), ("status", S, True), ("rows_loaded", L, True), ("error_message", S, True),
)

# The load history as other systems deliver it, with numeric run ids.
DELIVERED_RUN_LOG_SCHEMA = T.StructType([T.StructField("log_id", L, False)] + RUN_LOG_SCHEMA.fields[1:])


def _changes(keys: list[T.StructField], values: list[T.StructField]) -> T.StructType:
    """Changed rows of a mart: which change, the key, whether the row was and is there, the values before and after."""
    sides = [T.StructField(f"{v.name}_{side}", v.dataType) for v in values for side in ("before", "after")]
    flags = [T.StructField(n, T.BooleanType(), False) for n in ("was_stored", "is_stored")]
    return T.StructType([T.StructField("change_id", S, False), *keys, *flags, *sides])


TURNOVER_CHANGES_SCHEMA = _changes(TURNOVER_SCHEMA.fields[:2], TURNOVER_SCHEMA.fields[2:])
BALANCE_CHANGES_SCHEMA = _changes(BALANCE_MART_SCHEMA.fields[:2], BALANCE_MART_SCHEMA.fields[2:])
F101_CHANGES_SCHEMA = _changes(F101_SCHEMA.fields[:5], F101_SCHEMA.fields[5:])
# A change is ``ready`` when its rows are written and ``applied`` when the marts hold them.
MART_CHANGES_SCHEMA = _struct(("change_id", S, False), ("status", S, False), ("noted_at", T.TimestampType(), False))

# Days a mart backfill has finished: both marts are written for the day.
MART_PROGRESS_SCHEMA = _struct(
    ("backfill_id", S, False), ("range_start", D, False), ("range_end", D, False),
    # NULL in the row that records a backfill's start.
    ("on_date", D, True), ("finished_at", T.TimestampType(), False),
)
# Delivery files whose postings a version of the posting table holds.
POSTING_DELIVERIES_SCHEMA = _struct(
    ("version", S, False), ("feed_date", D, False), ("rows_loaded", L, False),
    ("finished_at", T.TimestampType(), False),
)


@dataclass(frozen=True)
class FeedSpec:
    """How one delivered feed becomes a detail table.

    ``keys`` is the primary key (empty for the keyless posting feed),
    ``required`` the NOT NULL columns, ``max_length`` the text limits, and
    ``update_columns`` restricts what a repeated key overwrites (the other
    columns keep the key's first line).  ``date_format`` is the pattern of
    business dates in the CSV delivery and ``encoding`` its character set.
    ``delivered_on`` names the column with a line's delivery date, in a feed
    that has one instead of ``feed_seq``.
    """

    table: str
    feed: str
    schema: T.StructType
    keys: tuple[str, ...]
    required: tuple[str, ...]
    max_length: dict[str, int] = field(default_factory=dict)
    update_columns: tuple[str, ...] | None = None
    cut_to_three: tuple[str, ...] = ()
    date_format: str = "yyyy-MM-dd"
    encoding: str = "UTF-8"
    partition_by: tuple[str, ...] = ()
    length_rules: dict[str, tuple[str, ...]] = field(default_factory=dict)
    delivered_on: str | None = None

    @property
    def feed_schema(self) -> T.StructType:
        """Columns of the delivered feed table: the detail columns and the line's place in its delivery."""
        place = T.StructField(self.delivered_on, D) if self.delivered_on else T.StructField("feed_seq", L)
        return T.StructType(self.schema.fields + [place])

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def null_rule(self) -> str:
        return "null_key" if set(self.required) == set(self.keys) else "null_column"


FEEDS: dict[str, FeedSpec] = {  # keyed by detail table name
    s.table: s
    for s in (
        FeedSpec(BALANCES, "balance_feed", BALANCE_SCHEMA, ("on_date", "account_rk"),
                 ("on_date", "account_rk"), date_format="d.M.yyyy", partition_by=("on_date",)),
        FeedSpec(POSTINGS, "posting_feed", POSTING_SCHEMA, (),
                 ("oper_date", "credit_account_rk", "debet_account_rk"), date_format="d-M-yyyy",
                 partition_by=("delivery", "oper_date"), delivered_on="feed_date"),
        FeedSpec(ACCOUNTS, "account_feed", ACCOUNT_SCHEMA, ("data_actual_date", "account_rk"),
                 tuple(f.name for f in ACCOUNT_SCHEMA.fields),
                 max_length={"account_number": 20, "char_type": 1, "currency_code": 3},
                 length_rules={"long_account_number": ("account_number",), "long_char_type": ("char_type",),
                               "long_currency_code": ("currency_code",)}),
        FeedSpec(CURRENCIES, "currency_feed", CURRENCY_SCHEMA, ("currency_rk", "data_actual_date"),
                 ("currency_rk", "data_actual_date"), cut_to_three=("currency_code", "code_iso_char"),
                 encoding="ISO-8859-1"),
        FeedSpec(RATES, "rate_feed", RATE_SCHEMA, ("data_actual_date", "currency_rk"),
                 ("data_actual_date", "currency_rk")),
        FeedSpec(LEDGER, "ledger_feed", LEDGER_SCHEMA, ("ledger_account", "start_date"),
                 ("ledger_account", "start_date"),
                 max_length={"chapter": 1, "characteristic": 1, "chapter_name": 16, "section_name": 22,
                             "subsection_name": 21, "ledger1_account_name": 47, "ledger_account_name": 153},
                 update_columns=("chapter", "ledger_account_name", "end_date"),
                 length_rules={"long_text": ("chapter", "characteristic", "chapter_name", "section_name",
                                             "subsection_name", "ledger1_account_name", "ledger_account_name")}),
    )
}

# Order in which the detail layer is loaded.
LOAD_ORDER = (BALANCES, POSTINGS, ACCOUNTS, CURRENCIES, RATES, LEDGER)

# A stored posting also names the load that wrote it: ``full`` for a full refresh, a delivery file's date, or a
# stream's micro-batch.  A load that runs again replaces its own rows.
FULL_REFRESH = "full"
STORED_POSTING_SCHEMA = T.StructType(POSTING_SCHEMA.fields + [T.StructField("delivery", S, False)])

MART_SCHEMAS = {
    TURNOVER: TURNOVER_SCHEMA,
    BALANCE_MART: BALANCE_MART_SCHEMA,
    F101: F101_SCHEMA,
    F101_COPY: F101_SCHEMA,
    TURNOVER_CHANGES: TURNOVER_CHANGES_SCHEMA,
    BALANCE_CHANGES: BALANCE_CHANGES_SCHEMA,
    F101_CHANGES: F101_CHANGES_SCHEMA,
    MART_CHANGES: MART_CHANGES_SCHEMA,
    TURNOVER_KNOWN: TURNOVER_KNOWN_SCHEMA,
    BALANCE_INTERVALS: BALANCE_INTERVALS_SCHEMA,
    DAY_CLOSES: DAY_CLOSES_SCHEMA,
}
MART_PARTITIONS = {
    TURNOVER: ("on_date",),
    BALANCE_MART: ("on_date",),
    F101: ("from_date", "to_date"),
    TURNOVER_CHANGES: ("change_id",),
    BALANCE_CHANGES: ("change_id",),
    F101_CHANGES: ("change_id",),
    TURNOVER_KNOWN: ("on_date",),
    DAY_CLOSES: ("on_date",),
}

FEED_BY_NAME: dict[str, FeedSpec] = {spec.feed: spec for spec in FEEDS.values()}
