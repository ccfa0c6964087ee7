"""Balances and Form 101 against the day-by-day model, and safe restarts of the mart jobs."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

import example
from ledgerlens import schemas
from ledgerlens.operators.temporal import OverlappingVersionsError
from ledgerlens.plans import analytics, closing, controls, history, marts, report
from ledgerlens.runlog import RunLog
from ledgerlens.sources.warehouse import Warehouse
from model import CENT8, Bank

OPEN, JAN1, END = schemas.OPENING_DAY, dt.date(2018, 1, 1), schemas.RANGE_END


@pytest.fixture(scope="module")
def bank(small_dir):
    return Bank(small_dir, OPEN, END)


def test_balances_equal_the_model(spark, small_dir, bank):
    rows = marts.account_balance_range(spark, small_dir).collect()
    assert {(r.on_date, r.account_rk): (r.balance_out, r.balance_out_rub) for r in rows} == bank.balances
    assert len(rows) == len(bank.balances)


def test_form_101_equals_the_model(spark, small_dir, bank):
    rows = report.f101_mid_month_period(spark, small_dir).collect()
    for last in (dt.date(2018, 1, 31), dt.date(2018, 2, 14)):
        stored = {(r.chapter, r.ledger_account, r.characteristic): [r[m] for m in schemas.F101_MEASURES]
                  for r in rows if r.to_date == last}
        assert stored == bank.form_101(JAN1, last)


def overlapping(spark):
    first = (dt.date(2017, 12, 1), example.OPEN, 1, "30102810000000000001", example.A, 34, "643")
    return example.accounts(spark, [first, (dt.date(2018, 1, 5), *first[1:])])


def test_overlapping_versions_stop_a_backfill_before_any_write(spark):
    wh = Warehouse.fresh(spark, "overlap")
    with pytest.raises(OverlappingVersionsError):
        marts.backfill(wh, RunLog(wh), example.Inputs(spark, accounts=overlapping(spark)), JAN1, JAN1, OPEN)
    assert not wh.exists(schemas.BALANCE_MART) or wh.read(schemas.BALANCE_MART).isEmpty()


def test_overlapping_versions_stop_analyses(spark, small_dir):
    frames = analytics.MartFrames(spark, small_dir)
    frames.feeds.accounts = lambda: overlapping(spark)
    for result in (frames.turnover, frames.balances, frames.accounts):
        with pytest.raises(OverlappingVersionsError):
            result()


def test_second_backfill_stopped_early_is_resumed(spark, monkeypatch):
    wh, end = Warehouse.fresh(spark, "second"), dt.date(2018, 1, 12)
    log = RunLog(wh)
    marts.backfill(wh, log, example.Inputs(spark), JAN1, end, OPEN)
    changed = example.Inputs(spark, postings=example.postings(spark, [(dt.date(2018, 1, 9), 2, 1, example.Decimal(7), example.Decimal(7))]))
    with monkeypatch.context() as patch:
        patch.setattr(marts, "balance_job", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            marts.backfill(wh, log, changed, JAN1, end, OPEN)
    assert marts.resume_backfill(wh, log, changed, JAN1, end, OPEN) == JAN1
    last = wh.read_days(schemas.BALANCE_MART, end, end).where("account_rk = 1").first()
    assert last.balance_out == 1007


# ------------------------------------------------------------ queries over the marts

MONTHS = [(JAN1, dt.date(2018, 1, 31)), (dt.date(2018, 2, 1), dt.date(2018, 2, 28)), (dt.date(2018, 3, 1), END)]


@pytest.fixture(scope="module")
def reports(bank):
    """Form 101 of the three months, by (first day, last day, chapter, ledger account, side)."""
    return {(*month, *line): dict(zip(schemas.F101_MEASURES, values))
            for month in MONTHS for line, values in bank.form_101(*month).items()}


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_statement_of_an_account(spark, small_dir, bank):
    account = 24033
    days = sorted(day for day, a in bank.balances if a == account and day >= JAN1)
    expected = []
    for day in days:
        debit, credit = bank.turnover.get((day, account), (0, 0))
        before = bank.balances.get((day - dt.timedelta(1), account), (None, None))[0]
        expected.append((day, before, debit, credit, *bank.balances[day, account]))
    assert days and rows(analytics.q_account_statement(spark, small_dir, account)) == sorted(expected, key=repr)


def test_dormant_accounts_and_negative_balances(spark, small_dir, bank):
    lo, hi = analytics.FEB
    moved = {account for day, account in bank.turnover if lo <= day <= hi}
    valid = {a for a, versions in bank.accounts.items()
             for v in versions if v["data_actual_date"] <= hi and v["data_actual_end_date"] >= lo}
    assert set(rows(analytics.q_dormant_accounts(spark, small_dir))) == {
        (a, bank.balances.get((hi, a), (None,))[0]) for a in valid - moved}
    negative = [(a, bank.version(a, END)["char_type"], bank.version(a, END)["currency_code"], *values)
                for (day, a), values in bank.balances.items() if day == END and values[0] < 0]
    assert negative and rows(analytics.q_negative_balances(spark, small_dir)) == sorted(negative, key=repr)


def test_rows_per_day_and_missing_days(spark, small_dir, bank):
    got = {r.on_date: r for r in marts.backfill_marts(spark, small_dir).collect()}
    assert len(got) == 90
    turnover = Counter(day for day, _ in bank.turnover_rows())
    for day, row in got.items():
        balances = [v[1] for (d, _), v in bank.balances.items() if d == day]
        assert (row.turnover_rows, row.balance_rows, row.balance_rub_total) == (turnover[day], len(balances), sum(balances))
    empty = [(d, r.turnover_rows, r.balance_rows) for d, r in sorted(got.items()) if not r.turnover_rows or not r.balance_rows]
    assert empty and rows(marts.mart_completeness(spark, small_dir)) == empty


def test_checks_and_summaries_of_the_stored_reports(spark, small_dir, reports):
    wh, _, _ = report.stored_months(spark, small_dir)
    stored = wh.read(schemas.F101)
    assert {tuple(r)[:5]: dict(zip(schemas.F101_MEASURES, tuple(r)[5:])) for r in stored.collect()} == reports
    broken, chapters, closing = [], {}, {}
    for (first, last, chapter, ledger, side), v in reports.items():
        sign = {schemas.ACTIVE: 1, schemas.PASSIVE: -1}.get(side, 0)
        expected = v["balance_in_total"] + sign * (v["turn_deb_total"] - v["turn_cre_total"])
        if expected != v["balance_out_total"]:
            broken.append((first, last, chapter, ledger, side, expected, v["balance_out_total"], v["balance_out_total"] - expected))
        total = chapters.setdefault((first, last, chapter, side), [0, 0, 0, 0, 0])
        for i, x in enumerate([1, *[v[f"{m}_total"] for m in ("balance_in", "turn_deb", "turn_cre", "balance_out")]]):
            total[i] += x
        closing[first, chapter, ledger, side] = v["balance_out_total"]
    assert broken and rows(report.identity_check(stored)) == sorted(broken, key=repr)
    assert rows(report.chapter_totals(stored)) == sorted(((*k, *v) for k, v in chapters.items()), key=repr)
    compared = []
    for (before, _), (month, _) in zip(MONTHS, MONTHS[1:]):
        for line in {k[1:] for k in closing if k[0] in (before, month)}:
            old, new = closing.get((before, *line)), closing.get((month, *line))
            compared.append((month, *line, old, new, (new or 0) - (old or 0)))
    assert rows(report.period_compare(stored)) == sorted(compared, key=repr)


def test_balance_sheet(spark, small_dir, bank):
    expected = {}
    for (day, account), (_, roubles) in bank.balances.items():
        if day == END:
            version = bank.version(account, day)
            line = expected.setdefault((version["account_number"][:5], version["char_type"]), [0, 0, 0, 0])
            line[0] += 1
            line[1 if version["currency_code"] in ("810", "643") else 2] += roubles
            line[3] += roubles
    assert rows(report.balance_sheet_on_date(spark, small_dir)) == sorted(((*k, *v) for k, v in expected.items()), key=repr)


# ------------------------------------------------------------ controls and history

def test_balance_intervals_spell_out_the_mart(spark, small_dir, bank):
    got = history.q_balance_intervals(spark, small_dir).collect()
    spelled = {(r.from_date + dt.timedelta(i), r.account_rk): (r.balance_out, r.balance_out_rub)
               for r in got for i in range((r.to_date - r.from_date).days + 1)}
    assert spelled == bank.balances
    ends = {(r.account_rk, r.to_date + dt.timedelta(1)): (r.balance_out, r.balance_out_rub) for r in got}
    assert all(ends.get((r.account_rk, r.from_date)) != (r.balance_out, r.balance_out_rub) for r in got)


def test_delivered_balances_against_the_mart(spark, small_dir, bank):
    expected = []
    for b in bank.latest(small_dir, "balance_feed", "on_date", "account_rk"):
        computed = bank.balances.get((b["on_date"], b["account_rk"]), (None,))[0]
        if JAN1 <= b["on_date"] <= END and b["balance_out"] != computed:
            missing = b["balance_out"] is None or computed is None
            expected.append((b["on_date"], b["account_rk"], b["balance_out"], computed,
                             None if missing else b["balance_out"] - computed))
    assert expected and rows(controls.q_snapshot_reconciliation(spark, small_dir)) == sorted(expected, key=repr)


def test_revaluation_rounds_every_account(spark, small_dir, bank):
    rates = bank.latest(small_dir, "rate_feed", "data_actual_date", "currency_rk")
    expected = {}
    for (day, account), (balance, book) in bank.balances.items():
        version = bank.version(account, day)
        if day not in controls.MONTH_ENDS or version["currency_code"] in ("810", "643"):
            continue
        covering = [r for r in rates if r["currency_rk"] == version["currency_rk"] and r["data_actual_date"] <= day
                    <= (r["data_actual_end_date"] or dt.date.max)]
        rate = max(covering, key=lambda r: r["data_actual_date"])["reduced_cource"] if covering else None
        line = expected.setdefault((day, version["currency_rk"], version["char_type"]), [0, 0, None if rate is None else 0])
        line[0] += balance
        line[1] += book
        if rate is not None:
            line[2] += (balance * rate).quantize(CENT8, ROUND_HALF_UP)
    full = [(*k, a, b, c, None if c is None else c - b) for k, (a, b, c) in expected.items()]
    assert any(r[5] is None for r in full) or len(full) > 5
    assert rows(controls.q_currency_revaluation(spark, small_dir)) == sorted(full, key=repr)


def test_debits_against_credits(spark, small_dir, bank):
    expected = {}
    for p in bank.postings:
        day = p["oper_date"]
        legs = [(bank.version(p[f"{s}_account_rk"], day) or {}).get("currency_rk") for s in ("debet", "credit")]
        line = expected.setdefault((day, *legs), [0, 0, 0, 0])
        line[0] += 1
        line[1] += p["debet_amount"] != p["credit_amount"]
        line[2] += p["debet_amount"] or 0
        line[3] += p["credit_amount"] or 0
    full = []
    for (day, debit, credit), (n, unequal, *sums) in expected.items():
        roubles = [(x * (bank.rates.get((c, day)) or 1) * Decimal(1)).quantize(CENT8, ROUND_HALF_UP)
                   for x, c in zip(sums, (debit, credit))]
        full.append((day, debit, credit, n, unequal, *roubles, roubles[0] - roubles[1]))
    assert rows(controls.q_double_entry_check(spark, small_dir)) == sorted(full, key=repr)


def test_turnover_reads_as_it_was_known(spark, small_dir):
    known = history.q_turnover_as_known(spark, small_dir).cache()
    for day in (dt.date(2018, 1, 20), dt.date(2018, 2, 28), dt.date(2018, 4, 30)):
        then = Bank(small_dir, OPEN, END, delivered=lambda p, day=day: p["feed_date"] <= day)
        got = {(r[0], r[1]): tuple(r)[2:] for r in history.turnover_known_on(known, day).collect()}
        assert got == then.turnover_rows()
    known.unpersist()


def test_statements_end_with_the_balance_of_the_day(spark, small_dir, bank):
    statements = {}
    for r in history.q_posting_statements(spark, small_dir).collect():
        statements.setdefault((r.on_date, r.account_rk), []).append(r)
    lines = {}
    for p in bank.postings:
        if JAN1 <= p["oper_date"] <= END:
            for own, other, side in (("debet", "credit", "debit"), ("credit", "debet", "credit")):
                lines.setdefault((p["oper_date"], p[f"{own}_account_rk"]), []).append(
                    (p["feed_date"], p[f"{other}_account_rk"], side == "credit", p[f"{own}_amount"] is not None, p[f"{own}_amount"] or 0))
    assert statements.keys() == lines.keys()
    for (day, account), entries in statements.items():
        entries.sort(key=lambda r: r.line_no)
        assert [r.line_no for r in entries] == list(range(1, len(entries) + 1))
        version, balance = bank.version(account, day), (bank.balances.get((day - dt.timedelta(1), account)) or (0,))[0] or 0
        for r, (_, counter, credit, known, amount) in zip(entries, sorted(lines[day, account])):
            assert (r.counter_account_rk, r.side, r.amount) == (counter, "credit" if credit else "debit", amount if known else None)
            if version:
                sign = {"А": 1, "П": -1}.get(version["char_type"], 0)
                balance += sign * (-amount if credit else amount)
            assert r.balance_after == (balance if version else None)


def test_daily_closes_equal_the_model_of_each_morning(spark, small_dir, bank):
    rows = closing.daily_close(spark, small_dir).collect()
    assert len({r.on_date for r in rows}) == 90

    def sums(books, day):
        totals = {}
        for (on_date, account), (_, roubles) in books.balances.items():
            if on_date == day:
                side = books.version(account, day)["char_type"]
                number, total = totals.get(side, (0, Decimal(0)))
                totals[side] = number + 1, total + roubles
        return totals

    for day in (JAN1, dt.date(2018, 1, 13), dt.date(2018, 2, 1), END):
        morning = Bank(small_dir, OPEN, day, lambda p: p["feed_date"] <= day + dt.timedelta(days=1))
        final = sums(bank, day)
        assert {r.characteristic: (r.accounts, r.first_close_rub, r.final_rub) for r in rows if r.on_date == day} == {
            side: (*closed, final[side][1]) for side, closed in sums(morning, day).items()}
