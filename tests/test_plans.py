"""Physical plans: filters reach the scan, hot keys are combined before shuffles, no slow operators."""

from __future__ import annotations

import datetime as dt
import re

from ledgerlens import schemas
from ledgerlens.operators import marts
from ledgerlens.plans import analytics, history
from ledgerlens.sources.feeds import FeedTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_turnover_plan(spark, small_dir):
    f = FeedTables(spark, small_dir)
    df = marts.account_turnover(f.postings(), f.accounts(), f.rates(), schemas.RANGE_START, schemas.RANGE_END)
    text = _formatted(df)
    assert "PushedFilters: [IsNotNull(oper_date), GreaterThanOrEqual(oper_date,2018-01-01)" in text
    assert "partial_sum" in text  # combined per partition before the exchange
    for slow in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert slow not in text
    # Only the columns the job uses are read from the posting feed.
    assert "ReadSchema: struct<oper_date:date,credit_account_rk:bigint,debet_account_rk:bigint,credit_amount" in text
    # The last-line-per-key merge of accounts reads only what the join needs.
    assert "ReadSchema: struct<data_actual_date:date,data_actual_end_date:date,account_rk:bigint,currency_rk:bigint," \
           "feed_seq:bigint>" in text


def test_turnover_is_not_joined_after_it_is_summed(spark, small_dir):
    f = FeedTables(spark, small_dir)
    df = marts.account_turnover(f.postings(), f.accounts(), f.rates(), schemas.RANGE_START, schemas.RANGE_END)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # From the top: a join above the sums would shuffle them again, by account.
    assert "Join" not in plan[:plan.index("Union")]


def test_statements_shuffle_the_entries_once(spark, small_dir):
    plan = _plan(history.q_posting_statements(spark, small_dir))
    assert plan.count("Generate inline") == 2  # the entries, and the legs of the turnover
    assert plan.count("REPARTITION_BY_COL") == 1 and "_block" not in plan


def test_balance_window_is_partitioned_by_account(spark, small_dir):
    m = analytics.MartFrames(spark, small_dir)
    text = _formatted(m.balances())
    assert "Window" in text
    assert "SinglePartition" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_balance_chain_shuffles_events_and_spells_out_days_last(spark, small_dir):
    f = FeedTables(spark, small_dir)
    accounts, rates = f.accounts(), f.rates()
    turnover = marts.account_turnover(f.postings(), accounts, rates, schemas.RANGE_START, schemas.RANGE_END)
    previous = marts.opening_balances(f.balances(), accounts, rates, schemas.OPENING_DAY)
    plan = _plan(marts.roll_balances(accounts, turnover, previous, schemas.RANGE_START, schemas.RANGE_END))
    # From the top: days are generated last, and neither they nor their intervals are shuffled after the chain's windows.
    generate, window, exchange = (plan.index(op) for op in ("Generate explode(sequence(", "Window", "Exchange"))
    assert generate < window < exchange
    # All windows of the chain share one exchange of events by account.
    assert not re.search(r"hashpartitioning\(account_rk#\d+L, _run", plan)
    # They also share one sort, so a task holds its events once.
    assert len(re.findall(r"Sort \[account_rk#\d+L ASC", plan[:exchange])) == 1
    assert "SinglePartition" not in plan


def test_top_k_keeps_only_k_rows_per_partition_before_the_shuffle(spark, small_dir):
    df = analytics.top_accounts_by_turnover(analytics.MartFrames(spark, small_dir).turnover())
    assert "WindowGroupLimit" in _formatted(df)


def test_point_lookup_pushes_the_key_to_the_scan(spark, small_dir):
    text = _formatted(analytics.q_lookup_balance(spark, small_dir))
    assert "EqualTo(account_rk,24017)" in text


def test_statement_reads_only_postings_of_its_account(spark, small_dir):
    text = _formatted(analytics.q_account_statement(spark, small_dir, 24033))
    assert "Or(EqualTo(credit_account_rk,24033),EqualTo(debet_account_rk,24033))" in text


def test_form_101_plan_has_no_product_joins(spark, small_dir):
    m = analytics.MartFrames(spark, small_dir, end=dt.date(2018, 1, 31))
    df = marts.f101_report(m.accounts(), m.feeds.ledger(), m.balances(), m.turnover(), dt.date(2018, 2, 1))
    text = _formatted(df)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
