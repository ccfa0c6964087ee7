"""Queries against their reference SQL (DuckDB) on the smallest test tables."""

from __future__ import annotations

import pytest

from compare import diff, duck
from ledgerlens.plans import analytics, loads, marts, quality, reference_sql

QUERIES = {
    "account_versions_as_of": analytics.q_account_versions_as_of,
    "accounts_active_in_period": analytics.q_accounts_active_in_period,
    "period_turnover": analytics.q_period_turnover,
    "daily_ledger_turnover": analytics.q_daily_ledger_turnover,
    "top_accounts_by_turnover": analytics.q_top_accounts_by_turnover,
    "monthly_turnover_by_currency": analytics.q_monthly_turnover_by_currency,
    "ledger_flow_matrix": analytics.q_ledger_flow_matrix,
    "rows_per_day": analytics.q_rows_per_day,
    "lookup_balance": analytics.q_lookup_balance,
    "nonstandard_char_types": quality.q_nonstandard_char_types,
    "late_postings": quality.q_late_postings,
    "duplicate_postings": quality.q_duplicate_postings,
    "currency_code_mismatch": quality.q_currency_code_mismatch,
    "balance_currency_mismatch": quality.q_balance_currency_mismatch,
    "ledger_prefix_coverage": quality.q_ledger_prefix_coverage,
    "ledger_chart_as_of": quality.q_ledger_chart_as_of,
    "daily_rate_table": quality.q_daily_rate_table,
    "rate_coverage_gaps": quality.q_rate_coverage_gaps,
    "account_version_overlaps": quality.q_account_version_overlaps,
    "account_version_gaps": quality.q_account_version_gaps,
    "unmatched_posting_legs": quality.q_unmatched_posting_legs,
    "orphan_balances": quality.q_orphan_balances,
    "missing_rate_days": quality.q_missing_rate_days,
    "feed_key_duplicates": quality.q_feed_key_duplicates,
    "feed_validation_report": quality.q_feed_validation_report,
    "load_balances": loads.load_balances,
    "load_postings": loads.load_postings,
    "load_accounts": loads.load_accounts,
    "load_currencies": loads.load_currencies,
    "load_exchange_rates": loads.load_exchange_rates,
    "load_ledger_accounts": loads.load_ledger_accounts,
    "account_turnover_range": marts.account_turnover_range,
}


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, small_dir, con, name):
    assert diff(QUERIES[name](spark, small_dir), con, reference_sql.ALL[name]) is None
