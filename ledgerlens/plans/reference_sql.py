"""Reference SQL (DuckDB) for the queries whose result can be stated exactly.

Each constant is a complete query over the feed tables registered as views
under their own names (``posting_feed``, ``account_feed`` ...).  They are an
independent statement of what the Spark jobs compute and are used by the
tests to compare results row for row.  Sketch-based queries (approximate
counts, quantiles, heavy hitters) and "any ten rows" have none.
"""

from __future__ import annotations

# Last line per key of each keyed feed, as the loads leave the detail tables.
_DIMS = """
acc AS (SELECT * EXCLUDE (rn, feed_seq) FROM (SELECT *, row_number() OVER (
        PARTITION BY data_actual_date, account_rk ORDER BY feed_seq DESC) rn FROM account_feed) WHERE rn = 1),
rate AS (SELECT * EXCLUDE (rn, feed_seq) FROM (SELECT *, row_number() OVER (
        PARTITION BY data_actual_date, currency_rk ORDER BY feed_seq DESC) rn FROM rate_feed) WHERE rn = 1),
bal AS (SELECT * EXCLUDE (rn, feed_seq) FROM (SELECT *, row_number() OVER (
        PARTITION BY on_date, account_rk ORDER BY feed_seq DESC) rn FROM balance_feed) WHERE rn = 1),
cur AS (SELECT currency_rk, data_actual_date, data_actual_end_date,
               substr(currency_code, 1, 3) AS currency_code, substr(code_iso_char, 1, 3) AS code_iso_char
        FROM (SELECT *, row_number() OVER (PARTITION BY currency_rk, data_actual_date ORDER BY feed_seq DESC) rn
              FROM currency_feed) WHERE rn = 1),
led AS (SELECT l.chapter, f.chapter_name, f.section_number, f.section_name, f.subsection_name, f.ledger1_account,
               f.ledger1_account_name, l.ledger_account, l.ledger_account_name, f.characteristic, l.start_date, l.end_date
        FROM (SELECT *, row_number() OVER (PARTITION BY ledger_account, start_date ORDER BY feed_seq DESC) rn
              FROM ledger_feed) l
        JOIN (SELECT *, row_number() OVER (PARTITION BY ledger_account, start_date ORDER BY feed_seq) rn
              FROM ledger_feed) f USING (ledger_account, start_date)
        WHERE l.rn = 1 AND f.rn = 1)"""


def _turnover(postings: str = "posting_feed", lo: str = "2018-01-01", hi: str = "2018-03-31") -> str:
    return f"""
legs AS (SELECT oper_date AS on_date, credit_account_rk AS account_rk, credit_amount AS c, NULL::DECIMAL(23,8) AS d
         FROM {postings} WHERE oper_date BETWEEN DATE '{lo}' AND DATE '{hi}'
         UNION ALL
         SELECT oper_date, debet_account_rk, NULL, debet_amount
         FROM {postings} WHERE oper_date BETWEEN DATE '{lo}' AND DATE '{hi}'),
sums AS (SELECT on_date, account_rk, COALESCE(SUM(c), 0)::DECIMAL(23,8) AS credit_amount,
                COALESCE(SUM(d), 0)::DECIMAL(23,8) AS debet_amount FROM legs GROUP BY 1, 2),
tov AS (SELECT s.on_date, s.account_rk, s.credit_amount,
               ROUND(s.credit_amount * COALESCE(r.reduced_cource, 1), 8)::DECIMAL(23,8) AS credit_amount_rub,
               s.debet_amount,
               ROUND(s.debet_amount * COALESCE(r.reduced_cource, 1), 8)::DECIMAL(23,8) AS debet_amount_rub
        FROM sums s
        LEFT JOIN acc a ON a.account_rk = s.account_rk AND s.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
        LEFT JOIN rate r ON r.currency_rk = a.currency_rk AND r.data_actual_date = s.on_date)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts)


ACCOUNT_TURNOVER_RANGE_SQL = _with(_DIMS, _turnover()) + " SELECT * FROM tov"
ACCOUNT_TURNOVER_DAY_SQL = _with(_DIMS, _turnover()) + " SELECT * FROM tov WHERE on_date = DATE '2018-01-31'"

LOAD_BALANCES_SQL = _with(_DIMS) + " SELECT on_date, account_rk, currency_rk, balance_out FROM bal"
LOAD_POSTINGS_SQL = "SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM posting_feed"
STREAMING_POSTING_LOAD_SQL = LOAD_POSTINGS_SQL
STREAMING_ACCOUNT_TURNOVER_SQL = ACCOUNT_TURNOVER_RANGE_SQL
LOAD_ACCOUNTS_SQL = _with(_DIMS) + " SELECT * FROM acc"
LOAD_CURRENCIES_SQL = _with(_DIMS) + " SELECT * FROM cur"
LOAD_EXCHANGE_RATES_SQL = _with(_DIMS) + " SELECT * FROM rate"
LOAD_LEDGER_ACCOUNTS_SQL = _with(_DIMS) + " SELECT * FROM led"
LOAD_DETAIL_LAYER_SQL = """
 SELECT 'ds.ft_balance_f' AS table_name, 'success' AS status, count(*) AS rows_loaded FROM balance_feed
 UNION ALL SELECT 'ds.ft_posting_f', 'success', count(*) FROM posting_feed
 UNION ALL SELECT 'ds.md_account_d', 'success', count(*) FROM account_feed
 UNION ALL SELECT 'ds.md_currency_d', 'success', count(*) FROM currency_feed
 UNION ALL SELECT 'ds.md_exchange_rate_d', 'success', count(*) FROM rate_feed
 UNION ALL SELECT 'ds.md_ledger_account_s', 'success', count(*) FROM ledger_feed"""
READ_FEED_FILES_SQL = """
 SELECT 'balance_feed' AS feed, count(*) AS row_count, true AS matches FROM balance_feed
 UNION ALL SELECT 'posting_feed', count(*), true FROM posting_feed
 UNION ALL SELECT 'account_feed', count(*), true FROM account_feed
 UNION ALL SELECT 'currency_feed', count(*), true FROM currency_feed
 UNION ALL SELECT 'rate_feed', count(*), true FROM rate_feed
 UNION ALL SELECT 'ledger_feed', count(*), true FROM ledger_feed"""
INCREMENTAL_POSTING_LOAD_SQL = """
 SELECT feed_date, count(*) AS rows_loaded, min(oper_date) AS min_oper_date, max(oper_date) AS max_oper_date,
        count(DISTINCT oper_date) AS oper_days FROM posting_feed GROUP BY feed_date"""

ACCOUNT_VERSIONS_AS_OF_SQL = _with(_DIMS) + \
    " SELECT * FROM acc WHERE data_actual_date <= DATE '2018-02-15' AND DATE '2018-02-15' <= data_actual_end_date"
ACCOUNTS_ACTIVE_IN_PERIOD_SQL = _with(_DIMS) + """,
 t AS (SELECT * FROM acc WHERE data_actual_date <= DATE '2018-02-28' AND data_actual_end_date >= DATE '2018-02-01'),
 d AS (SELECT DISTINCT t.account_rk, g.d FROM t, generate_series(greatest(t.data_actual_date, DATE '2018-02-01')::TIMESTAMP,
        least(t.data_actual_end_date, DATE '2018-02-28')::TIMESTAMP, INTERVAL 1 DAY) g(d))
 SELECT account_rk, (SELECT count(*) FROM t t2 WHERE t2.account_rk = x.account_rk) AS versions, count(*)::INTEGER AS valid_days
 FROM d x GROUP BY account_rk"""
PERIOD_TURNOVER_SQL = _with(_DIMS, _turnover()) + """
 SELECT account_rk, SUM(debet_amount_rub)::DECIMAL(38,8) AS turn_deb, SUM(credit_amount_rub)::DECIMAL(38,8) AS turn_cre,
        count(*) AS days FROM tov WHERE on_date BETWEEN DATE '2018-02-01' AND DATE '2018-02-28' GROUP BY account_rk"""
DAILY_LEDGER_TURNOVER_SQL = _with(_DIMS, _turnover()) + """
 SELECT t.on_date, substr(a.account_number, 1, 5) AS ledger_account,
        CASE WHEN a.currency_code IS NULL THEN NULL WHEN a.currency_code IN ('810', '643') THEN 'rub' ELSE 'val' END AS currency_class,
        count(*) AS accounts, SUM(t.debet_amount_rub)::DECIMAL(38,8) AS turn_deb, SUM(t.credit_amount_rub)::DECIMAL(38,8) AS turn_cre
 FROM tov t LEFT JOIN acc a ON a.account_rk = t.account_rk AND t.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
 GROUP BY 1, 2, 3"""
TOP_ACCOUNTS_BY_TURNOVER_SQL = _with(_DIMS, _turnover()) + """,
 m AS (SELECT date_trunc('month', on_date)::DATE AS month, account_rk,
              (SUM(debet_amount_rub) + SUM(credit_amount_rub))::DECIMAL(38,8) AS turnover FROM tov GROUP BY 1, 2)
 SELECT month, rank_no::INTEGER AS rank_no, account_rk, turnover FROM (
   SELECT *, row_number() OVER (PARTITION BY month ORDER BY turnover DESC, account_rk) AS rank_no FROM m)
 WHERE rank_no <= 10"""
MONTHLY_TURNOVER_BY_CURRENCY_SQL = _with(_DIMS, _turnover()) + """
 SELECT date_trunc('month', t.on_date)::DATE AS month, a.currency_code,
        SUM(t.debet_amount)::DECIMAL(38,8) AS debit, SUM(t.credit_amount)::DECIMAL(38,8) AS credit,
        SUM(t.debet_amount_rub)::DECIMAL(38,8) AS debit_rub, SUM(t.credit_amount_rub)::DECIMAL(38,8) AS credit_rub,
        count(DISTINCT t.account_rk) AS accounts
 FROM tov t LEFT JOIN acc a ON a.account_rk = t.account_rk AND t.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
 GROUP BY 1, 2"""
LEDGER_FLOW_MATRIX_SQL = _with(_DIMS) + """
 SELECT date_trunc('month', p.oper_date)::DATE AS month, substr(d.account_number, 1, 5) AS debit_ledger,
        substr(c.account_number, 1, 5) AS credit_ledger, count(*) AS postings,
        COALESCE(SUM(p.debet_amount), 0)::DECIMAL(38,8) AS debit_total
 FROM posting_feed p
 LEFT JOIN acc d ON d.account_rk = p.debet_account_rk AND p.oper_date BETWEEN d.data_actual_date AND d.data_actual_end_date
 LEFT JOIN acc c ON c.account_rk = p.credit_account_rk AND p.oper_date BETWEEN c.data_actual_date AND c.data_actual_end_date
 WHERE p.oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
 GROUP BY 1, 2, 3"""
ROWS_PER_DAY_SQL = _with(_DIMS, _turnover()) + " SELECT on_date, count(*) AS row_count FROM tov GROUP BY 1 ORDER BY 1"
LOOKUP_BALANCE_SQL = _with(_DIMS) + " SELECT on_date, currency_rk, balance_out FROM bal WHERE account_rk = 24017"

RECENT_RUNS_SQL = """
 SELECT * FROM run_log WHERE table_name IN ('dm.dm_account_turnover_f', 'dm.dm_account_balance_f')
 ORDER BY start_time DESC, log_id DESC LIMIT 20"""
UNFINISHED_RUNS_SQL = """
 SELECT log_id, start_time, table_name,
        floor((epoch_us(TIMESTAMPTZ '2018-04-06 00:00:00+00') - epoch_us(start_time)) / 3600000000)::BIGINT AS hours_open
 FROM run_log WHERE status = 'started' AND end_time IS NULL"""
RUN_STATUS_COUNTS_SQL = """
 SELECT table_name, status, count(*) AS runs, SUM(rows_loaded)::BIGINT AS rows_loaded FROM run_log GROUP BY 1, 2"""
RUN_DURATION_STATS_SQL = """
 SELECT table_name, count(*) AS runs, count(end_time) AS finished, count(*) FILTER (WHERE status = 'error') AS errors,
        avg((epoch_us(end_time) - epoch_us(start_time)) / 1e6) AS mean_seconds,
        max((epoch_us(end_time) - epoch_us(start_time)) / 1e6) AS max_seconds,
        count(*) FILTER (WHERE end_time = start_time) AS zero_length
 FROM run_log GROUP BY 1"""
ERROR_SUMMARY_SQL = """
 SELECT table_name, rtrim(split_part(error_message, chr(10), 1), ' ' || chr(9)) AS first_line, count(*) AS failures,
        max(start_time) AS last_failure, max(length(error_message))::INTEGER AS max_length
 FROM run_log WHERE status = 'error' GROUP BY 1, 2"""

NONSTANDARD_CHAR_TYPES_SQL = _with(_DIMS) + """
 SELECT account_rk, data_actual_date, char_type, CASE WHEN length(char_type) > 0 THEN unicode(char_type) END::INTEGER AS code_point
 FROM acc WHERE char_type NOT IN ('А', 'П')"""
LATE_POSTINGS_SQL = """
 SELECT oper_date, count(*) AS lines, count(*) FILTER (WHERE feed_date - oper_date > 1) AS late_lines,
        max(feed_date - oper_date)::INTEGER AS max_delay, max(feed_date) AS last_feed_date
 FROM posting_feed GROUP BY 1"""
DUPLICATE_POSTINGS_SQL = """
 SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, feed_date, count(*) AS copies
 FROM posting_feed GROUP BY ALL HAVING count(*) > 1"""
CURRENCY_CODE_MISMATCH_SQL = _with(_DIMS) + """
 SELECT a.account_rk, a.data_actual_date, a.currency_rk, a.currency_code AS account_code, c.currency_code AS dimension_code
 FROM acc a LEFT JOIN cur c ON c.currency_rk = a.currency_rk AND c.data_actual_date <= a.data_actual_date
      AND a.data_actual_date <= COALESCE(c.data_actual_end_date, DATE '9999-12-31')
 WHERE c.currency_code IS NULL OR c.currency_code <> a.currency_code"""
BALANCE_CURRENCY_MISMATCH_SQL = _with(_DIMS) + """
 SELECT b.on_date, b.account_rk, b.currency_rk AS balance_currency_rk, a.currency_rk AS account_currency_rk
 FROM bal b JOIN acc a ON a.account_rk = b.account_rk AND b.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
 WHERE b.currency_rk IS NULL OR b.currency_rk <> a.currency_rk"""
LEDGER_PREFIX_COVERAGE_SQL = _with(_DIMS) + """
 SELECT substr(a.account_number, 1, 5) AS ledger_account, count(*) AS versions
 FROM acc a
 WHERE a.data_actual_date <= DATE '2018-01-31' AND a.data_actual_end_date >= DATE '2018-01-01'
   AND NOT EXISTS (SELECT 1 FROM led l WHERE l.ledger_account = TRY_CAST(substr(a.account_number, 1, 5) AS INTEGER)
                   AND l.start_date <= DATE '2018-01-01' AND DATE '2018-01-01' <= COALESCE(l.end_date, DATE '9999-12-31'))
 GROUP BY 1"""
LEDGER_CHART_AS_OF_SQL = _with(_DIMS) + """
 SELECT ledger_account, start_date, end_date, chapter, characteristic, ledger_account_name FROM led
 WHERE start_date <= DATE '2018-01-01' AND DATE '2018-01-01' <= COALESCE(end_date, DATE '9999-12-31')"""
_SPINE = """
spine AS (SELECT c.currency_rk, g.d::DATE AS on_date FROM (SELECT DISTINCT currency_rk FROM rate) c,
          generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2018-03-31', INTERVAL 1 DAY) g(d))"""
DAILY_RATE_TABLE_SQL = _with(_DIMS, _SPINE) + """
 SELECT s.currency_rk, s.on_date,
        (SELECT r.reduced_cource FROM rate r WHERE r.currency_rk = s.currency_rk AND r.data_actual_date = s.on_date) AS rate_applied,
        (SELECT r.reduced_cource FROM rate r WHERE r.currency_rk = s.currency_rk AND r.data_actual_date <= s.on_date
           AND s.on_date <= COALESCE(r.data_actual_end_date, DATE '9999-12-31')
         ORDER BY r.data_actual_date DESC LIMIT 1) AS rate_covering
 FROM spine s"""
RATE_COVERAGE_GAPS_SQL = _with(_DIMS, _SPINE) + """
 SELECT s.currency_rk, s.on_date FROM spine s
 WHERE NOT EXISTS (SELECT 1 FROM rate r WHERE r.currency_rk = s.currency_rk AND r.data_actual_date <= s.on_date
                   AND s.on_date <= COALESCE(r.data_actual_end_date, DATE '9999-12-31'))"""
ACCOUNT_VERSION_OVERLAPS_SQL = _with(_DIMS) + """
 SELECT a.account_rk, a.data_actual_date AS first_start, a.data_actual_end_date AS first_end,
        b.data_actual_date AS second_start, b.data_actual_end_date AS second_end
 FROM acc a JOIN acc b ON a.account_rk = b.account_rk AND a.data_actual_date < b.data_actual_date
      AND b.data_actual_date <= a.data_actual_end_date"""
ACCOUNT_VERSION_GAPS_SQL = _with(_DIMS) + """
 SELECT account_rk, prev_end + 1 AS gap_start, data_actual_date - 1 AS gap_end,
        ((data_actual_date - 1) - (prev_end + 1) + 1)::INTEGER AS gap_days
 FROM (SELECT *, lag(data_actual_end_date) OVER (PARTITION BY account_rk ORDER BY data_actual_date) AS prev_end FROM acc)
 WHERE data_actual_date > prev_end + 1"""
UNMATCHED_POSTING_LEGS_SQL = _with(_DIMS) + """,
 legs AS (SELECT oper_date, credit_account_rk AS account_rk, credit_amount AS amount FROM posting_feed
          UNION ALL SELECT oper_date, debet_account_rk, debet_amount FROM posting_feed)
 SELECT l.account_rk, l.oper_date,
        CASE WHEN EXISTS (SELECT 1 FROM acc k WHERE k.account_rk = l.account_rk) THEN 'not_valid' ELSE 'unknown' END AS reason,
        count(*) AS legs, COALESCE(SUM(l.amount), 0)::DECIMAL(38,8) AS amount
 FROM legs l
 WHERE NOT EXISTS (SELECT 1 FROM acc a WHERE a.account_rk = l.account_rk
                   AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date)
 GROUP BY 1, 2, 3"""
ORPHAN_BALANCES_SQL = _with(_DIMS) + """
 SELECT b.on_date, b.account_rk, b.balance_out,
        CASE WHEN EXISTS (SELECT 1 FROM acc k WHERE k.account_rk = b.account_rk) THEN 'not_valid' ELSE 'unknown' END AS reason
 FROM bal b WHERE NOT EXISTS (SELECT 1 FROM acc a WHERE a.account_rk = b.account_rk
                              AND b.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date)"""
MISSING_RATE_DAYS_SQL = _with(_DIMS, _turnover()) + """
 SELECT t.on_date, a.currency_rk, count(*) AS accounts, SUM(t.debet_amount)::DECIMAL(38,8) AS debet_amount,
        SUM(t.credit_amount)::DECIMAL(38,8) AS credit_amount
 FROM tov t JOIN acc a ON a.account_rk = t.account_rk AND t.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
 WHERE a.currency_code NOT IN ('810', '643')
   AND NOT EXISTS (SELECT 1 FROM rate r WHERE r.currency_rk = a.currency_rk AND r.data_actual_date = t.on_date
                   AND r.reduced_cource IS NOT NULL)
 GROUP BY 1, 2"""


def _key_dups(feed: str, keys: str) -> str:
    return f"""
 SELECT '{feed}' AS feed, SUM(n)::BIGINT AS lines, count(*) AS distinct_keys,
        count(*) FILTER (WHERE n > 1) AS repeated_keys, count(*) FILTER (WHERE contents > 1) AS conflicting_keys,
        (SUM(n) - count(*))::BIGINT AS superseded_lines
 FROM (SELECT {keys}, SUM(c) AS n, count(*) AS contents
       FROM (SELECT * EXCLUDE (feed_seq), count(*) AS c FROM {feed} GROUP BY ALL) GROUP BY {keys})"""


FEED_KEY_DUPLICATES_SQL = " UNION ALL ".join([
    _key_dups("balance_feed", "on_date, account_rk"), _key_dups("account_feed", "data_actual_date, account_rk"),
    _key_dups("currency_feed", "currency_rk, data_actual_date"), _key_dups("rate_feed", "data_actual_date, currency_rk"),
    _key_dups("ledger_feed", "ledger_account, start_date")])
FEED_VALIDATION_REPORT_SQL = """
 SELECT 'balance_feed' AS feed, 'null_key' AS rule, count(*) FILTER (WHERE on_date IS NULL OR account_rk IS NULL) AS violations FROM balance_feed
 UNION ALL SELECT 'posting_feed', 'null_column', count(*) FILTER (WHERE oper_date IS NULL OR credit_account_rk IS NULL OR debet_account_rk IS NULL) FROM posting_feed
 UNION ALL SELECT 'account_feed', 'null_column', count(*) FILTER (WHERE data_actual_date IS NULL OR data_actual_end_date IS NULL
        OR account_rk IS NULL OR account_number IS NULL OR char_type IS NULL OR currency_rk IS NULL OR currency_code IS NULL) FROM account_feed
 UNION ALL SELECT 'account_feed', 'long_account_number', count(*) FILTER (WHERE length(account_number) > 20) FROM account_feed
 UNION ALL SELECT 'account_feed', 'long_char_type', count(*) FILTER (WHERE length(char_type) > 1) FROM account_feed
 UNION ALL SELECT 'account_feed', 'long_currency_code', count(*) FILTER (WHERE length(currency_code) > 3) FROM account_feed
 UNION ALL SELECT 'currency_feed', 'null_key', count(*) FILTER (WHERE currency_rk IS NULL OR data_actual_date IS NULL) FROM currency_feed
 UNION ALL SELECT 'rate_feed', 'null_key', count(*) FILTER (WHERE data_actual_date IS NULL OR currency_rk IS NULL) FROM rate_feed
 UNION ALL SELECT 'ledger_feed', 'null_key', count(*) FILTER (WHERE ledger_account IS NULL OR start_date IS NULL) FROM ledger_feed
 UNION ALL SELECT 'ledger_feed', 'long_text', count(*) FILTER (WHERE length(chapter) > 1 OR length(characteristic) > 1
        OR length(chapter_name) > 16 OR length(section_name) > 22 OR length(subsection_name) > 21
        OR length(ledger1_account_name) > 47 OR length(ledger_account_name) > 153) FROM ledger_feed"""

ALL = {
    name[:-4].lower(): value for name, value in sorted(globals().items())
    if name.endswith("_SQL") and isinstance(value, str)
}
