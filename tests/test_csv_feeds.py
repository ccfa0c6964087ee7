"""Delivered CSV feeds: header binding, character sets, date formats, line order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators.validation import FeedRejected, require_valid
from ledgerlens.plans.loads import load_detail_layer
from ledgerlens.runlog import RunLog
from ledgerlens.sources.csv_feeds import FeedFiles, read_feed_csv, with_position
from ledgerlens.sources.warehouse import Warehouse


def _write(path, text: str, encoding: str = "utf-8"):
    path.write_bytes(text.encode(encoding))
    return str(path)


def test_headers_bind_by_name_and_dates_parse(spark, tmp_path):
    # Made-up balance lines; columns reordered, mixed case, one extra column.
    f = _write(tmp_path / "b.csv", "Account_RK;EXTRA;BALANCE_OUT;on_date;CURRENCY_RK\n"
               "7;x;12.50;9.1.2018;34\n7;y;13.00;09.01.2018;\n")
    rows, rules = read_feed_csv(spark, f, schemas.FEEDS[schemas.BALANCES])
    got = [(r["on_date"], r["account_rk"], r["currency_rk"], str(r["balance_out"])) for r in rows.orderBy("line_seq").collect()]
    assert got == [(dt.date(2018, 1, 9), 7, 34, "12.50000000"), (dt.date(2018, 1, 9), 7, None, "13.00000000")]
    assert require_valid(rows, schemas.FEEDS[schemas.BALANCES], rules) == 2


def test_impossible_date_rejects_the_feed(spark, tmp_path):
    f = _write(tmp_path / "b.csv", "on_date;account_rk;currency_rk;balance_out\n31.02.2018;7;34;1\n")
    rows, rules = read_feed_csv(spark, f, schemas.FEEDS[schemas.BALANCES])
    with pytest.raises(FeedRejected):
        require_valid(rows, schemas.FEEDS[schemas.BALANCES], rules)


def test_latin1_feed_and_bom(spark, tmp_path):
    cur = _write(tmp_path / "c.csv", "CURRENCY_RK;DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_CODE;CODE_ISO_CHAR\n"
                 "1;2008-01-01;;036;Ã©X\n", encoding="latin-1")
    rows, _ = read_feed_csv(spark, cur, schemas.FEEDS[schemas.CURRENCIES])
    r = rows.collect()[0]
    assert (r["currency_code"], r["code_iso_char"], r["data_actual_end_date"]) == ("036", "Ã©X", None)
    led = _write(tmp_path / "l.csv", "﻿LEDGER_ACCOUNT;START_DATE;CHAPTER;LEDGER_ACCOUNT_NAME\n"
                 "30102;2008-01-01;А;Корсчета, «банки» \n")
    rows, _ = read_feed_csv(spark, led, schemas.FEEDS[schemas.LEDGER])
    r = rows.collect()[0]
    assert (r["ledger_account"], r["chapter"], r["ledger_account_name"]) == (30102, "А", "Корсчета, «банки» ")


def test_missing_required_column_fails(spark, tmp_path):
    f = _write(tmp_path / "p.csv", "oper_date;credit_account_rk\n1-1-2018;5\n")
    with pytest.raises(ValueError):
        read_feed_csv(spark, f, schemas.FEEDS[schemas.POSTINGS])


def test_unreadable_values_reject_and_quotes_survive(spark, tmp_path):
    spec = schemas.FEEDS[schemas.LEDGER]
    head = "ledger_account;start_date;chapter;ledger_account_name\n"
    good = _write(tmp_path / "good.csv", head + '30102;2008-01-01;А;"ООО ""Банк""; счёт"\n')
    rows, rules = read_feed_csv(spark, good, spec)
    assert rows.first()["ledger_account_name"] == 'ООО "Банк"; счёт'
    assert require_valid(rows, spec, rules) == 1
    # Deliberately corrupted for the test: Latin-1 bytes in a UTF-8 feed.
    rows, rules = read_feed_csv(spark, _write(tmp_path / "bad.csv", head + "30102;2008-01-01;A;\xe9\xe8\n", "latin-1"), spec)
    with pytest.raises(FeedRejected):
        require_valid(rows, spec, rules)
    long = _write(tmp_path / "b.csv", "on_date;account_rk;currency_rk;balance_out\n9.1.2018;7;34;1.123456789\n")
    rows, rules = read_feed_csv(spark, long, schemas.FEEDS[schemas.BALANCES])
    with pytest.raises(FeedRejected):
        require_valid(rows, schemas.FEEDS[schemas.BALANCES], rules)


def test_csv_files_load_until_one_fails(spark, tmp_path):
    # Made-up deliveries; the third file lacks a required column.
    _write(tmp_path / "balance_feed.csv", "on_date;account_rk;currency_rk;balance_out\n31.12.2017;7;34;1\n31.12.2017;7;34;2\n")
    _write(tmp_path / "posting_feed.csv", "oper_date;credit_account_rk;debet_account_rk;credit_amount;debet_amount\n9-1-2018;7;8;5;5\n")
    _write(tmp_path / "account_feed.csv", "account_rk\n7\n")
    wh = Warehouse.fresh(spark, "csv")
    log = RunLog(wh)
    results = load_detail_layer(wh, log, FeedFiles(spark, str(tmp_path)))
    assert results == [(schemas.BALANCES, "success", 2), (schemas.POSTINGS, "success", 1), (schemas.ACCOUNTS, "error", 0)]
    assert [r.balance_out for r in wh.read(schemas.BALANCES).collect()] == [2]
    assert "missing required columns" in log.runs().where("status = 'error'").first()["error_message"]


@pytest.mark.parametrize("block", [300, 5000, 1 << 27])
def test_line_breaks_inside_quotes_survive_any_split(spark, tmp_path, block):
    # Made-up names with line breaks, separators and quotes, some longer than a block.
    names = ["plain", "two\nlines", 'a "quoted"\r\nname; with all', "x\n" * 400, "", "ends with break\n"] * 40
    text = "ledger_account;start_date;ledger_account_name\r\n" + "".join(
        '{};2008-01-01;"{}"\r\n'.format(i, n.replace('"', '""')) for i, n in enumerate(names))
    (tmp_path / "l.csv").write_bytes(text.encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    try:
        rows, rules = read_feed_csv(spark, str(tmp_path / "l.csv"), schemas.FEEDS[schemas.LEDGER])
        got = [(r.ledger_account, r.ledger_account_name) for r in rows.orderBy("line_seq").collect()]
        assert got == [(i, n or None) for i, n in enumerate(names)]
        assert rows.where(rules["bad_value"]).isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_quote_that_never_ends_rejects_the_feed(spark, tmp_path):
    # Deliberately corrupted for the test: the second name is never closed.
    f = _write(tmp_path / "l.csv", 'ledger_account;start_date;ledger_account_name\n1;2008-01-01;a\n2;2008-01-01;"b\n3;2008-01-01;c\n')
    rows, rules = read_feed_csv(spark, f, schemas.FEEDS[schemas.LEDGER])
    with pytest.raises(FeedRejected):
        require_valid(rows, schemas.FEEDS[schemas.LEDGER], rules)


@pytest.mark.parametrize("left_out", [None, 7])
def test_positions_need_no_shuffle_of_the_rows_unless_a_number_is_left_out(spark, left_out):
    rows = spark.range(0, 40, 1, 4).withColumnRenamed("id", "row").where(~F.col("row").eqNullSafe(F.lit(left_out).cast("long")))
    placed = with_position(rows, "row", F.floor(F.col("row") / 10), F.col("row"))
    assert ("Window" in placed._jdf.queryExecution().optimizedPlan().toString()) == (left_out is not None)
    assert [r["pos"] for r in placed.orderBy("row").collect()] == list(range(rows.count()))
