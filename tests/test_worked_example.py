"""A small ledger with known answers: conversion, latest-rate choice,
legs on inactive accounts, expired rates and the reset after a gap."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerlake.calendar import LedgerCalendar
from ledgerlake.operators import ledger, report, temporal

CAL = LedgerCalendar(dt.date(2017, 12, 31), dt.date(2018, 1, 1), dt.date(2018, 1, 3))
def J(d):
    return dt.date(2018, 1, d)



@pytest.fixture(scope="module")
def example(spark):
    accounts = spark.createDataFrame([
        (J(1), J(31), 1, "30102810000000000001", "А", 1, "810"),
        (J(1), J(31), 2, "30111840000000000002", "П", 2, "840"),
        (J(1), J(1), 3, "30111643000000000003", "П", 3, "643"),
        (J(3), J(31), 3, "30111643000000000003", "П", 3, "643"),
    ], "data_actual_date date, data_actual_end_date date, account_rk bigint, account_number string, "
       "char_type string, currency_rk bigint, currency_code string")
    balances = spark.createDataFrame([(CAL.seed_date, a, None, D(v)) for a, v in
                                      [(1, "1000.00"), (2, "10.00"), (3, "70.00"), (9, "5.00")]],
                                     "on_date date, account_rk bigint, currency_rk bigint, balance_out decimal(18,2)")
    rates = spark.createDataFrame([(dt.date(2017, 12, 31), J(2), 2, D("50"), "840"),
                                   (J(2), J(2), 2, D("60.5"), "840")],
                                  "data_actual_date date, data_actual_end_date date, currency_rk bigint, "
                                  "reduced_cource decimal(18,8), code_iso_num string")
    currencies = spark.createDataFrame([(2, dt.date(2010, 1, 1), None, "840", "USD")],
                                       "currency_rk bigint, data_actual_date date, data_actual_end_date date, "
                                       "currency_code string, code_iso_char string")
    postings = spark.createDataFrame([
        (J(1), 2, 1, D("2.00"), D("100.00"), "f", 1), (J(2), 2, 1, D("0.01"), D("0.61"), "f", 2),
        (J(2), 3, 1, D("40.00"), D("40.00"), "f", 3), (J(3), 3, 2, D("5.00"), D("3.00"), "f", 4),
    ], "oper_date date, credit_account_rk bigint, debet_account_rk bigint, credit_amount decimal(18,2), "
       "debet_amount decimal(18,2), extract_file string, line_no bigint")
    chart = spark.createDataFrame([("А", 30102, dt.date(2010, 1, 1)), ("А", 30111, dt.date(2010, 1, 1))],
                                  "chapter string, ledger_account int, start_date date")
    rate_table = temporal.resolve_rates(rates, currencies, CAL.rate_start, CAL.end)
    turnover = ledger.daily_turnover(postings, accounts, rate_table)
    seed = ledger.seed_balances(balances, accounts, rate_table, CAL.seed_date)
    bal = ledger.running_balances(accounts, turnover, seed, CAL.start, CAL.end)
    return dict(accounts=accounts, chart=chart, turnover=turnover, seed=seed, balances=bal,
                rate_table=rate_table)


def test_rates_latest_start_wins_and_expire(example):
    got = {(r.currency_rk, r.on_date): (r.rate, r.is_default) for r in example["rate_table"].collect()}
    assert got[(2, J(1))] == (D("50.00000000"), False)
    assert got[(2, J(2))] == (D("60.50000000"), False)
    assert got[(2, J(3))] == (D("1.00000000"), True)


def test_seed_and_balances(example):
    seed = {r.account_rk: (r.balance_out, r.balance_out_rub) for r in example["seed"].collect()}
    assert seed == {1: (D("1000.00"), D("1000.00")), 2: (D("10.00"), D("500.00")), 3: (D("70.00"), D("70.00"))}
    got = {(r.on_date, r.account_rk): (r.balance_out, r.balance_out_rub) for r in example["balances"].collect()}
    assert got == {
        (J(1), 1): (D("1100.00"), D("1100.00")), (J(1), 2): (D("12.00"), D("600.00")),
        (J(1), 3): (D("70.00"), D("70.00")),
        (J(2), 1): (D("1140.61"), D("1140.61")), (J(2), 2): (D("12.01"), D("600.61")),
        (J(3), 1): (D("1140.61"), D("1140.61")), (J(3), 2): (D("9.01"), D("597.61")),
        (J(3), 3): (D("5.00"), D("5.00")),
    }


def test_balance_step_matches_window_form(spark, example):
    """Rolling day by day from the stored previous day gives the window result."""
    spine = temporal.account_day_spine(example["accounts"], CAL.start, CAL.end)
    prev = example["seed"]
    window = {(r.on_date, r.account_rk): (r.balance_out, r.balance_out_rub) for r in example["balances"].collect()}
    from pyspark.sql import functions as F
    for d in CAL.days():
        day = ledger.balance_step(prev, example["turnover"].where(F.col("on_date") == d),
                                  spine.where(F.col("on_date") == d))
        rows = day.collect()
        assert {(r.on_date, r.account_rk): (r.balance_out, r.balance_out_rub) for r in rows} == \
               {k: v for k, v in window.items() if k[0] == d}
        prev = spark.createDataFrame(rows, day.schema)


def q(v):
    return D(v).quantize(D("0.00000001"))


def test_report(spark, example):
    periods = report.report_periods(spark, [J(4)])
    bal = example["seed"].select(*ledger.BALANCE_COLUMNS).unionByName(example["balances"].select(*ledger.BALANCE_COLUMNS))
    tb = report.trial_balance(example["accounts"], example["chart"], example["turnover"], bal, periods)
    got = {r.ledger_account: r for r in tb.collect()}
    a, p = got["30102"], got["30111"]
    assert (a.characteristic, a.from_date, a.to_date) == ("А", J(1), J(3))
    assert (a.balance_in_rub, a.balance_in_val, a.turn_deb_total, a.turn_cre_total, a.balance_out_total) == \
           (q("1000"), q("0"), q("140.61"), q("0"), q("1140.61"))
    assert p.characteristic == "П"
    assert (p.balance_in_rub, p.balance_in_val, p.balance_in_total) == (q("70"), q("500"), q("570"))
    assert (p.turn_deb_rub, p.turn_deb_val, p.turn_deb_total) == (q("0"), q("3"), q("3"))
    assert (p.turn_cre_rub, p.turn_cre_val, p.turn_cre_total) == (q("5"), q("100.61"), q("105.61"))
    assert (p.balance_out_rub, p.balance_out_val, p.balance_out_total) == (q("5"), q("597.61"), q("602.61"))


def test_side_change_counts_in_both_classes(spark, example):
    accounts = example["accounts"].unionByName(spark.createDataFrame(
        [(J(1), J(1), 5, "30102810000000000005", "А", 1, "810"),
         (J(2), J(31), 5, "30102810000000000005", "П", 1, "810")], example["accounts"].schema))
    periods = report.report_periods(spark, [J(4)])
    classes = report.account_classes(accounts, example["chart"], periods).where("account_rk = 5").collect()
    assert sorted(r.characteristic for r in classes) == ["А", "П"]
