"""What plans read, shuffle and collect on the driver."""

import datetime as dt
import re

from pyspark.sql import functions as F

from ledgerlake.calendar import LedgerCalendar
from ledgerlake.operators import ledger, temporal
from ledgerlake.plans import marts, reports
from ledgerlake.plans.inputs import LedgerRun
from ledgerlake.session import run_folder
from ledgerlake.sources.store import MartStore


def D(day: int) -> dt.date:
    return dt.date(2018, 1, day)


def _posting_scans(df) -> int:
    """Scans of the delivered postings in the plan that ran."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    return len(re.findall(r"FileScan parquet [^\n]*ft_posting_f\.parquet", plan))


def test_trial_balance_reads_postings_once(spark, sf_small, monkeypatch):
    store, scans = MartStore(spark, run_folder(spark, "test_scans")), {}
    overwrite = MartStore.overwrite
    monkeypatch.setattr(MartStore, "overwrite", lambda self, name, df: scans.update({name: _posting_scans(df)}) or overwrite(self, name, df))
    report = LedgerRun(spark, sf_small).trial_balance(store=store)
    assert scans == {"period_moves": 1} and _posting_scans(report) == 0


def test_control_totals_read_postings_once(spark, sf_small):
    """They are made of stored sums, which the postings were read for."""
    assert _posting_scans(reports.report_control_totals(spark, sf_small)) == 0


def test_turnover_is_not_sorted_to_choose_versions(spark):
    """Overlapping versions are resolved per account, not for each of its days."""
    accounts = spark.createDataFrame(
        [(D(1), None, 1, "n1", "А", 1, "810"), (D(3), D(4), 1, "n2", "П", 2, "840"), (D(9), D(8), 1, "n3", "П", 2, "840"), (D(2), D(2), 2, "n4", "А", 1, "810")],
        "data_actual_date date, data_actual_end_date date, account_rk bigint, account_number string, char_type string, currency_rk bigint, currency_code string")
    sums = spark.createDataFrame([(D(d), a, 1) for a in (1, 2, 3) for d in range(1, 11)], "on_date date, account_rk bigint, credit_amount int")
    got, want = temporal.version_on_many_days(sums, accounts), temporal.version_on_day(sums, accounts)
    assert sorted(got.select(*want.columns).collect()) == sorted(want.collect()) and got.count() == 11
    run = LedgerRun.of_tables(spark, {"postings": spark.createDataFrame([], "extract_file string, line_no int, oper_date date, credit_account_rk bigint, "
                                      "debet_account_rk bigint, credit_amount int, debet_amount int"), "accounts": accounts,
                                      "rate_table": spark.createDataFrame([], "currency_rk bigint, on_date date, rate int")})
    assert "row_number" not in run.turnover._jdf.queryExecution().optimizedPlan().toString()


def test_days_are_listed_after_the_last_join(spark, sf_small):
    """A join after it may take all account-days for a small table and collect them on the driver."""
    plan = reports.ledger_daily_balance(spark, sf_small)._jdf.queryExecution().sparkPlan().toString()
    assert 0 < plan.index("explode(sequence(") < plan.index("Join ")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_step_collects_no_table_on_the_driver(spark):
    day = spark.createDataFrame([(D(2), 1, "А")], "on_date date, account_rk bigint, char_type string")
    before = spark.createDataFrame([(D(1), 1, 5, 5)], "on_date date, account_rk bigint, balance_out int, balance_out_rub int")
    turnover = spark.createDataFrame([(1, 1, 1, 3, 3, D(2))], marts.TURNOVER_DDL.replace("decimal(18,2)", "int"))
    step = ledger.balance_step(before, turnover, day)
    assert "Broadcast" not in _plan(step) and [int(r.balance_out) for r in step.collect()] == [7]


def test_resumed_steps_join_stored_days_without_a_shuffle(spark, sf_small):
    store, run = marts.new_store(spark, "test_scans"), LedgerRun(spark, sf_small, LedgerCalendar(end=D(3)))
    marts.prepare_roll_forward(run, store)
    marts.roll_forward(run, store, stop_after=D(1))
    step = ledger.balance_step(*[store.read(t).where(F.col("on_date") == F.lit(d)) for t, d in
                                 (("dm_account_balance_f", D(1)), ("rf_turnover", D(2)), ("rf_spine", D(2)))])
    assert "Exchange" not in _plan(step)
    assert marts.roll_forward(run, store).exceptAll(run.backfill).isEmpty()


def test_turnover_calls_leave_account_versions_where_they_lie(spark, sf_small, monkeypatch):
    store, run, rows = marts.new_store(spark, "test_scans"), LedgerRun(spark, sf_small), []
    calls = marts.turnover_calls(run, store, [D(9)])
    monkeypatch.setattr(MartStore, "replace_slices", lambda self, name, df, *_: rows.append(df))
    calls["on_date=2018-01-09"]()
    assert "SortMergeJoin [account_rk" in _plan(rows[0]) and "BroadcastHashJoin [account_rk" not in _plan(rows[0])


def test_filed_reports_share_the_sums_of_the_postings(spark, sf_small):
    assert "oper_date" not in _plan(reports.report_as_filed(spark, sf_small))


def test_statements_list_no_days(spark, sf_small):
    """Only days with postings need a balance; an account has one row for each of the others too."""
    assert "sequence(" not in _plan(marts.account_statements(spark, sf_small))


def test_ages_list_no_days(spark, sf_small):
    assert "sequence(" not in _plan(reports.balance_ageing(spark, sf_small))


def test_turnover_calls_look_rates_up_by_currency_alone(spark, sf_small, monkeypatch):
    store, rows = marts.new_store(spark, "test_scans"), []
    run = LedgerRun(spark, sf_small).materialize(store, ("accounts", "rate_table"))
    calls = marts.turnover_calls(run, store, [D(9)])
    monkeypatch.setattr(MartStore, "replace_slices", lambda self, name, df, *_: rows.append(df))
    calls["on_date=2018-01-09"]()
    keys = re.findall(r"Join \[currency_rk#\d+L?(, on_date)?", _plan(rows[0]))
    assert keys == [""]
    assert rows[0].exceptAll(run.turnover.where(F.col("on_date") == F.lit(D(9))).select(*rows[0].columns)).isEmpty()
