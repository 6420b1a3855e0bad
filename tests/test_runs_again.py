"""Calls that are logged one by one, runs that are repeated, and marts that are restated."""

import datetime as dt
from collections import Counter

from ledgerlake.calendar import LedgerCalendar
from ledgerlake.plans import marts
from ledgerlake.plans.inputs import LedgerRun
from ledgerlake.session import run_folder
from ledgerlake.sources.runlog import RunLog
from ledgerlake.sources.store import MartStore

IMAGES = ("run_id bigint, dag_id string, task_id string, started_at timestamp, finished_at timestamp, status string, "
          "rows_loaded bigint, note string")


def _at(hour):
    return dt.datetime(2018, 1, 5, hour)


def test_one_failing_call_leaves_the_others(spark):
    log = RunLog(MartStore(spark, run_folder(spark, "test_calls")))

    def fail():
        raise ValueError("no rates")
    errors = log.call_each("dag", "task", {"a": lambda: 3, "b": fail, "c": lambda: 0})
    assert list(errors) == ["b"] and isinstance(errors["b"], ValueError)
    got = {(r["status"], r["rows_loaded"], r["note"]) for r in log.state().collect()}
    assert got == {("SUCCESS", 3, "a"), ("SUCCESS", 0, "c"), ("FAILED", None, "ValueError: no rates")}


def test_roll_forward_goes_on_after_a_half_written_day(spark, sf_small):
    days = LedgerCalendar(dt.date(2017, 12, 31), dt.date(2018, 1, 1), dt.date(2018, 1, 5))
    store = MartStore(spark, run_folder(spark, "test_roll_forward"))
    marts.daily_balance(spark, sf_small, days, stop_after=dt.date(2018, 1, 2), store=store)
    # The job died while it wrote the next day: some rows are there, and the run never finished.
    some = store.read("dm_account_balance_f").where("on_date = '2018-01-02' and account_rk % 2 = 0").selectExpr(
        "account_rk", "balance_out + 1 AS balance_out", "balance_out_rub", "date'2018-01-03' AS on_date")
    store.replace_slices("dm_account_balance_f", some.withColumn("balance_out", some["balance_out"].cast("decimal(18,2)")), "on_date")
    RunLog(store).start(marts.DAG, "dm_account_balance", ["on_date=2018-01-03"])
    got = marts.daily_balance(spark, sf_small, days, store=store)
    want = LedgerRun(spark, sf_small, days).backfill
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
