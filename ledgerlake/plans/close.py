"""Month-end close: stage, seed, marts, report and export, month by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.calendar import DEFAULT_CALENDAR, LedgerCalendar
from ledgerlake.operators import ledger, report
from ledgerlake.plans.inputs import LedgerRun
from ledgerlake.plans.marts import DAG, new_store
from ledgerlake.sources import exports
from ledgerlake.sources.runlog import RunLog
from ledgerlake.sources.store import MartStore

STAGED = ("postings", "balances", "accounts", "rates", "currencies", "chart")


def stage_all(run: LedgerRun, store: MartStore, log: RunLog) -> None:
    """Write the six staged tables once and make the run read them back."""
    with log.runs("load_staging", "stage", [f"table={t}" for t in STAGED]) as counts:
        for t in STAGED:
            store.overwrite(f"stg_{t}", getattr(run, t))
            run.__dict__[t] = store.read(f"stg_{t}")
            counts[f"table={t}"] = run.__dict__[t].count()


def close_month(run: LedgerRun, store: MartStore, log: RunLog, lo: dt.date, hi: dt.date) -> dict:
    """Close one month: its turnover and balance slices, report slice and export file.

    Reads only the stored balance of the day before the month as opening,
    so rerunning a month rewrites the same slices with the same rows."""
    days = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
    note = f"on_date={(hi + dt.timedelta(days=1)).isoformat()}"
    in_month = F.col("on_date").between(F.lit(lo), F.lit(hi))
    out = {"to_date": hi}
    with log.runs(DAG, "dm_account_turnover", [note]) as c:
        store.replace_slices("dm_account_turnover_f", run.turnover.where(in_month), "on_date", days)
        turnover = store.read("dm_account_turnover_f").where(in_month)
        out["turnover_rows"] = c[note] = turnover.count()
    prev = lo - dt.timedelta(days=1)
    with log.runs(DAG, "dm_account_balance", [note]) as c:
        opening = store.read("dm_account_balance_f").where(F.col("on_date") == F.lit(prev))
        balances = ledger.running_balances(run.accounts, turnover, opening, lo, hi)
        store.replace_slices("dm_account_balance_f", balances.select(*ledger.BALANCE_COLUMNS), "on_date", days)
        out["balance_rows"] = c[note] = store.read("dm_account_balance_f").where(in_month).count()
    with log.runs(DAG, "dm_f101_round_f", [note]) as c:
        periods = run.periods([hi + dt.timedelta(days=1)])
        bal = store.read("dm_account_balance_f").where(F.col("on_date").isin(F.lit(prev), F.lit(hi)))
        tb = report.trial_balance(run.accounts, run.chart, turnover, bal, periods)
        store.replace_slices("dm_f101_round_f", tb, "to_date", [hi])
        stored = store.read("dm_f101_round_f").where(F.col("to_date") == F.lit(hi))
        out["report_rows"] = c[note] = stored.count()
    lines = exports.export_reports(stored.select(*report.REPORT_COLUMNS), f"{store.root}/exchange/{hi:%Y%m}", log)
    out["export_lines"] = lines.count()
    return out


def close_months(spark: SparkSession, data_dir: str, calendar: LedgerCalendar = DEFAULT_CALENDAR,
                 store: MartStore | None = None) -> DataFrame:
    run = LedgerRun(spark, data_dir, calendar)
    store = store or new_store(spark, "month_end_close")
    log = RunLog(store)
    stage_all(run, store, log)
    note = f"on_date={calendar.seed_date.isoformat()}"
    with log.runs(DAG, "seed_balances", [note]) as counts:
        counts[note] = store.insert_if_absent("dm_account_balance_f", run.seed, ["on_date", "account_rk"], partition_col="on_date")
    rows = [close_month(run, store, log, lo, hi)
            for lo, hi in zip(calendar.month_starts(), calendar.month_ends())]
    schema = "to_date date, turnover_rows bigint, balance_rows bigint, report_rows bigint, export_lines bigint"
    return spark.createDataFrame([(r["to_date"], r["turnover_rows"], r["balance_rows"], r["report_rows"],
                                   r["export_lines"]) for r in rows], schema)
