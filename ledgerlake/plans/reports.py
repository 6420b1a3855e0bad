"""Report jobs: the monthly trial balance, its parts, exports and month-end views."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.accounts import ASSET, is_rub, ledger_prefix
from ledgerlake.functions.dates import delivery_date, report_period_columns
from ledgerlake.functions.money import MOVEMENT, SUM_AMOUNT, convert_to_roubles
from ledgerlake.operators import ledger, report, temporal
from ledgerlake.operators.temporal import START
from ledgerlake.plans.inputs import LedgerRun
from ledgerlake.plans.marts import DAG, new_store
from ledgerlake.sources import exports
from ledgerlake.sources.runlog import RunLog
from ledgerlake.sources.store import MartStore


def write_trial_balance(run: LedgerRun, store: MartStore, log: RunLog, arguments=None) -> DataFrame:
    """Replace the report table's slice of each period; one logged run per period."""
    arguments = arguments or run.cal.report_arguments()
    periods = [report_period_columns_py(a) for a in arguments]
    notes = {p["to_date"]: f"on_date={a.isoformat()}" for a, p in zip(arguments, periods)}
    with log.runs(DAG, "dm_f101_round_f", list(notes.values())) as counts:
        store.replace_slices("dm_f101_round_f", run.trial_balance(arguments, store), "to_date", list(notes))
        stored = store.read("dm_f101_round_f")
        for d, n in stored.groupBy("to_date").count().collect():
            if d in notes:
                counts[notes[d]] = n
    return stored.select(*report.REPORT_COLUMNS)


def report_period_columns_py(argument: dt.date) -> dict[str, dt.date]:
    to_date = argument - dt.timedelta(days=1)
    from_date = to_date.replace(day=1)
    return {"from_date": from_date, "to_date": to_date, "prev_date": from_date - dt.timedelta(days=1)}


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form 101 for every month of the range, written period by period."""
    store = new_store(spark, "trial_balance")
    run = LedgerRun(spark, data_dir).materialize(store, ("accounts", "rate_table"))
    return write_trial_balance(run, store, RunLog(store))


REPORT_DDL = ", ".join(f"{c} {t}" for c, t in [
    ("from_date", "date"), ("to_date", "date"), ("chapter", "string"), ("ledger_account", "string"),
    ("characteristic", "string")] + [(c, "decimal(23,8)") for c in report.REPORT_COLUMNS[5:]])


def table_create_clone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed staging and mart tables if absent, clone the report
    table's layout into its copy table, and fill both: the report table with
    every period's trial balance, the copy from the report table.  Returns
    the copy table."""
    from ledgerlake.sources.tables import SPECS
    store = new_store(spark, "table_create_clone")
    for name, spec in SPECS.items():
        store.create(name, spec.exact_ddl())
    store.create("dm_f101_round_f", REPORT_DDL, "to_date")
    store.clone("dm_f101_round_f", "dm_f101_round_f_v2")
    run = LedgerRun(spark, data_dir).materialize(store, ("accounts", "rate_table"))
    write_trial_balance(run, store, RunLog(store))
    original = store.read("dm_f101_round_f")
    cols = [c for c in original.columns if c != "to_date"] + ["to_date"]
    original.select(*cols).write.insertInto(store.table_name("dm_f101_round_f_v2"), overwrite=True)
    spark.catalog.refreshTable(store.table_name("dm_f101_round_f_v2"))
    return store.read("dm_f101_round_f_v2").select(*report.REPORT_COLUMNS)


def branch_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rouble turnover per branch and month: the branch is the account
    number's four digits at positions 10-13, taken from the version valid
    on each turnover day.  One row per (from_date, branch): debet_rub,
    credit_rub, accounts (distinct accounts with turnover)."""
    r = LedgerRun(spark, data_dir)
    t = ledger.daily_turnover(r.postings, r.accounts, r.rate_table, with_version=True)
    t = t.where(F.col("on_date").between(F.lit(r.cal.start), F.lit(r.cal.end)))
    per_account = (t.groupBy(F.trunc("on_date", "month").alias("from_date"),
                             F.substring("account_number", 10, 4).alias("branch"), "account_rk")
                    .agg(F.sum("debet_amount_rub").alias("d"), F.sum("credit_amount_rub").alias("c")))
    return (per_account.groupBy("from_date", "branch")
                       .agg(F.sum("d").cast(SUM_AMOUNT).alias("debet_rub"),
                            F.sum("c").cast(SUM_AMOUNT).alias("credit_rub"),
                            F.count(F.lit(1)).alias("accounts")))


def period_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rouble turnover per account over each calendar month."""
    r = LedgerRun(spark, data_dir)
    return report.period_turnover(r.turnover, r.periods()).select("from_date", "account_rk", "debet_rub", "credit_rub")


def currency_split_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end rouble balances per ledger account split by account currency."""
    r = LedgerRun(spark, data_dir)
    me = r.month_end_balances().select("on_date", ledger_prefix("account_number").alias("ledger_account"),
                                       is_rub("currency_code").alias("is_rub"), "balance_out_rub")
    v = F.col("balance_out_rub")
    zero = F.lit(0)
    return (me.groupBy("on_date", "ledger_account")
              .agg(F.coalesce(F.sum(F.when(F.col("is_rub"), v)), zero).cast(SUM_AMOUNT).alias("balance_rub"),
                   F.coalesce(F.sum(F.when(~F.col("is_rub"), v)), zero).cast(SUM_AMOUNT).alias("balance_val"),
                   F.coalesce(F.sum(v), zero).cast(SUM_AMOUNT).alias("balance_total")))


def distinct_account_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct account classes per month (account, ledger, side, chapter, rouble flag)."""
    r = LedgerRun(spark, data_dir)
    return report.account_classes(r.accounts, r.chart, r.periods()).select(
        "from_date", "account_rk", "ledger_account", "characteristic", "chapter", "is_rub")


def classify_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger prefix and rouble flag of every staged account version."""
    return report.classify_accounts(LedgerRun(spark, data_dir).accounts)


def ledger_prefix_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account versions joined to chart rows by account-number prefix."""
    r = LedgerRun(spark, data_dir)
    return report.chart_prefix_join(r.accounts, r.chart).select(
        "account_rk", F.col(START).alias("data_actual_date"), F.col("_prefix").alias("ledger_account"),
        "chart_start_date", "chapter")


def report_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report period of every distinct posting date used as a report argument."""
    args = LedgerRun(spark, data_dir).postings.select(F.col("oper_date").alias("report_on")).distinct()
    return args.select("report_on", *[c.alias(n) for n, c in report_period_columns("report_on").items()])


def report_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """January's trial balance with explicit row positions."""
    r = LedgerRun(spark, data_dir)
    first = r.cal.report_arguments()[0]
    return report.sort_report(r.trial_balance([first]))


def report_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control totals per report period and rows breaking total = rub + val."""
    store = new_store(spark, "report_control_totals")
    # Turnover and balances share the stored sums, so that postings are staged once.
    tb = LedgerRun(spark, data_dir).materialize(store, ("accounts", "rate_table")).trial_balance(store=store)
    breaks = F.lit(False)
    for m in report.MEASURES:
        breaks = breaks | (F.col(f"{m}_total") != F.col(f"{m}_rub") + F.col(f"{m}_val"))
    return (tb.groupBy("to_date")
              .agg(F.count(F.lit(1)).alias("report_rows"),
                   *[F.sum(f"{m}_total").cast("decimal(38,8)").alias(f"{m}_total") for m in report.MEASURES],
                   F.count(F.when(breaks, 1)).alias("identity_breaks")))


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each period's trial balance as a sorted CSV file; return the files' lines."""
    store = new_store(spark, "export_report")
    run = LedgerRun(spark, data_dir).materialize(store, ("accounts", "rate_table"))
    log = RunLog(store)
    tb = write_trial_balance(run, store, log)
    return exports.export_reports(tb, f"{store.root}/exchange", log)


def month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close every month in order: stage, seed once, build the month's
    turnover and balances, its report and export file.  Each month only
    rewrites its own slices, so a rerun of a month gives the same rows."""
    from ledgerlake.plans.close import close_months
    return close_months(spark, data_dir)


def ledger_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rouble balances rolled up to ledger account and side."""
    b = LedgerRun(spark, data_dir).balance_runs
    return (b.groupBy("on_date", ledger_prefix("account_number").alias("ledger_account"),
                      F.col("char_type").alias("characteristic"))
             .agg(F.sum("balance_out_rub").cast(SUM_AMOUNT).alias("balance_rub"),
                  F.count(F.lit(1)).alias("accounts")))


def currency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end balances per currency, in account currency and in roubles."""
    me = LedgerRun(spark, data_dir).month_end_balances()
    return (me.groupBy("on_date", "currency_rk")
              .agg(F.sum("balance_out").cast(SUM_AMOUNT).alias("balance"),
                   F.sum("balance_out_rub").cast(SUM_AMOUNT).alias("balance_rub"),
                   F.count(F.lit(1)).alias("accounts")))


def fx_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign-currency balances at each month end's rate against their booked roubles."""
    r = LedgerRun(spark, data_dir)
    foreign = r.month_end_balances().where(~is_rub("currency_code"))
    revalued = convert_to_roubles("balance_out", "rate")
    return temporal.attach_rate(foreign, r.rate_table).select(
        "on_date", "account_rk", "currency_rk", "balance_out", F.col("balance_out_rub").alias("booked_rub"),
        revalued.alias("revalued_rub"), (revalued - F.col("balance_out_rub")).cast(MOVEMENT).alias("difference"))


def ledger_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ledger accounts were debited against which others each month, in roubles."""
    r = LedgerRun(spark, data_dir)
    return ledger.correspondence(r.postings, r.accounts, r.rate_table)


def balance_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive month-end balances by the month in which their money came in."""
    r = LedgerRun(spark, data_dir)
    return ledger.ages_of_changes(r.balance_changes, r.cal.month_ends(), r.cal.start)


# Account versions whose leg sums one task adds up.
SUMMED_VERSIONS = 20_000


def sums_by_report(run: LedgerRun, store: MartStore, arguments: list[dt.date]) -> DataFrame:
    """Leg sums per account-day and ``due``, the first of ``arguments`` by which their postings were delivered.

    They are stored by account, so that reports add them up without a shuffle."""
    due = F.get(F.filter(F.array(*[F.lit(x) for x in sorted(arguments)]), lambda x: x >= delivery_date()), F.lit(0))
    in_range = F.col("oper_date").between(F.lit(run.cal.start), F.lit(run.cal.end))
    sums = ledger.sum_legs(run.postings.where(in_range).withColumn("due", due), also=("due",)).drop("legs")
    buckets = run.accounts.count() // SUMMED_VERSIONS + 1
    ddl = f"on_date date, account_rk bigint, due date, credit_amount {SUM_AMOUNT}, debet_amount {SUM_AMOUNT}"
    store.create("leg_sums", ddl, clustered=("account_rk", buckets))
    store.overwrite("leg_sums", sums.repartition(buckets, "account_rk"))
    return store.read("leg_sums")


def report_as_filed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trial-balance figure that differs from what had been delivered when its report was due.

    Each filed report is worked out from what was delivered by its own date.
    Postings are summed only once, by account, day and the first report that
    was due after their delivery; every report adds up its part of these sums."""
    now = LedgerRun(spark, data_dir)
    runs = {x: LedgerRun(spark, data_dir, now.cal, delivered_by=x) for x in now.cal.report_arguments()}
    sums = sums_by_report(now, new_store(spark, "report_as_filed"), list(runs))
    for x, run in runs.items():
        run.__dict__["leg_sums"] = ledger.add_sums(sums.where(F.col("due") <= F.lit(x)))
    now.__dict__["leg_sums"] = ledger.add_sums(sums)
    filed = [run.trial_balance([x]) for x, run in runs.items()]
    key = ["to_date", "chapter", "ledger_account", "characteristic"]
    measures = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in report.REPORT_COLUMNS[5:]]))

    def figures(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.select(*key, measures.alias("m")).select(*key, "m.measure", F.col("m.value").alias(name))
        return rows.withColumn("current_value" if name == "filed_value" else "filed_value", F.lit(None).cast("decimal(23,8)"))

    both = figures(reduce(DataFrame.unionByName, filed), "filed_value").unionByName(figures(now.trial_balance(), "current_value"))
    both = both.groupBy(*key, "measure").agg(F.max("filed_value").alias("filed_value"), F.max("current_value").alias("current_value"))
    difference = F.coalesce("current_value", F.lit(0)) - F.coalesce("filed_value", F.lit(0))
    return both.where(~F.col("filed_value").eqNullSafe(F.col("current_value"))).withColumn("difference", difference.cast("decimal(24,8)"))


def top_accounts_by_turnover(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the largest rouble debit turnover per month.

    A top-k report: the limit is the feature.  Each month keeps only its
    best ``k`` rows through a window rank, so no group is collected whole.
    """
    pt = period_turnover(spark, data_dir)
    w = Window.partitionBy("from_date").orderBy(F.col("debet_rub").desc(), F.col("account_rk").asc())
    return (pt.withColumn("rank", F.row_number().over(w).cast("int"))
              .where(F.col("rank") <= k)
              .select("from_date", "rank", "account_rk", "debet_rub"))


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts active on every day of a month with no turnover in it."""
    r = LedgerRun(spark, data_dir)
    month = F.trunc("on_date", "month").alias("from_date")
    days_in_month = F.dayofmonth(F.last_day("from_date"))
    full = (r.spine.groupBy(month, "account_rk").agg(F.count(F.lit(1)).alias("_days"))
             .where(F.col("_days") == days_in_month))
    active = r.turnover_in_range().select(month, "account_rk").distinct()
    return full.join(active, ["from_date", "account_rk"], "left_anti").select("from_date", "account_rk")


def negative_asset_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset accounts with a negative rouble balance at a month end."""
    me = LedgerRun(spark, data_dir).month_end_balances()
    return (me.where((F.col("char_type") == F.lit(ASSET)) & (F.col("balance_out_rub") < 0))
              .select("on_date", "account_rk", "balance_out_rub"))


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source month-end snapshots against the computed balances."""
    r = LedgerRun(spark, data_dir)
    ends = [F.lit(d) for d in r.cal.month_ends() if d < r.cal.end]
    snap = r.balances.where(F.col("on_date").isin(*ends)).select(
        "on_date", "account_rk", F.col("balance_out").alias("snapshot_balance"))
    comp = r.backfill.where(F.col("on_date").isin(*ends)).select(
        "on_date", "account_rk", F.col("balance_out").alias("computed_balance"))
    out = snap.join(comp, ["on_date", "account_rk"], "left")
    return out.select("on_date", "account_rk", "snapshot_balance", "computed_balance",
                      (F.col("snapshot_balance") - F.col("computed_balance")).cast("decimal(19,2)").alias("difference"))
