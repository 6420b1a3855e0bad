"""Daily mart jobs: rates, point-in-time joins, turnover, seed and balances.

Public functions take ``(spark, data_dir)`` and return a DataFrame.  Jobs
with write steps write to a fresh folder under the session's shared
storage and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.calendar import DEFAULT_CALENDAR, LedgerCalendar
from ledgerlake.functions.dates import parse_day_first
from ledgerlake.functions.money import AMOUNT, SUM_AMOUNT, convert_to_roubles
from ledgerlake.operators import ledger, statements, temporal
from ledgerlake.plans.inputs import LedgerRun
from ledgerlake.session import run_folder
from ledgerlake.sources.runlog import RunLog, now
from ledgerlake.sources.store import MartStore
from ledgerlake.sources.tables import SPECS

DAG = "fill_dm"
TURNOVER_DDL = ", ".join(f"{c} {AMOUNT}" for c in ledger.TURNOVER_COLUMNS[2:])
TURNOVER_DDL = f"account_rk bigint, {TURNOVER_DDL}, on_date date"
BALANCE_DDL = f"account_rk bigint, balance_out {AMOUNT}, balance_out_rub {AMOUNT}, on_date date"
# Account versions that one task takes when a job joins them day after day.
BUCKET_VERSIONS = 150_000


def new_store(spark: SparkSession, job: str) -> MartStore:
    return MartStore(spark, run_folder(spark, job))


def asof_rate_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rouble rate per currency and day (latest-starting valid row, else 1)."""
    r = LedgerRun(spark, data_dir)
    return r.rate_table.select("currency_rk", "on_date", "rate", "is_default")


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each posting leg with the account version valid on its date.

    Versions are resolved once per distinct (account, day) and joined back,
    so an account carrying a large share of legs costs one lookup per day.
    """
    r = LedgerRun(spark, data_dir)
    legs = ledger.posting_legs(r.postings)
    keys = legs.select(F.col("oper_date").alias("on_date"), "account_rk").distinct()
    versions = temporal.version_on_day(keys, r.accounts).select(
        F.col("on_date").alias("_d"), F.col("account_rk").alias("_a"),
        "version_date", "char_type", "currency_rk", "currency_code")
    amount = F.when(F.col("side") == "credit", F.col("credit_amount")).otherwise(F.col("debet_amount"))
    return (legs.join(versions, (F.col("account_rk") == F.col("_a")) & (F.col("oper_date") == F.col("_d")))
                .select("extract_file", "line_no", "side", "oper_date", "account_rk", "version_date",
                        "char_type", "currency_rk", "currency_code", amount.cast(AMOUNT).alias("amount")))


def posting_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged posting as a credit leg and a debit leg."""
    return ledger.posting_legs(LedgerRun(spark, data_dir).postings)


def sum_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit and debit sums per account-day, before any account lookup."""
    return ledger.sum_legs(LedgerRun(spark, data_dir).postings)


def write_turnover(run: LedgerRun, store: MartStore, log: RunLog, dates: list[dt.date] | None = None) -> DataFrame:
    """Write the turnover mart's slice of every computed date, one logged run per date."""
    turnover = run.turnover
    if dates is None:
        dates = [r[0] for r in run.postings.select("oper_date").distinct().collect()]
    else:
        turnover = turnover.where(F.col("on_date").isin(*dates))
    notes = [f"on_date={d.isoformat()}" for d in sorted(dates)]
    with log.runs(DAG, "dm_account_turnover", notes) as counts:
        store.replace_slices("dm_account_turnover_f", turnover, "on_date", dates)
        stored = store.read("dm_account_turnover_f")
        counts.update({f"on_date={r[0].isoformat()}": r[1]
                       for r in stored.where(F.col("on_date").isin(*[F.lit(d) for d in dates]))
                                      .groupBy("on_date").count().collect()})
    return stored.select(*ledger.TURNOVER_COLUMNS)


def daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnover mart for every date of the staged postings, written slice by slice."""
    store = new_store(spark, "daily_turnover")
    run = LedgerRun(spark, data_dir)
    # The dates are read off one column, so that the postings are staged only once.
    dates = run.raw("ft_posting_f").select(parse_day_first("oper_date", "-").alias("d")).where("d is not null").distinct()
    return write_turnover(run, store, RunLog(store), [r[0] for r in dates.collect()])


def seed_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening rows of the balance mart, inserted only for keys not yet stored."""
    run = LedgerRun(spark, data_dir)
    store = new_store(spark, "seed_balances")
    store.insert_if_absent("dm_account_balance_f", run.seed, ["on_date", "account_rk"], partition_col="on_date")
    return store.read("dm_account_balance_f").select(*ledger.BALANCE_COLUMNS)


def write_balances(run: LedgerRun, store: MartStore, log: RunLog) -> DataFrame:
    """Write the balance mart for the whole range (seed rows first, kept if present)."""
    cal = run.cal
    store.insert_if_absent("dm_account_balance_f", run.seed, ["on_date", "account_rk"], partition_col="on_date")
    note = f"from={cal.start.isoformat()} to={cal.end.isoformat()}"
    with log.runs(DAG, "dm_account_balance", [note]) as counts:
        store.replace_slices("dm_account_balance_f", run.backfill, "on_date", cal.days())
        stored = store.read("dm_account_balance_f").where(F.col("on_date").between(F.lit(cal.start), F.lit(cal.end)))
        counts[note] = stored.count()
    return stored.select(*ledger.BALANCE_COLUMNS)


def backfill_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnover and balance marts for the whole range in one set-based run."""
    store = new_store(spark, "backfill_balances")
    run = LedgerRun(spark, data_dir).materialize(store, ("accounts", "rate_table"))
    log = RunLog(store)
    cal = run.cal
    note = f"from={cal.start.isoformat()} to={cal.end.isoformat()}"
    with log.runs(DAG, "dm_account_turnover", [note]) as counts:
        store.replace_slices("dm_account_turnover_f", run.turnover_in_range(), "on_date", cal.days())
        counts[note] = store.read("dm_account_turnover_f").count()
    # Balances read the stored turnover, so the turnover plan is not recomputed.
    stored_turnover = store.read("dm_account_turnover_f")
    run.__dict__["balance_runs"] = ledger.running_balances(run.accounts, stored_turnover, run.seed, cal.start, cal.end)
    return write_balances(run, store, log)


def daily_balance(spark: SparkSession, data_dir: str, calendar: LedgerCalendar = DEFAULT_CALENDAR,
                  stop_after: dt.date | None = None, store: MartStore | None = None) -> DataFrame:
    """Roll the balance mart forward one day at a time.

    Each step reads only the stored slice of the previous day and the
    day's turnover, computes the day and replaces its stored slice.  Inputs
    shared by all steps (turnover and the account-day spine) are written
    once as date-partitioned tables, so each step reads one partition.
    A completion marker per day is written after its slice, which lets an
    interrupted run resume (see :func:`resume_balances`).
    """
    store = store or new_store(spark, "daily_balance")
    run = LedgerRun(spark, data_dir, calendar).materialize(store, ("accounts", "rate_table"))
    prepare_roll_forward(run, store)
    return roll_forward(run, store, stop_after=stop_after)


def account_buckets(run: LedgerRun) -> tuple[str, int]:
    """How tables that are joined once for each day are clustered."""
    return "account_rk", run.accounts.count() // BUCKET_VERSIONS + 1


def prepare_roll_forward(run: LedgerRun, store: MartStore) -> None:
    """Write the inputs every daily step reads: turnover and the account-day
    spine by date, and the seed rows of the balance mart.  All are clustered by
    account, so that a step joins them where they lie."""
    # The last table written says that the others are complete.
    if not store.stored("rf_ready"):
        by_account = account_buckets(run)
        store.create("rf_turnover", TURNOVER_DDL, "on_date", by_account)
        store.create("rf_spine", "account_rk bigint, char_type string, on_date date", "on_date", by_account)
        store.create("dm_account_balance_f", BALANCE_DDL, "on_date", by_account)
        store.replace_slices("rf_turnover", run.turnover_in_range(), "on_date")
        store.replace_slices("rf_spine", run.spine.select("on_date", "account_rk", "char_type"), "on_date")
        store.insert_if_absent("dm_account_balance_f", run.seed, ["on_date", "account_rk"], partition_col="on_date")
        store.overwrite("rf_ready", store.spark.range(1))


def completed_days(store: MartStore) -> set[dt.date]:
    """Days whose balance slice is completely stored: those with a
    successful finish event in the run log, written after the slice."""
    if not store.stored(RunLog.TABLE):
        return set()
    done = (RunLog(store).state()
            .where((F.col("task_id") == "dm_account_balance") & (F.col("status") == "SUCCESS"))
            .select("note").collect())
    return {dt.date.fromisoformat(r[0].split("=", 1)[1]) for r in done if r[0].startswith("on_date=")}


def roll_forward(run: LedgerRun, store: MartStore, stop_after: dt.date | None = None) -> DataFrame:
    """Run the daily steps from the first day not completely stored."""
    cal = run.cal
    log = RunLog(store)
    done = completed_days(store)
    todo = [d for d in cal.days() if d not in done]
    turnover = store.read("rf_turnover")
    spine = store.read("rf_spine")
    for d in todo:
        prev_day = store.read("dm_account_balance_f").where(F.col("on_date") == F.lit(d - dt.timedelta(days=1)))
        rows = ledger.balance_step(prev_day, turnover.where(F.col("on_date") == F.lit(d)),
                                   spine.where(F.col("on_date") == F.lit(d)))
        # One event per day, written after the slice: it is both the day's
        # run row and its completion marker.  A failed day is logged FAILED.
        note = f"on_date={d.isoformat()}"
        started = now()
        try:
            written = store.replace_slices("dm_account_balance_f", rows, "on_date", [d], arranged=True)
        except Exception as exc:
            runs = {note: (str(uuid.uuid4()), started)}
            log.finish(DAG, "dm_account_balance", runs, {}, status="FAILED", error=f"{type(exc).__name__}: {exc}")
            raise
        log.record(DAG, "dm_account_balance", note, started, written)
        if stop_after is not None and d >= stop_after:
            break
    return (store.read("dm_account_balance_f")
                 .where(F.col("on_date").between(F.lit(cal.start), F.lit(cal.end)))
                 .select(*ledger.BALANCE_COLUMNS))


def backfill_resume(spark: SparkSession, data_dir: str, stop_after: dt.date = dt.date(2018, 3, 14)) -> DataFrame:
    """Stop the daily roll-forward after ``stop_after``, then restart it: it
    continues from the first day without a completion marker, reading the
    stored day before."""
    store = new_store(spark, "backfill_resume")
    run = LedgerRun(spark, data_dir).materialize(store, ("accounts", "rate_table"))
    prepare_roll_forward(run, store)
    roll_forward(run, store, stop_after=stop_after)
    return roll_forward(run, store)


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot balances in roubles at the rate of their own currency and date."""
    r = LedgerRun(spark, data_dir)
    priced = temporal.attach_valid_rate(r.balances, r.rates)
    return priced.select("on_date", "account_rk", "currency_rk", "balance_out",
                         F.when(F.col("balance_out").isNotNull(),
                                convert_to_roubles("balance_out", "rate")).alias("balance_out_rub"))


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting of every account in order, with its counterparty and the balance after it."""
    store = new_store(spark, "account_statements")
    run = LedgerRun(spark, data_dir).materialize(store, ("postings", "accounts", "rate_table"))
    run.__dict__["postings"] = run.postings.where(F.col("oper_date").between(F.lit(run.cal.start), F.lit(run.cal.end)))
    # A statement needs the balance before each day with postings, not one of every day.
    before = run.balance_changes.where("moved_on is not null").select(
        F.date_sub("moved_on", 1).alias("on_date"), "account_rk", F.col("balance_out_before").alias("balance_out"))
    return statements.account_statements(run.postings, run.accounts, before)


def signed_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnover rows as signed balance movements by the side of that day's version."""
    r = LedgerRun(spark, data_dir)
    t = ledger.daily_turnover(r.postings, r.accounts, r.rate_table, with_version=True)
    return ledger.turnover_movements(t)


def account_day_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per active account per day of the range."""
    r = LedgerRun(spark, data_dir)
    return r.spine.select("on_date", "account_rk", "version_date", "char_type", "currency_rk")


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed running sum per run of consecutive active days, seeded on the first day."""
    r = LedgerRun(spark, data_dir)
    return r.balance_runs.select("on_date", "account_rk", "run_start", "balance_out")


def previous_day_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each turnover row with the same account's turnover one calendar day earlier."""
    t = LedgerRun(spark, data_dir).turnover.select("on_date", "account_rk", "credit_amount", "debet_amount")
    prev = t.select(F.date_add("on_date", 1).alias("on_date"), "account_rk",
                    F.col("credit_amount").alias("prev_credit_amount"),
                    F.col("debet_amount").alias("prev_debet_amount"))
    return t.select("on_date", "account_rk").join(prev, ["on_date", "account_rk"], "left")


def left_join_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account active in the range with opening, turnover and closing, gaps 0."""
    r = LedgerRun(spark, data_dir)
    cal = r.cal
    accts = temporal.valid_during(r.accounts, cal.start, cal.end).select("account_rk").distinct()
    opening = r.seed.select("account_rk", F.col("balance_out_rub").alias("opening_rub"))
    turns = (r.turnover_in_range().groupBy("account_rk")
              .agg(F.sum("debet_amount_rub").alias("turn_deb_rub"), F.sum("credit_amount_rub").alias("turn_cre_rub")))
    closing = r.backfill.where(F.col("on_date") == F.lit(cal.end)).select(
        "account_rk", F.col("balance_out_rub").alias("closing_rub"))
    out = accts.join(opening, "account_rk", "left").join(turns, "account_rk", "left").join(closing, "account_rk", "left")
    return out.select("account_rk", *[F.coalesce(F.col(c), F.lit(0)).cast(SUM_AMOUNT).alias(c)
                                      for c in ("opening_rub", "turn_deb_rub", "turn_cre_rub", "closing_rub")])


def snapshot_account_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening snapshot joined to every version of its account, validity ignored."""
    r = LedgerRun(spark, data_dir)
    snap = r.balances.where(F.col("on_date") == F.lit(r.cal.seed_date))
    v = r.accounts.select("account_rk", F.col("data_actual_date").alias("version_date"), "currency_rk", "char_type")
    return snap.select("on_date", "account_rk", "balance_out", F.col("currency_rk").alias("snapshot_currency_rk")) \
               .join(v, "account_rk") \
               .select("on_date", "account_rk", "version_date", "balance_out", "snapshot_currency_rk",
                       "currency_rk", "char_type")


def rows_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written per date slice of the turnover and balance marts."""
    r = LedgerRun(spark, data_dir)
    cal = r.cal
    days = spark.range(1).select(F.explode(F.sequence(F.lit(cal.start), F.lit(cal.end))).alias("on_date"))
    t = r.turnover_in_range().groupBy("on_date").agg(F.count(F.lit(1)).alias("turnover_rows"))
    b = r.backfill.groupBy("on_date").agg(F.count(F.lit(1)).alias("balance_rows"))
    return (days.join(t, "on_date", "left").join(b, "on_date", "left")
                .select("on_date", F.coalesce("turnover_rows", F.lit(0)).alias("turnover_rows"),
                        F.coalesce("balance_rows", F.lit(0)).alias("balance_rows")))


def turnover_calls(run: LedgerRun, store: MartStore, days: list[dt.date]) -> dict[str, Callable[[], int]]:
    """The turnover job as one call per day, by its run-log note.

    Postings are stored by date first, so that a call reads its own day only,
    and account versions by account, so that no call has to move them.  A call
    takes its own day's rates, looked up by currency alone: by currency and day
    each call would send tasks a table of tens of megabytes for a dozen rates."""
    store.replace_slices("postings_by_day", run.postings, "oper_date")
    postings = store.read("postings_by_day")
    store.create("versions_by_account", SPECS["md_account_d"].ddl(), clustered=account_buckets(run))
    store.overwrite("versions_by_account", run.accounts)
    accounts = store.read("versions_by_account").hint("merge")

    def call(day: dt.date) -> Callable[[], int]:
        rates = run.rate_table.where(F.col("on_date") == F.lit(day)).select("currency_rk", "rate")
        return lambda: store.replace_slices("dm_account_turnover_f", ledger.daily_turnover(
            postings.where(F.col("oper_date") == F.lit(day)), accounts, rates), "on_date", [day])

    store.create("dm_account_turnover_f", TURNOVER_DDL, "on_date")
    return {f"on_date={d.isoformat()}": call(d) for d in days}


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnover job called for every day of the range, one logged run per call;
    returns the runs' final states without ids and timestamps.  A failing day
    leaves the others alone; its error is raised once they are done."""
    store = new_store(spark, "run_audit")
    run = LedgerRun(spark, data_dir).materialize(store, ("accounts", "rate_table"))
    log = RunLog(store)
    errors = log.call_each(DAG, "dm_account_turnover", turnover_calls(run, store, run.cal.days()))
    if errors:
        raise next(iter(errors.values()))
    return log.state().select("note", "dag_id", "task_id", "status", "rows_loaded")
