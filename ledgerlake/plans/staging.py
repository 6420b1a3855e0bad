"""Staging jobs over the delivered tables: reloads, upserts and cleaning rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import parse_day_first
from ledgerlake.operators import staging, temporal
from ledgerlake.operators.quality import constraint_violations as count_violations
from ledgerlake.operators.quality import repeated_keys, row_rules
from ledgerlake.plans.inputs import LedgerRun
from ledgerlake.plans.marts import new_store
from ledgerlake.session import side_by_side
from ledgerlake.sources.runlog import RunLog
from ledgerlake.sources.store import BUCKET, MartStore
from ledgerlake.sources.tables import SPECS, TableSpec, read_table


class ConstraintError(ValueError):
    """A staged table breaks a declared constraint; nothing was written."""


def reload_postings(store: MartStore, staged: DataFrame, log: RunLog | None = None) -> int:
    """Replace the staged postings table; keep the old one when nothing survives."""
    log = log or RunLog(store)
    with log.runs("load_staging", "ft_posting_f", ["table=ft_posting_f"]) as counts:
        if not store.stored("ft_posting_f"):
            store.overwrite("ft_posting_f", staged.limit(0))
        tmp = "ft_posting_f__incoming"
        store.overwrite(tmp, staged)
        incoming = store.read(tmp)
        n = incoming.count()
        if n:
            store.overwrite("ft_posting_f", incoming)
        counts["table=ft_posting_f"] = n
    return n


def full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the staged postings with every usable posting line."""
    store = new_store(spark, "full_reload")
    reload_postings(store, LedgerRun(spark, data_dir).postings)
    return store.read("ft_posting_f")


# Buckets of a table that is updated by key; a stored table keeps the number it was written with.
BUCKETS = 16


def upsert(store: MartStore, name: str, staged: DataFrame, key: list[str]) -> None:
    """Insert or update ``staged`` rows by key; stored keys absent from it stay.

    Rows are kept in buckets by a hash of their key.  Only buckets that get a
    row are read and rewritten, once; files of the others stay as they are.
    """
    placed = staged.withColumn(BUCKET, F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(BUCKETS)).cast("int"))
    if store.stored(name):
        touched = [r[0] for r in placed.select(BUCKET).distinct().collect()]
        old = store.read_buckets(name).where(F.col(BUCKET).isin(*touched))
        placed = placed.unionByName(old.join(staged.select(*key), key, "left_anti"))
    store.replace_slices(name, placed, BUCKET)


def write_checked(store: MartStore, name: str, rows: DataFrame, spec: TableSpec) -> int:
    """Replace a table with ``rows`` unless they break a rule of ``spec``; return how many there are.

    Broken rules are counted while the rows are staged.  If there is one, the
    table stays as it was, and the error names each rule and its count."""
    rules = {f"{c} {rule}": count for rule, c, count in row_rules(spec)}
    found = store.overwrite(f"{name}__incoming", rows, rules | {"rows": F.count(F.lit(1))})
    incoming, n = store.read(f"{name}__incoming"), found.pop("rows")
    if spec.key:
        found[f"{','.join(spec.key)} duplicate_key"] = repeated_keys(incoming, spec.key).first()[0]
    broken = {rule: k for rule, k in found.items() if k}
    if broken:
        raise ConstraintError(f"{name} was not written: " + ", ".join(f"{rule}: {k}" for rule, k in sorted(broken.items())))
    store.overwrite(name, incoming)
    return n


def _upsert_job(spark: SparkSession, data_dir: str, table: str, staged: DataFrame) -> DataFrame:
    store = new_store(spark, f"upsert_{table}")
    log = RunLog(store)
    with log.runs("load_staging", table, [f"table={table}"]) as counts:
        upsert(store, table, staged, list(SPECS[table].key))
        counts[f"table={table}"] = store.read(table).count()
    return store.read(table)


def upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account versions by key; the last delivered line for a key wins."""
    return _upsert_job(spark, data_dir, "md_account_d", LedgerRun(spark, data_dir).accounts)


def upsert_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance snapshots by (on_date, account_rk), day-first dates parsed."""
    return _upsert_job(spark, data_dir, "ft_balance_f", LedgerRun(spark, data_dir).balances)


def upsert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange-rate intervals by (start, currency)."""
    return _upsert_job(spark, data_dir, "md_exchange_rate_d", LedgerRun(spark, data_dir).rates)


def upsert_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency versions by key with trimmed three-character codes."""
    return _upsert_job(spark, data_dir, "md_currency_d", LedgerRun(spark, data_dir).currencies)


def upsert_ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart of accounts by (ledger_account, start_date), with a length check
    before the write.  Over-long rows fail the write (logged as FAILED);
    the staged rows are returned either way."""
    staged = LedgerRun(spark, data_dir).chart
    store = new_store(spark, "upsert_ledger_accounts")
    log = RunLog(store)
    limits = SPECS["md_ledger_account_s"].max_len
    try:
        with log.runs("load_staging", "md_ledger_account_s", ["table=md_ledger_account_s"]) as counts:
            store.overwrite("md_ledger_account_s__overlong", staging.overlong_rows(staged, limits))
            bad = store.read("md_ledger_account_s__overlong").count()
            if bad:
                raise ConstraintError(f"{bad} chart rows exceed a text length limit; they are listed in "
                                      f"{store.path('md_ledger_account_s__overlong')}")
            upsert(store, "md_ledger_account_s", staged, ["ledger_account", "start_date"])
            counts["table=md_ledger_account_s"] = store.read("md_ledger_account_s").count()
    except ConstraintError:
        pass
    return staged


def _balances_split(run: LedgerRun) -> tuple[DataFrame, DataFrame]:
    raw = run.raw("ft_balance_f")
    corr = F.col("extract_file").contains("_corr_")
    return staging.stage_balances(raw.where(~corr)), staging.stage_balances(raw.where(corr))


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected balance rows added only for keys the target lacks; a second
    run with the same rows changes nothing."""
    target, incoming = _balances_split(LedgerRun(spark, data_dir))
    store = new_store(spark, "insert_if_absent")
    store.overwrite("balances", target)
    store.insert_if_absent("balances", incoming, ["on_date", "account_rk"])
    store.insert_if_absent("balances", incoming, ["on_date", "account_rk"])
    return store.read("balances")


def replace_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected balances replace whole date slices of the target; run twice."""
    target, replacement = _balances_split(LedgerRun(spark, data_dir))
    store = new_store(spark, "replace_slice")
    store.replace_slices("balances", target, "on_date")
    dates = [r[0] for r in replacement.select("on_date").distinct().collect()]
    for _ in range(2):
        store.replace_slices("balances", replacement, "on_date", dates)
    return store.read("balances").select("on_date", "account_rk", "currency_rk", "balance_out")


def drop_all_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting lines without a twin in their file; the dropped count per
    file is written beside them."""
    raw = read_table(spark, data_dir, "ft_posting_f")
    store = new_store(spark, "drop_all_duplicates")
    store.overwrite("rows_dropped", staging.duplicates_dropped(raw))
    return staging.drop_all_copies(raw)


def parse_dates_drop_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business dates of postings and balances; rows with an invalid date drop."""
    p = read_table(spark, data_dir, "ft_posting_f").select(
        F.lit("ft_posting_f").alias("table_name"), "extract_file", "line_no",
        parse_day_first("oper_date", "-").alias("business_date"))
    b = read_table(spark, data_dir, "ft_balance_f").select(
        F.lit("ft_balance_f").alias("table_name"), "extract_file", "line_no",
        parse_day_first("on_date", ".").alias("business_date"))
    return p.unionByName(b).where(F.col("business_date").isNotNull())


def trim_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency rows with trimmed, cut and null-for-empty codes (repeats kept)."""
    raw = read_table(spark, data_dir, "md_currency_d")
    return staging.clean_currency_codes(raw).select(
        "currency_rk", "data_actual_date", "extract_file", "line_no", "currency_code", "code_iso_char")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts per table, rule and column of the delivered tables.

    Each table is then offered to the store: one without a violation is
    written, any other is refused and logged as FAILED with its counts."""
    frames = {t: read_table(spark, data_dir, t) for t in SPECS}
    store = new_store(spark, "constraint_violations")
    log = RunLog(store)
    side_by_side(lambda t=t, f=f: log.call_each("load_staging", t, {f"table={t}": lambda: write_checked(store, t, f, SPECS[t])})
                 for t, f in frames.items())
    return count_violations(frames)


def date_slice(spark: SparkSession, data_dir: str, lo: dt.date = dt.date(2018, 3, 1),
               hi: dt.date = dt.date(2018, 3, 31)) -> DataFrame:
    """Staged postings with ``lo <= oper_date <= hi``."""
    p = LedgerRun(spark, data_dir).postings
    return p.where(F.col("oper_date").between(F.lit(lo), F.lit(hi)))


def valid_at(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2018, 3, 31)) -> DataFrame:
    """Staged account versions valid on ``day``."""
    return temporal.valid_at(LedgerRun(spark, data_dir).accounts, day)


def valid_during(spark: SparkSession, data_dir: str, lo: dt.date = dt.date(2018, 3, 1),
                 hi: dt.date = dt.date(2018, 3, 31)) -> DataFrame:
    """Staged account versions overlapping ``lo``..``hi``."""
    return temporal.valid_during(LedgerRun(spark, data_dir).accounts, lo, hi)


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of each account."""
    return temporal.latest_version(LedgerRun(spark, data_dir).accounts)


def account_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account history without overlaps or needless splits, written as a table."""
    store = new_store(spark, "account_timeline")
    store.overwrite("account_timeline", temporal.timeline(LedgerRun(spark, data_dir).accounts))
    return store.read("account_timeline")
