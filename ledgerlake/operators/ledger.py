"""Daily marts: posting legs, turnover per account-day, seed balances and
the running balance over a whole date range (no loop over days)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.accounts import ledger_prefix
from ledgerlake.functions.money import AMOUNT, SUM_AMOUNT, convert_to_roubles, exact_sum, signed_movement
from ledgerlake.operators.temporal import VERSION_COLUMNS, attach_rate, seed_version, version_on_day, version_on_many_days, version_stretches

TURNOVER_COLUMNS = ("on_date", "account_rk", "credit_amount", "credit_amount_rub",
                    "debet_amount", "debet_amount_rub")
BALANCE_COLUMNS = ("on_date", "account_rk", "balance_out", "balance_out_rub")


def posting_legs(postings: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Each posting as a credit leg and a debit leg, zero on the opposite side;
    ``also`` names further columns to keep.

    Both legs come from one scan (``inline`` of a two-element array), the
    same rows as a UNION ALL of the two sides.
    """
    zero = F.lit(0).cast(AMOUNT)
    credit = F.struct(F.lit("credit").alias("side"), F.col("credit_account_rk").alias("account_rk"),
                      F.col("credit_amount").cast(AMOUNT).alias("credit_amount"), zero.alias("debet_amount"))
    debit = F.struct(F.lit("debit").alias("side"), F.col("debet_account_rk").alias("account_rk"),
                     zero.alias("credit_amount"), F.col("debet_amount").cast(AMOUNT).alias("debet_amount"))
    return postings.select("extract_file", "line_no", "oper_date", *also, F.inline(F.array(credit, debit)))


def sum_legs(postings: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Exact credit and debit sums per (on_date, account_rk) and the columns ``also``, NULLs skipped.

    Partial aggregation happens before the shuffle, so an account that
    takes a large share of all legs still sends one row per map task and day.
    """
    legs = posting_legs(postings, also)
    return (legs.groupBy(F.col("oper_date").alias("on_date"), "account_rk", *also)
                .agg(F.coalesce(exact_sum("credit_amount"), F.lit(0)).cast(SUM_AMOUNT).alias("credit_amount"),
                     F.coalesce(exact_sum("debet_amount"), F.lit(0)).cast(SUM_AMOUNT).alias("debet_amount"),
                     F.count(F.lit(1)).alias("legs")))


def add_sums(sums: DataFrame) -> DataFrame:
    """One row per (on_date, account_rk) from leg sums of parts of the postings."""
    return sums.groupBy("on_date", "account_rk").agg(*[F.sum(c).cast(SUM_AMOUNT).alias(c) for c in ("credit_amount", "debet_amount")])


def daily_turnover(postings: DataFrame, accounts: DataFrame, rate_table: DataFrame,
                   lo: dt.date | None = None, hi: dt.date | None = None,
                   with_version: bool = False) -> DataFrame:
    """Turnover mart: per account-day, credit and debit sums in account
    currency and in roubles.

    Legs are summed first; an account-day counts only if the account has a
    version that day, whose currency picks the rate.  Each sum is converted
    and rounded once.  ``lo``/``hi`` restrict the dates (pushed to the scan).
    """
    if lo is not None:
        postings = postings.where(F.col("oper_date") >= F.lit(lo))
    if hi is not None:
        postings = postings.where(F.col("oper_date") <= F.lit(hi))
    return turnover_of_sums(sum_legs(postings).drop("legs"), accounts, rate_table, with_version)


def turnover_of_sums(sums: DataFrame, accounts: DataFrame, rate_table: DataFrame, with_version: bool = False,
                     many_days: bool = False) -> DataFrame:
    """Turnover rows from the leg sums of account-days; of ``many_days``, if there are far more of them than account versions."""
    versioned = (version_on_many_days if many_days else version_on_day)(sums, accounts)
    priced = attach_rate(versioned, rate_table)
    cols = [
        F.col("on_date"), F.col("account_rk"),
        F.col("credit_amount").cast(AMOUNT).alias("credit_amount"),
        convert_to_roubles("credit_amount", "rate").alias("credit_amount_rub"),
        F.col("debet_amount").cast(AMOUNT).alias("debet_amount"),
        convert_to_roubles("debet_amount", "rate").alias("debet_amount_rub"),
    ]
    if with_version:
        cols += [F.col("version_date"), F.col("char_type"), F.col("currency_rk"),
                 F.col("currency_code"), F.col("account_number")]
    return priced.select(*cols)


def correspondence(postings: DataFrame, accounts: DataFrame, rate_table: DataFrame) -> DataFrame:
    """Postings and rouble amounts per month, debited and credited ledger account.

    A posting counts if both of its accounts have a version that day.  Amounts
    are first summed per pair of accounts and day, so an account on a large
    part of all postings sends one row per pair, day and task.  What each sum
    is worth is added up exactly and rounded once.
    """
    sides = ("debet", "credit")
    pairs = postings.groupBy(F.col("oper_date").alias("on_date"), "debet_account_rk", "credit_account_rk").agg(
        F.count("*").alias("postings"), *[F.coalesce(F.sum(f"{s}_amount"), F.lit(0)).cast("decimal(19,2)").alias(f"{s}_sum") for s in sides])
    days = pairs.select("on_date", F.explode(F.array("debet_account_rk", "credit_account_rk")).alias("account_rk")).distinct()
    known = attach_rate(version_on_day(days, accounts), rate_table)
    for s in sides:
        mine = known.select("on_date", F.col("account_rk").alias(f"{s}_account_rk"), ledger_prefix("account_number").alias(f"{s}_ledger"),
                            F.col("rate").alias(f"{s}_rate"))
        pairs = pairs.join(mine, ["on_date", f"{s}_account_rk"])
    return pairs.groupBy(F.trunc("on_date", "month").alias("from_date"), F.col("debet_ledger").alias("debit_ledger"),
                         F.col("credit_ledger")).agg(
        F.sum("postings").alias("postings"),
        *[F.sum(F.col(f"{s}_sum") * F.col(f"{s}_rate")).cast(SUM_AMOUNT).alias(f"{s}_rub") for s in sides])


def seed_balances(balances: DataFrame, accounts: DataFrame, rate_table: DataFrame,
                  seed_date: dt.date) -> DataFrame:
    """Opening rows of the balance mart from the snapshot dated ``seed_date``.

    The account join ignores validity: the currency is the account's
    version on that day, else its earliest version (the snapshot's own
    currency is ignored).  Balances of unknown accounts drop; a NULL balance
    counts as 0.
    """
    snap = balances.where(F.col("on_date") == F.lit(seed_date)).select("on_date", "account_rk", "balance_out")
    version = seed_version(accounts, seed_date).select("account_rk", "currency_rk")
    priced = attach_rate(snap.join(version, "account_rk"), rate_table)
    bal = F.coalesce(F.col("balance_out"), F.lit(0)).cast(AMOUNT)
    return priced.select("on_date", "account_rk", bal.alias("balance_out"),
                         convert_to_roubles(bal, "rate").alias("balance_out_rub"))


def turnover_movements(turnover_with_version: DataFrame) -> DataFrame:
    """Signed movement of each turnover row by the side of that day's version."""
    t = turnover_with_version
    return t.select("on_date", "account_rk", "char_type",
                    signed_movement("char_type", "debet_amount", "credit_amount").alias("movement"),
                    signed_movement("char_type", "debet_amount_rub", "credit_amount_rub").alias("movement_rub"))


def balance_changes(accounts: DataFrame, turnover: DataFrame, opening: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Balances of every active account in ``lo``..``hi``, one row per movement or stretch of days without one.

    balance(d) = balance(d - 1) + s x (debit(d) - credit(d)), s = +1 for an
    asset version on d else -1, where balance(d - 1) is 0 when the account
    had no row that day.  Consecutive active days form runs, and the opening
    balance (rows dated ``lo - 1``) is added only to a run starting on ``lo``.
    Columns: account_rk, run_start, moved_on (null without a movement),
    first_day and last_day that the row covers, balance_out and balance_out_rub
    from the movement on, the same with _before until then, version_date and
    attributes of the account version.

    A balance stays the same until the next movement.  So only movements are
    shuffled and summed, by account, and no day is listed.
    """
    known = version_stretches(accounts, lo, hi)
    by_start = Window.partitionBy("account_rk").orderBy("first_day")
    goes_on = F.coalesce(F.date_add(F.lag("last_day").over(by_start), 1) == F.col("first_day"), F.lit(False))
    known = known.withColumn("_opens", F.when(~goes_on, F.col("first_day")))
    known = known.withColumn("run_start", F.max("_opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    first = opening.select("account_rk", F.lit(lo).alias("run_start"), F.col("balance_out").alias("_ob"), F.col("balance_out_rub").alias("_ob_rub"))
    t = turnover.select(F.col("account_rk").alias("_moved"), F.col("on_date").alias("moved_on"), *TURNOVER_COLUMNS[2:])
    # A stretch without movements keeps one row.
    rows = known.join(first, ["account_rk", "run_start"], "left").join(
        t, (F.col("account_rk") == F.col("_moved")) & F.col("moved_on").between(F.col("first_day"), F.col("last_day")), "left")
    rows = rows.withColumns({"_m": signed_movement("char_type", "debet_amount", "credit_amount"),
                             "_m_rub": signed_movement("char_type", "debet_amount_rub", "credit_amount_rub")})
    by_run = Window.partitionBy("account_rk", "run_start").orderBy("first_day", "moved_on")
    so_far = by_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The first row of a stretch also covers its days before the movement.
    opens = ~F.lag("first_day").over(by_run).eqNullSafe(F.col("first_day"))
    moves_again = F.lead("first_day").over(by_run).eqNullSafe(F.col("first_day"))
    balances = {}
    for name, m, ob in (("balance_out", "_m", "_ob"), ("balance_out_rub", "_m_rub", "_ob_rub")):
        after = F.sum(m).over(so_far) + F.coalesce(F.col(ob), F.lit(0))
        balances |= {name: after.cast(AMOUNT), f"{name}_before": (after - F.col(m)).cast(AMOUNT)}
    return rows.select("account_rk", "run_start", "moved_on", "version_date", *VERSION_COLUMNS, *[c.alias(n) for n, c in balances.items()],
                       F.when(opens, F.col("first_day")).otherwise(F.col("moved_on")).alias("first_day"),
                       F.when(moves_again, F.date_sub(F.lead("moved_on").over(by_run), 1)).otherwise(F.col("last_day")).alias("last_day"))


def balance_on(day: Column, balance: str) -> Column:
    """The ``balance`` column of :func:`balance_changes` as it was on ``day``, one of the days that a row covers."""
    not_yet = F.coalesce(day < F.col("moved_on"), F.lit(False))
    return F.when(not_yet, F.col(f"{balance}_before")).otherwise(F.col(balance))


def covered(dates: list[dt.date]) -> Column:
    """Those of ``dates`` that a row of :func:`balance_changes` covers."""
    return F.filter(F.array(*[F.lit(d) for d in sorted(set(dates))]), lambda d: d.between(F.col("first_day"), F.col("last_day")))


def running_balances(accounts: DataFrame, turnover: DataFrame, opening: DataFrame,
                     lo: dt.date, hi: dt.date, dates: list[dt.date] | None = None) -> DataFrame:
    """Balance of every active account-day in ``lo``..``hi`` in one plan, or of those on ``dates`` only.

    Columns: on_date, account_rk, run_start, balance_out, balance_out_rub, and
    version_date and attributes of the day's account version.  Days are listed
    at the very end, from the rows of :func:`balance_changes`.
    """
    rows = balance_changes(accounts, turnover, opening, lo, hi)
    days = F.sequence("first_day", "last_day") if dates is None else covered(dates)
    rows = rows.withColumn("on_date", F.explode(days))
    return rows.select("on_date", "account_rk", "run_start", *[balance_on(F.col("on_date"), b).alias(b) for b in BALANCE_COLUMNS[2:]],
                       "version_date", *VERSION_COLUMNS)


def balance_ages(balances: DataFrame, opening: DataFrame, dates: list[dt.date], lo: dt.date) -> DataFrame:
    """The rows of :func:`ages_of_changes` from the daily balances of :func:`running_balances` and the ``opening`` ones."""
    run = ["account_rk", "run_start"]
    first = opening.select("account_rk", F.lit(lo).alias("run_start"), F.col("balance_out").alias("opening"))
    before = F.coalesce(F.lag("balance_out").over(Window.partitionBy(*run).orderBy("on_date")), F.col("opening"), F.lit(0))
    days = [F.col("on_date").alias(c) for c in ("moved_on", "first_day", "last_day")]
    return ages_of_changes(balances.join(first, run, "left").select(*run, *days, "balance_out", before.alias("balance_out_before")), dates, lo)


def ages_of_changes(changes: DataFrame, dates: list[dt.date], lo: dt.date) -> DataFrame:
    """Positive balances on the month ends ``dates``, split by the month in which the money came in.

    ``changes`` are those of :func:`balance_changes` from ``lo`` on.  The
    oldest money leaves first, so a balance consists of the latest inflows, the
    days on which it rose; only those since the account was last inactive
    count.  What they don't explain came with the opening balance.

    An account's inflows are summed by month first, and stay with its balances:
    neither is listed by day or moved again.
    """
    run = ["account_rk", "run_start"]
    inflow = F.greatest(F.col("balance_out") - F.col("balance_out_before"), F.lit(0))
    held = F.transform(covered(dates), lambda d: F.struct(d.alias("on_date"), balance_on(d, "balance_out").alias("balance_out")))
    months = changes.groupBy(*run, F.trunc(F.coalesce("moved_on", "first_day"), "month").alias("received_in")).agg(
        F.sum(inflow).cast(SUM_AMOUNT).alias("inflow"), F.flatten(F.collect_list(held)).alias("held"))
    runs = months.groupBy(*run).agg(F.collect_list(F.struct("received_in", "inflow")).alias("inflows"),
                                    F.flatten(F.collect_list("held")).alias("held"))
    ends = runs.select("account_rk", "inflows", F.inline("held")).where("balance_out > 0")
    # The opening balance comes last and explains whatever is left.
    opening = F.struct(F.trunc(F.lit(lo - dt.timedelta(days=1)), "month").alias("received_in"), F.col("balance_out").cast(SUM_AMOUNT).alias("inflow"))
    parts = ends.select("account_rk", "on_date", "balance_out", F.inline(F.concat("inflows", F.array(opening)))).where("received_in <= on_date")
    later = Window.partitionBy("account_rk", "on_date").orderBy(F.desc("received_in")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("balance_out") - F.coalesce(F.sum("inflow").over(later), F.lit(0))
    return parts.select("on_date", "account_rk", "received_in", F.least("inflow", left).cast(AMOUNT).alias("amount")).where("amount > 0")


def balance_step(prev_day: DataFrame, turnover_day: DataFrame, spine_day: DataFrame) -> DataFrame:
    """One day of the balance recurrence from the stored previous day.

    ``spine_day`` holds the accounts active on the day (with char_type),
    ``prev_day`` the stored rows of the day before, ``turnover_day`` the
    day's turnover rows.  None of them is collected on the driver for a join:
    over many days that adds up to all account-days.
    """
    p = prev_day.select("account_rk", F.col("balance_out").alias("_pb"),
                        F.col("balance_out_rub").alias("_pb_rub"))
    t = turnover_day.drop("on_date")
    d = spine_day.select("on_date", "account_rk", "char_type") \
                 .join(t.hint("merge"), "account_rk", "left").join(p.hint("merge"), "account_rk", "left")
    return d.select(
        "on_date", "account_rk",
        (F.coalesce(F.col("_pb"), F.lit(0))
         + signed_movement("char_type", "debet_amount", "credit_amount")).cast(AMOUNT).alias("balance_out"),
        (F.coalesce(F.col("_pb_rub"), F.lit(0))
         + signed_movement("char_type", "debet_amount_rub", "credit_amount_rub")).cast(AMOUNT)
        .alias("balance_out_rub"))
