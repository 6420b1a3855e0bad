"""Monthly trial balance (Form 101) by chapter, ledger account and side."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.accounts import is_rub, ledger_prefix
from ledgerlake.functions.dates import report_period_columns
from ledgerlake.functions.money import REPORT_MEASURE, SUM_AMOUNT
from ledgerlake.operators.temporal import END, START

MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
REPORT_COLUMNS = ("from_date", "to_date", "chapter", "ledger_account", "characteristic",
                  *[f"{m}_{k}" for m in MEASURES for k in ("rub", "val", "total")])


def report_periods(spark: SparkSession, arguments: list[dt.date]) -> DataFrame:
    """Period table for report arguments: report_on, from_date, to_date, prev_date.

    Its size is the length of the argument list, so it is always small.
    """
    args = spark.createDataFrame([(a,) for a in sorted(set(arguments))], "report_on date")
    return args.select("report_on", *[c.alias(n) for n, c in report_period_columns("report_on").items()])


def classify_accounts(accounts: DataFrame) -> DataFrame:
    """Ledger prefix and rouble flag of every account version."""
    return accounts.select(START, "account_rk", ledger_prefix("account_number").alias("ledger_account"),
                           is_rub("currency_code").alias("is_rub"))


def chart_prefix_join(accounts: DataFrame, chart: DataFrame) -> DataFrame:
    """Account versions joined to chart rows whose ledger number, written as
    text, equals the account number's five-character prefix (chart dates
    ignored).  Unmatched versions drop; two chart versions give two rows."""
    c = chart.select(F.col("ledger_account").cast("string").alias("_ledger"),
                     F.col("start_date").alias("chart_start_date"), "chapter")
    a = accounts.withColumn("_prefix", ledger_prefix("account_number"))
    return a.join(c, F.col("_prefix") == F.col("_ledger")).drop("_ledger")


def versions_per_period(accounts: DataFrame, periods: DataFrame) -> DataFrame:
    """Pair each version with the periods it overlaps (literal predicate:
    starts by to_date, ends on or after from_date).

    Each version is expanded to the months its start..end spans and equi-
    joined to the small period table on the month, then the exact test is
    applied; no nested-loop or cross join.
    """
    p = periods.select("from_date", "to_date", "prev_date")
    lo = periods.agg(F.min("from_date")).first()[0]
    hi = periods.agg(F.max("from_date")).first()[0]
    first = F.greatest(F.trunc(F.col(START), "month"), F.lit(lo))
    last = F.least(F.coalesce(F.trunc(F.col(END), "month"), F.lit(hi)), F.lit(hi))
    months = (accounts.where(first <= last)
                      .withColumn("_m", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))))
    return (months.join(F.broadcast(p), F.col("_m") == F.col("from_date"))
                  .where((F.col(START) <= F.col("to_date"))
                         & (F.col(END).isNull() | (F.col(END) >= F.col("from_date"))))
                  .drop("_m"))


def account_classes(accounts: DataFrame, chart: DataFrame, periods: DataFrame) -> DataFrame:
    """Distinct (period, account, ledger, side, chapter, rouble flag) classes."""
    vp = versions_per_period(accounts, periods)
    joined = chart_prefix_join(vp, chart)
    return (joined.select("from_date", "to_date", "prev_date", "account_rk",
                          F.col("_prefix").alias("ledger_account"),
                          F.col("char_type").alias("characteristic"), "chapter",
                          is_rub("currency_code").alias("is_rub"))
                  .distinct())


def period_turnover(turnover: DataFrame, periods: DataFrame) -> DataFrame:
    """Rouble turnover per account over each period: from_date, to_date,
    account_rk, debet_rub, credit_rub."""
    p = periods.select("from_date", "to_date")
    t = turnover.withColumn("_m", F.trunc("on_date", "month"))
    return (t.join(F.broadcast(p), F.col("_m") == F.col("from_date"))
             .where(F.col("on_date") <= F.col("to_date"))
             .groupBy("from_date", "to_date", "account_rk")
             .agg(F.sum("debet_amount_rub").cast(SUM_AMOUNT).alias("debet_rub"),
                  F.sum("credit_amount_rub").cast(SUM_AMOUNT).alias("credit_rub")))


def trial_balance(accounts: DataFrame, chart: DataFrame, turnover: DataFrame,
                  balances: DataFrame, periods: DataFrame) -> DataFrame:
    """Form 101 for every period in one plan.

    ``balances`` must hold the balance rows of each period's opening day
    (prev_date, the seed included) and closing day (to_date).  Per class,
    opening is the balance on prev_date, turnover the sum over the period,
    closing the balance on to_date, missing values 0.  Classes sum into
    _rub (rouble accounts), _val (others) and _total.  An account in
    several classes counts fully in each.  Nothing is rounded.
    """
    classes = account_classes(accounts, chart, periods)
    p = periods.select("from_date", "to_date", "prev_date")
    # Named dates let Spark skip the slices of all others.
    known = p.collect()
    shown = sorted({d for r in known for d in (r["prev_date"], r["to_date"])})
    turnover = turnover.where(F.col("on_date").between(F.lit(min(r["from_date"] for r in known)), F.lit(shown[-1])))
    bal = balances.select("on_date", "account_rk", "balance_out_rub").where(F.col("on_date").isin(*[F.lit(d) for d in shown]))
    opening = (bal.join(F.broadcast(p.select("from_date", "prev_date").distinct()), F.col("on_date") == F.col("prev_date"))
                  .select("from_date", "account_rk", F.col("balance_out_rub").alias("balance_in")))
    closing = (bal.join(F.broadcast(p.select("from_date", "to_date")), F.col("on_date") == F.col("to_date"))
                  .select("from_date", "to_date", "account_rk", F.col("balance_out_rub").alias("balance_out")))
    turns = (period_turnover(turnover, periods)
             .select("from_date", "to_date", "account_rk", F.col("debet_rub").alias("turn_deb"),
                     F.col("credit_rub").alias("turn_cre")))
    facts = (classes.join(opening, ["from_date", "account_rk"], "left")
                    .join(turns, ["from_date", "to_date", "account_rk"], "left")
                    .join(closing, ["from_date", "to_date", "account_rk"], "left"))
    aggs = []
    for m in MEASURES:
        v = F.coalesce(F.col(m), F.lit(0))
        aggs += [
            F.coalesce(F.sum(F.when(F.col("is_rub"), v)), F.lit(0)).cast(REPORT_MEASURE).alias(f"{m}_rub"),
            F.coalesce(F.sum(F.when(~F.col("is_rub"), v)), F.lit(0)).cast(REPORT_MEASURE).alias(f"{m}_val"),
            F.coalesce(F.sum(v), F.lit(0)).cast(REPORT_MEASURE).alias(f"{m}_total"),
        ]
    return (facts.groupBy("from_date", "to_date", "chapter", "ledger_account", "characteristic")
                 .agg(*aggs).select(*REPORT_COLUMNS))


def sort_report(report: DataFrame) -> DataFrame:
    """Position of each row ordered by ledger account, side and chapter
    (text order, code points), per period."""
    w = Window.partitionBy("to_date").orderBy("ledger_account", "characteristic", "chapter")
    return report.select(F.row_number().over(w).cast("int").alias("position"), *report.columns)
