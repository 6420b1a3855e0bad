"""Balances on a few dates, summed between those dates instead of day by day.

An account's balance builds up over a span of days on which it has a version,
without a gap.  Movements are summed per span and stretch between two of the
wanted dates, and those sums are added up: an account has a row per span and
date, not one per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import AMOUNT, convert_to_roubles, exact_sum, signed_movement
from ledgerlake.operators.ledger import sum_legs
from ledgerlake.operators.temporal import attach_rate, clipped_days, version_on_many_days

# Signed movements, and the balances that they add up to.
BALANCE_OF = {"movement": "balance_out", "movement_rub": "balance_out_rub"}


def with_spans(versions: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Versions that are valid in ``lo``..``hi``, each with the span of active days around it: span_start, span_end."""
    first, last = clipped_days(lo, hi)
    v = versions.withColumns({"_first": first, "_last": last}).where("_first <= _last")
    by_start = Window.partitionBy("account_rk").orderBy("_first", "_last")
    reached = F.max("_last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    v = v.withColumn("_opens", F.when(reached.isNull() | (F.col("_first") > F.date_add(reached, 1)), F.col("_first")))
    v = v.withColumn("span_start", F.max("_opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return v.withColumn("span_end", F.max("_last").over(Window.partitionBy("account_rk", "span_start"))).drop("_first", "_last", "_opens")


def moves_between(postings: DataFrame, spans: DataFrame, rate_table: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The moves of :func:`moves_of_sums` from the postings themselves."""
    return moves_of_sums(sum_legs(postings).drop("legs"), spans, rate_table, dates)


def moves_of_sums(sums: DataFrame, spans: DataFrame, rate_table: DataFrame, dates: list[dt.date],
                  in_currency: bool = False) -> DataFrame:
    """Rouble turnover and signed movement per account, span and stretch; ``on_date`` is the wanted date that ends it.
    With ``in_currency`` also the movement in the account's own currency.

    ``sums`` are the leg sums of account-days.  Each is converted and rounded as in the turnover mart.  What comes
    after the last of ``dates`` is left out."""
    ends = F.get(F.filter(F.array(*[F.lit(d) for d in sorted(dates)]), lambda d: d >= F.col("on_date")), F.lit(0))
    days = sums.where(F.col("on_date") <= F.lit(max(dates)))
    days = attach_rate(version_on_many_days(days, spans, also=("span_start",)), rate_table)
    debit, credit = (convert_to_roubles(f"{side}_amount", "rate") for side in ("debet", "credit"))
    days = days.select("account_rk", "span_start", ends.alias("on_date"), debit.alias("debet_amount_rub"),
                       credit.alias("credit_amount_rub"), signed_movement("char_type", debit, credit).alias("movement_rub"),
                       signed_movement("char_type", "debet_amount", "credit_amount").alias("movement"))
    sums = [exact_sum(c).alias(c) for c in ("debet_amount_rub", "credit_amount_rub", "movement_rub", *["movement"] * in_currency)]
    return days.groupBy("account_rk", "span_start", "on_date").agg(*sums)


def balances_on(moves: DataFrame, spans: DataFrame, opening: DataFrame, dates: list[dt.date], lo: dt.date) -> DataFrame:
    """Balances on each of ``dates`` of the accounts that are active that day, of each kind of movement in ``moves``.

    The ``opening`` balance goes to a span that starts on ``lo``, the first day of all."""
    wanted = F.filter(F.array(*[F.lit(d) for d in sorted(dates)]), lambda d: (d >= F.col("span_start")) & (d <= F.col("span_end")))
    points = spans.select("account_rk", "span_start", "span_end").distinct().select(
        "account_rk", "span_start", F.explode(wanted).alias("on_date"))
    so_far = Window.partitionBy("account_rk", "span_start").orderBy("on_date").rowsBetween(Window.unboundedPreceding, 0)
    balances = {m: b for m, b in BALANCE_OF.items() if m in moves.columns}
    summed = points.join(moves, ["account_rk", "span_start", "on_date"], "left").select(
        "account_rk", "span_start", "on_date", *[F.coalesce(F.sum(m).over(so_far), F.lit(0)).alias(m) for m in balances])
    first = opening.select("account_rk", F.lit(lo).alias("span_start"), *[F.col(b).alias(f"opening_{b}") for b in balances.values()])
    return summed.join(first, ["account_rk", "span_start"], "left").select(
        "on_date", "account_rk", *[(F.col(m) + F.coalesce(f"opening_{b}", F.lit(0))).cast(AMOUNT).alias(b) for m, b in balances.items()])
