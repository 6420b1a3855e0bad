"""Exact decimal money arithmetic.

Amounts are ``decimal(18,2)``, rates ``decimal(18,8)``.  Casting to a
decimal type rounds half-up (halves away from zero), so every result is
independent of partitioning and summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.accounts import ASSET

AMOUNT = "decimal(18,2)"
SUM_AMOUNT = "decimal(28,2)"
RATE = "decimal(18,8)"
REPORT_MEASURE = "decimal(23,8)"
MOVEMENT = "decimal(19,2)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_amount(col: Column | str) -> Column:
    """A floating amount as cents, rounded half-up from its decimal text."""
    return _c(col).cast(AMOUNT)


def to_rate(col: Column | str) -> Column:
    return _c(col).cast(RATE)


def convert_to_roubles(amount: Column | str, rate: Column | str) -> Column:
    """``amount x rate`` rounded half-up to cents; a missing rate counts as 1.

    The amount is brought to ``decimal(18,2)`` first so the product is an
    exact ``decimal(37,10)`` and is rounded exactly once.
    """
    r = F.coalesce(_c(rate).cast(RATE), F.lit(1).cast(RATE))
    return (_c(amount).cast(AMOUNT) * r).cast(AMOUNT)


def to_cents(amount: Column | str) -> Column:
    """An amount with two decimal places as a whole number; adding those takes far less time than adding decimals."""
    return (_c(amount) * 100).cast("bigint")


def exact_sum(amount: Column | str) -> Column:
    """Sum of amounts with two decimal places as ``SUM_AMOUNT``; NULLs are skipped.

    Cents are added up in two parts, neither of which can overflow within two
    billion rows.
    """
    cents = to_cents(amount)
    high, low = F.sum(F.shiftright(cents, 32)), F.sum(cents.bitwiseAND(F.lit(2**32 - 1)))
    total = high.cast("decimal(18,0)") * F.lit(2**32).cast("decimal(10,0)") + low
    return (total * F.lit("0.01").cast("decimal(2,2)")).cast(SUM_AMOUNT)


def signed_movement(char_type: Column | str, debit: Column | str, credit: Column | str) -> Column:
    """Debit minus credit for an asset account (Cyrillic 'А'), else credit
    minus debit; any other side code, Latin 'A' included, is a liability."""
    d = F.coalesce(_c(debit), F.lit(0)).cast(AMOUNT)
    c = F.coalesce(_c(credit), F.lit(0)).cast(AMOUNT)
    return F.when(_c(char_type) == F.lit(ASSET), d - c).otherwise(c - d).cast(MOVEMENT)
