"""Account-number classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Balance sides: Cyrillic capital A (U+0410) marks an asset account,
# Cyrillic capital Pe (U+041F) a liability.
ASSET = "А"
LIABILITY = "П"

# Numeric currency codes that both mean the rouble (old and current ISO code).
ROUBLE_CODES = ("810", "643")

# The ledger (balance) account is the first five characters of the
# 20-character account number.
LEDGER_PREFIX_LEN = 5


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ledger_prefix(account_number: Column | str) -> Column:
    return F.substring(_c(account_number), 1, LEDGER_PREFIX_LEN)


def is_rub(currency_code: Column | str) -> Column:
    """True exactly when the code is one of the rouble codes as text."""
    return F.coalesce(_c(currency_code).isin(*ROUBLE_CODES), F.lit(False))
