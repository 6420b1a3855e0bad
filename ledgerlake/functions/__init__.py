"""Column expressions: built-in Spark functions only, so they stay in codegen."""

from ledgerlake.functions.dates import parse_day_first, report_period_columns
from ledgerlake.functions.money import (
    AMOUNT, RATE, REPORT_MEASURE, SUM_AMOUNT, convert_to_roubles, signed_movement, to_amount, to_rate,
)
from ledgerlake.functions.text import clean_code, snake_case, is_null_token
from ledgerlake.functions.accounts import ASSET, LIABILITY, ROUBLE_CODES, is_rub, ledger_prefix

__all__ = [
    "parse_day_first", "report_period_columns", "AMOUNT", "RATE", "REPORT_MEASURE", "SUM_AMOUNT",
    "convert_to_roubles", "signed_movement", "to_amount", "to_rate", "clean_code", "snake_case",
    "is_null_token", "ASSET", "LIABILITY", "ROUBLE_CODES", "is_rub", "ledger_prefix",
]
