"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts a CSV extract uses for "no value" (besides the empty field).
NULL_TOKENS = ("nan", "NaN", "NA", "N/A", "NULL", "null", "None")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (also non-breaking)."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def clean_code(col: Column | str, limit: int) -> Column:
    """Trim, cut to ``limit`` characters, and turn empty into NULL.
    Digits stay text, so leading zeros survive."""
    cut = F.substring(strip_ws(col), 1, limit)
    return F.when(cut != F.lit(""), cut)


def snake_case(col: Column | str) -> Column:
    """Header text to a column name: trimmed, spaces and hyphens to '_', lower case."""
    return F.lower(F.regexp_replace(strip_ws(col), r"[ \-]", "_"))


def is_null_token(col: Column | str) -> Column:
    c = _c(col)
    return c.isNull() | (c == F.lit("")) | c.isin(*NULL_TOKENS)
