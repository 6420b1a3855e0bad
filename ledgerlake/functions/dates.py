"""Date expressions: strict day-first parsing and report periods."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _day_first_pattern(sep: str) -> str:
    s = re.escape(sep)
    # \A and \z anchor the whole text (Java's $ would also accept a final newline).
    return rf"\A([0-9]{{1,2}}){s}([0-9]{{1,2}}){s}([0-9]{{4}})\z"


def parse_day_first(col: Column | str, sep: str) -> Column:
    """Parse ``D<sep>M<sep>YYYY`` into a date; anything else gives NULL.

    Day and month take one or two digits, the year exactly four, and the
    result must be a real calendar date (``30-02-2018`` is rejected).
    """
    c = F.col(col) if isinstance(col, str) else col
    # The pattern fixes the shape; an impossible date gives NULL.  A cast reads
    # year-month-day several times faster than a date format reads any order.
    day, month, year = (F.substring_index(F.substring_index(c, sep, i), sep, -1) for i in (1, 2, 3))
    return F.when(c.rlike(_day_first_pattern(sep)), F.concat_ws("-", year, month, day).try_cast("date"))


def report_period_columns(argument: Column | str) -> dict[str, Column]:
    """Period of a report run on ``argument``: it ends the day before,
    starts on the first of that month, and opens from the day before the start.
    A mid-month argument gives a month-to-date period."""
    x = F.col(argument) if isinstance(argument, str) else argument
    to_date = F.date_sub(x, 1)
    from_date = F.trunc(to_date, "month")
    return {"from_date": from_date, "to_date": to_date, "prev_date": F.date_sub(from_date, 1)}


def delivery_date(extract_file="extract_file"):
    """Delivery date: the 8-digit YYYYMMDD group in an extract file name."""
    return F.try_to_date(F.regexp_extract(F.col(extract_file), r"(?<![0-9])([0-9]{8})(?![0-9])", 1), "yyyyMMdd")
