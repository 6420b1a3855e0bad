"""Business calendar of a ledger run: the opening snapshot date and the range."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class LedgerCalendar:
    """Dates a ledger run works over.

    ``seed_date`` is the opening balance snapshot; ``start``..``end`` are
    the business days (both inclusive).  ``rate_start`` is the first day
    exchange rates are resolved for (the seed day, so the opening snapshot
    can be converted).
    """

    seed_date: dt.date = dt.date(2017, 12, 31)
    start: dt.date = dt.date(2018, 1, 1)
    end: dt.date = dt.date(2018, 6, 30)

    @property
    def rate_start(self) -> dt.date:
        return min(self.seed_date, self.start)

    def month_starts(self) -> list[dt.date]:
        """First day of every month touching ``start``..``end``."""
        out, cur = [], self.start.replace(day=1)
        while cur <= self.end:
            out.append(cur)
            cur = (cur.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        return out

    def month_ends(self) -> list[dt.date]:
        """Last day of every month touching the range (capped at ``end``)."""
        return [min(self.end, (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
                    - dt.timedelta(days=1)) for m in self.month_starts()]

    def report_arguments(self) -> list[dt.date]:
        """Report arguments whose periods are the range's calendar months."""
        return [e + dt.timedelta(days=1) for e in self.month_ends()]

    def days(self) -> list[dt.date]:
        n = (self.end - self.start).days + 1
        return [self.start + dt.timedelta(days=i) for i in range(n)]


DEFAULT_CALENDAR = LedgerCalendar()
