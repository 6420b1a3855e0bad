"""Staged inputs and derived marts of one ledger run, built lazily."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.calendar import DEFAULT_CALENDAR, LedgerCalendar
from ledgerlake.functions.dates import delivery_date
from ledgerlake.operators import ledger, report, staging, temporal
from ledgerlake.operators import periods as ranges
from ledgerlake.session import side_by_side
from ledgerlake.sources.tables import read_table


class LedgerRun:
    """The staged tables and marts of a data folder over one calendar.

    Properties are lazy DataFrames; nothing runs until an action.  Shared
    sub-plans inside one action are de-duplicated by Spark's exchange reuse.
    """

    def __init__(self, spark: SparkSession, data_dir: str, calendar: LedgerCalendar = DEFAULT_CALENDAR,
                 delivered_by: dt.date | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.cal = calendar
        self.delivered_by = delivered_by

    @classmethod
    def of_tables(cls, spark: SparkSession, staged: dict[str, DataFrame], calendar: LedgerCalendar = DEFAULT_CALENDAR) -> "LedgerRun":
        """A run over staged tables that are at hand, by the names in ``STAGED``, instead of a data folder."""
        run = cls(spark, "", calendar)
        run.__dict__.update(staged)
        return run

    STAGED = ("postings", "balances", "accounts", "rates", "currencies", "chart")

    def materialize(self, store, names=STAGED + ("rate_table",)) -> "LedgerRun":
        """Write the named staged tables (``rate_table`` for the resolved
        rates) to ``store`` once and read them back, so inputs a job reads
        several times are not recomputed; the written tables also cut the
        lineage.  Inputs read once are better left lazy."""
        tables = {n: getattr(self, n) for n in names}
        side_by_side(lambda n=n, t=t: store.overwrite(f"stg_{n}", t) for n, t in tables.items())
        for n in names:
            self.__dict__[n] = store.read(f"stg_{n}")
        return self

    def raw(self, name: str) -> DataFrame:
        """A delivered table, or what had been delivered of it by the end of ``delivered_by``."""
        rows = read_table(self.spark, self.data_dir, name)
        return rows if self.delivered_by is None else rows.where(delivery_date() <= F.lit(self.delivered_by))

    # staged tables -----------------------------------------------------
    @cached_property
    def postings(self) -> DataFrame:
        return staging.stage_postings(self.raw("ft_posting_f"))

    @cached_property
    def balances(self) -> DataFrame:
        return staging.stage_balances(self.raw("ft_balance_f"))

    @cached_property
    def accounts(self) -> DataFrame:
        return staging.stage_accounts(self.raw("md_account_d"))

    @cached_property
    def rates(self) -> DataFrame:
        return staging.stage_rates(self.raw("md_exchange_rate_d"))

    @cached_property
    def currencies(self) -> DataFrame:
        return staging.stage_currencies(self.raw("md_currency_d"))

    @cached_property
    def chart(self) -> DataFrame:
        return staging.stage_chart(self.raw("md_ledger_account_s"))

    # derived -----------------------------------------------------------
    @cached_property
    def rate_table(self) -> DataFrame:
        """One resolved rate per currency and day."""
        return temporal.resolve_rates(self.rates, self.currencies, self.cal.rate_start, self.cal.end)

    @cached_property
    def leg_sums(self) -> DataFrame:
        """Credit and debit sums of the range's account-days, in account currency."""
        in_range = F.col("oper_date").between(F.lit(self.cal.start), F.lit(self.cal.end))
        return ledger.sum_legs(self.postings.where(in_range)).drop("legs")

    @cached_property
    def turnover(self) -> DataFrame:
        sums = ledger.sum_legs(self.postings).drop("legs")
        return ledger.turnover_of_sums(sums, self.accounts, self.rate_table, many_days=True)

    def turnover_in_range(self) -> DataFrame:
        return self.turnover.where(F.col("on_date").between(F.lit(self.cal.start), F.lit(self.cal.end)))

    @cached_property
    def seed(self) -> DataFrame:
        return ledger.seed_balances(self.balances, self.accounts, self.rate_table, self.cal.seed_date)

    @cached_property
    def spine(self) -> DataFrame:
        return temporal.account_day_spine(self.accounts, self.cal.start, self.cal.end)

    @cached_property
    def balance_changes(self) -> DataFrame:
        """Balances of every active account from movement to movement, without a row per day."""
        return ledger.balance_changes(self.accounts, self.turnover_in_range(), self.seed, self.cal.start, self.cal.end)

    @cached_property
    def balance_runs(self) -> DataFrame:
        """Balances of every active account-day, each with that day's account version."""
        return ledger.running_balances(self.accounts, self.turnover_in_range(), self.seed, self.cal.start, self.cal.end)

    @cached_property
    def backfill(self) -> DataFrame:
        return self.balance_runs.select(*ledger.BALANCE_COLUMNS)

    def balances_with_seed(self) -> DataFrame:
        return self.seed.select(*ledger.BALANCE_COLUMNS).unionByName(self.backfill)

    def periods(self, arguments=None) -> DataFrame:
        return report.report_periods(self.spark, arguments or self.cal.report_arguments())

    def trial_balance(self, arguments=None, store=None) -> DataFrame:
        """Form 101 from movements summed between the dates that the reports show.

        Both turnover and balances need those sums.  With a ``store`` they are
        written there first, so that the postings are read once."""
        periods = self.periods(arguments)
        dates = sorted({d for p in periods.select("prev_date", "to_date").collect() for d in p})
        spans = ranges.with_spans(self.accounts, self.cal.start, self.cal.end)
        moves = ranges.moves_of_sums(self.leg_sums, spans, self.rate_table, dates)
        if store is not None:
            store.overwrite("period_moves", moves)
            moves = store.read("period_moves")
        balances = ranges.balances_on(moves, spans, self.seed, dates, self.cal.start)
        seed = self.seed.select("on_date", "account_rk", "balance_out_rub")
        return report.trial_balance(self.accounts, self.chart, moves, seed.unionByName(balances), periods)

    def month_end_balances(self) -> DataFrame:
        """Balance rows on each month end, with that day's account version."""
        dates = self.cal.month_ends()
        spans = ranges.with_spans(self.accounts, self.cal.start, self.cal.end)
        moves = ranges.moves_of_sums(self.leg_sums, spans, self.rate_table, dates, in_currency=True)
        balances = ranges.balances_on(moves, spans, self.seed, dates, self.cal.start)
        return temporal.version_on_many_days(balances, self.accounts)
