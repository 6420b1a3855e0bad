"""Versioned (type-2) dimensions: validity filters, point-in-time lookups,
as-of rate resolution and the account-day spine.

Validity intervals include both ends; a NULL end means open-ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import RATE

START, END = "data_actual_date", "data_actual_end_date"


def _lit(d: dt.date | Column) -> Column:
    return d if isinstance(d, Column) else F.lit(d)


def valid_on(day: dt.date | Column, start: str = START, end: str = END) -> Column:
    d = _lit(day)
    return (F.col(start) <= d) & (F.col(end).isNull() | (F.col(end) >= d))


def valid_at(versions: DataFrame, day: dt.date, start: str = START, end: str = END) -> DataFrame:
    """Versions valid on ``day`` (all of them; no tie-break)."""
    return versions.where(valid_on(day, start, end))


def overlaps(lo: dt.date | Column, hi: dt.date | Column, start: str = START, end: str = END) -> Column:
    """Literal period-overlap predicate: starts by ``hi`` and ends on or after ``lo``."""
    return (F.col(start) <= _lit(hi)) & (F.col(end).isNull() | (F.col(end) >= _lit(lo)))


def valid_during(versions: DataFrame, lo: dt.date, hi: dt.date,
                 start: str = START, end: str = END) -> DataFrame:
    """Versions overlapping ``lo``..``hi``."""
    return versions.where(overlaps(lo, hi, start, end))


def clipped_days(lo: dt.date, hi: dt.date, start: str = START, end: str = END) -> tuple[Column, Column]:
    """First and last day of a version inside ``lo``..``hi`` (first > last when none)."""
    first = F.greatest(F.col(start), F.lit(lo))
    last = F.least(F.coalesce(F.col(end), F.lit(hi)), F.lit(hi))
    return first, last


def explode_days(df: DataFrame, lo: dt.date, hi: dt.date, keep: list[str],
                 start: str = START, end: str = END, out: str = "on_date") -> DataFrame:
    """One row per covered day of each interval, clipped to ``lo``..``hi``.

    Intervals that end before they start cover no day (``sequence`` would
    otherwise count backwards)."""
    first, last = clipped_days(lo, hi, start, end)
    return (df.where(first <= last)
              .select(*keep, F.explode(F.sequence(first, last)).alias(out)))


def resolve_rates(rates: DataFrame, currencies: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """One rouble rate per currency and day.

    For each currency of the rate or currency table and each day in
    ``lo``..``hi``: among rate rows valid that day, the one with the latest
    start; its rate, or 1 when no row is valid or the chosen rate is NULL
    (an older rate is not used and an expired one is not carried forward).
    Columns: currency_rk, on_date, rate, is_default, rows_valid, chosen_start.

    Size is currencies x days, small by construction; the grid is built by
    exploding each currency's day range, not by a cross join.
    """
    per_day = (explode_days(rates, lo, hi, ["currency_rk", START, "reduced_cource"])
               .groupBy("currency_rk", "on_date")
               .agg(F.max(F.struct(F.col(START), F.col("reduced_cource"))).alias("_w"),
                    F.count(F.lit(1)).alias("rows_valid")))
    keys = rates.select("currency_rk").union(currencies.select("currency_rk")).distinct()
    grid = keys.select("currency_rk", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("on_date"))
    chosen = F.col("_w.reduced_cource")
    return (grid.join(per_day, ["currency_rk", "on_date"], "left")
                .select("currency_rk", "on_date",
                        F.coalesce(chosen, F.lit(1)).cast(RATE).alias("rate"),
                        chosen.isNull().alias("is_default"),
                        F.coalesce(F.col("rows_valid"), F.lit(0)).alias("rows_valid"),
                        F.col("_w." + START).alias("chosen_start")))


def attach_rate(df: DataFrame, rate_table: DataFrame, currency: str = "currency_rk",
                day: str = "on_date") -> DataFrame:
    """Left-join the resolved rate of (currency, day); days or currencies
    outside the table get rate 1.  A table without ``on_date`` holds the rates
    of the one day that all rows have."""
    r = rate_table.withColumnsRenamed({"currency_rk": "_rc", "on_date": "_rd"}).select("_rc", "rate", *["_rd"] * ("on_date" in rate_table.columns))
    same_day = F.col(day) == F.col("_rd") if "_rd" in r.columns else F.lit(True)
    return (df.join(r, (F.col(currency) == F.col("_rc")) & same_day, "left")
              .drop("_rc", "_rd")
              .withColumn("rate", F.coalesce(F.col("rate"), F.lit(1).cast(RATE))))


def attach_valid_rate(df: DataFrame, rates: DataFrame, currency: str = "currency_rk", day: str = "on_date") -> DataFrame:
    """Add the ``rate`` of the latest-starting rate row valid on each row's own
    date, whatever the date; 1 without one, or if its rate is null.

    Rates are looked up once for each currency and date that occurs."""
    days = df.select(F.col(currency).alias("_rc"), F.col(day).alias("_rd")).distinct()
    r = rates.select(F.col("currency_rk").alias("_c"), F.col(START).alias("_start"), F.col(END).alias("_end"), "reduced_cource")
    found = (days.join(r, (F.col("_rc") == F.col("_c")) & valid_on(F.col("_rd"), "_start", "_end"))
                 .groupBy("_rc", "_rd").agg(F.max(F.struct("_start", "reduced_cource")).alias("_w")))
    return (df.join(found, (F.col(currency) == F.col("_rc")) & (F.col(day) == F.col("_rd")), "left")
              .withColumn("rate", F.coalesce(F.col("_w.reduced_cource"), F.lit(1)).cast(RATE)).drop("_rc", "_rd", "_w"))


VERSION_COLUMNS = ("account_number", "char_type", "currency_rk", "currency_code")


def version_on_day(facts: DataFrame, versions: DataFrame, day: str = "on_date",
                   key: tuple[str, ...] = ("on_date", "account_rk"), also: tuple[str, ...] = ()) -> DataFrame:
    """Inner point-in-time join: each fact row gets the account version valid
    on its ``day`` (latest start among several); rows without one drop.

    ``key`` must identify fact rows; ``also`` names further columns to take from
    the version.  The equi-join is on account_rk with
    the validity test as a residual condition, and the tie-break window is
    partitioned by the join's own key, so no extra shuffle is needed.
    """
    v = versions.select(F.col("account_rk").alias("_vacc"), F.col(START).alias("version_date"),
                        F.col(END).alias("_vend"), *VERSION_COLUMNS, *also)
    v_cols = [c for c in VERSION_COLUMNS if c in facts.columns]
    if v_cols:
        facts = facts.drop(*v_cols)
    joined = facts.join(v, (F.col("account_rk") == F.col("_vacc"))
                        & (F.col("version_date") <= F.col(day))
                        & (F.col("_vend").isNull() | (F.col("_vend") >= F.col(day))))
    w = Window.partitionBy(*key).orderBy(F.col("version_date").desc())
    return (joined.withColumn("_rn", F.row_number().over(w))
                  .where(F.col("_rn") == 1)
                  .drop("_rn", "_vacc", "_vend"))


def version_on_many_days(facts: DataFrame, versions: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """The rows of :func:`version_on_day`, for facts that are many more than the versions.

    Overlaps are resolved per account first, so a fact meets one version at
    most and facts are not sorted again to choose among several."""
    v = version_stretches(versions, F.col(START), dt.date.max, also).withColumnRenamed("account_rk", "_vacc")
    on_day = (F.col("account_rk") == F.col("_vacc")) & F.col("on_date").between(F.col("first_day"), F.col("last_day"))
    return facts.join(v, on_day).drop("_vacc", "first_day", "last_day")


def version_stretches(versions: DataFrame, lo: dt.date | Column, hi: dt.date, also: tuple[str, ...] = ()) -> DataFrame:
    """Which version counts when: account_rk, first_day, last_day, version_date, that version's attributes and ``also``.

    Stretches lie within ``lo``..``hi`` and never overlap; where several
    versions are valid, the latest start wins.  Between two neighbouring starts
    or ends the version is the same, so no day needs to be listed.  Rows are
    hash-partitioned by account.
    """
    first, last = clipped_days(lo, hi)
    columns = (*VERSION_COLUMNS, *also)
    version = F.struct(F.col(START).alias("version_date"), *columns, first.alias("first"), last.alias("last"))
    known = versions.where(first <= last).groupBy("account_rk").agg(F.collect_list(version).alias("_known"))
    edges = F.concat(F.transform("_known", lambda v: v["first"]), F.transform("_known", lambda v: F.date_add(v["last"], 1)))
    starts = known.select("account_rk", "_known", F.explode(F.array_distinct(edges)).alias("first_day"))
    next_start = F.lead("first_day").over(Window.partitionBy("account_rk").orderBy("first_day"))
    valid = F.filter("_known", lambda v: (v["first"] <= F.col("first_day")) & (v["last"] >= F.col("first_day")))
    stretches = starts.select("account_rk", "first_day", F.date_sub(next_start, 1).alias("last_day"), F.array_max(valid).alias("_w"))
    return stretches.where("_w is not null").select(
        "account_rk", "first_day", "last_day", "_w.version_date", *[f"_w.{c}" for c in columns])


def account_day_spine(versions: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """One row per account per day in ``lo``..``hi`` on which it has a version:
    on_date, account_rk, version_date and that version's attributes
    (latest start wins among overlapping versions).

    Overlaps are resolved before days are listed, so the shuffle moves the
    compact version rows, never the day rows.
    """
    return version_stretches(versions, lo, hi).select(
        F.explode(F.sequence("first_day", "last_day")).alias("on_date"), "account_rk", "version_date", *VERSION_COLUMNS)


def seed_version(versions: DataFrame, day: dt.date) -> DataFrame:
    """One version per account for a snapshot on ``day``: the one valid that
    day (latest start among several), else the earliest version."""
    valid = valid_on(day)
    epoch_days = F.datediff(F.col(START), F.lit(dt.date(1970, 1, 1)))
    score = F.struct(valid.cast("int").alias("v"),
                     F.when(valid, epoch_days).otherwise(-epoch_days).alias("s"),
                     F.col(START).alias("version_date"),
                     *[F.col(c) for c in VERSION_COLUMNS])
    return (versions.groupBy("account_rk").agg(F.max(score).alias("_w"))
                    .select("account_rk", "_w.version_date", *[f"_w.{c}" for c in VERSION_COLUMNS]))


def latest_version(versions: DataFrame) -> DataFrame:
    """The version with the greatest start date per account."""
    cols = versions.columns
    rest = [c for c in cols if c not in ("account_rk", START)]
    return (versions.groupBy("account_rk")
                    .agg(F.max(F.struct(F.col(START), *[F.col(c) for c in rest])).alias("_w"))
                    .select("account_rk", *[F.col(f"_w.{c}").alias(c) for c in (START, *rest)])
                    .select(*cols))


def timeline(versions: DataFrame) -> DataFrame:
    """The account history as a day sees it: account_rk, valid_from, valid_to and the version's attributes.

    One row per account and longest stretch of days with the same attributes,
    each day taking the latest-starting version that covers it.  ``valid_to`` is
    null for a stretch without an end.  Days are never listed: between two
    neighbouring starts or ends the version is the same.
    """
    attributes = [F.col(c) for c in VERSION_COLUMNS]
    v = versions.where(F.col(END).isNull() | (F.col(END) >= F.col(START)))
    edges = v.select("account_rk", F.explode(F.array(START, F.date_add(END, 1))).alias("valid_from")).where("valid_from is not null").distinct()
    by_day = Window.partitionBy("account_rk").orderBy("valid_from")
    pieces = edges.withColumn("valid_to", F.date_sub(F.lead("valid_from").over(by_day), 1))
    covers = valid_on(F.col("valid_from"))
    pieces = (pieces.join(v.withColumnRenamed("account_rk", "_a"), (F.col("account_rk") == F.col("_a")) & covers)
                    .groupBy("account_rk", "valid_from", "valid_to").agg(F.max(F.struct(START, *attributes)).alias("_w"))
                    .select("account_rk", "valid_from", "valid_to", F.struct(*[F.col(f"_w.{c}").alias(c) for c in VERSION_COLUMNS]).alias("_v")))
    goes_on = F.lag("_v").over(by_day).eqNullSafe(F.col("_v")) & (F.date_add(F.lag("valid_to").over(by_day), 1) == F.col("valid_from"))
    pieces = pieces.withColumn("_opens", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("valid_from")))
    pieces = pieces.withColumn("_opened", F.max("_opens").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    last = F.max_by("valid_to", "valid_from").alias("valid_to")
    return pieces.groupBy("account_rk", F.col("_opened").alias("valid_from"), "_v").agg(last).select(
        "account_rk", "valid_from", "valid_to", "_v.*")
