"""Staging rules: drop duplicated lines, parse dates, let the last delivered line win.

Each rule is a plain DataFrame transformation; the load jobs in
``ledgerlake.plans`` add the writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import parse_day_first
from ledgerlake.functions.money import to_amount, to_rate
from ledgerlake.functions.text import clean_code
from ledgerlake.sources.tables import CHART_COLUMNS, LINEAGE, SPECS


def drop_all_copies(df: DataFrame, ignore: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Remove every copy of a row that equals another row in all columns but ``ignore``.

    Rows ``x, x, y`` leave only ``y``.  NULLs compare equal.  This is one
    hash aggregation with a map-side partial count, so a heavily repeated
    row is collapsed before the shuffle.
    """
    cols = [c for c in df.columns if c not in ignore]
    return (df.groupBy(*cols)
              .agg(F.count(F.lit(1)).alias("_copies"), *[F.min(c).alias(c) for c in ignore])
              .where(F.col("_copies") == 1)
              .select(*df.columns))


def duplicates_dropped(df: DataFrame, ignore: tuple[str, ...] = ("line_no",),
                       by: str = "extract_file") -> DataFrame:
    """Rows removed by :func:`drop_all_copies`, counted per ``by`` value."""
    cols = [c for c in df.columns if c not in ignore]
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return (groups.groupBy(by)
                  .agg(F.sum(F.when(F.col("_copies") > 1, F.col("_copies")).otherwise(0)).cast("bigint")
                       .alias("rows_dropped")))


def keep_last_delivered(df: DataFrame, key: tuple[str, ...] | list[str],
                        order: tuple[str, ...] = LINEAGE, first: bool = False) -> DataFrame:
    """One row per ``key``: the one delivered last (greatest ``order`` tuple), or ``first``."""
    key = list(key)
    rest = [c for c in df.columns if c not in key and c not in order]
    winner = (F.min if first else F.max)(F.struct(*order, *rest)).alias("_w")
    return (df.groupBy(*key).agg(winner)
              .select(*[F.col(c) for c in key], *[F.col(f"_w.{c}").alias(c) for c in (*order, *rest)])
              .select(*df.columns))


def stage_postings(raw: DataFrame) -> DataFrame:
    """Usable postings: duplicated lines removed, ``D-M-YYYY`` dates parsed,
    amounts as cents.  Rows with an invalid date are dropped.

    A date is taken from an array of one, so that filters on it don't read its
    text again; all copies of a line have the same one.
    """
    dated = raw.withColumn("_date", F.explode(F.array(parse_day_first("oper_date", "-")))).where("_date is not null")
    return drop_all_copies(dated).select(
        F.col("_date").alias("oper_date"), "credit_account_rk", "debet_account_rk",
        to_amount("credit_amount").alias("credit_amount"), to_amount("debet_amount").alias("debet_amount"),
        "extract_file", "line_no")


def parse_balances(raw: DataFrame) -> DataFrame:
    """Balance rows after duplicate removal and ``D.M.YYYY`` parsing, lineage kept."""
    kept = drop_all_copies(raw)
    return (kept.select(
                parse_day_first("on_date", ".").alias("on_date"),
                "account_rk", "currency_rk",
                to_amount("balance_out").alias("balance_out"),
                "extract_file", "line_no")
            .where(F.col("on_date").isNotNull()))


def stage_balances(raw: DataFrame) -> DataFrame:
    """Balance snapshots keyed by (on_date, account_rk), last delivered line winning."""
    parsed = keep_last_delivered(parse_balances(raw), ("on_date", "account_rk"))
    return parsed.select("on_date", "account_rk", "currency_rk", "balance_out")


def stage_accounts(raw: DataFrame, first: bool = False) -> DataFrame:
    """Account versions keyed by (data_actual_date, account_rk); texts as given.
    With ``first``, as they were before later deliveries corrected them."""
    spec = SPECS["md_account_d"]
    kept = keep_last_delivered(drop_all_copies(raw), spec.key, first=first)
    return kept.select(*spec.columns)


def stage_rates(raw: DataFrame, first: bool = False) -> DataFrame:
    """Rate intervals keyed by (data_actual_date, currency_rk); rates as decimal(18,8).
    With ``first``, as they were before later deliveries corrected them."""
    kept = keep_last_delivered(drop_all_copies(raw), ("data_actual_date", "currency_rk"), first=first)
    return kept.select("data_actual_date", "data_actual_end_date", "currency_rk",
                       to_rate("reduced_cource").alias("reduced_cource"), "code_iso_num")


def clean_currency_codes(df: DataFrame) -> DataFrame:
    """Trim both currency code columns, cut them to three characters, blank to NULL."""
    return (df.withColumn("currency_code", clean_code("currency_code", 3))
              .withColumn("code_iso_char", clean_code("code_iso_char", 3)))


def stage_currencies(raw: DataFrame) -> DataFrame:
    """Currency versions keyed by (currency_rk, data_actual_date) with cleaned codes."""
    spec = SPECS["md_currency_d"]
    cleaned = clean_currency_codes(drop_all_copies(raw))
    return keep_last_delivered(cleaned, spec.key).select(*spec.columns)


def stage_chart(raw: DataFrame) -> DataFrame:
    """Chart of accounts keyed by (ledger_account, start_date); texts untrimmed."""
    kept = keep_last_delivered(drop_all_copies(raw), ("ledger_account", "start_date"))
    return kept.select(*CHART_COLUMNS)


def overlong_rows(df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Rows holding a text longer than its limit (in characters)."""
    cond = F.lit(False)
    for col, limit in limits.items():
        if col in df.columns:
            cond = cond | F.coalesce(F.char_length(col) > limit, F.lit(False))
    return df.where(cond)
