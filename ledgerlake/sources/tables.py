"""Table specifications and readers for the delivered ledger tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.money import AMOUNT, RATE

# Lineage columns every delivered row carries: the extract file it came in
# and its line within that file.  Delivery order is (extract_file, line_no).
LINEAGE = ("extract_file", "line_no")


@dataclass(frozen=True)
class TableSpec:
    """Columns, key, NOT NULL columns and text length limits of a staging table."""

    name: str
    columns: tuple[str, ...]
    types: dict[str, str]
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_len: dict[str, int] = field(default_factory=dict)
    date_format: dict[str, str] = field(default_factory=dict)

    def ddl(self) -> str:
        return ", ".join(f"{c} {self.types[c]}" for c in self.columns)

    def exact_ddl(self) -> str:
        """As stored for the marts: amounts and rates are decimals."""
        exact = {c: RATE if c == "reduced_cource" else AMOUNT for c in self.columns if self.types[c] == "double"}
        return ", ".join(f"{c} {exact.get(c, self.types[c])}" for c in self.columns)


# The chart of accounts keeps these twelve columns; length limits are the
# staging table's column widths.
CHART_COLUMNS = (
    "chapter", "chapter_name", "section_number", "section_name", "subsection_name",
    "ledger1_account", "ledger1_account_name", "ledger_account", "ledger_account_name",
    "characteristic", "start_date", "end_date",
)

SPECS: dict[str, TableSpec] = {
    "ft_balance_f": TableSpec(
        "ft_balance_f", ("on_date", "account_rk", "currency_rk", "balance_out"),
        {"on_date": "date", "account_rk": "bigint", "currency_rk": "bigint", "balance_out": "double"},
        key=("on_date", "account_rk"), not_null=("on_date", "account_rk"),
        date_format={"on_date": "."}),
    "ft_posting_f": TableSpec(
        "ft_posting_f", ("oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"),
        {"oper_date": "date", "credit_account_rk": "bigint", "debet_account_rk": "bigint",
         "credit_amount": "double", "debet_amount": "double"},
        not_null=("oper_date", "credit_account_rk", "debet_account_rk"),
        date_format={"oper_date": "-"}),
    "md_account_d": TableSpec(
        "md_account_d", ("data_actual_date", "data_actual_end_date", "account_rk", "account_number",
                         "char_type", "currency_rk", "currency_code"),
        {"data_actual_date": "date", "data_actual_end_date": "date", "account_rk": "bigint",
         "account_number": "string", "char_type": "string", "currency_rk": "bigint", "currency_code": "string"},
        key=("data_actual_date", "account_rk"),
        not_null=("data_actual_date", "data_actual_end_date", "account_rk", "account_number", "char_type",
                  "currency_rk", "currency_code"),
        max_len={"account_number": 20, "char_type": 1, "currency_code": 3}),
    "md_currency_d": TableSpec(
        "md_currency_d", ("currency_rk", "data_actual_date", "data_actual_end_date", "currency_code", "code_iso_char"),
        {"currency_rk": "bigint", "data_actual_date": "date", "data_actual_end_date": "date",
         "currency_code": "string", "code_iso_char": "string"},
        key=("currency_rk", "data_actual_date"), not_null=("currency_rk", "data_actual_date"),
        max_len={"currency_code": 3, "code_iso_char": 3}),
    "md_exchange_rate_d": TableSpec(
        "md_exchange_rate_d", ("data_actual_date", "data_actual_end_date", "currency_rk", "reduced_cource", "code_iso_num"),
        {"data_actual_date": "date", "data_actual_end_date": "date", "currency_rk": "bigint",
         "reduced_cource": "double", "code_iso_num": "string"},
        key=("data_actual_date", "currency_rk"), not_null=("data_actual_date", "currency_rk"),
        max_len={"code_iso_num": 3}),
    "md_ledger_account_s": TableSpec(
        "md_ledger_account_s", CHART_COLUMNS,
        {"chapter": "string", "chapter_name": "string", "section_number": "int", "section_name": "string",
         "subsection_name": "string", "ledger1_account": "int", "ledger1_account_name": "string",
         "ledger_account": "int", "ledger_account_name": "string", "characteristic": "string",
         "start_date": "date", "end_date": "date"},
        key=("ledger_account", "start_date"), not_null=("ledger_account", "start_date"),
        max_len={"chapter": 1, "chapter_name": 16, "section_name": 22, "subsection_name": 21,
                 "ledger1_account_name": 47, "ledger_account_name": 153, "characteristic": 1}),
}

STAGING_TABLES = tuple(SPECS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered table (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
