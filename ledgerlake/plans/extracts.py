"""Jobs over the raw extract files: charset detection, field scan, header
normalisation, schema conformance, batch loading and report import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators import loading, report
from ledgerlake.plans.batches import StagedBatches
from ledgerlake.plans.marts import new_store
from ledgerlake.session import side_by_side
from ledgerlake.sources import extracts as ex
from ledgerlake.sources.runlog import RunLog
from ledgerlake.sources.store import MartStore
from ledgerlake.sources.tables import SPECS, STAGING_TABLES, read_table

EXTRACTS = "extracts/"
EXCHANGE = "exchange/"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extract_lines")


def csv_scan_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charset, byte-order mark and line count of every delivered file."""
    return ex.detect_charsets(_lines(spark, data_dir))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of every extract record by header position."""
    return ex.scan_fields(ex.decoded_lines(_lines(spark, data_dir), EXTRACTS))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and snake-case header names of every extract file."""
    dec = ex.decoded_lines(_lines(spark, data_dir), EXTRACTS).where(F.col("line_no") == 1)
    return ex.headers(dec)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target columns missing from, and extra columns in, each extract header."""
    hdr = normalize_headers(spark, data_dir)
    per_file = hdr.groupBy("file_name").agg(F.collect_set("column_name").alias("_cols"))
    per_file = per_file.withColumn("table_name", F.regexp_extract("file_name", loading.TABLE, 1))
    targets = spark.createDataFrame([(t, list(s.columns)) for t, s in SPECS.items()],
                                    "table_name string, _target array<string>")
    j = per_file.join(F.broadcast(targets), "table_name", "left")
    target = F.coalesce(F.col("_target"), F.array().cast("array<string>"))
    missing = F.array_sort(F.array_except(target, F.col("_cols")))
    extra = F.array_sort(F.array_except(F.col("_cols"), target))
    return j.select("file_name", "table_name", missing.alias("missing"), extra.alias("extra"),
                    F.when(F.size(missing) == 0, F.lit("ok")).otherwise(F.lit("missing")).alias("status"))


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load every delivered batch of six extracts, all or nothing per batch.

    Five staging tables are updated by key, a later batch winning; the postings
    are those of the last batch that brought any.
    """
    batches = StagedBatches(new_store(spark, "load_staging"))
    batches.load(_lines(spark, data_dir))
    side_by_side(lambda t=t: batches.store.overwrite(t, batches.latest(t)) for t in STAGING_TABLES)
    return batches.outcomes()


# Header of a trial-balance exchange file: the report columns in order.
REPORT_FIELDS = report.REPORT_COLUMNS
_DEC = r"\A-?[0-9]{1,15}(\.[0-9]{1,8})?\z"
_ISO = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def report_file_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows of every exchange file, validity per file).

    A file is valid when its header is the report header, every line has
    17 non-empty fields, dates are ISO, measures are decimals fitting
    decimal(23,8) exactly, and no (to_date, ledger_account, characteristic)
    repeats.
    """
    f = lines.where(F.col("file_name").startswith(EXCHANGE)).select(
        "file_name", "line_no", F.decode("line", "UTF-8").alias("text"))
    header_ok = (f.where(F.col("line_no") == 1)
                  .select("file_name", (F.col("text") == F.lit(",".join(REPORT_FIELDS))).alias("_hdr")))
    body = f.where(F.col("line_no") > 1).select("file_name", "line_no", F.split("text", ",", -1).alias("_f"))
    n = len(REPORT_FIELDS)
    cols = []
    checks = [F.size("_f") == n]
    for i, c in enumerate(REPORT_FIELDS):
        raw = F.try_element_at(F.col("_f"), F.lit(i + 1))
        checks.append(F.coalesce(raw != F.lit(""), F.lit(False)))
        if c in ("from_date", "to_date"):
            v = F.when(raw.rlike(_ISO), F.try_to_date(raw, "yyyy-MM-dd"))
            checks.append(v.isNotNull())
        elif c in ("chapter", "ledger_account", "characteristic"):
            v = raw
        else:
            v = F.when(raw.rlike(_DEC), raw.try_cast("decimal(23,8)"))
            checks.append(v.isNotNull())
        cols.append(v.alias(c))
    ok = checks[0]
    for ch in checks[1:]:
        ok = ok & ch
    rows = body.select("file_name", "line_no", *cols, ok.alias("_ok"))
    dup_w = Window.partitionBy("file_name", "to_date", "ledger_account", "characteristic")
    rows = rows.withColumn("_dup", F.count(F.lit(1)).over(dup_w) > 1)
    body_ok = rows.groupBy("file_name").agg(F.bool_and(F.col("_ok") & ~F.col("_dup")).alias("_body"),
                                           F.count(F.lit(1)).alias("rows"))
    validity = (header_ok.join(body_ok, "file_name", "left")
                .select("file_name", (F.col("_hdr") & F.coalesce(F.col("_body"), F.lit(True))).alias("valid"),
                        F.coalesce(F.col("rows"), F.lit(0)).alias("rows")))
    return rows.drop("_ok", "_dup"), validity


def import_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the exchange files in name order; each valid file replaces the
    copy table, an invalid one changes nothing.  Every file is validated
    in full (all columns typed) before it may replace the table."""
    rows, validity = report_file_rows(_lines(spark, data_dir))
    files = validity.orderBy("file_name").collect()
    store = new_store(spark, "import_report")
    log = RunLog(store)
    copy = "dm_f101_round_f_v2"
    for name, valid, n in files:
        note = f"file={name}"
        runs = log.start("import_f101", "import", [note])
        if valid:
            store.overwrite(copy, rows.where(F.col("file_name") == name).select(*REPORT_FIELDS))
            log.finish("import_f101", "import", runs, {note: int(n)})
        else:
            log.finish("import_f101", "import", runs, {}, status="FAILED", error=f"{name}: invalid file, table kept")
    if not spark.catalog.tableExists(store.table_name(copy)):
        return rows.where(F.lit(False)).select(*REPORT_FIELDS)
    return store.read(copy)


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered trial-balance files against the computed trial balance.

    Files can be delivered again.  The last valid file of a period, in name
    order, stands for the whole period.  Its rows are matched to the computed
    report by (to_date, chapter, ledger_account, characteristic).  One row per
    key in either: delivered and computed closing totals, their difference, and
    status 'match', 'differs', 'only_delivered' or 'only_computed'.
    """
    from ledgerlake.plans.inputs import LedgerRun
    lines = _lines(spark, data_dir).unionByName(read_table(spark, data_dir, "f101_redeliveries"))
    rows, validity = report_file_rows(lines)
    rows = rows.join(validity.where("valid").select("file_name"), "file_name", "left_semi")
    last = rows.groupBy("to_date").agg(F.max("file_name").alias("file_name"))
    key = ["to_date", "chapter", "ledger_account", "characteristic"]
    delivered = rows.join(last, ["to_date", "file_name"], "left_semi").select(*key, F.col("balance_out_total").alias("delivered_total"))
    computed = LedgerRun(spark, data_dir).trial_balance().select(
        *key, F.col("balance_out_total").alias("computed_total"))
    j = delivered.join(computed, key, "full")
    status = (F.when(F.col("computed_total").isNull(), F.lit("only_delivered"))
               .when(F.col("delivered_total").isNull(), F.lit("only_computed"))
               .when(F.col("delivered_total") == F.col("computed_total"), F.lit("match"))
               .otherwise(F.lit("differs")))
    return j.select(*key, "delivered_total", "computed_total",
                    (F.col("delivered_total") - F.col("computed_total")).alias("difference"),
                    status.alias("status"))
