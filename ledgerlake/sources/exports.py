"""Trial-balance exchange files: one sorted UTF-8 comma-separated file per period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators.report import REPORT_COLUMNS

HEADER = ",".join(REPORT_COLUMNS)


def csv_field(col: Column) -> Column:
    """Quote a text field only when it holds a comma, quote or line break."""
    needs = col.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(col, '"', '""'), F.lit('"'))
    return F.when(needs, quoted).otherwise(col)


def report_lines(report: DataFrame) -> DataFrame:
    """CSV lines of every period: file_name, line_no (1 = header), line.

    Dates are ISO; measures are plain decimal text with their eight places
    (a decimal cast to text never uses an exponent).  Rows are ordered by
    ledger account, side and chapter.
    """
    file_name = F.concat(F.lit("f101_"), F.date_format("to_date", "yyyyMM"), F.lit(".csv"))
    w = Window.partitionBy("to_date").orderBy("ledger_account", "characteristic", "chapter")
    fields = [F.coalesce(csv_field(F.col(c).cast("string")), F.lit("")) for c in REPORT_COLUMNS]
    body = report.select(file_name.alias("file_name"),
                         (F.row_number().over(w) + 1).cast("int").alias("line_no"),
                         F.concat_ws(",", *fields).alias("line"))
    header = report.select(file_name.alias("file_name")).distinct().select(
        "file_name", F.lit(1).alias("line_no"), F.lit(HEADER).alias("line"))
    return header.unionByName(body)


def write_lines(spark: SparkSession, lines: DataFrame, folder: str) -> list[str]:
    """Write each file's lines in order as ``<folder>/<file_name>``; return the paths.

    Spark writes one part file per file name (one task per file, lines
    sorted within it); the part file is then given the file's own name.
    """
    staging = f"{folder}/_parts"
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
          .select("line", "file_name").write.mode("overwrite").partitionBy("file_name").text(staging))
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(staging)
    fs = base.getFileSystem(conf)
    # A file of an earlier export gives way to the new one.
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(base.toUri(), conf)
    kind = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    replace = spark.sparkContext._gateway.new_array(kind, 1)
    replace[0] = kind.OVERWRITE
    out = []
    for st in fs.listStatus(base):
        name = st.getPath().getName()
        if not name.startswith("file_name="):
            continue
        target_name = name.split("=", 1)[1]
        parts = [p.getPath() for p in fs.listStatus(st.getPath()) if p.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file for {target_name}, found {len(parts)}")
        target = jvm.org.apache.hadoop.fs.Path(f"{folder}/{target_name}")
        files.rename(parts[0], target, replace)
        out.append(str(target))
    return sorted(out)


def export_reports(report: DataFrame, folder: str, log=None) -> DataFrame:
    """Export every period of ``report`` and return the written lines."""
    spark = report.sparkSession
    lines = report_lines(report)
    counts = {r[0]: r[1] for r in lines.groupBy("file_name").count().collect()}
    if log is not None:
        with log.runs("export_f101", "export", sorted(counts)) as c:
            write_lines(spark, lines, folder)
            c.update(counts)
    else:
        write_lines(spark, lines, folder)
    written = spark.read.text(f"{folder}/f101_*.csv").select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
    return written.join(lines, ["file_name", "line"]).select("file_name", "line_no", "line")
