"""Mart storage: date-partitioned Parquet tables with slice replacement.

A store is a folder on shared storage.  Each mart is a catalog table over
``<root>/<name>``, partitioned by its date column, so a rerun replaces
exactly the slices it recomputes (dynamic partition overwrite) and a
requested date with no new rows is cleared by a static partition overwrite.
Parquet has no MERGE or DELETE; Spark's overwrite does the replacing.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


# Where a table keeps its rows by key; readers don't see it.
BUCKET = "_bucket"


def _ident(text: str) -> str:
    return re.sub(r"[^0-9a-zA-Z_]", "_", text)


class MartStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._prefix = "ll_" + hashlib.sha1(self.root.encode()).hexdigest()[:10]

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Whether the mart's folder is already on storage."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def table_name(self, name: str) -> str:
        return f"{self._prefix}_{_ident(name)}"

    def ensure(self, name: str, schema_ddl: str, partition_col: str | None, clustered: tuple[str, int] | None = None) -> str:
        """Create the catalog table over the mart's folder if it is not registered."""
        t = self.table_name(name)
        if not self.spark.catalog.tableExists(t):
            part = f"PARTITIONED BY ({partition_col})" if partition_col else ""
            if clustered:
                part += f" CLUSTERED BY ({clustered[0]}) INTO {clustered[1]} BUCKETS"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {t} ({schema_ddl}) USING parquet "
                f"OPTIONS (partitionOverwriteMode 'dynamic') {part} LOCATION '{self.path(name)}'")
            if partition_col and self.exists(name):
                self.spark.sql(f"ALTER TABLE {t} RECOVER PARTITIONS")
        return t

    def create(self, name: str, schema_ddl: str, partition_col: str | None = None, clustered: tuple[str, int] | None = None) -> str:
        """Create an empty typed table if it is absent (its folder under the store).

        Tables ``clustered`` by the same column and number of buckets are joined
        on it without a shuffle."""
        return self.ensure(name, schema_ddl, partition_col, clustered)

    def clone(self, source: str, target: str) -> str:
        """Create ``target`` with the columns, types and partitioning of
        ``source`` if it is absent (``CREATE TABLE ... LIKE``)."""
        t = self.table_name(target)
        if not self.spark.catalog.tableExists(t):
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {t} LIKE {self.table_name(source)} "
                           f"USING parquet LOCATION '{self.path(target)}'")
        return t

    def stored(self, name: str) -> bool:
        """Whether the store holds the table, also one that another session wrote."""
        t = self.table_name(name)
        if self.spark.catalog.tableExists(t):
            return True
        if not self.exists(name):
            return False
        # Columns and partitions are read from the folder.
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {t} USING parquet "
                       f"OPTIONS (partitionOverwriteMode 'dynamic') LOCATION '{self.path(name)}'")
        if any(c.isPartition for c in self.spark.catalog.listColumns(t)):
            self.spark.sql(f"ALTER TABLE {t} RECOVER PARTITIONS")
        return True

    def read(self, name: str) -> DataFrame:
        return self.read_buckets(name).drop(BUCKET)

    def read_buckets(self, name: str) -> DataFrame:
        """The table with the bucket of each row, if it is kept in buckets."""
        self.stored(name)
        return self.spark.table(self.table_name(name))

    @staticmethod
    def _ddl(df: DataFrame) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)

    def replace_slices(self, name: str, df: DataFrame, date_col: str,
                       dates: list | None = None, arranged: bool = False) -> int:
        """Overwrite the date slices present in ``df``; also clear each of
        ``dates`` that ``df`` has no row for.  Other slices stay untouched.
        Rows that are ``arranged`` already are written by the tasks that hold
        them.  Returns the number of rows written."""
        cols = [c for c in df.columns if c != date_col] + [date_col]
        df = df.select(*cols)
        t = self.ensure(name, self._ddl(df), date_col)
        # The dates and row count written are observed during the write
        # itself, so the (possibly expensive) plan runs once.
        counts = {"dates": F.collect_set(F.col(date_col)), "rows": F.count(F.lit(1))}
        # A slice goes to one task, or to several if it is large.
        metrics = self._insert(t, df, counts, lambda seen: seen if arranged else seen.hint("rebalance", date_col))
        self.spark.catalog.refreshTable(t)
        # A date without rows now needs clearing only if it had some before.
        left = set(dates or ()) - set(metrics.get("dates") or [])
        if left:
            stored = {unquote(r[0].partition("=")[2]) for r in self.spark.sql(f"SHOW PARTITIONS {t}").collect()}
            left = {d for d in left if str(d) in stored}
        if left:
            empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                              for f in df.schema.fields if f.name != date_col)
            for d in sorted(left):
                self.spark.sql(f"INSERT OVERWRITE TABLE {t} PARTITION ({date_col} = '{d}') "
                               f"SELECT {empty} WHERE false")
            self.spark.catalog.refreshTable(t)
        return int(metrics.get("rows") or 0)

    def _insert(self, table: str, df: DataFrame, counts: dict[str, Column], arrange=lambda seen: seen) -> dict:
        """Overwrite the slices that ``df`` has rows for, or a table without slices; return ``counts`` over its rows."""
        obs = Observation(f"write_{table}_{uuid.uuid4().hex[:8]}")
        seen = df.observe(obs, *[c.alias(n) for n, c in counts.items()])
        arrange(seen).write.option("partitionOverwriteMode", "dynamic").insertInto(table, overwrite=True)
        try:
            return obs.get
        except Py4JJavaError:  # Spark skips the observation of a plan it knows to be empty
            return df.agg(*[c.alias(n) for n, c in counts.items()]).first().asDict()

    def overwrite(self, name: str, df: DataFrame, counts: dict[str, Column] | None = None) -> dict:
        """Replace a whole unpartitioned table; return ``counts`` over its rows, taken while they are written."""
        t = self.ensure(name, self._ddl(df), None)
        found = {}
        if counts:
            found = self._insert(t, df, counts)
        else:
            df.write.insertInto(t, overwrite=True)
        self.spark.catalog.refreshTable(t)
        return found

    def append(self, name: str, df: DataFrame) -> None:
        t = self.ensure(name, self._ddl(df), None)
        df.write.insertInto(t, overwrite=False)
        self.spark.catalog.refreshTable(t)

    def insert_if_absent(self, name: str, df: DataFrame, key: list[str],
                         partition_col: str | None = None) -> int:
        """Append rows whose key the table does not hold yet; return how many.

        The new rows are computed with a left anti join against the stored
        table and materialised as a staging table first, because the target
        is read while it is written.
        """
        cols = df.columns
        if partition_col:
            cols = [c for c in cols if c != partition_col] + [partition_col]
        df = df.select(*cols)
        t = self.ensure(name, self._ddl(df), partition_col)
        fresh = df.join(self.spark.table(t).select(*key), key, "left_anti").select(*cols)
        staged = f"{name}__incoming"
        st = self.ensure(staged, self._ddl(df), None)
        fresh.write.insertInto(st, overwrite=True)
        self.spark.catalog.refreshTable(st)
        incoming = self.spark.table(st)
        n = incoming.count()
        if n:
            incoming.write.insertInto(t, overwrite=False)
            self.spark.catalog.refreshTable(t)
        return n
