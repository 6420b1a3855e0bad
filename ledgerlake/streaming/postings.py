"""Turnover mart maintained from a stream of posting extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import ledger, staging
from ledgerlake.sources.store import MartStore

RAW_POSTING_SCHEMA = ("oper_date string, credit_account_rk bigint, debet_account_rk bigint, "
                      "credit_amount double, debet_amount double, extract_file string, line_no bigint")


class PostingTurnoverStream:
    """Keeps the turnover mart current as posting files land in a folder.

    Each micro-batch stages its rows (twins are judged within a file, and a
    file arrives whole), sums its legs per file batch, account and day, and
    stores these partial sums under the micro-batch id.  A replayed batch
    overwrites its own partial sums, so nothing is counted twice; the
    streaming checkpoint records which files were consumed, so a restart
    continues with the next file.  Once the files that have landed are
    consumed, the turnover of every date they touched (late postings
    included) is recomputed from all partial sums and its slice replaced:
    once for all of them, as each file touches dates that others touch too.
    What a stopped run left out of the mart is put there by the next one.
    """

    MERGED = "merged_batches"

    def __init__(self, spark: SparkSession, landing: str, store: MartStore, checkpoint: str,
                 accounts: DataFrame, rate_table: DataFrame, files_per_trigger: int = 20):
        self.spark = spark
        self.landing = landing
        self.store = store
        self.checkpoint = checkpoint
        self.accounts = accounts
        self.rate_table = rate_table
        self.files_per_trigger = files_per_trigger

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        staged = staging.stage_postings(batch)
        partial = (ledger.sum_legs(staged).drop("legs")
                   .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        self.store.replace_slices("leg_sums", partial, "batch_id", [batch_id], arranged=True)

    def _refresh(self) -> None:
        """Bring the mart's slices up to date with the batches that it doesn't hold yet."""
        if not self.store.stored("leg_sums"):
            return
        self.store.create(self.MERGED, "batch_id bigint")
        new = self.store.read("leg_sums").join(self.store.read(self.MERGED), "batch_id", "left_anti")
        found = new.groupBy("on_date").agg(F.collect_set("batch_id").alias("batches")).collect()
        if found:
            dates = [r["on_date"] for r in found]
            self.store.replace_slices("dm_account_turnover_f", self.turnover_for(dates), "on_date", dates)
            # Recorded last: a refresh that stops half-way is done again.
            merged = sorted({b for r in found for b in r["batches"]})
            self.store.append(self.MERGED, self.spark.createDataFrame([(b,) for b in merged], "batch_id bigint").coalesce(1))

    def turnover_for(self, dates) -> DataFrame:
        sums = ledger.add_sums(self.store.read("leg_sums").where(F.col("on_date").isin(*[F.lit(d) for d in dates])))
        return ledger.turnover_of_sums(sums, self.accounts, self.rate_table, many_days=True)

    def run_available(self) -> None:
        """Process every file that has landed, bring the mart up to date, then stop."""
        stream = (self.spark.readStream.schema(RAW_POSTING_SCHEMA)
                  .option("maxFilesPerTrigger", self.files_per_trigger)
                  .parquet(self.landing))
        q = (stream.writeStream.foreachBatch(self._apply)
             .option("checkpointLocation", self.checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()
        self._refresh()

    def turnover(self) -> DataFrame:
        return self.store.read("dm_account_turnover_f").select(*ledger.TURNOVER_COLUMNS)
