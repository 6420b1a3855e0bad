"""Extract batches loaded as their folders arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans.batches import StagedBatches
from ledgerlake.sources.store import MartStore

LINE_SCHEMA = "file_name string, line_no bigint, line binary"


class ExtractBatchStream:
    """Loads every complete batch folder that lands.

    A micro-batch is loaded like any other set of batches: its rows become
    visible with one record, and batches recorded before are left out.  A
    micro-batch that Spark hands over again after a stop, in this process or a
    new one, therefore adds nothing twice.  As batch names decide which line
    wins a key, the order of arrival doesn't matter.
    """

    def __init__(self, spark: SparkSession, landing: str, store: MartStore, checkpoint: str,
                 files_per_trigger: int = 1000):
        self.spark, self.landing = spark, landing
        self.checkpoint, self.files_per_trigger = checkpoint, files_per_trigger
        self.batches = StagedBatches(store)

    def run_available(self) -> None:
        """Load every batch that has landed, then stop."""
        stream = (self.spark.readStream.schema(LINE_SCHEMA)
                  .option("maxFilesPerTrigger", self.files_per_trigger).parquet(self.landing))
        q = (stream.writeStream.foreachBatch(lambda lines, _: self.batches.load(lines))
             .option("checkpointLocation", self.checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()

    def outcomes(self) -> DataFrame:
        return self.batches.outcomes()
