"""Current run state kept up to date from streamed run-log images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.runlog import run_state_aggregate
from ledgerlake.sources.store import MartStore

IMAGE_SCHEMA = ("run_id bigint, dag_id string, task_id string, started_at timestamp, "
                "finished_at timestamp, status string, rows_loaded bigint, note string")


class RunStateStream:
    """Streaming aggregation of log images per run_id.

    The per-column "latest non-null value" rule is a max over (finished_at,
    value) pairs, which is order-independent and idempotent, so images may
    arrive in any order and grouping; the aggregation state lives in the
    checkpoint and survives restarts.  Each trigger publishes the complete
    state table.
    """

    def __init__(self, spark: SparkSession, landing: str, store: MartStore, checkpoint: str,
                 files_per_trigger: int = 1):
        self.spark, self.landing, self.store = spark, landing, store
        self.checkpoint, self.files_per_trigger = checkpoint, files_per_trigger

    def run_available(self) -> None:
        images = (self.spark.readStream.schema(IMAGE_SCHEMA)
                  .option("maxFilesPerTrigger", self.files_per_trigger).parquet(self.landing))
        q = (run_state_aggregate(images).writeStream.outputMode("complete")
             .foreachBatch(lambda df, _: self.store.overwrite("run_state", df))
             .option("checkpointLocation", self.checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()

    def state(self) -> DataFrame:
        return self.store.read("run_state")
