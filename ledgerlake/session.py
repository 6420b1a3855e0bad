"""Session defaults and shared storage locations."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

# Settings the library's plans rely on: UTC business dates, adaptive
# execution (runtime broadcast of small sides, skew splitting, partition
# coalescing) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ledgerlake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def side_by_side(calls: Iterable[Callable[[], T]], at_once: int = 6) -> list[T]:
    """Results of independent jobs that Spark works on at the same time."""
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(lambda call: call(), calls))


def storage_root(spark: SparkSession) -> str:
    """Shared folder for marts, logs and exports.

    Uses ``ledgerlake.storage.dir`` when set, else the session's checkpoint
    folder (``spark.checkpoint.dir``), else the SQL warehouse folder.  On a
    cluster these name shared storage; the library never falls back to a
    machine-local temporary folder.  Spark's own default warehouse is one, so
    it only serves sessions that run on one machine.
    """
    for key in ("ledgerlake.storage.dir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if warehouse and ("spark.sql.warehouse.dir" in dict(spark.sparkContext.getConf().getAll())
                      or spark.sparkContext.master.startswith("local")):
        return warehouse.rstrip("/")
    raise RuntimeError("no shared storage folder configured")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/ledgerlake/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one under storage if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    target = conf_dir or f"{storage_root(spark)}/ledgerlake/checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target
