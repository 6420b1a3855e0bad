"""Run-log analytics: collapse start/finish images into run states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATE_COLUMNS = ("run_id", "dag_id", "task_id", "started_at", "finished_at", "status", "rows_loaded", "note")


def normalize_status(col) -> F.Column:
    """Upper-case a status and read the legacy RUNNING as STARTED."""
    up = F.upper(col)
    return F.when(up == F.lit("RUNNING"), F.lit("STARTED")).otherwise(up)


def run_state(images: DataFrame) -> DataFrame:
    """Current state per run_id from its log images.

    Images are ordered by finished_at with NULL first; exact repeats count
    once.  finished_at, rows_loaded, note and status each come from the
    latest image where that column is non-null; dag_id, task_id and
    started_at from the run's first image.  One aggregation, partial before
    the shuffle.
    """
    return run_state_aggregate(images.select(*STATE_COLUMNS).distinct())


def run_state_aggregate(imgs: DataFrame) -> DataFrame:
    """The aggregation behind :func:`run_state`; also valid on a stream,
    since every column is a max and repeated images change nothing."""
    # Images sort by finished_at (NULL first); among images with the same
    # finished_at, a SUCCESS or FAILED image counts as later than others.
    order = F.coalesce(F.col("finished_at"), F.lit("0001-01-01 00:00:00").cast("timestamp"))
    rank = F.upper(F.col("status")).isin("SUCCESS", "FAILED").cast("int")

    def latest(c: str):
        pick = F.struct(order.alias("o"), rank.alias("r"), F.col(c).alias("v"))
        return F.max(F.when(F.col(c).isNotNull(), pick)).getField("v")

    first = F.min(F.struct(order.alias("o"), rank.alias("r"), F.col("started_at"), F.col("dag_id"), F.col("task_id")))
    return (imgs.groupBy("run_id")
                .agg(first.alias("_f"),
                     latest("finished_at").alias("finished_at"),
                     latest("status").alias("_status"),
                     latest("rows_loaded").alias("rows_loaded"),
                     latest("note").alias("note"))
                .select("run_id", "_f.dag_id", "_f.task_id", "_f.started_at", "finished_at",
                        normalize_status(F.col("_status")).alias("status"), "rows_loaded", "note"))


def task_run_summary(state: DataFrame) -> DataFrame:
    """Runs per (dag_id, task_id) by outcome, rows loaded by successful runs,
    and mean / max duration in seconds over finished runs."""
    # Durations are summed as exact microseconds and divided once, so the
    # mean does not depend on summation order.
    micros = F.when(F.col("finished_at").isNotNull(),
                    F.unix_micros(F.col("finished_at")) - F.unix_micros(F.col("started_at")))
    return (state.groupBy("dag_id", "task_id")
                 .agg(F.count(F.lit(1)).alias("runs"),
                      F.count(F.when(F.col("status") == "SUCCESS", 1)).alias("succeeded"),
                      F.count(F.when(F.col("status") == "FAILED", 1)).alias("failed"),
                      F.count(F.when(F.col("finished_at").isNull(), 1)).alias("unfinished"),
                      F.coalesce(F.sum(F.when(F.col("status") == "SUCCESS", F.col("rows_loaded"))),
                                 F.lit(0)).cast("bigint").alias("rows_loaded"),
                      (F.sum(micros).cast("double") / F.count(micros) / F.lit(1_000_000.0)).alias("mean_seconds"),
                      (F.max(micros).cast("double") / F.lit(1_000_000.0)).alias("max_seconds")))


def stuck_runs(state: DataFrame, images: DataFrame, min_age_hours: float = 24.0) -> DataFrame:
    """Unfinished runs that started at least ``min_age_hours`` before the
    log's latest start.  "Now" is one scalar, fetched first."""
    now = images.agg(F.max("started_at")).first()[0]
    if now is None:
        return state.where(F.lit(False)).select("run_id", "dag_id", "task_id", "started_at",
                                                F.lit(None).cast("double").alias("age_hours"))
    age = (F.unix_micros(F.lit(now)) - F.unix_micros(F.col("started_at"))).cast("double") / F.lit(3.6e9)
    return (state.where(F.col("finished_at").isNull())
                 .select("run_id", "dag_id", "task_id", "started_at", age.alias("age_hours"))
                 .where(F.col("age_hours") >= F.lit(min_age_hours)))
