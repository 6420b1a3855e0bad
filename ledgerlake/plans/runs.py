"""Run-log jobs over the exported job-run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import runlog
from ledgerlake.sources.tables import read_table


def run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every run from its start and finish images."""
    return runlog.run_state(read_table(spark, data_dir, "etl_runs"))


def task_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per job task by outcome, rows loaded and durations."""
    return runlog.task_run_summary(run_state(spark, data_dir))


def stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfinished runs older than a day before the log's latest start."""
    images = read_table(spark, data_dir, "etl_runs")
    return runlog.stuck_runs(runlog.run_state(images), images)
