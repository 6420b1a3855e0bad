"""Append-only run log: a start event before work, a finish event after it.

Events are rows of one Parquet table on shared storage; a run's current
state is the collapse of its events (``ledgerlake.operators.runlog``).
A job over many dates logs one run per date with two set-based appends,
not one write per date.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.runlog import run_state
from ledgerlake.sources.store import MartStore

EVENT_DDL = ("run_id string, dag_id string, task_id string, started_at timestamp, "
             "finished_at timestamp, status string, rows_loaded bigint, note string")


def now() -> dt.datetime:
    """Current UTC time as a naive timestamp (the session time zone is UTC)."""
    return _now()


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class RunLog:
    TABLE = "etl_runs"

    def __init__(self, store: MartStore):
        self.store = store
        self.spark = store.spark
        self._writing = threading.Lock()

    def _append(self, rows: list[tuple]) -> None:
        with self._writing:
            self.store.append(self.TABLE, self.spark.createDataFrame(rows, EVENT_DDL).coalesce(1))

    def start(self, dag_id: str, task_id: str, notes: list[str]) -> dict[str, tuple[str, dt.datetime]]:
        """Record a STARTED event for each note; return note -> (run_id, started_at)."""
        ts = _now()
        runs = {n: (str(uuid.uuid4()), ts) for n in notes}
        self._append([(rid, dag_id, task_id, t, None, "STARTED", None, n) for n, (rid, t) in runs.items()])
        return runs

    def finish(self, dag_id: str, task_id: str, runs: dict[str, tuple[str, dt.datetime]],
               rows: dict[str, int], status: str = "SUCCESS", error: str | None = None) -> None:
        ts = _now()
        self._append([(rid, dag_id, task_id, t, ts, status, int(rows.get(n, 0)) if status == "SUCCESS" else None,
                       error if error is not None else n)
                      for n, (rid, t) in runs.items()])

    def record(self, dag_id: str, task_id: str, note: str, started_at: dt.datetime, rows: int) -> None:
        """Record a finished successful run in one event (start time kept)."""
        self._append([(str(uuid.uuid4()), dag_id, task_id, started_at, _now(), "SUCCESS", int(rows), note)])

    @contextmanager
    def runs(self, dag_id: str, task_id: str, notes: list[str]):
        """Log one run per note around a block.  The block fills the dict it
        receives with rows loaded per note.  On error every run is recorded
        FAILED with the error text, then the error is raised again."""
        runs = self.start(dag_id, task_id, notes)
        counts: dict[str, int] = {}
        try:
            yield counts
        except Exception as exc:
            self.finish(dag_id, task_id, runs, {}, status="FAILED", error=f"{type(exc).__name__}: {exc}")
            raise
        self.finish(dag_id, task_id, runs, counts)

    def call_each(self, dag_id: str, task_id: str, calls: dict[str, Callable[[], int]], at_once: int = 4) -> dict[str, Exception]:
        """Log one run per call, by note; each call returns the rows it loaded.

        A call that fails is recorded FAILED with its error and leaves the
        others alone.  Returns the errors by note, for the caller to raise.
        Spark works on up to ``at_once`` calls side by side.
        """
        runs, errors = self.start(dag_id, task_id, list(calls)), {}

        def call(note: str) -> None:
            run = {note: runs[note]}
            try:
                self.finish(dag_id, task_id, run, {note: calls[note]()})
            except Exception as exc:
                errors[note] = exc
                self.finish(dag_id, task_id, run, {}, status="FAILED", error=f"{type(exc).__name__}: {exc}")

        with ThreadPoolExecutor(at_once) as pool:
            list(pool.map(call, calls))
        return errors

    def events(self) -> DataFrame:
        return self.store.read(self.TABLE)

    def state(self) -> DataFrame:
        return run_state(self.events())
