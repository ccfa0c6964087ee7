"""Run log: one row per load or mart run.

A run appends a ``started`` event when it begins and a ``success`` or
``error`` event when it ends, so a failed run is always recorded with its
real times.  ``runs()`` folds the events to one row per run; a run whose end
event never arrived stays ``started`` with a NULL end.
"""

from __future__ import annotations

import datetime as dt
import traceback
import uuid
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.schemas import RUN_LOG, RUN_LOG_SCHEMA
from ledgerlens.sources.warehouse import Warehouse, small_frame


@dataclass
class Run:
    log_id: str
    table_name: str
    start_time: dt.datetime
    rows_loaded: int = 0


class RunLog:
    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse

    def _events(self, runs: list[Run], status: str, end_time=None, error=None) -> None:
        rows = [(run.log_id, run.start_time, end_time, run.table_name, status,
                 None if status == "started" else int(run.rows_loaded), error) for run in runs]
        self.wh.append(RUN_LOG, small_frame(self.wh.spark, rows, RUN_LOG_SCHEMA))

    @contextmanager
    def run(self, table_name: str):
        """Log one run around a block; the block sets ``run.rows_loaded``."""
        with self.run_together(table_name, 1) as (run,):
            yield run

    @contextmanager
    def run_together(self, table_name: str, count: int):
        """Log several runs that one block does together, such as the closes of some days."""
        runs = [Run(uuid.uuid4().hex, table_name, _now()) for _ in range(count)]
        self._events(runs, "started")
        try:
            yield runs
        except Exception as exc:
            for run in runs:
                run.rows_loaded = 0
            self._events(runs, "error", _now(), "".join(traceback.format_exception_only(type(exc), exc)).strip())
            raise
        self._events(runs, "success", _now())

    def runs(self) -> DataFrame:
        """One row per run, in the run log's columns."""
        self.wh.ensure(RUN_LOG)
        events = self.wh.read(RUN_LOG)
        cols = [f.name for f in RUN_LOG_SCHEMA.fields if f.name != "log_id"]
        final = F.max_by(F.struct(*cols), (F.col("status") != "started").cast("int"))
        return events.groupBy("log_id").agg(final.alias("r")).select("log_id", *[f"r.{c}" for c in cols])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)
