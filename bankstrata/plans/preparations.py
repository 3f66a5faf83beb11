"""Run the Spark jobs of independent loads concurrently, while loads are still published sequentially and in order."""

from __future__ import annotations

import time
from collections.abc import Mapping
from concurrent.futures import Future
from dataclasses import replace

from pyspark.sql import SparkSession

from bankstrata.model.columns import TableSpec
from bankstrata.plans.load import GOLD_LAYER, PreparedLoad, Load, LoadContext
from bankstrata.session import JobPool


class PreparationScheduler:
    """Prepares each load in a run as soon as its input tables are final.

    Staged output is not visible to readers, and any that remains unpublished is discarded on exit. Unless
    `past_gates` is set, loads that come after a quality gate do not start until it has passed.
    """

    def __init__(
        self,
        spark: SparkSession,
        contexts: Mapping[Load, LoadContext],
        past_gates: bool,
    ):
        self._pool = JobPool(spark)
        self._past_gates = past_gates
        self._open = dict(contexts)
        self._futures: dict[Load, Future[PreparedLoad | None]] = {}
        self._seconds: dict[Load, float] = {}
        self._reads_final: dict[Load, Future[None]] = {
            load: Future() for load in contexts
        }
        self._following: PreparationScheduler | None = None

    def precede(self, next_scheduler: PreparationScheduler) -> None:
        """Allow the next run's bronze and silver loads to start as soon as this run is done with their tables."""
        self._following = next_scheduler

    def __enter__(self) -> PreparationScheduler:
        self._start_ready()
        return self

    def __exit__(self, *exc_info) -> None:
        for signal in self._reads_final.values():
            signal.cancel()
        self._pool.shutdown(cancel_futures=True)
        if self._following and any(exc_info):
            self._following.__exit__(*exc_info)
        for future in self._futures.values():
            if (
                not future.cancelled()
                and future.exception() is None
                and future.result()
            ):
                for staged in future.result().drafts:
                    staged.discard()

    def wait(self, load: Load) -> tuple[Future[PreparedLoad | None], float]:
        """Block until preparation succeeds or fails, then return its future and its duration in seconds."""
        future = self._futures[load]
        future.exception()
        return future, self._seconds[load]

    def close(self, load: Load) -> None:
        """Mark a published or skipped load as complete and start any loads that it unblocks."""
        del self._open[load]
        self._start_ready()

    def _start_ready(self, previous_run_pending: set[TableSpec] | None = None) -> None:
        """Submit ready loads. While the previous run is active, `previous_run_pending` holds its unpublished tables."""
        pending_tables = set(previous_run_pending or ())
        for load, context in self._open.items():
            # Gold loads list a table's segments more than once, so they must wait for the previous run's final compaction.
            if previous_run_pending is not None and load.layer == GOLD_LAYER:
                return
            if (
                previous_run_pending is None
                and pending_tables.isdisjoint(load.reads)
                and not self._reads_final[load].done()
            ):
                self._reads_final[load].set_result(None)
            if load not in self._futures and pending_tables.isdisjoint(
                {load.target, *load.reads} - {*load.reads_late}
            ):
                self._futures[load] = self._pool.submit(self._prepare, load, context)
            if load.has_gate and not self._past_gates:
                return
            pending_tables.add(load.target)
        if self._following:
            self._following._start_ready(pending_tables)

    def _prepare(self, load: Load, context: LoadContext) -> PreparedLoad | None:
        start_time = time.monotonic()

        def await_reads() -> None:
            # Exclude time spent waiting from the step's duration.
            nonlocal start_time
            elapsed = time.monotonic() - start_time
            self._reads_final[load].result()
            start_time = time.monotonic() - elapsed

        try:
            return load.prepare(replace(context, await_reads=await_reads))
        finally:
            self._seconds[load] = time.monotonic() - start_time
