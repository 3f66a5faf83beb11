"""Audit logs for batches, steps, errors and data quality checks.

Log entries are single rows, so they are written directly as small JSON files rather than by Spark jobs, and read
back as DataFrames. The logs are append-only: a batch or step writes one entry when it starts and one when it ends,
and an interrupted attempt remains visible as 'Running'.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from bankstrata.model.columns import Columns, TableSpec, to_ddl
from bankstrata.operators.merge import RowCounts
from bankstrata.operators.newest import newest_per_key
from bankstrata.operators.quality import CheckResult, QualityGateError
from bankstrata.storage.files import NumberedFiles
from bankstrata.storage.table import Store

STATUSES = ("Running", "Success", "Failed")
RUNNING, SUCCESS, FAILED = STATUSES

_TIMING_COLUMNS: Columns = {
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "load_duration_seconds": "bigint",
    "err_message": "string",
}
_STEP_COLUMNS: Columns = {
    "step_id": "bigint",
    "batch_id": "bigint",
    "run_at": "timestamp_ntz",
    "layer": "string",
    "source_system": "string",
    "source_object": "string",
    "target_object": "string",
    "attempt": "int",
}

BATCH_LOG = TableSpec(
    "etl.batch_log",
    {
        "batch_id": "bigint",
        "parent_batch_id": "bigint",
        "batch_name": "string",
        "run_at": "timestamp_ntz",
        "layer": "string",
        "source_system": "string",
        "load_status": "string",
        "total_rows_processed": "bigint",
        "executed_by": "string",
        **_TIMING_COLUMNS,
    },
    key=("batch_id",),
)
STEP_LOG = TableSpec(
    "etl.step_log",
    {
        **_STEP_COLUMNS,
        "step_name": "string",
        "load_type": "string",
        "step_status": "string",
        "delivery_at": "timestamp_ntz",
        "rows_extracted": "bigint",
        "rows_inserted": "bigint",
        "rows_updated": "bigint",
        "rows_expired": "bigint",
        "rows_rejected": "bigint",
        "rows_stored": "bigint",
        **_TIMING_COLUMNS,
    },
    key=("step_id",),
)
ERROR_LOG = TableSpec(
    "etl.error_log",
    {
        **_STEP_COLUMNS,
        "error_code": "int",
        "error_description": "string",
        "rejected_at": "timestamp_ntz",
    },
)
DQ_LOG = TableSpec(
    "etl.dq_log",
    {
        **_STEP_COLUMNS,
        "checked_at": "timestamp_ntz",
        "check_name": "string",
        "severity": "string",
        "records_checked": "bigint",
        "records_failed": "bigint",
        "dq_status": "string",
        "dq_description": "string",
    },
)
LOGS = (BATCH_LOG, STEP_LOG, ERROR_LOG, DQ_LOG)


@dataclass
class Batch:
    """The loads of one layer and source system in one run, or a parent of such batches."""

    batch_id: int
    parent_batch_id: int | None
    run_at: datetime
    layer: str
    source_system: str
    total_rows_processed: int = 0


@dataclass
class Step:
    """A single attempt to load a table."""

    step_id: int
    batch: Batch
    source_object: str
    target_object: str
    load_type: str
    attempt: int
    counts: RowCounts = field(default_factory=RowCounts)
    delivery_at: datetime | None = None
    rows_stored: int | None = None
    seconds_ahead: float = 0.0

    def identity(self) -> dict:
        """Return the column values that link a log entry to this step."""
        values = {**vars(self.batch), **vars(self)}
        return {column: values[column] for column in _STEP_COLUMNS}


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


class _Stopwatch:
    def __init__(self) -> None:
        self.start = {"start_time": _utc_now()}
        self._began = time.monotonic()

    def stop(self, error: Exception | None, extra_seconds: float = 0.0) -> dict:
        return {
            **self.start,
            "end_time": _utc_now(),
            "load_duration_seconds": round(
                time.monotonic() - self._began + extra_seconds
            ),
            "err_message": None if error is None else str(error),
        }


class AuditLog:
    """Writes and reads a store's batch, step, error and data quality logs."""

    def __init__(self, store: Store, executed_by: str):
        for spec in LOGS:
            store.declare(spec)
        self._store = store
        self._executed_by = executed_by
        self._entries = {
            spec: NumberedFiles(store.files, store.path(spec)) for spec in LOGS
        }
        self._last_batch_id = self._entries[BATCH_LOG].highest()
        self._last_step_id = self._entries[STEP_LOG].highest()

    def new_batch(
        self,
        run_at: datetime,
        layer: str,
        source_system: str,
        parent: Batch | None = None,
    ) -> Batch:
        """Create a batch with the next batch ID. Nothing is logged until it enters the `running` context."""
        self._last_batch_id += 1
        return Batch(
            self._last_batch_id,
            parent.batch_id if parent else None,
            run_at,
            layer,
            source_system,
        )

    @contextmanager
    def running(self, batch: Batch) -> Iterator[Batch]:
        """Log the start of a batch, and its success or failure when the block exits."""
        stopwatch = _Stopwatch()
        self._log_batch(batch, RUNNING, stopwatch.start)
        try:
            yield batch
        except Exception as error:
            self._log_batch(batch, FAILED, stopwatch.stop(error))
            raise
        self._log_batch(batch, SUCCESS, stopwatch.stop(None))

    @contextmanager
    def step(
        self,
        batch: Batch,
        source_object: str,
        target_object: str,
        load_type: str,
        attempt: int = 1,
    ) -> Iterator[Step]:
        """Log a step's start and outcome. The caller sets the row counts; failures also go to the error log."""
        self._last_step_id += 1
        step = Step(
            self._last_step_id, batch, source_object, target_object, load_type, attempt
        )
        stopwatch = _Stopwatch()
        self._log_step(step, RUNNING, stopwatch.start)
        try:
            yield step
        except Exception as error:
            self._log_step(step, FAILED, stopwatch.stop(error, step.seconds_ahead))
            self._log_error(step, error)
            raise
        self._log_step(step, SUCCESS, stopwatch.stop(None, step.seconds_ahead))

    def log_checks(
        self, step: Step, checked_at: datetime, results: Sequence[CheckResult]
    ) -> None:
        entries = [
            {**step.identity(), "checked_at": checked_at, **asdict(result)}
            for result in results
        ]
        self._write(DQ_LOG, step.step_id, "checks", entries)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read one of `LOGS`. The batch and step logs are deduplicated to the latest entry per ID."""
        entries_df = self._store.spark.read.json(
            self._store.path(spec), to_ddl(spec.columns), recursiveFileLookup=True
        )
        return (
            newest_per_key(entries_df, spec.key, ["end_time"])
            if spec.key
            else entries_df
        )

    def _log_batch(self, batch: Batch, status: str, timing: dict) -> None:
        entry = {
            **asdict(batch),
            **timing,
            "batch_name": f"Load {batch.layer} ({batch.source_system})",
            "load_status": status,
            "executed_by": self._executed_by,
        }
        self._write(BATCH_LOG, batch.batch_id, status, [entry])

    def _log_step(self, step: Step, status: str, timing: dict) -> None:
        counts = {
            **asdict(step.counts),
            "rejected": step.counts.rejected,
            "stored": step.rows_stored,
        }
        entry = {
            **step.identity(),
            **timing,
            **{f"rows_{name}": count for name, count in counts.items()},
            "step_name": f"Load {step.target_object}",
            "load_type": step.load_type,
            "step_status": status,
            "delivery_at": step.delivery_at,
        }
        self._write(STEP_LOG, step.step_id, status, [entry])

    def _log_error(self, step: Step, error: Exception) -> None:
        entry = {
            **step.identity(),
            "error_code": error.code if isinstance(error, QualityGateError) else None,
            "error_description": f"{type(error).__name__}: {error}",
            "rejected_at": _utc_now(),
        }
        self._write(ERROR_LOG, step.step_id, "error", [entry])

    def _write(
        self, spec: TableSpec, number: int, event: str, entries: list[dict]
    ) -> None:
        self._store.files.write_records(
            self._entries[spec].path(number, event.lower()), entries
        )
