"""Base classes shared by the loads in every layer.

Loads follow the write-audit-publish pattern. `prepare` runs the Spark jobs and stages output that readers cannot see.
The runner then validates the output, publishes it, advances the watermark and logs the step.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from bankstrata.functions.dates import to_ordinal_micros
from bankstrata.functions.sql import literal
from bankstrata.model.columns import TableSpec
from bankstrata.operators.merge import RowCounts
from bankstrata.operators.quality import CheckResult
from bankstrata.plans.feeds import Feed
from bankstrata.plans.warehouse import Warehouse
from bankstrata.sources.csv_extracts import CsvExtracts
from bankstrata.storage.audit import Batch
from bankstrata.storage.drafts import StagedOutput

LAYERS = ("Bronze", "Silver", "Gold")
BRONZE_LAYER, SILVER_LAYER, GOLD_LAYER = LAYERS


@dataclass(frozen=True)
class LoadContext:
    """Inputs to a load. Bronze reads from `extracts` and silver reads from `feed`.

    `delivered_at` identifies the delivery that bronze ingests. It equals the run time, except in catch-up runs.
    `await_reads` blocks until all of the load's input tables are final.
    """

    warehouse: Warehouse
    extracts: CsvExtracts | None
    feed: Feed
    batch: Batch
    delivered_at: datetime
    await_reads: Callable[[], None] = lambda: None


@dataclass(frozen=True)
class PreparedLoad:
    """The staged result of a load, ready to be validated and published.

    `loaded_at` is the delivery time. Within the staged `drafts`, `rows` is the path of the table's next segment, published
    with `note` as its metadata, and `set_aside` holds the paths for side tables such as the quarantine. `checks` holds the
    data quality results, and `rerun_checks` holds the results after excluding rows that failed the quality gate.
    """

    loaded_at: datetime
    counts: RowCounts
    drafts: Sequence[StagedOutput] = ()
    rows: str | None = None
    replaces_table: bool = False
    note: Mapping[str, int] = field(default_factory=dict)
    set_aside: Mapping[TableSpec, str] = field(default_factory=dict)
    checks: Sequence[CheckResult] = ()
    rerun_checks: Sequence[CheckResult] = ()


class Load(ABC):
    """Base class for a load into a single target table."""

    layer: str
    load_type: str
    system: str
    target: TableSpec
    # Upstream tables whose loads in the same run must be published before this load is prepared.
    reads: Sequence[TableSpec] = ()
    # Subset of `reads` that `prepare` opens only after `LoadContext.await_reads`, so it can start before they are ready.
    reads_late: Sequence[TableSpec] = ()
    moves_watermark = True
    has_gate = False

    @abstractmethod
    def source_object(self, context: LoadContext) -> str:
        """Return the source name to record in the logs."""

    @abstractmethod
    def prepare(self, context: LoadContext) -> PreparedLoad | None:
        """Stage the changes without modifying any table. Return None if there is no new data."""

    def verify(self, prepared: PreparedLoad) -> None:
        """Raise if the prepared load must not be published."""

    def without_offenders(
        self, context: LoadContext, prepared: PreparedLoad
    ) -> PreparedLoad:
        """Quarantine the failing rows and return the rest. Called after `verify` raises a `QualityGateError`."""
        raise NotImplementedError(f"{self.target.name} has no quality gate.")

    def publish(self, context: LoadContext, prepared: PreparedLoad) -> None:
        """Publish the staged output. The target's rows, row count and load time are updated atomically."""
        for spec, path in prepared.set_aside.items():
            self.set_aside(context, prepared, spec, path)
        if prepared.rows:
            retained_count = (
                0
                if prepared.replaces_table
                else context.warehouse.row_count(self.target)
            )
            metadata = {
                **prepared.note,
                "rows": retained_count + prepared.counts.inserted,
                "loaded_at": prepared.loaded_at,
            }
            table = context.warehouse.table(self.target)
            table.publish(
                context.batch.batch_id,
                prepared.rows,
                prepared.replaces_table,
                **metadata,
            )

    def set_aside(
        self, context: LoadContext, prepared: PreparedLoad, spec: TableSpec, path: str
    ) -> None:
        """Publish rows to a side table once per delivery, so that retries are idempotent."""
        context.warehouse.table(spec).publish_once(
            to_ordinal_micros(prepared.loaded_at), path
        )

    def stamps(self, context: LoadContext) -> dict[str, str]:
        """Return the audit column expressions applied to every written row."""
        return {
            "_source_system": literal(self.system),
            "_batch_id": literal(context.batch.batch_id),
        }
