"""Bronze layer: ingest raw extracts unchanged, with lineage columns."""

from __future__ import annotations

from datetime import datetime

from bankstrata.functions.sql import literal, is_in
from bankstrata.model.columns import conform_to_schema
from bankstrata.model.sources import SOURCES, Source
from bankstrata.model.tables import BRONZE_TABLES, SILVER_TABLES, CORRUPT_RECORD_TABLES
from bankstrata.operators.merge import RowCounts
from bankstrata.plans.load import BRONZE_LAYER, PreparedLoad, Load, LoadContext
from bankstrata.plans.warehouse import Warehouse
from bankstrata.sources.csv_extracts import (
    MAX_BAD_RECORDS,
    CORRUPT_LINE_COUNT,
    CORRUPT_RECORD_COLUMN,
    CsvExtracts,
    Extract,
    RefusedExtractError,
)
from bankstrata.storage.audit import STEP_LOG, SUCCESS

_IS_CORRUPT = f"{CORRUPT_RECORD_COLUMN} IS NOT NULL"


class BronzeLoad(Load):
    """Overwrite the table with a full snapshot, or append the change feed records that are new since the last load.

    A record is new if its timestamp is strictly after the previous load's time. Late-arriving records and those
    without a timestamp are never loaded; `checks.completeness` reports them.
    """

    layer = BRONZE_LAYER

    def __init__(self, source: Source):
        self.source = source
        self.system = source.system
        self.target = BRONZE_TABLES[source]
        self.load_type = (
            "Full: Truncate & Insert"
            if source.is_full_list
            else "Incremental: Append-Only"
        )

    def source_object(self, context: LoadContext) -> str:
        return context.extracts.location(self.source)

    def prepare(self, context: LoadContext) -> PreparedLoad | None:
        delivered_at = context.delivered_at
        watermark = context.warehouse.watermarks.of(self.target)
        if (
            watermark.last_batch_id is not None
            and delivered_at <= watermark.last_loaded
        ):
            if delivered_at < watermark.last_loaded and self._was_passed_over(context):
                raise RefusedExtractError(
                    f"{self.source.name} of {delivered_at} came after a later delivery was loaded."
                )
            return None
        published_until = context.warehouse.published_until(self.target)
        if published_until is not None and delivered_at <= published_until:
            # An earlier run was interrupted after publishing its rows, so only the watermark needs to advance.
            return PreparedLoad(published_until, RowCounts())
        extract = context.extracts.extract(self.source, delivered_at)
        if extract is None:
            return None
        return self._copy(
            context,
            extract,
            since=max(watermark.last_loaded, published_until or watermark.last_loaded),
        )

    def missed(
        self, warehouse: Warehouse, extracts: CsvExtracts, load_time: datetime
    ) -> list[datetime]:
        """Return the times of unprocessed deliveries between the watermark and `load_time`."""
        last_loaded = warehouse.watermarks.of(self.target).last_loaded
        return [
            delivered_at
            for delivered_at in extracts.deliveries(self.source)
            if last_loaded < delivered_at < load_time
        ]

    def _was_passed_over(self, context: LoadContext) -> bool:
        """Return whether the delivery exists but was never loaded by a nightly run or a backfill."""
        if context.delivered_at not in context.extracts.deliveries(self.source):
            return False
        table_filter = is_in(
            "target_object", (self.target.name, SILVER_TABLES[self.source].name)
        )
        is_loaded = f"{table_filter} AND step_status = '{SUCCESS}' AND delivery_at = {literal(context.delivered_at)}"
        return context.warehouse.audit.read(STEP_LOG).filter(is_loaded).isEmpty()

    def _copy(
        self, context: LoadContext, extract: Extract, since: datetime
    ) -> PreparedLoad:
        store = context.warehouse.store
        delivered_at = context.delivered_at
        lineage = {
            **self.stamps(context),
            "_source_file": literal(extract.name),
            "_batch_date": literal(delivered_at.date()),
            "_load_timestamp": literal(delivered_at),
        }
        is_new = (
            "true"
            if self.source.is_full_list
            else f"{self.source.stamp} > {literal(since)}"
        )
        should_load = f"NOT ({_IS_CORRUPT}) AND {is_new}"
        metrics = {
            "good": f"count_if(NOT ({_IS_CORRUPT}))",
            "bad": f"coalesce(sum({CORRUPT_LINE_COUNT}), 0)",
            "taken": f"count_if({should_load})",
        }
        staged = store.draft(
            extract.rows,
            metrics,
            keep=should_load,
            columns=conform_to_schema(self.target.columns, lineage),
        )

        staged_outputs, quarantine_paths = [staged], {}
        if staged.metrics["bad"] > MAX_BAD_RECORDS:
            staged.discard()
            raise RefusedExtractError(
                f"{extract.name} has {staged.metrics['bad']} unreadable lines."
            )
        if staged.metrics["bad"]:
            spec = CORRUPT_RECORD_TABLES[self.source]
            columns = conform_to_schema(
                spec.columns, {**lineage, "record_text": CORRUPT_RECORD_COLUMN}
            )
            staged_outputs.append(
                store.draft(extract.rows, keep=_IS_CORRUPT, columns=columns)
            )
            quarantine_paths[spec] = staged_outputs[-1].path
        return PreparedLoad(
            delivered_at,
            RowCounts(
                extracted=staged.metrics["good"] + staged.metrics["bad"],
                inserted=staged.metrics["taken"],
            ),
            staged_outputs,
            rows=staged.path,
            replaces_table=self.source.is_full_list,
            set_aside=quarantine_paths,
        )


BRONZE_LOADS = tuple(map(BronzeLoad, SOURCES))
