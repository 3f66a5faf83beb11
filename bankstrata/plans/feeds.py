"""Raw record feeds for the silver loads: the bronze layer, or an archive read directly for backfills."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from bankstrata.functions.sql import literal, named_columns
from bankstrata.model.columns import TableSpec
from bankstrata.model.sources import Source
from bankstrata.model.tables import BRONZE_TABLES, has_soft_deletes
from bankstrata.operators.merge import IS_INCOMING
from bankstrata.plans.warehouse import Warehouse
from bankstrata.sources.archive import Archive
from bankstrata.storage.watermarks import Watermark


class Pending(NamedTuple):
    """Rows that a load has not processed yet, and their latest delivery time."""

    rows: DataFrame
    delivered_at: datetime

    def now(self, run_at: datetime) -> datetime:
        """Return the reference time for rules and audit columns: the later of the run time and the delivery time."""
        return max(run_at, self.delivered_at)


def read_pending_batches(
    warehouse: Warehouse, upstream: TableSpec, watermark: Watermark
) -> Pending | None:
    """Read the rows written to `upstream` by batches after `watermark`, or return None if there is no such batch.

    For soft-delete tables, rows where only the delete flag may have changed are included, with `IS_INCOMING` false.
    """
    if warehouse.watermarks.of(upstream).batch <= watermark.batch:
        return None
    # Compaction moves old rows into a new segment, so each row's batch ID is checked too.
    df = warehouse.table(upstream).read(after=watermark.batch)
    is_new = f"_batch_id > {watermark.batch}"
    df = (
        df.selectExpr("*", f"{is_new} AS {IS_INCOMING}")
        if has_soft_deletes(upstream)
        else df.filter(is_new)
    )
    return Pending(df, warehouse.published_until(upstream))


class Feed(Protocol):
    """A provider of raw records with their `record_no`, `_source_file` and ingestion `_batch_id`, if any."""

    def name(self, source: Source) -> str:
        """Return the location of a source's records, as shown in the logs."""

    def pending(
        self, source: Source, watermark: Watermark, until: datetime
    ) -> Pending | None:
        """Return records delivered after the silver `watermark`, up to `until`. Only the latest snapshot is read."""


class BronzeFeed:
    """A feed that reads the bronze tables, used by nightly runs."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def name(self, source: Source) -> str:
        return BRONZE_TABLES[source].name

    def pending(
        self, source: Source, watermark: Watermark, until: datetime
    ) -> Pending | None:
        return read_pending_batches(self._warehouse, BRONZE_TABLES[source], watermark)


class ArchiveFeed:
    """A backfill feed. The archive holds all raw records, so it reads what bronze would load without copying it."""

    def __init__(self, archive: Archive):
        self._archive = archive

    def name(self, source: Source) -> str:
        return self._archive.path(source)

    def pending(
        self, source: Source, watermark: Watermark, until: datetime
    ) -> Pending | None:
        deliveries = [
            time
            for time in self._archive.deliveries(source)
            if watermark.last_loaded < time <= until
        ]
        if not deliveries:
            return None
        start_time = deliveries[-1] if source.is_full_list else deliveries[0]
        df = self._archive.raw(source).filter(
            f"extracted_at BETWEEN {literal(start_time)} AND {literal(deliveries[-1])}"
        )
        if not source.is_full_list:
            df = df.filter(f"{source.stamp} > {self._archive.watermark(source)}")
        lineage = named_columns(
            _source_file=literal(self.name(source)), _batch_id="CAST(NULL AS bigint)"
        )
        return Pending(df.select("*", *lineage), deliveries[-1])
