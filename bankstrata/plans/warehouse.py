"""Access to the tables, audit logs and watermarks in a warehouse folder."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.sql import literal
from bankstrata.model.codes import STAFF_EMAIL_DOMAIN
from bankstrata.model.columns import TableSpec
from bankstrata.model.tables import DATA_TABLES, TABLES_BY_NAME
from bankstrata.storage.audit import LOGS, AuditLog
from bankstrata.storage.table import SEGMENT_COLUMN, SEGMENT_NUMBER, Store, Table
from bankstrata.storage.watermarks import WATERMARK, WatermarkTable

_LOGS_BY_NAME = {spec.name: spec for spec in LOGS}

TABLE_NAMES = (*TABLES_BY_NAME, *_LOGS_BY_NAME, WATERMARK.name)


class Warehouse:
    """Open the warehouse in `folder`, creating anything that is missing. All state is stored in the folder.

    `tables` limits which data tables are created up front, `executed_by` is logged with every batch, and
    `email_domain` is the expected domain of staff email addresses.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Iterable[TableSpec] = DATA_TABLES,
        executed_by: str | None = None,
        email_domain: str = STAFF_EMAIL_DOMAIN,
    ):
        self.spark = spark
        self.email_domain = email_domain
        self.store = Store(spark, folder)
        for spec in tables:
            self.store.declare(spec)
        self.audit = AuditLog(self.store, executed_by or spark.sparkContext.sparkUser())
        self.watermarks = WatermarkTable(
            self.store,
            {spec.name: source.system for spec, source in DATA_TABLES.items()},
        )

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        store = Store(spark, folder)
        return store.files.exists(store.path(WATERMARK))

    def table(self, spec: TableSpec) -> Table:
        return self.store.table(spec)

    def read(self, name: str) -> DataFrame:
        """The current rows of one of `TABLE_NAMES`, such as 'gold.dim_accounts' or 'etl.step_log'."""
        if name in _LOGS_BY_NAME:
            return self.audit.read(_LOGS_BY_NAME[name])
        if name == WATERMARK.name:
            return self.watermarks.read()
        return self.table(TABLES_BY_NAME[name]).read()

    def row_count(self, spec: TableSpec) -> int:
        """Return a data table's row count from its load metadata, without scanning it."""
        return self.table(spec).note().get("rows", 0)

    def published_until(self, spec: TableSpec) -> datetime | None:
        """Return the latest delivery time published to a data table. An interrupted run leaves it ahead of the watermark."""
        loaded_at = self.table(spec).note().get("loaded_at")
        return datetime.fromisoformat(loaded_at) if loaded_at else None

    def first_copies(self, spec: TableSpec) -> DataFrame:
        """Return the earliest stored copy of each row in a silver or gold table, using only a scan.

        Only immutable columns are guaranteed to be current. Rows not in the oldest segment are read from the segment
        of the batch that inserted them.
        """
        table = self.table(spec)
        segments = table.segments()
        if not spec.key or len(segments) < 2:
            return table.scan()
        is_insert = f"_updated_at IS NULL AND _batch_id = {SEGMENT_NUMBER}"
        return table.scan().filter(
            f"{SEGMENT_COLUMN} = {literal(segments[0].name)} OR ({is_insert})"
        )
