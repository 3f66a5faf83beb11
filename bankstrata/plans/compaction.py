"""Compact the segments of a warehouse's tables and refresh its views to read the result. The data is unchanged."""

from __future__ import annotations

from collections.abc import Iterable

from bankstrata.model.columns import TableSpec
from bankstrata.model.tables import TABLES_BY_NAME
from bankstrata.plans.views import refresh_views
from bankstrata.plans.warehouse import Warehouse
from bankstrata.session import run_concurrently
from bankstrata.storage.table import Table


def compact(warehouse: Warehouse) -> None:
    """Compact every updatable table into a single segment."""
    run_concurrently(
        warehouse.spark, Table.compact, map(warehouse.table, TABLES_BY_NAME.values())
    )
    refresh_views(warehouse)


def tidy(warehouse: Warehouse, tables: Iterable[TableSpec]) -> None:
    """Compact any of the given tables that have become slow to read; see `Table.tidy`."""
    if any(run_concurrently(warehouse.spark, Table.tidy, map(warehouse.table, tables))):
        refresh_views(warehouse)
