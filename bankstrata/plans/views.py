"""Analyst views over the star schema. They omit audit columns and expired versions, and flag soft-deleted rows."""

from __future__ import annotations

from bankstrata.functions.sql import literal
from bankstrata.model.columns import TableSpec, get_business_columns
from bankstrata.model.tables import (
    GOLD_TABLES,
    has_soft_deletes,
    is_versioned,
    get_short_name,
)
from bankstrata.operators.frames import create_empty_df
from bankstrata.plans.warehouse import TABLE_NAMES, Warehouse
from bankstrata.session import run_concurrently

VIEWS = {
    f"vw_{get_short_name(spec).partition('_')[2]}": spec
    for spec in GOLD_TABLES.values()
}


def publish_views(warehouse: Warehouse, database: str | None = None) -> None:
    """Create the six views in `database`, or as temporary views if it is omitted. Up-to-date views are skipped.

    Each view queries its table's folder, so it stores no data and reflects later loads without being republished.
    Its comment records the oldest segment it reads, which changes only on compaction.
    """
    if database and database not in _list_view_databases(warehouse):
        warehouse.store.files.write_records(
            f"{_get_registry_folder(warehouse)}/{database}", []
        )

    def publish_view(name: str) -> None:
        table = warehouse.table(VIEWS[name])
        view_name = f"{database}.{name}" if database else name
        if not table.segments():
            # Spark SQL infers the schema from the files, so write an empty segment if the table was never loaded.
            with warehouse.store.draft(
                create_empty_df(warehouse.spark, table.spec.columns)
            ) as draft:
                table.publish(0, draft.path)
        comment = f"{table.path} from segment {table.segments()[0].name}"
        if _get_view_comment(warehouse, view_name) != comment:
            view_type = "VIEW" if database else "TEMPORARY VIEW"
            query = _build_view_query(table.spec, f"({table.live_sql()})")
            warehouse.spark.sql(
                f"CREATE OR REPLACE {view_type} {view_name} COMMENT {literal(comment)} AS {query}"
            )

    run_concurrently(warehouse.spark, publish_view, VIEWS)


def refresh_views(warehouse: Warehouse) -> None:
    """Republish catalog and temporary views after compaction so that none reads superseded segments."""
    for database in filter(
        warehouse.spark.catalog.databaseExists, _list_view_databases(warehouse)
    ):
        publish_views(warehouse, database)
    if any(
        _get_view_comment(warehouse, name).startswith(f"{warehouse.store.root}/")
        for name in VIEWS
    ):
        publish_views(warehouse)


def register_tables(warehouse: Warehouse) -> None:
    """Register a snapshot of each table and view as a temporary view for ad hoc SQL, e.g. `etl.dq_log` as `etl_dq_log`."""
    for name in TABLE_NAMES:
        warehouse.read(name).createOrReplaceTempView(name.replace(".", "_"))
    for name, spec in VIEWS.items():
        warehouse.spark.sql(
            _build_view_query(spec, spec.name.replace(".", "_"))
        ).createOrReplaceTempView(name)


def _get_registry_folder(warehouse: Warehouse) -> str:
    """Return the folder holding an empty marker file for each database with views of this warehouse."""
    return f"{warehouse.store.root}/state/view_databases"


def _list_view_databases(warehouse: Warehouse) -> list[str]:
    return warehouse.store.files.names(_get_registry_folder(warehouse))


def _get_view_comment(warehouse: Warehouse, view_name: str) -> str:
    catalog = warehouse.spark.catalog
    return (
        (catalog.getTable(view_name).description or "")
        if catalog.tableExists(view_name)
        else ""
    )


def _build_view_query(spec: TableSpec, relation: str) -> str:
    columns = list(get_business_columns(spec.columns))
    if has_soft_deletes(spec):
        columns += [
            "_deleted_at IS NOT NULL AS is_deleted",
            "_deleted_at AS deleted_at",
        ]
    where_clause = "WHERE _is_active" if is_versioned(spec) else ""
    return f"SELECT {', '.join(columns)} FROM {relation} {where_clause}"
