"""Warehouse status report, built from storage only."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bankstrata.functions.sql import literal, named_columns
from bankstrata.model.columns import TableSpec
from bankstrata.model.tables import DATA_TABLES, business_id, is_versioned
from bankstrata.operators.frames import union_all
from bankstrata.plans.warehouse import Warehouse
from bankstrata.storage.audit import ERROR_LOG, STEP_LOG


def get_table_status(warehouse: Warehouse) -> DataFrame:
    """Return one row per data table with its watermark, row counts and latest step status.

    `active_rows` is null for unversioned tables, and `last_status` is null for tables with no logged steps.
    """
    versioned_tables = ", ".join(
        literal(spec.name) for spec in DATA_TABLES if is_versioned(spec)
    )
    return (
        warehouse.watermarks.read()
        .join(_count_table_rows(warehouse), "target_object", "left")
        .join(_get_latest_steps(warehouse), "target_object", "left")
        .selectExpr(
            "target_object",
            "last_loaded",
            "coalesce(rows_stored, 0) AS rows_stored",
            "coalesce(distinct_ids, 0) AS distinct_ids",
            f"if(target_object IN ({versioned_tables}), coalesce(active_rows, 0), NULL) AS active_rows",
            "last_status",
            "error_code",
        )
    )


def _count_table_rows(warehouse: Warehouse) -> DataFrame:
    def select_business_ids(spec: TableSpec) -> DataFrame:
        is_active = "_is_active" if is_versioned(spec) else "false"
        columns = named_columns(
            target_object=literal(spec.name), id=business_id(spec), is_active=is_active
        )
        return warehouse.table(spec).read().select(*columns)

    aggregations = named_columns(
        rows_stored="count(*)",
        distinct_ids="count(DISTINCT id)",
        active_rows="count_if(is_active)",
    )
    return (
        union_all(map(select_business_ids, DATA_TABLES))
        .groupBy("target_object")
        .agg(*aggregations)
    )


def _get_latest_steps(warehouse: Warehouse) -> DataFrame:
    errors_df = warehouse.audit.read(ERROR_LOG).select("step_id", "error_code")
    steps_df = warehouse.audit.read(STEP_LOG).join(errors_df, "step_id", "left")
    aggregations = named_columns(
        last_status="max_by(step_status, step_id)",
        error_code="max_by(error_code, step_id)",
    )
    return steps_df.groupBy("target_object").agg(*aggregations)
