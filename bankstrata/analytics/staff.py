"""Reports on employees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.sql import first_matching_label, named_columns
from bankstrata.model.sources import EMPLOYEES
from bankstrata.operators.hierarchy import resolve_hierarchy
from bankstrata.sources.archive import Archive


def reporting_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each employee's management chain and count their direct and total reports.

    `chain_status` is 'top' if the chain reaches a root, 'missing_manager' if it references an unknown manager,
    or 'cycle' if it contains a circular reference.
    """
    employees = (
        Archive(spark, data_dir)
        .latest(EMPLOYEES)
        .selectExpr("employee_id AS node", "manager_id AS parent")
    )
    return resolve_hierarchy(employees).select(
        *named_columns(
            employee_id="node",
            chain_status=first_matching_label(
                {"top": "is_rooted", "missing_manager": "NOT is_rooted"}, "cycle"
            ),
            top_employee_id="top",
            chain_depth="CAST(depth AS int)",
            direct_reports="children",
            total_reports="descendants",
        )
    )
