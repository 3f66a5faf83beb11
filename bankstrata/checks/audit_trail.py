"""Control table checks for referential integrity, accepted values and row count reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankstrata.checks.reports import sum_violations
from bankstrata.functions.sql import literal, named_columns, is_in
from bankstrata.jobs.replay import replay
from bankstrata.operators.frames import union_all
from bankstrata.operators.quality import CHECK_STATUSES, SEVERITY_LEVELS
from bankstrata.plans.load import LAYERS
from bankstrata.plans.reconcile import INTERNAL
from bankstrata.plans.runner import ALL_LOADS
from bankstrata.plans.warehouse import Warehouse
from bankstrata.storage.audit import (
    BATCH_LOG,
    DQ_LOG,
    ERROR_LOG,
    FAILED,
    LOGS,
    STATUSES,
    STEP_LOG,
    SUCCESS,
)
from bankstrata.storage.watermarks import WATERMARK


def count_log_violations(warehouse: Warehouse) -> DataFrame:
    """Count `violations` per control table and constraint. Counts are 0 unless entries were lost or altered."""
    batches, steps, errors, dq_results = map(warehouse.audit.read, LOGS)
    steps_with_errors = steps.join(
        errors.select("step_id", "rejected_at"), "step_id", "left"
    )
    watermarks = warehouse.watermarks.read().selectExpr("last_batch_id AS batch_id")
    known_batches = batches.selectExpr("batch_id", "true AS has_batch")
    known_steps = steps.selectExpr("step_id", "true AS has_step")
    child_row_counts = union_all(
        [
            steps.filter(f"step_status = '{SUCCESS}'").selectExpr(
                "batch_id", "rows_extracted AS part"
            ),
            batches.filter(f"source_system <> '{INTERNAL}'").selectExpr(
                "parent_batch_id AS batch_id", "total_rows_processed AS part"
            ),
        ]
    )
    expected_totals = child_row_counts.groupBy("batch_id").agg(
        *named_columns(parts="sum(part)")
    )

    def count_violations(
        table_name: str, df: DataFrame, **constraints: str
    ) -> DataFrame:
        violations = df.select(
            *named_columns(
                **{name: f"if({expr}, 0, 1)" for name, expr in constraints.items()}
            )
        )
        return sum_violations(violations).selectExpr(
            f"{literal(table_name)} AS table_name", "*"
        )

    return union_all(
        [
            count_violations(
                BATCH_LOG.name,
                batches.join(expected_totals, "batch_id", "left"),
                known_status=is_in("load_status", STATUSES),
                rows_add_up=f"load_status <> '{SUCCESS}' OR total_rows_processed = coalesce(parts, 0)",
            ),
            count_violations(
                STEP_LOG.name,
                steps_with_errors.join(known_batches, "batch_id", "left"),
                known_status=is_in("step_status", STATUSES),
                known_layer=is_in("layer", LAYERS),
                batch_exists="has_batch",
                failure_is_explained=f"step_status <> '{FAILED}' OR rejected_at IS NOT NULL",
            ),
            count_violations(
                ERROR_LOG.name,
                errors.join(known_steps, "step_id", "left"),
                step_exists="has_step",
            ),
            count_violations(
                DQ_LOG.name,
                dq_results.join(known_steps, "step_id", "left"),
                known_status=is_in("dq_status", CHECK_STATUSES),
                known_severity=f"severity IS NULL OR {is_in('severity', SEVERITY_LEVELS)}",
                step_exists="has_step",
            ),
            count_violations(
                WATERMARK.name,
                watermarks.join(known_batches, "batch_id", "left"),
                batch_exists="batch_id IS NULL OR has_batch",
            ),
        ]
    )


def logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries and count log entries with orphaned references, unknown values or mismatched row counts."""
    return count_log_violations(replay(spark, data_dir, ALL_LOADS))
