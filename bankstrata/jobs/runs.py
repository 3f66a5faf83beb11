"""Run individual layers or the full pipeline for every delivery, and report from the audit logs."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from bankstrata.jobs.replay import csv_deliveries, replay, replay_from_csv
from bankstrata.model.sources import SOURCES
from bankstrata.model.tables import DATA_TABLES, DIM_CUSTOMERS, FACT_TRANSACTIONS
from bankstrata.operators.quality import QualityGateError
from bankstrata.plans.bronze import BRONZE_LOADS
from bankstrata.plans.load import BRONZE_LAYER, GOLD_LAYER, SILVER_LAYER
from bankstrata.plans.outages import SimulatedOutage, OutageInjector
from bankstrata.plans.reconcile import INTERNAL
from bankstrata.plans.runner import ALL_LOADS, PREPARED, PUBLISHED, load_warehouse
from bankstrata.plans.silver import SILVER_LOADS
from bankstrata.plans.status import get_table_status
from bankstrata.plans.warehouse import Warehouse
from bankstrata.session import new_scratch_path
from bankstrata.sources.archive import Archive
from bankstrata.storage.audit import BATCH_LOG, STEP_LOG, SUCCESS


def bronze_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all six sources from CSV and return the step log."""
    warehouse = replay_from_csv(spark, data_dir, BRONZE_LOADS)
    return _build_step_report(
        warehouse,
        BRONZE_LAYER,
        "load_type",
        "step_status",
        "rows_extracted",
        "rows_inserted",
    )


def silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the step log of the six silver loads. If a load failed the quality gate, its retry is reported."""
    warehouse = replay(spark, data_dir, [*BRONZE_LOADS, *SILVER_LOADS])
    return _build_step_report(
        warehouse,
        SILVER_LAYER,
        "step_status",
        "rows_extracted",
        "rows_inserted",
        "rows_updated",
    )


def gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the step log of the four dimension loads and two fact loads."""
    count_columns = ("rows_extracted", "rows_inserted", "rows_updated", "rows_expired")
    return _build_step_report(
        replay(spark, data_dir, ALL_LOADS), GOLD_LAYER, "step_status", *count_columns
    )


def whole_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivery from CSV extracts into the star schema and return the batch log."""
    archive = Archive(spark, data_dir)
    warehouse_dir = new_scratch_path(spark, "warehouse")
    with csv_deliveries(archive, SOURCES) as extracts_dir:
        for delivered_at in archive.deliveries(*SOURCES):
            load_warehouse(spark, extracts_dir, warehouse_dir, delivered_at)
    batches_df = Warehouse(spark, warehouse_dir).audit.read(BATCH_LOG)
    return batches_df.select(
        "run_at",
        "layer",
        "source_system",
        "batch_id",
        "load_status",
        "total_rows_processed",
        "load_duration_seconds",
    )


def catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only at the first and last delivery and return the step log. The second run catches up on missed deliveries."""
    archive = Archive(spark, data_dir)
    warehouse_dir = new_scratch_path(spark, "warehouse")
    with csv_deliveries(archive, SOURCES) as extracts_dir:
        deliveries = archive.deliveries(*SOURCES)
        for run_at in sorted({*deliveries[:1], *deliveries[-1:]}):
            load_warehouse(spark, extracts_dir, warehouse_dir, run_at)
    steps_df = Warehouse(spark, warehouse_dir).audit.read(STEP_LOG)
    successful_loads_df = steps_df.filter(
        f"source_system <> '{INTERNAL}' AND step_status = '{SUCCESS}'"
    )
    count_columns = (name for name in STEP_LOG.columns if name.startswith("rows_"))
    return successful_loads_df.select(
        "run_at", "target_object", "delivery_at", *count_columns
    )


def strict_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load without quarantine, stop at the first critical data quality failure, and return each table's status."""
    archive = Archive(spark, data_dir)
    warehouse_dir = new_scratch_path(spark, "warehouse")
    with csv_deliveries(archive, SOURCES) as extracts_dir, suppress(QualityGateError):
        for delivered_at in archive.deliveries(*SOURCES):
            load_warehouse(
                spark, extracts_dir, warehouse_dir, delivered_at, strict=True
            )
    status_df = get_table_status(Warehouse(spark, warehouse_dir))
    return status_df.select(
        "target_object", "last_loaded", "rows_stored", "last_status", "error_code"
    )


def recovery_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject failures at the two riskiest points of a run, restart after each, and return each table's status.

    One failure occurs before the last customer versions are published, the other between publishing the last
    transactions and advancing their watermark. Each restart relies only on persisted state.
    """
    archive = Archive(spark, data_dir)
    warehouse_dir = new_scratch_path(spark, "warehouse")
    with csv_deliveries(archive, SOURCES) as extracts_dir:
        outage_injector = OutageInjector(
            (phase, spec, delivered_at)
            for phase, spec in (
                (PREPARED, DIM_CUSTOMERS),
                (PUBLISHED, FACT_TRANSACTIONS),
            )
            for delivered_at in archive.deliveries(DATA_TABLES[spec])[-1:]
        )
        pending_deliveries = archive.deliveries(*SOURCES)
        while pending_deliveries:
            with suppress(SimulatedOutage):
                load_warehouse(
                    spark,
                    extracts_dir,
                    warehouse_dir,
                    pending_deliveries[0],
                    listener=outage_injector,
                )
                pending_deliveries.pop(0)
    status_df = get_table_status(Warehouse(spark, warehouse_dir))
    return status_df.select(
        "target_object", "rows_stored", "distinct_ids", "active_rows", "last_loaded"
    )


def _build_step_report(warehouse: Warehouse, layer: str, *columns: str) -> DataFrame:
    steps_df = warehouse.audit.read(STEP_LOG)
    successful_loads_df = steps_df.filter(
        f"layer = '{layer}' AND source_system <> '{INTERNAL}' AND step_status = '{SUCCESS}'"
    )
    return successful_loads_df.select(
        "run_at",
        "target_object",
        *columns,
        "rows_rejected",
        "rows_stored",
        "load_duration_seconds",
    )
