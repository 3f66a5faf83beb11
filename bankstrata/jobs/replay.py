"""Rebuild warehouse tables by replaying archived deliveries in order, reproducing the nightly runs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from bankstrata.model.sources import Source
from bankstrata.plans.load import Load
from bankstrata.plans.runner import backfill, run_loads, get_load_sources
from bankstrata.plans.warehouse import Warehouse
from bankstrata.session import get_checkpoint_folder, new_scratch_path
from bankstrata.sources.archive import Archive
from bankstrata.sources.csv_extracts import CsvExtracts
from bankstrata.storage.files import FileSystem


def replay(spark: SparkSession, data_dir: str, loads: Sequence[Load]) -> Warehouse:
    """Backfill the silver and gold tables in `loads` into a new warehouse in the checkpoint folder."""
    warehouse = _create_scratch_warehouse(spark, loads)
    backfill(warehouse, Archive(spark, data_dir), loads)
    return warehouse


def replay_from_csv(
    spark: SparkSession, data_dir: str, loads: Sequence[Load]
) -> Warehouse:
    """Like `replay`, but export every delivery to CSV and ingest it through the bronze layer."""
    archive = Archive(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark, loads)
    with csv_deliveries(archive, get_load_sources(loads)) as extracts_dir:
        for delivered_at in archive.deliveries(*get_load_sources(loads)):
            run_loads(warehouse, loads, delivered_at, CsvExtracts(spark, extracts_dir))
    return warehouse


@contextmanager
def csv_deliveries(archive: Archive, sources: Sequence[Source]) -> Iterator[str]:
    """Export archived deliveries as CSV to a temporary folder and yield its path. The folder is deleted on exit."""
    checkpoint_dir = get_checkpoint_folder(archive.spark)
    with FileSystem(archive.spark, checkpoint_dir).new_folder(
        checkpoint_dir
    ) as temp_dir:
        CsvExtracts(archive.spark, temp_dir.path).export(archive, sources)
        yield temp_dir.path


def _create_scratch_warehouse(spark: SparkSession, loads: Sequence[Load]) -> Warehouse:
    return Warehouse(
        spark,
        new_scratch_path(spark, "warehouse"),
        tables={load.target for load in loads},
    )
