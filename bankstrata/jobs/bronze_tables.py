"""Ingest every delivery of one source from CSV, and return its bronze table: raw rows with their lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankstrata.jobs.replay import replay_from_csv
from bankstrata.model.sources import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    EMPLOYEES,
    LOANS,
    TRANSACTIONS,
    Source,
)
from bankstrata.model.tables import BRONZE_TABLES
from bankstrata.plans.runner import resolve_required_loads


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load customer records changed since the previous delivery."""
    return _load_bronze_table(spark, data_dir, CUSTOMERS)


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest employee snapshot; each full load overwrites the previous one."""
    return _load_bronze_table(spark, data_dir, EMPLOYEES)


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load account records changed since the previous delivery."""
    return _load_bronze_table(spark, data_dir, ACCOUNTS)


def branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest branch snapshot; each full load overwrites the previous one."""
    return _load_bronze_table(spark, data_dir, BRANCHES)


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load postings recorded since the previous delivery."""
    return _load_bronze_table(spark, data_dir, TRANSACTIONS)


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load loan records changed since the previous delivery."""
    return _load_bronze_table(spark, data_dir, LOANS)


def _load_bronze_table(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    spec = BRONZE_TABLES[source]
    return (
        replay_from_csv(spark, data_dir, resolve_required_loads([spec]))
        .table(spec)
        .read()
    )
