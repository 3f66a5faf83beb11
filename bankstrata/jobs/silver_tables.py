"""Load every delivery of one source and its upstream dependencies, and return its silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankstrata.jobs.replay import replay
from bankstrata.model.sources import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    EMPLOYEES,
    LOANS,
    TRANSACTIONS,
    Source,
)
from bankstrata.model.tables import METADATA_COLUMNS, SILVER_TABLES
from bankstrata.plans.runner import resolve_required_loads


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with standardised contact details. A record with a later date overwrites the stored one."""
    return _load_silver_table(spark, data_dir, CUSTOMERS)


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every employee seen in any snapshot, with cleaned email addresses and active flags."""
    return _load_silver_table(spark, data_dir, EMPLOYEES)


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts of known customers, with cleaned statuses, balances and overdraft limits."""
    return _load_silver_table(spark, data_dir, ACCOUNTS)


def branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of every branch seen in any snapshot."""
    return _load_silver_table(spark, data_dir, BRANCHES)


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings on known accounts. The load is insert-only, so restatements are ignored."""
    return _load_silver_table(spark, data_dir, TRANSACTIONS)


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans with missing amounts derived from the annuity formula and terms consistent with their status."""
    return _load_silver_table(spark, data_dir, LOANS)


def _load_silver_table(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    spec = SILVER_TABLES[source]
    table = replay(spark, data_dir, resolve_required_loads([spec])).table(spec)
    return table.read().drop(*METADATA_COLUMNS)
