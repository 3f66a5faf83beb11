"""Load every delivery into silver, and return the data quality results from before any rows were quarantined."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.sql import named_columns, is_in, map_values
from bankstrata.jobs.replay import replay
from bankstrata.model.sources import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    EMPLOYEES,
    LOANS,
    SOURCES,
    TRANSACTIONS,
    Source,
)
from bankstrata.model.tables import SILVER_TABLES
from bankstrata.operators.quality import CRITICAL, INFO, WARNING
from bankstrata.plans.quality_rules import GATE_ERROR_CODES
from bankstrata.plans.runner import resolve_required_loads
from bankstrata.storage.audit import DQ_LOG


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the key, date, country and credit score checks for each customer load."""
    return _build_dq_scorecard(spark, data_dir, CUSTOMERS)


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the key, branch and hire date checks for each employee snapshot."""
    return _build_dq_scorecard(spark, data_dir, EMPLOYEES)


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the key, date, currency, balance and rate checks for each account load."""
    return _build_dq_scorecard(spark, data_dir, ACCOUNTS)


def branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the key, duplicate, manager, date and country checks for each branch snapshot."""
    return _build_dq_scorecard(spark, data_dir, BRANCHES)


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the key, counterparty, currency and timestamp checks for each transaction load."""
    return _build_dq_scorecard(spark, data_dir, TRANSACTIONS)


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the key, amount, payment and date checks for each loan load."""
    return _build_dq_scorecard(spark, data_dir, LOANS)


def gate_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed check counts by severity and the quality gate result for each source and load."""
    error_code_expr = map_values(
        "table_name", {source.name: code for source, code in GATE_ERROR_CODES.items()}
    )
    failure_counts = {
        f"{severity.lower()}_checks": f"count_if(severity = '{severity}')"
        for severity in (CRITICAL, WARNING, INFO)
    }
    return (
        _get_first_attempt_scores(spark, data_dir, SOURCES)
        .groupBy(
            *named_columns(table_name="substring_index(target_object, '.', -1)"),
            "checked_at",
        )
        .agg(*named_columns(checks_run="count(*)", **failure_counts))
        .selectExpr("*", "critical_checks = 0 AS passed")
        .selectExpr("*", f"if(passed, NULL, {error_code_expr}) AS error_code")
    )


def _build_dq_scorecard(
    spark: SparkSession, data_dir: str, source: Source
) -> DataFrame:
    scores_df = _get_first_attempt_scores(spark, data_dir, [source])
    return scores_df.select(
        "checked_at",
        "check_name",
        "severity",
        "records_checked",
        "records_failed",
        "dq_status",
    )


def _get_first_attempt_scores(
    spark: SparkSession, data_dir: str, sources: Sequence[Source]
) -> DataFrame:
    specs = [SILVER_TABLES[source] for source in sources]
    target_filter = is_in("target_object", (spec.name for spec in specs))
    return (
        replay(spark, data_dir, resolve_required_loads(specs))
        .audit.read(DQ_LOG)
        .filter(f"attempt = 1 AND {target_filter}")
    )
