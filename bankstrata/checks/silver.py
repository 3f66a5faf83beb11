"""Post-load data quality checks for the silver layer."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from bankstrata.checks import conditions
from bankstrata.checks.reports import run_check_per_source
from bankstrata.checks.values import find_primary_account_violations
from bankstrata.functions.sql import literal, named_columns
from bankstrata.functions.text import is_blank, is_missing, is_padded
from bankstrata.jobs.replay import replay
from bankstrata.model.codes import NOT_AVAILABLE
from bankstrata.model.columns import get_business_columns, get_columns_of_type
from bankstrata.model.reporting import REPORT_TIME
from bankstrata.model.sources import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    EMPLOYEES,
    LOANS,
    SOURCES_BY_NAME,
    TRANSACTIONS,
    Source,
)
from bankstrata.model.tables import SILVER_TABLES
from bankstrata.operators.frames import explode_variants_where, union_all
from bankstrata.operators.joins import with_match_flag
from bankstrata.plans.quality_rules import IS_GRANTED, TIME_MISMATCH
from bankstrata.plans.runner import resolve_required_loads
from bankstrata.plans.warehouse import Warehouse

# Columns that must hold a value. Any other text column may be null, but not blank.
REQUIRED_COLUMNS = {
    CUSTOMERS: ("first_name", "last_name", "email", "phone_number", "address_line_1"),
    EMPLOYEES: ("first_name", "last_name", "email", "phone_number"),
    BRANCHES: (
        "branch_name",
        "address_line_1",
        "city",
        "zip_code",
        "phone_number",
        "email",
    ),
    TRANSACTIONS: ("reference_number", "description"),
}


class RowCheck(NamedTuple):
    """A row-level check on `column` that reports a finding called `name` wherever the `fault` predicate is true."""

    name: str
    column: str
    fault: str


def silver_findings(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Return one row per finding: `table_name`, `business_id`, `check_name`, `column_name` and `value_text`.

    All row-level and foreign key checks for a table are evaluated in a single pass.
    """

    def check_table(source: Source) -> DataFrame:
        table = warehouse.table(SILVER_TABLES[source])
        flagged_df = df = table.read()
        for column, parent_name in source.parents.items():
            parent = SOURCES_BY_NAME[parent_name]
            parent_keys_df = (
                warehouse.first_copies(SILVER_TABLES[parent])
                .selectExpr(f"{parent.key} AS {column}")
                .distinct()
            )
            flagged_df = with_match_flag(
                flagged_df,
                parent_keys_df,
                column,
                f"_has_{column}",
                profile=table.scan(),
            )
        variants = (
            (check.fault, _finding_exprs(literal(check.name), check.column))
            for check in build_row_checks(source, now)
        )
        row_findings_df = explode_variants_where(
            flagged_df, [f"{source.key} AS business_id"], variants
        )
        return union_all([row_findings_df, *_run_group_checks(source, df)])

    return run_check_per_source(check_table)


def suite(spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME) -> DataFrame:
    """Load all deliveries and report the key, text, date and business rule violations remaining in silver."""
    return silver_findings(
        replay(spark, data_dir, resolve_required_loads(SILVER_TABLES.values())), now
    )


def build_row_checks(source: Source, now: datetime) -> Iterator[RowCheck]:
    """Yield a source's row-level checks. `_has_<column>` indicates whether a foreign key has a parent row."""
    key_issues = conditions.key_issue_exprs(source)
    required_columns = REQUIRED_COLUMNS.get(source, ())
    text_columns = [
        column
        for column in get_columns_of_type(
            get_business_columns(SILVER_TABLES[source].columns), "string"
        )
        if column not in key_issues
    ]

    yield RowCheck("null_key", source.key, f"{source.key} IS NULL")
    for column, issue_expr in key_issues.items():
        yield RowCheck("malformed_key", column, f"{issue_expr} IS NOT NULL")
    for column in source.parents:
        yield RowCheck(
            "orphan_key", column, f"{column} IS NOT NULL AND NOT _has_{column}"
        )
    for column in required_columns:
        yield RowCheck("missing_value", column, is_missing(f"CAST({column} AS string)"))
    for column in text_columns:
        yield RowCheck("untrimmed_text", column, is_padded(column))
        if column not in required_columns:
            yield RowCheck("blank_text", column, is_blank(column))
    if "email" in source.columns:
        yield RowCheck(
            "malformed_email",
            "email",
            f"email IS NOT NULL AND {conditions.EMAIL_ISSUE} IS NOT NULL",
        )
    for (column, upper_bound), violation_expr in conditions.chronology_violation_exprs(
        source, now
    ).items():
        yield RowCheck(f"after_{upper_bound}", column, violation_expr)
    for (rule, column), violation_expr in conditions.range_violation_exprs(
        source, now
    ).items():
        yield RowCheck(rule, column, violation_expr)
    yield from _build_business_checks(now).get(source, ())


def _build_business_checks(now: datetime) -> dict[Source, list[RowCheck]]:
    flag_issue_expr = conditions.active_flag_issue_expr(literal(now))
    return {
        CUSTOMERS: [
            RowCheck(
                "placeholder_value",
                "phone_number",
                f"phone_number = {literal(NOT_AVAILABLE)}",
            ),
            RowCheck(
                "missing_value",
                "customer_since",
                "customer_since IS NULL AND onboard_date IS NOT NULL",
            ),
        ],
        EMPLOYEES: [
            RowCheck("active_flag", "is_active", f"{flag_issue_expr} IS NOT NULL")
        ],
        ACCOUNTS: [
            RowCheck(
                "balance_identity", "available_balance", conditions.BALANCE_IS_INVALID
            )
        ],
        TRANSACTIONS: [
            RowCheck("time_mismatch", "transaction_date_time", TIME_MISMATCH)
        ],
        LOANS: [
            *(
                RowCheck(rule, "loan_status", violation_expr)
                for rule, violation_expr in conditions.LOAN_LIFECYCLE_CHECKS.items()
            ),
            RowCheck(
                "loan_payment",
                "monthly_payment",
                f"{IS_GRANTED} AND {conditions.PAYMENT_ISSUE} IS NOT NULL",
            ),
        ],
    }


def _run_group_checks(source: Source, df: DataFrame) -> Iterator[DataFrame]:
    duplicates_df = df.groupBy(source.key).count().filter("count > 1")
    yield duplicates_df.select(
        *named_columns(
            business_id=source.key,
            **_finding_exprs("'duplicate_key'", source.key, "count"),
        )
    )
    if source is ACCOUNTS:
        check_name_expr = (
            "if(problem = 'none', 'no_primary_account', 'several_primary_accounts')"
        )
        select_columns = named_columns(
            business_id="customer_id",
            **_finding_exprs(check_name_expr, "is_primary", "primary_accounts"),
        )
        yield find_primary_account_violations(df).select(*select_columns)


def _finding_exprs(
    check_name_expr: str, column: str, value_expr: str | None = None
) -> dict[str, str]:
    return {
        "check_name": check_name_expr,
        "column_name": literal(column),
        "value_text": f"CAST({value_expr or column} AS string)",
    }
