"""Date, amount and status checks on the latest source record for each key."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bankstrata.checks import conditions
from bankstrata.checks.reports import run_check_per_source
from bankstrata.functions.sql import literal, named_columns
from bankstrata.model.columns import MONEY_TOTAL
from bankstrata.model.reporting import REPORT_TIME
from bankstrata.model.sources import ACCOUNTS, CUSTOMERS, EMPLOYEES, LOANS, Source
from bankstrata.operators.frames import explode_variants_where
from bankstrata.operators.newest import newest_per_key
from bankstrata.plans.quality_rules import BALANCE_GAP, EXPECTED_PAYMENT, IS_GRANTED
from bankstrata.sources.archive import Archive


def chronology(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Find dates that are later than `now` or out of chronological order."""
    archive = Archive(spark, data_dir)

    def find_chronology_violations(source: Source) -> DataFrame:
        checks = (
            (
                violation_expr,
                {"column_name": literal(column), "later_than": literal(upper_bound)},
            )
            for (
                column,
                upper_bound,
            ), violation_expr in conditions.chronology_violation_exprs(
                source, now
            ).items()
        )
        return explode_variants_where(
            archive.latest(source), [f"{source.key} AS business_id"], checks
        )

    return run_check_per_source(find_chronology_violations)


def value_ranges(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Find credit scores, relationship years, interest rates and loan terms outside their allowed ranges."""
    archive = Archive(spark, data_dir)

    def find_range_violations(source: Source) -> DataFrame:
        checks = (
            (
                violation_expr,
                {
                    "rule_name": literal(rule),
                    "bad_value": f"CAST({column} AS decimal(18,4))",
                },
            )
            for (rule, column), violation_expr in conditions.range_violation_exprs(
                source, now
            ).items()
        )
        return explode_variants_where(
            archive.latest(source), [f"{source.key} AS business_id"], checks
        )

    return run_check_per_source(find_range_violations, (CUSTOMERS, ACCOUNTS, LOANS))


def balance_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose balances are null, negative where not allowed, or violate available = current + overdraft."""
    invalid_df = (
        Archive(spark, data_dir).latest(ACCOUNTS).filter(conditions.BALANCE_IS_INVALID)
    )
    return invalid_df.selectExpr(
        "account_id",
        "current_balance",
        "available_balance",
        "overdraft_limit",
        f"CAST({BALANCE_GAP} AS {MONEY_TOTAL}) AS balance_gap",
        f"{conditions.BALANCE_HAS_NULL} AS has_null",
        f"{conditions.BALANCE_HAS_NEGATIVE} AS has_negative",
    )


def find_primary_account_violations(accounts_df: DataFrame) -> DataFrame:
    """Find account holders without exactly one primary account. Expects one row per account."""
    return (
        accounts_df.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            *named_columns(
                total_accounts="count(*)", primary_accounts="count_if(is_primary)"
            )
        )
        .filter("primary_accounts <> 1")
        .selectExpr("*", "if(primary_accounts = 0, 'none', 'multiple') AS problem")
    )


def primary_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account holders with no primary account or more than one."""
    return find_primary_account_violations(Archive(spark, data_dir).latest(ACCOUNTS))


def employee_active_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees in each snapshot whose active flag conflicts with their termination date as of extraction."""
    snapshots_df = (
        Archive(spark, data_dir).history(EMPLOYEES).filter("employee_id IS NOT NULL")
    )
    issue_expr = conditions.active_flag_issue_expr("extracted_at")
    return (
        newest_per_key(snapshots_df, ["extracted_at", "employee_id"], ["record_no"])
        .selectExpr(
            "extracted_at",
            "employee_id",
            "is_active",
            "termination_date",
            f"{issue_expr} AS problem",
        )
        .filter("problem IS NOT NULL")
    )


def loan_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans whose amounts, terms or overdue days conflict with their status, with one row per violated rule."""
    checks = (
        (violation_expr, {"rule_name": literal(rule), "loan_status": "loan_status"})
        for rule, violation_expr in conditions.LOAN_LIFECYCLE_CHECKS.items()
    )
    return explode_variants_where(
        Archive(spark, data_dir).latest(LOANS), ["loan_id"], checks
    )


def loan_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find granted loans whose monthly payment is missing, negative, or well above the expected annuity payment."""
    granted_df = Archive(spark, data_dir).latest(LOANS).filter(IS_GRANTED)
    check_columns = named_columns(
        expected_payment=EXPECTED_PAYMENT, problem=conditions.PAYMENT_ISSUE
    )
    return granted_df.select(
        "loan_id", "loan_status", "monthly_payment", *check_columns
    ).filter("problem IS NOT NULL")
