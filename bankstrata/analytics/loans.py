"""Reports on the loan portfolio."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.dates import month_from_index, month_index, month_start
from bankstrata.functions.money import annuity_factor, monthly_rate, total
from bankstrata.functions.sql import first_matching_label, literal, named_columns, is_in
from bankstrata.functions.text import fill_not_available
from bankstrata.model import codes
from bankstrata.model.reporting import REPORT_DATE
from bankstrata.model.sources import CUSTOMERS, LOANS
from bankstrata.operators.joins import join_dimension
from bankstrata.operators.newest import newest_per_key
from bankstrata.sources.archive import Archive

MAX_TERM_MONTHS = 600

DELINQUENCY_BUCKETS = {
    "unknown": "days_delinquent IS NULL",
    "current": "days_delinquent <= 0",
    "1-29": "days_delinquent < 30",
    "30-59": "days_delinquent < 60",
    "60-89": "days_delinquent < 90",
    "90+": "days_delinquent >= 90",
}


def funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loan application funnel and median decision time per application month and loan type."""
    is_disbursed = is_in("loan_status", codes.DISBURSED_STATUSES)
    approved_count = f"count_if({is_in('loan_status', codes.GRANTED_STATUSES)})"
    rejected_count = "count_if(loan_status = 'Rejected')"
    # An exact median is cheap here: its aggregation buffer holds one count per distinct duration, not every loan.
    decision_days = "if(decision_date >= application_date, datediff(decision_date, application_date), NULL)"
    return (
        Archive(spark, data_dir)
        .latest(LOANS)
        .groupBy(
            *named_columns(month_start=month_start("application_date")), "loan_type"
        )
        .agg(
            *named_columns(
                applications="count(*)",
                rejected=rejected_count,
                approved=approved_count,
                disbursed=f"count_if({is_disbursed})",
                approval_rate=f"try_divide({approved_count}, {approved_count} + {rejected_count})",
                requested_total=total("requested_amount"),
                disbursed_total=total("disbursed_amount", where=is_disbursed),
                median_decision_days=f"median({decision_days})",
            )
        )
    )


def delinquency_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outstanding loans by delinquency bucket, loan type and borrower risk band.

    Rolled-up columns are null in subtotal rows.
    """
    archive = Archive(spark, data_dir)
    outstanding_loans = (
        archive.latest(LOANS)
        .filter(
            f"{is_in('loan_status', codes.OUTSTANDING_STATUSES)} AND outstanding_balance > 0"
        )
        .select(
            "customer_id",
            "loan_type",
            "days_delinquent",
            "outstanding_balance",
            "collateral_value",
        )
    )
    borrowers = archive.latest(CUSTOMERS).select("customer_id", "risk_band")
    aged_loans = join_dimension(
        outstanding_loans, borrowers, "customer_id", profile=archive.history(LOANS)
    ).select(
        "outstanding_balance",
        *named_columns(
            age_band=first_matching_label(DELINQUENCY_BUCKETS),
            loan_type=fill_not_available("loan_type"),
            risk_band=fill_not_available("risk_band"),
            unsecured="greatest(outstanding_balance - coalesce(collateral_value, 0), 0)",
        ),
    )
    groupings = (["loan_type", "risk_band"], ["loan_type"], ["risk_band"], [])
    grouped = aged_loans.groupingSets(
        [["age_band", *keys] for keys in groupings],
        "age_band",
        "loan_type",
        "risk_band",
    )
    totals = named_columns(
        outstanding_total=total("outstanding_balance"),
        unsecured_total=total("unsecured"),
    )
    return grouped.agg(*named_columns(loan_count="count(*)"), *totals)


def status_roll_rates(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DATE
) -> DataFrame:
    """Compute loan status transition rates between consecutive month ends, up to the report month.

    A loan's state is carried forward through months without updates. Loans with the same status interval are
    aggregated before the interval is exploded into months.
    """
    report_month = month_index(literal(report_day))
    changes = (
        Archive(spark, data_dir)
        .dated_changes(LOANS)
        .selectExpr("*", f"{month_index('updated_at')} AS month")
    )
    month_end_states = newest_per_key(
        changes.filter(f"month <= {report_month}"),
        ["loan_id", "month"],
        ["updated_at", "record_no"],
    ).selectExpr(
        "loan_id",
        "month",
        "outstanding_balance",
        f"{fill_not_available('loan_status')} AS from_status",
    )
    window = "OVER (PARTITION BY loan_id ORDER BY month)"
    status_intervals = (
        month_end_states.select(
            "*",
            *named_columns(
                next_month=f"lead(month) {window}", next=f"lead(from_status) {window}"
            ),
        )
        .filter(f"month < {report_month}")
        .groupBy("month", "from_status", "next_month", "next")
        .agg(*named_columns(loans="count(*)", balance="sum(outstanding_balance)"))
    )
    return (
        status_intervals.selectExpr(
            "*",
            f"explode(sequence(month + 1, coalesce(next_month, {report_month}))) AS step",
        )
        .groupBy(
            *named_columns(month_start=month_from_index("step")),
            "from_status",
            *named_columns(to_status="if(step = next_month, next, from_status)"),
        )
        .agg(*named_columns(loan_count="sum(loans)", from_balance=total("balance")))
        .selectExpr(
            "*",
            "loan_count / sum(loan_count) OVER (PARTITION BY month_start, from_status) AS roll_rate",
        )
    )


def cash_flow_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project principal and interest due per month and loan type, assuming loans in repayment amortize on schedule.

    An annuity schedule is linear in the principal, so loans with the same start month, rate and term are pooled
    before being exploded into instalments.
    """
    has_valid_terms = f"interest_rate BETWEEN 0 AND {codes.MAX_LOAN_RATE} AND term_months BETWEEN 1 AND {MAX_TERM_MONTHS}"
    is_disbursed = "disbursement_date IS NOT NULL AND disbursed_amount > 0"
    factor = f"coalesce({annuity_factor('interest_rate', 'term_months')}, term_months)"
    loan_pools = (
        Archive(spark, data_dir)
        .latest(LOANS)
        .filter(
            f"{is_in('loan_status', codes.REPAYING_STATUSES)} AND {is_disbursed} AND {has_valid_terms}"
        )
        .groupBy(
            "loan_type",
            "interest_rate",
            "term_months",
            *named_columns(start=month_index("disbursement_date")),
        )
        .agg(
            *named_columns(
                loans="count(*)", amount="CAST(sum(disbursed_amount) AS double)"
            )
        )
        .select(
            "*",
            *named_columns(
                payment=f"amount / {factor}",
                growth=f"1 + {monthly_rate('interest_rate')}",
            ),
        )
    )
    metrics = {
        "instalment_count": "sum(loans)",
        "principal_due": "sum(repaid)",
        "interest_due": "sum(payment - repaid)",
    }
    return (
        loan_pools.selectExpr("*", "explode(sequence(1, term_months)) AS instalment")
        .selectExpr(
            "*",
            "start + instalment AS month",
            "payment * pow(growth, instalment - term_months - 1) AS repaid",
        )
        .groupBy("month", "loan_type")
        .agg(*named_columns(**metrics))
        .selectExpr(
            f"{month_from_index('month')} AS month_start", "loan_type", *metrics
        )
    )
