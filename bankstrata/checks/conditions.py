"""SQL conditions for data quality violations, shared by the raw delivery and silver layer checks."""

from __future__ import annotations

from datetime import datetime

from bankstrata.functions.sql import any_of, first_matching_label, literal, is_in
from bankstrata.functions.text import (
    has_email_shape,
    is_blank,
    is_missing,
    is_padded,
    is_short_email,
    lacks_prefix,
)
from bankstrata.model import codes
from bankstrata.model.sources import ACCOUNTS, CUSTOMERS, LOANS, SOURCES_BY_NAME, Source
from bankstrata.plans import quality_rules

# Columns that must not be in the future, and column pairs that must be in chronological order.
PAST_EVENT_COLUMNS = (
    "created_at",
    "updated_at",
    "date_of_birth",
    "onboard_date",
    "open_date",
    "opened_date",
    "hire_date",
    "transaction_date",
    "transaction_date_time",
    "application_date",
    "decision_date",
    "disbursement_date",
)
EVENT_ORDER = (
    ("created_at", "updated_at"),
    ("open_date", "close_date"),
    ("hire_date", "termination_date"),
    ("application_date", "decision_date"),
    ("application_date", "disbursement_date"),
    ("decision_date", "disbursement_date"),
)

EMAIL_ISSUE = first_matching_label(
    {
        "missing": is_missing("email"),
        "too_short": is_short_email("email"),
        "bad_shape": f"NOT {has_email_shape('email')}",
    }
)

BALANCE_HAS_NULL = (
    "(current_balance IS NULL OR available_balance IS NULL OR overdraft_limit IS NULL)"
)
BALANCE_HAS_NEGATIVE = "coalesce(least(available_balance, overdraft_limit) < 0, false)"
BALANCE_IS_INVALID = any_of(
    [BALANCE_HAS_NULL, BALANCE_HAS_NEGATIVE, f"{quality_rules.BALANCE_GAP} <> 0"]
)

# Applies to granted loans. A payment below the annuity amount is not a violation.
PAYMENT_ISSUE = first_matching_label(
    {
        "missing": "monthly_payment IS NULL",
        "negative": "monthly_payment < 0",
        "too_high": quality_rules.OVERCHARGED,
    }
)


def _when_loan_status(statuses: tuple[str, ...], condition: str) -> str:
    return f"{is_in('loan_status', statuses)} AND {condition}"


LOAN_LIFECYCLE_CHECKS = {
    "amount_order": any_of(
        [
            "disbursed_amount > approved_amount",
            "greatest(approved_amount, disbursed_amount) > requested_amount",
            "least(approved_amount, disbursed_amount) < 0",
        ]
    ),
    "early_amount": _when_loan_status(
        codes.NOT_GRANTED_STATUSES,
        "coalesce(approved_amount, disbursed_amount) IS NOT NULL",
    ),
    "early_terms": _when_loan_status(
        codes.NOT_GRANTED_STATUSES,
        "coalesce(interest_rate, term_months, monthly_payment) IS NOT NULL",
    ),
    "missing_approved": _when_loan_status(
        codes.GRANTED_STATUSES, "approved_amount IS NULL"
    ),
    "missing_disbursed": _when_loan_status(
        codes.DISBURSED_STATUSES, "disbursed_amount IS NULL"
    ),
    "missing_balance": _when_loan_status(
        codes.OUTSTANDING_STATUSES, "outstanding_balance IS NULL"
    ),
    "closed_balance": _when_loan_status(("Closed",), "outstanding_balance <> 0"),
    "delinquency": any_of(
        [
            _when_loan_status(codes.NEVER_OVERDUE_STATUSES, "days_delinquent <> 0"),
            _when_loan_status(("In Arrears",), "days_delinquent = 0"),
            _when_loan_status(
                ("Defaulted",), f"days_delinquent < {codes.DAYS_TO_DEFAULT}"
            ),
        ]
    ),
}


def key_issue_exprs(source: Source) -> dict[str, str]:
    """Map the business key and each foreign key to a SQL expression yielding 'blank', 'prefix', 'untrimmed' or null."""
    key_sources = {
        source.key: source,
        **{column: SOURCES_BY_NAME[name] for column, name in source.parents.items()},
    }
    return {
        column: first_matching_label(
            {
                "blank": is_blank(column),
                "prefix": lacks_prefix(f"trim({column})", key_source.key_prefix),
                "untrimmed": is_padded(column),
            }
        )
        for column, key_source in key_sources.items()
    }


def chronology_violation_exprs(
    source: Source, now: datetime
) -> dict[tuple[str, str], str]:
    """Return conditions for future and out-of-order dates, keyed by (column, upper bound column or 'now')."""
    in_future = {
        (column, "now"): f"{column} > {literal(now)}"
        for column in PAST_EVENT_COLUMNS
        if column in source.columns
    }
    out_of_order = {
        pair: " > ".join(pair)
        for pair in EVENT_ORDER
        if source.columns.keys() >= set(pair)
    }
    return {**in_future, **out_of_order}


def range_violation_exprs(source: Source, now: datetime) -> dict[tuple[str, str], str]:
    """Return conditions for range violations, keyed by (rule name, checked column)."""
    return {
        CUSTOMERS: {
            ("credit_score_range", "credit_score"): quality_rules.SCORE_OUT_OF_RANGE,
            ("customer_since_future", "customer_since"): f"customer_since > {now.year}",
            (
                "customer_since_mismatch",
                "customer_since",
            ): quality_rules.CUSTOMER_SINCE_MISMATCH,
        },
        ACCOUNTS: {
            (
                "interest_rate_range",
                "interest_rate",
            ): quality_rules.ACCOUNT_RATE_OUT_OF_RANGE,
            (
                "checking_interest",
                "interest_rate",
            ): quality_rules.CHECKING_BEARS_INTEREST,
        },
        LOANS: {
            (
                "interest_rate_range",
                "interest_rate",
            ): f"interest_rate NOT BETWEEN 0 AND {codes.MAX_LOAN_RATE}",
            ("negative_term", "term_months"): "term_months < 0",
        },
    }.get(source, {})


def active_flag_issue_expr(now_sql: str) -> str:
    """Return SQL that labels a conflict between an employee's active flag and termination date as of `now_sql`.

    The expression is null if there is no conflict.
    """
    return first_matching_label(
        {
            "active_after_end": f"is_active AND termination_date < {now_sql}",
            "inactive_before_end": f"NOT is_active AND termination_date > {now_sql}",
            "inactive_without_end": "NOT is_active AND termination_date IS NULL",
        }
    )
