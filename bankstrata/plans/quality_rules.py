"""The 46 data quality rules for silver loads, and the quality gate's error codes."""

from __future__ import annotations

from datetime import datetime

from bankstrata.functions.dates import timestamp_mismatches_parts
from bankstrata.functions.money import annuity_payment
from bankstrata.functions.sql import any_of, literal, is_in
from bankstrata.functions.text import is_missing, lacks_prefix
from bankstrata.model import codes
from bankstrata.model.sources import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    EMPLOYEES,
    LOANS,
    TRANSACTIONS,
    Source,
)
from bankstrata.operators.quality import CRITICAL, INFO, WARNING, Rule

GATE_ERROR_CODES = {
    ACCOUNTS: 50001,
    BRANCHES: 50002,
    TRANSACTIONS: 50003,
    CUSTOMERS: 50004,
    EMPLOYEES: 50005,
    LOANS: 50006,
}

# Flags a staged row whose key is duplicated by a later row in the same snapshot.
IS_DUPLICATE = "_is_repeat"

# Conditions shared with the post-load checks.
SCORE_OUT_OF_RANGE = (
    f"credit_score NOT BETWEEN {codes.MIN_CREDIT_SCORE} AND {codes.MAX_CREDIT_SCORE}"
)
CUSTOMER_SINCE_MISMATCH = "customer_since <> year(onboard_date)"
BALANCE_GAP = "(available_balance - current_balance - overdraft_limit)"
ACCOUNT_RATE_OUT_OF_RANGE = (
    f"coalesce(interest_rate NOT BETWEEN 0 AND {codes.MAX_ACCOUNT_RATE}, true)"
)
CHECKING_BEARS_INTEREST = (
    f"{is_in('account_type', codes.CHECKING_TYPES)} AND interest_rate > 0"
)
TIME_MISMATCH = timestamp_mismatches_parts(
    "transaction_date_time", "transaction_date", "transaction_time"
)
UNEXPECTED_COUNTERPART = f"counterpart_account_id IS NOT NULL AND NOT {is_in('transaction_type', codes.TRANSFER_TYPES)}"
IS_GRANTED = is_in("loan_status", codes.GRANTED_STATUSES)
EXPECTED_PAYMENT = annuity_payment("approved_amount", "interest_rate", "term_months")
OVERCHARGED = f"monthly_payment - {EXPECTED_PAYMENT} > {codes.PAYMENT_TOLERANCE}"


def build_quality_rules(source: Source, now: datetime) -> list[Rule]:
    """Build the rules for a source's cleaned rows at load time `now`. Only primary key violations are critical."""
    build_source_rules = {
        CUSTOMERS: _build_customer_rules,
        EMPLOYEES: _build_employee_rules,
        ACCOUNTS: _accounts,
        BRANCHES: _build_branch_rules,
        TRANSACTIONS: _build_transaction_rules,
        LOANS: _build_loan_rules,
    }[source]
    key, prefix = source.key, source.key_prefix
    return [
        _filled("PK Null", key, CRITICAL),
        Rule(
            "Invalid PK",
            CRITICAL,
            lacks_prefix(key, prefix),
            f"{key} does not start with {prefix}",
        ),
        *build_source_rules(now),
    ]


def _filled(name: str, column: str, severity: str = WARNING) -> Rule:
    return Rule(name, severity, f"{column} IS NULL", f"{column} is null")


def _expect_not_blank(name: str, column: str) -> Rule:
    return Rule(name, WARNING, is_missing(column), f"{column} is null or blank")


def _expect_one_of(name: str, column: str, *values: str) -> Rule:
    return Rule(
        name,
        INFO,
        f"NOT {is_in(column, values)}",
        f"{column} is not {' or '.join(values)}",
    )


def _expect_not_after(
    name: str, column: str, now: datetime, *upper_bound_columns: str
) -> Rule:
    exceeds_bound = any_of(
        f"{column} > {bound}" for bound in (*upper_bound_columns, literal(now))
    )
    return Rule(
        name,
        WARNING,
        exceeds_bound,
        f"{column} is after {' or '.join([*upper_bound_columns, 'the load time'])}",
    )


def _build_customer_rules(now: datetime) -> list[Rule]:
    return [
        _expect_not_after("Invalid DOB", "date_of_birth", now),
        _expect_one_of("New Country", "country", codes.HOME_COUNTRY),
        Rule(
            "Invalid Credit Score",
            WARNING,
            SCORE_OUT_OF_RANGE,
            "credit_score is out of range",
        ),
        Rule(
            "Invalid Log Date",
            WARNING,
            CUSTOMER_SINCE_MISMATCH,
            "customer_since is not the year of onboard_date",
        ),
        Rule(
            "Invalid Year",
            WARNING,
            f"customer_since > {now.year}",
            "customer_since is a future year",
        ),
        _expect_not_after("Invalid Creation Date", "created_at", now),
    ]


def _build_employee_rules(now: datetime) -> list[Rule]:
    return [
        _filled("FK Null", "branch_id"),
        _expect_not_after("Invalid Hire Date", "hire_date", now, "termination_date"),
    ]


def _accounts(now: datetime) -> list[Rule]:
    balance_mismatch = f"{BALANCE_GAP} <> 0"
    return [
        _expect_not_after("Invalid Open Date", "open_date", now, "close_date"),
        _expect_not_after("Invalid Creation Date", "created_at", now, "updated_at"),
        _expect_not_blank("Invalid Currency Code", "currency_code"),
        _expect_one_of("New Currency Code", "currency_code", *codes.KNOWN_CURRENCIES),
        Rule(
            "Invalid Available Balance",
            WARNING,
            "coalesce(available_balance < 0, true)",
            "available_balance is null or negative",
        ),
        Rule(
            "Invalid Current Balance",
            WARNING,
            f"current_balance IS NULL OR {balance_mismatch}",
            "current_balance is null or the balances do not add up",
        ),
        Rule(
            "Invalid Overdraft Limit",
            WARNING,
            f"coalesce(overdraft_limit < 0, true) OR {balance_mismatch}",
            "overdraft_limit is null or negative or the balances do not add up",
        ),
        Rule(
            "Invalid Interest Rate",
            WARNING,
            any_of([ACCOUNT_RATE_OUT_OF_RANGE, CHECKING_BEARS_INTEREST]),
            "interest_rate is null, out of range or paid on a checking account",
        ),
    ]


def _build_branch_rules(now: datetime) -> list[Rule]:
    return [
        Rule(
            "PK Duplicate",
            CRITICAL,
            f"{IS_DUPLICATE} OR branch_id IS NULL",
            "branch_id does not identify the row",
        ),
        _filled("FK Null", "manager_employee_id"),
        _expect_not_after("Invalid Opened Date", "opened_date", now),
        _expect_not_blank("Invalid Country", "country"),
        _expect_one_of("New Country", "country", codes.HOME_COUNTRY),
    ]


def _build_transaction_rules(now: datetime) -> list[Rule]:
    return [
        Rule(
            "Unexpected Counterpart Account ID",
            WARNING,
            UNEXPECTED_COUNTERPART,
            "a non-transfer names a counterpart",
        ),
        _expect_not_blank("Invalid Currency", "currency"),
        _expect_one_of("New Currency", "currency", *codes.KNOWN_CURRENCIES),
        _expect_not_after("Invalid Transaction Date", "transaction_date", now),
        Rule(
            "Invalid Transaction DateTime",
            WARNING,
            TIME_MISMATCH,
            "the timestamp contradicts its date and time",
        ),
        _expect_not_after("Invalid Creation Date", "created_at", now),
    ]


def _build_loan_rules(now: datetime) -> list[Rule]:
    def build_granted_loan_rule(
        name: str, failure_condition: str, description: str
    ) -> Rule:
        return Rule(
            name,
            WARNING,
            f"{IS_GRANTED} AND {failure_condition}",
            f"a granted loan {description}",
        )

    return [
        build_granted_loan_rule(
            "Approved Amount Null", "approved_amount IS NULL", "has no approved_amount"
        ),
        build_granted_loan_rule(
            "Monthly Payment Null", "monthly_payment IS NULL", "has no monthly_payment"
        ),
        build_granted_loan_rule(
            "Invalid Monthly Payment", OVERCHARGED, "is charged more than its annuity"
        ),
        _expect_not_after(
            "Invalid Application Date",
            "application_date",
            now,
            "decision_date",
            "disbursement_date",
        ),
        _expect_not_after(
            "Invalid Decision Date", "decision_date", now, "disbursement_date"
        ),
        _expect_not_after("Invalid Disbursement Date", "disbursement_date", now),
        _expect_not_after("Invalid Creation Date", "created_at", now, "updated_at"),
    ]
