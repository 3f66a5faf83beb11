"""Silver layer cleaning rules for each source.

A source's cleaning expressions are applied in a single projection, so each reads the raw values and none depends
on another. `now_sql` is the load time as a SQL literal.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from bankstrata.functions import text
from bankstrata.functions.dates import date_unless_future, round_to_second
from bankstrata.functions.money import annuity_payment, annuity_principal, to_money
from bankstrata.functions.sql import literal, is_in
from bankstrata.model import codes
from bankstrata.model.columns import get_business_columns, conform_to_schema
from bankstrata.model.sources import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    EMPLOYEES,
    LOANS,
    TRANSACTIONS,
    Source,
)
from bankstrata.model.tables import SILVER_TABLES

CleaningExprs = dict[str, str]


def clean_ids(df: DataFrame, source: Source) -> DataFrame:
    """Trim the ID columns and convert blanks to null. This runs first, so that ' A' and 'A' are the same key."""
    return df.selectExpr(
        *(
            (
                f"{text.blank_to_null(name)} AS {name}"
                if name in source.id_columns
                else name
            )
            for name in df.columns
        )
    )


def clean_values(
    df: DataFrame,
    source: Source,
    now: datetime,
    email_domain: str = codes.STAFF_EMAIL_DOMAIN,
) -> DataFrame:
    """Clean the source's non-ID columns and cast them to their silver types. Extra columns pass through."""
    now_sql = literal(now)
    cleaning_exprs = {
        CUSTOMERS: _clean_customers(now_sql),
        EMPLOYEES: _clean_employees(now_sql, email_domain),
        ACCOUNTS: _accounts(now_sql),
        BRANCHES: {"zip_code": text.digits_to_int("zip_code")},
        TRANSACTIONS: _clean_transactions(),
        LOANS: _clean_loans(now_sql),
    }[source]
    schema = get_business_columns(SILVER_TABLES[source].columns)
    return df.selectExpr(
        *conform_to_schema(schema, cleaning_exprs),
        *(name for name in df.columns if name not in schema),
    )


def _fill_missing_text(*columns: str) -> CleaningExprs:
    return {column: text.fill_not_available(column) for column in columns}


def _clean_change_dates(now_sql: str) -> CleaningExprs:
    """Convert the change timestamps to dates, setting `updated_at` to null if it is in the future."""
    return {
        "created_at": "created_at",
        "updated_at": date_unless_future("updated_at", now_sql),
    }


def _clean_customers(now_sql: str) -> CleaningExprs:
    return {
        **_fill_missing_text("company_name", "address_line_1"),
        **_clean_change_dates(now_sql),
        "gender": text.fill_not_available(text.expand_code("gender", codes.GENDERS)),
        "email": f"if({text.has_email_shape('email')}, email, NULL)",
        "phone_number": text.standardise_phone("phone_number"),
        "zip_code": text.blank_to_null("zip_code"),
        "customer_since": "coalesce(customer_since, year(onboard_date))",
        "preferred_language": text.fill_not_available("trim(preferred_language)"),
        "credit_score": "credit_score",
    }


def _clean_employees(now_sql: str, email_domain: str) -> CleaningExprs:
    is_terminated = f"coalesce(termination_date < {now_sql}, false)"
    is_employed = f"coalesce(termination_date > {now_sql}, true)"
    return {
        "email": text.repair_email("email", email_domain),
        "phone_number": text.standardise_phone("phone_number"),
        "is_active": f"CASE is_active WHEN true THEN NOT {is_terminated} WHEN false THEN {is_employed} END",
    }


def _accounts(now_sql: str) -> CleaningExprs:
    is_savings_account = is_in("account_type", codes.SAVINGS_TYPES)
    return {
        **_clean_change_dates(now_sql),
        "account_status": text.fill_not_available(
            f"coalesce(account_status, if(close_date <= {now_sql}, 'Closed', NULL))"
        ),
        "close_date": f"if(account_status = 'Closed', {date_unless_future('close_date', now_sql)}, close_date)",
        "available_balance": f"coalesce(available_balance, {to_money('current_balance + overdraft_limit')})",
        "overdraft_limit": f"if({is_savings_account} AND overdraft_limit IS NOT NULL, 0, overdraft_limit)",
    }


def _clean_transactions() -> CleaningExprs:
    return {
        **_fill_missing_text(
            "merchant_name", "merchant_category", "reference_number", "description"
        ),
        "transaction_date_time": round_to_second("transaction_date_time"),
        "created_at": round_to_second("created_at"),
    }


def _clean_loans(now_sql: str) -> CleaningExprs:
    def impute_if_granted(column: str, formula: str) -> str:
        return f"coalesce({column}, if({is_in('loan_status', codes.GRANTED_STATUSES)}, {to_money(formula)}, NULL))"

    def nullify_if_not_granted(expr: str) -> str:
        return f"if({is_in('loan_status', codes.NOT_GRANTED_STATUSES)}, NULL, {expr})"

    principal = annuity_principal("monthly_payment", "interest_rate", "term_months")
    payment = annuity_payment("approved_amount", "interest_rate", "term_months")
    outstanding = "if(loan_status = 'Closed', 0, outstanding_balance)"
    reason_or_default = text.fill_not_available("rejection_reason")
    return {
        **_fill_missing_text("collateral_type", "purpose_description"),
        **_clean_change_dates(now_sql),
        "approved_amount": impute_if_granted("approved_amount", principal),
        "monthly_payment": nullify_if_not_granted(
            impute_if_granted("monthly_payment", payment)
        ),
        "interest_rate": nullify_if_not_granted("interest_rate"),
        "term_months": nullify_if_not_granted("term_months"),
        "outstanding_balance": outstanding,
        "amount_paid": to_money(f"disbursed_amount - {outstanding}"),
        "rejection_reason": f"if(loan_status = 'Rejected', {reason_or_default}, rejection_reason)",
    }
