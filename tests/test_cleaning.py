"""Parametrized tests for silver-layer cleaning and data quality rules. All people and addresses are fictitious."""

from __future__ import annotations

from datetime import datetime

import pytest

from bankstrata.model.columns import get_business_columns
from bankstrata.model.sources import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    EMPLOYEES,
    LOANS,
    SOURCES,
    TRANSACTIONS,
)
from bankstrata.model.tables import SILVER_TABLES
from bankstrata.operators.quality import (
    CRITICAL,
    INFO,
    WARNING,
    QualityGateError,
    Rule,
    enforce_quality_gate,
    score,
)
from bankstrata.plans.cleaning import clean_ids, clean_values
from bankstrata.plans.quality_rules import IS_DUPLICATE, build_quality_rules
from tests.flawless import VALID_RECORDS
from tests.support import create_df, to_sorted_tuples

NOW = datetime(2025, 6, 30, 22)
TODAY, TOMORROW = "2025-06-30", "2025-07-01"
LOAN_TERMS = {"interest_rate": 12, "term_months": 12}

CLEANING_CASES = [
    (
        CUSTOMERS,
        {"customer_id": " CUST1 ", "national_id": "  "},
        {"customer_id": "CUST1", "national_id": None},
    ),
    (
        CUSTOMERS,
        {"zip_code": " 00501 ", "company_name": ""},
        {"zip_code": "00501", "company_name": ""},
    ),
    (
        CUSTOMERS,
        {},
        dict.fromkeys(
            ["company_name", "address_line_1", "gender", "preferred_language"], "N/A"
        ),
    ),
    (
        CUSTOMERS,
        {"gender": " m ", "phone_number": "Unknown"},
        {"gender": "Male", "phone_number": "N/A"},
    ),
    (
        CUSTOMERS,
        {"gender": " other ", "phone_number": "1 ext 2"},
        {"gender": "other", "phone_number": "1 EXT 2"},
    ),
    (CUSTOMERS, {"email": "a.b@example"}, {"email": None}),
    (
        CUSTOMERS,
        {"onboard_date": "2019-05-01", "credit_score": "700.9"},
        {"customer_since": 2019, "credit_score": 700},
    ),
    (CUSTOMERS, {"updated_at": "2025-06-30 22:00:00"}, {"updated_at": TODAY}),
    (CUSTOMERS, {"updated_at": "2025-06-30 22:00:00.000001"}, {"updated_at": None}),
    (
        EMPLOYEES,
        {"email": "annexample.com", "is_active": False},
        {"email": "ann@example.com", "is_active": True},
    ),
    (
        EMPLOYEES,
        {"is_active": False, "termination_date": TOMORROW},
        {"is_active": True},
    ),
    (EMPLOYEES, {"is_active": True, "termination_date": TODAY}, {"is_active": False}),
    (EMPLOYEES, {"termination_date": TODAY}, {"is_active": None}),
    (
        ACCOUNTS,
        {"close_date": TODAY},
        {"account_status": "Closed", "close_date": TODAY},
    ),
    (
        ACCOUNTS,
        {"close_date": TOMORROW},
        {"account_status": "N/A", "close_date": TOMORROW},
    ),
    (
        ACCOUNTS,
        {"account_status": "Closed", "close_date": TOMORROW},
        {"close_date": None},
    ),
    (
        ACCOUNTS,
        {"account_type": "Savings", "current_balance": 10, "overdraft_limit": 5},
        {"available_balance": "15.00", "overdraft_limit": "0.00"},
    ),
    (ACCOUNTS, {"account_type": "Savings"}, {"overdraft_limit": None}),
    (
        ACCOUNTS,
        {"current_balance": "9999999999999999.99", "overdraft_limit": 1},
        {"available_balance": None},
    ),
    (BRANCHES, {"zip_code": "00501"}, {"zip_code": 501}),
    (TRANSACTIONS, {"description": ""}, {"description": "", "merchant_name": "N/A"}),
    (
        TRANSACTIONS,
        {"created_at": "2030-01-01 00:00:00.5"},
        {"created_at": "2030-01-01 00:00:01"},
    ),
    (
        LOANS,
        {"loan_status": "Approved", "approved_amount": 10000, **LOAN_TERMS},
        {"monthly_payment": "888.49"},
    ),
    (
        LOANS,
        {"loan_status": "Defaulted", "monthly_payment": "888.49", **LOAN_TERMS},
        {"approved_amount": "10000.02"},
    ),
    (
        LOANS,
        {"loan_status": "Closed", "monthly_payment": "9999999999999999", **LOAN_TERMS},
        {"approved_amount": None},
    ),
    (
        LOANS,
        {
            "loan_status": "Approved",
            "approved_amount": 1,
            **LOAN_TERMS,
            "interest_rate": 0,
        },
        {"monthly_payment": None},
    ),
    (
        LOANS,
        {"loan_status": "approved", "approved_amount": 1, **LOAN_TERMS},
        {"monthly_payment": None},
    ),
    (
        LOANS,
        {"loan_status": "Rejected", "monthly_payment": 1, **LOAN_TERMS},
        {
            "interest_rate": None,
            "term_months": None,
            "monthly_payment": None,
            "rejection_reason": "N/A",
        },
    ),
    (
        LOANS,
        {"loan_status": "Closed", "disbursed_amount": 100, "outstanding_balance": 30},
        {
            "outstanding_balance": "0.00",
            "amount_paid": "100.00",
            "rejection_reason": None,
        },
    ),
]

VALIDATION_CASES = [
    *((source, {}, set()) for source in SOURCES),
    *((source, {source.key: "X1"}, {"Invalid PK"}) for source in SOURCES),
    *(
        (source, {source.key: None}, {"PK Null"})
        for source in SOURCES
        if source is not BRANCHES
    ),
    (
        CUSTOMERS,
        {"date_of_birth": TOMORROW, "country": "usa"},
        {"Invalid DOB", "New Country"},
    ),
    (CUSTOMERS, {"date_of_birth": TODAY, "country": None, "credit_score": 850}, set()),
    (
        CUSTOMERS,
        {"credit_score": 299, "created_at": TOMORROW},
        {"Invalid Credit Score", "Invalid Creation Date"},
    ),
    (CUSTOMERS, {"customer_since": 2026}, {"Invalid Log Date", "Invalid Year"}),
    (
        EMPLOYEES,
        {"branch_id": None, "termination_date": "2000-01-01"},
        {"FK Null", "Invalid Hire Date"},
    ),
    (
        ACCOUNTS,
        {"open_date": TOMORROW, "updated_at": "2000-01-01"},
        {"Invalid Open Date", "Invalid Creation Date"},
    ),
    (ACCOUNTS, {"currency_code": " "}, {"Invalid Currency Code", "New Currency Code"}),
    (
        ACCOUNTS,
        {"available_balance": None, "interest_rate": 1},
        {"Invalid Available Balance", "Invalid Interest Rate"},
    ),
    (
        ACCOUNTS,
        {"current_balance": 1},
        {"Invalid Current Balance", "Invalid Overdraft Limit"},
    ),
    (BRANCHES, {"branch_id": None}, {"PK Null", "PK Duplicate"}),
    (
        BRANCHES,
        {IS_DUPLICATE: True, "manager_employee_id": None},
        {"PK Duplicate", "FK Null"},
    ),
    (
        BRANCHES,
        {"opened_date": TOMORROW, "country": ""},
        {"Invalid Opened Date", "Invalid Country", "New Country"},
    ),
    (
        TRANSACTIONS,
        {"counterpart_account_id": "ACC2"},
        {"Unexpected Counterpart Account ID"},
    ),
    (
        TRANSACTIONS,
        {"currency": None, "created_at": TOMORROW},
        {"Invalid Currency", "Invalid Creation Date"},
    ),
    (TRANSACTIONS, {"currency": "CHF", "transaction_time": None}, {"New Currency"}),
    (
        TRANSACTIONS,
        {"transaction_date": TOMORROW},
        {"Invalid Transaction Date", "Invalid Transaction DateTime"},
    ),
    (
        LOANS,
        {"approved_amount": None, "monthly_payment": None},
        {"Approved Amount Null", "Monthly Payment Null"},
    ),
    (
        LOANS,
        {"monthly_payment": "889.50", "created_at": TODAY},
        {"Invalid Monthly Payment", "Invalid Creation Date"},
    ),
    (
        LOANS,
        {"monthly_payment": "1", "disbursement_date": TOMORROW},
        {"Invalid Disbursement Date"},
    ),
    (
        LOANS,
        {"application_date": TODAY, "decision_date": TODAY},
        {"Invalid Application Date", "Invalid Decision Date"},
    ),
]


@pytest.mark.parametrize(("source", "delivered", "cleaned"), CLEANING_CASES)
def test_cleaning_produces_expected_schema_and_values(
    spark, source, delivered, cleaned
):
    cleaned_df = clean_values(
        clean_ids(create_df(spark, source.columns, [delivered]), source), source, NOW
    )
    assert dict(cleaned_df.dtypes) == get_business_columns(
        SILVER_TABLES[source].columns
    )
    assert to_sorted_tuples(cleaned_df, *cleaned) == [tuple(cleaned.values())]


@pytest.mark.parametrize(("source", "fault", "failing"), VALIDATION_CASES)
def test_quality_rules_report_expected_failures(spark, source, fault, failing):
    row = {**VALID_RECORDS[source], IS_DUPLICATE: False, **fault}
    results = score(
        create_df(
            spark, {**SILVER_TABLES[source].columns, IS_DUPLICATE: "boolean"}, [row]
        ),
        build_quality_rules(source, NOW),
    )
    assert {result.check_name for result in results if result.records_failed} == failing


def test_all_46_rules_have_a_failing_case():
    rules = {
        (source.name, rule.name)
        for source in SOURCES
        for rule in build_quality_rules(source, NOW)
    }
    assert len(rules) == 46
    assert rules == {
        (source.name, name)
        for source, _, failing in VALIDATION_CASES
        for name in failing
    }


def test_quality_gate_raises_only_on_critical_failure(spark):
    rules = [
        Rule(severity, severity, "id = 0", "zero")
        for severity in (INFO, WARNING, CRITICAL)
    ]
    results = score(
        spark.range(3), [Rule("Fine", CRITICAL, "id < 0", "negative"), *rules]
    )
    assert [
        (result.severity, result.dq_status, result.dq_description) for result in results
    ] == [
        (None, "Passed", None),
        (INFO, "Warning", "zero in 1 of 3 rows"),
        (WARNING, "Failed", "zero in 1 of 3 rows"),
        (CRITICAL, "Failed", "zero in 1 of 3 rows"),
    ]
    enforce_quality_gate(results[:3], code=1)
    with pytest.raises(QualityGateError) as exc_info:
        enforce_quality_gate(results, code=7)
    assert exc_info.value.code == 7
