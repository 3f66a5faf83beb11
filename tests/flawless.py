"""A minimal synthetic bank dataset that passes every quality check, with one row per source."""

from bankstrata.model.sources import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    EMPLOYEES,
    LOANS,
    TRANSACTIONS,
)

_DATE_FIELDS = {"created_at": "2025-01-01", "updated_at": "2025-02-01"}
_CONTACT_FIELDS = {"email": "someone@example.com", "phone_number": "555-0100"}
_ADDRESS_FIELDS = {
    "address_line_1": "1 High St",
    "city": "Springfield",
    "zip_code": "12345",
    "country": "USA",
}

VALID_RECORDS = {
    CUSTOMERS: {
        "customer_id": "CUST1",
        "first_name": "Ann",
        "last_name": "Ash",
        "segment": "Retail",
        "onboard_date": "2020-01-01",
        "onboarding_branch_id": "BRN1",
        "customer_since": 2020,
        "credit_score": 700,
        **_CONTACT_FIELDS,
        **_ADDRESS_FIELDS,
        **_DATE_FIELDS,
    },
    EMPLOYEES: {
        "employee_id": "EMP1",
        "first_name": "Bo",
        "last_name": "Birch",
        "branch_id": "BRN1",
        "hire_date": "2020-01-01",
        "is_active": True,
        **_CONTACT_FIELDS,
    },
    ACCOUNTS: {
        "account_id": "ACC1",
        "customer_id": "CUST1",
        "account_type": "Checking",
        "account_status": "Active",
        "currency_code": "USD",
        "current_balance": 100,
        "available_balance": 150,
        "overdraft_limit": 50,
        "interest_rate": 0,
        "branch_id": "BRN1",
        "assigned_employee_id": "EMP1",
        "is_primary": True,
        **_DATE_FIELDS,
    },
    BRANCHES: {
        "branch_id": "BRN1",
        "branch_name": "Old Town",
        "manager_employee_id": "EMP1",
        **_CONTACT_FIELDS,
        **_ADDRESS_FIELDS,
    },
    TRANSACTIONS: {
        "transaction_id": "TXN1",
        "account_id": "ACC1",
        "transaction_type": "Purchase",
        "amount": 10,
        "debit_credit": "D",
        "currency": "USD",
        "transaction_date": "2025-02-01",
        "transaction_time": "12:00:00",
        "transaction_date_time": "2025-02-01 12:00:00",
        "status": "Completed",
        "branch_id": "BRN1",
        "created_at": "2025-02-01 12:00:01",
    },
    LOANS: {
        "loan_id": "LN1",
        "customer_id": "CUST1",
        "branch_id": "BRN1",
        "loan_officer_employee_id": "EMP1",
        "loan_status": "Disbursed",
        "application_date": "2025-01-01",
        "decision_date": "2025-01-02",
        "disbursement_date": "2025-01-03",
        "requested_amount": 10000,
        "approved_amount": 10000,
        "disbursed_amount": 10000,
        "outstanding_balance": 9000,
        "interest_rate": 12,
        "term_months": 12,
        "monthly_payment": "888.49",
        "days_delinquent": 0,
        **_DATE_FIELDS,
    },
}


def bank(**overrides_by_source: list[dict]) -> dict[str, list[dict]]:
    """Build archive rows by source name: one row per set of overrides, defaulting to the unmodified valid record."""
    return {
        source.name: [
            {**row, **overrides}
            for overrides in overrides_by_source.get(source.name, [{}])
        ]
        for source, row in VALID_RECORDS.items()
    }


def assign_business_keys(key_column: str, *row_overrides: dict) -> list[dict]:
    """Add a sequential business key, starting at 1, to each set of overrides."""
    (prefix,) = (
        source.key_prefix for source in VALID_RECORDS if source.key == key_column
    )
    return [
        {key_column: f"{prefix}{index}", **overrides}
        for index, overrides in enumerate(row_overrides, 1)
    ]
