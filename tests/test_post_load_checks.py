"""Post-load checks pass on valid tables and detect every injected violation."""

from __future__ import annotations

from bankstrata.checks import audit_trail, gold, silver
from bankstrata.model.sources import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    EMPLOYEES,
    LOANS,
    TRANSACTIONS,
)
from bankstrata.model.tables import (
    DIM_BRANCHES,
    DIM_CUSTOMERS,
    DIM_EMPLOYEES,
    SILVER_TABLES,
)
from bankstrata.plans.warehouse import Warehouse
from tests.flawless import VALID_RECORDS, bank
from tests.support import DAY_1, create_df, to_sorted_tuples, write_archive

# Synthetic violations, each given as (field overrides, expected check, expected column).
VIOLATION_CASES = {
    CUSTOMERS: [
        ({"customer_id": None}, "null_key", "customer_id"),
        ({"customer_id": "X"}, "malformed_key", "customer_id"),
        ({"onboarding_branch_id": "BRN404"}, "orphan_key", "onboarding_branch_id"),
        ({"last_name": None}, "missing_value", "last_name"),
        ({"customer_since": None}, "missing_value", "customer_since"),
        ({"first_name": "Ann "}, "untrimmed_text", "first_name"),
        ({"company_name": ""}, "blank_text", "company_name"),
        ({"phone_number": "N/A"}, "placeholder_value", "phone_number"),
        ({"email": "a@b.c"}, "malformed_email", "email"),
        ({"date_of_birth": "2030-01-01"}, "after_now", "date_of_birth"),
        ({"created_at": "2025-02-02"}, "after_updated_at", "created_at"),
        ({"credit_score": 851}, "credit_score_range", "credit_score"),
        ({"customer_since": 2021}, "customer_since_mismatch", "customer_since"),
        (
            {"customer_since": 2026, "onboard_date": None},
            "customer_since_future",
            "customer_since",
        ),
    ],
    EMPLOYEES: [
        ({"manager_id": "EMP404"}, "orphan_key", "manager_id"),
        ({"is_active": False}, "active_flag", "is_active"),
        (
            {"is_active": False, "termination_date": "2019-01-01"},
            "after_termination_date",
            "hire_date",
        ),
    ],
    ACCOUNTS: [
        (
            {"customer_id": None, "overdraft_limit": 49},
            "balance_identity",
            "available_balance",
        ),
        (
            {"customer_id": None, "interest_rate": None},
            "interest_rate_range",
            "interest_rate",
        ),
        (
            {"customer_id": None, "interest_rate": 1},
            "checking_interest",
            "interest_rate",
        ),
        ({}, "several_primary_accounts", "is_primary"),
        (
            {"customer_id": "CUST104", "is_primary": None},
            "no_primary_account",
            "is_primary",
        ),
    ],
    BRANCHES: [
        ({"branch_id": "BRN1"}, "duplicate_key", "branch_id"),
        ({"zip_code": None}, "missing_value", "zip_code"),
    ],
    TRANSACTIONS: [
        ({"transaction_time": "12:00:01"}, "time_mismatch", "transaction_date_time"),
        ({"account_id": "ACC404"}, "orphan_key", "account_id"),
    ],
    LOANS: [
        ({"requested_amount": 1}, "amount_order", "loan_status"),
        ({"loan_status": "Closed"}, "closed_balance", "loan_status"),
        (
            {"loan_status": "Defaulted", "days_delinquent": 89},
            "delinquency",
            "loan_status",
        ),
        ({"outstanding_balance": None}, "missing_balance", "loan_status"),
        ({"term_months": -1}, "negative_term", "term_months"),
        ({"monthly_payment": 890}, "loan_payment", "monthly_payment"),
    ],
}


def test_valid_data_has_no_findings(spark, tmp_path):
    archive_dir = write_archive(tmp_path, **bank())
    assert to_sorted_tuples(silver.suite(spark, archive_dir)) == []
    assert (
        to_sorted_tuples(gold.constraints(spark, archive_dir), "violations")
        == [(0,)] * 20
    )
    assert (
        to_sorted_tuples(audit_trail.logs(spark, archive_dir), "violations")
        == [(0,)] * 11
    )


def test_each_injected_violation_produces_one_finding(spark, tmp_path, either_join):
    warehouse = Warehouse(spark, str(tmp_path))
    for source, cases in VIOLATION_CASES.items():
        valid_record = dict(VALID_RECORDS[source])
        if source is TRANSACTIONS:
            valid_record.update(reference_number="N/A", description="N/A")
        rows = [valid_record]
        for key_suffix, (overrides, _, _) in enumerate(cases, 100):
            rows.append(
                {
                    **valid_record,
                    source.key: f"{source.key_prefix}{key_suffix}",
                    **overrides,
                }
            )
        warehouse.table(SILVER_TABLES[source]).write_once(
            1, create_df(spark, SILVER_TABLES[source].columns, rows)
        )

    findings = to_sorted_tuples(silver.silver_findings(warehouse, DAY_1))
    assert sorted(
        (table, check, column) for table, _, check, column, _ in findings
    ) == sorted(
        (source.name, check, column)
        for source, cases in VIOLATION_CASES.items()
        for _, check, column in cases
    )
    assert (
        "crm_customers",
        "CUST111",
        "credit_score_range",
        "credit_score",
        "851",
    ) in findings


def test_counts_orphaned_foreign_keys(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    employees = [
        {"employee_key": key, "manager_key": manager_key}
        for key, manager_key in {1: None, 2: 1, 3: 9, 4: 9}.items()
    ]
    warehouse.table(DIM_EMPLOYEES).write_once(
        1, create_df(spark, DIM_EMPLOYEES.columns, employees)
    )
    integrity_results = to_sorted_tuples(gold.check_referential_integrity(warehouse))
    assert ("dim_employees", "manager_key", 4, 1, 2, 0) in integrity_results
    assert ("fact_transactions", "account_key", 0, 0, 0, 0) in integrity_results


def test_counts_constraint_violations(spark):
    audit_fields = {"_source_system": "CRM", "_batch_id": 1, "_created_at": DAY_1}
    columns = ("customer_key", "customer_id", "_valid_from", "_valid_to", "_is_active")
    versions = [
        (1, "gap", "2025-01-01", "2025-02-01", False),
        (2, "gap", "2025-02-02", None, True),
        (3, "stranded", "2025-01-01", "2025-02-01", False),
        (3, None, "2025-01-01", None, True),
    ]
    customers_df = create_df(
        spark,
        DIM_CUSTOMERS.columns,
        [{**audit_fields, **dict(zip(columns, row))} for row in versions],
    )
    assert dict(
        to_sorted_tuples(gold.count_table_violations(customers_df, DIM_CUSTOMERS))
    ) == {
        "required_values": 1,
        "unique_key": 1,
        "one_active_version": 1,
        "seamless_validity": 2,
    }
    branches_df = create_df(
        spark,
        DIM_BRANCHES.columns,
        [{**audit_fields, "branch_key": key, "branch_id": "BRN1"} for key in (1, 2)],
    )
    assert (
        dict(to_sorted_tuples(gold.count_table_violations(branches_df, DIM_BRANCHES)))[
            "unique_business_id"
        ]
        == 1
    )


def test_counts_inconsistent_audit_log_entries(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    audit = warehouse.audit
    with audit.running(audit.new_batch(DAY_1, "Gold", "CRM")) as miscounted_batch:
        miscounted_batch.total_rows_processed = 5
    with audit.step(audit.new_batch(DAY_1, "Platinum", "CRM"), "from", "to", "Full"):
        warehouse.watermarks.advance(DIM_CUSTOMERS, "from", 99, DAY_1)
    assert to_sorted_tuples(
        audit_trail.count_log_violations(warehouse).filter("violations > 0")
    ) == [
        ("etl.batch_log", "rows_add_up", 1),
        ("etl.step_log", "batch_exists", 1),
        ("etl.step_log", "known_layer", 1),
        ("etl.watermark", "batch_exists", 1),
    ]
