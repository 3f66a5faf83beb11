"""Test each source data quality check on synthetic edge cases against hand-written expected findings."""

from __future__ import annotations

import pytest

from bankstrata.checks import completeness, keys, profiles, text, values
from bankstrata.jobs.replay import replay
from bankstrata.model.tables import SILVER_TABLES
from bankstrata.plans.runner import resolve_required_loads
from bankstrata.sources.archive import Archive
from tests.flawless import bank, assign_business_keys
from tests.support import DAY_1, DAY_2, to_sorted_tuples, write_archive

DAY_2_FIELDS = {"extracted_at": DAY_2}
FIRST, SECOND = str(DAY_1), str(DAY_2)


@pytest.fixture(scope="module")
def mixed_fates(spark, tmp_path_factory):
    """Return an archive whose records cover every silver load outcome, and the warehouse loaded from it."""
    missing_key_rows = (
        {"customer_id": blank, "city": city}
        for blank, city in zip([None, "", " "], "abc")
    )
    tables = bank(
        crm_customers=[{"gender": " f "}, *missing_key_rows],
        cbs_transactions=[
            {"amount": 1, "created_at": "2025-01-01"},
            {"amount": 2},
            {"amount": 2, "record_no": 2},
            {"transaction_id": "TXN2", "account_id": "ACC9", "amount": 4},
            {"transaction_id": "txn3", "account_id": "ACC9", "amount": 8},
            {"transaction_id": "txn3", "account_id": "ACC9", "amount": None},
            {"transaction_id": None, "amount": 16, "created_at": DAY_1, **DAY_2_FIELDS},
        ],
    )
    archive_dir = write_archive(tmp_path_factory.mktemp("fates"), **tables)
    return Archive(spark, archive_dir), replay(
        spark, archive_dir, resolve_required_loads(SILVER_TABLES.values())
    )


def test_null_key_records_are_all_quarantined_but_scored_as_one_key(mixed_fates):
    _, warehouse = mixed_fates
    assert to_sorted_tuples(completeness.quarantined_rows(warehouse)) == [
        ("cbs_transactions", 4, "TXN2", "orphan", False),
        ("cbs_transactions", 5, "txn3", "invalid_key", False),
        ("cbs_transactions", 6, "txn3", "invalid_key", False),
        *(
            ("crm_customers", record_no, None, "null_key", False)
            for record_no in (2, 3, 4)
        ),
    ]
    dq_log_df = warehouse.read("etl.dq_log").filter(
        "check_name = 'PK Null' AND source_system = 'CRM'"
    )
    assert to_sorted_tuples(
        dq_log_df, "attempt", "records_checked", "records_failed"
    ) == [(1, 2, 1), (2, 1, 0)]


def test_control_totals_assign_one_outcome_per_row(mixed_fates):
    assert to_sorted_tuples(completeness.reconcile_control_totals(*mixed_fates)) == [
        (FIRST, "USD", "bad_key", 2, "8.00"),
        (FIRST, "USD", "duplicate", 2, "3.00"),
        (FIRST, "USD", "loaded", 1, "2.00"),
        (FIRST, "USD", "orphan", 1, "4.00"),
        (SECOND, "USD", "watermark", 1, "16.00"),
    ]


def test_silver_profile_lists_cleaned_codes_and_excludes_ids(mixed_fates):
    profile = to_sorted_tuples(profiles.profile_silver(mixed_fates[1]))
    assert [row for row in profile if row[1] == "gender"] == [
        ("crm_customers", "gender", "Female", 1)
    ]
    assert not any(column.endswith("_id") for _, column, _, _ in profile)


def test_row_at_watermark_is_missed_and_covered_only_by_equal_or_later_timestamp(
    report,
):
    rows = [
        {"updated_at": DAY_1},
        {"updated_at": DAY_1, **DAY_2_FIELDS},
        {"customer_id": "CUST2"},
        {"customer_id": "CUST2", "updated_at": "2025-02-02", **DAY_2_FIELDS},
        {"customer_id": "CUST2", "updated_at": None, **DAY_2_FIELDS},
        {"customer_id": "CUST2", "updated_at": None, "record_no": 5, **DAY_2_FIELDS},
        {"customer_id": None},
        {"customer_id": None, **DAY_2_FIELDS},
    ]
    missed_df = report(completeness.watermark_misses, crm_customers=rows)
    assert to_sorted_tuples(
        missed_df, "record_no", "watermark_at", "reason", "covered"
    ) == [
        (2, FIRST, "late", True),
        (4, FIRST, "late", False),
        (5, FIRST, "no_stamp", True),
        (8, FIRST, "late", False),
    ]


def test_code_value_profile_counts_raw_values(report):
    rows = [
        {},
        {"segment": "retail ", **DAY_2_FIELDS},
        DAY_2_FIELDS,
        {"segment": None, "is_active": True},
    ]
    profile_df = report(profiles.code_values, crm_customers=rows).filter(
        "column_name IN ('segment', 'is_active')"
    )
    assert to_sorted_tuples(profile_df.drop("table_name")) == [
        ("is_active", None, 3, FIRST),
        ("is_active", "true", 1, FIRST),
        ("segment", None, 1, FIRST),
        ("segment", "Retail", 2, FIRST),
        ("segment", "retail ", 1, SECOND),
    ]


def test_duplicate_keys_distinguishes_exact_duplicates_from_conflicts_per_extract(
    report, either_join
):
    rows = [
        {},
        {"record_no": 1},
        {"loan_id": " LN1"},
        {"loan_type": ""},
        DAY_2_FIELDS,
        {"loan_id": "ln1"},
        {"loan_id": " "},
    ]
    assert to_sorted_tuples(
        report(keys.duplicate_keys, los_loan_applications=rows)
    ) == [
        ("los_loan_applications", FIRST, None, 1, 1, 1),
        ("los_loan_applications", FIRST, "LN1", 4, 3, 2),
    ]


def test_key_format_reports_first_violation_per_key(report):
    manager_ids = [None, "", " EMP1", " EMP1", "\tEMP1", " emp1", "EMP"]
    findings_df = report(
        keys.key_format,
        hrms_employees=[{"manager_id": manager_id} for manager_id in manager_ids],
    )
    assert to_sorted_tuples(findings_df, "raw_value", "problem", "row_count") == [
        ("", "blank", 1),
        ("\tEMP1", "prefix", 1),
        (" EMP1", "untrimmed", 2),
        (" emp1", "prefix", 1),
    ]


def test_foreign_keys_checks_only_latest_records_against_parents_from_any_extract(
    report,
):
    superseded = {"branch_id": "BRN7", "updated_at": "2025-01-01"}
    rows = [
        *assign_business_keys(
            "loan_id",
            *({"branch_id": branch_id} for branch_id in ("BRN1", " BRN9", "BRN9", " ")),
        ),
        superseded,
    ]
    findings_df = report(
        keys.foreign_keys,
        los_loan_applications=rows,
        cbs_branches=[{}, {"branch_id": "BRN2", **DAY_2_FIELDS}],
    )
    assert to_sorted_tuples(findings_df) == [
        ("los_loan_applications", "branch_id", "BRN9", 2)
    ]


def test_text_hygiene_treats_only_spaces_as_whitespace(report):
    rows = [
        {"region": region}
        for region in (None, "", "  ", " a", "a ", "\ta", "\u00a0", "a b")
    ]
    counts_df = report(text.text_hygiene, cbs_branches=rows).filter(
        "column_name = 'region'"
    )
    assert to_sorted_tuples(counts_df) == [
        ("cbs_branches", FIRST, "region", 8, 1, 2, 2)
    ]


def test_column_lengths_count_code_points_and_leading_spaces(report):
    rows = [
        {"city": "😀" * 50 + " "},
        {"city": " " + "x" * 50},
        {"branch_name": "x" * 200},
        {"email": "x" * 251},
    ]
    findings_df = report(
        text.column_lengths, cbs_branches=[*rows, {**rows[3], "record_no": 4}]
    )
    assert to_sorted_tuples(findings_df.drop("table_name")) == [
        (2, "city", "BRN1", 51, 50),
        (4, "email", "BRN1", 251, 250),
    ]


def test_email_format_flags_missing_short_and_malformed_addresses(report):
    emails = (None, " ", "a@b.c ", "ab@c.d", "a.b@cd")
    findings_df = report(
        text.email_format,
        crm_customers=assign_business_keys(
            "customer_id", *({"email": email} for email in emails)
        ),
    )
    assert dict(to_sorted_tuples(findings_df, "email", "problem")) == {
        None: "missing",
        " ": "missing",
        "a@b.c ": "too_short",
        "a.b@cd": "bad_shape",
    }


def test_chronology_allows_equal_timestamps_and_flags_one_microsecond_later(report):
    rows = assign_business_keys(
        "account_id",
        {
            "created_at": "2025-06-30 22:00",
            "updated_at": "2025-06-30 22:00",
            "open_date": "2025-06-30",
        },
        {"created_at": "2025-06-30 22:00:00.000001", "updated_at": None},
        {"open_date": "2025-07-01", "close_date": "2025-06-01"},
    )
    assert to_sorted_tuples(
        report(values.chronology, cbs_accounts=rows).drop("table_name")
    ) == [
        ("ACC2", "created_at", "now"),
        ("ACC3", "open_date", "close_date"),
        ("ACC3", "open_date", "now"),
    ]


def test_balances_must_reconcile_exactly_and_only_current_balance_may_be_negative(
    report,
):
    rows = assign_business_keys(
        "account_id",
        {"current_balance": -50, "available_balance": 0},
        {"available_balance": "150.01"},
        {"overdraft_limit": None},
        {"current_balance": -51, "available_balance": -1},
    )
    findings_df = report(values.balance_identity, cbs_accounts=rows)
    assert to_sorted_tuples(
        findings_df, "account_id", "balance_gap", "has_null", "has_negative"
    ) == [
        ("ACC2", "0.01", False, False),
        ("ACC3", None, True, False),
        ("ACC4", "0.00", False, True),
    ]


def test_value_range_bounds_are_inclusive(report):
    score_rows = ({"credit_score": score} for score in (300, 850, "299.9", None))
    rate_rows = (
        {"account_type": "Savings", "interest_rate": rate}
        for rate in (25, "25.0001", None)
    )
    findings_df = report(
        values.value_ranges,
        crm_customers=assign_business_keys(
            "customer_id", *score_rows, {"customer_since": 2026}
        ),
        cbs_accounts=assign_business_keys(
            "account_id", *rate_rows, {"interest_rate": "0.0001"}
        ),
        los_loan_applications=assign_business_keys(
            "loan_id", {"interest_rate": 40, "term_months": 0}, {"term_months": -1}
        ),
    )
    assert to_sorted_tuples(findings_df.drop("table_name")) == [
        ("ACC2", "interest_rate_range", "25.0001"),
        ("ACC3", "interest_rate_range", None),
        ("ACC4", "checking_interest", "0.0001"),
        ("CUST3", "credit_score_range", "299.9000"),
        ("CUST5", "customer_since_future", "2026.0000"),
        ("CUST5", "customer_since_mismatch", "2026.0000"),
        ("LN2", "negative_term", "-1.0000"),
    ]


def test_customer_must_have_exactly_one_primary_account(report):
    accounts = [
        ("A", True),
        ("A", False),
        ("B", True),
        (" B", True),
        ("C", None),
        (None, False),
    ]
    rows = assign_business_keys(
        "account_id",
        *(
            {"customer_id": customer_id, "is_primary": is_primary}
            for customer_id, is_primary in accounts
        ),
    )
    assert to_sorted_tuples(report(values.primary_accounts, cbs_accounts=rows)) == [
        ("B", 2, 2, "multiple"),
        ("C", 1, 0, "none"),
    ]


def test_termination_on_extract_date_counts_as_terminated(report):
    states = [
        (True, "2025-03-01"),
        (False, "2025-03-01"),
        (False, "2025-03-02"),
        (False, None),
        (None, "2020-01-01"),
    ]
    rows = assign_business_keys(
        "employee_id",
        *(
            {"is_active": is_active, "termination_date": end_date}
            for is_active, end_date in states
        ),
    )
    assert to_sorted_tuples(
        report(values.employee_active_flag, hrms_employees=rows),
        "employee_id",
        "problem",
    ) == [
        ("EMP1", "active_after_end"),
        ("EMP3", "inactive_before_end"),
        ("EMP4", "inactive_without_end"),
    ]


def test_loan_fields_must_match_status_and_default_requires_90_days_delinquent(report):
    rows = assign_business_keys(
        "loan_id",
        {"loan_status": "Defaulted", "days_delinquent": 90},
        {"loan_status": "Defaulted", "days_delinquent": 89},
        {"disbursed_amount": "10000.01"},
        {"loan_status": "Pending"},
        {
            "approved_amount": None,
            "disbursed_amount": None,
            "outstanding_balance": None,
        },
        {"loan_status": "Closed"},
        {"loan_status": "In Arrears", "days_delinquent": None},
    )
    assert to_sorted_tuples(
        report(values.loan_lifecycle, los_loan_applications=rows),
        "loan_id",
        "rule_name",
    ) == [
        ("LN2", "delinquency"),
        ("LN3", "amount_order"),
        ("LN4", "early_amount"),
        ("LN4", "early_terms"),
        ("LN5", "missing_approved"),
        ("LN5", "missing_balance"),
        ("LN5", "missing_disbursed"),
        ("LN6", "closed_balance"),
    ]


def test_loan_payment_may_exceed_annuity_payment_by_at_most_one(report):
    payment_rows = (
        {"monthly_payment": payment}
        for payment in ("889.48", "889.49", None, "-0.01", 0)
    )
    rows = assign_business_keys(
        "loan_id", *payment_rows, {"interest_rate": 0, "monthly_payment": 9999}
    )
    expected_payment = pytest.approx(888.4879, abs=1e-4)
    findings_df = report(values.loan_payment, los_loan_applications=rows)
    assert to_sorted_tuples(findings_df, "loan_id", "expected_payment", "problem") == [
        ("LN2", expected_payment, "too_high"),
        ("LN3", expected_payment, "missing"),
        ("LN4", expected_payment, "negative"),
    ]
