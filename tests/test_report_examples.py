"""Test each banking report on synthetic edge cases against manually calculated results."""

from __future__ import annotations

import pytest

from bankstrata.analytics import accounts, customers, loans, payments
from tests.flawless import assign_business_keys
from tests.support import to_sorted_tuples

JUNE_EXTRACT_FIELDS = {"extracted_at": "2025-06-30 22:00"}


def test_funnel_counts_stages_and_computes_median_of_valid_decision_times(report):
    rows = assign_business_keys(
        "loan_id",
        {"loan_status": "Rejected", "decision_date": "2025-01-01"},
        {"loan_status": "Approved", "decision_date": "2025-01-04"},
        {
            "loan_status": "Closed",
            "decision_date": "2024-12-31",
            "requested_amount": None,
        },
        {
            "loan_status": "Defaulted",
            "application_date": "2025-01-31",
            "decision_date": None,
        },
        {"loan_status": "Pending", "application_date": None, "requested_amount": None},
    )
    assert to_sorted_tuples(report(loans.funnel, los_loan_applications=rows)) == [
        (None, None, 1, 0, 0, 0, None, "0.00", "0.00", None),
        ("2025-01-01", None, 4, 1, 3, 2, 0.75, "30000.00", "20000.00", 1.5),
    ]


def test_delinquency_aging_buckets_split_at_30_60_and_90_days(report):
    overdue_loans = [
        {"days_delinquent": days} for days in (None, -1, 0, 1, 29, 30, 59, 60, 89, 90)
    ]
    secured_loan = {
        "days_delinquent": 90,
        "loan_type": "Auto",
        "customer_id": "CUST9",
        "collateral_value": 9500,
    }
    rows = assign_business_keys(
        "loan_id",
        *overdue_loans,
        secured_loan,
        {"loan_status": "Closed"},
        {"outstanding_balance": 0},
    )
    aging_df = report(
        loans.delinquency_aging,
        los_loan_applications=rows,
        crm_customers=[{"risk_band": "Low"}],
    )
    bucket_totals = to_sorted_tuples(
        aging_df.filter("loan_type IS NULL AND risk_band IS NULL"),
        "age_band",
        "loan_count",
    )
    assert dict(bucket_totals) == {
        "unknown": 1,
        "current": 2,
        "1-29": 2,
        "30-59": 2,
        "60-89": 2,
        "90+": 2,
    }
    assert to_sorted_tuples(aging_df.filter("age_band = '90+'").drop("age_band")) == [
        (None, None, 2, "18000.00", "9000.00"),
        (None, "Low", 1, "9000.00", "9000.00"),
        (None, "N/A", 1, "9000.00", "0.00"),
        ("Auto", None, 1, "9000.00", "0.00"),
        ("Auto", "N/A", 1, "9000.00", "0.00"),
        ("N/A", None, 1, "9000.00", "9000.00"),
        ("N/A", "Low", 1, "9000.00", "9000.00"),
    ]


def test_roll_rates_use_month_end_status_and_forward_fill(report):
    rows = [
        {"updated_at": "2025-04-30 23:59:59.999999", **JUNE_EXTRACT_FIELDS},
        {
            "updated_at": "2025-05-01",
            "loan_status": None,
            "outstanding_balance": None,
            **JUNE_EXTRACT_FIELDS,
        },
        {
            "loan_id": "LN2",
            "updated_at": "2025-04-01",
            "loan_status": "Closed",
            **JUNE_EXTRACT_FIELDS,
        },
        {"loan_id": "LN2", "updated_at": "2025-04-01", **JUNE_EXTRACT_FIELDS},
        {
            "loan_id": "LN2",
            "updated_at": "2025-06-30 23:00",
            "loan_status": "Closed",
            **JUNE_EXTRACT_FIELDS,
        },
    ]
    assert to_sorted_tuples(
        report(loans.status_roll_rates, los_loan_applications=rows)
    ) == [
        ("2025-05-01", "Disbursed", "Disbursed", 1, "9000.00", 0.5),
        ("2025-05-01", "Disbursed", "N/A", 1, "9000.00", 0.5),
        ("2025-06-01", "Disbursed", "Disbursed", 1, "9000.00", 1.0),
        ("2025-06-01", "N/A", "N/A", 1, "0.00", 1.0),
    ]


def test_installments_use_annuity_formula_and_split_evenly_at_zero_rate(report):
    terms = {"term_months": 2, "disbursement_date": "2024-12-31"}
    rows = assign_business_keys(
        "loan_id",
        {"loan_type": "Auto", "disbursed_amount": 201, "interest_rate": 12, **terms},
        {"loan_type": "Free", "disbursed_amount": 100, "interest_rate": 0, **terms},
        {"interest_rate": "40.0001"},
        {"term_months": 601},
        {"loan_status": "Defaulted"},
    )
    assert to_sorted_tuples(
        report(loans.cash_flow_schedule, los_loan_applications=rows)
    ) == [
        ("2025-01-01", "Auto", 1, pytest.approx(100), pytest.approx(2.01)),
        ("2025-01-01", "Free", 1, 50, 0),
        ("2025-02-01", "Auto", 1, pytest.approx(101), pytest.approx(1.01)),
        ("2025-02-01", "Free", 1, 50, 0),
    ]


def test_status_history_merges_consecutive_equal_statuses_and_breaks_ties_by_arrival(
    report,
):
    changes = [
        (3, "Frozen"),
        (3, None),
        (1, "Active"),
        (2, "Active"),
        (4, None),
        (5, "Active"),
    ]
    rows = [
        {"updated_at": f"2025-01-0{day}", "account_status": status}
        for day, status in changes
    ]
    invalid_timestamp_rows = [
        {"updated_at": timestamp, "account_status": "Closed"}
        for timestamp in (None, "2030-01-01")
    ]
    assert to_sorted_tuples(
        report(accounts.status_history, cbs_accounts=rows + invalid_timestamp_rows)
    ) == [
        (
            "ACC1",
            1,
            "Active",
            None,
            "2025-01-01 00:00:00",
            "2025-01-03 00:00:00",
            False,
        ),
        (
            "ACC1",
            2,
            None,
            "Active",
            "2025-01-03 00:00:00",
            "2025-01-05 00:00:00",
            False,
        ),
        ("ACC1", 3, "Active", None, "2025-01-05 00:00:00", None, True),
    ]


def test_average_daily_balance_forward_fills_inactive_months_and_rounds_half_away_from_zero(
    report,
):
    transactions = [
        ("ACC1", "2025-04-30 23:59:59", 1),
        ("ACC1", "2025-04-30 23:59:59", 30),
        ("ACC1", "2025-06-21 00:00:00", -30),
        ("ACC1", "2025-07-01 00:00:00", 999),
        ("ACC2", "2025-06-29 12:00:00", "-0.01"),
        ("ACC2", "2025-06-30 23:59:59", 0),
    ]
    columns = ("account_id", "transaction_date_time", "balance_after")
    rows = assign_business_keys(
        "transaction_id",
        *(dict(zip(columns, transaction)) for transaction in transactions),
    )
    assert to_sorted_tuples(
        report(accounts.average_daily_balance, cbs_transactions=rows)
    ) == [
        ("ACC1", "2025-04-01", 1, "30.00", "30.00", "30.00", 0),
        ("ACC1", "2025-05-01", 31, "30.00", "30.00", "30.00", 0),
        ("ACC1", "2025-06-01", 30, "10.00", "-30.00", "-30.00", 10),
        ("ACC2", "2025-06-01", 2, "-0.01", "-0.01", "0.00", 1),
    ]


def test_ledger_continuity_flags_mismatches_in_non_null_running_balances(report):
    transactions = [
        ("D", 100),
        ("D", 90),
        ("C", "100.01"),
        ("D", None),
        ("D", 5),
        ("X", 7),
        ("C", 2),
    ]
    rows = [
        {
            "debit_credit": debit_credit,
            "balance_after": balance,
            "transaction_date_time": f"2025-02-0{day}",
        }
        for day, (debit_credit, balance) in enumerate(transactions, 1)
    ]
    rows = assign_business_keys(
        "transaction_id",
        *rows,
        {"status": "Pending", "balance_after": 1},
        {"account_id": "ACC2"},
    )
    assert to_sorted_tuples(
        report(accounts.ledger_continuity, cbs_transactions=rows)
    ) == [
        ("ACC1", 7, 3, 2, "15.00", "2025-02-03 00:00:00"),
        ("ACC2", 1, 0, 0, None, None),
    ]


def test_dormancy_starts_at_90_inactive_days_and_ignores_fees(report):
    account_rows = assign_business_keys(
        "account_id",
        {},
        {},
        {"open_date": "2025-01-01"},
        {},
        {"open_date": "2025-01-01", "account_status": "Closed"},
    )
    transactions = assign_business_keys(
        "transaction_id",
        {"transaction_date": "2025-04-01", "transaction_type": None},
        {"transaction_date": "2025-06-01", "transaction_type": "Fee"},
        {"transaction_date": "2025-07-01"},
        {"account_id": "ACC2", "transaction_date": "2025-04-02"},
    )
    assert to_sorted_tuples(
        report(
            accounts.dormant, cbs_accounts=account_rows, cbs_transactions=transactions
        )
    ) == [
        ("ACC1", "CUST1", "USD", "100.00", "2025-04-01", 90),
        ("ACC3", "CUST1", "USD", "100.00", None, 180),
    ]


def test_customer_overview_avoids_double_counting_and_defaults_to_zero(report):
    overview_df = report(
        customers.overview,
        crm_customers=assign_business_keys("customer_id", {}, {}),
        cbs_accounts=[
            {},
            *assign_business_keys(
                "account_id", {}, {"currency_code": "EUR"}, {"customer_id": "CUST9"}
            ),
        ],
        cbs_transactions=[
            {},
            *assign_business_keys(
                "transaction_id", {}, {"account_id": " ACC2", "is_flagged": True}, {}
            ),
        ],
        los_loan_applications=assign_business_keys(
            "loan_id", {}, {"loan_status": "Closed"}
        ),
    )
    assert to_sorted_tuples(overview_df) == [
        (
            "CUST1",
            "Retail",
            None,
            2,
            "100.00",
            3,
            1,
            "2025-02-01 12:00:00",
            2,
            "9000.00",
        ),
        ("CUST2", "Retail", None, 0, "0.00", 0, 0, None, 0, "0.00"),
    ]


def test_customer_changes_are_classified_by_changed_columns(report):
    updates = [
        {"state": ""},
        {"national_id": "N"},
        {"email": "x"},
        {"city": "y"},
        {"segment": "z", "first_name": "w"},
    ]
    rows = [{}]
    for update in updates:
        rows.append({**rows[-1], **update})
    changes_df = report(
        customers.change_classes, crm_customers=[*rows, {"updated_at": None}]
    )
    assert to_sorted_tuples(
        changes_df, "record_no", "changed_columns", "change_class"
    ) == [
        (2, "", "none"),
        (3, "national_id", "untracked"),
        (4, "email", "type1"),
        (5, "city", "type2"),
        (6, "first_name,segment", "both"),
    ]


def test_flows_are_attributed_to_home_branch_and_roll_up_to_region_and_bank(report):
    rows = assign_business_keys(
        "transaction_id",
        {"branch_id": "BRN9"},
        {
            "debit_credit": "C",
            "amount": "0.05",
            "is_flagged": True,
            "transaction_date": "2025-02-28",
        },
        {"account_id": None},
        {"status": "Failed"},
    )
    flows_df = report(
        payments.branch_monthly_flows,
        cbs_transactions=rows,
        cbs_branches=[{"region": "North"}],
    )
    assert to_sorted_tuples(flows_df) == [
        ("2025-02-01", "USD", "bank", None, None, 3, "0.05", "20.00", 1, 1),
        ("2025-02-01", "USD", "branch", "N/A", "N/A", 1, "0.00", "10.00", 0, 0),
        ("2025-02-01", "USD", "branch", "North", "BRN1", 2, "0.05", "10.00", 1, 1),
        ("2025-02-01", "USD", "region", "N/A", None, 1, "0.00", "10.00", 0, 0),
        ("2025-02-01", "USD", "region", "North", None, 2, "0.05", "10.00", 1, 1),
    ]


def test_top_ten_merchants_ignore_case_and_break_ties_by_name(report):
    names = [" café", "CAFÉ ", *"KJIHGFEDCBA", " "]
    eur_transaction = {"merchant_name": "K", "currency": "EUR"}
    rows = assign_business_keys(
        "transaction_id", *({"merchant_name": name} for name in names), eur_transaction
    )
    ranked_df = report(payments.top_merchants, cbs_transactions=rows).drop(
        "segment", "month_start"
    )
    tied_merchants = [
        (rank, name, "10.00", 1, 1) for rank, name in enumerate("ABCDEFGHI", 2)
    ]
    assert to_sorted_tuples(ranked_df) == [(1, "CAFÉ", "20.00", 2, 1), *tied_merchants]
