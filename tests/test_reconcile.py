"""Test the shuffle cost of reconciling branch keys for a late-arriving branch."""

from __future__ import annotations

from bankstrata.jobs.gold_tables import reconciled_keys
from tests.support import DAY_2, to_sorted_tuples
from tests.work import count_shuffled_records_with_column, capture_staged_write_metrics


def test_late_arriving_branch_shuffles_only_customers_that_reference_it(
    report, monkeypatch, without_broadcast
):
    update_fields = {"extracted_at": DAY_2, "updated_at": "2025-03-02 09:00"}
    resolved = [{"customer_id": f"CUST{n}"} for n in range(100, 300)]
    unresolved = [
        {"customer_id": f"CUST{n}", "onboarding_branch_id": "BRN2"} for n in (1, 2, 3)
    ]
    updates = [
        {**unresolved[1], "segment": "Private", **update_fields},
        {**unresolved[2], "email": "new@example.com", **update_fields},
    ]
    monkeypatch.setattr(
        "bankstrata.operators.joins._is_worth_broadcasting",
        lambda dimension_df, df: True,
    )
    monkeypatch.setattr("bankstrata.plans.runner.tidy", lambda warehouse, tables: None)
    shuffle_counts = capture_staged_write_metrics(
        monkeypatch,
        "_resolved",
        lambda df: count_shuffled_records_with_column(df, "segment"),
    )
    keys_df = report(
        reconciled_keys,
        crm_customers=resolved + unresolved + updates,
        cbs_branches=[
            {},
            {"extracted_at": DAY_2},
            {"branch_id": "BRN2", "extracted_at": DAY_2},
        ],
    ).filter("dimension = 'dim_customers'")
    assert to_sorted_tuples(
        keys_df.filter("branch_id = 'BRN2'"),
        "entity_id",
        "day(_created_at)",
        "keyed_branch_id",
    ) == [
        ("CUST1", 1, "BRN2"),
        ("CUST2", 1, None),
        ("CUST2", 2, "BRN2"),
        ("CUST3", 1, "BRN2"),
    ]
    assert keys_df.filter("keyed_branch_id = 'BRN1'").count() == len(resolved)
    assert max(shuffle_counts) < 10
