"""Tests for resolving a fact table's foreign keys against its dimensions."""

from __future__ import annotations

from bankstrata.jobs.gold_tables import fact_transactions
from tests.support import to_sorted_tuples
from tests.work import find_plan_nodes_with_column


def test_dimension_lookup_does_not_sort_fact_rows(report, without_broadcast):
    facts_df = report(
        fact_transactions,
        cbs_transactions=[{}, {"transaction_id": "TXN2", "branch_id": None}],
    )
    assert not find_plan_nodes_with_column(facts_df, "Sort", "amount")
    resolved_ids = to_sorted_tuples(
        facts_df, "transaction_id", "keyed_account_id", "keyed_branch_id"
    )
    assert resolved_ids == [("TXN1", "ACC1", "BRN1"), ("TXN2", "ACC1", None)]
