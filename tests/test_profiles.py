"""Test the execution cost of profiling the silver layer, using synthetic transactions."""

from __future__ import annotations

from bankstrata.checks.profiles import silver_values
from tests.support import to_sorted_tuples
from tests.work import find_plan_nodes_with_column


def test_profile_counts_transactions_without_exploding_every_value(report):
    transactions = [
        {"transaction_id": f"TXN{n}", "channel": ("ATM", "atm", None)[n % 3]}
        for n in range(300)
    ]
    profile_df = report(silver_values, cbs_transactions=transactions)
    channels_df = profile_df.filter("column_name = 'channel'")
    assert to_sorted_tuples(channels_df, "value_text", "row_count") == [
        (None, 100),
        ("ATM", 100),
        ("atm", 100),
    ]
    generate_nodes = find_plan_nodes_with_column(profile_df, "Generate", "value_text")
    assert sum(
        node.metrics().apply("numOutputRows").value() for node in generate_nodes
    ) < len(transactions)
