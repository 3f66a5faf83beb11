"""Tests that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from bankstrata.analytics.payments import QUANTILES, active_accounts, amount_quantiles
from bankstrata.checks.profiles import (
    PARTY_COLUMNS,
    column_cardinality,
    heavy_parties,
    find_heavy_hitters,
)
from bankstrata.functions.sketches import (
    KLL_MERGE_FUNCTION,
    HLL_MERGE_FUNCTION,
    amount_quantile,
    amount_sketch,
    distinct_sketch,
    hash_for_sketch,
)
from bankstrata.operators.summaries import PARTITIONS_PER_BRANCH, tree_aggregate
from bankstrata.statements import build_statement
from tests.support import records, run_sql, to_sorted_tuples, write_archive


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write enough synthetic transactions to force sketch approximation, with amounts beyond double precision."""
    rng = random.Random(5)
    rows = [
        {
            "transaction_id": f"TXN{i}",
            "account_id": f"ACC{rng.randrange(60_000)}",
            "status": "Completed",
            "amount": f"{rng.randrange(-(10**16) + 1, 10**16)}.{i % 100:02}",
            "transaction_date": rng.choice(["2025-01-01", "2025-01-30", "2025-01-31"]),
            "description": "",
        }
        for i in range(80_000)
    ]
    return write_archive(tmp_path_factory.mktemp("busy"), cbs_transactions=rows)


@pytest.fixture(params=["damaged_dir", "busy_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_column_cardinality(spark, folder):
    exact = defaultdict(lambda: (0, 0, 0))
    for row in run_sql(folder, build_statement("exact_column_cardinality")):
        exact[row["table_name"], row["column_name"]] = (
            row["row_count"],
            row["null_count"],
            row["distinct_values"],
        )
    estimates = to_sorted_tuples(column_cardinality(spark, folder))
    assert len(estimates) == 112
    for table, column, row_count, null_count, estimate in estimates:
        assert (row_count, null_count) == exact[table, column][:2] and is_close(
            estimate, exact[table, column][2]
        )


def test_active_accounts(spark, folder):
    def index_by_channel_and_date(rows: list[dict]) -> dict:
        return {
            (row["channel"], row["transaction_date"]): (
                row["accounts_1d"],
                row["accounts_30d"],
            )
            for row in rows
        }

    estimates = index_by_channel_and_date(records(active_accounts(spark, folder)))
    exact = index_by_channel_and_date(
        run_sql(folder, build_statement("exact_active_accounts"))
    )
    assert estimates.keys() == exact.keys()
    assert all(all(map(is_close, estimates[key], exact[key])) for key in exact)


def test_amount_quantiles(spark, folder):
    amounts_by_group = defaultdict(list)
    completed_sql = f"{build_statement('latest_transactions')} WHERE status = 'Completed' AND amount IS NOT NULL ORDER BY amount"
    for row in run_sql(folder, completed_sql):
        amounts_by_group[row["transaction_type"], row["currency"]].append(row["amount"])
    estimates = records(amount_quantiles(spark, folder))
    assert len(estimates) == len(amounts_by_group)
    for row in estimates:
        amounts = amounts_by_group[row["transaction_type"], row["currency"]]
        assert (
            row["transaction_count"] == len(amounts)
            and row["p50"] <= row["p90"] <= row["p99"]
        )
        for column, quantile in QUANTILES.items():
            min_rank = bisect_left(amounts, row[column]) + 1
            max_rank = bisect_right(amounts, row[column])
            tolerance = 0.002 * len(amounts) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_heavy_parties(spark, folder):
    expected = []
    for column in PARTY_COLUMNS:
        rows = run_sql(
            folder,
            f"SELECT trim({column}, ' ') AS value FROM cbs_transactions WHERE value <> ''",
        )
        counts, total = Counter(row["value"] for row in rows), len(rows)
        expected += [
            (column, value, count, total)
            for value, count in counts.items()
            if count * 100 >= total
        ]
    assert to_sorted_tuples(heavy_parties(spark, folder)) == sorted(expected)


def test_finds_heavy_hitter_at_exact_threshold_with_many_nulls_and_partitions(spark):
    value_expr = "CASE WHEN id % 1000 = 0 THEN 'edge' WHEN id % 10 = 0 THEN CAST(id AS string) END AS x"
    assert to_sorted_tuples(
        find_heavy_hitters(spark.range(0, 500_000, 1, 23).selectExpr(value_expr), 0.01)
    ) == [("x", "edge", 500, 50_000)]


def test_tree_aggregate_preserves_sketch_accuracy(spark):
    aggregations = {
        "accounts": (distinct_sketch(hash_for_sketch("id")), HLL_MERGE_FUNCTION),
        "amounts": (amount_sketch("id"), KLL_MERGE_FUNCTION),
    }
    merged_df = tree_aggregate(
        spark.range(0, 3_000_000, 1, 3 * PARTITIONS_PER_BRANCH), [], aggregations
    )
    account_count, p90 = merged_df.selectExpr(
        "hll_sketch_estimate(accounts)", amount_quantile("amounts", 0.9)
    ).first()
    assert account_count == pytest.approx(3_000_000, rel=0.03)
    assert float(p90) == pytest.approx(2_700_000, abs=0.0005 * 3_000_000)
