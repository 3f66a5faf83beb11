"""Tests that surrogate key lookups avoid sorting fact rows."""

from __future__ import annotations

import pytest

from bankstrata.jobs.replay import replay
from bankstrata.model.tables import FACT_TRANSACTIONS
from bankstrata.operators import joins
from bankstrata.plans.runner import resolve_required_loads
from tests.flawless import bank
from tests.support import get_physical_plan, to_sorted_tuples, write_archive
from tests.work import find_plan_nodes_with_column, capture_staged_write_metrics

pytestmark = pytest.mark.usefixtures("without_broadcast")


def test_fact_load_does_not_sort_transactions(spark, tmp_path, monkeypatch):
    sort_counts = capture_staged_write_metrics(
        monkeypatch,
        "transaction_key",
        lambda df: len(find_plan_nodes_with_column(df, "Sort", "amount")),
    )
    replay(
        spark,
        write_archive(tmp_path, **bank()),
        resolve_required_loads([FACT_TRANSACTIONS]),
    )
    assert sort_counts == [0]


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10_000, "ShuffledHashJoin"), (10, "SortMergeJoin")]
)
def test_hash_join_respects_dimension_size_limit_with_hot_and_null_keys(
    spark, monkeypatch, limit, strategy
):
    monkeypatch.setattr(joins, "MAX_HASHED_BYTES", limit)
    fact_df = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    dimension_df = spark.range(1000).selectExpr("id AS key", "-id AS label")
    joined_df = joins.join_dimension(fact_df, dimension_df, "key", by_hash=True)
    assert strategy in get_physical_plan(joined_df)
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        fact_df.join(dimension_df, "key", "left")
    )
