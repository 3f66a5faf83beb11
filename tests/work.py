"""Helpers to measure how many full-width rows a job sorts or shuffles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from bankstrata.storage.table import Store


def find_plan_nodes_with_column(df: DataFrame, node_name: str, column: str) -> list:
    """Execute `df` and return the physical plan nodes named `node_name` whose output includes `column`."""

    def walk_plan(node) -> Iterator:
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    nodes = walk_plan(df._jdf.queryExecution().executedPlan())
    return [
        node
        for node in nodes
        if node.nodeName() == node_name and column in list(node.schema().fieldNames())
    ]


def count_shuffled_records_with_column(df: DataFrame, column: str) -> int:
    shuffles = find_plan_nodes_with_column(df, "Exchange", column)
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )


def capture_staged_write_metrics(
    monkeypatch, column: str, metric_fn: Callable[[DataFrame], int]
) -> list[int]:
    """Patch `Store.draft` and return a list that collects `metric_fn(df)` for each staged DataFrame with `column`."""
    captured_metrics, original_draft = [], Store.draft

    def measure_and_stage(store: Store, df: DataFrame, *args, **kwargs):
        if column in df.columns:
            captured_metrics.append(metric_fn(df))
        return original_draft(store, df, *args, **kwargs)

    monkeypatch.setattr(Store, "draft", measure_and_stage)
    return captured_metrics
