"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def recency_rank(key: Sequence[str], order: Sequence[str]) -> str:
    """Build a `row_number` expression that ranks each key's rows by `order` descending, nulls last."""
    return _rank(key, [f"{column} DESC NULLS LAST" for column in order])


def newest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order` for each key, nulls last. Null keys are treated like any other key.

    Spark applies the rank limit both before and after the shuffle, so at most one row per key is shuffled from
    each input partition, regardless of the number of duplicates.
    """
    return _keep_top_ranked(rows, recency_rank(key, order))


def oldest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest `order` for each key, nulls last."""
    return _keep_top_ranked(
        rows, _rank(key, [f"{column} ASC NULLS LAST" for column in order])
    )


def _rank(key: Sequence[str], sort_exprs: Sequence[str]) -> str:
    return f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(sort_exprs)})"


def _keep_top_ranked(rows: DataFrame, rank_expr: str) -> DataFrame:
    return (
        rows.selectExpr("*", f"{rank_expr} AS _rank").filter("_rank = 1").drop("_rank")
    )
