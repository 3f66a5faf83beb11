"""Helpers for combining check results into reports."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from bankstrata.functions.sql import literal, named_columns
from bankstrata.model.sources import SOURCES, Source
from bankstrata.operators.frames import explode_variants, union_all


def run_check_per_source(
    check: Callable[[Source], DataFrame], sources: Iterable[Source] = SOURCES
) -> DataFrame:
    """Run `check` on each source and union the results, with `table_name` as the first column."""
    return union_all(
        check(source).selectExpr(f"{literal(source.name)} AS table_name", "*")
        for source in sources
    )


def sum_violations(counts_df: DataFrame) -> DataFrame:
    """Sum each constraint's count column and unpivot the totals into `constraint_name` and `violations`."""
    totals_df = counts_df.agg(
        *named_columns(
            **{name: f"coalesce(sum({name}), 0)" for name in counts_df.columns}
        )
    )
    return explode_variants(
        totals_df,
        [],
        (
            {"constraint_name": literal(name), "violations": name}
            for name in counts_df.columns
        ),
    )
