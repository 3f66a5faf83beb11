"""Aggregate mergeable summaries, such as sketches, without sending them all to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from bankstrata.functions.sql import named_columns

PARTITIONS_PER_BRANCH = 256


def tree_aggregate(
    df: DataFrame, keys: Sequence[str], summaries: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Aggregate by `keys` in two stages. `summaries` maps each output column to its aggregate and merge function.

    Every input partition yields a partial aggregate per group, and a large table has hundreds of thousands of
    partitions, so the partial aggregates are first merged in batches of `PARTITIONS_PER_BRANCH` partitions.
    """
    branched_df = df.selectExpr(
        "*", f"spark_partition_id() DIV {PARTITIONS_PER_BRANCH} AS _branch"
    )
    partial_aggs = {name: agg_expr for name, (agg_expr, _) in summaries.items()}
    final_aggs = {
        name: f"{merge_func}({name})" for name, (_, merge_func) in summaries.items()
    }
    return (
        branched_df.groupBy("_branch", *keys)
        .agg(*named_columns(**partial_aggs))
        .groupBy(*keys)
        .agg(*named_columns(**final_aggs))
    )
