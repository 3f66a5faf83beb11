"""Add columns to a DataFrame without colliding with its existing column names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bankstrata.functions.sql import named_columns
from bankstrata.llm.expressions import quote_identifier

MIN_SLICES = 256
SLICES_PER_PARTITION = 4


def pack_row(df: DataFrame, **helper_exprs: str) -> DataFrame:
    """Pack all columns into a `row` struct and add `helper_exprs` as top-level columns."""
    return df.select(*named_columns(row="struct(*)", **helper_exprs))


def unpack_row(df: DataFrame, **result_exprs: str) -> DataFrame:
    """Expand the `row` struct and append `result_exprs`, replacing any columns with the same names."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_exprs
    ]
    return df.selectExpr(
        *(f"row.{quote_identifier(name)}" for name in passthrough_cols),
        *(f"{expr} AS {name}" for name, expr in result_exprs.items()),
    )


def with_running_total(
    df: DataFrame,
    group_col: str,
    amount: str,
    tiebreaker: str,
    terms: DataFrame | None = None,
) -> DataFrame:
    """Add `earlier`, the exclusive running sum of `amount` per group, ordered by the hash `turn`, then `tiebreaker`.

    To handle skew, each group is split into slices by hash range. Each slice is summed in its own window partition and
    offset by the total of the preceding slices, so even a group with most of the rows is spread across all tasks.
    `terms` must have one row per group. It is joined through the slice offsets to avoid another shuffle of `df`.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = (max(MIN_SLICES, SLICES_PER_PARTITION * n_partitions) - 1).bit_length()
    sliced_df = df.selectExpr("*", f"shiftright(turn, {64 - slice_bits}) AS slice")
    offsets_df = (
        sliced_df.groupBy(group_col, "slice")
        .agg(*named_columns(total=f"sum({amount})"))
        .selectExpr(
            group_col,
            "slice",
            f"sum(total) OVER (PARTITION BY {group_col} ORDER BY slice) - total AS slice_start",
        )
    )
    if terms is not None:
        offsets_df = offsets_df.join(terms, group_col)
    slice_sum_expr = f"sum({amount}) OVER (PARTITION BY {group_col}, slice ORDER BY turn, {tiebreaker} ROWS UNBOUNDED PRECEDING)"
    running_total_expr = f"slice_start + {slice_sum_expr} - {amount} AS earlier"
    return sliced_df.join(offsets_df, [group_col, "slice"]).selectExpr(
        "* EXCEPT (slice, slice_start)", running_total_expr
    )
