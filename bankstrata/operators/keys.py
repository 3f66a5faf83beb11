"""Surrogate key generation for new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from bankstrata.operators.ordered import Ordering, with_position


def fill_surrogate_keys(df: DataFrame, key: str, highest: int) -> DataFrame:
    """Fill null values of `key` with unique surrogate keys above `highest`, without a shuffle. Keys may have gaps.

    Each task generates keys in its own range, so a retried task cannot collide with another.
    Assignment is non-deterministic until written: write the result, then read the keys back from storage.
    """
    return df.withColumn(
        key, expr(f"coalesce({key}, {highest}L + 1 + monotonically_increasing_id())")
    )


def assign_dense_keys(
    ids_df: DataFrame,
    business_key: str,
    key: str,
    highest: int,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive keys from `highest` + 1 to distinct ids in ascending order, without a single-partition sort.

    Range boundaries are sampled from `profile`, a cheaper DataFrame with similar ids, or from `ids_df` by default.
    """
    constant_group = lit(0)
    sample_df = (ids_df if profile is None else profile).withColumn(
        "_all", constant_group
    )
    numbered_df = with_position(
        ids_df.withColumn("_all", constant_group),
        Ordering.sampled(sample_df, "_all", [business_key]),
        key,
    )
    return numbered_df.selectExpr(*ids_df.columns, f"{key} + {highest}L AS {key}")
