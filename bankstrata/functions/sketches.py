"""Fixed-size, mergeable sketches for approximate distinct counts and quantiles without shuffling rows."""

from __future__ import annotations

from bankstrata.model.columns import MONEY

# HyperLogLog with 2^14 registers: a standard error of 0.8 percent.
HLL_PRECISION = 14

# A KLL sketch of this size has a rank error below 0.03 percent at 99 percent confidence.
KLL_SKETCH_SIZE = 16384

# Aggregate functions that merge each type of sketch.
HLL_MERGE_FUNCTION = "hll_union_agg"
KLL_MERGE_FUNCTION = "kll_merge_agg_bigint"


def hash_for_sketch(column: str) -> str:
    """Hash a value of any type, including an empty string, to a bigint that a sketch accepts. Nulls are preserved."""
    return f"if({column} IS NULL, NULL, xxhash64({column}))"


def distinct_sketch(hash_column: str) -> str:
    """Aggregate `hash_for_sketch` values into an HLL sketch for `hll_sketch_estimate`."""
    return f"hll_sketch_agg({hash_column}, {HLL_PRECISION})"


def amount_sketch(column: str) -> str:
    """Aggregate amounts into a KLL sketch as integer cents, so that every quantile is an amount present in the data."""
    return f"kll_sketch_agg_bigint(CAST({column} * 100 AS bigint), {KLL_SKETCH_SIZE})"


def amount_quantile(sketch: str, rank: float) -> str:
    return (
        f"CAST(kll_sketch_get_quantile_bigint({sketch}, {rank}D) * 0.01BD AS {MONEY})"
    )
