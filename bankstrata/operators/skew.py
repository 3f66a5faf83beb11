"""Detect hot keys: those with too many rows for a single task.

The bounded sample affects only partitioning. Every row is still processed, and results never depend on the sample.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

SAMPLES_PER_SLICE = 32
SLICES_PER_PARTITION = 4
ROWS_PER_SLICE = 2_000_000
MAX_SLICES = 8192


def compute_hot_key_boundaries(
    df: DataFrame, key: str, order: Sequence[str] = ()
) -> dict[Any, list[tuple]]:
    """For each key larger than one slice, return the values of `order` that split its rows into even slices.

    The target slice size is a fraction of a shuffle partition or `ROWS_PER_SLICE` rows, whichever is smaller.
    At most about `MAX_SLICES` boundaries are returned, and none if `df` is too small to be worth sampling. Rows
    with a null in `key` or `order` are ignored.
    """
    row_count = df.count()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(
        MAX_SLICES,
        max(num_partitions * SLICES_PER_PARTITION, row_count // ROWS_PER_SLICE),
    )
    sample_size = num_slices * SAMPLES_PER_SLICE
    if row_count <= sample_size:
        return {}
    sample_df = (
        df.selectExpr(key, *order).sample(sample_size / row_count, seed=0).dropna()
    )
    samples_by_key = defaultdict(list)
    for key_value, *order_values in sample_df.collect():
        samples_by_key[key_value].append(tuple(order_values))
    return {
        key_value: sorted(samples)[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
        for key_value, samples in samples_by_key.items()
        if len(samples) > SAMPLES_PER_SLICE
    }
