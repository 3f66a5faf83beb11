"""Equi-joins that broadcast based on estimated size and otherwise handle skew by salting hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from bankstrata.functions.ranges import merge_ranges, in_ranges
from bankstrata.functions.sql import named_columns, is_in, map_values
from bankstrata.operators.skew import compute_hot_key_boundaries

# Within the broadcast threshold, broadcast a dimension this many times smaller than the threshold or the other side.
BROADCAST_SIZE_RATIO = 4

# Hash tables cannot spill, so `join_dimension` caps the build side at this many stored bytes per shuffle partition.
MAX_HASHED_BYTES = 4 * 2**20

# Below this fraction of the broadcast threshold, running in a single task is faster than setting up a shuffle.
SINGLE_PARTITION_FRACTION = 0.1

# Maximum number of unmatched keys that `with_match_flag` inlines in the query plan.
MAX_LISTED_KEYS = 10_000

# The extra passes in `prune_by_keys` only pay off for tables above this multiple of the broadcast threshold.
MIN_PRUNING_RATIO = 32
# Key-only rows are cheap to shuffle, so pruning them also requires this ratio of stored keys to lookup keys.
MIN_KEY_PRUNING_RATIO = 8
# A block groups ids that differ only in their last few characters. The smallest width within the block limit is used.
BLOCK_WIDTHS = (0, 2, 4, 6, 8)
MAX_BROADCAST_BLOCKS = 1_000_000
MAX_COLLECTED_BLOCKS = 10_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate, which is derived from file sizes and does not trigger a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; 0 if broadcasting is off."""
    return max(
        0, spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )


def is_small(rows: DataFrame, times: float = 1) -> bool:
    """Return whether the estimated size is at most the broadcast threshold multiplied by `times`."""
    return (
        estimate_size_bytes(rows) <= get_broadcast_threshold(rows.sparkSession) * times
    )


def coalesce_if_tiny(rows: DataFrame) -> DataFrame:
    """Coalesce a tiny DataFrame to one partition to rank, group and join it without a shuffle. No-op otherwise."""
    return rows.coalesce(1) if is_small(rows, SINGLE_PARTITION_FRACTION) else rows


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    profile: DataFrame | None = None,
    by_hash: bool = False,
) -> DataFrame:
    """Join `rows` to a `dimension` that has one row per `key`; `how` is left, inner, left_semi or left_anti.

    A small dimension is broadcast. Otherwise both sides are shuffled, and each hot key (including null) is salted
    across several tasks, with its dimension row replicated per salt. Hot keys are sampled from `profile`, a DataFrame
    with a similar key distribution that is cheaper to compute than `rows`. It never affects the result.

    `by_hash` avoids sorting wide rows by using a shuffle hash join if a narrow dimension's partitions fit in memory.
    """
    if _is_worth_broadcasting(dimension, rows):
        return rows.join(broadcast(dimension), key, how)

    profile = rows if profile is None else profile
    key_hash = f"xxhash64(CAST({key} AS {rows.schema[key].dataType.simpleString()}))"
    boundaries = (
        {} if is_small(profile) else compute_hot_key_boundaries(profile, key_hash)
    )
    if by_hash and _should_hash_join(dimension):
        dimension = dimension.hint("shuffle_hash")
    elif not boundaries and is_small(dimension):
        # Force a sort-merge join; Spark would otherwise broadcast anything within the threshold.
        dimension = dimension.hint("merge")
    if not boundaries:
        return rows.join(dimension, key, how)
    # Map lookups are linear scans, so only look up hot keys and put the most frequent first.
    salt_counts = {
        hot_key: len(boundaries[hot_key]) + 1
        for hot_key in sorted(boundaries, key=lambda hot_key: -len(boundaries[hot_key]))
    }
    is_hot = is_in(key_hash, salt_counts)
    num_salts = map_values(key_hash, salt_counts)
    salted_df = rows.selectExpr(
        "*",
        f"if({is_hot}, pmod(hash({', '.join(rows.columns)}), {num_salts}), 0) AS _salt",
    )
    replicated_df = dimension.selectExpr(
        "*", f"if({is_hot}, {num_salts}, 1) AS _salts"
    ).selectExpr(*dimension.columns, "explode(sequence(0, _salts - 1)) AS _salt")
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def find_unmatched_keys(
    rows: DataFrame, reference_df: DataFrame, key: str
) -> DataFrame:
    """Return the distinct non-null keys of `rows` that have no match in `reference_df`."""
    input_keys_df = rows.select(key).dropna().distinct()
    reference_keys_df = reference_df.selectExpr(key, "true AS _is_listed")
    return (
        input_keys_df.join(reference_keys_df, key, "left")
        .filter("_is_listed IS NULL")
        .select(key)
    )


def with_match_flag(
    rows: DataFrame,
    reference_df: DataFrame,
    key: str,
    name: str,
    profile: DataFrame | None = None,
    unknown: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column `name` flagging rows whose key exists in `reference_df`, which must be unique on `key`.

    When `reference_df` is too large to broadcast, the unmatched keys are usually few. Finding them shuffles only
    keys, which avoids shuffling the full rows. `profile` is forwarded to `join_dimension`. Pass a precomputed
    `find_unmatched_keys` result for `rows` or a superset as `unknown` if it is small enough to broadcast.
    """
    if unknown is not None:
        flagged_df = rows.join(
            broadcast(unknown.selectExpr(key, "true AS _is_lacking")), key, "left"
        )
        return flagged_df.selectExpr(
            *rows.columns, f"{key} IS NOT NULL AND _is_lacking IS NULL AS {name}"
        )
    reference_keys_df = reference_df.selectExpr(key, "true AS _is_listed")
    if not is_small(reference_keys_df):
        unmatched_keys = find_unmatched_keys(rows, reference_df, key).take(
            MAX_LISTED_KEYS + 1
        )
        if len(unmatched_keys) <= MAX_LISTED_KEYS:
            is_unmatched = (
                is_in(key, (value for (value,) in unmatched_keys))
                if unmatched_keys
                else "false"
            )
            return rows.selectExpr(
                "*", f"{key} IS NOT NULL AND NOT {is_unmatched} AS {name}"
            )
    return join_dimension(rows, reference_keys_df, key, profile=profile).selectExpr(
        *rows.columns, f"_is_listed IS NOT NULL AS {name}"
    )


def prune_by_keys(
    stored: DataFrame, keys_df: DataFrame, max_blocks: int = MAX_BROADCAST_BLOCKS
) -> DataFrame:
    """Prune a large stored table to the rows that may match the single-column `keys_df`, reducing scan and shuffle.

    All matching rows are kept, but false positives are possible. Ids are sequential and stored in order, so a few
    range predicates covering the keys let the reader skip most files and pages. The remaining rows are filtered by a
    broadcast semi-join on a bounded number of 8-byte hashes: of the keys or, if there are too many, of their blocks.
    """
    if is_small(stored, MIN_PRUNING_RATIO):
        return stored
    (key,) = keys_df.columns
    block_exprs = [
        f"xxhash64(left({key}, length({key}) - {width}))" for width in BLOCK_WIDTHS
    ]
    (block_counts,) = keys_df.selectExpr(
        *(f"approx_count_distinct({block_expr})" for block_expr in block_exprs)
    ).collect()

    def choose_block_expr(limit: int) -> str | None:
        return next(
            (
                block_expr
                for block_expr, count in zip(block_exprs, block_counts)
                if count <= limit
            ),
            None,
        )

    by_block = keys_df.dropna().groupBy(
        *named_columns(
            _block=choose_block_expr(MAX_COLLECTED_BLOCKS) or f"length({key})"
        )
    )
    key_ranges = (
        by_block.agg(*named_columns(low=f"min({key})", high=f"max({key})"))
        .drop("_block")
        .collect()
    )
    stored = stored.filter(in_ranges(key, merge_ranges(key_ranges)))
    if block_expr := choose_block_expr(max_blocks):
        block_hashes_df = broadcast(
            keys_df.selectExpr(f"{block_expr} AS _block").distinct()
        )
        return stored.join(block_hashes_df, expr(f"{block_expr} = _block"), "left_semi")
    return stored


def _is_worth_broadcasting(dimension: DataFrame, rows: DataFrame) -> bool:
    if is_small(dimension, 1 / BROADCAST_SIZE_RATIO):
        return True
    return is_small(dimension) and estimate_size_bytes(
        dimension
    ) * BROADCAST_SIZE_RATIO <= estimate_size_bytes(rows)


def _should_hash_join(dimension: DataFrame) -> bool:
    num_partitions = int(
        dimension.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return estimate_size_bytes(dimension) <= MAX_HASHED_BYTES * num_partitions
