"""Assign rows to shards by jump consistent hashing (Lamping and Veach, 2014), using only built-in functions.

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is needed. Going from
n to n + 1 shards moves 1 / (n + 1) of the rows, all of them to the new shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.sql import named_columns
from bankstrata.llm.corpus import read_table, checkpoint_and_release_shuffle
from bankstrata.llm.expressions import let, quote_identifier
from bankstrata.llm.rows import pack_row, unpack_row, with_running_total

NUM_SHARDS = 16

# The multiplier of the published algorithm's linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
# A key needs about ln(shards) jumps. Even with 2**31 shards, the probability of reaching this limit is below 1e-50.
_MAX_JUMPS = 128
_LOW_32_BITS_MASK = f"{2**32 - 1}L"


def jump_hash(key: str, shards: int) -> str:
    """Build a SQL expression that maps a bigint `key` to a shard from 0 to `shards` - 1."""
    if not 0 < shards < 2**31:
        raise ValueError("The number of shards must be a positive int.")
    next_shard = (
        f"floor((walk.next + 1) * ({2**31}D / (shiftrightunsigned(state, 33) + 1)))"
    )
    next_acc = let(
        f"named_struct('state', state, 'shard', walk.next, 'next', {next_shard})",
        state=_next_lcg_state("walk.state"),
    )
    return (
        f"aggregate(sequence(1, {min(shards, _MAX_JUMPS)}), named_struct('state', {key}, 'shard', 0L, 'next', 0L), "
        f"(walk, step) -> if(walk.next < {shards}, {next_acc}, walk), walk -> CAST(walk.shard AS int))"
    )


def shard_for_key(key: str, shards: int) -> str:
    """Build the shard expression for column `key`. Keys are hashed as strings, so type widening moves no rows."""
    return jump_hash(f"xxhash64(CAST({quote_identifier(key)} AS string))", shards)


def assign_shards(
    df: DataFrame,
    shards: int = NUM_SHARDS,
    key: str = "doc_id",
    order_col: str = "doc_id",
) -> DataFrame:
    """Add `shard`, derived from `key`, and `slot`, a contiguous zero-based row index within each shard.

    Slots are ordered by a hash of `order_col`, giving each shard a deterministic pseudorandom order. That column should
    be unique even if `key` is not. All null keys map to the same shard. Rows that match on both columns get adjacent
    slots. Existing `shard` and `slot` columns are replaced and all others preserved. Empty input produces empty output.
    """
    sharded_df = pack_row(
        df,
        shard=shard_for_key(key, shards),
        turn=f"xxhash64('slot', CAST({quote_identifier(order_col)} AS string))",
    )
    return unpack_row(
        with_running_total(
            sharded_df, "shard", "1L", f"row.{quote_identifier(order_col)}"
        ),
        shard="shard",
        slot="earlier",
    )


def plan_resharding(
    df: DataFrame, shards: int, new_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that must move when the shard count changes, with `from_shard` and `to_shard` added."""
    assignments_df = pack_row(
        df, old=shard_for_key(key, shards), new=shard_for_key(key, new_shards)
    )
    return unpack_row(
        assignments_df.filter("old <> new"), from_shard="old", to_shard="new"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet partitioned by shard. Each file holds a sorted range of slots."""
    sharded_df.orderBy("shard", "slot").write.parquet(path, partitionBy="shard")


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Build the shard manifest: each document's size, checksum, shard and slot, and its shard under `shards` + 1.

    The size is the text's length in UTF-8 bytes plus one separator byte. Null text is treated as empty.
    """
    content_expr = "CAST(coalesce(text, '') AS binary)"
    manifest_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        *named_columns(
            size=f"octet_length({content_expr}) + 1L",
            text_crc32=f"crc32({content_expr})",
            law="'key'",
        ),
    )
    grown_shard_expr = f"{shard_for_key('doc_id', shards + 1)} AS grown_shard"
    return assign_shards(
        checkpoint_and_release_shuffle(manifest_df).read(), shards
    ).selectExpr("*", grown_shard_expr)


def _next_lcg_state(state: str) -> str:
    """Build SQL for (`state` * `_LCG_MULTIPLIER` + 1) mod 2**64, in 32-bit halves because Spark raises on overflow."""
    low_factor = (_LCG_MULTIPLIER + 2**31) % 2**32 - 2**31
    high_factor = (_LCG_MULTIPLIER - low_factor) >> 32
    low = f"({state} & {_LOW_32_BITS_MASK})"
    high = f"shiftrightunsigned({state}, 32)"
    low_term = f"({low} * {low_factor}L + 1)"
    cross_terms = f"(({low} * {high_factor}L) & {_LOW_32_BITS_MASK}) + (({high} * {low_factor}L) & {_LOW_32_BITS_MASK})"
    return f"shiftleft(shiftright({low_term}, 32) + {cross_terms}, 32) | ({low_term} & {_LOW_32_BITS_MASK})"
