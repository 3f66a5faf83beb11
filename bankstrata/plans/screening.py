"""Identify the few keys in a large delivery that need a join, so the remaining rows can avoid a shuffle."""

from __future__ import annotations

from contextlib import ExitStack
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from bankstrata.functions.sql import named_columns
from bankstrata.model.sources import Source
from bankstrata.model.tables import SILVER_TABLES
from bankstrata.operators.frames import union_all
from bankstrata.operators.joins import (
    MIN_KEY_PRUNING_RATIO,
    estimate_size_bytes,
    is_small,
    prune_by_keys,
    find_unmatched_keys,
)
from bankstrata.plans.warehouse import Warehouse

# Key sets above either limit are not broadcast; the load falls back to a full shuffle.
MAX_SCREENED_KEYS = 1_000_000
MAX_KEY_PRECHECK_BYTES = 16 * 2**20


class KeyPrecheck(ExitStack):
    """Finds unmatched and conflicting keys by reading and shuffling only the key columns of `incoming_df`.

    The resulting key sets are materialised for the duration of the `with` block, so their size is known before
    they are broadcast. A result of None means the optimisation is not worthwhile.
    """

    def __init__(self, warehouse: Warehouse, incoming_df: DataFrame):
        super().__init__()
        self._warehouse = warehouse
        self._arrived = incoming_df

    def stored_keys(self, source: Source) -> DataFrame:
        """Return the distinct keys of a silver table. Keys that are not in the delivery may be pruned."""
        existing_df = self._warehouse.first_copies(SILVER_TABLES[source])
        row_count = self._warehouse.row_count(SILVER_TABLES[source])
        if not is_small(existing_df) and row_count >= MIN_KEY_PRUNING_RATIO * sum(
            self._task_rows
        ):
            existing_df = prune_by_keys(existing_df, self._arrived.select(source.key))
        return existing_df.select(source.key)

    def unknown(self, reference_keys: DataFrame) -> DataFrame | None:
        """Return the incoming keys that have no match in the single-column `reference_keys`."""
        return (
            None
            if is_small(reference_keys)
            else self._if_few(
                find_unmatched_keys(
                    self._arrived, reference_keys, *reference_keys.columns
                )
            )
        )

    def contested(
        self, existing_keys: DataFrame, other_df: DataFrame
    ) -> DataFrame | None:
        """Return the hashes of keys that occur more than once across the delivery, `existing_keys` and `other_df`.

        Hash collisions cause extra rows to be shuffled but do not affect the result. If the delivery uses fewer
        than half of the cores, a full shuffle is cheaper and the check is skipped.
        """
        if (
            is_small(self._arrived)
            or 2 * len(self._task_rows)
            < self._warehouse.spark.sparkContext.defaultParallelism
        ):
            return None
        (key,) = existing_keys.columns
        hashes = union_all(
            df.selectExpr(f"xxhash64({key}) AS _hash")
            for df in (self._arrived, existing_keys, other_df)
        )
        return self._if_few(
            hashes.groupBy("_hash")
            .agg(*named_columns(times="count(*)"))
            .filter("times > 1")
            .select("_hash")
        )

    @cached_property
    def _task_rows(self) -> list[int]:
        """Row counts of the non-empty input partitions."""
        partition_ids = self._arrived.selectExpr("spark_partition_id() AS task")
        return [
            row_count
            for _, row_count in partition_ids.groupBy("task").count().collect()
        ]

    def _if_few(self, keys: DataFrame) -> DataFrame | None:
        staged = self.enter_context(
            self._warehouse.store.draft(keys, {"keys": "count(*)"})
        )
        staged_keys = staged.read()
        can_broadcast = (
            staged.metrics["keys"] <= MAX_SCREENED_KEYS
            and estimate_size_bytes(staged_keys) <= MAX_KEY_PRECHECK_BYTES
        )
        return staged_keys if can_broadcast else None


def split_by_conflicting_keys(
    df: DataFrame, key: str, conflicting_hashes: DataFrame, in_both: str = "false"
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into conflicting and non-conflicting rows using the key hashes from `KeyPrecheck.contested`.

    Rows that match the `in_both` predicate appear in both outputs.
    """
    joined_df = df.join(
        broadcast(conflicting_hashes), expr(f"xxhash64({key}) = _hash"), "left"
    )
    return tuple(
        joined_df.filter(f"_hash IS {null_check} OR {in_both}").drop("_hash")
        for null_check in ("NOT NULL", "NULL")
    )
