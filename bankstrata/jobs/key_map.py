"""A persisted mapping from business ids to dense surrogate keys, for consumers that require gapless keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.dates import to_ordinal_micros
from bankstrata.functions.sql import literal
from bankstrata.model.columns import TableSpec
from bankstrata.model.sources import TRANSACTIONS
from bankstrata.operators.joins import prune_by_keys
from bankstrata.operators.keys import assign_dense_keys
from bankstrata.session import new_scratch_path
from bankstrata.sources.archive import Archive
from bankstrata.storage.table import Store


class SurrogateKeyMap:
    """An append-only table of immutable surrogate keys, numbered consecutively from 1."""

    def __init__(self, store: Store, business_id: str, key: str):
        columns = {business_id: "string", key: "bigint", "assigned_at": "timestamp_ntz"}
        self.table = store.table(TableSpec(f"keys.{key}", columns))
        self._id = business_id
        self._key = key

    def extend(self, df: DataFrame, assigned_at: datetime) -> None:
        """Assign surrogate keys to the unmapped business ids in `df`, in ascending id order."""
        ids_df = df.select(self._id).dropna()
        new_ids_df = ids_df.distinct().join(
            prune_by_keys(self.table.read(), ids_df), self._id, "left_anti"
        )
        max_key = self.table.note().get("highest_key", 0)
        keyed_df = assign_dense_keys(
            new_ids_df, self._id, self._key, max_key, profile=ids_df
        )
        assigned_df = keyed_df.selectExpr("*", f"{literal(assigned_at)} AS assigned_at")
        self.table.write_once(
            to_ordinal_micros(assigned_at),
            assigned_df,
            highest_key=f"greatest(max({self._key}), {max_key})",
        )


def transaction_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key of every transaction id, assigned incrementally per delivery."""
    archive = Archive(spark, data_dir)
    key_map = SurrogateKeyMap(
        Store(spark, new_scratch_path(spark, "key-map")),
        "transaction_id",
        "transaction_key",
    )
    for delivered_at in archive.deliveries(TRANSACTIONS):
        key_map.extend(archive.delivery(TRANSACTIONS, delivered_at), delivered_at)
    return key_map.table.read()
