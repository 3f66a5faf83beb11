"""Detect deletions in full-snapshot sources. Keys missing from a snapshot are soft-deleted, never removed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.dates import to_ordinal_micros
from bankstrata.functions.sql import literal, named_columns
from bankstrata.model.columns import TableSpec
from bankstrata.model.sources import SOURCES, Source
from bankstrata.operators.frames import union_all
from bankstrata.session import new_scratch_path, run_concurrently
from bankstrata.sources.archive import Archive
from bankstrata.storage.table import Store

_PRESENCE_COLUMNS = {
    "business_id": "string",
    "first_seen_at": "timestamp_ntz",
    "last_seen_at": "timestamp_ntz",
    "is_deleted": "boolean",
    "deleted_at": "timestamp_ntz",
    "times_revived": "bigint",
}


def apply_full_snapshot(
    presence_df: DataFrame, snapshot_df: DataFrame, delivered_at: datetime
) -> DataFrame:
    """Return the presence table merged with a full snapshot of `business_id`s received at `delivered_at`."""
    timestamp_expr = literal(delivered_at)
    snapshot_ids_df = (
        snapshot_df.dropna().distinct().selectExpr("business_id", "true AS is_listed")
    )
    return presence_df.join(snapshot_ids_df, "business_id", "full").select(
        "business_id",
        *named_columns(
            first_seen_at=f"coalesce(first_seen_at, {timestamp_expr})",
            last_seen_at=f"if(is_listed, {timestamp_expr}, last_seen_at)",
            is_deleted="is_listed IS NULL",
            deleted_at=f"if(is_listed, NULL, coalesce(deleted_at, {timestamp_expr}))",
            times_revived="coalesce(times_revived, 0) + if(is_listed AND is_deleted, 1, 0)",
        ),
    )


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last seen times, soft-delete status and reactivation count of every employee and branch."""
    archive = Archive(spark, data_dir)
    store = Store(spark, new_scratch_path(spark, "presence"))

    def track_presence(source: Source) -> DataFrame:
        table = store.table(TableSpec(f"presence.{source.name}", _PRESENCE_COLUMNS))
        for delivered_at in archive.deliveries(source):
            snapshot_df = archive.delivery(source, delivered_at).selectExpr(
                f"{source.key} AS business_id"
            )
            # A full snapshot updates `last_seen_at` on nearly every row, so overwrite the whole table.
            table.write_once(
                to_ordinal_micros(delivered_at),
                apply_full_snapshot(table.read(), snapshot_df, delivered_at),
                full=True,
            )
        return table.read().selectExpr(f"{literal(source.name)} AS table_name", "*")

    return union_all(
        run_concurrently(
            spark, track_presence, [source for source in SOURCES if source.is_full_list]
        )
    )
