"""Maintain a table of current accounts from change records that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.sql import first_matching_label, literal
from bankstrata.functions.text import is_valid_key
from bankstrata.model.columns import TableSpec
from bankstrata.model.sources import ACCOUNTS, ARRIVAL_COLUMNS
from bankstrata.operators.frames import union_all
from bankstrata.operators.joins import prune_by_keys
from bankstrata.operators.newest import newest_per_key
from bankstrata.session import new_scratch_path
from bankstrata.sources.archive import Archive
from bankstrata.storage.drafts import PART_COLUMN
from bankstrata.storage.table import Store
from bankstrata.streaming.job import StreamJob

CURRENT_ACCOUNTS = TableSpec(
    "stream.accounts", {**ACCOUNTS.columns, "record_no": "bigint"}, key=("account_id",)
)
REJECTED = TableSpec(
    "quarantine.stream_accounts",
    {**ACCOUNTS.columns, **ARRIVAL_COLUMNS, "reason": "string"},
)

_REJECTION_REASON = first_matching_label(
    {
        "bad_key": f"NOT {is_valid_key('account_id', ACCOUNTS.key_prefix)}",
        "no_change_time": "updated_at IS NULL",
        "future_change_time": "updated_at > extracted_at",
    }
)


class AccountUpsert(StreamJob):
    """Upserts each account's latest record by `updated_at`, then `record_no`. Ignores stale and duplicate records."""

    source = ACCOUNTS
    columns = (*ACCOUNTS.columns, *ARRIVAL_COLUMNS)
    output = CURRENT_ACCOUNTS

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr("*", f"{_REJECTION_REASON} AS reason")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter("reason IS NULL")
        existing_df = prune_by_keys(
            self.store.table(CURRENT_ACCOUNTS).before(batch_id).scan(),
            valid_df.select("account_id"),
        )
        candidates_df = union_all(
            [
                valid_df,
                existing_df.selectExpr(
                    "account_id", "updated_at", "record_no", "true AS is_old"
                ),
            ]
        )
        latest_df = newest_per_key(
            candidates_df, ["account_id"], ["updated_at", "record_no", "is_old"]
        )
        outputs = {
            REJECTED: batch_df.filter("reason IS NOT NULL"),
            CURRENT_ACCOUNTS: latest_df.filter("is_old IS NULL").drop("is_old"),
        }
        routed_df = union_all(
            df.selectExpr("*", f"{literal(spec.name)} AS {PART_COLUMN}")
            for spec, df in outputs.items()
        )
        self.store.route_once(batch_id, routed_df, outputs, order="account_id")


def current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived account changes through `AccountUpsert`, and return one row per account."""
    return AccountUpsert(Store(spark, new_scratch_path(spark, "stream"))).replay(
        Archive(spark, data_dir)
    )
