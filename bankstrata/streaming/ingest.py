"""Ingest transaction records exactly once, enriched with their account's owner and branch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.sql import first_matching_label, literal
from bankstrata.functions.text import is_valid_key
from bankstrata.model.columns import TableSpec, select_columns
from bankstrata.model.sources import ACCOUNTS, TRANSACTIONS
from bankstrata.operators.frames import union_all
from bankstrata.operators.joins import join_dimension
from bankstrata.session import new_scratch_path
from bankstrata.sources.archive import Archive
from bankstrata.storage.drafts import PART_COLUMN, materialize
from bankstrata.storage.table import Store
from bankstrata.streaming.job import StreamJob

_TRANSACTION_COLUMNS = (
    "transaction_id",
    "account_id",
    "amount",
    "debit_credit",
    "currency",
    "status",
    "transaction_date_time",
    "created_at",
)
_RECORD_COLUMNS = {
    "record_no": "bigint",
    **select_columns(TRANSACTIONS.columns, _TRANSACTION_COLUMNS),
}
_ACCOUNT_COLUMNS = {
    "customer_id": "string",
    "account_type": "string",
    "home_branch_id": "string",
}

INGESTED_TRANSACTIONS = TableSpec(
    "stream.transactions", {**_RECORD_COLUMNS, **_ACCOUNT_COLUMNS}
)
REJECTED = TableSpec(
    "quarantine.stream_transactions", {**_RECORD_COLUMNS, "reason": "string"}
)


class TransactionIngest(StreamJob):
    """Deduplicates and ingests transaction records. A restated transaction is a new record and is ingested again.

    Records with an invalid key, or with no match in the static `accounts`, are quarantined with a rejection reason.
    """

    source = TRANSACTIONS
    columns = tuple(_RECORD_COLUMNS)
    output = INGESTED_TRANSACTIONS

    def __init__(self, store: Store, accounts: DataFrame, input_dir: str | None = None):
        super().__init__(store, input_dir)
        lookup_df = accounts.selectExpr(
            "account_id", "customer_id", "account_type", "branch_id AS home_branch_id"
        )
        self._accounts = (
            materialize(lookup_df).read().selectExpr("*", "true AS is_known")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Records are numbered on arrival, so filtering on the batch's `record_no` range skips most stored files.
        ((min_record_no, max_record_no),) = batch_df.selectExpr(
            "min(record_no)", "max(record_no)"
        ).collect()
        existing_df = union_all(
            self.store.table(spec).before(batch_id).scan()
            for spec in (INGESTED_TRANSACTIONS, REJECTED)
        )
        existing_keys_df = existing_df.filter(
            f"record_no BETWEEN {literal(min_record_no)} AND {literal(max_record_no)}"
        ).select("record_no")
        new_records_df = batch_df.distinct().join(
            existing_keys_df, "record_no", "left_anti"
        )

        reason_expr = first_matching_label(
            {
                "bad_key": f"NOT {is_valid_key('transaction_id', TRANSACTIONS.key_prefix)}",
                "unknown_account": "is_known IS NULL",
            }
        )
        enriched_df = join_dimension(
            new_records_df, self._accounts, "account_id", profile=batch_df
        )
        validated_df = enriched_df.selectExpr(
            *INGESTED_TRANSACTIONS.columns, f"{reason_expr} AS reason"
        )
        routing_expr = f"if(reason IS NULL, {literal(INGESTED_TRANSACTIONS.name)}, {literal(REJECTED.name)}) AS {PART_COLUMN}"
        self.store.route_once(
            batch_id,
            validated_df.selectExpr("*", routing_expr),
            [REJECTED, INGESTED_TRANSACTIONS],
        )


def landed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived transactions through `TransactionIngest`, and return the ingested records."""
    archive = Archive(spark, data_dir)
    return TransactionIngest(
        Store(spark, new_scratch_path(spark, "stream")), archive.latest(ACCOUNTS)
    ).replay(archive)
