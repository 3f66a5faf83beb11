"""Handle late-arriving accounts by quarantining orphan postings and releasing them once the account arrives."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.dates import to_ordinal_micros
from bankstrata.functions.sql import literal
from bankstrata.model.columns import TableSpec
from bankstrata.model.sources import ACCOUNTS, ARRIVAL_COLUMNS, TRANSACTIONS
from bankstrata.operators.frames import explode_variants_where, union_all
from bankstrata.operators.joins import with_match_flag, prune_by_keys
from bankstrata.operators.newest import oldest_per_key
from bankstrata.session import new_scratch_path
from bankstrata.sources.archive import Archive
from bankstrata.storage.drafts import PART_COLUMN
from bankstrata.storage.table import Store

_POSTING_COLUMNS = {**TRANSACTIONS.columns, **ARRIVAL_COLUMNS}
_COLUMNS = {
    **_POSTING_COLUMNS,
    "quarantined_at": "timestamp_ntz",
    "released_at": "timestamp_ntz",
}

ADMITTED = TableSpec("postings.admitted", _COLUMNS)
QUARANTINED = TableSpec("quarantine.early_postings", _COLUMNS, key=("transaction_id",))


def admit_postings(
    store: Store, incoming_df: DataFrame, accounts_df: DataFrame, run_at: datetime
) -> None:
    """Validate new and quarantined postings against the accounts known at `run_at`. Runs are idempotent.

    Transactions are deduplicated to their earliest record and admitted once: on arrival or on release from quarantine.
    """
    load_number = to_ordinal_micros(run_at)
    admitted_table = store.table(ADMITTED).before(load_number)
    quarantine_table = store.table(QUARANTINED).before(load_number)

    keyed_df = incoming_df.filter("transaction_id IS NOT NULL")
    existing_ids_df = union_all(
        table.scan().select("transaction_id")
        for table in (admitted_table, quarantine_table)
    )
    deduplicated_df = oldest_per_key(
        keyed_df, ["transaction_id"], ["extracted_at", "record_no"]
    )
    new_df = deduplicated_df.join(
        prune_by_keys(existing_ids_df, keyed_df.select("transaction_id")),
        "transaction_id",
        "left_anti",
    )
    unreleased_df = quarantine_table.read().filter("released_at IS NULL")

    account_ids_df = accounts_df.select("account_id").distinct()
    profile_df = union_all([keyed_df, quarantine_table.scan()])
    candidates_df = with_match_flag(
        union_all([new_df, unreleased_df]),
        account_ids_df,
        "account_id",
        "is_known",
        profile_df,
    )
    classified_df = candidates_df.selectExpr(
        *_POSTING_COLUMNS,
        f"coalesce(quarantined_at, if(is_known, NULL, {literal(run_at)})) AS quarantined_at",
        f"if(is_known AND quarantined_at IS NOT NULL, {literal(run_at)}, NULL) AS released_at",
    )
    destinations = {
        ADMITTED: "quarantined_at IS NULL OR released_at IS NOT NULL",
        QUARANTINED: f"{literal(run_at)} IN (quarantined_at, released_at)",
    }
    routes = [
        (condition, {PART_COLUMN: literal(spec.name)})
        for spec, condition in destinations.items()
    ]
    store.route_once(
        load_number,
        explode_variants_where(classified_df, ["*"], routes),
        destinations,
        order="transaction_id",
    )


def quarantine_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction that was ever quarantined, with its quarantine time and release time, if any."""
    archive = Archive(spark, data_dir)
    store = Store(spark, new_scratch_path(spark, "orphans"))
    for delivered_at in archive.deliveries(TRANSACTIONS, ACCOUNTS):
        accounts_df = archive.history(ACCOUNTS).filter(
            f"extracted_at <= {literal(delivered_at)}"
        )
        admit_postings(
            store,
            archive.delivery(TRANSACTIONS, delivered_at),
            accounts_df,
            delivered_at,
        )
    quarantined_df = store.table(QUARANTINED).read()
    return quarantined_df.select(
        "transaction_id", "account_id", "amount", "quarantined_at", "released_at"
    )
