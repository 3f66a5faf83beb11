"""Jobs that persist state between runs apply each change once and are idempotent on rerun."""

from __future__ import annotations

from bankstrata.jobs.key_map import SurrogateKeyMap
from bankstrata.jobs.orphan_replay import ADMITTED, QUARANTINED, admit_postings
from bankstrata.jobs.soft_deletes import missing_keys
from tests.support import (
    ARCHIVE_TABLES,
    DAY_1,
    DAY_2,
    DAY_3,
    create_df,
    to_sorted_tuples,
    write_archive,
)


def test_surrogate_key_map_is_append_only(spark, store):
    for ids, day in [
        (["b", "c", None, "b"], DAY_1),
        (["a", "b"], DAY_2),
        (["a", "b"], DAY_2),
        (["c"], DAY_3),
    ]:
        key_map = SurrogateKeyMap(store, "id", "key")
        key_map.extend(
            create_df(spark, {"id": "string"}, [(value,) for value in ids]), day
        )
    assert to_sorted_tuples(key_map.table.read()) == [
        ("a", 3, str(DAY_2)),
        ("b", 1, str(DAY_1)),
        ("c", 2, str(DAY_1)),
    ]


def test_early_arriving_transaction_is_released_from_quarantine_and_loaded_once(
    spark, store, either_join
):
    def run_batch(day, transactions: dict, account_ids: list[str]) -> None:
        rows = [
            {"transaction_id": txn_id, "account_id": account_id, "extracted_at": day}
            for txn_id, account_id in transactions.items()
        ]
        accounts_df = create_df(
            spark,
            {"account_id": "string"},
            [(account_id,) for account_id in account_ids],
        )
        admit_postings(
            store,
            create_df(spark, ARCHIVE_TABLES["cbs_transactions"], rows),
            accounts_df,
            day,
        )

    run_batch(DAY_1, {"TXN1": "ACC1", "TXN2": "ACC2", "TXN3": None}, ["ACC1", None])
    for day in (DAY_2, DAY_2, DAY_3):
        run_batch(day, {"TXN1": "ACC9", "TXN3": "ACC1"}, ["ACC1", "ACC2", "ACC2"])
    assert to_sorted_tuples(store.table(ADMITTED).read(), "transaction_id") == [
        ("TXN1",),
        ("TXN2",),
    ]
    assert to_sorted_tuples(
        store.table(QUARANTINED).read(),
        "transaction_id",
        "quarantined_at",
        "released_at",
    ) == [
        ("TXN2", str(DAY_1), str(DAY_2)),
        ("TXN3", str(DAY_1), None),
    ]


def test_missing_keys_are_soft_deleted_and_restored_when_they_reappear(spark, tmp_path):
    snapshots = {DAY_1: ["BRN1", "BRN2", "BRN2"], DAY_2: [" "], DAY_3: [" BRN1"]}
    rows = [
        {"branch_id": branch_id, "extracted_at": day}
        for day, branch_ids in snapshots.items()
        for branch_id in branch_ids
    ]
    key_status_df = missing_keys(spark, write_archive(tmp_path, cbs_branches=rows))
    assert to_sorted_tuples(
        key_status_df,
        "business_id",
        "last_seen_at",
        "is_deleted",
        "deleted_at",
        "times_revived",
    ) == [
        ("BRN1", str(DAY_3), False, None, 1),
        ("BRN2", str(DAY_1), True, str(DAY_2), 0),
    ]
