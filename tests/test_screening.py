"""Test the key precheck for large deliveries, using synthetic valid and invalid transactions."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from bankstrata.jobs.replay import replay
from bankstrata.model.sources import TRANSACTIONS
from bankstrata.model.tables import BAD_KEY_TABLES, ORPHAN_TABLES, SILVER_TABLES
from bankstrata.operators import joins
from bankstrata.plans.runner import resolve_required_loads
from tests.flawless import bank
from tests.support import DAY_2, setting, to_sorted_tuples, write_archive
from tests.work import (
    find_plan_nodes_with_column,
    count_shuffled_records_with_column,
    capture_staged_write_metrics,
)

DAY_2_FIELDS = {"extracted_at": DAY_2, "created_at": "2025-03-02 09:00"}
VALID_TRANSACTIONS = [
    {"transaction_id": f"TXN{n}", "amount": 1, **(DAY_2_FIELDS if n % 2 else {})}
    for n in range(100, 500)
]
DIRTY_TRANSACTIONS = [
    {"transaction_id": "TXN-twice", "amount": 2, "created_at": "2025-03-01 10:00"},
    {
        "transaction_id": " TXN-twice",
        "amount": 3,
        "created_at": "2025-03-01 09:00",
        "account_id": "ACC-none",
    },
    {"transaction_id": "TXN-stored", "amount": 4},
    {"transaction_id": "TXN-stored", "amount": 5, **DAY_2_FIELDS},
    {
        "transaction_id": "TXN-ahead",
        "amount": 6,
        "created_at": "2030-01-01 00:00",
        "account_id": "ACC-other",
    },
    {"transaction_id": "TXN-ahead", "amount": 7, **DAY_2_FIELDS},
    {"transaction_id": "TXN-orphan", "amount": 8, "account_id": None},
    {"transaction_id": None, "amount": 9},
    {"transaction_id": None, "amount": 9},
]


@pytest.mark.parametrize("lists_fit", [True, False], ids=["screened", "too many keys"])
def test_only_transactions_with_conflicting_ids_are_shuffled(
    spark, tmp_path, monkeypatch, without_broadcast, lists_fit
):
    transactions = random.Random(3).sample(
        VALID_TRANSACTIONS + DIRTY_TRANSACTIONS,
        len(VALID_TRANSACTIONS + DIRTY_TRANSACTIONS),
    )
    archive_dir = write_archive(tmp_path, **bank(cbs_transactions=transactions))
    path = tmp_path / "cbs_transactions.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=10)
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 0)
    if not lists_fit:
        monkeypatch.setattr("bankstrata.plans.screening.MAX_SCREENED_KEYS", 0)
    shuffle_counts = capture_staged_write_metrics(
        monkeypatch,
        "amount",
        lambda df: count_shuffled_records_with_column(df, "amount"),
    )
    with setting(
        spark,
        "spark.sql.files.maxPartitionBytes",
        str(80_000 // spark.sparkContext.defaultParallelism),
    ):
        warehouse = replay(
            spark, archive_dir, resolve_required_loads([SILVER_TABLES[TRANSACTIONS]])
        )

    def read_transactions(tables: dict) -> list[tuple]:
        return to_sorted_tuples(
            warehouse.table(tables[TRANSACTIONS]).read(),
            "transaction_id",
            "int(amount)",
        )

    assert read_transactions(SILVER_TABLES) == [
        ("TXN-stored", 4),
        ("TXN-twice", 2),
        *((row["transaction_id"], 1) for row in VALID_TRANSACTIONS),
    ]
    assert read_transactions(ORPHAN_TABLES) == [("TXN-ahead", 6), ("TXN-orphan", 8)]
    assert read_transactions(BAD_KEY_TABLES) == [(None, 9), (None, 9)]
    key_check_filter = "target_object = 'silver.cbs_transactions' AND attempt = 1 AND check_name = 'PK Null'"
    dq_results_df = warehouse.read("etl.dq_log").filter(key_check_filter)
    assert to_sorted_tuples(
        dq_results_df, "day(checked_at)", "records_checked", "records_failed"
    ) == [(1, 203, 1), (2, 201, 0)]
    assert len(shuffle_counts) == 2 and (
        max(shuffle_counts) <= 4 if lists_fit else min(shuffle_counts) > 200
    )
    assert warehouse.store.files.names(f"{warehouse.store.root}/staging") == []


def test_invalid_keys_are_counted_once_and_all_quarantined_without_extra_scan(
    spark, tmp_path, monkeypatch, without_broadcast
):
    invalid_key_rows = [
        {"transaction_id": key} for key in (None, " ", "once", "twice", "twice")
    ]
    transactions = [
        *VALID_TRANSACTIONS[::2],
        *invalid_key_rows,
        {"transaction_id": "orphan", "account_id": "ACC-none"},
    ]
    archive_dir = write_archive(tmp_path, **bank(cbs_transactions=transactions))
    path = tmp_path / "cbs_transactions.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=5)
    scan_counts = capture_staged_write_metrics(
        monkeypatch,
        "amount",
        lambda df: len(find_plan_nodes_with_column(df, "Scan parquet ", "amount")),
    )
    with setting(
        spark,
        "spark.sql.files.maxPartitionBytes",
        str(80_000 // spark.sparkContext.defaultParallelism),
    ):
        warehouse = replay(
            spark, archive_dir, resolve_required_loads([SILVER_TABLES[TRANSACTIONS]])
        )
    quarantined = to_sorted_tuples(
        warehouse.table(BAD_KEY_TABLES[TRANSACTIONS]).read(), "transaction_id"
    )
    assert quarantined == [
        (None,),
        (None,),
        ("once",),
        ("orphan",),
        ("twice",),
        ("twice",),
    ]
    critical_checks_df = warehouse.read("etl.dq_log").filter("severity = 'Critical'")
    dq_results = to_sorted_tuples(
        critical_checks_df, "check_name", "records_checked", "records_failed"
    )
    assert dq_results == [("Invalid PK", 203, 2), ("PK Null", 203, 1)]
    assert scan_counts == [2]
