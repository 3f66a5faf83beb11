"""Test that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bankstrata.model.sources import ACCOUNTS
from bankstrata.sources.archive import Archive
from bankstrata.statements import build_statement
from bankstrata.storage.table import Table
from bankstrata.streaming.accounts import REJECTED as REJECTED_ACCOUNTS
from bankstrata.streaming.accounts import AccountUpsert
from bankstrata.streaming.bursts import BurstDetector
from bankstrata.streaming.ingest import REJECTED as REJECTED_TRANSACTIONS
from bankstrata.streaming.ingest import TransactionIngest
from bankstrata.streaming.quality import QualityMonitor
from bankstrata.streaming.transfers import TransferMatcher
from tests.flawless import bank
from tests.support import (
    ARCHIVE_TABLES,
    DAY_1,
    create_arrow_table,
    assert_same_rows,
    create_df,
    records,
    run_sql,
    to_sorted_tuples,
)

JOBS = {
    "stream_transactions_ingest": TransactionIngest,
    "stream_accounts_upsert": AccountUpsert,
    "stream_quality_monitor": QualityMonitor,
    "stream_transfer_pairs": TransferMatcher,
    "stream_debit_bursts": BurstDetector,
}

MIDNIGHT = datetime(2025, 3, 9)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def feed(job, inbox, *batches: list[dict]) -> None:
    """Write and process each batch in order. Each dict overrides fields of the source's default valid row."""
    source_name = job.source.name
    for batch in batches:
        rows = [
            {"extracted_at": DAY_1, "record_no": 1, **row}
            for row in bank(**{source_name: batch})[source_name]
        ]
        pq.write_table(
            create_arrow_table(ARCHIVE_TABLES[source_name], rows),
            inbox / f"{len(list(inbox.iterdir()))}.parquet",
        )
        job.catch_up()


def after_midnight(**offset) -> dict:
    return {"transaction_date_time": MIDNIGHT + timedelta(**offset)}


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_sql_after_out_of_order_input_and_mid_batch_crash(
    spark, store, inbox, damaged_dir, monkeypatch, name
):
    def create_job():
        if JOBS[name] is TransactionIngest:
            return TransactionIngest(
                store, Archive(spark, damaged_dir).latest(ACCOUNTS), str(inbox)
            )
        return JOBS[name](store, str(inbox))

    source_table = pq.read_table(f"{damaged_dir}/{JOBS[name].source.name}.parquet")
    shuffled_indices = random.Random(3).sample(
        range(source_table.num_rows), source_table.num_rows
    )
    for part in range(3):
        pq.write_table(
            source_table.take(shuffled_indices[part::3]), inbox / f"{part}.parquet"
        )

    original_publish = Table.publish

    def crash_after_publishing(table, number, *args, **kwargs):
        original_publish(table, number, *args, **kwargs)
        if number == 1:
            raise RuntimeError("planned crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned crash"
    ):
        patch.setattr(Table, "publish", crash_after_publishing)
        create_job().catch_up(files_per_batch=1)
    create_job().catch_up(files_per_batch=1)

    result_df = create_job().result()
    assert_same_rows(
        records(result_df),
        run_sql(damaged_dir, build_statement(name)),
        result_df.columns,
    )


def test_late_debit_merges_two_sessions_across_midnight(store, inbox):
    def make_debit(minutes: float, **overrides) -> dict:
        return {
            "transaction_id": f"TXN{minutes}",
            **after_midnight(minutes=minutes),
            **overrides,
        }

    job = BurstDetector(store, str(inbox))
    feed(
        job,
        inbox,
        [
            make_debit(-10),
            make_debit(-5),
            make_debit(5),
            make_debit(6),
            make_debit(7),
            make_debit(12.001),
        ],
    )
    assert to_sorted_tuples(job.result(), "first_at", "debit_count") == [
        ("2025-03-09 00:05:00", 3)
    ]
    feed(
        job,
        inbox,
        [],
        [make_debit(0)],
        [make_debit(6, is_flagged=True), make_debit(7)],
        [make_debit(6, is_flagged=True)],
    )
    assert to_sorted_tuples(job.result()) == [
        ("ACC1", "2025-03-08 23:50:00", "2025-03-09 00:07:00", 6, 1)
    ]


def test_transfer_legs_match_within_24_hours_regardless_of_arrival_order(store, inbox):
    def make_credit(transaction_id: str, **offset) -> dict:
        credit_fields = {
            "account_id": "ACC2",
            "counterpart_account_id": "ACC1",
            "debit_credit": "C",
        }
        return {
            "transaction_id": transaction_id,
            "transaction_type": "Transfer",
            **credit_fields,
            **after_midnight(**offset),
        }

    debit = {
        "transaction_type": "Wire Transfer",
        "counterpart_account_id": " ACC2",
        **after_midnight(),
    }
    job = TransferMatcher(store, str(inbox))
    feed(
        job,
        inbox,
        [
            make_credit("at once"),
            make_credit("too early", microseconds=-1),
            {**make_credit("other amount"), "amount": 11},
        ],
        [debit],
        [
            debit,
            make_credit("at once"),
            make_credit("just in time", hours=24),
            make_credit("too late", hours=24, microseconds=1),
        ],
    )
    assert to_sorted_tuples(job.result(), "credit_transaction_id") == [
        ("at once",),
        ("just in time",),
    ]


def test_ingest_quarantines_invalid_records_with_reason(spark, store, inbox):
    job = TransactionIngest(
        store, create_df(spark, ACCOUNTS.columns, bank()["cbs_accounts"]), str(inbox)
    )
    batch = [
        {},
        {"record_no": 2},
        {"record_no": 3, "transaction_id": None},
        {"record_no": 4, "account_id": "ACC9"},
    ]
    feed(job, inbox, batch + batch, batch)
    assert to_sorted_tuples(job.result(), "record_no", "customer_id") == [
        (1, "CUST1"),
        (2, "CUST1"),
    ]
    assert to_sorted_tuples(store.table(REJECTED_TRANSACTIONS).read(), "reason") == [
        ("bad_key",),
        ("unknown_account",),
    ]


def test_account_upsert_skips_stale_and_invalid_records(store, inbox):
    job = AccountUpsert(store, str(inbox))
    feed(
        job,
        inbox,
        [{"record_no": 5}],
        [{"record_no": 6, "account_status": "Frozen"}],
        [
            {"record_no": 7, "updated_at": "2025-01-31"},
            {"updated_at": None},
            {"updated_at": "2030-01-01"},
        ],
    )
    assert to_sorted_tuples(job.result(), "record_no", "account_status") == [
        (6, "Frozen")
    ]
    assert to_sorted_tuples(store.table(REJECTED_ACCOUNTS).read(), "reason") == [
        ("future_change_time",),
        ("no_change_time",),
    ]
