"""Loads are prepared concurrently but committed in order. All test records are synthetic."""

from __future__ import annotations

from contextlib import nullcontext
from threading import Event

import pytest

from bankstrata.model.sources import ACCOUNTS, CUSTOMERS, LOANS, TRANSACTIONS
from bankstrata.model.tables import BRONZE_TABLES, DIM_CUSTOMERS, SILVER_TABLES
from bankstrata.plans.bronze import BronzeLoad
from bankstrata.plans.runner import backfill, resolve_required_loads, run_loads
from bankstrata.plans.screening import KeyPrecheck
from bankstrata.plans.silver import SilverLoad
from bankstrata.plans.warehouse import Warehouse
from bankstrata.sources.archive import Archive
from bankstrata.sources.csv_extracts import CsvExtracts
from tests.flawless import bank
from tests.support import DAY_1, DAY_2, to_sorted_tuples, write_archive

TIMEOUT_SECONDS = 60
DAY_2_UPDATE_FIELDS = {"extracted_at": DAY_2, "updated_at": "2025-03-02 09:00"}


@pytest.fixture
def archive(spark, tmp_path):
    customers = [{"segment": "Retail"}, {"segment": "Private", **DAY_2_UPDATE_FIELDS}]
    return Archive(
        spark, write_archive(tmp_path / "archive", **bank(crm_customers=customers))
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def extracts(spark, tmp_path, archive):
    csv_extracts = CsvExtracts(spark, str(tmp_path / "extracts"))
    csv_extracts.export(archive, [CUSTOMERS, LOANS])
    return csv_extracts


def block_first_loan_load(
    monkeypatch, load_class: type, error: Exception | None = None
) -> None:
    """Block the day 1 loan load until the day 2 customer load is prepared, then raise `error` if given."""
    original_prepare = load_class.prepare
    customers_prepared = Event()

    def blocking_prepare(load, context):
        if (load.source, context.delivered_at) == (LOANS, DAY_1):
            assert customers_prepared.wait(TIMEOUT_SECONDS)
            if error:
                raise error
        change = original_prepare(load, context)
        if (load.source, context.delivered_at) == (CUSTOMERS, DAY_2):
            customers_prepared.set()
        return change

    monkeypatch.setattr(load_class, "prepare", blocking_prepare)


def get_logged_steps(warehouse: Warehouse) -> list[tuple]:
    return [
        step[1:]
        for step in to_sorted_tuples(
            warehouse.read("etl.step_log"),
            "step_id",
            "source_system",
            "day(delivery_at)",
        )
    ]


def list_staging_entries(warehouse: Warehouse) -> list[str]:
    return warehouse.store.files.names(f"{warehouse.store.root}/staging")


def test_catch_up_prepares_next_day_without_waiting_for_slowest_extract(
    warehouse, extracts, monkeypatch
):
    block_first_loan_load(monkeypatch, BronzeLoad)
    run_loads(
        warehouse,
        resolve_required_loads([BRONZE_TABLES[CUSTOMERS], BRONZE_TABLES[LOANS]]),
        DAY_2,
        extracts,
    )
    assert get_logged_steps(warehouse) == [("CRM", 1), ("LOS", 1), ("CRM", 2)]
    assert to_sorted_tuples(warehouse.read("bronze.crm_customers"), "segment") == [
        ("Private",),
        ("Retail",),
    ]


def test_failure_discards_loads_prepared_for_next_day(warehouse, extracts, monkeypatch):
    block_first_loan_load(monkeypatch, BronzeLoad, OSError("The disk is gone."))
    with pytest.raises(OSError, match="disk is gone"):
        run_loads(
            warehouse,
            resolve_required_loads([BRONZE_TABLES[CUSTOMERS], BRONZE_TABLES[LOANS]]),
            DAY_2,
            extracts,
        )
    assert to_sorted_tuples(warehouse.read("bronze.crm_customers"), "segment") == [
        ("Retail",)
    ]
    assert warehouse.watermarks.of(BRONZE_TABLES[CUSTOMERS]).last_loaded == DAY_1
    assert list_staging_entries(warehouse) == []


def test_backfill_prepares_silver_ahead_and_loads_each_delivery_into_gold(
    warehouse, archive, monkeypatch
):
    block_first_loan_load(monkeypatch, SilverLoad)
    backfill(
        warehouse,
        archive,
        resolve_required_loads([DIM_CUSTOMERS, SILVER_TABLES[LOANS]]),
    )
    assert get_logged_steps(warehouse) == [
        ("CRM", 1),
        ("LOS", 1),
        ("CRM", 1),
        ("CRM", 2),
        ("CRM", 2),
    ]
    versions = to_sorted_tuples(
        warehouse.read("gold.dim_customers"),
        "day(_valid_from)",
        "segment",
        "_is_active",
    )
    assert versions == [(1, "Retail", False), (2, "Private", True)]


@pytest.mark.parametrize("accounts_fail", [False, True])
def test_transaction_key_precheck_runs_concurrently_with_account_load(
    warehouse, archive, monkeypatch, accounts_fail
):
    original_prepare = SilverLoad.prepare
    precheck_called = Event()

    def blocking_prepare(load, context):
        if load.source is ACCOUNTS:
            assert precheck_called.wait(TIMEOUT_SECONDS)
            if accounts_fail:
                raise OSError("The disk is gone.")
        return original_prepare(load, context)

    monkeypatch.setattr(SilverLoad, "prepare", blocking_prepare)
    monkeypatch.setattr(
        KeyPrecheck,
        "contested",
        lambda precheck, stored, conflicts: precheck_called.set(),
    )
    with (
        pytest.raises(OSError, match="disk is gone") if accounts_fail else nullcontext()
    ):
        backfill(
            warehouse, archive, resolve_required_loads([SILVER_TABLES[TRANSACTIONS]])
        )
    assert to_sorted_tuples(
        warehouse.read("silver.cbs_transactions"), "account_id"
    ) == ([] if accounts_fail else [("ACC1",)])
    assert list_staging_entries(warehouse) == []
