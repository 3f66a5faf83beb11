"""Test multi-day loads of a small synthetic bank dataset: table contents, audit logs, failures and recovery."""

from __future__ import annotations

from datetime import datetime

import pytest

from bankstrata.checks.audit_trail import count_log_violations
from bankstrata.checks.gold import (
    count_constraint_violations,
    check_referential_integrity,
)
from bankstrata.model.sources import ACCOUNTS, BRANCHES, CUSTOMERS, EMPLOYEES, SOURCES
from bankstrata.model.tables import (
    BRONZE_TABLES,
    DATA_TABLES,
    DIM_CUSTOMERS,
    FACT_TRANSACTIONS,
    GOLD_TABLES,
    SILVER_TABLES,
    get_surrogate_key,
)
from bankstrata.operators.quality import QualityGateError
from bankstrata.plans.compaction import compact
from bankstrata.plans.event_keys import EVENT_TIME_KEY_LOAD
from bankstrata.plans.feeds import ArchiveFeed
from bankstrata.plans.gold import EmployeeLoad
from bankstrata.plans.lineage import get_row_lineage
from bankstrata.plans.outages import SimulatedOutage, OutageInjector
from bankstrata.plans.runner import (
    ALL_LOADS,
    PREPARED,
    PUBLISHED,
    backfill,
    load_warehouse,
    resolve_required_loads,
    select_loads,
    run_loads,
)
from bankstrata.plans.views import VIEWS, publish_views
from bankstrata.plans.warehouse import Warehouse
from bankstrata.sources.archive import Archive
from bankstrata.sources.csv_extracts import CsvExtracts, RefusedExtractError
from tests.flawless import bank, assign_business_keys
from tests.support import DAY_1, DAY_2, DAY_3, to_sorted_tuples, write_archive

DAYS = (DAY_1, DAY_2, DAY_3)
LISTED_2 = {"extracted_at": DAY_2}
LISTED_3 = {"extracted_at": DAY_3}
CHANGED_2 = {**LISTED_2, "updated_at": "2025-03-02 09:00"}
CHANGED_3 = {**LISTED_3, "updated_at": "2025-03-03 09:00"}
POSTED_2 = {**LISTED_2, "created_at": "2025-03-02 09:00"}
POSTED_3 = {**LISTED_3, "created_at": "2025-03-03 09:00"}

HISTORY = bank(
    crm_customers=[
        {},
        {"email": "new@example.com", "segment": "Premium", **CHANGED_2},
        {"customer_id": "CUST2", "state": None},
        {"customer_id": " CUST2", "state": "", "national_id": "N1", **CHANGED_2},
        {"customer_id": "CUST2", "phone_number": "555-0199", **CHANGED_3},
        {
            "customer_id": "CUST3",
            "onboarding_branch_id": "BRN2",
            "updated_at": "2030-01-01",
        },
        {"customer_id": "CUST3", "segment": "Private", **CHANGED_2},
        {"customer_id": "CUST4", "updated_at": DAY_1, **LISTED_2},
        {"customer_id": "cust5", **CHANGED_2},
        {"customer_id": "CUST6", **CHANGED_3},
    ],
    hrms_employees=[
        {"manager_id": "EMP2"},
        {"employee_id": "EMP2", "first_name": "Cy"},
        {"manager_id": "EMP3", **LISTED_2},
        {"employee_id": "EMP3", "first_name": "Di", **LISTED_2},
    ],
    cbs_branches=[
        {"opened_date": "2001-01-01"},
        {"opened_date": "2002-02-02", "region": "Overruled", **LISTED_3},
        {"opened_date": "2002-02-02", "region": "North", **LISTED_3},
        {"branch_id": "BRN2", **LISTED_3},
    ],
    cbs_accounts=[
        {},
        {"account_id": "ACC2", "customer_id": "CUST6"},
        {"current_balance": 5, **CHANGED_3},
    ],
    cbs_transactions=[
        {},
        {"status": "Reversed", **POSTED_2},
        {"transaction_id": "TXN2", "branch_id": "BRN2", **POSTED_2},
        {"transaction_id": "TXN3", "branch_id": "BRN2", **POSTED_3},
        {"transaction_id": "TXN4", "account_id": "ACC2", **POSTED_3},
    ],
    los_loan_applications=[
        {},
        {"loan_status": "In Arrears", "created_at": "2025-01-09", **CHANGED_2},
        {"loan_status": "Closed", "updated_at": "2025-03-02 23:00", **LISTED_3},
    ],
)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Archive:
    return Archive(spark, write_archive(tmp_path_factory.mktemp("archive"), **HISTORY))


@pytest.fixture(scope="module")
def extracts(spark, archive, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("extracts"))
    CsvExtracts(spark, folder).export(archive, SOURCES)
    return folder


@pytest.fixture(scope="module")
def loaded(spark, extracts, tmp_path_factory) -> Warehouse:
    folder = str(tmp_path_factory.mktemp("loaded") / "a warehouse")
    return [load_warehouse(spark, extracts, folder, day) for day in DAYS][-1]


def snapshot_tables(
    warehouse: Warehouse, tables=DATA_TABLES, ignored_columns=()
) -> dict:
    """Return the sorted rows of each table, excluding `ignored_columns` and the batch ID columns."""
    batch_id_columns = (
        "_batch_id",
        "_bronze_batch_id",
        "_silver_batch_id",
        "_gold_batch_id",
    )
    return {
        spec.name: to_sorted_tuples(
            warehouse.read(spec.name).drop(*batch_id_columns, *ignored_columns)
        )
        for spec in tables
    }


def test_bronze_appends_incremental_records_and_overwrites_full_snapshots(loaded):
    ids = [
        customer_id
        for (customer_id,) in to_sorted_tuples(
            loaded.read("bronze.crm_customers"), "customer_id"
        )
    ]
    assert len(ids) == 9 and " CUST2" in ids and "cust5" in ids and "CUST4" not in ids
    assert to_sorted_tuples(loaded.read("bronze.hrms_employees"), "employee_id") == [
        ("EMP1",),
        ("EMP3",),
    ]


def test_customer_changes_apply_as_scd1_scd2_or_no_op(loaded):
    columns = (
        "customer_id",
        "_valid_from",
        "_valid_to",
        "segment",
        "email",
        "phone_number",
        "national_id",
    )
    assert to_sorted_tuples(loaded.read("gold.dim_customers"), *columns) == [
        (
            "CUST1",
            "2025-03-01",
            "2025-03-02",
            "Retail",
            "new@example.com",
            "555-0100",
            None,
        ),
        ("CUST1", "2025-03-02", None, "Premium", "new@example.com", "555-0100", None),
        (
            "CUST2",
            "2025-03-01",
            None,
            "Retail",
            "someone@example.com",
            "555-0199",
            None,
        ),
        (
            "CUST3",
            "2025-03-01",
            None,
            "Retail",
            "someone@example.com",
            "555-0100",
            None,
        ),
        (
            "CUST6",
            "2025-03-03",
            None,
            "Retail",
            "someone@example.com",
            "555-0100",
            None,
        ),
    ]


def test_late_arriving_branch_is_reconciled(loaded):
    customers_df = loaded.read("gold.dim_customers")
    assert (
        customers_df.join(
            loaded.read("gold.dim_branches"), ["branch_key", "branch_id"]
        ).count()
        == customers_df.count()
    )
    batches_df = loaded.read("etl.batch_log").filter("source_system = 'INTERNAL'")
    assert [
        row_count
        for _, row_count in to_sorted_tuples(
            batches_df, "run_at", "total_rows_processed"
        )
    ] == [4, 2, 2]


def test_original_manager_key_and_deleted_employees_are_retained(loaded):
    employees = {
        row.employee_id: row for row in loaded.read("gold.dim_employees").collect()
    }
    assert (employees["EMP1"].manager_id, employees["EMP1"].manager_name) == (
        "EMP3",
        "Di Birch",
    )
    assert employees["EMP1"].manager_key == employees["EMP2"].employee_key


def test_branch_update_preserves_original_opened_date(loaded):
    branches = to_sorted_tuples(
        loaded.read("gold.dim_branches"), "branch_id", "region", "opened_date"
    )
    assert ("BRN1", "North", "2001-01-01") in branches


def test_facts_retain_load_time_dimension_keys(loaded):
    versions_df = loaded.read("gold.dim_accounts").select("account_key", "_valid_from")
    facts_df = loaded.read("gold.fact_transactions").join(versions_df, "account_key")
    assert to_sorted_tuples(
        facts_df, "transaction_id", "status", "_valid_from", "branch_key IS NOT NULL"
    ) == [
        ("TXN1", "Completed", "2025-03-01", True),
        ("TXN2", "Completed", "2025-03-01", False),
        ("TXN3", "Completed", "2025-03-03", True),
    ]


def test_loan_is_updated_in_place_at_most_once_per_change_date(loaded):
    columns = ("loan_status", "created_at", "_created_at", "_updated_at")
    assert to_sorted_tuples(loaded.read("gold.fact_loan_applications"), *columns) == [
        ("In Arrears", "2025-01-01", str(DAY_1), str(DAY_2))
    ]


def test_surrogate_keys_are_positive_and_increase_across_loads(loaded):
    for spec in GOLD_TABLES.values():
        keys = [
            key
            for _, key in to_sorted_tuples(
                loaded.read(spec.name), "_created_at", get_surrogate_key(spec)
            )
        ]
        assert keys == sorted(set(keys)) and keys[0] > 0
    assert count_constraint_violations(loaded).filter("violations <> 0").isEmpty()
    assert check_referential_integrity(loaded).filter("orphan_keys <> 0").isEmpty()


def test_key_violations_and_orphans_are_quarantined(loaded):
    assert to_sorted_tuples(
        loaded.read("quarantine.crm_customers_bad_keys"), "customer_id"
    ) == [("cust5",)]
    assert to_sorted_tuples(
        loaded.read("quarantine.cbs_branches_bad_keys"), "region"
    ) == [("Overruled",)]
    assert to_sorted_tuples(
        loaded.read("quarantine.cbs_accounts_orphans"), "account_id"
    ) == [("ACC2",)]
    assert to_sorted_tuples(
        loaded.read("quarantine.cbs_transactions_orphans"), "transaction_id"
    ) == [("TXN4",)]
    assert loaded.store.files.names(f"{loaded.store.root}/staging") == []


def test_step_failing_quality_gate_is_retried_in_same_batch(loaded):
    load_filter = (
        f"target_object = 'silver.crm_customers' AND run_at = TIMESTAMP_NTZ '{DAY_2}'"
    )
    steps_df = loaded.read("etl.step_log").filter(load_filter)
    assert to_sorted_tuples(
        steps_df, "attempt", "step_status", "rows_extracted", "rows_updated"
    ) == [
        (1, "Failed", 3, 0),
        (2, "Success", 2, 2),
    ]
    assert steps_df.select("batch_id").distinct().count() == 1
    dq_results_df = loaded.read("etl.dq_log").filter(
        f"{load_filter} AND check_name = 'Invalid PK'"
    )
    assert to_sorted_tuples(dq_results_df, "attempt", "dq_description") == [
        (1, "customer_id does not start with CUST in 1 of 3 rows"),
        (2, None),
    ]
    assert to_sorted_tuples(
        loaded.read("etl.error_log").filter(load_filter), "error_code"
    ) == [(50004,)]


def test_batches_start_in_order_with_parents_first(loaded):
    systems = ("ALL", "CRM", "HRMS", "CBS", "LOS")
    expected_per_run = [
        ("Bronze -> Silver -> Gold", "ALL"),
        *(
            (layer, system)
            for layer in ("Bronze", "Silver", "Gold")
            for system in systems
        ),
        ("Gold", "INTERNAL"),
    ]
    batches = to_sorted_tuples(
        loaded.read("etl.batch_log"), "start_time", "batch_id", "layer", "source_system"
    )
    assert [batch[1:] for batch in batches] == [
        (batch_id, *batch) for batch_id, batch in enumerate(expected_per_run * 3, 1)
    ]


def test_lineage_identifies_source_records_for_inserts_and_overwrites(loaded):
    lineage_df = get_row_lineage(loaded)
    columns = (
        "business_id",
        "inserted_at",
        "inserted_record_no",
        "overwritten_at",
        "overwritten_record_no",
    )
    day_1, day_2, day_3 = map(str, DAYS)
    assert to_sorted_tuples(
        lineage_df.filter("business_id IN ('CUST1', 'CUST2', 'EMP2', 'BRN1', 'TXN1')"),
        *columns,
    ) == [
        ("BRN1", day_1, 1, day_3, 3),
        ("CUST1", day_1, 1, day_2, 2),
        ("CUST1", day_2, 2, None, None),
        ("CUST2", day_1, 3, day_3, 5),
        ("EMP2", day_1, 2, None, None),
        ("TXN1", day_1, 1, None, None),
    ]
    provenance_columns = (
        "substring_index(source_file, '/', -2)",
        "bronze_batch_id",
        "silver_batch_id",
        "gold_batch_id",
    )
    assert to_sorted_tuples(
        lineage_df.filter("business_id = 'EMP2'"), *provenance_columns
    ) == [("employees/delivery=20250301T220000", 4, 9, 14)]


def test_employee_soft_delete_and_restore_leave_other_columns_unchanged(
    spark, tmp_path
):
    employee_rows = [
        {"department": ""},
        {"employee_id": "EMP2"},
        {"employee_id": "EMP3", **LISTED_2},
        LISTED_3,
    ]
    archive = Archive(
        spark, write_archive(tmp_path / "archive", **bank(hrms_employees=employee_rows))
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    snapshots = []
    deleted_by_day = []
    for day in DAYS:
        run_loads(
            warehouse,
            select_loads(["Silver", "Gold"], ["HRMS"]),
            day,
            feed=ArchiveFeed(archive),
        )
        publish_views(warehouse)
        deleted_by_day.append(
            to_sorted_tuples(
                spark.table("vw_employees").filter("is_deleted"),
                "employee_id",
                "deleted_at",
            )
        )
        layer_dfs = (
            warehouse.table(layer[EMPLOYEES]).read().filter("employee_id <> 'EMP3'")
            for layer in (SILVER_TABLES, GOLD_TABLES)
        )
        snapshots.append([to_sorted_tuples(df.drop("_deleted_at")) for df in layer_dfs])
    day_2, day_3 = str(DAY_2), str(DAY_3)
    assert deleted_by_day == [
        [],
        [("EMP1", day_2), ("EMP2", day_2)],
        [("EMP2", day_2), ("EMP3", day_3)],
    ]
    assert snapshots[0] == snapshots[1] == snapshots[2]


def test_event_time_keys_resolve_by_date_and_are_corrected_by_later_versions(
    spark, tmp_path
):
    days = ("2025-02-28", "2025-03-01", "2025-03-02", None)
    transactions = assign_business_keys(
        "transaction_id",
        *({"transaction_date_time": None, "transaction_date": day} for day in days),
    )
    tables = bank(
        cbs_accounts=[{}, {"account_status": "Frozen", **CHANGED_2}],
        cbs_transactions=transactions,
    )
    warehouse = Warehouse(spark, str(tmp_path))
    archive = Archive(spark, write_archive(tmp_path / "archive", **tables))
    for _ in range(2):
        backfill(
            warehouse,
            archive,
            [*resolve_required_loads([FACT_TRANSACTIONS]), EVENT_TIME_KEY_LOAD],
        )
    versions_df = warehouse.read("gold.dim_accounts").selectExpr(
        "account_key AS event_account_key", "account_status"
    )
    event_keys_df = warehouse.read("gold.transaction_event_keys").join(
        versions_df, "event_account_key"
    )
    assert to_sorted_tuples(
        event_keys_df, "transaction_id", "key_basis", "account_status"
    ) == [
        ("TXN1", "earliest", "Active"),
        ("TXN2", "in_force", "Active"),
        ("TXN3", "in_force", "Frozen"),
        ("TXN4", "undated", "Active"),
    ]
    steps_df = warehouse.read("etl.step_log").filter(
        "target_object = 'gold.transaction_event_keys'"
    )
    assert to_sorted_tuples(
        steps_df, "rows_updated", "rows_inserted", "rows_extracted"
    ) == [(0, 4, 4), (1, 0, 1)]


def test_catch_up_loads_bronze_per_delivery_and_silver_and_gold_once(
    spark, extracts, loaded, tmp_path
):
    for day in (DAY_1, DAY_3, DAY_3, DAY_2):
        warehouse = load_warehouse(spark, extracts, str(tmp_path), day)
    assert snapshot_tables(warehouse, BRONZE_TABLES.values()) == snapshot_tables(
        loaded, BRONZE_TABLES.values()
    )
    steps_df = warehouse.read("etl.step_log").filter(
        f"run_at > TIMESTAMP_NTZ '{DAY_1}' AND step_status = 'Success'"
    )
    columns = (
        "target_object",
        "day(delivery_at)",
        "rows_extracted",
        "rows_inserted",
        "rows_updated",
        "rows_expired",
    )
    assert to_sorted_tuples(
        steps_df.filter("source_system IN ('CRM', 'HRMS')"), *columns
    ) == [
        ("bronze.crm_customers", 2, 5, 4, 0, 0),
        ("bronze.crm_customers", 3, 2, 2, 0, 0),
        ("bronze.hrms_employees", 2, 2, 2, 0, 0),
        ("gold.dim_customers", 3, 3, 2, 2, 1),
        ("gold.dim_employees", 2, 2, 1, 1, 0),
        ("silver.crm_customers", 3, 3, 1, 2, 0),
        ("silver.hrms_employees", 2, 2, 1, 1, 0),
    ]
    assert to_sorted_tuples(
        warehouse.read("gold.dim_employees").filter("employee_id = 'EMP3'"),
        "_created_at",
    ) == [(str(DAY_3),)]
    assert to_sorted_tuples(
        warehouse.read("gold.fact_transactions"), "transaction_id"
    ) == [("TXN1",), ("TXN2",), ("TXN3",)]


def test_out_of_order_delivery_is_rejected(spark, archive, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    loads = resolve_required_loads([BRONZE_TABLES[CUSTOMERS]])
    archive_without_day_2 = Archive(
        spark,
        write_archive(tmp_path / "archive", **bank(crm_customers=[{}, CHANGED_3])),
    )
    partial_extracts, complete_extracts = (
        CsvExtracts(spark, str(tmp_path / name)) for name in ("early", "complete")
    )
    partial_extracts.export(archive_without_day_2, [CUSTOMERS])
    complete_extracts.export(archive, [CUSTOMERS])
    run_loads(warehouse, loads, DAY_3, partial_extracts)
    with pytest.raises(RefusedExtractError, match="after a later delivery"):
        run_loads(warehouse, loads, DAY_2, complete_extracts)


@pytest.mark.parametrize(
    "stray_quotes",
    [{5: 1}, {5: 13}, {5: 1, 900: 1}],
    ids=["middle", "last", "closed later"],
)
def test_stray_quote_does_not_silently_drop_records(spark, tmp_path, stray_quotes):
    def write_and_load_extract(day: datetime, quote_positions: dict[int, int]) -> None:
        lines = [
            [f"BRN{line_index}", *[""] * (len(BRANCHES.columns) - 1)]
            for line_index in range(1001)
        ]
        for line_index, field_index in quote_positions.items():
            lines[line_index][field_index] = '"'
        (tmp_path / "cbs").mkdir(exist_ok=True)
        (tmp_path / "cbs" / "branches.csv").write_text("\n".join(map(",".join, lines)))
        run_loads(
            warehouse,
            resolve_required_loads([BRONZE_TABLES[BRANCHES]]),
            day,
            CsvExtracts(spark, str(tmp_path)),
        )

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    write_and_load_extract(DAY_1, {})
    with pytest.raises(RefusedExtractError):
        write_and_load_extract(DAY_2, stray_quotes)
    assert warehouse.read("bronze.cbs_branches").count() == 1000
    assert warehouse.watermarks.of(BRONZE_TABLES[BRANCHES]).last_loaded == DAY_1
    assert warehouse.read("etl.error_log").count() == 1


def test_backfill_matches_nightly_runs(spark, archive, loaded, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for _ in range(2):
        backfill(warehouse, archive)
    tables = [*SILVER_TABLES.values(), *GOLD_TABLES.values()]
    # Ignore _source_file: it points to the archive for backfills and to the extract for nightly runs.
    assert snapshot_tables(warehouse, tables, ["_source_file"]) == snapshot_tables(
        loaded, tables, ["_source_file"]
    )


def test_nightly_runs_resume_after_backfill(spark, extracts, loaded, tmp_path):
    day_1_tables = {
        name: [row for row in rows if "extracted_at" not in row]
        for name, rows in HISTORY.items()
    }
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    loads = resolve_required_loads([SILVER_TABLES[CUSTOMERS]])
    backfill(
        warehouse,
        Archive(spark, write_archive(tmp_path / "archive", **day_1_tables)),
        loads,
    )
    for day in DAYS:
        run_loads(warehouse, loads, day, CsvExtracts(spark, extracts))
    columns = ("customer_id", "segment", "_created_at", "_updated_at")
    assert to_sorted_tuples(
        warehouse.read("silver.crm_customers"), *columns
    ) == to_sorted_tuples(loaded.read("silver.crm_customers"), *columns)


def test_refresh_changed_updates_manager_key(spark, archive, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    backfill(
        warehouse,
        archive,
        [
            *resolve_required_loads([SILVER_TABLES[EMPLOYEES]]),
            EmployeeLoad(refresh_changed=True),
        ],
    )
    employees = {
        row.employee_id: row for row in warehouse.read("gold.dim_employees").collect()
    }
    assert employees["EMP1"].manager_key == employees["EMP3"].employee_key


def test_reruns_and_compaction_preserve_data_and_views_stay_current(
    spark, extracts, loaded, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    spark.sql("CREATE DATABASE IF NOT EXISTS analysts")
    publish_views(warehouse, "analysts")
    assert all(spark.table(f"analysts.{name}").isEmpty() for name in VIEWS)
    for day in (DAY_1, DAY_2, DAY_2, DAY_1, DAY_3, DAY_3):
        for layer in ("Bronze", "Silver", "Gold"):
            run_loads(
                warehouse, select_loads([layer]), day, CsvExtracts(spark, extracts)
            )
            compact(warehouse)
    assert snapshot_tables(warehouse) == snapshot_tables(loaded)
    assert to_sorted_tuples(
        spark.table("analysts.vw_customers").filter("customer_id = 'CUST1'"), "segment"
    ) == [("Premium",)]
    assert spark.table("analysts.vw_transactions").count() == 3
    (compacted_segment,) = warehouse.table(DIM_CUSTOMERS).segments()
    assert (
        f"_segment = '{compacted_segment.name}'"
        in spark.sql("SHOW CREATE TABLE analysts.vw_customers").first()[0]
    )
    assert not any(
        column.startswith("_")
        for name in VIEWS
        for column in spark.table(f"analysts.{name}").columns
    )


def test_run_restarted_at_every_failure_point_matches_uninterrupted_run(
    spark, extracts, loaded, tmp_path
):
    injector = OutageInjector(
        (phase, spec, DAY_2) for phase in (PREPARED, PUBLISHED) for spec in DATA_TABLES
    )
    remaining_days, outage_count = list(DAYS), 0
    while remaining_days:
        warehouse = Warehouse(spark, str(tmp_path))
        try:
            run_loads(
                warehouse,
                ALL_LOADS,
                remaining_days[0],
                CsvExtracts(spark, extracts),
                listener=injector,
            )
            remaining_days.pop(0)
        except SimulatedOutage:
            outage_count += 1
            active_ids = to_sorted_tuples(
                warehouse.table(DIM_CUSTOMERS).read().filter("_is_active"),
                "customer_id",
            )
            assert active_ids == [("CUST1",), ("CUST2",), ("CUST3",)]
    # Four sources deliver on day 2, each loading three layers with two failure points per load.
    assert outage_count == 4 * 3 * 2
    assert snapshot_tables(warehouse) == snapshot_tables(loaded)
    assert all(
        warehouse.row_count(spec) == loaded.row_count(spec) for spec in DATA_TABLES
    )
    assert warehouse.read("quarantine.crm_customers_bad_keys").count() == 1
    assert (
        warehouse.read("etl.step_log").filter("step_status = 'Running'").count()
        == outage_count
    )
    assert count_log_violations(warehouse).filter("violations > 0").isEmpty()


def test_next_run_recovers_from_abandoned_run(spark, extracts, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    loads = resolve_required_loads([FACT_TRANSACTIONS])
    injector = OutageInjector([(PUBLISHED, FACT_TRANSACTIONS, DAY_1)])
    with pytest.raises(SimulatedOutage):
        run_loads(
            warehouse, loads, DAY_1, CsvExtracts(spark, extracts), listener=injector
        )
    run_loads(warehouse, loads, DAY_2, CsvExtracts(spark, extracts))
    assert to_sorted_tuples(
        warehouse.read("gold.fact_transactions"), "transaction_id"
    ) == [("TXN1",), ("TXN2",)]


def test_strict_run_stops_at_quality_gate_and_can_be_resumed(
    spark, extracts, loaded, tmp_path
):
    downstream_tables = [*SILVER_TABLES.values(), *GOLD_TABLES.values()]
    snapshot_before = snapshot_tables(
        load_warehouse(spark, extracts, str(tmp_path), DAY_1, strict=True),
        downstream_tables,
    )
    with pytest.raises(QualityGateError, match="50004"):
        load_warehouse(spark, extracts, str(tmp_path), DAY_2, strict=True)

    warehouse = Warehouse(spark, str(tmp_path))
    assert snapshot_tables(warehouse, downstream_tables) == snapshot_before
    assert warehouse.read("quarantine.crm_customers_bad_keys").isEmpty()
    assert [
        warehouse.watermarks.of(layer[CUSTOMERS]).last_loaded
        for layer in (BRONZE_TABLES, SILVER_TABLES)
    ] == [DAY_2, DAY_1]
    assert to_sorted_tuples(
        warehouse.read("etl.batch_log").filter("load_status <> 'Success'"),
        "layer",
        "source_system",
    ) == [
        ("Bronze -> Silver -> Gold", "ALL"),
        ("Silver", "ALL"),
        ("Silver", "CRM"),
    ]
    assert to_sorted_tuples(
        warehouse.read("etl.dq_log").filter("severity = 'Critical'"), "check_name"
    ) == [("Invalid PK",)]

    for day in (DAY_2, DAY_3):
        resumed_warehouse = load_warehouse(spark, extracts, str(tmp_path), day)
    assert snapshot_tables(resumed_warehouse) == snapshot_tables(loaded)


@pytest.mark.parametrize("source", [BRANCHES, ACCOUNTS], ids=lambda source: source.name)
def test_ten_malformed_records_are_quarantined_and_eleven_fail_the_load(
    spark, tmp_path, source
):
    def write_and_load_extract(malformed_count: int, day: datetime) -> None:
        valid_row = [
            f"{source.key_prefix}1",
            *[""] * (len(source.columns) - 2),
            "2030-01-01",
        ]
        bad_date_row = [
            "soon" if data_type == "date" else field
            for field, data_type in zip(valid_row, source.columns.values())
        ]
        (tmp_path / "cbs").mkdir(exist_ok=True)
        lines = [
            "Header",
            ",".join(valid_row),
            *[",".join(bad_date_row)] * malformed_count,
        ]
        (tmp_path / "cbs" / f"{source.name[4:]}.csv").write_text("\n".join(lines))
        run_loads(
            warehouse,
            resolve_required_loads([BRONZE_TABLES[source]]),
            day,
            CsvExtracts(spark, str(tmp_path)),
        )

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    write_and_load_extract(10, DAY_1)
    with pytest.raises(RefusedExtractError):
        write_and_load_extract(11, DAY_2)
    assert to_sorted_tuples(
        warehouse.table(BRONZE_TABLES[source]).read(), "_load_timestamp"
    ) == [(str(DAY_1),)]
    assert warehouse.watermarks.of(BRONZE_TABLES[source]).last_loaded == DAY_1
    assert (
        warehouse.read(f"quarantine.{source.name}_unreadable")
        .filter("record_text LIKE '%soon%'")
        .count()
        == 10
    )
    assert (
        warehouse.read("etl.error_log")
        .filter("error_description LIKE '%11 unreadable%'")
        .count()
        == 1
    )
