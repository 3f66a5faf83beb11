"""Every job that has a DuckDB reference query returns the same rows as that query."""

from __future__ import annotations

import pytest

from bankstrata.analytics import accounts, customers, loans, payments, staff, star
from bankstrata.checks import completeness, gold, keys, profiles, text, values
from bankstrata.jobs import (
    bronze_tables,
    gold_tables,
    key_map,
    orphan_replay,
    posting_files,
    quality_logs,
    runs,
    silver_tables,
    soft_deletes,
)
from bankstrata.jobs.replay import replay_from_csv
from bankstrata.model.tables import SILVER_TABLES
from bankstrata.plans.load import LAYERS
from bankstrata.plans.runner import ALL_LOADS
from bankstrata.statements import build_statement
from bankstrata.streaming import accounts as account_stream
from bankstrata.streaming import bursts, ingest, quality, transfers
from tests.flawless import bank
from tests.support import DAY_2, assert_same_rows, records, run_sql, write_archive

REPORTS = {
    "csv_ingest_transactions": posting_files.accepted_postings,
    "csv_reject_report": posting_files.reject_report,
    "check_duplicate_keys": keys.duplicate_keys,
    "check_key_format": keys.key_format,
    "check_foreign_keys": keys.foreign_keys,
    "check_text_hygiene": text.text_hygiene,
    "check_column_lengths": text.column_lengths,
    "check_email_format": text.email_format,
    "check_chronology": values.chronology,
    "check_balance_identity": values.balance_identity,
    "check_value_ranges": values.value_ranges,
    "check_primary_accounts": values.primary_accounts,
    "check_employee_active_flag": values.employee_active_flag,
    "check_loan_lifecycle": values.loan_lifecycle,
    "check_loan_payment": values.loan_payment,
    "profile_values": profiles.code_values,
    "watermark_missed_rows": completeness.watermark_misses,
    "orphan_transactions_replay": orphan_replay.quarantine_history,
    "soft_delete_missing_keys": soft_deletes.missing_keys,
    "surrogate_key_map": key_map.transaction_keys,
    "account_status_history": accounts.status_history,
    "account_average_daily_balance": accounts.average_daily_balance,
    "ledger_continuity": accounts.ledger_continuity,
    "dormant_accounts": accounts.dormant,
    "customer_overview": customers.overview,
    "customer_change_classes": customers.change_classes,
    "customer_identity_clusters": customers.identity_clusters,
    "employee_reporting_chain": staff.reporting_chain,
    "branch_monthly_flows": payments.branch_monthly_flows,
    "top_merchants_by_segment": payments.top_merchants,
    "transactions_as_of_lookup": payments.as_of_lookup,
    "flagged_funds_trace": payments.flagged_funds_trace,
    "loan_funnel": loans.funnel,
    "loan_delinquency_aging": loans.delinquency_aging,
    "loan_status_roll_rates": loans.status_roll_rates,
    "loan_cash_flow_schedule": loans.cash_flow_schedule,
    "stream_transactions_ingest": ingest.landed_transactions,
    "stream_accounts_upsert": account_stream.current_accounts,
    "stream_quality_monitor": quality.daily_quality,
    "stream_transfer_pairs": transfers.transfer_pairs,
    "stream_debit_bursts": bursts.debit_bursts,
}

SILVER_JOBS = {
    "silver_crm_customers": silver_tables.customers,
    "silver_hrms_employees": silver_tables.employees,
    "silver_cbs_accounts": silver_tables.accounts,
    "silver_cbs_branches": silver_tables.branches,
    "silver_cbs_transactions": silver_tables.transactions,
    "silver_los_loans": silver_tables.loans,
}

WAREHOUSE_JOBS = {
    **SILVER_JOBS,
    "dq_log_customers": quality_logs.customers,
    "dq_log_employees": quality_logs.employees,
    "dq_log_accounts": quality_logs.accounts,
    "dq_log_branches": quality_logs.branches,
    "dq_log_transactions": quality_logs.transactions,
    "dq_log_loans": quality_logs.loans,
    "dq_gate_verdicts": quality_logs.gate_verdicts,
    "silver_quarantine_report": completeness.quarantine_report,
    "transaction_control_totals": completeness.transaction_totals,
    "profile_silver_values": profiles.silver_values,
    "gold_publish_views": gold_tables.view_summary,
    "branch_scorecard": star.branch_scorecard,
    "check_gold_keys": gold.keys,
    "run_fail_fast": runs.strict_run,
    "run_restart_after_stop": runs.recovery_drill,
}

# Jobs that also return generated ids, file names or measured durations, which a reference query cannot reproduce.
PARTIAL_REFERENCE_JOBS = {
    "customer_versions": gold_tables.dim_customers,
    "employee_dimension": gold_tables.dim_employees,
    "branch_dimension": gold_tables.dim_branches,
    "account_versions": gold_tables.dim_accounts,
    "transaction_facts": gold_tables.fact_transactions,
    "loan_facts": gold_tables.fact_loans,
    "branch_key_resolutions": gold_tables.reconciled_keys,
    "event_time_versions": gold_tables.event_time_keys,
    "row_origins": gold_tables.lineage,
    "owner_periods": star.owner_timeline,
    "deleted_entities": star.deletions,
    "bronze_steps": runs.bronze_layer,
    "silver_steps": runs.silver_layer,
    "gold_steps": runs.gold_layer,
    "warehouse_batches": runs.whole_warehouse,
}

BRONZE_JOBS = {
    "crm_customers": bronze_tables.customers,
    "hrms_employees": bronze_tables.employees,
    "cbs_accounts": bronze_tables.accounts,
    "cbs_branches": bronze_tables.branches,
    "cbs_transactions": bronze_tables.transactions,
    "los_loan_applications": bronze_tables.loans,
}


def assert_matches_reference_sql(result_df, archive_dir: str, name: str) -> None:
    expected = run_sql(archive_dir, build_statement(name))
    assert all(list(row) == result_df.columns for row in expected[:1])
    assert_same_rows(records(result_df), expected, result_df.columns)


@pytest.mark.parametrize(
    "archive", ["sample_dir", "damaged_dir", "extreme_dir", "empty_dir"]
)
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference(spark, request, name, archive):
    archive_dir = request.getfixturevalue(archive)
    assert_matches_reference_sql(REPORTS[name](spark, archive_dir), archive_dir, name)


@pytest.mark.parametrize("archive", ["damaged_dir", "empty_dir"])
@pytest.mark.parametrize("name", WAREHOUSE_JOBS)
def test_warehouse_job_matches_reference(spark, request, name, archive):
    archive_dir = request.getfixturevalue(archive)
    assert_matches_reference_sql(
        WAREHOUSE_JOBS[name](spark, archive_dir), archive_dir, name
    )


def test_fail_fast_after_successful_delivery_matches_reference(spark, sample_dir):
    assert_matches_reference_sql(
        runs.strict_run(spark, sample_dir), sample_dir, "run_fail_fast"
    )


@pytest.mark.parametrize("archive", ["damaged_dir", "empty_dir"])
@pytest.mark.parametrize("name", PARTIAL_REFERENCE_JOBS)
def test_job_matches_reference_on_deterministic_columns(spark, request, name, archive):
    archive_dir = request.getfixturevalue(archive)
    result_df = PARTIAL_REFERENCE_JOBS[name](spark, archive_dir)
    compared_columns = [
        column
        for column in result_df.columns
        if not column.endswith(("_key", "batch_id", "_seconds", "_file"))
    ]
    assert_same_rows(
        records(result_df),
        run_sql(archive_dir, build_statement(name)),
        compared_columns,
    )


def test_every_layer_with_extreme_values_and_skipped_deliveries(spark, extreme_dir):
    warehouse = replay_from_csv(spark, extreme_dir, ALL_LOADS)
    successful_steps_df = warehouse.read("etl.step_log").filter(
        "step_status = 'Success' AND source_system <> 'INTERNAL'"
    )
    results_by_query = {
        **{
            name: warehouse.table(spec).read()
            for name, spec in zip(SILVER_JOBS, SILVER_TABLES.values())
        },
        **{
            f"{layer.lower()}_steps": successful_steps_df.filter(f"layer = '{layer}'")
            for layer in LAYERS
        },
        "customer_versions": warehouse.read("gold.dim_customers"),
        "employee_dimension": warehouse.read("gold.dim_employees"),
        "branch_dimension": warehouse.read("gold.dim_branches"),
        "account_versions": warehouse.read("gold.dim_accounts"),
        "transaction_facts": warehouse.read("gold.fact_transactions"),
        "loan_facts": warehouse.read("gold.fact_loan_applications"),
        "quality_scores": warehouse.read("etl.dq_log").filter("attempt = 1"),
        "warehouse_batches": warehouse.read("etl.batch_log"),
    }
    for name, result_df in results_by_query.items():
        expected = run_sql(extreme_dir, build_statement(name))
        assert_same_rows(
            records(result_df),
            expected,
            [column for column in expected[0] if column in result_df.columns],
        )


def test_loads_with_no_staged_rows_are_still_quality_checked_and_logged(
    spark, tmp_path
):
    day_2_record = {"extracted_at": DAY_2}
    tables = bank(
        crm_customers=[],
        hrms_employees=[{"employee_id": None}],
        cbs_transactions=[{"created_at": None}, day_2_record],
        los_loan_applications=[{}, day_2_record],
    )
    archive_dir = write_archive(tmp_path, **tables)
    for name in ("dq_gate_verdicts", "gold_publish_views", "run_restart_after_stop"):
        assert_matches_reference_sql(
            WAREHOUSE_JOBS[name](spark, archive_dir), archive_dir, name
        )


def test_facts_match_reference_without_broadcast_joins(
    spark, damaged_dir, without_broadcast
):
    facts_df = gold_tables.fact_transactions(spark, damaged_dir)
    compared_columns = [
        column for column in facts_df.columns if not column.endswith("_key")
    ]
    assert_same_rows(
        records(facts_df),
        run_sql(damaged_dir, build_statement("transaction_facts")),
        compared_columns,
    )


@pytest.mark.parametrize("source", BRONZE_JOBS)
def test_bronze_job_matches_reference(spark, damaged_dir, source):
    result_df = BRONZE_JOBS[source](spark, damaged_dir)
    rows = records(result_df)
    expected = run_sql(
        damaged_dir,
        f"{build_statement('ingested_records')} WHERE is_stored AND table_name = '{source}'",
    )
    assert_same_rows(
        rows,
        expected,
        [
            name
            for name in result_df.columns
            if name not in ("_source_file", "_batch_id")
        ],
    )

    loads = sorted({(row["_load_timestamp"], row["_batch_id"]) for row in rows})
    assert all(
        earlier[0] < later[0] and earlier[1] < later[1]
        for earlier, later in zip(loads, loads[1:])
    )
    assert all(row["_source_file"] for row in rows)
