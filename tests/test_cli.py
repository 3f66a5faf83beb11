from __future__ import annotations

import pytest

from bankstrata import cli
from bankstrata.model.sources import SOURCES
from bankstrata.sources.archive import Archive
from bankstrata.sources.csv_extracts import CsvExtracts
from tests.flawless import bank
from tests.support import DAY_1, to_sorted_tuples, write_archive


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args) -> tuple[int, str]:
        exit_code = cli.main([str(arg) for arg in args])
        return exit_code, "".join(capsys.readouterr())

    return run_cli


def test_cli_end_to_end(spark, command, tmp_path):
    archive_dir = write_archive(
        tmp_path / "archive",
        **bank(crm_customers=[{"credit_score": 1}, {"customer_id": None}]),
    )
    warehouse_dir = tmp_path / "warehouse"
    extracts_dir = tmp_path / "extracts"
    CsvExtracts(spark, str(extracts_dir)).export(Archive(spark, archive_dir), SOURCES)

    exit_code, output = command("load", warehouse_dir, extracts_dir, DAY_1, "--strict")
    assert exit_code == 1 and "customer_id is null" in output
    exit_code, output = command(
        "load", warehouse_dir, extracts_dir, DAY_1, "--layers", "Silver", "Gold"
    )
    assert exit_code == 0 and "gold.fact_transactions" in output
    assert command("status", warehouse_dir)[1].count("Success") == 18
    assert (
        "Ann Ash"
        in command("query", warehouse_dir, "SELECT customer_name FROM vw_customers")[1]
    )
    assert (
        "50004"
        in command("query", warehouse_dir, "SELECT error_code FROM etl_error_log")[1]
    )
    assert command("query", warehouse_dir, "SELECT * FROM range(250)")[1].split() == [
        "id",
        *map(str, range(250)),
    ]
    command(
        "query",
        warehouse_dir,
        "SELECT * FROM range(250)",
        "--output",
        tmp_path / "result",
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 250
    assert (
        "crm/customers/delivery=20250301T220000"
        in command("trace", warehouse_dir, "CUST1")[1]
    )
    assert "dim_customers" in command("compact", warehouse_dir)[1]

    exit_code, output = command("check", warehouse_dir, tmp_path / "reports")
    assert exit_code == 0 and "credit_score_range" in output
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/reports/quarantined_rows"), "reason"
    ) == [("null_key",)]


def test_lists_and_runs_jobs_by_name(spark, command, tmp_path):
    assert "analytics.loans.funnel\n    How far" in command("jobs")[1]
    assert (
        command(
            "run",
            "analytics.loans.funnel",
            write_archive(tmp_path, **bank()),
            tmp_path / "out",
        )[0]
        == 0
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out"), "month_start", "applications"
    ) == [("2025-01-01", 1)]
    with pytest.raises(SystemExit):
        command("run", "no.such.job", "archive", "out")


def test_fails_on_missing_directories(command, tmp_path):
    exit_code, output = command("status", tmp_path / "mistyped")
    assert (
        exit_code == 1
        and "no warehouse" in output
        and not (tmp_path / "mistyped").exists()
    )
    exit_code, output = command(
        "load", tmp_path / "warehouse", tmp_path / "mistyped", DAY_1
    )
    assert exit_code == 1 and "no extract folder" in output


@pytest.mark.parametrize("time", ["yesterday", "2025-03-01T22:00+01:00"])
def test_load_requires_naive_timestamp(command, time):
    with pytest.raises(SystemExit):
        command("load", "warehouse", "extracts", time)
