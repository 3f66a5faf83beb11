"""Load, inspect and maintain a warehouse, or run a single job."""

from __future__ import annotations

import argparse
import csv
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from bankstrata import catalogue
from bankstrata.checks.audit_trail import count_log_violations
from bankstrata.checks.completeness import quarantined_rows
from bankstrata.checks.gold import (
    count_constraint_violations,
    check_referential_integrity,
)
from bankstrata.checks.profiles import profile_silver
from bankstrata.checks.silver import silver_findings
from bankstrata.functions.sql import literal
from bankstrata.model.codes import STAFF_EMAIL_DOMAIN
from bankstrata.model.sources import SYSTEMS
from bankstrata.model.tables import DATA_TABLES
from bankstrata.operators.quality import QualityGateError
from bankstrata.plans.compaction import compact
from bankstrata.plans.event_keys import EVENT_TIME_KEY_LOAD
from bankstrata.plans.lineage import get_row_lineage
from bankstrata.plans.load import LAYERS
from bankstrata.plans.reconcile import INTERNAL
from bankstrata.plans.runner import backfill, select_loads, run_loads
from bankstrata.plans.status import get_table_status
from bankstrata.plans.views import publish_views, register_tables
from bankstrata.plans.warehouse import Warehouse
from bankstrata.session import build_session
from bankstrata.sources.archive import Archive
from bankstrata.sources.csv_extracts import CsvExtracts, RefusedExtractError
from bankstrata.storage.audit import STEP_LOG

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a folder is missing, a load is stopped, or a constraint is broken."""
    options = _build_parser().parse_args(argv)
    try:
        return options.command(options) or 0
    except (FileNotFoundError, QualityGateError, RefusedExtractError) as error:
        print(error, file=sys.stderr)
        return 1


def _load(options: Options) -> None:
    """Load the CSV extracts that have come by a time, and show the steps."""
    warehouse = _open(options, create=True)
    loads = (
        select_loads(options.layers, options.systems)
        + [EVENT_TIME_KEY_LOAD] * options.event_time_keys
    )
    run_loads(
        warehouse,
        loads,
        options.time,
        CsvExtracts(warehouse.spark, options.extracts),
        strict=options.strict,
    )
    steps = (
        warehouse.audit.read(STEP_LOG)
        .filter(f"run_at = {literal(options.time)}")
        .orderBy("step_id")
    )
    _show_report(
        steps.select(
            "target_object",
            "step_status",
            *(name for name in steps.columns if name.startswith("rows_")),
        )
    )


def _backfill(options: Options) -> None:
    """Build silver and gold from a Parquet archive of past deliveries."""
    warehouse = _open(options, create=True)
    backfill(warehouse, Archive(warehouse.spark, options.archive))


def _status(options: Options) -> None:
    """Show each table's watermark, size and latest step."""
    _show_report(get_table_status(_open(options)).orderBy("target_object"))


def _check(options: Options) -> int:
    """Write the post-load findings, value profile and quarantine report as Parquet, and verify gold and the logs."""
    warehouse = _open(options)
    now = options.time or max(
        warehouse.watermarks.of(spec).last_loaded for spec in DATA_TABLES
    )

    def stored(name: str, report: DataFrame) -> DataFrame:
        report.write.parquet(f"{options.reports}/{name}")
        return warehouse.spark.read.parquet(f"{options.reports}/{name}")

    stored("silver_values", profile_silver(warehouse))
    stored("quarantined_rows", quarantined_rows(warehouse))
    findings = stored("silver_findings", silver_findings(warehouse, now))
    _show_report(
        findings.groupBy("table_name", "check_name")
        .count()
        .orderBy("table_name", "check_name")
    )
    must_be_empty = (
        stored("gold_keys", check_referential_integrity(warehouse)).filter(
            "orphan_keys > 0"
        ),
        stored("gold_constraints", count_constraint_violations(warehouse)).filter(
            "violations > 0"
        ),
        stored("log_constraints", count_log_violations(warehouse)).filter(
            "violations > 0"
        ),
    )
    faults = [report for report in must_be_empty if not report.isEmpty()]
    for report in faults:
        _show_report(report)
    return 1 if faults else 0


def _views(options: Options) -> None:
    """Publish the analyst views in a database of the session's catalog."""
    publish_views(_open(options), options.database)


def _query(options: Options) -> None:
    """Query the views, or tables such as silver_cbs_accounts or etl_dq_log, and print every row as CSV."""
    warehouse = _open(options)
    register_tables(warehouse)
    result = warehouse.spark.sql(options.sql)
    if options.output:
        result.write.parquet(options.output)
        return
    printer = csv.writer(sys.stdout, lineterminator="\n")
    printer.writerow(result.columns)
    printer.writerows(result.toLocalIterator())


def _trace(options: Options) -> None:
    """Show where the gold rows of one business id came from: batches, extract and source record."""
    _show_report(
        get_row_lineage(_open(options))
        .filter(f"business_id = {literal(options.id)}")
        .orderBy("inserted_at")
    )


def _compact(options: Options) -> None:
    """Fold each updatable table into one segment, and list the folders that are no longer needed."""
    warehouse = _open(options)
    compact(warehouse)
    for spec in DATA_TABLES:
        for folder in warehouse.table(spec).superseded():
            print(folder)


def _jobs(options: Options) -> None:
    """List the jobs and what each returns."""
    for name, job in catalogue.jobs().items():
        print(f"{name}\n    {catalogue.summary(job)}")


def _run(options: Options) -> None:
    """Run one job over an archive and write its result as Parquet."""
    options.job(build_session(options.master), options.archive).write.parquet(
        options.output
    )


def _open(options: Options, create: bool = False) -> Warehouse:
    spark = build_session(options.master)
    if not create and not Warehouse.exists(spark, options.warehouse):
        raise FileNotFoundError(f"There is no warehouse in {options.warehouse}.")
    return Warehouse(spark, options.warehouse, email_domain=options.email_domain)


def _show_report(report: DataFrame) -> None:
    """Print the whole of a summary, which has a row per table, step or check."""
    report.show(2**31 - 1, truncate=False)


def _job(name: str) -> catalogue.Job:
    known = catalogue.jobs()
    if name not in known:
        raise argparse.ArgumentTypeError(
            f"there is no job {name}; the command 'jobs' lists them"
        )
    return known[name]


def _local_time(text: str) -> datetime:
    try:
        moment = datetime.fromisoformat(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            "expected a time such as 2025-06-30T22:00"
        ) from error
    if moment.tzinfo:
        raise argparse.ArgumentTypeError(
            "the extracts have no time zone, so the load time cannot have one"
        )
    return moment


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bankstrata", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    parser.add_argument(
        "--email-domain",
        default=STAFF_EMAIL_DOMAIN,
        help="where staff email addresses are",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    arguments = {
        "warehouse": {"help": "the warehouse folder"},
        "extracts": {"help": "the folder that the source systems deliver to"},
        "time": {
            "type": _local_time,
            "help": "when the delivery was extracted, such as 2025-06-30T22:00",
        },
        "archive": {"help": "a folder with one Parquet table per source"},
        "reports": {"help": "a new folder for the reports"},
        "database": {"help": "an existing database"},
        "sql": {"help": "a Spark SQL query"},
        "id": {
            "help": "the id of a customer, employee, branch, account, transaction or loan"
        },
        "job": {"type": _job, "help": "a name such as analytics.loans.funnel"},
        "output": {"help": "a new folder for the result"},
    }

    def add(
        function: Callable[[Options], int | None], *names: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            function.__name__.lstrip("_"), help=function.__doc__
        )
        command.set_defaults(command=function)
        for name in names:
            command.add_argument(name, **arguments[name])
        return command

    load = add(_load, "warehouse", "extracts", "time")
    load.add_argument(
        "--strict",
        action="store_true",
        help="stop at a critical fault instead of quarantining",
    )
    load.add_argument("--layers", nargs="+", choices=LAYERS)
    load.add_argument(
        "--systems",
        nargs="+",
        choices=(*SYSTEMS, INTERNAL),
        help=f"{INTERNAL} reconciles keys",
    )
    load.add_argument(
        "--event-time-keys",
        action="store_true",
        help="also key transactions by when they happened",
    )
    add(_backfill, "warehouse", "archive")
    add(_status, "warehouse")
    check = add(_check, "warehouse", "reports")
    check.add_argument(
        "--time",
        type=_local_time,
        help="what counts as now; by default the latest load",
    )
    add(_views, "warehouse", "database")
    add(_query, "warehouse", "sql").add_argument(
        "--output", help="a new folder to write Parquet to instead"
    )
    add(_trace, "warehouse", "id")
    add(_compact, "warehouse")
    add(_jobs)
    add(_run, "job", "archive", "output")
    return parser
