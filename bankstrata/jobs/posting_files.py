"""Ingest raw, partly damaged posting files, which arrive as one row per line in `cbs_csv_lines.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankstrata.model.columns import TableSpec, to_ddl, select_columns
from bankstrata.model.sources import TRANSACTIONS
from bankstrata.operators.joins import join_dimension
from bankstrata.session import new_scratch_path
from bankstrata.sources.csv_lines import LINE_COLUMNS, LineFormat
from bankstrata.storage.table import Store

POSTING_FORMAT = LineFormat(TRANSACTIONS.columns, time_columns=["transaction_time"])

POSTINGS = TableSpec(
    "bronze.posting_files",
    {**select_columns(LINE_COLUMNS, ["file_name", "line_no"]), **TRANSACTIONS.columns},
)
BAD_LINES = TableSpec("quarantine.posting_lines", {**LINE_COLUMNS, "reason": "string"})
FILE_ERRORS = TableSpec(
    "etl.file_error_log", {"file_name": "string", "error_description": "string"}
)


def ingest_posting_files(store: Store, lines_df: DataFrame, number: int) -> None:
    """Ingest complete files as load `number`: quarantine malformed lines, log rejected files, and store the rest.

    Writes to all three tables are idempotent, so an interrupted load can safely be retried.
    """
    bad_lines_table, errors_table, postings_table = map(
        store.table, (BAD_LINES, FILE_ERRORS, POSTINGS)
    )
    bad_lines_table.write_once(number, POSTING_FORMAT.rejects(lines_df))

    error_expr = "format_string('File refused: %d bad lines, the first at line %d.', bad_lines, first_bad_line)"
    rejected_files_df = POSTING_FORMAT.verdicts(
        bad_lines_table.read(after=number - 1)
    ).filter("refused")
    errors_table.write_once(
        number,
        rejected_files_df.selectExpr("file_name", f"{error_expr} AS error_description"),
    )

    rejected_names_df = errors_table.read(after=number - 1).select("file_name")
    accepted_file_lines_df = join_dimension(
        lines_df, rejected_names_df, "file_name", "left_anti", profile=lines_df
    )
    postings_table.write_once(number, POSTING_FORMAT.records(accepted_file_lines_df))


def accepted_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed valid records from every file with at most ten malformed lines."""
    store = Store(spark, new_scratch_path(spark, "posting-files"))
    ingest_posting_files(store, _read_csv_lines(spark, data_dir), number=1)
    return store.table(POSTINGS).read()


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's malformed line count, first malformed line and rejection status."""
    return POSTING_FORMAT.verdicts(_read_csv_lines(spark, data_dir))


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(to_ddl(LINE_COLUMNS)).parquet(
        f"{data_dir}/cbs_csv_lines.parquet"
    )
