"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from bankstrata.model.columns import Columns, to_ddl
from bankstrata.model.sources import ARRIVAL_COLUMNS, SOURCES
from bankstrata.sources.csv_lines import LINE_COLUMNS

DAY_1 = datetime(2025, 3, 1, 22)
DAY_2 = datetime(2025, 3, 2, 22)
DAY_3 = datetime(2025, 3, 3, 22)

ARCHIVE_TABLES = {
    **{source.name: {**source.columns, **ARRIVAL_COLUMNS} for source in SOURCES},
    "cbs_csv_lines": LINE_COLUMNS,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(schema: Columns, rows: list[dict]) -> pa.Table:
    """Build an Arrow table. Missing columns default to null; decimals, dates and timestamps may be strings."""
    assert all(row.keys() <= schema.keys() for row in rows)

    def build_column(name: str, data_type: str) -> pa.Array:
        arrow_type = _ARROW_TYPES.get(data_type) or pa.decimal128(
            *map(int, data_type[len("decimal(") : -1].split(","))
        )
        return pa.array(
            [None if row.get(name) is None else str(row[name]) for row in rows],
            pa.string(),
        ).cast(arrow_type)

    return pa.table(
        {name: build_column(name, data_type) for name, data_type in schema.items()}
    )


def create_df(spark: SparkSession, schema: Columns, rows: list) -> DataFrame:
    """Create a DataFrame from dicts, or from tuples in schema order."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows
    ]
    return spark.createDataFrame(create_arrow_table(schema, row_dicts), to_ddl(schema))


def write_archive(archive_dir: Path, **tables: list[dict]) -> str:
    """Write a Parquet archive and return its path. By default, rows are extracted on `DAY_1` and numbered sequentially."""
    archive_dir.mkdir(exist_ok=True)
    for name, schema in ARCHIVE_TABLES.items():
        rows = tables.pop(name, [])
        if "record_no" in schema:
            rows = [
                {"extracted_at": DAY_1, "record_no": record_no, **row}
                for record_no, row in enumerate(rows, 1)
            ]
        pq.write_table(
            create_arrow_table(schema, rows), archive_dir / f"{name}.parquet"
        )
    assert not tables
    return str(archive_dir)


def run_sql(archive_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against an archive and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in ARCHIVE_TABLES:
            connection.read_parquet(f"{archive_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with decimals, dates and timestamps as strings."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sort_nulls_first(
        tuple(map(_normalize_value, row)) for row in selected_df.collect()
    )


def sort_nulls_first(rows) -> list[tuple]:
    """Sort rows in ascending order with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: list[dict], expected: list[dict], columns: list[str]
) -> None:
    """Assert multiset equality on `columns`. Floats are compared with a tolerance after aligning rows on the other columns."""
    float_columns = [
        name for name in columns if any(isinstance(row[name], float) for row in actual)
    ]
    exact_columns = [name for name in columns if name not in float_columns]

    def project(rows: list[dict], names: list[str]) -> list[tuple]:
        return sort_nulls_first(tuple(row[name] for name in names) for row in rows)

    actual_counts = Counter(project(actual, exact_columns))
    expected_counts = Counter(project(expected, exact_columns))
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])
    if float_columns:
        for actual_row, expected_row in zip(
            project(actual, exact_columns + float_columns),
            project(expected, exact_columns + float_columns),
        ):
            for actual_value, expected_value in zip(
                actual_row[len(exact_columns) :], expected_row[len(exact_columns) :]
            ):
                assert actual_value == (
                    None
                    if expected_value is None
                    else pytest.approx(expected_value, rel=1e-9, abs=1e-6)
                )


def records(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _normalize_value(value):
    return (
        str(value)
        if isinstance(value, Decimal) or hasattr(value, "isoformat")
        else value
    )
