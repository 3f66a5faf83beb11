"""Schemas as ordered mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

Columns = dict[str, str]

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Definition of a stored table. Rows are upserted by `key`; a table without a key is append-only.

    If `partition` is set, each segment has one directory per value of that column.
    """

    name: str
    columns: Columns
    key: tuple[str, ...] = ()
    partition: str | None = None


def to_ddl(columns: Columns) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def get_columns_of_type(columns: Columns, data_type: str) -> list[str]:
    return [name for name in columns if columns[name] == data_type]


def select_columns(columns: Columns, names: Iterable[str]) -> Columns:
    return {name: columns[name] for name in names}


def drop_columns(columns: Columns, *names: str) -> Columns:
    return {name: data_type for name, data_type in columns.items() if name not in names}


def get_business_columns(columns: Columns) -> Columns:
    """Return the schema without the underscore-prefixed audit columns."""
    return {
        name: data_type
        for name, data_type in columns.items()
        if not name.startswith("_")
    }


def conform_to_schema(columns: Columns, expressions: Mapping[str, str]) -> list[str]:
    """Build a select list in schema order: `expressions` are cast to their declared type, other columns pass through.

    This is a single projection, so expressions read the input values rather than each other's results.
    """
    return [
        (
            f"CAST({expressions[name]} AS {data_type}) AS {name}"
            if name in expressions
            else name
        )
        for name, data_type in columns.items()
    ]
