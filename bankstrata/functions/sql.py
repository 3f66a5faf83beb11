"""Helpers for building SQL literals and composing SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def literal(value: str | int | float | date | datetime | None) -> str:
    """Format a value as a SQL literal independent of session settings; timestamps have no time zone."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    return str(value)


def is_in(column: str, values: Iterable) -> str:
    """Build an IN predicate, which evaluates to null for null input."""
    return f"({column} IN ({', '.join(map(literal, values))}))"


def any_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Build a CASE expression that returns the label of the first true condition."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {when_clauses} ELSE {literal(otherwise)} END"


def map_values(column: str, mapping: Mapping) -> str:
    """Look up the column's value in a small mapping, returning null if it is not found."""
    pairs = ", ".join(
        f"{literal(key)}, {literal(value)}" for key, value in mapping.items()
    )
    return f"try_element_at(map({pairs}), {column})" if mapping else "NULL"


def named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for `select` or `agg`, aliased by keyword name."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]
