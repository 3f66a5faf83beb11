"""Change detection: compare each column with its previous value, held in the same row as `was(column)`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from bankstrata.functions.dates import BEGINNING
from bankstrata.functions.sql import any_of, literal
from bankstrata.model.columns import Columns

# Defaults that replace null in comparisons, by data type. Numeric types use 0.
_NULL_DEFAULTS = {
    "string": "''",
    "boolean": "false",
    "date": literal(BEGINNING.date()),
    "timestamp_ntz": literal(BEGINNING),
}


def was(column: str) -> str:
    return f"_was_{column}"


def has_changed(column: str, data_type: str, null_default: str | None = None) -> str:
    """Test whether the value changed, treating null as `null_default` or the type's default. Never evaluates to null."""
    default_expr = null_default or _NULL_DEFAULTS.get(data_type, "0")
    return f"(coalesce({column}, {default_expr}) <> coalesce({was(column)}, {default_expr}))"


def any_changed(
    columns: Columns, null_defaults: Mapping[str, str] | None = None
) -> str:
    """Test whether `has_changed` holds for any column. `null_defaults` overrides the null default per column."""
    return any_of(
        has_changed(name, data_type, (null_defaults or {}).get(name))
        for name, data_type in columns.items()
    )


def is_later(column: str) -> str:
    """Test whether a date or timestamp is strictly later than its previous value, treating null as `BEGINNING`."""
    sentinel_date = literal(BEGINNING.date())
    return f"(coalesce({column}, {sentinel_date}) > coalesce({was(column)}, {sentinel_date}))"


def fingerprint(columns: Sequence[str]) -> str:
    """Build a 128-bit hash to shuffle in place of the columns' exact values. Null is distinct from every value."""
    null_flags = ", ".join(f"{column} IS NULL" for column in columns)
    hash_input = f"struct({', '.join(columns)}, array({null_flags}))"
    return f"struct(xxhash64(1, {hash_input}), xxhash64(2, {hash_input}))"
