"""Load strategies: compare incoming rows with stored rows to determine what to write.

Each strategy expects one incoming row per business key and performs a single join. It returns the rows as they
should be stored, flagged as `_inserted`, `_updated` or `_expired`. Unchanged incoming rows are returned with no
flag set, so that they can be counted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from bankstrata.functions.changes import was
from bankstrata.functions.sql import literal

IS_WRITTEN = "(_inserted OR _updated OR _expired)"

# Soft-delete markers: the incoming row carries values, not just a delete flag; only the stored row's flag changes.
IS_INCOMING = "_is_offered"
IS_REFLAGGED = "_reflagged"


@dataclass(frozen=True)
class RowCounts:
    """Row counts for a load, by outcome."""

    extracted: int = 0
    inserted: int = 0
    updated: int = 0
    expired: int = 0

    @property
    def rejected(self) -> int:
        """The number of rows that changed nothing. A row that is both overwritten and versioned counts as -1."""
        return self.extracted - self.inserted - self.updated

    @staticmethod
    def metrics(scope: str = "true") -> dict[str, str]:
        """Build the aggregate expressions that count each merge outcome for the rows matching `scope`."""
        flags = {
            "extracted": "NOT _expired",
            "inserted": "_inserted",
            "updated": "_updated",
            "expired": "_expired",
        }
        return {name: f"count_if({scope} AND {flag})" for name, flag in flags.items()}

    @classmethod
    def from_metrics(cls, values: Mapping[str, Any]) -> RowCounts:
        return cls(**{name: values[name] for name in cls.metrics()})


def insert_new(
    stored: DataFrame, incoming: DataFrame, key: str, now: datetime
) -> DataFrame:
    """Insert rows with new keys, leaving stored rows unchanged."""
    return _join_stored(stored.select(key), incoming, key).selectExpr(
        *incoming.columns,
        f"{literal(now)} AS _created_at",
        f"{was(key)} IS NULL AS _inserted",
        "false AS _updated",
        "false AS _expired",
    )


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: str,
    now: datetime,
    replace_when: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Insert new keys and update stored rows where `replace_when` is true (see `functions.changes`).

    An updated row retains the columns in `keep` and its `_created_at`.
    """
    is_new = f"{was(key)} IS NULL"
    flags = (
        f"{is_new} AS _inserted",
        f"NOT {is_new} AND {replace_when} AS _updated",
        "false AS _expired",
    )
    values = (
        f"{value} AS {name}"
        for name, value in _build_upsert_values(incoming, key, now, keep).items()
    )
    return _join_stored(stored, incoming, key).selectExpr(*values, *flags)


def upsert_with_deletions(
    stored: DataFrame,
    incoming: DataFrame,
    key: str,
    now: datetime,
    replace_when: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Upsert with soft deletes, where `_deleted_at` records when a row disappeared from its source.

    If `incoming` has that column, its delete flags are applied, along with the values of rows marked `IS_INCOMING`.
    Otherwise it is a full snapshot: missing keys are soft-deleted at `now`, and keys that reappear are restored. If
    only the flag changes, the row is marked `IS_REFLAGGED` and keeps all other stored values, including audit columns.
    """
    is_snapshot = "_deleted_at" not in incoming.columns
    source_df = (
        incoming.selectExpr("*", f"true AS {IS_INCOMING}") if is_snapshot else incoming
    )
    deleted_at = (
        f"if({IS_INCOMING}, NULL, coalesce({was('_deleted_at')}, {literal(now)}))"
        if is_snapshot
        else "_deleted_at"
    )
    is_stored = f"{was(key)} IS NOT NULL"
    compared_df = (
        _join_stored(stored, source_df, key, "full" if is_snapshot else "left")
        .selectExpr(
            "*",
            f"{deleted_at} AS _flag",
            f"{is_stored} AND {IS_INCOMING} IS TRUE AND {replace_when} AS _updated",
        )
        .selectExpr(
            "*",
            f"{is_stored} AND NOT (_updated OR _flag <=> {was('_deleted_at')}) AS {IS_REFLAGGED}",
        )
    )
    values = (
        (
            f"if({IS_REFLAGGED}, {was(name)}, {value}) AS {name}"
            if name in stored.columns
            else name
        )
        for name, value in _build_upsert_values(
            source_df.drop("_deleted_at"), key, now, keep
        ).items()
    )
    flags = (
        f"NOT {is_stored} AS _inserted",
        "_updated",
        "false AS _expired",
        IS_REFLAGGED,
    )
    return compared_df.selectExpr(*values, "_flag AS _deleted_at", *flags)


def merge_scd2(
    active: DataFrame,
    incoming: DataFrame,
    key: str,
    now: datetime,
    version_when: str,
    overwrite_when: str = "false",
    overwritten: Sequence[str] = (),
) -> DataFrame:
    """Merge incoming rows into a slowly changing dimension, given the `active` version of each key.

    Where `overwrite_when` is true, the `overwritten` columns are updated on the active version (type 1). Where
    `version_when` is true, that version then expires and the incoming row becomes the new version (type 2).
    Validity is a half-open date interval, so it is empty for a version superseded on its first day.
    """
    exists = f"{was(key)} IS NOT NULL"
    now_sql = literal(now)
    today_sql = literal(now.date())
    compared_df = _join_stored(active, incoming, key).selectExpr(
        "*",
        f"{exists} AND {overwrite_when} AS _overwrite",
        f"{exists} AND {version_when} AS _succeed",
    )
    versions_df = compared_df.selectExpr(
        "*",
        f"explode(if(_succeed, array(false, true), array(NOT {exists}))) AS _inserted",
    )

    def build_column_expr(name: str) -> str:
        use_incoming = "_inserted OR _overwrite" if name in overwritten else "_inserted"
        return f"if({use_incoming}, {name}, {was(name)}) AS {name}"

    return versions_df.selectExpr(
        *map(build_column_expr, incoming.columns),
        f"if(_inserted, {now_sql}, {was('_created_at')}) AS _created_at",
        f"if(_inserted, NULL, {now_sql}) AS _updated_at",
        f"if(_inserted, {today_sql}, {was('_valid_from')}) AS _valid_from",
        f"if(_succeed AND NOT _inserted, {today_sql}, NULL) AS _valid_to",
        "_inserted OR NOT _succeed AS _is_active",
        "_inserted",
        "_overwrite AND NOT _inserted AS _updated",
        "_succeed AND NOT _inserted AS _expired",
    )


def _build_upsert_values(
    incoming: DataFrame, key: str, now: datetime, keep: Sequence[str]
) -> dict[str, str]:
    """Build the SQL expression for each column of an inserted or updated row."""
    is_new = f"{was(key)} IS NULL"
    return {
        **{
            name: f"if({is_new}, {name}, {was(name)})" if name in keep else name
            for name in incoming.columns
        },
        "_created_at": f"if({is_new}, {literal(now)}, {was('_created_at')})",
        "_updated_at": f"if({is_new}, NULL, {literal(now)})",
    }


def _join_stored(
    stored: DataFrame, incoming: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Sort-merge join incoming and stored rows. The stored side grows with the table, so it is never broadcast."""
    previous_df = stored.toDF(*map(was, stored.columns)).hint("merge")
    return incoming.join(previous_df, incoming[key] == previous_df[was(key)], how)
