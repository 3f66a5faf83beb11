"""Silver layer: one cleaned, validated row per business key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from bankstrata.functions.changes import any_changed, is_later
from bankstrata.functions.sql import first_matching_label, literal, named_columns
from bankstrata.functions.text import is_valid_key
from bankstrata.model.columns import (
    get_business_columns,
    conform_to_schema,
    select_columns,
)
from bankstrata.model.sources import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    EMPLOYEES,
    LOANS,
    TRANSACTIONS,
    Source,
)
from bankstrata.model.tables import (
    BAD_KEY_TABLES,
    BRONZE_TABLES,
    FUTURE_DATED_TABLES,
    ORPHAN_TABLES,
    SILVER_TABLES,
)
from bankstrata.operators.frames import union_all
from bankstrata.operators.joins import with_match_flag, prune_by_keys, coalesce_if_tiny
from bankstrata.operators.merge import (
    IS_INCOMING,
    IS_REFLAGGED,
    IS_WRITTEN,
    RowCounts,
    insert_new,
    upsert,
    upsert_with_deletions,
)
from bankstrata.operators.newest import newest_per_key, recency_rank
from bankstrata.operators.quality import (
    HAS_CRITICAL_FAILURE,
    Rule,
    enforce_quality_gate,
    build_rule_metrics,
    build_check_results,
    with_failure_flags,
)
from bankstrata.plans.cleaning import clean_ids, clean_values
from bankstrata.plans.feeds import Pending
from bankstrata.plans.load import SILVER_LAYER, PreparedLoad, Load, LoadContext
from bankstrata.plans.quality_rules import (
    GATE_ERROR_CODES,
    IS_DUPLICATE,
    build_quality_rules,
)
from bankstrata.plans.screening import KeyPrecheck, split_by_conflicting_keys
from bankstrata.plans.warehouse import Warehouse
from bankstrata.storage.drafts import PART_COLUMN
from bankstrata.storage.table import get_latest_records

# Output partitions of a load. The first three are mutually exclusive; a row may also be written to the last.
_ACCEPTED = "accepted"
_ORPHANS = "orphans"
_OFFENDERS = "offenders"
_AHEAD = "ahead"
_RERUN = "rerun"

# Deduplication would collapse all null-key records into one, so unvalidated copies bypass it for the quarantine.
_FOR_QUARANTINE = "_for_quarantine"


class SilverLoad(Load):
    """Deduplicate new raw records to the latest per key, then clean, validate and merge them.

    A single pass writes accepted rows, orphans and all invalid-key records to separate partitions, while aggregating
    row counts and quality metrics, both with and without the rows that fail critical rules. Nothing is published
    until the quality gate has checked the metrics. A full snapshot also soft-deletes existing rows missing from it.

    An existing row is updated when `replace_when` is true; without it, the load is append-only. Rows whose `parent`
    is not in the silver layer go to the orphan table and are excluded from quality metrics. With
    `repeats_are_faults`, duplicate keys in a snapshot count as quality failures instead of being silently
    deduplicated. This ranks every row, so use it only for small snapshots.
    """

    layer = SILVER_LAYER
    has_gate = True

    def __init__(
        self,
        source: Source,
        replace_when: str | None = None,
        parent: Source | None = None,
        repeats_are_faults: bool = False,
    ):
        self.source = source
        self.system = source.system
        self.target = SILVER_TABLES[source]
        self.reads_late = (SILVER_TABLES[parent],) if parent else ()
        self.reads = (BRONZE_TABLES[source], *self.reads_late)
        self.load_type = (
            "Incremental: Update & Insert"
            if replace_when
            else "Incremental: Append-Only"
        )
        self._replace_when = replace_when
        self._has_valid_key = is_valid_key(source.key, source.key_prefix)
        self._parent = parent
        self._repeats_are_faults = repeats_are_faults

    def source_object(self, context: LoadContext) -> str:
        return context.feed.name(self.source)

    def prepare(self, context: LoadContext) -> PreparedLoad | None:
        warehouse = context.warehouse
        pending = context.feed.pending(
            self.source, warehouse.watermarks.of(self.target), context.batch.run_at
        )
        if pending is None:
            return None
        source = self.source
        now = pending.now(context.batch.run_at)
        lineage_columns = named_columns(
            _stamp=f"CAST({source.stamp or 'NULL'} AS timestamp_ntz)",
            _record_no="record_no",
            _bronze_batch_id="_batch_id",
        )
        incoming_df = clean_ids(
            pending.rows.select(*source.columns, "_source_file", *lineage_columns),
            source,
        )

        def clean(df: DataFrame) -> DataFrame:
            audit_columns = conform_to_schema(
                select_columns(self.target.columns, self.stamps(context)),
                self.stamps(context),
            )
            return clean_values(df, source, now, warehouse.email_domain).selectExpr(
                "*", *audit_columns
            )

        rules = build_quality_rules(source, now)

        def clean_and_validate(df: DataFrame) -> DataFrame:
            return with_failure_flags(clean(df), rules)

        with KeyPrecheck(warehouse, incoming_df) as precheck:
            # Deduplication and the merge both use the business key, so they share one shuffle and one sort.
            if self._replace_when is None:
                merged_df = self._append(
                    warehouse, precheck, incoming_df, clean_and_validate, now
                )
            else:
                merged_df = self._merge(
                    warehouse,
                    clean_and_validate(self._stage(warehouse, incoming_df)),
                    incoming_df,
                    now,
                )
            flagged_df = self._mark_orphans(context, precheck, merged_df, incoming_df)
            if _FOR_QUARANTINE not in flagged_df.columns:
                invalid_keys_df = clean(
                    incoming_df.filter(f"NOT {self._has_valid_key}")
                )
                flagged_df = union_all(
                    [
                        flagged_df,
                        invalid_keys_df.selectExpr("*", f"true AS {_FOR_QUARANTINE}"),
                    ]
                )
            return self._write_scored(context, flagged_df, rules, pending)

    def verify(self, prepared: PreparedLoad) -> None:
        enforce_quality_gate(prepared.checks, GATE_ERROR_CODES[self.source])

    def without_offenders(
        self, context: LoadContext, prepared: PreparedLoad
    ) -> PreparedLoad:
        quarantine_table = BAD_KEY_TABLES[self.source]
        self.set_aside(
            context, prepared, quarantine_table, prepared.set_aside[quarantine_table]
        )
        counts = replace(
            prepared.counts, extracted=prepared.rerun_checks[0].records_checked
        )
        return replace(prepared, checks=prepared.rerun_checks, counts=counts)

    def _stage(self, warehouse: Warehouse, incoming_df: DataFrame) -> DataFrame:
        """Return the incoming records that are the latest seen so far for their key.

        New records are timestamped after the previous load, so an earlier record can supersede them only if it was
        future-dated. Those few records are kept in a side table to avoid rescanning the history.
        """
        key = self.source.key
        if self._repeats_are_faults:
            duplicate_flag = (
                f"{recency_rank([key], ['_record_no'])} > 1 AS {IS_DUPLICATE}"
            )
            return coalesce_if_tiny(incoming_df).selectExpr("*", duplicate_flag)
        candidates_df = coalesce_if_tiny(
            union_all(
                [
                    incoming_df.selectExpr("*", "true AS _is_new"),
                    self._rivals(warehouse),
                ]
            )
        )
        return newest_per_key(
            candidates_df, [key], ["_stamp", "_record_no", "_is_new"]
        ).filter("_is_new")

    def _rivals(self, warehouse: Warehouse) -> DataFrame:
        last_loaded = literal(warehouse.watermarks.of(self.target).last_loaded)
        return (
            warehouse.table(FUTURE_DATED_TABLES[self.source])
            .read()
            .filter(f"_stamp > {last_loaded}")
        )

    def _mark_orphans(
        self,
        context: LoadContext,
        precheck: KeyPrecheck,
        staged_df: DataFrame,
        incoming_df: DataFrame,
    ) -> DataFrame:
        if not self._parent:
            return staged_df.selectExpr("*", "true AS _has_parent")
        context.await_reads()
        parent_keys_df = precheck.stored_keys(self._parent)
        return with_match_flag(
            staged_df,
            parent_keys_df,
            self._parent.key,
            "_has_parent",
            incoming_df,
            precheck.unknown(parent_keys_df),
        )

    def _append(
        self,
        warehouse: Warehouse,
        precheck: KeyPrecheck,
        incoming_df: DataFrame,
        clean_and_validate: Callable[[DataFrame], DataFrame],
        now: datetime,
    ) -> DataFrame:
        """Insert new records, shuffling only those with conflicting keys.

        A record whose key occurs nowhere else is both new and the latest for that key. The unshuffled branch also
        carries the quarantine copies, which avoids a separate scan for them.
        """
        key = self.source.key
        existing_keys_df = precheck.stored_keys(self.source)
        conflicting_keys = precheck.contested(existing_keys_df, self._rivals(warehouse))
        if conflicting_keys is None:
            return insert_new(
                existing_keys_df,
                clean_and_validate(self._stage(warehouse, incoming_df)),
                key,
                now,
            )
        has_invalid_key = f"NOT {self._has_valid_key}"
        conflicting_df, unique_df = split_by_conflicting_keys(
            incoming_df, key, conflicting_keys, in_both=has_invalid_key
        )
        existing_conflicts_df, _ = split_by_conflicting_keys(
            existing_keys_df, key, conflicting_keys
        )
        deduplicated_df = insert_new(
            existing_conflicts_df,
            clean_and_validate(self._stage(warehouse, conflicting_df)),
            key,
            now,
        )
        passthrough_df = insert_new(
            existing_keys_df.limit(0), clean_and_validate(unique_df), key, now
        )
        return union_all(
            [
                passthrough_df.selectExpr(
                    "*", f"{has_invalid_key} AS {_FOR_QUARANTINE}"
                ),
                deduplicated_df,
            ]
        )

    def _merge(
        self,
        warehouse: Warehouse,
        cleaned_df: DataFrame,
        incoming_df: DataFrame,
        now: datetime,
    ) -> DataFrame:
        key = self.source.key
        target_df = warehouse.table(self.target).scan()
        if self.source.is_full_list:
            return upsert_with_deletions(
                get_latest_records(target_df, [key]),
                cleaned_df,
                key,
                now,
                self._replace_when,
            )
        pruned_df = prune_by_keys(target_df, incoming_df.select(key))
        return upsert(
            get_latest_records(pruned_df, [key]),
            cleaned_df,
            key,
            now,
            self._replace_when,
        )

    def _write_scored(
        self,
        context: LoadContext,
        merged_df: DataFrame,
        rules: Sequence[Rule],
        pending: Pending,
    ) -> PreparedLoad:
        is_staged = f"{_FOR_QUARANTINE} IS NOT TRUE"
        is_scored = f"_has_parent AND {is_staged}"
        is_written = IS_WRITTEN
        if self.source.is_full_list:
            is_scored = IS_INCOMING
            is_written = f"{IS_WRITTEN} OR {IS_REFLAGGED}"
        valid_key_route = first_matching_label(
            {
                _ORPHANS: "NOT _has_parent",
                _OFFENDERS: HAS_CRITICAL_FAILURE,
                _ACCEPTED: is_written,
            }
        )
        route = f"CASE WHEN {_FOR_QUARANTINE} THEN '{_OFFENDERS}' WHEN {self._has_valid_key} THEN {valid_key_route} END"
        future_timestamp = f"if({is_staged} AND _stamp > {literal(pending.delivered_at)}, _stamp, NULL)"
        routed_df = merged_df.select(
            "*",
            *named_columns(_fate=route, _ahead=future_timestamp, _is_scored=is_scored),
        )
        metrics = {
            **build_rule_metrics(rules, "_is_scored"),
            **build_rule_metrics(
                rules, f"_is_scored AND NOT {HAS_CRITICAL_FAILURE}", _RERUN
            ),
            **RowCounts.metrics(scope=f"_fate = '{_ACCEPTED}'"),
            **{
                partition: f"count_if(_fate = '{partition}')"
                for partition in (_ORPHANS, _OFFENDERS)
            },
            _AHEAD: "count(_ahead)",
        }
        partitions = f"if(_ahead IS NULL, array(_fate), if(_fate IS NULL, array('{_AHEAD}'), array(_fate, '{_AHEAD}')))"
        draft = context.warehouse.store.draft(
            routed_df,
            metrics,
            keep="_fate IS NOT NULL OR _ahead IS NOT NULL",
            columns=[
                *self.target.columns,
                "_ahead AS _stamp",
                f"explode({partitions}) AS {PART_COLUMN}",
            ],
            order=self.source.key,
        )
        side_tables = {
            _OFFENDERS: BAD_KEY_TABLES,
            _ORPHANS: ORPHAN_TABLES,
            _AHEAD: FUTURE_DATED_TABLES,
        }
        return PreparedLoad(
            pending.delivered_at,
            replace(
                RowCounts.from_metrics(draft.metrics),
                extracted=draft.metrics["checked"],
            ),
            [draft],
            rows=draft.part(_ACCEPTED),
            set_aside={
                side_tables[partition][self.source]: draft.part(partition)
                for partition in side_tables
                if draft.metrics[partition]
            },
            checks=build_check_results(rules, draft.metrics),
            rerun_checks=build_check_results(rules, draft.metrics, _RERUN),
        )


def _build_change_condition(source: Source, **null_defaults: str) -> str:
    return any_changed(
        get_business_columns(SILVER_TABLES[source].columns), null_defaults
    )


# Change feeds are compared by date, so if two same-day changes arrive in separate loads, the first is kept.
_IS_NEWER = is_later("updated_at")

SILVER_LOADS = (
    SilverLoad(CUSTOMERS, _IS_NEWER),
    SilverLoad(EMPLOYEES, _build_change_condition(EMPLOYEES, salary="1")),
    SilverLoad(ACCOUNTS, _IS_NEWER, parent=CUSTOMERS),
    SilverLoad(BRANCHES, _build_change_condition(BRANCHES), repeats_are_faults=True),
    SilverLoad(TRANSACTIONS, parent=ACCOUNTS),
    SilverLoad(LOANS, _IS_NEWER),
)
