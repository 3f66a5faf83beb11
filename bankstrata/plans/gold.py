"""Gold layer: a star schema with four dimension tables and two fact tables."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from bankstrata.functions.changes import any_changed
from bankstrata.functions.sql import literal, named_columns
from bankstrata.functions.text import full_name
from bankstrata.model.columns import (
    TableSpec,
    get_business_columns,
    conform_to_schema,
    select_columns,
    drop_columns,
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
    GOLD_TABLES,
    INSERT_LINEAGE_COLUMNS,
    FOREIGN_KEY_TARGETS,
    LAST_OVERWRITE_COLUMNS,
    SILVER_TABLES,
    SCD2_AUDIT_COLUMNS,
    business_id,
    has_soft_deletes,
    is_versioned,
    get_surrogate_key,
)
from bankstrata.operators.joins import (
    MIN_KEY_PRUNING_RATIO,
    estimate_size_bytes,
    is_small,
    join_dimension,
    prune_by_keys,
)
from bankstrata.operators.keys import fill_surrogate_keys
from bankstrata.operators.merge import (
    IS_INCOMING,
    IS_REFLAGGED,
    IS_WRITTEN,
    RowCounts,
    merge_scd2,
    insert_new,
    upsert,
    upsert_with_deletions,
)
from bankstrata.plans.feeds import Pending, read_pending_batches
from bankstrata.plans.load import GOLD_LAYER, PreparedLoad, Load, LoadContext
from bankstrata.plans.warehouse import Warehouse
from bankstrata.storage.table import get_latest_records


def get_current_keys(
    warehouse: Warehouse, dimension: TableSpec, lookup_ids: DataFrame | None = None
) -> DataFrame:
    """Return each business id in a dimension with the surrogate key of its current row.

    If the single-column `lookup_ids` is given, a much larger dimension is pruned to those ids before any shuffle.
    """
    table = warehouse.table(dimension)
    id_column = business_id(dimension)
    key = get_surrogate_key(dimension)
    dimension_df = (
        table.scan().filter("_is_active")
        if is_versioned(dimension)
        else warehouse.first_copies(dimension)
    )
    keys = dimension_df.selectExpr(id_column, key)
    can_broadcast = False
    if lookup_ids is not None and not is_small(keys):
        ids = lookup_ids.toDF(id_column)
        can_broadcast = is_small(lookup_ids)
        if can_broadcast or estimate_size_bytes(
            keys
        ) >= MIN_KEY_PRUNING_RATIO * estimate_size_bytes(ids):
            keys = prune_by_keys(keys, ids)
        if can_broadcast:
            keys = keys.join(broadcast(ids), id_column, "left_semi")
    if is_versioned(dimension) and len(table.segments()) > 1:
        # Surrogate keys increase across loads, so the maximum key per id identifies its active version.
        keys = keys.groupBy(id_column).agg(*named_columns(**{key: f"max({key})"}))
    # Broadcast explicitly: the optimiser cannot infer that the result has no more rows than `lookup_ids`.
    return broadcast(keys) if can_broadcast else keys


class GoldLoad(Load):
    """Transform changed silver rows, resolve foreign keys, merge, and assign surrogate keys to new rows.

    `derived` maps computed gold columns to SQL expressions. `lookups` maps each foreign key to its silver id
    column. Rows with a null or unmatched id are kept with a null foreign key.
    """

    layer = GOLD_LAYER

    def __init__(
        self, source: Source, derived: Mapping[str, str], lookups: Mapping[str, str]
    ):
        self.system = source.system
        self.upstream = SILVER_TABLES[source]
        self.target = GOLD_TABLES[source]
        self.reads = (self.upstream, *(FOREIGN_KEY_TARGETS[key] for key in lookups))
        self._id = source.key
        self._key = get_surrogate_key(self.target)
        self._columns = get_business_columns(self.target.columns)
        self._derived = derived
        self._lookups = lookups

    def source_object(self, context: LoadContext) -> str:
        return self.upstream.name

    def prepare(self, context: LoadContext) -> PreparedLoad | None:
        pending = read_pending_batches(
            context.warehouse,
            self.upstream,
            context.warehouse.watermarks.of(self.target),
        )
        return (
            None
            if pending is None
            else self.prepare_rows(context, pending, pending.now(context.batch.run_at))
        )

    def prepare_rows(
        self, context: LoadContext, pending: Pending, now: datetime
    ) -> PreparedLoad:
        """Merge the `pending` silver rows as of `now` and stage the result."""
        warehouse = context.warehouse
        merged_df = self.merge(
            warehouse,
            self.incoming(context, pending.rows, now),
            pending.rows.select(self._id),
            now,
        )
        audit_exprs = {
            **self.stamps(context),
            **{name: f"if(_inserted, NULL, {name})" for name in LAST_OVERWRITE_COLUMNS},
        }
        count_filter, write_filter = "true", IS_WRITTEN
        if has_soft_deletes(self.target):
            count_filter, write_filter, audit_exprs["_batch_id"] = (
                IS_INCOMING,
                f"{IS_WRITTEN} OR {IS_REFLAGGED}",
                "_batch_id",
            )
        max_key = warehouse.table(self.target).note().get("highest_key", 0)
        max_key_expr = f"greatest(max(if(_inserted, {self._key}, NULL)), {max_key})"
        staged = warehouse.store.draft(
            fill_surrogate_keys(merged_df, self._key, max_key),
            {**RowCounts.metrics(count_filter), "highest_key": max_key_expr},
            keep=write_filter,
            columns=conform_to_schema(self.target.columns, audit_exprs),
        )
        metadata = {"highest_key": staged.metrics["highest_key"]}
        return PreparedLoad(
            pending.delivered_at,
            RowCounts.from_metrics(staged.metrics),
            [staged],
            rows=staged.path,
            note=metadata,
        )

    def incoming(
        self, context: LoadContext, pending_df: DataFrame, now: datetime
    ) -> DataFrame:
        """Conform pending rows to the gold schema and add lineage columns. Keys without a lookup start as null."""
        df = pending_df
        for key, id_column in self._lookups.items():
            keys = get_current_keys(
                context.warehouse,
                FOREIGN_KEY_TARGETS[key],
                pending_df.select(id_column),
            ).toDF(id_column, key)
            df = join_dimension(df, keys, id_column, profile=pending_df, by_hash=True)
        lineage_exprs = {
            "_silver_batch_id": "_batch_id",
            "_gold_batch_id": literal(context.batch.batch_id),
            "_batch_id": literal(context.batch.batch_id),
            "_overwritten_at": literal(now),
            "_overwritten_record_no": "_record_no",
        }
        columns = drop_columns(
            self.target.columns, *drop_columns(SCD2_AUDIT_COLUMNS, "_batch_id")
        )
        null_defaults = {
            name: "NULL" for name in self._columns if name not in df.columns
        }
        select_exprs = conform_to_schema(
            columns, {**null_defaults, **self._derived, **lineage_exprs}
        )
        return df.selectExpr(
            *select_exprs, *([IS_INCOMING] if has_soft_deletes(self.target) else [])
        )

    @abstractmethod
    def merge(
        self,
        warehouse: Warehouse,
        incoming_df: DataFrame,
        ids: DataFrame,
        now: datetime,
    ) -> DataFrame:
        """Apply a merge strategy from `operators.merge`. `ids` holds the incoming business ids."""


class AppendLoad(GoldLoad):
    """Load an append-only fact table."""

    load_type = "Incremental: Append-Only"

    def merge(
        self,
        warehouse: Warehouse,
        incoming_df: DataFrame,
        ids: DataFrame,
        now: datetime,
    ) -> DataFrame:
        # Silver emits each id once, so a pending id can only already exist in a segment that an interrupted run
        # wrote past the watermark. The rest of the fact table does not need to be scanned.
        watermark = warehouse.watermarks.of(self.target)
        return insert_new(
            warehouse.table(self.target).read(after=watermark.batch),
            incoming_df,
            self._id,
            now,
        )


class UpsertLoad(GoldLoad):
    """Upsert one row per id into an SCD Type 1 dimension or an accumulating snapshot fact table.

    The columns in `keep` are set on insert and excluded from change detection and updates.
    """

    load_type = "Incremental: Update & Insert"

    def __init__(
        self,
        source: Source,
        derived: Mapping[str, str],
        lookups: Mapping[str, str],
        keep: Sequence[str],
    ):
        super().__init__(source, derived, lookups)
        self._keep = (self._key, *keep, *INSERT_LINEAGE_COLUMNS)

    def merge(
        self,
        warehouse: Warehouse,
        incoming_df: DataFrame,
        ids: DataFrame,
        now: datetime,
    ) -> DataFrame:
        has_changed = any_changed(drop_columns(self._columns, *self._keep))
        existing_df = get_latest_records(
            prune_by_keys(warehouse.table(self.target).scan(), ids), [self._id]
        )
        strategy = upsert_with_deletions if has_soft_deletes(self.target) else upsert
        return strategy(
            existing_df, incoming_df, self._id, now, has_changed, self._keep
        )


class Scd2Load(GoldLoad):
    """Load an SCD Type 2 dimension, creating a new version when a `tracked` column changes.

    The `overwritten` columns are updated in place (Type 1), along with `updated_at`. Changes that affect only
    other columns are ignored.
    """

    load_type = "Incremental: Expire & Insert"

    def __init__(
        self,
        source: Source,
        derived: Mapping[str, str],
        lookups: Mapping[str, str],
        tracked: Sequence[str],
        overwritten: Sequence[str] = (),
    ):
        super().__init__(source, derived, lookups)
        self._tracked = tracked
        self._overwritten = overwritten

    def merge(
        self,
        warehouse: Warehouse,
        incoming_df: DataFrame,
        ids: DataFrame,
        now: datetime,
    ) -> DataFrame:
        active_candidates_df = prune_by_keys(
            warehouse.table(self.target).scan().filter("_is_active"), ids
        )
        return merge_scd2(
            get_latest_records(active_candidates_df, [self._id]),
            incoming_df,
            self._id,
            now,
            version_when=any_changed(select_columns(self._columns, self._tracked)),
            overwrite_when=any_changed(
                select_columns(self._columns, self._overwritten)
            ),
            overwritten=(*self._overwritten, "updated_at", *LAST_OVERWRITE_COLUMNS),
        )


class EmployeeLoad(UpsertLoad):
    """Load the self-referencing employee dimension.

    The manager's name and key are looked up only for rows being written. Once set, `manager_key` continues to
    reference the original manager unless `refresh_changed` is enabled.
    """

    def __init__(self, refresh_changed: bool = False):
        self._manager_key = (
            "_found" if refresh_changed else "coalesce(manager_key, _found)"
        )
        derived = {"employee_name": full_name("first_name", "last_name")}
        super().__init__(
            EMPLOYEES, derived=derived, lookups={}, keep=("manager_key", "branch_key")
        )

    def incoming(
        self, context: LoadContext, pending_df: DataFrame, now: datetime
    ) -> DataFrame:
        employees_df = context.warehouse.table(self.upstream).read()
        names_df = employees_df.selectExpr(
            "employee_id AS manager_id",
            f"{full_name('first_name', 'last_name')} AS manager_name",
        )
        return super().incoming(
            context,
            join_dimension(pending_df, names_df, "manager_id", profile=pending_df),
            now,
        )

    def prepare_rows(
        self, context: LoadContext, pending: Pending, now: datetime
    ) -> PreparedLoad:
        # A manager may arrive in the same load, so write twice: assign surrogate keys, then resolve manager keys.
        prepared = super().prepare_rows(context, pending, now)
        with prepared.drafts[0] as first_pass:
            staged_df = first_pass.read()
            is_current_batch = f"_batch_id = {context.batch.batch_id}"
            new_keys = staged_df.filter(
                f"{is_current_batch} AND _updated_at IS NULL"
            ).selectExpr(self._id, self._key)
            manager_keys = (
                get_current_keys(context.warehouse, self.target)
                .union(new_keys)
                .toDF("manager_id", "_found")
            )
            joined_df = join_dimension(
                staged_df, manager_keys, "manager_id", profile=staged_df
            )
            manager_key_expr = (
                f"if({is_current_batch}, {self._manager_key}, manager_key)"
            )
            columns = conform_to_schema(
                self.target.columns, {"manager_key": manager_key_expr}
            )
            staged = context.warehouse.store.draft(joined_df, columns=columns)
        return replace(prepared, drafts=[staged], rows=staged.path)


# Tracked attributes keep their history for analysis (SCD Type 2); contact details keep only the latest value (Type 1).
CUSTOMER_TRACKED_COLUMNS = (
    "company_name",
    "segment",
    "risk_band",
    "date_of_birth",
    "gender",
    "address_line_1",
    "city",
    "state",
    "zip_code",
    "country",
    "is_active",
    "marketing_opt_in",
    "annual_income",
    "credit_score",
)
CUSTOMER_CONTACT_COLUMNS = ("email", "phone_number", "preferred_language")

GOLD_LOADS = (
    Scd2Load(
        CUSTOMERS,
        derived={
            "customer_name": full_name("first_name", "last_name"),
            "branch_id": "onboarding_branch_id",
        },
        lookups={},
        tracked=CUSTOMER_TRACKED_COLUMNS,
        overwritten=("customer_name", *CUSTOMER_CONTACT_COLUMNS),
    ),
    EmployeeLoad(),
    UpsertLoad(
        BRANCHES,
        derived={"zip_code": "zip_code", "manager_id": "manager_employee_id"},
        lookups={"manager_key": "manager_employee_id"},
        keep=("opened_date",),
    ),
    # An account picks up a new customer version only when the account itself changes in silver.
    Scd2Load(
        ACCOUNTS,
        derived={"employee_id": "assigned_employee_id"},
        lookups={
            "customer_key": "customer_id",
            "branch_key": "branch_id",
            "employee_key": "assigned_employee_id",
        },
        tracked=(
            "customer_key",
            "account_status",
            "close_date",
            "overdraft_limit",
            "interest_rate",
            "is_primary",
        ),
    ),
    AppendLoad(
        TRANSACTIONS,
        derived={},
        lookups={"account_key": "account_id", "branch_key": "branch_id"},
    ),
    UpsertLoad(
        LOANS,
        derived={
            "interest_rate": "interest_rate",
            "collateral_value": "collateral_value",
        },
        lookups={
            "customer_key": "customer_id",
            "branch_key": "branch_id",
            "employee_key": "loan_officer_employee_id",
        },
        keep=("created_at",),
    ),
)
