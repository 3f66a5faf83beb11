"""Resolve the branch keys of customers and employees once all dimensions are loaded.

Branches reference their manager and employees reference their branch. This circular dependency means that one of
the two foreign keys cannot be resolved at load time.
"""

from __future__ import annotations

from bankstrata.functions.sql import named_columns
from bankstrata.model.columns import TableSpec, conform_to_schema
from bankstrata.model.tables import (
    DIM_BRANCHES,
    DIM_CUSTOMERS,
    DIM_EMPLOYEES,
    is_versioned,
)
from bankstrata.operators.joins import join_dimension
from bankstrata.operators.merge import RowCounts
from bankstrata.plans.load import GOLD_LAYER, PreparedLoad, Load, LoadContext
from bankstrata.storage.table import SEGMENT_NUMBER

INTERNAL = "INTERNAL"


class BranchKeyReconciliation(Load):
    """Set `branch_key` on the current rows of a dimension, leaving all other columns unchanged.

    Only processes rows written since the last reconciliation and older rows whose branch has been added since
    then. For all other rows, at most the key column is shuffled.
    """

    layer = GOLD_LAYER
    load_type = "Incremental: Key Reconciliation"
    system = INTERNAL
    moves_watermark = False

    def __init__(self, dimension: TableSpec):
        self.target = dimension
        self.reads = (dimension, DIM_BRANCHES)

    def source_object(self, context: LoadContext) -> str:
        return DIM_BRANCHES.name

    def prepare(self, context: LoadContext) -> PreparedLoad | None:
        warehouse = context.warehouse
        table = warehouse.table(self.target)
        last_metadata = table.note()
        branch_count = warehouse.row_count(DIM_BRANCHES)
        cutoff_batch = (
            last_metadata["reconciled_in_batch"]
            if last_metadata.get("reconciled_branches") == branch_count
            else 0
        )
        if not table.has_reached(cutoff_batch + 1):
            return None

        candidates_df = table.scan(after=cutoff_batch).filter(
            "_is_active" if is_versioned(self.target) else "true"
        )
        lookup_columns = named_columns(
            _resolved="branch_key", _added_in="_gold_batch_id"
        )
        branch_keys = warehouse.first_copies(DIM_BRANCHES).select(
            "branch_id", *lookup_columns
        )
        resolved_df = join_dimension(
            candidates_df, branch_keys, "branch_id", "inner", profile=candidates_df
        )
        is_unreconciled = f"greatest({SEGMENT_NUMBER}, _added_in) > {last_metadata.get('reconciled_in_batch', 0)} OR _added_in IS NULL"
        stale_df = resolved_df.filter("branch_key IS DISTINCT FROM _resolved").filter(
            is_unreconciled
        )
        columns = conform_to_schema(self.target.columns, {"branch_key": "_resolved"})
        staged = warehouse.store.draft(
            table.current_among(stale_df, cutoff_batch),
            {"changed": "count(*)"},
            columns=columns,
        )
        counts = RowCounts(
            extracted=staged.metrics["changed"], updated=staged.metrics["changed"]
        )
        metadata = {
            "reconciled_in_batch": context.batch.batch_id,
            "reconciled_branches": branch_count,
        }
        return PreparedLoad(
            context.batch.run_at, counts, [staged], rows=staged.path, note=metadata
        )


RECONCILIATIONS = (
    BranchKeyReconciliation(DIM_CUSTOMERS),
    BranchKeyReconciliation(DIM_EMPLOYEES),
)
