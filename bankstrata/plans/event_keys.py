"""Map each transaction to the account version that was effective on its event date.

The fact row is immutable and references the version that was current at load time. Event-time keys are stored in a
separate table because they can change: a future-dated transaction may belong to a version that is created later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bankstrata.functions.sql import first_matching_label, literal, named_columns
from bankstrata.model.columns import conform_to_schema
from bankstrata.model.tables import DIM_ACCOUNTS, EVENT_TIME_KEYS, FACT_TRANSACTIONS
from bankstrata.operators.frames import union_all
from bankstrata.operators.joins import join_dimension, prune_by_keys
from bankstrata.operators.merge import RowCounts
from bankstrata.plans.load import GOLD_LAYER, PreparedLoad, Load, LoadContext
from bankstrata.plans.reconcile import INTERNAL
from bankstrata.plans.warehouse import Warehouse
from bankstrata.storage.table import get_latest_records

_EVENT_COLUMNS = (
    "transaction_key",
    "transaction_id",
    "account_id",
    "event_date",
    "account_key",
)


def with_effective_version(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Add `event_account_key` and `key_basis` to rows with `account_id`, `event_date` and a load-time `account_key`.

    The basis is 'in_force' if a version covers the date, 'earliest' if the date precedes the account's first version,
    and 'undated' if the date is null, in which case the load-time key is used.
    """
    # An account has at most one version per load, so its history array stays small even if it has many transactions.
    history_expr = (
        "sort_array(collect_list(struct(_created_at, _valid_from, account_key)))"
    )
    history_df = versions.groupBy("account_id").agg(
        *named_columns(_history=history_expr)
    )
    # Versions are contiguous, so the effective one is the last to start on or before the event date.
    effective_key = "try_element_at(filter(_history, version -> version._valid_from <= event_date), -1).account_key"
    basis_expr = first_matching_label(
        {"undated": "event_date IS NULL", "earliest": "_in_force IS NULL"},
        otherwise="in_force",
    )
    key_expr = "if(event_date IS NULL, account_key, coalesce(_in_force, _history[0].account_key))"
    resolved_df = join_dimension(events, history_df, "account_id").selectExpr(
        "*", f"{effective_key} AS _in_force"
    )
    return resolved_df.select(
        *events.columns,
        *named_columns(event_account_key=key_expr, key_basis=basis_expr),
    )


class EventTimeKeyLoad(Load):
    """Assign event-time keys to new facts, and update stored keys superseded by newer account versions."""

    layer = GOLD_LAYER
    load_type = "Incremental: Update & Insert"
    system = INTERNAL
    target = EVENT_TIME_KEYS
    reads = (DIM_ACCOUNTS, FACT_TRANSACTIONS)
    moves_watermark = False

    def source_object(self, context: LoadContext) -> str:
        return FACT_TRANSACTIONS.name

    def prepare(self, context: LoadContext) -> PreparedLoad | None:
        warehouse = context.warehouse
        last_batch_id = warehouse.table(self.target).note().get("keyed_in_batch", 0)
        if not any(
            warehouse.table(spec).has_reached(last_batch_id + 1) for spec in self.reads
        ):
            return None

        with warehouse.store.draft(
            self._open_events(warehouse, last_batch_id)
        ) as events:
            versions = prune_by_keys(
                warehouse.first_copies(DIM_ACCOUNTS), events.read().select("account_id")
            )
            metrics = {
                "extracted": "count(*)",
                "inserted": "count_if(_stored_key IS NULL)",
                "updated": "count_if(_stored_key <> event_account_key)",
            }
            staged = warehouse.store.draft(
                with_effective_version(events.read(), versions),
                metrics,
                keep="_stored_key IS NULL OR _stored_key <> event_account_key",
                columns=conform_to_schema(self.target.columns, self.stamps(context)),
            )
        metadata = {"keyed_in_batch": context.batch.batch_id}
        return PreparedLoad(
            context.batch.run_at,
            RowCounts(**staged.metrics),
            [staged],
            rows=staged.path,
            note=metadata,
        )

    def _open_events(self, warehouse: Warehouse, last_batch_id: int) -> DataFrame:
        """Return facts with no event-time key, and those dated on or after the start of any newly added version."""
        event_date = "coalesce(CAST(transaction_date_time AS date), transaction_date) AS event_date"
        facts = warehouse.table(FACT_TRANSACTIONS).read(after=last_batch_id)
        dated_facts = facts.selectExpr(
            "transaction_key", "transaction_id", "account_key", event_date
        )
        new_events = join_dimension(
            dated_facts,
            warehouse.first_copies(DIM_ACCOUNTS).select("account_key", "account_id"),
            "account_key",
        )
        if not last_batch_id:
            return new_events.selectExpr(
                *_EVENT_COLUMNS, "CAST(NULL AS bigint) AS _stored_key"
            )
        new_versions = (
            warehouse.table(DIM_ACCOUNTS)
            .scan()
            .filter(f"_gold_batch_id > {last_batch_id}")
        )
        (min_valid_from,) = new_versions.selectExpr("min(_valid_from)").first()
        affected_events = (
            warehouse.table(self.target)
            .scan()
            .filter(f"event_date >= {literal(min_valid_from)}")
        )
        stored_events = get_latest_records(affected_events, self.target.key).selectExpr(
            *_EVENT_COLUMNS, "event_account_key AS _stored_key"
        )
        return union_all([stored_events, new_events])


EVENT_TIME_KEY_LOAD = EventTimeKeyLoad()
