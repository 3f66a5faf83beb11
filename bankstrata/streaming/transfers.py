"""Match the debit and credit legs of internal transfers, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.sql import named_columns, is_in
from bankstrata.model.codes import TRANSFER_TYPES
from bankstrata.model.columns import MONEY, TableSpec, select_columns
from bankstrata.model.sources import TRANSACTIONS
from bankstrata.operators.joins import prune_by_keys
from bankstrata.session import new_scratch_path
from bankstrata.sources.archive import Archive
from bankstrata.storage.table import Store
from bankstrata.streaming.job import PERIOD_EXPR, StreamJob, build_adjacent_day_filters

_LEG_COLUMNS = (
    "transaction_id",
    "account_id",
    "counterpart_account_id",
    "debit_credit",
    "amount",
    "currency",
    "transaction_date_time",
)

TRANSFER_LEGS = TableSpec(
    "stream.transfer_legs",
    {
        **select_columns(TRANSACTIONS.columns, _LEG_COLUMNS),
        "day": "date",
        "period": "int",
    },
    partition="period",
)
TRANSFER_PAIRS = TableSpec(
    "stream.transfer_pairs",
    {
        "debit_transaction_id": "string",
        "credit_transaction_id": "string",
        "from_account_id": "string",
        "to_account_id": "string",
        "amount": MONEY,
        "currency": "string",
        "debited_at": "timestamp_ntz",
        "credited_at": "timestamp_ntz",
    },
)


def match_legs(debit_side: DataFrame, credit_side: DataFrame) -> DataFrame:
    """Join debits to counterpart credits of the same amount and currency that follow within 24 hours.

    The day is part of the join key, so a recurring transfer only joins to credits from the same day or the next.
    """
    debit_legs = debit_side.filter("debit_credit = 'D'").select(
        "amount",
        "currency",
        *named_columns(
            debit_transaction_id="transaction_id",
            from_account_id="account_id",
            to_account_id="counterpart_account_id",
            debited_at="transaction_date_time",
            credit_day="explode(array(day, day + 1))",
        ),
    )
    credit_legs = credit_side.filter("debit_credit = 'C'").select(
        "amount",
        "currency",
        *named_columns(
            credit_transaction_id="transaction_id",
            from_account_id="counterpart_account_id",
            to_account_id="account_id",
            credited_at="transaction_date_time",
            credit_day="day",
        ),
    )
    return (
        debit_legs.join(
            credit_legs,
            ["from_account_id", "to_account_id", "amount", "currency", "credit_day"],
        )
        .filter("credited_at BETWEEN debited_at AND debited_at + INTERVAL 24 HOURS")
        .selectExpr(*TRANSFER_PAIRS.columns)
    )


class TransferMatcher(StreamJob):
    """Store deduplicated transfer legs and emit each pair in the micro-batch where its second leg arrives."""

    source = TRANSACTIONS
    columns = (*_LEG_COLUMNS, "status", "transaction_type")
    output = TRANSFER_PAIRS
    history = (TRANSFER_LEGS,)

    def select(self, records: DataFrame) -> DataFrame:
        transfers = records.filter(
            f"status = 'Completed' AND {is_in('transaction_type', TRANSFER_TYPES)}"
        )
        return transfers.selectExpr(
            *_LEG_COLUMNS, "CAST(transaction_date_time AS date) AS day"
        ).dropna()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        legs_table = self.store.table(TRANSFER_LEGS)
        account_ids = batch.selectExpr(
            "explode(array(account_id, counterpart_account_id)) AS account_id"
        )
        existing_legs = prune_by_keys(
            legs_table.before(batch_id)
            .read()
            .filter(" AND ".join(build_adjacent_day_filters(batch))),
            account_ids,
        )
        legs_to_insert = batch.distinct().join(
            existing_legs, list(_LEG_COLUMNS), "left_anti"
        )
        legs_table.write_once(
            batch_id,
            legs_to_insert.selectExpr("*", PERIOD_EXPR).sortWithinPartitions(
                "period", "day"
            ),
        )

        new_legs = legs_table.read(after=batch_id - 1)
        pairs = match_legs(new_legs, existing_legs.unionByName(new_legs)).union(
            match_legs(existing_legs, new_legs)
        )
        self.store.table(TRANSFER_PAIRS).write_once(batch_id, pairs)


def transfer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived transactions through `TransferMatcher` and return the matched pairs."""
    return TransferMatcher(Store(spark, new_scratch_path(spark, "stream"))).replay(
        Archive(spark, data_dir)
    )
