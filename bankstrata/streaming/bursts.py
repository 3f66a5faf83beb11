"""Detect bursts of debits on a single account for fraud review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.dates import time_bucket
from bankstrata.functions.sql import named_columns
from bankstrata.model.columns import TableSpec, select_columns
from bankstrata.model.sources import TRANSACTIONS
from bankstrata.operators.frames import explode_variants_where, union_all
from bankstrata.operators.joins import prune_by_keys
from bankstrata.session import new_scratch_path
from bankstrata.sources.archive import Archive
from bankstrata.storage.table import Store, get_latest_records
from bankstrata.streaming.job import PERIOD_EXPR, StreamJob, build_adjacent_day_filters

MAX_GAP_SECONDS = 300
MIN_DEBITS = 3

_EVENT_COLUMNS = ("transaction_id", "account_id", "transaction_date_time")
_COUNT_COLUMNS = {"debit_count": "bigint", "flagged_count": "bigint"}

# Count increments per event: the debit and its flag are each counted once, when first seen.
DEBIT_EVENTS = TableSpec(
    "stream.debit_events",
    {
        **select_columns(TRANSACTIONS.columns, _EVENT_COLUMNS),
        "day": "date",
        **_COUNT_COLUMNS,
        "period": "int",
    },
    partition="period",
)

# Runs of any size are stored, since a late debit can connect two short ones. A run that has been merged into
# another is left as a tombstone with a zero debit count.
DEBIT_RUNS = TableSpec(
    "stream.debit_runs",
    {
        "account_id": "string",
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
        **_COUNT_COLUMNS,
        "day": "date",
    },
    key=("account_id", "first_at"),
)


class BurstDetector(StreamJob):
    """Sessionizes each account's debits into runs with gaps of at most five minutes.

    Runs are never closed, so late-arriving debits are not missed.
    """

    source = TRANSACTIONS
    columns = (*_EVENT_COLUMNS, "debit_credit", "is_flagged")
    output = DEBIT_RUNS
    history = (DEBIT_EVENTS,)

    def select(self, stream_df: DataFrame) -> DataFrame:
        debits_df = stream_df.filter("debit_credit = 'D'").dropna(subset=_EVENT_COLUMNS)
        return debits_df.selectExpr(
            *_EVENT_COLUMNS, "CAST(transaction_date_time AS date) AS day", "is_flagged"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        (day_filter, period_filter), account_ids_df = build_adjacent_day_filters(
            batch_df
        ), batch_df.select("account_id")
        events_table = self.store.table(DEBIT_EVENTS)
        runs_table = self.store.table(DEBIT_RUNS)
        new_events_df = _get_uncounted_events(
            batch_df,
            prune_by_keys(
                events_table.before(batch_id)
                .read()
                .filter(f"{period_filter} AND {day_filter}"),
                account_ids_df,
            ),
        )
        events_table.write_once(
            batch_id,
            new_events_df.selectExpr("*", PERIOD_EXPR).sortWithinPartitions(
                "period", "day"
            ),
        )

        # A run that spans midnight has a null `day` and always passes this filter. Runs only grow, so if an old
        # version of a run passes the filter, its latest version does too.
        run_versions_df = prune_by_keys(
            runs_table.before(batch_id).scan().filter(f"day IS NULL OR {day_filter}"),
            account_ids_df,
        )
        existing_runs_df = get_latest_records(run_versions_df, DEBIT_RUNS.key).filter(
            "debit_count > 0"
        )
        changed_runs_df = _merge_runs(
            _aggregate_into_slots(events_table.read(after=batch_id - 1)),
            existing_runs_df,
        )
        runs_table.write_once(batch_id, changed_runs_df.sortWithinPartitions("day"))

    def result(self) -> DataFrame:
        return super().result().filter(f"debit_count >= {MIN_DEBITS}").drop("day")


def debit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived transactions through `BurstDetector`, and return the runs of three debits or more."""
    return BurstDetector(Store(spark, new_scratch_path(spark, "stream"))).replay(
        Archive(spark, data_dir)
    )


def _get_uncounted_events(batch_df: DataFrame, counted_df: DataFrame) -> DataFrame:
    """Return the events and flags in a batch that have not been counted yet."""
    increments = named_columns(
        debit_count="1 - coalesce(sum(debit_count), 0)",
        flagged_count="if(bool_or(is_flagged), 1 - coalesce(sum(flagged_count), 0), 0)",
    )
    return (
        union_all([batch_df, counted_df])
        .groupBy(*_EVENT_COLUMNS, "day")
        .agg(*increments)
        .filter("debit_count + flagged_count > 0")
    )


def _aggregate_into_slots(events_df: DataFrame) -> DataFrame:
    """Pre-aggregate events into five-minute slots, limiting each account to 288 rows per day.

    This is safe because an account's events in the same slot always belong to the same run.
    """
    time_column = "transaction_date_time"
    sum_exprs = {name: f"sum({name})" for name in _COUNT_COLUMNS}
    grouped = events_df.groupBy(
        "account_id", *named_columns(slot=time_bucket(time_column, MAX_GAP_SECONDS))
    )
    return grouped.agg(
        *named_columns(
            first_at=f"min({time_column})",
            last_at=f"max({time_column})",
            **sum_exprs,
            is_new="true",
        )
    )


def _merge_runs(slots_df: DataFrame, existing_runs_df: DataFrame) -> DataFrame:
    """Merge new slots with runs within the maximum gap. Return new and updated runs, and tombstones for merged ones."""
    window_spec = "PARTITION BY account_id ORDER BY first_at"
    max_previous_end = f"max(last_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    intervals_df = (
        union_all([slots_df, existing_runs_df])
        .selectExpr(
            "*",
            f"first_at <= {max_previous_end} + INTERVAL {MAX_GAP_SECONDS} SECONDS AS continues",
        )
        .selectExpr(
            "*", f"max(if(continues, NULL, first_at)) OVER ({window_spec}) AS run_start"
        )
    )
    contribution = {
        "first_at": "run_start",
        **{name: name for name in _COUNT_COLUMNS},
        "is_change": "is_new",
    }
    tombstone = {
        "first_at": "first_at",
        **dict.fromkeys(_COUNT_COLUMNS, "0L"),
        "is_change": "true",
    }
    variants = [
        ("true", contribution),
        ("is_new IS NULL AND first_at > run_start", tombstone),
    ]
    sum_exprs = {name: f"sum({name})" for name in _COUNT_COLUMNS}
    day_expr = "if(CAST(first_at AS date) = CAST(last_at AS date), CAST(first_at AS date), NULL) AS day"
    return (
        explode_variants_where(intervals_df, ["account_id", "last_at"], variants)
        .groupBy(*DEBIT_RUNS.key)
        .agg(
            *named_columns(
                last_at="max(last_at)", **sum_exprs, is_change="bool_or(is_change)"
            )
        )
        .filter("is_change")
        .selectExpr("*", day_expr)
    )
