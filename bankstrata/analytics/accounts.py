"""Reports on accounts and their ledgers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.dates import month_from_index, month_index
from bankstrata.functions.sql import literal, named_columns, is_in
from bankstrata.model.codes import BANK_POSTED_TYPES
from bankstrata.model.columns import MONEY, MONEY_TOTAL
from bankstrata.model.reporting import REPORT_DATE
from bankstrata.model.sources import ACCOUNTS, TRANSACTIONS
from bankstrata.operators.newest import newest_per_key
from bankstrata.operators.ordered import (
    Ordering,
    with_next,
    with_position,
    with_previous,
)
from bankstrata.sources.archive import Archive
from bankstrata.storage.drafts import materialize

DORMANT_AFTER_DAYS = 90

# Filter and sort order for the transactions that affect an account's ledger.
_IS_COMPLETED_POSTING = "status = 'Completed' AND account_id IS NOT NULL AND transaction_date_time IS NOT NULL"
_POSTING_ORDER = ("transaction_date_time", "transaction_id")


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 status history of each account, using source change times rather than load times."""
    archive = Archive(spark, data_dir)
    ordering = Ordering.sampled(
        archive.dated_changes(ACCOUNTS), "account_id", ["updated_at"]
    )
    states = archive.states(ACCOUNTS).select(
        "account_id", "updated_at", "account_status"
    )
    lagged = with_previous(
        states,
        ordering,
        {"previous_status": "account_status", "previous_at": "updated_at"},
    )
    status_changes = lagged.filter(
        "previous_at IS NULL OR account_status IS DISTINCT FROM previous_status"
    )
    if ordering.cuts:
        # Materialize because each window operator reads its input twice when there are skewed keys.
        status_changes = materialize(status_changes).read()
    periods = with_next(
        with_position(status_changes, ordering, "version_no"),
        ordering,
        {"valid_to": "updated_at"},
    )
    return periods.selectExpr(
        "account_id",
        "CAST(version_no AS int) AS version_no",
        "account_status",
        "previous_status",
        "updated_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def average_daily_balance(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DATE
) -> DataFrame:
    """Compute each account's average, minimum and closing end-of-day balance per month since its first posting.

    Each end-of-day balance is carried forward until the next day with a posting. These intervals are split at month
    boundaries and weighted by length, which avoids generating rows for days without activity.
    """
    report_day_sql = literal(report_day)
    postings = (
        Archive(spark, data_dir)
        .latest(TRANSACTIONS)
        .selectExpr("*", "CAST(transaction_date_time AS date) AS day")
        .filter(
            f"{_IS_COMPLETED_POSTING} AND balance_after IS NOT NULL AND day <= {report_day_sql}"
        )
    )
    # Keeping one row per account and calendar day bounds the window partition size, even for skewed accounts.
    daily_balances = newest_per_key(postings, ["account_id", "day"], _POSTING_ORDER)
    interval_end = f"coalesce(lead(day) OVER (PARTITION BY account_id ORDER BY day) - 1, {report_day_sql})"
    return (
        daily_balances.selectExpr(
            "account_id", "balance_after AS balance", "day", f"{interval_end} AS until"
        )
        .selectExpr(
            "*",
            f"explode(sequence({month_index('day')}, {month_index('until')})) AS month",
        )
        .selectExpr("*", f"{month_from_index('month')} AS month_start")
        .selectExpr(
            "*",
            "datediff(least(until, last_day(month_start)), greatest(day, month_start)) + 1 AS days",
        )
        .groupBy("account_id", "month_start")
        .agg(
            *named_columns(
                day_count="sum(days)",
                average_balance=f"CAST(sum(balance * days) / sum(days) AS {MONEY})",
                lowest_balance="min(balance)",
                closing_balance="max_by(balance, day)",
                overdrawn_days="sum(if(balance < 0, days, 0))",
            )
        )
    )


def ledger_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings per account whose balance differs from the previous balance plus the signed amount."""
    archive = Archive(spark, data_dir)
    signed_amount = (
        "CASE debit_credit WHEN 'C' THEN amount WHEN 'D' THEN -amount END AS movement"
    )
    postings = archive.latest(TRANSACTIONS).filter(_IS_COMPLETED_POSTING)
    ledger = postings.selectExpr(
        "account_id", *_POSTING_ORDER, "balance_after", signed_amount
    )
    ordering = Ordering.sampled(
        archive.history(TRANSACTIONS), "account_id", _POSTING_ORDER
    )
    return (
        with_previous(ledger, ordering, {"balance_before": "balance_after"})
        .selectExpr("*", "balance_after - balance_before - movement AS gap")
        .groupBy("account_id")
        .agg(
            *named_columns(
                posting_count="count(*)",
                checked_count="count(gap)",
                break_count="count_if(gap <> 0)",
                largest_gap=f"CAST(max(abs(gap)) AS {MONEY_TOTAL})",
                first_break_at="min(if(gap <> 0, transaction_date_time, NULL))",
            )
        )
    )


def dormant(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DATE
) -> DataFrame:
    """Find active accounts with no customer-initiated transactions for 90 days. Fees and interest are excluded."""
    archive = Archive(spark, data_dir)
    report_day_sql = literal(report_day)
    is_customer_initiated = (
        f"{is_in('transaction_type', BANK_POSTED_TYPES)} IS NOT TRUE"
    )
    activity = (
        archive.latest(TRANSACTIONS)
        .filter(
            f"status = 'Completed' AND transaction_date <= {report_day_sql} AND {is_customer_initiated}"
        )
        .groupBy("account_id")
        .agg(*named_columns(last_activity_date="max(transaction_date)"))
    )
    idle_days = f"datediff({report_day_sql}, coalesce(last_activity_date, open_date)) AS idle_days"
    return (
        archive.latest(ACCOUNTS)
        .filter("account_status = 'Active'")
        .join(activity, "account_id", "left")
        .selectExpr(
            "account_id",
            "customer_id",
            "currency_code",
            "current_balance",
            "last_activity_date",
            idle_days,
        )
        .filter(f"idle_days >= {DORMANT_AFTER_DAYS}")
    )
