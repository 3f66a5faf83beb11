"""Reports on transactions. Unless noted otherwise, transactions are deduplicated to their latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions import sketches
from bankstrata.functions.dates import month_start
from bankstrata.functions.money import total
from bankstrata.functions.sql import first_matching_label, named_columns, is_in
from bankstrata.functions.text import is_missing, fill_not_available
from bankstrata.model.codes import TRANSFER_TYPES
from bankstrata.model.sources import ACCOUNTS, BRANCHES, CUSTOMERS, TRANSACTIONS, Source
from bankstrata.operators.joins import join_dimension
from bankstrata.operators.ordered import as_of_join
from bankstrata.operators.reachability import find_earliest_arrivals
from bankstrata.operators.summaries import tree_aggregate
from bankstrata.sources.archive import Archive
from bankstrata.storage.drafts import materialize

TOP_MERCHANTS = 10
TRAILING_DAYS = 30
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_IS_COMPLETED_DEBIT = "status = 'Completed' AND debit_credit = 'D'"


def branch_monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credits, debits and active accounts per month, currency and home branch.

    The result includes region and bank subtotals.
    """
    archive = Archive(spark, data_dir)
    # Each account has one branch, so pre-aggregating by account avoids a distinct count of active accounts.
    account_totals = (
        archive.latest(TRANSACTIONS)
        .filter("status = 'Completed' AND transaction_date IS NOT NULL")
        .groupBy(
            "account_id",
            *named_columns(month_start=month_start("transaction_date")),
            "currency",
        )
        .agg(
            *named_columns(
                postings="count(*)",
                credits="sum(if(debit_credit = 'C', amount, NULL))",
                debits="sum(if(debit_credit = 'D', amount, NULL))",
                flagged="count_if(is_flagged)",
            )
        )
    )
    with_branch = account_totals.join(
        archive.latest(ACCOUNTS).select("account_id", "branch_id"), "account_id", "left"
    )
    branches = archive.latest(BRANCHES).selectExpr(
        "branch_id", "branch_id AS known_branch", "region"
    )
    location_columns = named_columns(
        region=fill_not_available("region"),
        branch_id=fill_not_available("known_branch"),
    )
    group_keys = ["month_start", "currency", "region", "branch_id"]
    metrics = {
        "transaction_count": "sum(postings)",
        "credit_amount": total("credits"),
        "debit_amount": total("debits"),
        "flagged_count": "sum(flagged)",
        "active_accounts": "count(account_id)",
    }
    grain = first_matching_label(
        {"bank": "region IS NULL", "region": "branch_id IS NULL"}, "branch"
    )
    return (
        join_dimension(
            with_branch, branches, "branch_id", profile=archive.history(ACCOUNTS)
        )
        .select(*account_totals.columns, *location_columns)
        .groupingSets([group_keys, group_keys[:3], group_keys[:2]], *group_keys)
        .agg(*named_columns(**metrics))
        .selectExpr(
            "month_start",
            "currency",
            f"{grain} AS grain",
            "region",
            "branch_id",
            *metrics,
        )
    )


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by USD spend for each customer segment and month."""
    archive = Archive(spark, data_dir)
    is_usd_spend = f"{_IS_COMPLETED_DEBIT} AND currency = 'USD' AND amount IS NOT NULL AND transaction_date IS NOT NULL"
    group_columns = named_columns(
        month_start=month_start("transaction_date"),
        merchant="upper(trim(merchant_name))",
    )
    purchases = (
        archive.latest(TRANSACTIONS)
        .filter(f"{is_usd_spend} AND NOT {is_missing('merchant_name')}")
        .select("account_id", "amount", *group_columns)
    )
    account_owners = archive.latest(ACCOUNTS).select("account_id", "customer_id")
    customer_spend = (
        join_dimension(
            purchases,
            account_owners,
            "account_id",
            "inner",
            profile=archive.history(TRANSACTIONS),
        )
        .groupBy("customer_id", "month_start", "merchant")
        .agg(*named_columns(spend="sum(amount)", purchases="count(*)"))
    )
    rank = "row_number() OVER (PARTITION BY segment, month_start ORDER BY spend DESC, merchant) AS spend_rank"
    return (
        join_dimension(
            customer_spend,
            archive.latest(CUSTOMERS).select("customer_id", "segment"),
            "customer_id",
            "inner",
        )
        .groupBy("segment", "month_start", "merchant")
        .agg(
            *named_columns(
                spend=total("spend"),
                transaction_count="sum(purchases)",
                customer_count="count(*)",
            )
        )
        .selectExpr(
            "segment",
            "month_start",
            rank,
            "merchant",
            "spend",
            "transaction_count",
            "customer_count",
        )
        .filter(f"spend_rank <= {TOP_MERCHANTS}")
    )


def as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with the state of its account and account owner as of the transaction time."""
    archive = Archive(spark, data_dir)
    time_column = "transaction_date_time"
    transactions = archive.latest(TRANSACTIONS).select(
        "transaction_id", "account_id", time_column
    )
    accounts = archive.states(ACCOUNTS).selectExpr(
        "account_id",
        f"updated_at AS {time_column}",
        "updated_at AS account_updated_at",
        "account_status",
        "overdraft_limit",
        "customer_id",
    )
    customers = archive.states(CUSTOMERS).selectExpr(
        "customer_id",
        f"updated_at AS {time_column}",
        "updated_at AS customer_updated_at",
        "segment",
        "risk_band",
    )

    def join_state(
        events: DataFrame, states: DataFrame, source: Source, event_profile: DataFrame
    ) -> DataFrame:
        profile = event_profile.select(source.key, time_column).union(
            archive.history(source).select(source.key, "updated_at")
        )
        return as_of_join(events, states, source.key, time_column, profile)

    with_account = materialize(
        join_state(
            transactions,
            accounts,
            ACCOUNTS,
            event_profile=archive.history(TRANSACTIONS),
        )
    ).read()
    return join_state(with_account, customers, CUSTOMERS, event_profile=with_account)


def flagged_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts reachable from a flagged transfer via later transfers, with the earliest arrival time."""
    is_transfer = (
        f"{_IS_COMPLETED_DEBIT} AND {is_in('transaction_type', TRANSFER_TYPES)}"
    )
    transfers = (
        Archive(spark, data_dir)
        .latest(TRANSACTIONS)
        .filter(
            f"{is_transfer} AND transaction_date_time IS NOT NULL AND account_id <> counterpart_account_id"
        )
        .select(
            "account_id",
            "counterpart_account_id",
            "transaction_date_time",
            "is_flagged",
        )
    )
    reachable_accounts = find_earliest_arrivals(
        transfers.toDF("source", "target", "time", "is_start")
    )
    return reachable_accounts.withColumnRenamed("node", "account_id")


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles of completed transactions per type and currency, for setting review thresholds."""
    completed = (
        Archive(spark, data_dir)
        .latest(TRANSACTIONS)
        .filter("status = 'Completed' AND amount IS NOT NULL")
    )
    aggregates = {
        "transaction_count": ("count(*)", "sum"),
        "sketch": (sketches.amount_sketch("amount"), sketches.KLL_MERGE_FUNCTION),
    }
    quantiles = named_columns(
        **{
            name: sketches.amount_quantile("sketch", rank)
            for name, rank in QUANTILES.items()
        }
    )
    return (
        tree_aggregate(completed, ["transaction_type", "currency"], aggregates)
        .select("*", *quantiles)
        .drop("sketch")
    )


def active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day distinct accounts per channel, using all delivered rows.

    Rows are aggregated into one HyperLogLog sketch per channel and day, so the trailing window only merges sketches.
    """
    trailing_window = f"PARTITION BY channel ORDER BY unix_date(transaction_date) RANGE {TRAILING_DAYS - 1} PRECEDING"
    return (
        Archive(spark, data_dir)
        .history(TRANSACTIONS)
        .filter("account_id IS NOT NULL AND transaction_date IS NOT NULL")
        .groupBy("channel", "transaction_date")
        .agg(
            *named_columns(
                sketch=sketches.distinct_sketch(sketches.hash_for_sketch("account_id"))
            )
        )
        .selectExpr(
            "channel",
            "transaction_date",
            "hll_sketch_estimate(sketch) AS accounts_1d",
            f"hll_sketch_estimate({sketches.HLL_MERGE_FUNCTION}(sketch) OVER ({trailing_window})) AS accounts_30d",
        )
    )
