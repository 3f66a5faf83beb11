"""Reports on customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.changes import any_changed, has_changed, was
from bankstrata.functions.money import total
from bankstrata.functions.sql import first_matching_label, literal, named_columns, is_in
from bankstrata.functions.text import blank_to_null, has_email_shape, is_short_email
from bankstrata.model.codes import OUTSTANDING_STATUSES
from bankstrata.model.columns import select_columns, drop_columns
from bankstrata.model.sources import ACCOUNTS, CUSTOMERS, LOANS, TRANSACTIONS
from bankstrata.operators.components import connected_components, build_star_edges
from bankstrata.operators.frames import explode_variants_where
from bankstrata.operators.ordered import Ordering, with_previous
from bankstrata.plans.gold import CUSTOMER_CONTACT_COLUMNS, CUSTOMER_TRACKED_COLUMNS
from bankstrata.sources.archive import Archive
from bankstrata.storage.drafts import materialize


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize accounts, transaction activity and loans in one row per customer.

    Each source is aggregated before it is joined, so every join is one-to-one and nothing is double-counted.
    """
    archive = Archive(spark, data_dir)
    activity = (
        archive.latest(TRANSACTIONS)
        .groupBy("account_id")
        .agg(
            *named_columns(
                postings="count(*)",
                flagged="count_if(is_flagged)",
                last_at="max(transaction_date_time)",
            )
        )
    )
    account_totals = (
        archive.latest(ACCOUNTS)
        .join(activity, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            *named_columns(
                accounts="count(*)",
                dollars=total("current_balance", where="currency_code = 'USD'"),
                postings="sum(postings)",
                flagged="sum(flagged)",
                last_at="max(last_at)",
            )
        )
    )
    outstanding = total(
        "outstanding_balance", where=is_in("loan_status", OUTSTANDING_STATUSES)
    )
    loan_totals = (
        archive.latest(LOANS)
        .groupBy("customer_id")
        .agg(*named_columns(loans="count(*)", owed=outstanding))
    )
    metrics = named_columns(
        account_count="coalesce(accounts, 0)",
        usd_balance="coalesce(dollars, 0)",
        transaction_count="coalesce(postings, 0)",
        flagged_count="coalesce(flagged, 0)",
        last_transaction_at="last_at",
        loan_count="coalesce(loans, 0)",
        loan_outstanding="coalesce(owed, 0)",
    )
    customers = (
        archive.latest(CUSTOMERS)
        .join(account_totals, "customer_id", "left")
        .join(loan_totals, "customer_id", "left")
    )
    return customers.select("customer_id", "segment", "risk_band", *metrics)


def change_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer record with the previous one and classify the change by SCD type.

    'type1' overwrites the dimension row, 'type2' adds a new version, and an 'untracked' change requires neither.
    """
    compare_columns = drop_columns(CUSTOMERS.columns, "customer_id", "updated_at")
    records = (
        Archive(spark, data_dir)
        .raw(CUSTOMERS)
        .selectExpr(
            "record_no",
            f"{blank_to_null('customer_id')} AS customer_id",
            "updated_at",
            *compare_columns,
        )
        .filter("customer_id IS NOT NULL AND updated_at IS NOT NULL")
    )
    ordering = Ordering.sampled(records, "customer_id", ["updated_at", "record_no"])
    lagged = with_previous(
        records.distinct(),
        ordering,
        {was(name): name for name in ("record_no", *compare_columns)},
    )

    changed_names = ", ".join(
        f"if({has_changed(name, dtype)}, {literal(name)}, NULL)"
        for name, dtype in compare_columns.items()
    )
    class_rules = {
        "both": "type1 AND type2",
        "type1": "type1",
        "type2": "type2",
        "untracked": "changed_columns <> ''",
    }
    changes = named_columns(
        changed_columns=f"concat_ws(',', {changed_names})",
        type1=any_changed(
            select_columns(
                compare_columns, ("first_name", "last_name", *CUSTOMER_CONTACT_COLUMNS)
            )
        ),
        type2=any_changed(select_columns(compare_columns, CUSTOMER_TRACKED_COLUMNS)),
    )
    return (
        lagged.filter(f"{was('record_no')} IS NOT NULL")
        .select("record_no", "customer_id", "updated_at", *changes)
        .selectExpr(
            "* EXCEPT (type1, type2)",
            f"{first_matching_label(class_rules, 'none')} AS change_class",
        )
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities by clustering customer IDs that are transitively linked by national ID or email."""
    latest = Archive(spark, data_dir).latest(CUSTOMERS)
    nodes = materialize(
        latest.selectExpr(
            "customer_id AS node", "national_id", "lower(trim(email)) AS email"
        )
    ).read()
    match_rules = [
        ("national_id IS NOT NULL", {"token": "concat('id:', national_id)"}),
        (
            f"{has_email_shape('email')} AND NOT {is_short_email('email')}",
            {"token": "concat('email:', email)"},
        ),
    ]
    clusters = connected_components(
        build_star_edges(explode_variants_where(nodes, ["node"], match_rules))
    )
    return nodes.join(clusters, "node", "left").select(
        *named_columns(
            customer_id="node",
            master_customer_id="coalesce(smallest, node)",
            cluster_size="coalesce(size, 1)",
        )
    )
