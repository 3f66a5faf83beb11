"""Reports that read the stored star schema and its views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.money import total
from bankstrata.functions.sql import literal, named_columns, is_in
from bankstrata.jobs.replay import replay
from bankstrata.model.codes import DELINQUENT_STATUSES, OUTSTANDING_STATUSES
from bankstrata.model.tables import (
    DIM_ACCOUNTS,
    DIM_CUSTOMERS,
    FACT_LOANS,
    get_short_name,
)
from bankstrata.operators.frames import create_literal_df, union_all
from bankstrata.operators.joins import join_dimension
from bankstrata.plans.runner import ALL_LOADS, resolve_required_loads
from bankstrata.plans.views import VIEWS, publish_views


def join_account_customer_history(
    accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join account versions to their owner's versions, returning one row per overlapping validity interval."""
    # A customer has at most one version per load, so the versions fit in one array. Joining to one row per customer
    # avoids a many-to-many join, even for customers with many accounts.
    version_struct = (
        "struct(_valid_from, _valid_to, customer_key, _created_at, segment, risk_band)"
    )
    histories = customers.groupBy("customer_id").agg(
        *named_columns(history=f"collect_list({version_struct})")
    )
    joined = join_dimension(accounts, histories, "customer_id", "inner").selectExpr(
        "*", "explode(history) AS owner"
    )
    return joined.selectExpr(
        "account_id",
        "greatest(_valid_from, owner._valid_from) AS valid_from",
        "least(_valid_to, owner._valid_to) AS valid_to",
        "account_key",
        "_created_at AS account_version_at",
        "account_status",
        "overdraft_limit",
        "interest_rate",
        "customer_id",
        "owner.customer_key",
        "owner._created_at AS customer_version_at",
        "owner.segment",
        "owner.risk_band",
    ).filter("valid_to IS NULL OR valid_from < valid_to")


def owner_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a timeline of each account's terms and its owner's segment and risk band from the SCD Type 2 dimensions."""
    warehouse = replay(spark, data_dir, resolve_required_loads([DIM_ACCOUNTS]))
    return join_account_customer_history(
        warehouse.table(DIM_ACCOUNTS).read(), warehouse.table(DIM_CUSTOMERS).read()
    )


def build_branch_scorecard(spark: SparkSession) -> DataFrame:
    """Aggregate staff, customer, account, transaction and loan metrics per branch, plus a row for null branch keys.

    Each view is aggregated by branch before the results are combined, so high-volume branches do not cause skew.
    """
    view_metrics = {
        "vw_employees": {
            "active_employees": "count_if(is_active)",
            "payroll": total("salary", "is_active"),
        },
        "vw_customers": {"customer_count": "count(*)"},
        "vw_accounts": {"account_count": "count(*)"},
        "vw_transactions": {
            "transaction_count": "count(*)",
            "flagged_count": "count_if(is_flagged)",
        },
        "vw_loan_applications": {
            "loan_count": "count(*)",
            "loan_outstanding": total(
                "outstanding_balance", is_in("loan_status", OUTSTANDING_STATUSES)
            ),
            "loan_overdue": total(
                "outstanding_balance", is_in("loan_status", DELINQUENT_STATUSES)
            ),
        },
    }
    totals = union_all(
        spark.table(view).groupBy("branch_key").agg(*named_columns(**exprs))
        for view, exprs in view_metrics.items()
    )
    metric_types = dict(totals.drop("branch_key").dtypes)

    managers = spark.table("vw_employees").selectExpr(
        "employee_key AS manager_key", "employee_name AS manager_name"
    )
    attributes = ("branch_id", "branch_name", "region", "manager_name")
    branches = join_dimension(
        spark.table("vw_branches"), managers, "manager_key"
    ).select("branch_key", *attributes)
    null_branch = create_literal_df(spark, {"branch_key": "bigint"}, [(None,)])
    aggregates = named_columns(
        **{name: f"max({name})" for name in attributes},
        **{
            name: f"CAST(coalesce(sum({name}), 0) AS {dtype})"
            for name, dtype in metric_types.items()
        },
    )
    return (
        union_all([branches, null_branch, totals])
        .groupBy("branch_key")
        .agg(*aggregates)
        .drop("branch_key")
    )


def branch_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries and compare branches by staff, customers, accounts, transactions and lending."""
    publish_views(replay(spark, data_dir, ALL_LOADS))
    return build_branch_scorecard(spark)


def build_deletion_report(spark: SparkSession) -> DataFrame:
    """List every employee and branch with its soft-delete status and counts of referencing accounts and loans."""

    def build_entity_report(view: str, entity: str) -> DataFrame:
        join_key = f"{entity}_key"
        references = union_all(
            spark.table(child_view).selectExpr(join_key, f"true AS {flag_column}")
            for child_view, flag_column in (
                ("vw_accounts", "is_account"),
                ("vw_loan_applications", "is_loan"),
            )
        )
        counts = references.groupBy(join_key).agg(
            *named_columns(accounts="count(is_account)", loans="count(is_loan)")
        )
        columns = named_columns(
            dimension=literal(get_short_name(VIEWS[view])),
            entity_id=f"{entity}_id",
            entity_key=join_key,
            entity_name=f"{entity}_name",
            is_active="is_active",
            is_deleted="is_deleted",
            deleted_at="deleted_at",
            linked_accounts="coalesce(accounts, 0)",
            linked_loans="coalesce(loans, 0)",
        )
        return spark.table(view).join(counts, join_key, "left").select(*columns)

    return union_all(
        [
            build_entity_report("vw_employees", "employee"),
            build_entity_report("vw_branches", "branch"),
        ]
    )


def deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries and report which employees and branches are soft-deleted and what still references them."""
    publish_views(
        replay(spark, data_dir, resolve_required_loads([DIM_ACCOUNTS, FACT_LOANS]))
    )
    return build_deletion_report(spark)
