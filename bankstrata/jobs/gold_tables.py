"""Load every delivery into the star schema, and return gold tables with their foreign keys resolved.

Surrogate keys have no business meaning, so each foreign key is joined to its dimension and the business id is
exposed as `keyed_<role>_id`. For SCD Type 2 dimensions, `<role>_version_at` identifies the version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.sql import literal, named_columns
from bankstrata.jobs.replay import replay, replay_from_csv
from bankstrata.model.columns import TableSpec, get_business_columns
from bankstrata.model.tables import (
    METADATA_COLUMNS,
    DIM_ACCOUNTS,
    DIM_BRANCHES,
    DIM_CUSTOMERS,
    DIM_EMPLOYEES,
    EVENT_TIME_KEYS,
    FACT_LOANS,
    FACT_TRANSACTIONS,
    GOLD_TABLES,
    FOREIGN_KEY_TARGETS,
    business_id,
    get_short_name,
    get_surrogate_key,
)
from bankstrata.operators.frames import union_all
from bankstrata.operators.joins import join_dimension
from bankstrata.plans.event_keys import EVENT_TIME_KEY_LOAD
from bankstrata.plans.lineage import get_row_lineage
from bankstrata.plans.reconcile import RECONCILIATIONS
from bankstrata.plans.runner import ALL_LOADS, resolve_required_loads
from bankstrata.plans.views import VIEWS, publish_views
from bankstrata.plans.warehouse import Warehouse

_CUSTOMER_VERSION_LOOKUP = {"customer_version_at": "_created_at"}
_BRANCH_LOOKUP = {"keyed_branch_id": "branch_id"}
_EMPLOYEE_LOOKUP = {"keyed_employee_id": "employee_id"}
_MANAGER_LOOKUP = {"keyed_manager_id": "employee_id"}


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer versions. Contact details are SCD Type 1; tracked attributes are Type 2."""
    return _load_gold_table(spark, data_dir, DIM_CUSTOMERS).drop(
        "branch_key", "_updated_at"
    )


def dim_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's current state, with their manager's name and key."""
    df = _load_gold_table(spark, data_dir, DIM_EMPLOYEES, manager_key=_MANAGER_LOOKUP)
    return _move_manager_key_last(df.drop("branch_key", "_created_at", "_updated_at"))


def dim_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's current state, with its manager's key."""
    df = _load_gold_table(spark, data_dir, DIM_BRANCHES, manager_key=_MANAGER_LOOKUP)
    return _move_manager_key_last(df.drop("_created_at", "_updated_at"))


def dim_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all account versions, with the customer version, branch and employee resolved at load time."""
    lookups = {
        "customer_key": _CUSTOMER_VERSION_LOOKUP,
        "branch_key": _BRANCH_LOOKUP,
        "employee_key": _EMPLOYEE_LOOKUP,
    }
    return _load_gold_table(spark, data_dir, DIM_ACCOUNTS, **lookups).drop(
        "_updated_at"
    )


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting with the account version and branch current at load time. These keys are never updated."""
    account_lookup = {
        "keyed_account_id": "account_id",
        "account_version_at": "_created_at",
    }
    return _load_gold_table(
        spark,
        data_dir,
        FACT_TRANSACTIONS,
        account_key=account_lookup,
        branch_key=_BRANCH_LOOKUP,
    )


def fact_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an accumulating snapshot with one row per loan, updated from application to closure."""
    customer_lookup = {"keyed_customer_id": "customer_id", **_CUSTOMER_VERSION_LOOKUP}
    return _load_gold_table(
        spark,
        data_dir,
        FACT_LOANS,
        customer_key=customer_lookup,
        branch_key=_BRANCH_LOOKUP,
        employee_key=_EMPLOYEE_LOOKUP,
    )


def reconciled_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch key of every customer version and employee, reconciled after each delivery."""
    warehouse = replay(
        spark,
        data_dir,
        [
            *resolve_required_loads([DIM_CUSTOMERS, DIM_EMPLOYEES, DIM_BRANCHES]),
            *RECONCILIATIONS,
        ],
    )
    return union_all(
        join_dimension_columns(warehouse, spec, branch_key=_BRANCH_LOOKUP).selectExpr(
            f"{literal(get_short_name(spec))} AS dimension",
            f"{business_id(spec)} AS entity_id",
            "_created_at",
            "branch_id",
            "branch_key",
            "keyed_branch_id",
        )
        for spec in (DIM_CUSTOMERS, DIM_EMPLOYEES)
    )


def event_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting with its account version as of event time and as of load time."""
    warehouse = replay(
        spark,
        data_dir,
        [*resolve_required_loads([FACT_TRANSACTIONS]), EVENT_TIME_KEY_LOAD],
    )
    version_columns = named_columns(
        event_account_key="account_key",
        account_version_at="_created_at",
        account_status="account_status",
    )
    versions_df = warehouse.first_copies(DIM_ACCOUNTS).select(*version_columns)
    keys_table = warehouse.table(EVENT_TIME_KEYS)
    return join_dimension(
        keys_table.read(), versions_df, "event_account_key", profile=keys_table.scan()
    ).selectExpr(
        *get_business_columns(EVENT_TIME_KEYS.columns),
        "account_version_at",
        "account_status",
        "event_account_key <> account_key AS differs_from_load",
    )


def lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage of every star schema row: its batches, extract and source record."""
    return get_row_lineage(replay_from_csv(spark, data_dir, ALL_LOADS))


def view_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the analyst views, and count each view's rows, distinct ids and excluded expired versions."""
    warehouse = replay(spark, data_dir, resolve_required_loads(GOLD_TABLES.values()))
    publish_views(warehouse)

    def summarise_view(name: str, spec: TableSpec) -> DataFrame:
        return spark.table(name).select(
            *named_columns(
                view_name=literal(name),
                row_count="count(*)",
                distinct_ids=f"count(DISTINCT {business_id(spec)})",
                hidden_rows=f"{warehouse.row_count(spec)} - count(*)",
            )
        )

    return union_all(summarise_view(name, spec) for name, spec in VIEWS.items())


def join_dimension_columns(
    warehouse: Warehouse, spec: TableSpec, **lookups: dict[str, str]
) -> DataFrame:
    """Enrich a gold table with columns from the dimensions that its foreign keys reference.

    `lookups` maps each foreign key to `{output column: dimension column}`. The dimension columns must be immutable.
    """
    table = warehouse.table(spec)
    df = table.read()
    for foreign_key, column_map in lookups.items():
        dimension = FOREIGN_KEY_TARGETS[foreign_key]
        dimension_df = warehouse.first_copies(dimension).select(
            *named_columns(**{foreign_key: get_surrogate_key(dimension)}, **column_map)
        )
        df = join_dimension(
            df, dimension_df, foreign_key, profile=table.scan(), by_hash=True
        )
    return df.selectExpr(
        *spec.columns, *(name for column_map in lookups.values() for name in column_map)
    )


def _load_gold_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, **lookups: dict[str, str]
) -> DataFrame:
    warehouse = replay(spark, data_dir, resolve_required_loads([spec]))
    return join_dimension_columns(warehouse, spec, **lookups).drop(*METADATA_COLUMNS)


def _move_manager_key_last(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "* EXCEPT (manager_key, keyed_manager_id)", "manager_key", "keyed_manager_id"
    )
