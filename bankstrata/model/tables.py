"""Definitions of the warehouse's eighteen data tables and the auxiliary tables maintained by their loads."""

from __future__ import annotations

from bankstrata.model.columns import (
    MONEY,
    Columns,
    TableSpec,
    get_business_columns,
    drop_columns,
)
from bankstrata.model.sources import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    EMPLOYEES,
    LOANS,
    SOURCES,
    TRANSACTIONS,
    Source,
)

LINEAGE_COLUMNS: Columns = {
    "_source_system": "string",
    "_source_file": "string",
    "_batch_id": "bigint",
    "_batch_date": "date",
    "_load_timestamp": "timestamp_ntz",
}
INSERT_AUDIT_COLUMNS: Columns = {
    "_source_system": "string",
    "_batch_id": "bigint",
    "_created_at": "timestamp_ntz",
}
UPDATE_AUDIT_COLUMNS: Columns = {**INSERT_AUDIT_COLUMNS, "_updated_at": "timestamp_ntz"}
SCD2_AUDIT_COLUMNS: Columns = {
    **UPDATE_AUDIT_COLUMNS,
    "_valid_from": "date",
    "_valid_to": "date",
    "_is_active": "boolean",
}

# When the row stopped appearing in its source's full snapshots.
SOFT_DELETE_COLUMNS: Columns = {"_deleted_at": "timestamp_ntz"}

# Record-level lineage: a silver row's source record, and the records that inserted and last overwrote a gold row.
RECORD_LINEAGE_COLUMNS: Columns = {
    "_record_no": "bigint",
    "_source_file": "string",
    "_bronze_batch_id": "bigint",
}
INSERT_LINEAGE_COLUMNS: Columns = {
    **RECORD_LINEAGE_COLUMNS,
    "_silver_batch_id": "bigint",
    "_gold_batch_id": "bigint",
}
LAST_OVERWRITE_COLUMNS: Columns = {
    "_overwritten_at": "timestamp_ntz",
    "_overwritten_record_no": "bigint",
}

# Columns used for loading and lineage rather than analysis.
METADATA_COLUMNS = (
    "_source_system",
    "_batch_id",
    *SOFT_DELETE_COLUMNS,
    *INSERT_LINEAGE_COLUMNS,
    *LAST_OVERWRITE_COLUMNS,
)


def _replace_columns(columns: Columns, **replacements: Columns) -> Columns:
    """Replace each named column with zero or more columns, preserving column order."""
    result: Columns = {}
    for name, data_type in columns.items():
        result.update(replacements.get(name, {name: data_type}))
    return result


BRONZE_TABLES = {
    source: TableSpec(
        f"bronze.{source.name}",
        {**source.columns, "record_no": "bigint", **LINEAGE_COLUMNS},
    )
    for source in SOURCES
}

_CHANGE_DATE_COLUMNS: Columns = {"created_at": "date", "updated_at": "date"}
_CLEANED_SCHEMAS: dict[Source, Columns] = {
    CUSTOMERS: {
        **CUSTOMERS.columns,
        **_CHANGE_DATE_COLUMNS,
        "customer_since": "int",
        "credit_score": "int",
    },
    EMPLOYEES: EMPLOYEES.columns,
    ACCOUNTS: {**ACCOUNTS.columns, **_CHANGE_DATE_COLUMNS},
    BRANCHES: {**BRANCHES.columns, "zip_code": "int"},
    TRANSACTIONS: TRANSACTIONS.columns,
    LOANS: _replace_columns(
        {**LOANS.columns, **_CHANGE_DATE_COLUMNS},
        disbursed_amount={"disbursed_amount": MONEY, "amount_paid": MONEY},
    ),
}


def _build_silver_spec(source: Source) -> TableSpec:
    name = f"silver.{source.name}"
    columns = {
        **_CLEANED_SCHEMAS[source],
        **RECORD_LINEAGE_COLUMNS,
        **(SOFT_DELETE_COLUMNS if source.is_full_list else {}),
    }
    if source is TRANSACTIONS:
        return TableSpec(name, {**columns, **INSERT_AUDIT_COLUMNS})
    return TableSpec(name, {**columns, **UPDATE_AUDIT_COLUMNS}, key=(source.key,))


SILVER_TABLES = {source: _build_silver_spec(source) for source in SOURCES}

# Records timestamped later than their delivery, which can still take precedence over records that arrive after them.
FUTURE_DATED_TABLES = {
    source: TableSpec(
        f"state.{source.name}_dated_ahead",
        {source.key: "string", "_stamp": "timestamp_ntz", "_record_no": "bigint"},
    )
    for source in SOURCES
}


def _build_gold_spec(
    name: str, key: str, source: Source, audit_columns: Columns, **replacements: Columns
) -> TableSpec:
    columns = {
        key: "bigint",
        **_replace_columns(_CLEANED_SCHEMAS[source], **replacements),
        **audit_columns,
        **INSERT_LINEAGE_COLUMNS,
    }
    if audit_columns is INSERT_AUDIT_COLUMNS:
        return TableSpec(f"gold.{name}", columns)
    soft_delete_columns = SOFT_DELETE_COLUMNS if source.is_full_list else {}
    return TableSpec(
        f"gold.{name}",
        {**columns, **LAST_OVERWRITE_COLUMNS, **soft_delete_columns},
        key=(key,),
    )


def _build_key_columns(role: str) -> Columns:
    return {f"{role}_key": "bigint", f"{role}_id": "string"}


DIM_CUSTOMERS = _build_gold_spec(
    "dim_customers",
    "customer_key",
    CUSTOMERS,
    SCD2_AUDIT_COLUMNS,
    first_name={"customer_name": "string"},
    last_name={},
    onboarding_branch_id=_build_key_columns("branch"),
)
DIM_EMPLOYEES = _build_gold_spec(
    "dim_employees",
    "employee_key",
    EMPLOYEES,
    UPDATE_AUDIT_COLUMNS,
    first_name={"employee_name": "string"},
    last_name={},
    branch_id=_build_key_columns("branch"),
    manager_id={**_build_key_columns("manager"), "manager_name": "string"},
)
DIM_BRANCHES = _build_gold_spec(
    "dim_branches",
    "branch_key",
    BRANCHES,
    UPDATE_AUDIT_COLUMNS,
    zip_code={"zip_code": "string"},
    manager_employee_id=_build_key_columns("manager"),
)
DIM_ACCOUNTS = _build_gold_spec(
    "dim_accounts",
    "account_key",
    ACCOUNTS,
    SCD2_AUDIT_COLUMNS,
    customer_id=_build_key_columns("customer"),
    current_balance={},
    available_balance={},
    branch_id=_build_key_columns("branch"),
    assigned_employee_id=_build_key_columns("employee"),
)
FACT_TRANSACTIONS = _build_gold_spec(
    "fact_transactions",
    "transaction_key",
    TRANSACTIONS,
    INSERT_AUDIT_COLUMNS,
    account_id={"account_key": "bigint"},
    branch_id={"branch_key": "bigint"},
)
FACT_LOANS = _build_gold_spec(
    "fact_loan_applications",
    "loan_key",
    LOANS,
    UPDATE_AUDIT_COLUMNS,
    customer_id={"customer_key": "bigint"},
    branch_id={"branch_key": "bigint"},
    loan_officer_employee_id={"employee_key": "bigint"},
    interest_rate={"interest_rate": "decimal(18,4)"},
    collateral_value={"collateral_value": MONEY},
)

# Each transaction's account version as of event time, alongside the version that was current at load time.
EVENT_TIME_KEYS = TableSpec(
    "gold.transaction_event_keys",
    {
        "transaction_key": "bigint",
        "transaction_id": "string",
        "account_id": "string",
        "event_date": "date",
        "account_key": "bigint",
        "event_account_key": "bigint",
        "key_basis": "string",
        "_source_system": "string",
        "_batch_id": "bigint",
    },
    key=("transaction_key",),
)

# In load order.
GOLD_TABLES = {
    CUSTOMERS: DIM_CUSTOMERS,
    EMPLOYEES: DIM_EMPLOYEES,
    BRANCHES: DIM_BRANCHES,
    ACCOUNTS: DIM_ACCOUNTS,
    TRANSACTIONS: FACT_TRANSACTIONS,
    LOANS: FACT_LOANS,
}

# The dimension referenced by each foreign surrogate key.
FOREIGN_KEY_TARGETS = {
    "customer_key": DIM_CUSTOMERS,
    "employee_key": DIM_EMPLOYEES,
    "manager_key": DIM_EMPLOYEES,
    "branch_key": DIM_BRANCHES,
    "account_key": DIM_ACCOUNTS,
}

# Maps each data table to its source.
DATA_TABLES = {
    spec: source
    for layer in (BRONZE_TABLES, SILVER_TABLES, GOLD_TABLES)
    for source, spec in layer.items()
}


def _build_quarantine_spec(source: Source, reason: str) -> TableSpec:
    columns = drop_columns(
        SILVER_TABLES[source].columns,
        "_created_at",
        "_updated_at",
        *SOFT_DELETE_COLUMNS,
    )
    return TableSpec(f"quarantine.{source.name}_{reason}", columns)


CORRUPT_RECORD_TABLES = {
    source: TableSpec(
        f"quarantine.{source.name}_unreadable",
        {"record_text": "string", **LINEAGE_COLUMNS},
    )
    for source in SOURCES
}
BAD_KEY_TABLES = {
    source: _build_quarantine_spec(source, "bad_keys") for source in SOURCES
}
ORPHAN_TABLES = {
    source: _build_quarantine_spec(source, "orphans")
    for source in (ACCOUNTS, TRANSACTIONS)
}

TABLES_BY_NAME = {
    spec.name: spec
    for spec in (
        *DATA_TABLES,
        EVENT_TIME_KEYS,
        *CORRUPT_RECORD_TABLES.values(),
        *BAD_KEY_TABLES.values(),
        *ORPHAN_TABLES.values(),
    )
}


def get_short_name(spec: TableSpec) -> str:
    """Return the table name without its layer prefix."""
    return spec.name.partition(".")[2]


def get_surrogate_key(spec: TableSpec) -> str:
    """Return a gold table's surrogate key, which is its first column."""
    return next(iter(spec.columns))


def business_id(spec: TableSpec) -> str:
    return DATA_TABLES[spec].key


def get_foreign_keys(spec: TableSpec) -> list[str]:
    """Return the columns of a gold table that reference a dimension."""
    return [
        name
        for name in get_business_columns(spec.columns)
        if name in FOREIGN_KEY_TARGETS and name != get_surrogate_key(spec)
    ]


def is_versioned(spec: TableSpec) -> bool:
    return "_is_active" in spec.columns


def has_soft_deletes(spec: TableSpec) -> bool:
    return "_deleted_at" in spec.columns
