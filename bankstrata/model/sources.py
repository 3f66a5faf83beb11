"""Definitions of the six extracts from the bank's four source systems."""

from __future__ import annotations

from dataclasses import dataclass

from bankstrata.model.columns import MONEY, Columns, get_columns_of_type

SYSTEMS = ("CRM", "HRMS", "CBS", "LOS")

ARRIVAL_COLUMNS: Columns = {"extracted_at": "timestamp_ntz", "record_no": "bigint"}


@dataclass(frozen=True, eq=False)
class Source:
    """Definition of a source extract.

    `columns` are in file order and start with the business key. `stamp` is the change timestamp column;
    a source without one delivers a full snapshot every time. `parents` maps each foreign key
    to the name of the source it references.
    """

    name: str
    system: str
    key_prefix: str
    stamp: str | None
    parents: dict[str, str]
    columns: Columns

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def is_full_list(self) -> bool:
        return self.stamp is None

    @property
    def text_columns(self) -> list[str]:
        return get_columns_of_type(self.columns, "string")

    @property
    def id_columns(self) -> list[str]:
        return [column for column in self.text_columns if column.endswith("_id")]


CUSTOMERS = Source(
    name="crm_customers",
    system="CRM",
    key_prefix="CUST",
    stamp="updated_at",
    parents={"onboarding_branch_id": "cbs_branches"},
    columns={
        "customer_id": "string",
        "first_name": "string",
        "last_name": "string",
        "company_name": "string",
        "segment": "string",
        "risk_band": "string",
        "date_of_birth": "date",
        "gender": "string",
        "national_id": "string",
        "email": "string",
        "phone_number": "string",
        "address_line_1": "string",
        "city": "string",
        "state": "string",
        "zip_code": "string",
        "country": "string",
        "onboard_date": "date",
        "onboarding_branch_id": "string",
        "customer_since": "decimal(8,1)",
        "is_active": "boolean",
        "marketing_opt_in": "boolean",
        "preferred_language": "string",
        "annual_income": MONEY,
        "credit_score": "decimal(8,1)",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
)

EMPLOYEES = Source(
    name="hrms_employees",
    system="HRMS",
    key_prefix="EMP",
    stamp=None,
    parents={"branch_id": "cbs_branches", "manager_id": "hrms_employees"},
    columns={
        "employee_id": "string",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "phone_number": "string",
        "department": "string",
        "job_title": "string",
        "branch_id": "string",
        "hire_date": "date",
        "termination_date": "date",
        "salary": MONEY,
        "is_active": "boolean",
        "manager_id": "string",
    },
)

ACCOUNTS = Source(
    name="cbs_accounts",
    system="CBS",
    key_prefix="ACC",
    stamp="updated_at",
    parents={
        "customer_id": "crm_customers",
        "branch_id": "cbs_branches",
        "assigned_employee_id": "hrms_employees",
    },
    columns={
        "account_id": "string",
        "customer_id": "string",
        "account_type": "string",
        "account_status": "string",
        "open_date": "date",
        "close_date": "date",
        "currency_code": "string",
        "current_balance": MONEY,
        "available_balance": MONEY,
        "overdraft_limit": MONEY,
        "interest_rate": "decimal(12,4)",
        "branch_id": "string",
        "assigned_employee_id": "string",
        "is_primary": "boolean",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
)

BRANCHES = Source(
    name="cbs_branches",
    system="CBS",
    key_prefix="BRN",
    stamp=None,
    parents={"manager_employee_id": "hrms_employees"},
    columns={
        "branch_id": "string",
        "branch_name": "string",
        "branch_type": "string",
        "address_line_1": "string",
        "city": "string",
        "state": "string",
        "zip_code": "string",
        "country": "string",
        "phone_number": "string",
        "email": "string",
        "opened_date": "date",
        "is_active": "boolean",
        "region": "string",
        "manager_employee_id": "string",
    },
)

TRANSACTIONS = Source(
    name="cbs_transactions",
    system="CBS",
    key_prefix="TXN",
    stamp="created_at",
    parents={"account_id": "cbs_accounts", "branch_id": "cbs_branches"},
    columns={
        "transaction_id": "string",
        "account_id": "string",
        "transaction_type": "string",
        "amount": MONEY,
        "debit_credit": "string",
        "currency": "string",
        "transaction_date": "date",
        "transaction_time": "string",
        "transaction_date_time": "timestamp_ntz",
        "channel": "string",
        "status": "string",
        "balance_after": MONEY,
        "counterpart_account_id": "string",
        "merchant_name": "string",
        "merchant_category": "string",
        "reference_number": "string",
        "description": "string",
        "branch_id": "string",
        "is_flagged": "boolean",
        "created_at": "timestamp_ntz",
    },
)

LOANS = Source(
    name="los_loan_applications",
    system="LOS",
    key_prefix="LN",
    stamp="updated_at",
    parents={
        "customer_id": "crm_customers",
        "branch_id": "cbs_branches",
        "loan_officer_employee_id": "hrms_employees",
    },
    columns={
        "loan_id": "string",
        "customer_id": "string",
        "branch_id": "string",
        "loan_officer_employee_id": "string",
        "loan_type": "string",
        "loan_status": "string",
        "application_date": "date",
        "decision_date": "date",
        "disbursement_date": "date",
        "requested_amount": MONEY,
        "approved_amount": MONEY,
        "disbursed_amount": MONEY,
        "outstanding_balance": MONEY,
        "interest_rate": "decimal(12,4)",
        "term_months": "int",
        "monthly_payment": MONEY,
        "days_delinquent": "int",
        "collateral_type": "string",
        "collateral_value": "decimal(12,2)",
        "purpose_description": "string",
        "rejection_reason": "string",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
)

# In load order.
SOURCES = (CUSTOMERS, EMPLOYEES, ACCOUNTS, BRANCHES, TRANSACTIONS, LOANS)
SOURCES_BY_NAME = {source.name: source for source in SOURCES}

# Declared widths of text columns, in characters.
DEFAULT_COLUMN_WIDTH = 50
COLUMN_WIDTHS = {
    "email": 250,
    "address_line_1": 200,
    "branch_name": 200,
    "description": 500,
    "purpose_description": 500,
    "rejection_reason": 500,
}
