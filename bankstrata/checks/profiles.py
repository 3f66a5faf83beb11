"""Column profiling: value frequencies for low-cardinality columns, estimates for high-cardinality ones."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from bankstrata.checks.reports import run_check_per_source
from bankstrata.functions.sketches import (
    HLL_MERGE_FUNCTION,
    distinct_sketch,
    hash_for_sketch,
)
from bankstrata.functions.sql import literal, named_columns, map_values
from bankstrata.functions.text import blank_to_null
from bankstrata.jobs.replay import replay
from bankstrata.model.sources import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    EMPLOYEES,
    LOANS,
    TRANSACTIONS,
    Source,
)
from bankstrata.model.tables import SILVER_TABLES
from bankstrata.operators.frames import explode_variants
from bankstrata.operators.summaries import tree_aggregate
from bankstrata.plans.runner import resolve_required_loads
from bankstrata.plans.warehouse import Warehouse
from bankstrata.sources.archive import Archive

CODE_COLUMNS = {
    CUSTOMERS: (
        "segment",
        "risk_band",
        "gender",
        "city",
        "state",
        "country",
        "is_active",
        "marketing_opt_in",
        "preferred_language",
    ),
    EMPLOYEES: ("department", "job_title"),
    ACCOUNTS: ("account_type", "account_status", "currency_code", "is_primary"),
    BRANCHES: ("branch_type", "state", "zip_code", "country", "region"),
    TRANSACTIONS: (
        "transaction_type",
        "debit_credit",
        "currency",
        "channel",
        "status",
        "merchant_name",
        "merchant_category",
        "is_flagged",
    ),
    LOANS: (
        "loan_type",
        "loan_status",
        "collateral_type",
        "purpose_description",
        "rejection_reason",
    ),
}

# Additional columns to profile after cleaning.
CLEANED_COLUMNS = {CUSTOMERS: ("customer_since", "credit_score")}

PARTY_COLUMNS = ("account_id", "counterpart_account_id", "merchant_name", "branch_id")
HEAVY_HITTER_MIN_SHARE = 0.01


def code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code column's raw values with their frequency and the delivery they first appeared in."""
    archive = Archive(spark, data_dir)
    values_df = run_check_per_source(
        lambda source: _unpivot_columns(
            archive.raw(source), CODE_COLUMNS[source], ["extracted_at"]
        )
    )
    aggregates = named_columns(row_count="count(*)", first_seen_at="min(extracted_at)")
    return values_df.groupBy("table_name", "column_name", "value_text").agg(*aggregates)


def profile_silver(warehouse: Warehouse) -> DataFrame:
    """Return value frequencies for the silver code columns, showing what still needs standardising after cleaning."""

    def count_values(source: Source) -> DataFrame:
        columns = (*CODE_COLUMNS[source], *CLEANED_COLUMNS.get(source, ()))
        # Many rows share the same combination of codes, so aggregate before unpivoting.
        combinations_df = (
            warehouse.table(SILVER_TABLES[source])
            .read()
            .groupBy(*columns)
            .agg(*named_columns(times="count(*)"))
        )
        return _unpivot_columns(combinations_df, columns, ["times"])

    counts = named_columns(row_count="coalesce(sum(times), 0)")
    return (
        run_check_per_source(count_values)
        .groupBy("table_name", "column_name", "value_text")
        .agg(*counts)
    )


def silver_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries and return value frequencies for the silver code columns."""
    return profile_silver(
        replay(spark, data_dir, resolve_required_loads(SILVER_TABLES.values()))
    )


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts per source column, with one scan per table and no row shuffle."""
    archive = Archive(spark, data_dir)

    def estimate_cardinality(source: Source) -> DataFrame:
        aggregates = {"rows": ("count(*)", "sum")}
        for column in source.columns:
            aggregates[f"{column}_filled"] = (f"count({column})", "sum")
            aggregates[f"{column}_sketch"] = (
                distinct_sketch(column),
                HLL_MERGE_FUNCTION,
            )
        column_stats = (
            {
                "column_name": literal(column),
                "row_count": "coalesce(rows, 0)",
                "null_count": f"coalesce(rows - {column}_filled, 0)",
                "distinct_estimate": f"hll_sketch_estimate({column}_sketch)",
            }
            for column in source.columns
        )
        # Hash in a separate step so that it benefits from codegen; the sketch aggregate is interpreted.
        hashes_df = explode_variants(
            archive.raw(source),
            [],
            [{column: hash_for_sketch(column) for column in source.columns}],
        )
        return explode_variants(
            tree_aggregate(hashes_df, [], aggregates), [], column_stats
        )

    return run_check_per_source(estimate_cardinality)


def find_heavy_hitters(df: DataFrame, min_share: float) -> DataFrame:
    """Return the values that make up at least `min_share` of each string column's non-null values, with counts.

    Partial aggregation means that each value is shuffled once per task, regardless of its frequency.
    """
    (totals,) = df.selectExpr(
        *(f"count({column}) AS {column}" for column in df.columns)
    ).collect()
    return (
        _unpivot_columns(df, df.columns)
        .filter("value_text IS NOT NULL")
        .groupBy("column_name", "value_text")
        .agg(*named_columns(count_estimate="count(*)"))
        .selectExpr(
            "*",
            f"CAST({map_values('column_name', totals.asDict())} AS bigint) AS total_rows",
        )
        .filter(f"count_estimate >= {min_share} * total_rows")
    )


def heavy_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts, counterparties, merchants and branches that appear in at least 1 percent of transactions."""
    party_columns = named_columns(
        **{column: blank_to_null(column) for column in PARTY_COLUMNS}
    )
    return find_heavy_hitters(
        Archive(spark, data_dir).raw(TRANSACTIONS).select(*party_columns),
        HEAVY_HITTER_MIN_SHARE,
    )


def _unpivot_columns(
    df: DataFrame, columns: Iterable[str], passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    variants = (
        {"column_name": literal(column), "value_text": f"CAST({column} AS string)"}
        for column in columns
    )
    return explode_variants(df, passthrough_columns, variants)
