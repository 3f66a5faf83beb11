"""Star schema checks: database-style constraints and SCD Type 2 history consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankstrata.checks.reports import sum_violations
from bankstrata.functions.sql import any_of, literal, named_columns
from bankstrata.jobs.replay import replay
from bankstrata.model.columns import TableSpec
from bankstrata.model.tables import (
    GOLD_TABLES,
    FOREIGN_KEY_TARGETS,
    business_id,
    get_foreign_keys,
    is_versioned,
    get_short_name,
    get_surrogate_key,
)
from bankstrata.operators.frames import explode_variants, create_literal_df, union_all
from bankstrata.plans.runner import ALL_LOADS
from bankstrata.plans.warehouse import Warehouse

_REQUIRED_AUDIT_COLUMNS = (
    "_source_system",
    "_batch_id",
    "_created_at",
    "_valid_from",
    "_is_active",
)


def check_referential_integrity(warehouse: Warehouse) -> DataFrame:
    """Count the null, orphaned and expired references for each foreign surrogate key.

    Rows are aggregated by key before the join, so hot keys cannot skew it.
    """

    def unpivot_foreign_keys(spec: TableSpec) -> DataFrame:
        relations = (
            {
                "key_column": literal(column),
                "dimension": literal(FOREIGN_KEY_TARGETS[column].name),
                "key": column,
            }
            for column in get_foreign_keys(spec)
        )
        return explode_variants(
            warehouse.table(spec).read(),
            [f"{literal(get_short_name(spec))} AS table_name"],
            relations,
        )

    def read_dimension_keys(spec: TableSpec) -> DataFrame:
        is_current = "_is_active" if is_versioned(spec) else "true"
        select_columns = named_columns(
            dimension=literal(spec.name),
            key=get_surrogate_key(spec),
            is_current=is_current,
        )
        return warehouse.table(spec).read().select(*select_columns)

    references_df = union_all(map(unpivot_foreign_keys, GOLD_TABLES.values()))
    dimensions_df = union_all(
        map(read_dimension_keys, dict.fromkeys(FOREIGN_KEY_TARGETS.values()))
    )
    joined_df = (
        references_df.groupBy(references_df.columns)
        .agg(*named_columns(rows="count(*)"))
        .join(dimensions_df, ["dimension", "key"], "left")
    )
    # Add a zero-count row per foreign key so that empty tables still appear in the report.
    all_relations_df = create_literal_df(
        warehouse.spark,
        {"table_name": "string", "key_column": "string", "rows": "bigint"},
        [
            (get_short_name(spec), column, 0)
            for spec in GOLD_TABLES.values()
            for column in get_foreign_keys(spec)
        ],
    )
    counts = named_columns(
        rows_checked="sum(rows)",
        null_keys="sum(if(key IS NULL, rows, 0))",
        orphan_keys="sum(if(key IS NOT NULL AND is_current IS NULL, rows, 0))",
        expired_keys="sum(if(NOT is_current, rows, 0))",
    )
    return (
        union_all([joined_df, all_relations_df])
        .groupBy("table_name", "key_column")
        .agg(*counts)
    )


def count_constraint_violations(warehouse: Warehouse) -> DataFrame:
    """Count `violations` per gold table and constraint. All counts are 0 after correct loads."""
    return union_all(
        count_table_violations(warehouse.table(spec).read(), spec).selectExpr(
            f"'{get_short_name(spec)}' AS table_name", "*"
        )
        for spec in GOLD_TABLES.values()
    )


def count_table_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the violations of one table's constraints.

    Required columns must be non-null and surrogate keys unique. Each business id must have one row or, in a
    versioned table, one active version, with each version ending on the day the next begins.
    """
    surrogate_key = get_surrogate_key(spec)
    id_column = business_id(spec)
    audit_columns = [name for name in spec.columns if name in _REQUIRED_AUDIT_COLUMNS]
    has_null = any_of(
        f"{name} IS NULL" for name in (surrogate_key, id_column, *audit_columns)
    )
    by_key_df = df.groupBy(surrogate_key).agg(
        *named_columns(
            required_values=f"count_if({has_null})", unique_key="count(*) - 1"
        )
    )
    if is_versioned(spec):
        # An id has at most one version per load, so window partitions stay small.
        next_from_expr = f"lead(_valid_from) OVER (PARTITION BY {id_column} ORDER BY {surrogate_key}) AS next_from"
        is_contiguous = "_valid_to <=> next_from AND _is_active = (_valid_to IS NULL)"
        violation_counts = named_columns(
            one_active_version="abs(count_if(_is_active) - 1)",
            seamless_validity=f"count_if(NOT ({is_contiguous}) OR _valid_to < _valid_from)",
        )
        by_id_df = (
            df.selectExpr("*", next_from_expr).groupBy(id_column).agg(*violation_counts)
        )
    else:
        by_id_df = df.groupBy(id_column).agg(
            *named_columns(unique_business_id="count(*) - 1")
        )
    return union_all(
        [
            sum_violations(by_key_df.drop(surrogate_key)),
            sum_violations(by_id_df.drop(id_column)),
        ]
    )


def keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries and count the null, orphaned and expired foreign surrogate keys."""
    return check_referential_integrity(replay(spark, data_dir, ALL_LOADS))


def constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries and count the star schema's not-null, uniqueness and validity period violations."""
    return count_constraint_violations(replay(spark, data_dir, ALL_LOADS))
