"""Small helpers for building and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.sql import literal
from bankstrata.model.columns import Columns, conform_to_schema

# Above this limit, codegen produces a method too large for the JVM to optimise, so interpreted evaluation is faster.
_MAX_COMPILED_VARIANTS = 32


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame in a form that lets the optimiser eliminate joins against it."""
    null_exprs = conform_to_schema(columns, dict.fromkeys(columns, "NULL"))
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def create_literal_df(
    spark: SparkSession, columns: Columns, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame from SQL literals so that the optimiser knows its size."""
    if not rows:
        return create_empty_df(spark, columns)
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    cast_exprs = conform_to_schema(columns, {name: name for name in columns})
    return spark.sql(
        f"SELECT {', '.join(cast_exprs)} FROM VALUES {values} AS constants({', '.join(columns)})"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def struct_of(fields: Mapping[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def explode_variants(
    df: DataFrame, shared_exprs: Sequence[str], variants: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Explode each row into one row per variant in a single pass. A variant maps output columns to expressions."""
    return df.selectExpr(
        *shared_exprs, f"inline(array({', '.join(map(struct_of, variants))}))"
    )


def explode_variants_where(
    df: DataFrame,
    shared_exprs: Sequence[str],
    variants: Iterable[tuple[str, Mapping[str, str]]],
) -> DataFrame:
    """Like `explode_variants`, but emit each variant only for rows that satisfy its condition."""
    variant_exprs = [
        f"if({condition}, {struct_of(fields)}, NULL)" for condition, fields in variants
    ]
    array_expr = f"array({', '.join(variant_exprs)})"
    if len(variant_exprs) > _MAX_COMPILED_VARIANTS:
        return df.selectExpr(*shared_exprs, f"inline(array_compact({array_expr}))")
    exploded_df = df.selectExpr(
        *shared_exprs, f"explode({array_expr}) AS _variant"
    ).filter("_variant IS NOT NULL")
    return exploded_df.selectExpr("* EXCEPT (_variant)", "_variant.*")
