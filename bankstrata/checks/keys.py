"""Business key and foreign key checks on source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankstrata.checks.conditions import key_issue_exprs
from bankstrata.checks.reports import run_check_per_source
from bankstrata.functions.changes import fingerprint
from bankstrata.functions.sql import literal, named_columns
from bankstrata.functions.text import blank_to_null
from bankstrata.model.sources import SOURCES, Source
from bankstrata.operators.frames import explode_variants, explode_variants_where
from bankstrata.operators.joins import join_dimension
from bankstrata.sources.archive import Archive
from bankstrata.storage.drafts import materialize


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business ids that are null or duplicated within a delivery.

    `row_count` includes records stored twice, `record_count` does not, and a `version_count` above 1 means that
    the records conflict. The full dataset is shuffled only as hashes; only the few candidate rows are compared.
    """
    archive = Archive(spark, data_dir)

    def fingerprint_records(source: Source) -> DataFrame:
        row_hash = fingerprint(
            [column for column in source.columns if column != source.key]
        )
        select_columns = named_columns(
            business_id=blank_to_null(source.key), version=row_hash
        )
        return archive.raw(source).select("extracted_at", "record_no", *select_columns)

    group_keys = ["table_name", "extracted_at", "business_id"]
    records_df = run_check_per_source(fingerprint_records).selectExpr(
        "*", f"xxhash64({', '.join(group_keys)}) AS tag"
    )
    is_candidate = "count(*) > 1 OR bool_or(business_id IS NULL)"
    candidates_df = materialize(
        records_df.groupBy("tag")
        .agg(*named_columns(is_suspect=is_candidate))
        .filter("is_suspect")
    ).read()
    return (
        join_dimension(records_df, candidates_df, "tag", "left_semi")
        .groupBy(*group_keys, "version")
        .agg(*named_columns(rows="count(*)", records="count(DISTINCT record_no)"))
        .groupBy(*group_keys)
        .agg(
            *named_columns(
                row_count="sum(rows)",
                record_count="sum(records)",
                version_count="count(*)",
            )
        )
        .filter("business_id IS NULL OR row_count > 1")
    )


def key_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key values that are blank, wrongly prefixed or padded, with a row count for each."""
    archive = Archive(spark, data_dir)

    def find_malformed_keys(source: Source) -> DataFrame:
        checks = (
            (
                f"{issue_expr} IS NOT NULL",
                {
                    "column_name": literal(column),
                    "raw_value": column,
                    "problem": issue_expr,
                },
            )
            for column, issue_expr in key_issue_exprs(source).items()
        )
        return explode_variants_where(archive.raw(source), [], checks)

    findings_df = run_check_per_source(find_malformed_keys)
    return findings_df.groupBy(findings_df.columns).agg(
        *named_columns(row_count="count(*)")
    )


def foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in current rows that have no match in any delivery of the parent table."""
    archive = Archive(spark, data_dir)

    def unpivot_foreign_keys(source: Source) -> DataFrame:
        relations = (
            {
                "column_name": literal(column),
                "parent": literal(parent),
                "missing_id": column,
            }
            for column, parent in source.parents.items()
        )
        return explode_variants(archive.latest(source), [], relations).filter(
            "missing_id IS NOT NULL"
        )

    parents = [
        parent
        for parent in SOURCES
        if any(parent.name in source.parents.values() for source in SOURCES)
    ]
    ids_df = run_check_per_source(
        lambda source: archive.history(source).selectExpr(f"{source.key} AS id"),
        parents,
    )
    parent_keys_df = ids_df.distinct().selectExpr(
        "table_name AS parent", "id AS missing_id", "true AS is_known"
    )
    # Pre-aggregate to one row per id and relation so that hot keys cannot skew the join.
    references_df = (
        run_check_per_source(unpivot_foreign_keys)
        .groupBy("table_name", "column_name", "parent", "missing_id")
        .count()
    )
    orphans_df = references_df.join(
        parent_keys_df, ["parent", "missing_id"], "left"
    ).filter("is_known IS NULL")
    return orphans_df.selectExpr(
        "table_name", "column_name", "missing_id", "count AS orphan_rows"
    )
