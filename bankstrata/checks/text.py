"""Data quality checks on text columns in source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankstrata.checks.conditions import EMAIL_ISSUE
from bankstrata.checks.reports import run_check_per_source
from bankstrata.functions.sql import literal, named_columns
from bankstrata.functions.text import is_blank, is_padded, stored_length
from bankstrata.model.sources import (
    DEFAULT_COLUMN_WIDTH,
    SOURCES,
    COLUMN_WIDTHS,
    Source,
)
from bankstrata.operators.frames import explode_variants, explode_variants_where
from bankstrata.sources.archive import Archive


def text_hygiene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank and untrimmed values per delivery and text column."""
    archive = Archive(spark, data_dir)

    def count_text_issues(source: Source) -> DataFrame:
        counts = {"rows_checked": "count(*)"}
        column_stats = []
        for column in source.text_columns:
            predicates = {
                "null_count": f"{column} IS NULL",
                "blank_count": is_blank(column),
                "untrimmed_count": f"{is_padded(column)} AND NOT {is_blank(column)}",
            }
            counts.update(
                {
                    f"{column}_{name}": f"count_if({predicate})"
                    for name, predicate in predicates.items()
                }
            )
            count_columns = {name: f"{column}_{name}" for name in predicates}
            column_stats.append(
                {
                    "column_name": literal(column),
                    "rows_checked": "rows_checked",
                    **count_columns,
                }
            )
        return explode_variants(
            archive.raw(source).groupBy("extracted_at").agg(*named_columns(**counts)),
            ["extracted_at"],
            column_stats,
        )

    return run_check_per_source(count_text_issues)


def column_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find text values that exceed their column's declared width, ignoring trailing spaces."""
    archive = Archive(spark, data_dir)

    def build_length_check(source: Source, column: str) -> tuple[str, dict[str, str]]:
        width = COLUMN_WIDTHS.get(column, DEFAULT_COLUMN_WIDTH)
        # Check the byte length first: it is cheap and rules out most values without counting characters.
        is_too_long = (
            f"octet_length({column}) > {width} AND {stored_length(column)} > {width}"
        )
        return is_too_long, {
            "column_name": literal(column),
            "business_id": source.key,
            "value_length": stored_length(column),
            "max_length": literal(width),
        }

    def find_length_violations(source: Source) -> DataFrame:
        checks = (build_length_check(source, column) for column in source.text_columns)
        return explode_variants_where(archive.raw(source), ["record_no"], checks)

    return run_check_per_source(find_length_violations).distinct()


def email_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, employees and branches whose current email address is missing, too short or malformed."""
    archive = Archive(spark, data_dir)

    def validate_emails(source: Source) -> DataFrame:
        return archive.latest(source).selectExpr(
            f"{source.key} AS business_id", "email", f"{EMAIL_ISSUE} AS problem"
        )

    sources_with_email = [source for source in SOURCES if "email" in source.columns]
    return run_check_per_source(validate_emails, sources_with_email).filter(
        "problem IS NOT NULL"
    )
