"""Strict validation and parsing of CSV data stored as one row per line.

Spark's CSV reader tolerates stray quotes, loosely formatted dates and extra decimal places. Posting files must not
contain these, so each line is validated against a single regex built from the schema. Only valid lines are split
into fields, and only invalid lines are checked for a rejection reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from bankstrata.functions.sql import first_matching_label, literal, named_columns
from bankstrata.functions.text import matches
from bankstrata.model.columns import Columns
from bankstrata.operators.frames import explode_variants
from bankstrata.sources.csv_extracts import MAX_BAD_RECORDS
from bankstrata.sources.csv_forms import (
    FIELD_PATTERN,
    FIELD_LIST_PATTERN,
    TIME_PATTERN,
    build_field_pattern,
    get_posting_pattern,
)

LINE_COLUMNS: Columns = {
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}

_IS_RECORD = "line_no <> 1"


@dataclass(frozen=True)
class LineFormat:
    """CSV format with a header line followed by data lines whose fields map to `columns` by position.

    `time_columns` are string columns that must contain a valid HH:mm:ss time. An unquoted empty field is null and a
    quoted one is an empty string. Values are not trimmed, and backslash is not an escape character.
    """

    columns: Columns
    time_columns: Sequence[str] = ()

    def records(self, lines_df: DataFrame) -> DataFrame:
        """Return the valid lines with their fields parsed into typed columns."""
        next_field_pattern = literal(rf"\G({FIELD_PATTERN}),")
        quoted_split_expr = (
            f"regexp_extract_all(concat(line_text, ','), {next_field_pattern})"
        )
        fields_expr = f"""if(contains(line_text, '"'), {quoted_split_expr}, split(line_text, ',', -1))"""
        # A generator keeps the optimiser from repeating the split in later filters on the typed columns.
        split_df = explode_variants(
            lines_df.filter(f"{_IS_RECORD} AND {self._is_good}"),
            lines_df.columns,
            [{"_fields": fields_expr}],
        )
        typed_columns = (
            f"{_parse_field(f'get(_fields, {position})', data_type)} AS {name}"
            for position, (name, data_type) in enumerate(self.columns.items())
        )
        return split_df.selectExpr(*lines_df.columns, *typed_columns)

    def rejects(self, lines_df: DataFrame) -> DataFrame:
        """Return the invalid lines, each with its first failed check as `reason`."""
        patterns_by_reason = {
            "wrong quoting": FIELD_LIST_PATTERN,
            "wrong number of fields": f"{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(self.columns) - 1}}}",
        }
        for position, name in enumerate(self.columns):
            if self._field(name) != FIELD_PATTERN:
                patterns_by_reason[f"malformed {name}"] = (
                    f"(?:{FIELD_PATTERN},){{{position}}}{self._field(name)}(?s:,.*)?"
                )
        error_conditions = {
            reason: f"NOT {matches('line_text', pattern)}"
            for reason, pattern in patterns_by_reason.items()
        }
        invalid_df = lines_df.filter(f"{_IS_RECORD} AND NOT {self._is_good}")
        return invalid_df.selectExpr(
            "*",
            f"{first_matching_label(error_conditions, otherwise='no text')} AS reason",
        )

    def verdicts(self, lines_df: DataFrame) -> DataFrame:
        """Return each file's data and invalid line counts, its first invalid line, and whether it must be rejected."""
        flagged_df = lines_df.selectExpr(
            "file_name", "line_no", f"{_IS_RECORD} AND NOT {self._is_good} AS is_bad"
        )
        return flagged_df.groupBy("file_name").agg(
            *named_columns(
                data_lines=f"count_if({_IS_RECORD})",
                bad_lines="count_if(is_bad)",
                first_bad_line="min(if(is_bad, line_no, NULL))",
                refused=f"count_if(is_bad) > {MAX_BAD_RECORDS}",
            )
        )

    @property
    def _is_good(self) -> str:
        return f"coalesce({matches('line_text', ','.join(map(self._field, self.columns)))}, false)"

    def _field(self, name: str) -> str:
        data_type = self.columns[name]
        if name in self.time_columns:
            return build_field_pattern(TIME_PATTERN)
        return (
            FIELD_PATTERN
            if data_type == "string"
            else build_field_pattern(get_posting_pattern(data_type))
        )


def _parse_field(field: str, data_type: str) -> str:
    if data_type != "string":
        return f"""CAST(if({field} = '', NULL, btrim({field}, '"')) AS {data_type})"""
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN startswith({field}, '"') THEN {unquoted} WHEN {field} <> '' THEN {field} END"""
