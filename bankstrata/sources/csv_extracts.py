"""CSV extracts: header row, comma delimiter, RFC 4180 quoting, UTF-8, booleans as 0 or 1, columns mapped by position."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.sql import any_of, literal
from bankstrata.functions.text import matches
from bankstrata.model.columns import Columns, to_ddl, get_columns_of_type
from bankstrata.model.sources import Source
from bankstrata.operators.joins import estimate_size_bytes
from bankstrata.session import run_concurrently
from bankstrata.sources.archive import (
    Archive,
    delivery_label,
    delivery_label_expr,
    parse_delivery_label,
)
from bankstrata.sources.csv_forms import (
    FIELD_LIST_PATTERN,
    SINGLE_LINE_FIELD_PATTERN,
    get_extract_pattern,
    build_field_pattern,
)
from bankstrata.storage.files import FileSystem

# An extract or file with more corrupt lines than this is rejected entirely.
MAX_BAD_RECORDS = 10

CORRUPT_RECORD_COLUMN = "_unreadable"
# An unclosed quote merges many lines into one corrupt record, and each line may have been a valid record.
CORRUPT_LINE_COUNT = f"if({CORRUPT_RECORD_COLUMN} IS NULL, 0, greatest(1, regexp_count({CORRUPT_RECORD_COLUMN}, r'[^\\r\\n]+')))"

# A file with multiline values is read by a single task, so exports are split into files of this many records.
RECORDS_PER_FILE = 100_000

_CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8"}
_VERBATIM_CSV_OPTIONS = """map('escape', '"', 'ignoreLeadingWhiteSpace', 'false', 'ignoreTrailingWhiteSpace', 'false')"""

# Spark reads an unquoted empty field as its null marker. Replacing the default (an empty string) with a sentinel that
# never occurs in the data preserves quoted empty fields as empty strings.
_NULL_MARKER = uuid.uuid4().hex


class RefusedExtractError(Exception):
    """Raised when an extract has too many corrupt lines or arrives after a later extract was loaded."""


class Extract(NamedTuple):
    """A single delivery from a source: its path and its rows from `read_csv`, including `record_no`."""

    name: str
    rows: DataFrame


def read_csv(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read CSV columns by position with the declared types, preserving strings and distinguishing null from empty.

    A record that does not match the schema is kept, with its text in the extra `CORRUPT_RECORD_COLUMN`. Spark's
    parser would read "1,5" as 15, so every field is read as a string and validated before casting. A record is also
    corrupt if an unbalanced quote caused subsequent records to be parsed as part of one of its values.
    """
    raw_df = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=not _is_splittable(spark, path),
        enforceSchema=True,
        nullValue=_NULL_MARKER,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    ).csv(path, to_ddl(dict.fromkeys([*columns, CORRUPT_RECORD_COLUMN], "string")))
    cast_exprs = {
        name: f"if({matches(name, get_extract_pattern(data_type))}, try_cast({name} AS {data_type}), NULL) AS _typed_{name}"
        for name, data_type in columns.items()
        if data_type != "string"
    }
    error_conditions = [
        *(f"_typed_{name} IS NULL AND {name} <> ''" for name in cast_exprs),
        _has_embedded_records(columns),
    ]
    record_text = f"to_csv(struct({', '.join(columns)}), {_VERBATIM_CSV_OPTIONS})"
    return raw_df.selectExpr("*", *cast_exprs.values()).selectExpr(
        *(
            f"_typed_{name} AS {name}" if name in cast_exprs else name
            for name in columns
        ),
        f"coalesce({CORRUPT_RECORD_COLUMN}, if({any_of(error_conditions)}, {record_text}, NULL)) AS {CORRUPT_RECORD_COLUMN}",
    )


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV that round-trips through `read_csv`. Timestamps are cast to strings to preserve microseconds."""
    output_types = {"boolean": "tinyint", "date": "string", "timestamp_ntz": "string"}
    cast_exprs = [
        f"CAST({name} AS {output_types.get(data_type, data_type)}) AS {name}"
        for name, data_type in df.dtypes
    ]
    df.selectExpr(*cast_exprs).write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).partitionBy(*partition_by).csv(path)


class CsvExtracts:
    """Landing folder for CSV extracts from the source systems. Two layouts are supported.

    * `cbs/accounts/delivery=20250430T220000/*.csv`: one partition per delivery, with `record_no` as the last column.
    * `cbs/accounts.csv`: only the current extract, read on every run. `record_no` is assigned at ingestion.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._files = FileSystem(spark, folder)

    def deliveries(self, source: Source) -> list[datetime]:
        """Return the timestamps of the source's delivery partitions, in ascending order."""
        entries = (
            name.partition("=") for name in self._files.names(self.location(source))
        )
        return sorted(
            parse_delivery_label(label)
            for partition_key, _, label in entries
            if partition_key == "delivery"
        )

    def extract(self, source: Source, delivered_at: datetime) -> Extract | None:
        """Return the source's extract for `delivered_at`, or None if there is none."""
        if not self._files.exists(self._folder):
            raise FileNotFoundError(f"There is no extract folder {self._folder}.")
        delivery_path = (
            f"{self.location(source)}/delivery={delivery_label(delivered_at)}"
        )
        if self._files.exists(delivery_path):
            return Extract(
                delivery_path,
                read_csv(
                    self._spark,
                    delivery_path,
                    {**source.columns, "record_no": "bigint"},
                ),
            )
        current_path = f"{self.location(source)}.csv"
        if self._files.exists(current_path):
            df = read_csv(self._spark, current_path, source.columns)
            return Extract(
                current_path,
                df.selectExpr("*", "monotonically_increasing_id() AS record_no"),
            )
        return None

    def export(self, archive: Archive, sources: Sequence[Source]) -> None:
        """Export every archived delivery of the sources to CSV, reading each table once."""

        def export_source(source: Source) -> None:
            label_expr = (
                f"{delivery_label_expr(archive.deliveries(source))} AS delivery"
            )
            df = archive.raw(source).selectExpr(
                *source.columns, "record_no", label_expr
            )
            write_csv(df, self.location(source), partition_by=["delivery"])

        archive.deliveries(*sources)
        run_concurrently(
            self._spark,
            export_source,
            [source for source in sources if archive.deliveries(source)],
        )

    def location(self, source: Source) -> str:
        """Return the source's landing path, without a file extension."""
        system, _, name = source.name.partition("_")
        return f"{self._folder}/{system}/{name}"


def _is_splittable(spark: SparkSession, path: str) -> bool:
    """Check that the files are large enough to split across tasks and that every line is a complete record."""
    lines_df = spark.read.text(path)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if estimate_size_bytes(lines_df) <= max_partition_bytes * len(
        lines_df.inputFiles()
    ):
        return False
    return lines_df.filter(
        f"""contains(value, '"') AND NOT {matches("value", FIELD_LIST_PATTERN)}"""
    ).isEmpty()


def _has_embedded_records(columns: Columns) -> str:
    """Return a SQL predicate that detects a record embedded in a multiline string value.

    A line after the first counts as a record if it has a key and every non-string field matches its type's pattern.
    """
    field_patterns = [
        (
            SINGLE_LINE_FIELD_PATTERN
            if data_type == "string"
            else build_field_pattern(get_extract_pattern(data_type))
        )
        for data_type in columns.values()
    ]
    if set(field_patterns) == {SINGLE_LINE_FIELD_PATTERN}:
        return "false"
    record_pattern = literal(rf"\n(?!,){','.join(field_patterns)}\r?(?:\n|\z)")
    return any_of(
        f"contains({name}, '\\n') AND {name} RLIKE {record_pattern}"
        for name in get_columns_of_type(columns, "string")
    )
