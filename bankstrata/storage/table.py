"""Merge-on-read tables stored as partitioned Parquet folders, with one new partition per load.

Parquet does not support in-place updates, so a load writes only its inserted and updated rows as a new *segment*,
and readers take each key's row from the latest segment that contains it. A segment is staged and then renamed
into place, so it is published atomically. Write volume depends on the size of the change, not of the table.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bankstrata.functions.sql import literal
from bankstrata.model.columns import TableSpec, to_ddl
from bankstrata.operators.frames import create_empty_df
from bankstrata.operators.joins import get_broadcast_threshold, coalesce_if_tiny
from bankstrata.operators.newest import newest_per_key, recency_rank
from bankstrata.storage.drafts import StagedOutput, write_staged
from bankstrata.storage.files import FileSystem

SEGMENT_COLUMN = "_segment"
SEGMENT_NUMBER = f"CAST(substring_index({SEGMENT_COLUMN}, '-', 1) AS bigint)"

# `Table.tidy` compacts a table once it has more segments than this.
MAX_SEGMENTS = 24

_PARQUET_OPTIONS = {
    # Low-cardinality codes fit in a small dictionary. IDs, amounts and timestamps never fit, and by default the
    # writer hashes 1 MB of each column in every file before falling back from dictionary encoding.
    "parquet.dictionary.page.size": str(64 * 2**10),
    # Size statistics are updated for every value, and Spark never reads them.
    "parquet.size.statistics.enabled": "false",
}

_SEGMENT_FOLDER_PATTERN = re.compile(rf"{SEGMENT_COLUMN}=(\d+)-(delta|full)")
_NOTE_FILE = "_note.json"
_SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class Segment:
    """A delta, or a full snapshot that supersedes all earlier segments. Names sort from oldest to newest."""

    number: int
    full: bool

    @property
    def name(self) -> str:
        return f"{self.number:018d}-{'full' if self.full else 'delta'}"


def get_latest_records(versions_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate scanned rows, keeping each key's latest version. A join on the same key can reuse the shuffle."""
    return newest_per_key(versions_df, key, [SEGMENT_COLUMN]).drop(SEGMENT_COLUMN)


class Store:
    """A collection of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.absolute(root)

    def path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name.replace('.', '/')}"

    def table(self, spec: TableSpec) -> Table:
        return Table(self, spec)

    def declare(self, spec: TableSpec) -> None:
        """Create an empty table, or validate that `spec` has every column of the stored schema with the same type.

        Columns added to `spec` later are read as null in existing rows.
        """
        schema_path = f"{self.path(spec)}/{_SCHEMA_FILE}"
        if not self.files.exists(schema_path):
            self.files.write_records(schema_path, [spec.columns])
        elif (
            not self.files.read_records(schema_path)[0].items() <= spec.columns.items()
        ):
            raise ValueError(
                f"{spec.name} is stored with another schema than the declared one."
            )

    def draft(
        self, rows: DataFrame, metrics: Mapping[str, str] | None = None, **write_kwargs
    ) -> StagedOutput:
        """Write rows to the store's staging folder, ready to be published. See `write_staged`."""
        folder = self.files.new_folder(f"{self.root}/staging")
        return write_staged(
            rows, folder, metrics, options=_PARQUET_OPTIONS, **write_kwargs
        )

    def route_once(
        self,
        number: int,
        rows: DataFrame,
        specs: Collection[TableSpec],
        order: str | None = None,
    ) -> None:
        """Write to several tables in one pass, routing each row to the table named in its `PART_COLUMN`.

        The write is idempotent: tables that already have segment `number` or a later one are skipped.
        """
        with self.draft(rows, order=order) as staged:
            for spec in specs:
                self.table(spec).publish_once(number, staged.part(spec.name))


class Table:
    """A table in a store. Supports one writer at a time and any number of concurrent readers."""

    def __init__(
        self, store: Store, spec: TableSpec, before_segment: int | None = None
    ):
        self.spec = spec
        self.path = store.path(spec)
        self._store = store
        self._before = before_segment

    def before(self, number: int) -> Table:
        """Return the table as it was before segment `number`. A retry of that load must read this snapshot."""
        return Table(self._store, self.spec, number)

    def segments(self) -> list[Segment]:
        """Return the table's active segments, oldest first."""
        stored_segments = self._stored_segments()
        base_index = max(
            (index for index, segment in enumerate(stored_segments) if segment.full),
            default=0,
        )
        return stored_segments[base_index:]

    def superseded(self) -> list[str]:
        """Return the segment folders that new readers do not need. Deletion is left to the owner's retention policy."""
        active_segments = self.segments()
        return [
            self._folder(segment)
            for segment in self._stored_segments()
            if segment not in active_segments
        ]

    def has_reached(self, number: int) -> bool:
        """Return whether segment `number` or a later one has been published."""
        return any(segment.number >= number for segment in self.segments())

    def note(self) -> dict:
        """Return the table metadata recorded by previous loads. It is committed atomically with the data."""
        segments = self.segments()
        return (
            self._store.files.read_records(
                f"{self._folder(segments[-1])}/{_NOTE_FILE}"
            )[0]
            if segments
            else {}
        )

    def scan(self, after: int | None = None) -> DataFrame:
        """Return all row versions with their `SEGMENT_COLUMN`, optionally only from segments numbered above `after`."""
        return self._scan(self._segments_after(after))

    def current_among(
        self, versions_df: DataFrame, after: int | None = None
    ) -> DataFrame:
        """Drop superseded versions from a subset of `scan(after)`. The check reads only the keys of later segments."""
        later_segments = self._segments_after(after)[1:]
        if not self.spec.key or not later_segments:
            return versions_df
        later_keys_df = self._scan(later_segments).selectExpr(
            *(f"{name} AS _later_{name}" for name in (*self.spec.key, SEGMENT_COLUMN))
        )
        keys_match = " AND ".join(f"{name} = _later_{name}" for name in self.spec.key)
        # Use a left join and a null filter: the optimiser would push an anti join below the joins that prune the input.
        joined_df = versions_df.join(
            later_keys_df,
            expr(f"{keys_match} AND {SEGMENT_COLUMN} < _later_{SEGMENT_COLUMN}"),
            "left",
        )
        return joined_df.filter(f"_later_{SEGMENT_COLUMN} IS NULL").selectExpr(
            *versions_df.columns
        )

    def read(self, after: int | None = None) -> DataFrame:
        """Return the current rows, optionally reading only segments numbered above `after`.

        The base (oldest) segment holds most of the data. It is anti-joined against the later keys instead of ranked,
        so filters are pushed down to its files and it is shuffled only if those keys are too large to broadcast.
        """
        segments = self._segments_after(after)
        if not self.spec.key or len(segments) < 2:
            return self._scan(segments).drop(SEGMENT_COLUMN)
        key = list(self.spec.key)
        deltas_df = self._scan(segments[1:])
        unchanged_df = (
            self._scan(segments[:1])
            .drop(SEGMENT_COLUMN)
            .join(deltas_df.selectExpr(*key), key, "left_anti")
        )
        return get_latest_records(deltas_df, key).unionByName(unchanged_df)

    def live_sql(self) -> str:
        """Return SQL equivalent to `read` that re-lists the folder on every run. Requires at least one segment."""
        key = ", ".join(self.spec.key)
        columns = ", ".join(self.spec.columns)
        table_ref = "parquet.`" + self.path.replace("`", "``") + "`"
        base_segment = literal(self.segments()[0].name)
        if not self.spec.key:
            return f"SELECT {columns} FROM {table_ref}"
        # Each reference to the path triggers a file listing and a schema inference job, so reference it once in a CTE.
        deltas_sql = f"copies WHERE {SEGMENT_COLUMN} > {base_segment}"
        return f"""
            WITH copies AS (SELECT {columns}, {SEGMENT_COLUMN} FROM {table_ref})
            SELECT {columns} FROM (SELECT *, {recency_rank(self.spec.key, [SEGMENT_COLUMN])} AS _rank FROM {deltas_sql})
            WHERE _rank = 1
            UNION ALL
            SELECT {columns} FROM (SELECT * FROM copies WHERE {SEGMENT_COLUMN} = {base_segment})
            LEFT ANTI JOIN (SELECT {key} FROM {deltas_sql}) USING ({key})
        """

    def publish(
        self, number: int, staged_path: str, full: bool = False, **note
    ) -> None:
        """Publish a staged folder as segment `number`, merging `note` into the table metadata.

        If `full` is true, the segment replaces the table's contents.
        """
        self._store.files.write_records(
            f"{staged_path}/{_NOTE_FILE}", [{**self.note(), **note}]
        )
        self._store.files.move(staged_path, self._folder(Segment(number, full)))

    def publish_once(self, number: int, staged_path: str) -> None:
        """Publish segment `number` unless it or a later segment is already published."""
        if not self.has_reached(number):
            self.publish(number, staged_path)

    def write_once(
        self, number: int, rows: DataFrame, full: bool = False, **noted: str
    ) -> None:
        """Idempotently write and publish `rows`, saving the `noted` aggregates in the table metadata."""
        if not self.has_reached(number):
            self._write(number, rows, full, noted)

    def compact(self, max_segments: int = 1) -> bool:
        """Merge the segments into one if there are more than `max_segments`, and return whether compaction ran.

        A compacted table is read without a join. Tables with neither a key nor a partition column are skipped,
        because their readers select segments by number.
        """
        segments = self.segments()
        should_compact = (
            bool(self.spec.key or self.spec.partition) and len(segments) > max_segments
        )
        if should_compact:
            self._write(segments[-1].number, self.read(), full=True, noted={})
        return should_compact

    def tidy(self) -> bool:
        """Compact if there are too many segments, or if the deltas, which readers must rank, are larger than the base.

        Deltas small enough to broadcast add negligible read cost and do not trigger size-based compaction.
        """
        segments = self.segments()
        if self.spec.key and len(segments) > 1:
            base_size, *delta_sizes = (
                self._store.files.size(self._folder(segment)) for segment in segments
            )
            if sum(delta_sizes) > max(
                base_size, get_broadcast_threshold(self._store.spark)
            ):
                return self.compact()
        return self.compact(MAX_SEGMENTS)

    def _write(
        self, number: int, rows: DataFrame, full: bool, noted: Mapping[str, str]
    ) -> None:
        with self._store.draft(
            rows, noted, columns=self.spec.columns, partition=self.spec.partition
        ) as staged:
            self.publish(number, staged.path, full, **staged.metrics)

    def _segments_after(self, number: int | None) -> list[Segment]:
        return [
            segment
            for segment in self.segments()
            if number is None or segment.number > number
        ]

    def _stored_segments(self) -> list[Segment]:
        matches = map(
            _SEGMENT_FOLDER_PATTERN.fullmatch, self._store.files.names(self.path)
        )
        segments = [
            Segment(int(match[1]), match[2] == "full") for match in matches if match
        ]
        return [
            segment
            for segment in segments
            if self._before is None or segment.number < self._before
        ]

    def _folder(self, segment: Segment) -> str:
        return f"{self.path}/{SEGMENT_COLUMN}={segment.name}"

    def _scan(self, segments: list[Segment]) -> DataFrame:
        columns = {**self.spec.columns, SEGMENT_COLUMN: "string"}
        if not segments:
            return create_empty_df(self._store.spark, columns)
        reader = self._store.spark.read.schema(to_ddl(columns)).option(
            "basePath", self.path
        )
        return coalesce_if_tiny(reader.parquet(*map(self._folder, segments)))
