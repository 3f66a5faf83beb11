"""Base class and shared helpers for the streaming jobs.

The jobs never drop late data, so they cannot use an event-time watermark to evict entries from a state store.
Per-record state is kept in tables instead, and each micro-batch reads only the part relevant to it.

Each micro-batch is computed from earlier segments and published as a segment numbered with its batch ID.
Spark retries an incomplete batch with the same ID and files, which gives every job exactly-once semantics.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bankstrata.functions.ranges import merge_ranges, in_ranges
from bankstrata.model.columns import TableSpec, to_ddl, select_columns
from bankstrata.model.sources import ARRIVAL_COLUMNS, Source
from bankstrata.plans.cleaning import clean_ids
from bankstrata.sources.archive import Archive, delivery_label, delivery_label_expr
from bankstrata.storage.drafts import PART_COLUMN
from bankstrata.storage.table import Store

# History tables are partitioned into periods of this many days, counted from the Unix epoch.
PERIOD_DAYS = 32
PERIOD_EXPR = f"CAST(floor(unix_date(day) / {PERIOD_DAYS}) AS int) AS period"


class StreamJob(ABC):
    """Streams `columns` from Parquet files arriving anywhere under `inbox`, and incrementally updates `output`."""

    source: Source
    columns: Sequence[str]
    output: TableSpec
    # Additional tables that hold the job's per-record state.
    history: Sequence[TableSpec] = ()
    output_mode = "append"

    def __init__(self, store: Store, input_dir: str | None = None):
        self.store = store
        self.inbox = input_dir or f"{store.root}/inbox/{self.source.name}"

    def select(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. IDs in `stream_df` are already trimmed."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and publish its changes."""

    def result(self) -> DataFrame:
        return self.store.table(self.output).read()

    def start(self, files_per_batch: int | None = None, **trigger) -> StreamingQuery:
        """Start, or resume from the checkpoint. `trigger` is passed to Spark, e.g. `processingTime="1 minute"`."""
        schema = to_ddl(
            select_columns({**self.source.columns, **ARRIVAL_COLUMNS}, self.columns)
        )
        # By default Spark ignores files that are a week older than the newest it has seen.
        reader = self.store.spark.readStream.schema(schema).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (
            self.select(clean_ids(reader.parquet(self.inbox), self.source))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
            .option(
                "checkpointLocation",
                f"{self.store.root}/checkpoints/{self.output.name}",
            )
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, files_per_batch: int | None = None) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(files_per_batch, availableNow=True).awaitTermination()

    def replay(self, archive: Archive) -> DataFrame:
        """Replay the archived deliveries one at a time, stopping and resuming the stream between them."""
        deliveries = archive.deliveries(self.source)
        if deliveries:
            labelled_df = archive.raw(self.source).selectExpr(
                *self.columns, f"{delivery_label_expr(deliveries)} AS {PART_COLUMN}"
            )
            with self.store.draft(labelled_df) as staged:
                for label in map(delivery_label, deliveries):
                    self.store.files.move(staged.part(label), f"{self.inbox}/{label}")
                    self.catch_up()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(batch_df, batch_id)
        for spec in (*self.history, self.output):
            self.store.table(spec).tidy()


def build_adjacent_day_filters(batch_df: DataFrame) -> tuple[str, str]:
    """Return SQL predicates on `day` and `period` that cover the batch's days and their adjacent days.

    Even a large batch has few distinct days, and inlining them as literals prunes partitions and Parquet row groups.
    """
    day_ranges = merge_ranges(
        (day - 1, day + 1)
        for (day,) in batch_df.selectExpr("unix_date(day)").distinct().collect()
    )
    period_ranges = merge_ranges(
        (start // PERIOD_DAYS, end // PERIOD_DAYS) for start, end in day_ranges
    )
    return in_ranges("day", day_ranges, "date_from_unix_date({})"), in_ranges(
        "period", period_ranges
    )
