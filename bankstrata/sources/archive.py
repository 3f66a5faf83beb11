"""A Parquet archive of all source deliveries to date."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.dates import BEGINNING
from bankstrata.functions.sql import literal, map_values
from bankstrata.functions.text import blank_to_null
from bankstrata.model.columns import conform_to_schema, to_ddl
from bankstrata.model.sources import ARRIVAL_COLUMNS, Source
from bankstrata.operators.frames import union_all
from bankstrata.operators.newest import newest_per_key


class Archive:
    """A folder with one table per source, `<source>.parquet`.

    Each table has the source's columns plus `extracted_at` (the delivery timestamp) and `record_no` (the sequence
    number assigned on arrival). Rows with the same `record_no` are duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        self._deliveries: dict[Source, list[datetime]] = {}

    def raw(self, source: Source) -> DataFrame:
        """Return all rows exactly as delivered."""
        return self.spark.read.schema(
            to_ddl({**source.columns, **ARRIVAL_COLUMNS})
        ).parquet(self.path(source))

    def history(self, source: Source) -> DataFrame:
        """Return all rows, with IDs trimmed and blank IDs converted to null."""
        id_exprs = {column: blank_to_null(column) for column in source.id_columns}
        return self.raw(source).selectExpr(
            *conform_to_schema({**source.columns, **ARRIVAL_COLUMNS}, id_exprs)
        )

    def delivery(self, source: Source, delivered_at: datetime) -> DataFrame:
        """Return the `history` rows for a single delivery."""
        return self.history(source).filter(f"extracted_at = {literal(delivered_at)}")

    def latest(self, source: Source) -> DataFrame:
        """Return the latest row per business key by change timestamp, breaking ties by latest arrival."""
        keyed_df = self.history(source).filter(f"{source.key} IS NOT NULL")
        return newest_per_key(
            keyed_df, [source.key], [source.stamp or "extracted_at", "record_no"]
        )

    def dated_changes(self, source: Source) -> DataFrame:
        """Return change feed rows with a non-null key and a change timestamp at or before their delivery time."""
        return self.history(source).filter(
            f"{source.key} IS NOT NULL AND {source.stamp} <= extracted_at"
        )

    def states(self, source: Source) -> DataFrame:
        """Deduplicate `dated_changes` by key and change timestamp, keeping the last row to arrive."""
        return newest_per_key(
            self.dated_changes(source), [source.key, source.stamp], ["record_no"]
        )

    def deliveries(self, *sources: Source) -> list[datetime]:
        """Return the distinct delivery timestamps across the sources, in ascending order."""
        self._find_deliveries(
            [source for source in sources if source not in self._deliveries]
        )
        return sorted(
            {timestamp for source in sources for timestamp in self._deliveries[source]}
        )

    def watermark(self, source: Source) -> str:
        """Return SQL for the previous delivery time, which a row's change timestamp must exceed for it to be loaded."""
        timestamps = self.deliveries(source)
        return f"coalesce({map_values('extracted_at', dict(zip(timestamps[1:], timestamps)))}, {literal(BEGINNING)})"

    def path(self, source: Source) -> str:
        return f"{self._folder}/{source.name}.parquet"

    def _find_deliveries(self, sources: list[Source]) -> None:
        if not sources:
            return
        timestamp_dfs = (
            self.raw(source).selectExpr(
                f"{literal(source.name)} AS name", "extracted_at"
            )
            for source in sources
        )
        delivery_rows = union_all(timestamp_dfs).distinct().collect()
        for source in sources:
            self._deliveries[source] = [
                timestamp for name, timestamp in delivery_rows if name == source.name
            ]


def delivery_label(delivered_at: datetime) -> str:
    """Format a delivery timestamp as a folder name, such as 20250430T220000."""
    return delivered_at.isoformat().replace("-", "").replace(":", "")


def parse_delivery_label(label: str) -> datetime:
    """Parse a `delivery_label` back into a timestamp."""
    return datetime.strptime(
        label, "%Y%m%dT%H%M%S.%f" if "." in label else "%Y%m%dT%H%M%S"
    )


def delivery_label_expr(deliveries: Iterable[datetime]) -> str:
    """Return SQL that maps a row's `extracted_at` to its `delivery_label`."""
    return map_values(
        "extracted_at",
        {timestamp: delivery_label(timestamp) for timestamp in deliveries},
    )
