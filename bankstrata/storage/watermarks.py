"""Watermarks that track each table's incremental load progress."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from bankstrata.functions.dates import BEGINNING
from bankstrata.model.columns import TableSpec, to_ddl
from bankstrata.storage.files import NumberedFiles
from bankstrata.storage.table import Store

WATERMARK = TableSpec(
    "etl.watermark",
    {
        "source_system": "string",
        "target_object": "string",
        "source_object": "string",
        "last_batch_id": "bigint",
        "last_loaded": "timestamp_ntz",
    },
)


@dataclass(frozen=True)
class Watermark:
    """A table's last successful load."""

    source_system: str
    target_object: str
    source_object: str | None = None
    last_batch_id: int | None = None
    last_loaded: datetime = BEGINNING

    @property
    def batch(self) -> int:
        """The last loaded batch ID, or 0. IDs increase across all layers, so higher upstream IDs are unprocessed."""
        return self.last_batch_id or 0


class WatermarkTable:
    """Stores one watermark per data table. Every update writes a new versioned snapshot."""

    def __init__(self, store: Store, systems: Mapping[str, str]):
        """Open the table; a new one is seeded from `systems`, which maps table names to source systems."""
        store.declare(WATERMARK)
        self._store = store
        self._copies = NumberedFiles(store.files, store.path(WATERMARK))
        self._version = self._copies.highest()
        if self._version:
            self._marks = {
                row["target_object"]: Watermark(
                    **{**row, "last_loaded": datetime.fromisoformat(row["last_loaded"])}
                )
                for row in store.files.read_records(self._file(self._version))
            }
        else:
            self._save(
                {
                    target: Watermark(system, target)
                    for target, system in systems.items()
                }
            )

    def of(self, spec: TableSpec) -> Watermark:
        """Return a table's watermark. Raise if it is missing, since assuming "no new data" would silently skip rows."""
        if spec.name not in self._marks:
            raise LookupError(f"There is no watermark for {spec.name}.")
        return self._marks[spec.name]

    def advance(
        self, spec: TableSpec, source_object: str, batch_id: int, last_loaded: datetime
    ) -> None:
        updated = replace(
            self.of(spec),
            source_object=source_object,
            last_batch_id=batch_id,
            last_loaded=last_loaded,
        )
        self._save({**self._marks, spec.name: updated})

    def read(self) -> DataFrame:
        return self._store.spark.read.schema(to_ddl(WATERMARK.columns)).json(
            self._file(self._version)
        )

    def _file(self, version: int) -> str:
        return self._copies.path(version, "watermarks")

    def _save(self, watermarks: dict[str, Watermark]) -> None:
        self._store.files.write_records(
            self._file(self._version + 1), map(asdict, watermarks.values())
        )
        self._version += 1
        self._marks = watermarks
