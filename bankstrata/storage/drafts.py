"""Staged output: rows written to shared storage but not yet published to a table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from bankstrata.functions.sql import named_columns
from bankstrata.session import get_checkpoint_folder
from bankstrata.storage.files import FileSystem, WorkFolder

PART_COLUMN = "_part"


@dataclass(frozen=True)
class StagedOutput:
    """Staged Parquet data and the metrics collected while writing it."""

    spark: SparkSession
    folder: WorkFolder
    schema: StructType
    metrics: Mapping[str, Any]

    @property
    def path(self) -> str:
        return self.folder.path

    def part(self, name: str) -> str:
        """Return the path of the partition where `PART_COLUMN` equals `name`. It exists only if it has rows."""
        return f"{self.path}/{PART_COLUMN}={name}"

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def discard(self) -> None:
        """Delete any staged files that have not been published."""
        self.folder.discard()

    def __enter__(self) -> StagedOutput:
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()


def write_staged(
    rows: DataFrame,
    folder: WorkFolder,
    metrics: Mapping[str, str] | None = None,
    keep: str | None = None,
    columns: Iterable[str] | None = None,
    order: str | None = None,
    partition: str | None = None,
    options: Mapping[str, str] | None = None,
) -> StagedOutput:
    """Write rows as Parquet and compute the aggregates in `metrics` in the same pass.

    Metrics are computed before the `keep` filter and the `columns` projection are applied. The output is
    partitioned by `PART_COLUMN`, if present, so that one pass can write to several tables, and then by the
    `partition` column. Each file is sorted by the `order` column to enable page skipping on read. `options` are
    passed to the Parquet writer.
    """
    observation = Observation() if metrics else None
    if observation:
        rows = rows.observe(observation, *named_columns(**metrics))
    if keep:
        rows = rows.filter(keep)
    if columns:
        rows = rows.selectExpr(*columns)
    partition_columns = [
        column for column in (PART_COLUMN, partition) if column in rows.columns
    ]
    if order:
        rows = rows.sortWithinPartitions(*partition_columns, order)
    writer = rows.write.options(**(options or {})).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    try:
        writer.parquet(folder.path, partitionBy=partition_columns or None)
    except Exception:
        folder.discard()
        raise
    return StagedOutput(
        rows.sparkSession, folder, rows.schema, observation.get if observation else {}
    )


def materialize(rows: DataFrame, **metrics: str) -> StagedOutput:
    """Truncate the lineage of `rows` by writing them to the cluster's checkpoint folder."""
    checkpoint_dir = get_checkpoint_folder(rows.sparkSession)
    return write_staged(
        rows,
        FileSystem(rows.sparkSession, checkpoint_dir).new_folder(checkpoint_dir),
        metrics,
    )
