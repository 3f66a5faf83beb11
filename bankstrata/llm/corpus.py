"""Read corpus tables and limit the disk and memory usage of intermediate results."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from bankstrata.functions.sql import named_columns
from bankstrata.llm.rows import unpack_row
from bankstrata.operators.joins import estimate_size_bytes, join_dimension
from bankstrata.storage.drafts import StagedOutput, materialize

# A file up to this size usually has a single row group, so it would be processed by a single task.
SMALL_FILE_BYTES = 32 << 20
ARROW_BATCH_BYTES = 2 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory, repartitioning across all cores if it is a single small file."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    if estimate_size_bytes(df) <= SMALL_FILE_BYTES and len(df.inputFiles()) == 1:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def checkpoint_and_release_shuffle(rows: DataFrame, **metrics: str) -> StagedOutput:
    """Write `rows` to the shared checkpoint directory and immediately clean up the upstream shuffle files.

    Spark otherwise keeps shuffle files until garbage collection, so disk usage would accumulate across a job's steps.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows, **metrics)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def with_sequence_no(rows: DataFrame) -> DataFrame:
    """Add or replace `sequence_no`, the zero-based row number in the Parquet table's write order.

    Spark reads the largest files first, so a table's sort order is lost on read. File names and row indexes recover
    that order without another sort. Input that is not read directly from Parquet is checkpointed first.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
        indexed_df = rows.select(
            *named_columns(row="struct(*)"),
            metadata.file_path.alias("path"),
            metadata.row_index.alias("place"),
        )
    except AnalysisException:
        return with_sequence_no(checkpoint_and_release_shuffle(rows).read())
    indexed_df = indexed_df.withColumn("file", xxhash64("path"))
    # This unpartitioned window has only one row per file. Order by path length first so part numbers sort numerically.
    offset_expr = "sum(n_rows) OVER (ORDER BY length(path), path) - n_rows AS start"
    file_offsets_df = (
        indexed_df.groupBy("file", "path")
        .agg(*named_columns(n_rows="max(place) + 1"))
        .selectExpr("file", offset_expr)
    )
    return unpack_row(
        join_dimension(
            indexed_df.drop("path"),
            checkpoint_and_release_shuffle(file_offsets_df).read(),
            "file",
            "inner",
        ),
        sequence_no="start + place",
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size for Python tasks, since token arrays are many times larger than their text."""
    if (
        spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
        > ARROW_BATCH_BYTES
    ):
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)
