"""Exact byte-level substring deduplication: remove passages that already appear in an earlier document.

Building one suffix array over the whole corpus would shuffle many times the corpus size. Instead, identical windows
are co-located first, and each task builds suffix arrays of bounded size:

1. Hash-partition documents into blocks, which exchange anchors to find candidate duplicate windows (`anchors`).
2. Shuffle the candidates as passages, keyed by `home`, so that identical windows share a partition (`passages`).
3. Find the duplicates in each partition by interval expansion on the Burrows-Wheeler transform (`burrows_wheeler`).
4. Shuffle the duplicate spans back to their blocks and remove them.

The full text is shuffled once, and every step that reads a block reuses that shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from bankstrata.functions.sql import named_columns
from bankstrata.llm.anchors import (
    REPLY_SCHEMA,
    REPORT_SCHEMA,
    AnchorPartitioner,
    DocumentBlock,
    tally,
)
from bankstrata.llm.corpus import limit_arrow_batches, read_table
from bankstrata.llm.passages import (
    PASSAGE_SCHEMA,
    REPEAT_SCHEMA,
    remove_spans,
    emit_passages,
    find_duplicate_spans,
)
from bankstrata.llm.rows import pack_row, unpack_row

MIN_LENGTH = 50

BLOCK_BYTES = 4 << 20
BYTES_PER_ANCHOR_PARTITION = 12 << 20
MIN_GROUPS = 64


def remove_duplicate_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, whole_characters: bool = False
) -> DataFrame:
    """Replace `text` with `kept`, the remaining bytes, and add the removed `spans` (`start` and `length` in bytes).

    A byte is removed if it is in a window of `min_length` bytes that also occurs in a document with a smaller `doc_id`.
    Matches are computed on the original input, may overlap, and never cross document boundaries. With
    `whole_characters`, spans are extended to character boundaries so that `kept` is valid UTF-8.

    Null text yields a null `kept` and no spans. Texts are never truncated. Rows with the same id are not deduplicated
    against each other, and null ids sort last. Existing `kept` and `spans` columns are replaced and all others
    preserved. Empty input produces empty output.
    """
    if min_length < 1:
        raise ValueError("A repeat is at least one byte long.")
    limit_arrow_batches(docs.sparkSession)
    (n_bytes,) = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    n_blocks = max(MIN_GROUPS, n_bytes // BLOCK_BYTES)
    partitioner = AnchorPartitioner(
        min_length, max(MIN_GROUPS, n_bytes // BYTES_PER_ANCHOR_PARTITION)
    )
    # The text moves to `content`, so `row.text` is reduced to a not-null flag.
    packed_df = pack_row(
        docs,
        block=f"CAST(pmod(xxhash64(doc_id, text), {n_blocks}) AS int)",
        doc_id="CAST(doc_id AS bigint)",
        content="CAST(text AS binary)",
    ).withColumn("row", col("row").withField("text", expr("content IS NOT NULL")))
    blocks = packed_df.groupBy("block")

    def emit_candidates(block_docs: pa.Table, replies: pa.Table) -> pa.Table:
        if not replies.num_rows:
            return PASSAGE_SCHEMA.empty_table()
        block = DocumentBlock.of(block_docs)
        return emit_passages(block, *partitioner.recurring(block, replies), min_length)

    reports_df = blocks.applyInArrow(
        lambda block_docs: partitioner.report(DocumentBlock.of(block_docs)),
        REPORT_SCHEMA,
    )
    replies_df = reports_df.groupBy("tally").applyInArrow(tally, REPLY_SCHEMA)
    passages_df = blocks.cogroup(replies_df.groupBy("block")).applyInArrow(
        emit_candidates, from_arrow_schema(PASSAGE_SCHEMA)
    )
    duplicates_df = _shuffle_passages(passages_df).mapInArrow(
        lambda batches: find_duplicate_spans(batches, min_length),
        from_arrow_schema(REPEAT_SCHEMA),
    )
    result_schema = StructType.fromDDL(
        "kept binary, starts array<bigint>, lengths array<bigint>"
    )
    deduped_df = blocks.cogroup(duplicates_df.groupBy("block")).applyInArrow(
        lambda block_docs, block_spans: remove_spans(
            DocumentBlock.of(block_docs), block_spans, whole_characters
        ),
        StructType([packed_df.schema["row"], *result_schema]),
    )
    spans_expr = "zip_with(starts, lengths, (start, length) -> named_struct('start', start, 'length', length))"
    return unpack_row(
        deduped_df, kept="if(row.text, kept, NULL)", spans=spans_expr
    ).drop("text")


def deduplicate_text(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove duplicate spans from `text` at character boundaries, preserving all rows and columns."""
    deduped_df = remove_duplicate_spans(
        _pack_metadata(docs), min_length, whole_characters=True
    )
    return deduped_df.select(
        col("row").withField("text", col("kept").cast("string")).alias("row")
    ).select("row.*")


def repeat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, duplicate byte and span counts, and the SHA-256 of its deduplicated content."""
    deduped_df = remove_duplicate_spans(
        read_table(spark, data_dir, "documents").selectExpr(
            "doc_id", "coalesce(text, '') AS text"
        )
    )
    removed_bytes_expr = "aggregate(spans, 0L, (total, span) -> total + span.length)"
    summary_cols = named_columns(
        n_bytes=f"length(kept) + {removed_bytes_expr}",
        n_removed=removed_bytes_expr,
        n_spans="CAST(size(spans) AS bigint)",
        kept_sha256="sha2(kept, 256)",
    )
    return deduped_df.select("doc_id", *summary_cols)


def _pack_metadata(docs: DataFrame) -> DataFrame:
    packed_df = pack_row(docs, doc_id="doc_id", text="text")
    return packed_df.withColumn("row", col("row").withField("text", lit("")))


def _shuffle_passages(passages_df: DataFrame) -> DataFrame:
    """Repartition and sort passages by `home`. A single-window passage uses its content hash as the key.

    Among identical passages, only the earliest keeps its content, so duplicates cannot inflate the BWT input.
    """
    partition_key = "coalesce(home, if(content IS NULL, xxhash64(block, places), xxhash64(content)))"
    first_doc_id = "first(doc_id) OVER (PARTITION BY home, content ORDER BY doc_id ROWS UNBOUNDED PRECEDING)"
    return (
        passages_df.withColumn("home", expr(partition_key))
        .repartition("home")
        .withColumn("content", expr(f"if(doc_id = {first_doc_id}, content, NULL)"))
        .sortWithinPartitions("home")
    )
