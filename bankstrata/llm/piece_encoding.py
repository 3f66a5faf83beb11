"""Encode documents as SentencePiece token ids with seeded BPE-dropout, and decode them again, without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bankstrata.llm.arrays import chunk_by_size
from bankstrata.llm.corpus import limit_arrow_batches, read_table
from bankstrata.llm.expressions import quote_identifier
from bankstrata.llm.piece_codec import PieceCodec
from bankstrata.llm.rows import unpack_row
from bankstrata.llm.vocabulary import Vocabulary

DROPOUT = 0.1

# Bytes of text to encode at a time. The intermediate arrays use about 100 times as much memory.
CHUNK_BYTES = 1 << 19


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    dropout: float = DROPOUT,
    seed: int = 0,
    vary_by: Sequence[str] = (),
) -> DataFrame:
    """Encode each row of `docs` as token ids, preserving row order.

    Returns `doc_id`, the `vary_by` columns, `ids`, `n_tokens` and `is_lossless` (whether the text round-trips).

    Each candidate merge is dropped with probability `dropout`. The result is deterministic given `seed`, the text,
    `doc_id` and the `vary_by` columns; for example, varying by `epoch` gives each epoch a different segmentation.
    Duplicate rows get the same ids, and nulls in these columns are treated as regular values. Null text produces null
    ids and empty text produces an empty array; both count as 0 tokens. Invalid UTF-8 is replaced with U+FFFD, and text
    is never truncated. Other columns are ignored. Empty input produces empty output.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout is a probability.")
    limit_arrow_batches(docs.sparkSession)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in batches:
            codec = codec or PieceCodec(vocabulary.processor())
            for chunk in chunk_by_size(
                pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
            ):
                texts = batch["text"][chunk].to_pylist()
                ids = codec.encode(texts, batch["key"][chunk].to_numpy(), dropout)
                is_lossless = [
                    text == decoded for text, decoded in zip(texts, codec.decode(ids))
                ]
                passthrough_cols = {
                    name: batch[name][chunk] for name in ("row", "has_text")
                }
                yield pa.record_batch(
                    {**passthrough_cols, "ids": ids, "is_lossless": is_lossless}
                )

    extra_cols_sql = "".join(f", {quote_identifier(name)}" for name in vary_by)
    input_df = docs.selectExpr(
        f"xxhash64({seed}L, doc_id{extra_cols_sql}) AS key",
        "text IS NOT NULL AS has_text",
        f"struct(CAST(doc_id AS bigint) AS doc_id{extra_cols_sql}) AS row",
        "make_valid_utf8(coalesce(text, '')) AS text",
    )
    result_schema = StructType.fromDDL(
        "has_text boolean, ids array<int>, is_lossless boolean"
    )
    encoded_df = input_df.mapInArrow(
        encode_batches, StructType([input_df.schema["row"], *result_schema])
    )
    return unpack_row(
        encoded_df,
        ids="if(has_text, ids, NULL)",
        n_tokens="bigint(size(ids))",
        is_lossless="is_lossless",
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each (`doc_id`, `ids`) row to a (`doc_id`, `text`) row.

    A null `ids` array produces null text. Null or out-of-vocabulary ids within an array become U+FFFD, and BOS and EOS
    tokens are skipped. Other columns are ignored. Empty input produces empty output.
    """
    limit_arrow_batches(encoded_df.sparkSession)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in batches:
            codec = codec or PieceCodec(vocabulary.processor())
            texts = pa.array(codec.decode(batch["ids"]), pa.string())
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    input_df = encoded_df.selectExpr("CAST(doc_id AS bigint) AS doc_id", "ids")
    return input_df.mapInArrow(decode_batches, "doc_id bigint, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids with BPE-dropout, its token count, and whether the text round-trips."""
    return encode_documents(read_table(spark, data_dir, "documents"), Vocabulary.load())
