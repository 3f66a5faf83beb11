"""Turn raw documents into training tokens: quality filtering, fuzzy and substring deduplication, mixing, tokenization.

Each stage takes the session, the previous stage's output and the corpus directory. All but the last preserve the
input columns, whatever their names. Empty input produces empty output, and long texts are processed in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from bankstrata.llm.corpus import (
    read_table,
    checkpoint_and_release_shuffle,
    with_sequence_no,
)
from bankstrata.llm.expressions import word_count
from bankstrata.llm.jaccard_join import drop_near_duplicates
from bankstrata.llm.mixing import plan_mix, build_tiered_recipe, build_training_order
from bankstrata.llm.piece_encoding import encode_documents
from bankstrata.llm.quality_rules import filter_by_quality
from bankstrata.llm.rows import pack_row, unpack_row
from bankstrata.llm.suffix_dedup import deduplicate_text
from bankstrata.llm.vocabulary import Vocabulary


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    return filter_by_quality(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Null ids sort last and duplicate rows are kept once. Texts without words match nothing and are kept.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that also occur in a document with a lower id, and recompute `n_chars`.

    All rows are kept, even if their text becomes empty. Null texts stay null, and null ids sort last.
    """
    deduplicated = deduplicate_text(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights, and return the rows in curriculum order.

    Null counts as its own source, duplicate rows count as separate documents, and texts without words are excluded.
    """
    packed_docs = pack_row(
        docs, doc_id="doc_id", source="source", words=word_count("text")
    )
    return unpack_row(
        build_training_order(
            plan_mix(packed_docs, build_tiered_recipe(docs), size="words")
        )
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `sequence_no`, `ids` (null for null text), `n_tokens` and `is_lossless`.

    `sequence_no` is the row's position in the curriculum. It also seeds BPE dropout, so each copy of an upsampled
    document is segmented independently.
    """
    return encode_documents(
        with_sequence_no(docs), Vocabulary.load(), vary_by=["sequence_no"]
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_copies", remove_near_copies),
    ("repeated_passages", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = checkpoint_and_release_shuffle(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.read()
        previous_checkpoint = checkpoint
    return docs
