from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from bankstrata.llm.piece_encoding import decode_documents
from bankstrata.llm.vocabulary import Vocabulary
from tests.llm.support import (
    documents,
    apply_random_edits,
    generate_text,
    with_colliding_columns,
)
from tests.support import sort_nulls_first, setting, to_sorted_tuples
from tests.test_lost_work import losing_shuffle_output, count_retried_stages

CLEAN_DOC_IDS = range(60)
COPY, NEAR_COPY, QUOTING, JUNK, NULL_TEXT, EMPTY, LONG = range(100, 107)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    texts = {doc_id: generate_text(rng, 300) for doc_id in CLEAN_DOC_IDS}
    texts |= {
        COPY: texts[1],
        NEAR_COPY: apply_random_edits(rng, texts[2], 3),
        QUOTING: f"{generate_text(rng, 100)} «{texts[3][100:600]}» {generate_text(rng, 100)}",
        JUNK: generate_text(rng, 200).replace(" ", "### "),
        NULL_TEXT: None,
        EMPTY: "",
        LONG: generate_text(rng, 20_000),
        None: generate_text(rng, 100),
    }
    rows = [
        (doc_id, text, rng.choice(["a", "b", None])) for doc_id, text in texts.items()
    ]
    docs = documents(spark, rows + rows[:1]).selectExpr(
        "*", "CAST(length(text) AS bigint) AS n_chars"
    )
    return with_colliding_columns(
        docs, "kept", "size", "position", "ids", "sequence_no"
    )


@pytest.fixture(scope="module")
def stages(spark, corpus, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("stages")
    docs = corpus
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(output_dir)).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
        results.append(docs)
    return results


def test_each_stage_removes_only_expected_content(corpus, stages):
    filtered, near_deduped, passage_deduped, mixed, encoded = stages
    assert all(stage.dtypes == corpus.dtypes for stage in stages[:-1])
    expected_ids = [(doc_id,) for doc_id in (None, *CLEAN_DOC_IDS, QUOTING, LONG)]
    assert to_sorted_tuples(filtered, "doc_id") == sort_nulls_first(
        [*expected_ids, (0,), (COPY,), (NEAR_COPY,)]
    )
    assert (
        to_sorted_tuples(near_deduped, "doc_id")
        == to_sorted_tuples(passage_deduped, "doc_id")
        == expected_ids
    )
    assert to_sorted_tuples(
        passage_deduped.subtract(near_deduped),
        "doc_id",
        "contains(text, '«»')",
        "n_chars = length(text)",
    ) == [(QUOTING, True, True)]
    assert mixed.subtract(passage_deduped).isEmpty() and max(
        Counter(to_sorted_tuples(mixed, "doc_id")).values()
    ) in (2, 3)
    assert to_sorted_tuples(
        decode_documents(encoded, Vocabulary.load())
    ) == to_sorted_tuples(mixed, "doc_id", "text")


def test_encoding_preserves_mix_order_and_segments_repeats_differently(stages):
    *_, mixed, encoded = stages
    written_doc_ids = [
        doc_id
        for file in sorted(mixed.inputFiles())
        for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert to_sorted_tuples(encoded, "sequence_no", "doc_id") == list(
        enumerate(written_doc_ids)
    )
    assert (
        encoded.select("ids").distinct().count()
        == len(written_doc_ids)
        > len(set(written_doc_ids))
    )


def test_tokens_are_unchanged_after_shuffle_output_loss(
    spark, corpus, stages, tmp_path
):
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    spark.sparkContext.setJobGroup("sabotaged corpus", "with lost shuffle output")
    with setting(spark, "spark.sql.shuffle.partitions", "2"), losing_shuffle_output(
        spark
    ):
        encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert count_retried_stages(spark, "sabotaged corpus") > 0
    assert to_sorted_tuples(encoded) == to_sorted_tuples(stages[-1])


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, stage, tmp_path):
    assert stage(spark, documents(spark, []), str(tmp_path)).collect() == []
