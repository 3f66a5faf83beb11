from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bankstrata.llm import piece_codec
from bankstrata.llm.piece_codec import PieceCodec
from bankstrata.llm.piece_encoding import (
    decode_documents,
    encode_documents,
    encoded_documents,
)
from bankstrata.llm.vocabulary import Vocabulary
from tests.llm.support import (
    documents,
    generate_text,
    read_sample_texts,
    table,
    with_colliding_columns,
)
from tests.support import sort_nulls_first, get_physical_plan, to_sorted_tuples

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a  b ",
    "<s></s><unk><0x41>",
    "\0\n\t\r",
    "日本語のテキスト🙂",
    " " * 200,
    "ab" * 300,
    "=" * 99,
]
TEXTS_STRATEGY = st.lists(st.text() | st.text(" thein.=é\n"), min_size=1, max_size=5)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def processor(vocabulary):
    return vocabulary.processor()


@pytest.fixture(scope="module")
def codec(processor):
    return PieceCodec(processor)


def encode(codec, texts, dropout, first_key=0):
    return codec.encode(texts, np.arange(len(texts)) + first_key, dropout)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_ids_match_sentencepiece_without_dropout(codec, processor, texts):
    texts = [text.replace("▁", "") for text in texts]
    assert encode(codec, texts, 0).to_pylist() == processor.encode(texts)


def test_ids_match_sentencepiece_for_sample_and_edge_cases(codec, processor, data_dir):
    texts = [
        text for _, text in read_sample_texts(str(data_dir / "sf0.001"))
    ] + EDGE_CASE_TEXTS
    assert encode(codec, texts, 0).to_pylist() == processor.encode(texts)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.sampled_from([0.1, 0.5, 1]))
def test_any_segmentation_round_trips_with_codec_and_sentencepiece(
    codec, processor, texts, dropout
):
    texts = [*texts, "a▁b ▁"]
    ids = encode(codec, texts, dropout)
    assert (
        codec.decode(ids)
        == texts
        == [processor.decode(token_ids) for token_ids in ids.to_pylist()]
    )


def test_vectorized_merges_match_heap_based_merges(codec, monkeypatch):
    texts = [generate_text(random.Random(1), 400), *EDGE_CASE_TEXTS]
    vectorized_ids = encode(codec, texts, 0.3)
    monkeypatch.setattr(piece_codec, "_STRETCH_LENGTHS", (1,))
    assert encode(codec, texts, 0.3) == vectorized_ids


def test_dropout_varies_with_key_and_position_but_not_with_the_batch(codec):
    text = "international " * 50
    batch_token_ids = encode(codec, [text] * 3, 0.2).to_pylist()
    assert (
        len(set(map(tuple, batch_token_ids))) == 3 and len(set(batch_token_ids[0])) > 10
    )
    assert encode(codec, [text], 0.2, first_key=2).to_pylist() == batch_token_ids[2:]


def test_fraction_of_dropped_merges_matches_dropout_rate(codec):
    # Each word has exactly one possible merge: the leading space with the letter.
    (ids,) = encode(codec, [" ".join("a" * 10_000)], 0.25).to_pylist()
    assert len(ids) == pytest.approx(12_500, abs=200)
    assert len(encode(codec, ["abc de"], 1)[0]) == 7


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (None, "no id"),
        (21, "twice"),
        (21, "twice"),
    ]
    rows.append((22, generate_text(random.Random(2), 120_000)))
    encoded = encode_documents(
        with_colliding_columns(documents(spark, rows), "ids", "key"), vocabulary
    )
    assert to_sorted_tuples(decode_documents(encoded, vocabulary)) == sort_nulls_first(
        rows
    )
    assert to_sorted_tuples(encoded.filter("doc_id IN (0, 20)")) == [
        (0, [], 0, True),
        (20, None, 0, True),
    ]
    assert "Exchange" not in get_physical_plan(encoded)


def test_unknown_ids_decode_to_replacement_character(spark, vocabulary):
    schema = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())})
    assert to_sorted_tuples(
        decode_documents(
            table(spark, schema, [(1, [1, None, -4, 10**6, 2])]), vocabulary
        )
    ) == [(1, "���")]


def test_sample_encoding_is_lossless_and_independent_of_partitioning(
    spark, data_dir, vocabulary
):
    sf_dir = str(data_dir / "sf0.001")
    encoded = to_sorted_tuples(encoded_documents(spark, sf_dir))
    assert all(is_lossless for *_, is_lossless in encoded)
    assert encoded == to_sorted_tuples(
        encode_documents(
            documents(spark, read_sample_texts(sf_dir)[::-1]).coalesce(1), vocabulary
        )
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode_documents(
            encode_documents(documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
