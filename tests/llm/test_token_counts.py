from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from bankstrata.llm.token_counts import (
    TokenCountCache,
    count_tokens,
    document_token_counts,
)
from bankstrata.llm.vocabulary import DEFAULT_FILE, Vocabulary
from tests.llm.support import (
    documents,
    generate_text,
    read_sample_texts,
    with_colliding_columns,
)
from tests.support import sort_nulls_first, to_sorted_tuples


def load_reference_token_counter(filename):
    path = os.path.join(os.environ["TOKENIZER_DIR"], filename)
    if filename.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    processor = SentencePieceProcessor(model_file=path)
    return lambda text: len(processor.encode(text))


def test_edge_case_counts_match_each_tokenizer_with_shared_cache(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "<s><|endoftext|>",
        "é😀\0",
        "twice",
        "twice",
        generate_text(random.Random(1), 30_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (None, "no id")]
    docs_df = with_colliding_columns(documents(spark, rows), "n_tokens")
    for filename in (DEFAULT_FILE, "byte_bpe_50k.json"):
        token_counter = load_reference_token_counter(filename)
        expected = sort_nulls_first(
            (doc_id, len((text or "").encode()), token_counter(text or ""))
            for doc_id, text in rows
        )
        assert (
            to_sorted_tuples(
                count_tokens(
                    docs_df,
                    TokenCountCache(spark, str(tmp_path), Vocabulary.load(filename)),
                )
            )
            == expected
        )


def test_only_distinct_cache_misses_are_encoded(
    spark, tmp_path, either_join, monkeypatch
):
    cache = TokenCountCache(spark, str(tmp_path), Vocabulary.load())
    count_tokens(documents(spark, [(1, "a b"), (2, "a b"), (3, None), (4, "")]), cache)
    assert cache.read().count() == 2
    second_batch_df = documents(spark, [(5, " a b "), (6, "a b c"), (7, "a b c")])
    expected = [(5, 3, 2), (6, 5, 3), (7, 5, 3)]
    assert (
        to_sorted_tuples(count_tokens(second_batch_df, cache, content="trim(text)"))
        == expected
    )
    assert cache.read().count() == 3
    monkeypatch.setattr(
        cache, "append", lambda texts: pytest.fail("A cached text was encoded again.")
    )
    assert (
        to_sorted_tuples(count_tokens(second_batch_df, cache, content="trim(text)"))
        == expected
    )


def test_cache_is_read_once_and_duplicate_entries_do_not_duplicate_rows(
    spark, tmp_path, either_join, monkeypatch
):
    cache = TokenCountCache(spark, str(tmp_path), Vocabulary.load())
    read_calls = []
    cache.append(
        spark.range(2).selectExpr("sha2('a b', 256) AS digest", "'a b' AS content")
    )
    cached_df = cache.read()
    monkeypatch.setattr(cache, "read", lambda: read_calls.append(1) or cached_df)
    assert to_sorted_tuples(
        count_tokens(documents(spark, [(1, "a b"), (2, "a b c")]), cache)
    ) == [(1, 3, 2), (2, 5, 3)]
    assert len(read_calls) == 1


def test_sample_counts_match_reference_tokenizer(spark, data_dir):
    sample_path = str(data_dir / "sf0.001")
    token_counter = load_reference_token_counter(DEFAULT_FILE)
    expected = [
        (doc_id, len(text.encode()), token_counter(text), token_counter(text) > 4096)
        for doc_id, text in read_sample_texts(sample_path)
    ]
    assert to_sorted_tuples(document_token_counts(spark, sample_path)) == expected


def test_empty_input_returns_no_rows_and_unsupported_vocabulary_format_raises(
    spark, tmp_path
):
    assert (
        count_tokens(
            documents(spark, []),
            TokenCountCache(spark, str(tmp_path), Vocabulary.load()),
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="neither"):
        Vocabulary.load("byte_bpe_50k.tiktoken")
