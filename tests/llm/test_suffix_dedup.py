from __future__ import annotations

import hashlib
import itertools
import math
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bankstrata.llm.burrows_wheeler import (
    build_lcp_array,
    compute_substring_classes,
    build_suffix_array,
)
from bankstrata.llm.suffix_dedup import (
    remove_duplicate_spans,
    repeat_summary,
    deduplicate_text,
)
from tests.llm.support import (
    COLLIDING_COLUMNS,
    documents,
    apply_random_edits,
    generate_text,
    read_sample_texts,
    with_colliding_columns,
)
from tests.support import sort_nulls_first, get_physical_plan, to_sorted_tuples


def brute_force(rows, min_length):
    """Yield the document ID, retained bytes and removed spans for each row."""
    ranked_texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen_rank = {}
    for rank, data in sorted(ranked_texts):
        for start in range(len(data) - min_length + 1):
            first_seen_rank.setdefault(data[start : start + min_length], rank)
    for (doc_id, text), (rank, data) in zip(rows, ranked_texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if first_seen_rank[data[start : start + min_length]] < rank:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        spans = [
            list(offsets)
            for is_duplicate, offsets in itertools.groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, None if text is None else retained, [
            (offsets[0], len(offsets)) for offsets in spans
        ]


def assert_matches_brute_force(spark, rows, min_length=50):
    result_rows = remove_duplicate_spans(documents(spark, rows), min_length).collect()
    actual = [
        (row.doc_id, row.kept, [tuple(span) for span in row.spans])
        for row in result_rows
    ]
    assert sort_nulls_first(actual) == sort_nulls_first(brute_force(rows, min_length))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=120).map(bytes), st.integers(1, 12)
)
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(data, limit):
    symbols = np.array([*(byte + 1 for byte in data), 0], np.uint16)
    suffix_array = build_suffix_array(symbols, limit)
    prefixes = [data[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [
        -1,
        *(len(os.path.commonprefix(pair)) for pair in itertools.pairwise(prefixes)),
    ]
    assert build_lcp_array(symbols[suffix_array - 1], limit).tolist() == expected


def test_substring_classes_handle_input_too_large_for_packed_keys():
    block = np.random.default_rng(1).integers(0, 256, 1_100_000, np.uint8)
    classes = compute_substring_classes(np.concatenate([block, block]), 20)
    assert (classes[: len(block) - 19] == classes[len(block) : -19]).all()
    assert len(np.unique(classes)) == len(block) + 19


def test_length_threshold_is_exact_and_matches_respect_document_boundaries(spark):
    line = "".join(map(chr, range(40, 100)))
    rows = [
        (1, line[:30]),
        (2, line[30:]),
        (3, line),
        (4, f"!{line[:49]}!"),
        (5, f"~{line[:50]}~{line[5:]}~"),
    ]
    deduped_df = remove_duplicate_spans(documents(spark, rows))
    assert to_sorted_tuples(
        deduped_df, "doc_id", "length(kept)", "spans.start", "spans.length"
    ) == [
        (1, 30, [], []),
        (2, 30, [], []),
        (3, 60, [], []),
        (4, 51, [], []),
        (5, 3, [1, 52], [50, 55]),
    ]


@pytest.mark.parametrize("length", [1, 7, 50])
def test_edge_cases_frequent_passages_and_long_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    base_text = generate_text(rng, 80)
    passage = generate_text(rng, 15)
    long_text = generate_text(rng, 15_000)
    texts = [
        None,
        "",
        "é" * 40,
        "é" * 41,
        "a" * 70_000,
        "a" * 300,
        "ab" * 400,
        long_text,
        apply_random_edits(rng, long_text, 30),
    ]
    texts += [base_text] * 20 + [
        apply_random_edits(rng, base_text, 2) for _ in range(300)
    ]
    texts += [
        f"{generate_text(rng, 6)} {passage} {generate_text(rng, 6)}" for _ in range(300)
    ]
    rng.shuffle(texts)
    extra_text = generate_text(rng, 40)
    rows = [
        *enumerate(texts, -5),
        (900, extra_text),
        (900, extra_text),
        (900, extra_text + "!"),
        (None, extra_text),
        (None, extra_text[::-1]),
    ]
    assert_matches_brute_force(spark, rows, length)


def test_sample_matches_brute_force(spark, data_dir):
    sample_path = str(data_dir / "sf0.001")
    expected = [
        (
            doc_id,
            len(retained) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, retained, spans in brute_force(read_sample_texts(sample_path), 50)
        for n_removed in [sum(length for _, length in spans)]
    ]
    summary_df = repeat_summary(spark, sample_path)
    assert to_sorted_tuples(summary_df) == expected
    assert (
        get_physical_plan(summary_df)
        .partition("Initial Plan")[0]
        .count("ReusedExchange")
        == 2
    )


def test_deduplicate_text_removes_whole_characters_and_preserves_other_columns(spark):
    shared = "x" * 25 + "y" * 25
    # In UTF-8, the two characters before the shared text end with the same byte, and the two after it start with the same byte.
    docs_df = with_colliding_columns(
        documents(spark, [(1, f"é{shared}ä"), (2, f"<ĩ{shared}ö>"), (3, None)]),
        "kept",
        "spans",
    )
    deduped_df = deduplicate_text(docs_df)
    assert deduped_df.columns == docs_df.columns
    passthrough = ["mine"] * (len(COLLIDING_COLUMNS) + 2)
    assert to_sorted_tuples(deduped_df) == [
        (1, f"é{shared}ä", None, *passthrough),
        (2, "<>", None, *passthrough),
        (3, None, None, *passthrough),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).collect() == []
