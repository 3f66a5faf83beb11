from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from bankstrata.llm import jaccard_join
from bankstrata.llm.jaccard_join import (
    drop_near_duplicates,
    near_copy_classes,
    cluster_near_duplicates,
)
from bankstrata.llm.shingles import SizeBands
from tests.llm.support import (
    documents,
    apply_random_edits,
    generate_text,
    read_sample_texts,
    with_colliding_columns,
    split_words,
)
from tests.support import sort_nulls_first, to_sorted_tuples

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force(rows, width, percent):
    def extract_shingles(text):
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        return (
            {
                tuple(words[start : start + width])
                for start in range(max(1, len(words) - width + 1))
            }
            if words
            else set()
        )

    shingle_sets = [extract_shingles(text) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    link_counts = [0] * len(rows)
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            link_counts[i] += 1
            link_counts[j] += 1
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    component_ids = [
        min(
            (rows[index][0] for index in component if rows[index][0] is not None),
            default=None,
        )
        for component in components
    ]
    return sort_nulls_first(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            component_ids,
            link_counts,
        )
    )


def generate_edge_case_corpus(seed):
    """Generate near-threshold clusters at many text lengths, a transitive chain, a large cluster and edge-case rows."""
    rng = random.Random(seed)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "É a b",
        "é a b",
        "a b c d",
        "a\x0bb\rc\x0cd",
        "a b c d",
    ]
    for n_words in (8, 12, 20, 33, 47, 64, 90, 130, 400, 6000):
        base_text = generate_text(rng, n_words)
        texts += [
            apply_random_edits(rng, base_text, rng.randint(0, 1 + n_words // 35))
            for _ in range(8)
        ]
    chain_words = [f"w{index}" for index in range(200)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 4)]
    large_cluster_text = generate_text(rng, 120)
    texts += [
        apply_random_edits(rng, large_cluster_text, rng.randint(0, 4))
        for _ in range(200)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(3, 40))) for _ in range(80)]
    rng.shuffle(texts)
    duplicate_text = generate_text(rng, 30)
    return [
        *enumerate(texts, -3),
        (900, duplicate_text),
        (900, duplicate_text),
        (900, large_cluster_text),
        (None, duplicate_text),
        (None, duplicate_text[::-1]),
    ]


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_compatible_sizes_share_a_band_with_enough_segments(percent):
    bands = SizeBands(percent)
    segments_by_size = {
        size: list(bands.segments(np.arange(size, dtype=np.uint64)))
        for size in range(1, 200)
    }
    for small, large in itertools.combinations_with_replacement(segments_by_size, 2):
        min_overlap = -(-percent * (small + large) // (100 + percent))
        if min_overlap <= small:
            (matched,) = [
                segments
                for segments in segments_by_size[large]
                if segments.band == segments_by_size[small][-1].band
            ]
            assert (
                small + large - 2 * min_overlap
                <= segments_by_size[small][-1].slack
                <= matched.slack
                < len(matched.signatures)
            )


def test_edge_cases_match_brute_force(spark):
    rows = generate_edge_case_corpus(1)
    clusters = cluster_near_duplicates(
        with_colliding_columns(documents(spark, rows), "size"), 3, 90
    )
    assert to_sorted_tuples(clusters, *RESULT_COLUMNS) == brute_force(rows, 3, 90)


def test_splitting_skewed_shards_does_not_drop_or_duplicate_links(
    spark, monkeypatch, without_broadcast
):
    monkeypatch.setattr(jaccard_join, "SHARD_SHINGLES", 3000)
    monkeypatch.setattr(jaccard_join, "LANE_SHINGLES", 5000)
    rows = generate_edge_case_corpus(2)
    assert to_sorted_tuples(
        cluster_near_duplicates(documents(spark, rows)), *RESULT_COLUMNS
    ) == brute_force(rows, 5, 80)


def test_sample_matches_brute_force(spark, sample_dir):
    assert to_sorted_tuples(near_copy_classes(spark, sample_dir)) == brute_force(
        read_sample_texts(sample_dir), 3, 90
    )


def test_threshold_is_inclusive_and_lowest_id_per_cluster_is_kept(spark):
    words = [f"w{index}" for index in range(10)]
    rows = [
        (5, " ".join(words)),
        (3, " ".join(words[:9])),
        (7, " ".join(words[2:])),
        (8, None),
        (9, "x"),
        (9, "x"),
    ]
    docs = with_colliding_columns(documents(spark, rows), "identity")
    deduplicated = drop_near_duplicates(docs, width=1, percent=90)
    assert deduplicated.columns == docs.columns
    assert to_sorted_tuples(deduplicated, "doc_id", "identity") == [
        (3, "mine"),
        (7, "mine"),
        (8, "mine"),
        (9, "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
