from __future__ import annotations

import math
import operator
import random

import numpy as np
import pyarrow as pa
import pytest

from bankstrata.llm.kd_tree import Node, search_top_k
from bankstrata.llm.top_k_search import (
    NEAREST_EMBEDDINGS_SQL,
    nearest_embeddings,
    quantise_embeddings,
    find_top_k,
)
from tests.llm.support import query_duckdb, table, with_colliding_columns
from tests.support import assert_same_rows, records, to_sorted_tuples

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})
EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def brute_force_top_k(queries, vectors, k):
    for query_id, query in sorted(queries):
        candidates = [
            (-sum(map(operator.mul, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_kd_tree_prunes_most_dot_products_in_low_dimensions():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3))
    ids = np.arange(len(vectors))
    scores = np.full((50, 4), -(2**62))
    neighbour_ids = np.zeros((50, 4), np.int64)
    n_dot_products = search_top_k(
        Node.of(ids, vectors, leaf_size=16),
        ids[:50],
        vectors[:50],
        scores,
        neighbour_ids,
    )
    all_scores = vectors[:50] @ vectors.T
    np.fill_diagonal(all_scores, -(2**62))
    assert (neighbour_ids == np.argsort(-all_scores, kind="stable")[:, :4]).all()
    assert n_dot_products < 0.05 * all_scores.size


def test_ties_duplicates_and_ragged_vectors_match_brute_force_across_shards_and_blocks(
    spark,
):
    rng = random.Random(3)
    vectors = [
        (vec_id, rng.choices(range(-3, 4), k=rng.choice([0, 3, 4, 4])))
        for vec_id in range(-10, 2500)
    ]
    vectors += [(vec_id, [3, 3, 3, 3]) for vec_id in range(3000, 4000)] + vectors[:20]
    queries = vectors[:3500:40]
    invalid_rows = [(None, [9, 9]), (5000, None), (5001, [9, None])]
    top_k_df = find_top_k(
        table(spark, VECTOR_SCHEMA, queries + queries[:3] + invalid_rows),
        with_colliding_columns(
            table(spark, VECTOR_SCHEMA, vectors + invalid_rows), "shard", "score"
        ),
        k=4,
        shard_vectors=300,
        block_queries=30,
    )
    assert to_sorted_tuples(top_k_df) == list(brute_force_top_k(queries, vectors, 4))


def test_scores_beyond_float_precision_are_exact_and_fewer_than_k_candidates_are_all_returned(
    spark,
):
    vectors = [(1, [2**30 + 1, 1]), (2, [2**30 + 1, 2]), (3, [-(2**30), 3])]
    vectors_df = table(spark, VECTOR_SCHEMA, vectors)
    assert to_sorted_tuples(find_top_k(vectors_df, vectors_df)) == list(
        brute_force_top_k(vectors, vectors, 5)
    )
    overflow_df = table(spark, VECTOR_SCHEMA, [(1, [2**40])])
    with pytest.raises(ValueError, match="too large"):
        find_top_k(overflow_df, overflow_df)


def test_quantisation_rounds_down_and_drops_null_or_non_finite_embeddings(spark):
    rows = [
        (1, [0.5, -0.001, 0.0039]),
        (2, None),
        (3, [None]),
        (4, [math.nan]),
        (5, [-math.inf]),
        (6, []),
    ]
    assert to_sorted_tuples(
        quantise_embeddings(table(spark, EMBEDDING_SCHEMA, rows))
    ) == [(1, [128, -1, 0]), (6, [])]


def test_sample_matches_reference_sql(spark, sample_dir):
    neighbours_df = nearest_embeddings(spark, sample_dir)
    assert_same_rows(
        records(neighbours_df),
        query_duckdb(sample_dir, NEAREST_EMBEDDINGS_SQL),
        neighbours_df.columns,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_top_k(
            table(spark, VECTOR_SCHEMA, [(1, [1])]), table(spark, VECTOR_SCHEMA, [])
        ).collect()
        == []
    )
    assert (
        find_top_k(
            table(spark, VECTOR_SCHEMA, []), table(spark, VECTOR_SCHEMA, [])
        ).collect()
        == []
    )
