"""Exact top-k maximum inner product search, using one KD-tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each query first searches one
shard. Its k-th result becomes the threshold for all other shards, which prune bounding boxes that cannot beat it and
return only better results. Pruning works well on low-dimensional or clustered data; at worst every leaf is scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bankstrata.functions.sql import named_columns
from bankstrata.llm.corpus import read_table, checkpoint_and_release_shuffle
from bankstrata.llm.kd_tree import Node, search_top_k
from bankstrata.operators.frames import union_all

NUM_NEIGHBOURS = 5
QUANTISATION_SCALE = 256
QUERY_SAMPLE_MODULUS = 50

VECTORS_PER_SHARD = 32_768
QUERIES_PER_BLOCK = 16_384
MIN_SHARDS = 8

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_NO_SCORE = -(2**63) + 1


def quantise_embeddings(
    embeddings_df: DataFrame, scale: int = QUANTISATION_SCALE
) -> DataFrame:
    """Return `vec_id` and `vector`, with each component of `embedding` multiplied by `scale` and rounded down.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    vector_expr = f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    return embeddings_df.filter(is_finite).selectExpr("vec_id", vector_expr)


def find_top_k(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int = NUM_NEIGHBOURS,
    shard_vectors: int = VECTORS_PER_SHARD,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to `k` top vectors by inner product per query, as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Ties go to the smaller id, and
    matches with the query's own id are excluded. Shorter vectors are zero-padded. Rows with a null id, vector or
    component are dropped. Duplicate vectors are matched separately, while queries are deduplicated by id, keeping the
    greatest vector. Empty input produces empty output. Raises ValueError if a score could overflow a bigint.
    """
    if k < 1:
        raise ValueError("Ask for at least one neighbour.")
    metric_exprs = {
        "n_rows": "count(*)",
        "width": "coalesce(max(size(vector)), 0)",
        "largest": "coalesce(max(greatest(double(array_max(vector)), -double(array_min(vector)))), 0)",
    }
    vector_checkpoint = checkpoint_and_release_shuffle(
        _filter_valid_vectors(vectors_df), **metric_exprs
    )
    query_checkpoint = checkpoint_and_release_shuffle(
        _filter_valid_vectors(queries_df)
        .groupBy("vec_id")
        .agg({"vector": "max"})
        .toDF("query_id", "vector"),
        **metric_exprs,
    )
    n_dims = max(
        1, vector_checkpoint.metrics["width"], query_checkpoint.metrics["width"]
    )
    score_bound = (
        n_dims
        * vector_checkpoint.metrics["largest"]
        * query_checkpoint.metrics["largest"]
    )
    if score_bound >= 2**63:
        raise ValueError("The components are too large for exact 64-bit scores.")
    # Floating-point products are much faster, and exact for integers below 2**53.
    dtype = np.float64 if score_bound < 2**53 else np.int64

    n_queries = query_checkpoint.metrics["n_rows"]
    n_shards = max(MIN_SHARDS, vector_checkpoint.metrics["n_rows"] // shard_vectors + 1)
    sharded_df = vector_checkpoint.read().selectExpr(
        "*", f"pmod(xxhash64(vec_id), {n_shards}) AS shard"
    )

    def search_shards(
        routed_queries_df: DataFrame, queries_per_shard: int
    ) -> DataFrame:
        n_blocks = queries_per_shard // block_queries + 1
        replicated_df = sharded_df.selectExpr(
            "*", f"explode(sequence(0L, {n_blocks - 1})) AS block"
        )
        query_blocks_df = routed_queries_df.selectExpr(
            "*", f"pmod(xxhash64('block', query_id), {n_blocks}) AS block"
        )
        cogrouped = replicated_df.groupBy("shard", "block").cogroup(
            query_blocks_df.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            lambda shard, query_block: _search_shard(
                shard, query_block, k, n_dims, dtype
            ),
            _RESULT_SCHEMA,
        )

    initial_shard_expr = f"pmod(xxhash64(query_id), {n_shards})"
    initial_queries_df = query_checkpoint.read().select(
        "*",
        *named_columns(
            last_score="bigint(NULL)", last_id="bigint(NULL)", shard=initial_shard_expr
        ),
    )
    initial_results_df = checkpoint_and_release_shuffle(
        search_shards(initial_queries_df, n_queries // n_shards)
    ).read()

    thresholds_df = _rank_top_k(initial_results_df, k).filter(f"rank = {k}")
    fanout_queries_df = (
        query_checkpoint.read()
        .join(
            thresholds_df.selectExpr(
                "query_id", "score AS last_score", "vec_id AS last_id"
            ),
            "query_id",
            "left",
        )
        .selectExpr("*", f"explode(sequence(0L, {n_shards - 1})) AS shard")
        .filter(f"shard <> {initial_shard_expr}")
    )
    return _rank_top_k(
        union_all([initial_results_df, search_shards(fanout_queries_df, n_queries)]), k
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every fiftieth embedding id, after quantising to 1/256."""
    vectors_df = quantise_embeddings(read_table(spark, data_dir, "embeddings"))
    return find_top_k(
        vectors_df.filter(f"vec_id % {QUERY_SAMPLE_MODULUS} = 0"), vectors_df
    )


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return typed_df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _rank_top_k(results_df: DataFrame, k: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return results_df.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, n_dims: int, dtype: type
) -> pa.Table:
    """Return up to `k` of the shard's vectors per query that rank above its threshold (`last_score`, `last_id`)."""
    query_ids = query_block["query_id"].to_numpy()
    threshold_scores = (
        query_block["last_score"].fill_null(_NO_SCORE).to_numpy()[:, None]
    )
    threshold_ids = query_block["last_id"].fill_null(0).to_numpy()[:, None]
    scores = np.repeat(threshold_scores, k, axis=1)
    ids = np.repeat(threshold_ids, k, axis=1)
    if shard.num_rows and query_block.num_rows:
        tree = Node.of(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], n_dims, dtype)
        )
        search_top_k(
            tree,
            query_ids,
            _to_matrix(query_block["vector"], n_dims, dtype),
            scores,
            ids,
        )
    is_new = (scores != threshold_scores) | (ids != threshold_ids)
    return pa.table(
        {
            "query_id": query_ids[is_new.nonzero()[0]],
            "vec_id": ids[is_new],
            "score": scores[is_new],
        }
    )


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int, dtype: type) -> np.ndarray:
    combined = vectors.combine_chunks()
    matrix = np.zeros((len(combined), n_dims), dtype)
    matrix[np.arange(n_dims) < combined.value_lengths().to_numpy()[:, None]] = (
        combined.flatten().to_numpy()
    )
    return matrix


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_transform(list_zip(query.vector, other.vector), lambda pair: pair[1] * pair[2]) AS products,
           CAST(coalesce(list_sum(products), 0) AS BIGINT) AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id % 50 = 0 AND query.vec_id <> other.vec_id
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""
