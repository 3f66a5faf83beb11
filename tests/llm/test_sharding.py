from __future__ import annotations

import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from bankstrata.llm.sharding import (
    assign_shards,
    document_shards,
    jump_hash,
    plan_resharding,
    write_shards,
)
from tests.llm.support import (
    documents,
    read_sample_texts,
    table,
    with_colliding_columns,
)
from tests.support import setting, to_sorted_tuples


def reference_jump_hash(key, n_shards):
    shard = next_shard = 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(sharded_df):
    shard_slots = to_sorted_tuples(sharded_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(1)
    shard_counts = (1, 2, 16, 17, 1000, 2**31 - 1)
    keys = sorted(
        [
            0,
            1,
            -1,
            2**63 - 1,
            -(2**63),
            *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
        ]
    )
    keys_df = table(spark, pa.schema({"key": pa.int64()}), [(key,) for key in keys])
    actual = to_sorted_tuples(
        keys_df, "key", *(jump_hash("key", n_shards) for n_shards in shard_counts)
    )
    assert actual == [
        (key, *(reference_jump_hash(key, n_shards) for n_shards in shard_counts))
        for key in keys
    ]


def test_resharding_moves_proportional_share_to_new_shard_only(spark):
    moved_counts = Counter(
        to_sorted_tuples(
            plan_resharding(spark.range(34_000).toDF("doc_id"), 16, 17), "to_shard"
        )
    )
    assert moved_counts == {(16,): pytest.approx(2000, rel=0.1)}


def test_slot_assignment_spreads_skewed_key_across_partitions(spark, without_broadcast):
    skewed_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, NULL, id) AS host"
    )
    sharded_df = assign_shards(skewed_df, key="host")
    assert_contiguous_slots(sharded_df)
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        partition_sizes = Counter(
            to_sorted_tuples(
                sharded_df.filter("host IS NULL"), "shard", "spark_partition_id()"
            )
        )
    assert (
        len({shard for shard, _ in partition_sizes}) == 1
        and max(partition_sizes.values()) < 2500
    )


def test_edge_case_rows_preserve_columns_and_are_written_by_shard(spark, tmp_path):
    rows = [
        (None, None),
        (None, ""),
        (1, "x" * 1_000_000),
        (2, "twice"),
        (2, "twice"),
        *enumerate("abcdef", 3),
    ]
    docs_df = with_colliding_columns(documents(spark, rows), "slot")
    sharded_df = assign_shards(docs_df, shards=3)
    assert sharded_df.columns == [*docs_df.columns[:-1], "shard", "slot"]
    assert_contiguous_slots(sharded_df)
    write_shards(sharded_df, f"{tmp_path}/shards")
    columns = ("shard", "slot", "doc_id", "row")
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/shards"), *columns
    ) == to_sorted_tuples(sharded_df, *columns)
    assert assign_shards(documents(spark, [])).collect() == []


def test_sample_manifest_predicts_assignments_after_adding_a_shard(spark, data_dir):
    sample_path = str(data_dir / "sf0.001")
    manifest_df = document_shards(spark, sample_path)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in read_sample_texts(sample_path)
    ]
    assert to_sorted_tuples(manifest_df, "doc_id", "size", "text_crc32") == expected
    assert to_sorted_tuples(manifest_df, "doc_id", "grown_shard") == to_sorted_tuples(
        document_shards(spark, sample_path, 17), "doc_id", "shard"
    )
    assert_contiguous_slots(manifest_df)
