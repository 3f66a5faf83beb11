from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest

from bankstrata.llm.mixing import (
    mixed_documents,
    plan_mix,
    build_tiered_recipe,
    build_training_order,
)
from tests.llm.support import (
    documents,
    query_duckdb,
    table,
    with_colliding_columns,
    split_words,
)
from tests.support import to_sorted_tuples

RECIPE_SCHEMA = pa.schema(
    {"source": pa.string(), "weight": pa.float64(), "schedule": pa.list_(pa.float64())}
)


def compute_reference_targets(sizes):
    """Allocate the total size by repeating weights 1, 2, 3, redistributing any excess over a source's 3-epoch cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: index % 3 + 1 for index, source in enumerate(sorted_sources)
    }, {}
    while weights:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            source: 3 * sizes[source]
            for source in weights
            if weights[source] * size_per_weight > 3 * sizes[source]
        }
        targets |= capped_targets or {
            source: weight * size_per_weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def test_redistributes_excess_until_no_source_exceeds_epoch_cap(spark):
    sizes = {"": 900, "Z": 2, "a": 0, "~": 40, "\uffff": 80, "😀": 300, None: 500}
    rows = [
        (index % 50, "one two", source)
        for source, size in sizes.items()
        for index in range(size // 2)
    ]
    rows += [(None, None, "a"), (None, " ", "a")]
    docs = with_colliding_columns(documents(spark, rows), "size", "weight", "target")
    plan = plan_mix(docs, build_tiered_recipe(docs))
    assert plan.columns[-5:] == ["weight", "size", "source_size", "target", "positions"]
    targets = compute_reference_targets(sizes)
    sampled_sizes = Counter()
    for source, size, source_size, target, positions in to_sorted_tuples(
        plan, "source", *plan.columns[-4:]
    ):
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert len(positions) <= 3 and all(0 < position < 1 for position in positions)
        sampled_sizes[source] += size * len(positions)
    assert sampled_sizes == pytest.approx(targets, abs=1)


def test_training_order_follows_source_schedules_and_epoch_order(spark):
    counts = {"rising": 400, "falling": 2000, "late": 800, "unwanted": 400}
    docs = documents(
        spark,
        [
            (doc_id, "word", source)
            for source, count in counts.items()
            for doc_id in range(count)
        ],
    )
    recipe = table(
        spark,
        RECIPE_SCHEMA,
        [("rising", 1, [0, 1]), ("falling", 1, [2, 1, 0]), ("late", 1, [0, 0, 4])],
    )
    ordered_rows = (
        build_training_order(plan_mix(docs, recipe))
        .select("source", "epoch", "position")
        .collect()
    )
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    assert [row.epoch for row in ordered_rows if row.source == "rising"] == [
        0
    ] * 400 + [1] * 400 + [2] * 400
    for progress in (0.25, 0.5, 0.75, 1):
        expected_fractions = {
            "rising": progress**2,
            "falling": 1 - (1 - progress) ** 2,
            "late": max(0, 2 * progress - 1) ** 2,
        }
        actual_counts = Counter(
            row.source for row in ordered_rows if row.position <= progress
        )
        assert actual_counts == pytest.approx(
            {
                source: 1200 * fraction
                for source, fraction in expected_fractions.items()
                if fraction
            },
            abs=1,
        )


def test_sample_mix_is_deterministic_and_within_half_a_document_of_targets(
    spark, sample_dir
):
    docs = {
        row["doc_id"]: row
        for row in query_duckdb(sample_dir, "SELECT * FROM documents")
    }
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    mix = to_sorted_tuples(mixed_documents(spark, sample_dir))
    for doc_id, size, _, _, sampled_words, *_ in mix:
        source = docs[doc_id]["source"]
        assert size == len(split_words(docs[doc_id]["text"])) and sampled_words in (
            0,
            size,
            2 * size,
            3 * size,
        )
        sizes[source] += size
        sampled_sizes[source] += sampled_words
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2
        for source, target in compute_reference_targets(sizes).items()
    )
    assert (
        len(mix) == len(docs)
        and to_sorted_tuples(mixed_documents(spark, sample_dir)) == mix
    )


@pytest.mark.parametrize(
    ("rows", "copies"), [([], 0), ([(1, None)], 0), ([(1, "long " * 200_000)], 1)]
)
def test_handles_empty_and_single_document_corpora(spark, rows, copies):
    docs = documents(spark, rows)
    assert (
        build_training_order(plan_mix(docs, build_tiered_recipe(docs))).count()
        == copies
    )
