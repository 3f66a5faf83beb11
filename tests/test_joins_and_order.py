"""Tests that skew-aware operators match standard joins and windows and distribute hot keys across partitions."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from bankstrata.operators import joins
from bankstrata.operators.frames import explode_variants_where
from bankstrata.operators.joins import (
    is_small,
    join_dimension,
    with_match_flag,
    prune_by_keys,
)
from bankstrata.operators.keys import assign_dense_keys, fill_surrogate_keys
from bankstrata.operators.newest import newest_per_key, oldest_per_key
from bankstrata.operators.ordered import (
    Ordering,
    as_of_join,
    with_next,
    with_position,
    with_previous,
)
from bankstrata.operators.skew import compute_hot_key_boundaries
from tests.support import (
    create_df,
    sort_nulls_first,
    get_physical_plan,
    setting,
    to_sorted_tuples,
)

EVENT_COLUMNS = {"key": "string", "time": "int", "value": "int"}

SPLIT_POINT_CASES = {
    "none": {},
    "even": {"hot": [(100,), (200,), (300,)]},
    "empty slices": {
        "hot": [(-5,), (7,), (7,), (8,), (5000,)],
        "k1": [(200,)],
        "it's absent": [(1,)],
    },
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 30,000 rows, of which a third share one hot key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 = 1 THEN NULL ELSE concat('k', id % 1000) END AS key"
    return spark.range(30_000).selectExpr("id", key_expr)


@pytest.fixture(scope="module")
def dimension(spark):
    return create_df(
        spark,
        {"key": "string", "label": "int"},
        [("hot", -1), *((f"k{n}", n) for n in range(900))],
    )


@pytest.fixture(scope="module")
def events():
    rng = random.Random(1)
    keys = ["hot"] * 5 + [f"k{n}" for n in range(10)]
    return [
        (rng.choice(keys), time, rng.choice([None, time * 10]))
        for time in rng.sample(range(400), 300)
    ]


def test_newest_and_oldest_per_key_sort_nulls_last(spark):
    df = create_df(
        spark,
        EVENT_COLUMNS,
        [("a", None, 9), ("a", 1, 1), ("a", 2, 2), ("a", 2, 3), (None, None, 4)],
    )
    assert to_sorted_tuples(newest_per_key(df, ["key"], ["time", "value"])) == [
        (None, None, 4),
        ("a", 2, 3),
    ]
    assert to_sorted_tuples(oldest_per_key(df, ["key"], ["time", "value"])) == [
        (None, None, 4),
        ("a", 1, 1),
    ]


def test_newest_per_key_partially_deduplicates_before_shuffle(skewed):
    assert "Partial" in get_physical_plan(newest_per_key(skewed, ["key"], ["id"]))


def test_splits_only_hot_key_into_balanced_ranges(skewed):
    boundaries = compute_hot_key_boundaries(skewed, "key", ["id"])
    assert list(boundaries) == ["hot"]
    slice_sizes_df = (
        Ordering("key", ["id"], boundaries)
        .sliced(skewed.filter("key = 'hot'"))
        .groupBy("_slice")
        .count()
    )
    assert max(size for _, size in slice_sizes_df.collect()) < 30_000 / 16


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_dimension_matches_standard_join(skewed, dimension, either_join, how):
    expected_df = skewed.join(dimension, "key", how)
    assert to_sorted_tuples(
        join_dimension(skewed, dimension, "key", how), *expected_df.columns
    ) == to_sorted_tuples(expected_df)


def test_join_dimension_distributes_hot_and_null_keys(
    spark, skewed, dimension, without_broadcast
):
    assert not is_small(dimension)
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        partition_sizes = Counter(
            to_sorted_tuples(
                join_dimension(skewed, dimension, "key", profile=skewed),
                "spark_partition_id()",
            )
        )
    assert max(partition_sizes.values()) < 30_000 / 4


def test_broadcasts_dimension_near_threshold_only_for_much_larger_fact_table(spark):
    def is_broadcast(fact_count: int, dimension_count: int) -> bool:
        fact_df = spark.range(fact_count)
        return "SortMergeJoin" not in get_physical_plan(
            join_dimension(fact_df, spark.range(dimension_count), "id", profile=fact_df)
        )

    assert is_broadcast(fact_count=10, dimension_count=1000)
    assert is_broadcast(fact_count=5_000_000, dimension_count=1_200_000)
    assert not is_broadcast(fact_count=1_200_000, dimension_count=1_200_000)
    assert not is_broadcast(fact_count=50_000_000, dimension_count=2_000_000)


@pytest.mark.parametrize("listed_keys", [10, 1000])
def test_match_flag_is_correct_regardless_of_size_and_profile(
    skewed, dimension, either_join, monkeypatch, listed_keys
):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", listed_keys)
    dimension_keys = {key for (key,) in to_sorted_tuples(dimension, "key")}
    actual = to_sorted_tuples(
        with_match_flag(
            skewed, dimension, "key", "is_known", profile=skewed.filter("key = 'hot'")
        )
    )
    assert actual == [
        (row_id, key, key in dimension_keys) for row_id, key in to_sorted_tuples(skewed)
    ]


@pytest.mark.parametrize(
    ("step", "max_blocks", "most_kept"),
    [(1, 1000, 150), (1, 10, 150), (1, 0, 150), (30, 1000, 150), (30, 0, 3000)],
)
def test_prune_by_keys_keeps_all_matches(
    spark, without_broadcast, step, max_blocks, most_kept
):
    def create_keys_df(*range_args: int):
        return spark.range(*range_args).selectExpr(
            "format_string('TXN%08d', id) AS key"
        )

    lookup_keys_df = create_keys_df(25_000, 25_000 + 150 * step, step)
    pruned_df = prune_by_keys(create_keys_df(0, 30_000), lookup_keys_df, max_blocks)
    assert pruned_df.count() <= most_kept
    assert lookup_keys_df.subtract(pruned_df).isEmpty()


@pytest.mark.parametrize("cuts", SPLIT_POINT_CASES.values(), ids=SPLIT_POINT_CASES)
def test_ordered_operators_match_lag_lead_and_row_number(spark, events, cuts):
    df = create_df(spark, EVENT_COLUMNS, events)
    ordering = Ordering("key", ["time"], cuts)
    window = "OVER (PARTITION BY key ORDER BY time)"
    assert to_sorted_tuples(
        with_previous(df, ordering, {"other": "value"})
    ) == to_sorted_tuples(df, "*", f"lag(value) {window}")
    assert to_sorted_tuples(
        with_next(df, ordering, {"other": "value"})
    ) == to_sorted_tuples(df, "*", f"lead(value) {window}")
    assert to_sorted_tuples(with_position(df, ordering, "place")) == to_sorted_tuples(
        df, "*", f"row_number() {window}"
    )


@pytest.mark.parametrize(
    "profile",
    [
        ("id", "0"),
        ("'hot'", "id % 400"),
        ("'hot'", "100"),
        ("if(id % 2 = 0, 'hot', 'k1')", "id - 2000"),
    ],
    ids=["no hot key", "even cuts", "cuts within one moment", "empty slices"],
)
def test_as_of_join_matches_brute_force(spark, events, profile):
    history_rows = [
        ("hot", 50, 1),
        ("hot", 100, None),
        ("hot", 390, 3),
        ("k1", 0, 4),
        (None, 0, 5),
        ("k2", None, 6),
    ]
    event_rows = [
        *events,
        *(("hot", 100, n % 40) for n in range(80)),
        ("hot", 50, 0),
        ("hot", None, 0),
        (None, 9, 0),
    ]

    def get_state_as_of(key, time):
        versions = [
            (valid_from, state)
            for history_key, valid_from, state in history_rows
            if None not in (key, time, valid_from) and history_key == key
        ]
        return max(
            (
                (valid_from, state)
                for valid_from, state in versions
                if valid_from <= time
            ),
            default=(None, None),
        )

    history_df = create_df(spark, EVENT_COLUMNS, history_rows).selectExpr(
        "key", "time", "time AS since", "value AS state"
    )
    profile_df = spark.range(5000).selectExpr(
        f"string({profile[0]}) AS key", f"int({profile[1]}) AS time"
    )
    joined_df = as_of_join(
        create_df(spark, EVENT_COLUMNS, event_rows),
        history_df,
        "key",
        "time",
        profile_df,
    )
    assert to_sorted_tuples(joined_df) == sort_nulls_first(
        (*event, *get_state_as_of(*event[:2])) for event in event_rows
    )


def test_as_of_join_distributes_events_with_same_key_and_time(spark, skewed):
    events_df = skewed.selectExpr("*", "5 AS time")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = as_of_join(
            events_df,
            create_df(spark, EVENT_COLUMNS, [("hot", 5, 1)]),
            "key",
            "time",
            profile=events_df,
        )
        partition_values = to_sorted_tuples(joined_df, "spark_partition_id()", "value")
    assert Counter(value for _, value in partition_values) == {1: 10_000, None: 20_000}
    assert (
        max(Counter(partition_id for partition_id, _ in partition_values).values())
        < 30_000 / 4
    )


def test_dense_keys_follow_code_point_order(spark):
    ids = [
        f"{prefix}{i}"
        for prefix in ("a", "B", "é", "😀", "\uffff", "\t", "'\\")
        for i in range(300)
    ]
    keyed_df = assign_dense_keys(
        create_df(spark, {"id": "string"}, [(value,) for value in ids]),
        "id",
        "key",
        highest=2**40,
    )
    assert to_sorted_tuples(keyed_df) == [
        (value, 2**40 + rank) for rank, value in enumerate(sorted(ids), 1)
    ]


def test_fill_surrogate_keys_assigns_new_unique_keys(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr("id", "if(id < 10, id + 1, NULL) AS key")
    keys = [
        key for _, key in to_sorted_tuples(fill_surrogate_keys(df, "key", highest=10))
    ]
    assert keys[:10] == list(range(1, 11))
    assert len(set(keys)) == 1000 and min(keys[10:]) > 10


@pytest.mark.parametrize("variants", [3, 40])
def test_explode_variants_where_skips_false_and_null_conditions(spark, variants):
    df = create_df(spark, {"x": "int"}, [(None,), (0,), (2,)])
    exploded_df = explode_variants_where(
        df,
        ["x"],
        [(f"x > {bound}", {"bound": str(bound)}) for bound in range(variants)],
    )
    assert to_sorted_tuples(exploded_df) == [(2, 0), (2, 1)]
