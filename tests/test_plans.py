"""Test how much data jobs scan and shuffle when no table is small enough to broadcast."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pytest

from bankstrata.checks import completeness, keys, profiles
from bankstrata.functions.ranges import merge_ranges, in_ranges
from bankstrata.jobs.replay import replay
from bankstrata.model.columns import TableSpec
from bankstrata.model.sources import SOURCES, TRANSACTIONS
from bankstrata.model.tables import DIM_ACCOUNTS, SILVER_TABLES
from bankstrata.operators.joins import join_dimension, prune_by_keys
from bankstrata.plans.gold import get_current_keys
from bankstrata.plans.runner import resolve_required_loads
from bankstrata.sources.archive import Archive
from bankstrata.streaming.job import PERIOD_EXPR, build_adjacent_day_filters
from tests.support import get_physical_plan, setting, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("without_broadcast")


def collect_plan_metrics(df, node_name: str, metric: str) -> list[int]:
    """Execute a DataFrame and return `metric` for each matching plan node, in descending order."""

    def walk_plan(node) -> Iterator:
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    nodes = [
        node
        for node in walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName().startswith(node_name)
    ]
    return sorted(
        (node.metrics().apply(metric).value() for node in nodes), reverse=True
    )


def get_shuffle_record_counts(df) -> list[int]:
    return collect_plan_metrics(df, "Exchange", "shuffleRecordsWritten")


@pytest.fixture(scope="module")
def archive(spark, sample_dir):
    return Archive(spark, sample_dir)


@pytest.fixture(scope="module")
def warehouse(spark, sample_dir):
    return replay(
        spark,
        sample_dir,
        resolve_required_loads([SILVER_TABLES[TRANSACTIONS], DIM_ACCOUNTS]),
    )


def test_merge_ranges_merges_smallest_gaps_first(spark):
    assert merge_ranges(
        [(50, 60), (1, 3), (4, 4), (2, 2), (9, 9), (100, 100)], limit=3
    ) == [(1, 9), (50, 60), (100, 100)]
    ranges = merge_ranges((value, value) for value in (3, 4, 10, 20, 21, 90))
    assert to_sorted_tuples(spark.range(100).filter(in_ranges("id", ranges))) == [
        (3,),
        (4,),
        (10,),
        (20,),
        (21,),
        (90,),
    ]
    assert (merge_ranges([]), in_ranges("id", [])) == ([], "false")


def test_key_pruning_skips_old_segments_but_finds_redelivered_id(spark, store):
    def create_keys_df(*bounds: int):
        return (
            spark.range(*bounds)
            .selectExpr("format_string('TXN%08d', id) AS key")
            .coalesce(1)
        )

    table = store.table(TableSpec("demo.postings", {"key": "string"}))
    for batch_id in range(10):
        table.write_once(
            batch_id, create_keys_df(1000 * batch_id, 1000 * (batch_id + 1))
        )
    delivery_df = (
        create_keys_df(9990, 10_100)
        .union(create_keys_df(1234, 1235))
        .union(spark.sql("VALUES ('AAA'), ('ZZZ'), (NULL)"))
    )
    pruned_df = prune_by_keys(table.read(), delivery_df)
    assert (
        "PushedFilters: [IsNotNull(key), GreaterThanOrEqual(key"
        in get_physical_plan(pruned_df)
    )
    assert collect_plan_metrics(pruned_df, "Scan parquet", "numOutputRows") == [2000]
    assert to_sorted_tuples(pruned_df) == to_sorted_tuples(
        create_keys_df(1234, 1235).union(create_keys_df(9990, 10_000))
    )


def test_silver_files_are_sorted_by_id(spark, warehouse):
    for path in warehouse.table(SILVER_TABLES[TRANSACTIONS]).scan().inputFiles():
        stored_ids = spark.read.parquet(path).select("transaction_id").collect()
        assert stored_ids == sorted(stored_ids)


def test_small_delivery_join_avoids_shuffling_delivery_or_full_dimension(
    spark, warehouse
):
    all_keys = to_sorted_tuples(get_current_keys(warehouse, DIM_ACCOUNTS))
    delivery_df = spark.sql(
        f"SELECT explode(array('{all_keys[5][0]}', 'ACC?')) AS account_id"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1000"):
        joined_df = join_dimension(
            delivery_df,
            get_current_keys(warehouse, DIM_ACCOUNTS, delivery_df),
            "account_id",
        )
        assert get_shuffle_record_counts(joined_df)[
            0
        ] < 5 and "SortMergeJoin" not in get_physical_plan(joined_df)
        assert to_sorted_tuples(joined_df) == [all_keys[5], ("ACC?", None)]


def test_large_delivery_is_not_scanned_for_dimension_pruning(spark, warehouse):
    unreadable_df = spark.range(100_000).selectExpr(
        "if(id < 0, 'ACC1', raise_error('It was read.')) AS account_id"
    )
    assert to_sorted_tuples(
        get_current_keys(warehouse, DIM_ACCOUNTS, unreadable_df)
    ) == to_sorted_tuples(get_current_keys(warehouse, DIM_ACCOUNTS))


def test_duplicate_check_shuffles_all_rows_once(spark, sample_dir, archive):
    delivered_count = sum(archive.raw(source).count() for source in SOURCES)
    # The few duplicate candidates are broadcast based on their measured size.
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "100k"):
        assert (
            get_shuffle_record_counts(keys.duplicate_keys(spark, sample_dir))[1]
            < delivered_count / 3
        )


def test_watermark_audit_shuffles_only_missed_ids(spark, sample_dir, archive):
    assert (
        get_shuffle_record_counts(completeness.watermark_misses(spark, sample_dir))[0]
        < archive.raw(TRANSACTIONS).count() / 10
    )


def test_control_totals_shuffle_source_and_target_transactions_once_each(
    archive, warehouse
):
    assert (
        get_shuffle_record_counts(
            completeness.reconcile_control_totals(archive, warehouse)
        )[2]
        < archive.raw(TRANSACTIONS).count() / 10
    )


def test_heavy_hitters_avoid_single_partition_aggregation(spark, sample_dir):
    assert not re.search(
        "SinglePartition|Window",
        get_physical_plan(profiles.heavy_parties(spark, sample_dir)),
    )


def test_micro_batch_scans_only_adjacent_partitions_of_compacted_history(spark, store):
    def create_days_df(*epoch_days: int):
        return spark.sql(
            f"SELECT date_from_unix_date(col) AS day FROM explode(array{epoch_days})"
        )

    history = store.table(
        TableSpec("demo.history", {"day": "date", "period": "int"}, partition="period")
    )
    for batch_id in range(3):
        history.write_once(
            batch_id, create_days_df(-1, 31, 32, 400).selectExpr("*", PERIOD_EXPR)
        )
    assert history.compact() and len(history.segments()) == 1
    adjacent_df = history.read().filter(
        " AND ".join(build_adjacent_day_filters(create_days_df(32, 33)))
    )
    assert collect_plan_metrics(adjacent_df, "Scan parquet", "numPartitions") == [2]
    assert to_sorted_tuples(adjacent_df, "unix_date(day)") == [(31,)] * 3 + [(32,)] * 3
