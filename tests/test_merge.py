"""Unit tests for the insert-only, upsert and SCD Type 2 load strategies."""

from __future__ import annotations

from datetime import datetime

from bankstrata.functions.changes import any_changed, is_later
from bankstrata.functions.sql import named_columns
from bankstrata.operators.merge import (
    IS_WRITTEN,
    RowCounts,
    merge_scd2,
    insert_new,
    upsert,
)
from tests.support import create_df, to_sorted_tuples

MORNING = datetime(2025, 6, 30, 6)
EVENING = datetime(2025, 6, 30, 22)

SOURCE_COLUMNS = {
    "id": "string",
    "tier": "string",
    "phone": "string",
    "changed": "date",
}
TARGET_COLUMNS = {
    **SOURCE_COLUMNS,
    "_created_at": "timestamp_ntz",
    "_valid_from": "date",
}


def create_target_df(spark, *ids: str):
    return create_df(
        spark,
        TARGET_COLUMNS,
        [
            (row_id, "basic", None, "2025-06-01", MORNING, MORNING.date())
            for row_id in ids
        ],
    )


def counts(merged_df) -> RowCounts:
    return RowCounts.from_metrics(
        merged_df.agg(*named_columns(**RowCounts.metrics())).first().asDict()
    )


def test_insert_new_skips_existing_keys(spark):
    merged_df = insert_new(
        create_target_df(spark, "old"),
        create_df(spark, SOURCE_COLUMNS, [("old", "gold"), ("new",)]),
        "id",
        EVENING,
    )
    assert to_sorted_tuples(merged_df.filter(IS_WRITTEN), "id", "_created_at") == [
        ("new", str(EVENING))
    ]
    assert (counts(merged_df), counts(merged_df).rejected) == (
        RowCounts(extracted=2, inserted=1),
        1,
    )


def test_upsert_updates_only_on_later_date_and_preserves_keep_columns(spark):
    change_dates = {
        "later": "2025-06-02",
        "same day": "2025-06-01",
        "undated": None,
        "new": None,
    }
    source_df = create_df(
        spark,
        SOURCE_COLUMNS,
        [
            (row_id, "gold", "555", change_date)
            for row_id, change_date in change_dates.items()
        ],
    )
    target_df = create_target_df(spark, "later", "same day", "undated", "absent")
    merged_df = upsert(
        target_df, source_df, "id", EVENING, is_later("changed"), keep=["phone"]
    )
    assert to_sorted_tuples(
        merged_df.filter(IS_WRITTEN),
        "id",
        "tier",
        "phone",
        "_created_at",
        "_updated_at",
    ) == [
        ("later", "gold", None, str(MORNING), str(EVENING)),
        ("new", "gold", "555", str(EVENING), None),
    ]
    assert counts(merged_df) == RowCounts(extracted=4, inserted=1, updated=1)


def test_scd2_applies_type1_updates_first_and_allows_same_day_versions(spark):
    source_rows = [
        ("both", "gold", "555"),
        ("neither", "basic", ""),
        ("new", "gold"),
        ("type 1", "basic", "555"),
    ]
    merged_df = merge_scd2(
        create_target_df(spark, "both", "neither", "type 1"),
        create_df(spark, SOURCE_COLUMNS, source_rows),
        "id",
        EVENING,
        version_when=any_changed({"tier": "string"}),
        overwrite_when=any_changed({"phone": "string"}),
        overwritten=["phone"],
    )
    assert to_sorted_tuples(
        merged_df.filter(IS_WRITTEN),
        "id",
        "tier",
        "phone",
        "_valid_from",
        "_valid_to",
        "_is_active",
    ) == [
        ("both", "basic", "555", "2025-06-30", "2025-06-30", False),
        ("both", "gold", "555", "2025-06-30", None, True),
        ("new", "gold", None, "2025-06-30", None, True),
        ("type 1", "basic", "555", "2025-06-30", None, True),
    ]
    assert counts(merged_df) == RowCounts(extracted=4, inserted=2, updated=2, expired=1)
    assert counts(merged_df.filter("id = 'both'")).rejected == -1
