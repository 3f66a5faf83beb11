"""Tests for Parquet encoding settings that affect table write cost."""

from __future__ import annotations

import pyarrow.parquet as pq


def test_dictionary_encodes_only_low_cardinality_columns(spark, store):
    account_id_expr = "format_string('ACC%010d', id % 8000) AS account_id"
    df = spark.range(40_000, numPartitions=1).selectExpr(
        account_id_expr, "string(id % 50) AS channel"
    )
    with store.draft(df) as staged_write:
        (path,) = staged_write.read().inputFiles()
        row_group = pq.read_metadata(path).row_group(0)
        assert [row_group.column(i).has_dictionary_page for i in range(2)] == [
            False,
            True,
        ]
        assert row_group.column(0).statistics.max == "ACC0000007999"
