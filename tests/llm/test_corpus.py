from __future__ import annotations

from bankstrata.llm.corpus import with_sequence_no
from tests.llm.support import documents, with_colliding_columns
from tests.support import setting, to_sorted_tuples


def test_sequence_no_follows_write_order_regardless_of_file_splits(
    spark, tmp_path, either_join
):
    # Later files are larger, so Spark reads them first.
    df = spark.range(0, 3000, numPartitions=12).selectExpr(
        "id", "repeat(sha1(string(id)), id DIV 300) AS text"
    )
    df = with_colliding_columns(
        df, "_metadata", "file", "path", "place", "start", "sequence_no"
    )
    df.write.option("parquet.block.size", 4096).parquet(f"{tmp_path}/rows")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "16k"):
        numbered = with_sequence_no(spark.read.parquet(f"{tmp_path}/rows"))
        assert numbered.columns == df.columns
        assert to_sorted_tuples(numbered, "id", "sequence_no", "_metadata") == [
            (index, index, "mine") for index in range(3000)
        ]


def test_sequence_no_follows_input_order_for_in_memory_rows(spark):
    rows = [(5, "b"), (None, None), (1, ""), (1, "")]
    numbered = to_sorted_tuples(
        with_sequence_no(documents(spark, rows)), "sequence_no", "doc_id", "text"
    )
    assert numbered == [(index, *row) for index, row in enumerate(rows)]
    assert with_sequence_no(documents(spark, [])).collect() == []
