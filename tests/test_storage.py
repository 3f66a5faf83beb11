from __future__ import annotations

from datetime import datetime
from types import SimpleNamespace

import pytest

from bankstrata.model.columns import TableSpec
from bankstrata.session import get_checkpoint_folder, run_concurrently
from bankstrata.storage.audit import BATCH_LOG, ERROR_LOG, STEP_LOG, AuditLog
from bankstrata.storage.drafts import materialize
from bankstrata.storage.files import NumberedFiles
from bankstrata.storage.watermarks import WatermarkTable
from tests.support import DAY_1, create_df, setting, to_sorted_tuples

COLUMNS = {"id": "string", "value": "int"}
KEYED_TABLE = TableSpec("demo.keyed", COLUMNS, key=("id",))
APPEND_ONLY_TABLE = TableSpec("demo.appended", COLUMNS)


@pytest.fixture
def fill(spark, store):
    def populate_table(spec: TableSpec):
        table = store.table(spec)
        for segment_number, rows in {
            1: [("a", 1), ("b", 1)],
            9: [("b", 2), ("c", 2)],
            10: [("c", 3)],
        }.items():
            table.write_once(
                segment_number, create_df(spark, COLUMNS, rows), last="max(value)"
            )
        return table

    return populate_table


def test_keyed_table_returns_latest_record_per_key(fill):
    table = fill(KEYED_TABLE)
    assert to_sorted_tuples(table.read()) == [("a", 1), ("b", 2), ("c", 3)]
    assert to_sorted_tuples(table.read(after=1)) == [("b", 2), ("c", 3)]
    assert to_sorted_tuples(table.before(10).read()) == [("a", 1), ("b", 2), ("c", 2)]
    assert table.note() == {"last": 3}


def test_append_only_table_keeps_all_rows_and_ignores_segment_rewrite(spark, fill):
    table = fill(APPEND_ONLY_TABLE)
    table.write_once(10, create_df(spark, COLUMNS, [("z", 0)]))
    assert table.read().count() == 5


def test_unwritten_table_returns_empty_df_with_schema(store):
    df = store.table(KEYED_TABLE).read()
    assert df.isEmpty() and dict(df.dtypes) == COLUMNS


def test_compaction_preserves_rows_and_superseded_files(spark, fill):
    table = fill(KEYED_TABLE)
    pre_compaction_df = table.read()
    table.compact(max_segments=3)
    assert len(table.segments()) == 3
    table.compact()
    assert (len(table.segments()), len(table.superseded()), table.note()) == (
        1,
        3,
        {"last": 3},
    )
    assert (
        to_sorted_tuples(table.read())
        == to_sorted_tuples(pre_compaction_df)
        == [("a", 1), ("b", 2), ("c", 3)]
    )


def test_tidy_compacts_when_newer_segments_exceed_oldest_size_and_broadcast_threshold(
    spark, fill
):
    table = fill(KEYED_TABLE)
    assert not table.tidy()
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert table.tidy() and not table.tidy()
    assert len(table.segments()) == 1


def test_live_sql_reflects_new_segments_and_compaction(spark, fill):
    table = fill(KEYED_TABLE)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW live AS {table.live_sql()}")
    table.compact()
    table.write_once(11, create_df(spark, COLUMNS, [("a", 4)]))
    assert to_sorted_tuples(spark.table("live")) == [("a", 4), ("b", 2), ("c", 3)]


def test_failed_write_leaves_no_segment_or_staging_files(spark, store, fill):
    table = fill(KEYED_TABLE)
    failing_df = spark.range(1).selectExpr(
        "'x' AS id", "CAST(raise_error('planned failure') AS int) AS value"
    )
    with pytest.raises(Exception, match="planned failure"):
        table.write_once(11, failing_df)
    assert len(table.segments()) == 3
    assert store.files.names(f"{store.root}/staging") == []


def test_incompatible_schema_change_is_rejected(store):
    store.declare(KEYED_TABLE)
    store.declare(TableSpec(KEYED_TABLE.name, {**COLUMNS, "added_later": "int"}))
    with pytest.raises(ValueError, match="another schema"):
        store.declare(TableSpec(KEYED_TABLE.name, {"id": "bigint"}))


def test_files_are_never_overwritten(store):
    path = f"{store.root}/entry.json"
    store.files.write_records(path, [{"text": "é\n"}])
    with pytest.raises(FileExistsError):
        store.files.write_records(path, [{"text": "other"}])
    assert store.files.read_records(path) == [{"text": "é\n"}]


def test_numbered_files_across_subfolders(store):
    entries = NumberedFiles(store.files, f"{store.root}/log")
    assert entries.highest() == 0
    for number in (7, 999, 1000):
        store.files.write_records(entries.path(number, "entry"), [{}])
    assert entries.highest() == 1000


def test_watermarks_are_seeded_persisted_and_required(store):
    source_systems = {KEYED_TABLE.name: "CRM"}
    assert WatermarkTable(store, source_systems).of(
        KEYED_TABLE
    ).last_loaded == datetime(1900, 1, 1)
    WatermarkTable(store, source_systems).advance(KEYED_TABLE, "somewhere", 5, DAY_1)
    reopened = WatermarkTable(store, source_systems)
    assert to_sorted_tuples(reopened.read()) == [
        ("CRM", KEYED_TABLE.name, "somewhere", 5, str(DAY_1))
    ]
    with pytest.raises(LookupError):
        reopened.of(APPEND_ONLY_TABLE)


def test_failure_is_logged_at_every_level_and_batch_id_sequence_continues(store):
    audit = AuditLog(store, "tester")
    with pytest.raises(ZeroDivisionError):
        with audit.running(audit.new_batch(DAY_1, "Gold", "CRM")) as batch, audit.step(
            batch, "from", "to", "Full"
        ):
            raise ZeroDivisionError("planned failure")
    assert to_sorted_tuples(audit.read(BATCH_LOG), "load_status", "executed_by") == [
        ("Failed", "tester")
    ]
    assert to_sorted_tuples(audit.read(STEP_LOG), "step_status", "err_message") == [
        ("Failed", "planned failure")
    ]
    assert to_sorted_tuples(
        audit.read(ERROR_LOG), "batch_id", "step_id", "target_object"
    ) == [(1, 1, "to")]
    assert AuditLog(store, "tester").new_batch(DAY_1, "Gold", "CRM").batch_id == 2


def test_concurrent_writer_cannot_reuse_batch_id(store):
    first = AuditLog(store, "one")
    second = AuditLog(store, "other")
    with first.running(first.new_batch(DAY_1, "Gold", "CRM")), pytest.raises(
        FileExistsError
    ):
        with second.running(second.new_batch(DAY_1, "Gold", "CRM")):
            pytest.fail("The second writer started.")


def test_materialize_writes_to_checkpoint_folder(spark):
    with materialize(spark.range(5), total="sum(id)") as staged:
        assert staged.path.startswith(get_checkpoint_folder(spark))
        assert (staged.metrics["total"], staged.read().count()) == (10, 5)


def test_checkpoint_folder_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


def test_concurrent_jobs_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("purpose", "nightly")
    assert (
        run_concurrently(spark, sc.getLocalProperty, ["purpose"] * 3) == ["nightly"] * 3
    )
