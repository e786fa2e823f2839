"""Tests for table storage and the shared work folder, including recovery from partial writes."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from playlake.session import run_concurrently
from playlake.storage.keyed import KeyedTable
from playlake.storage.table import ParquetTable, is_from_load
from playlake.storage.workspace import (
    RollingWorkTables,
    drop_work_tables,
    materialize,
    get_shared_folder,
    staged,
)
from tests.compare import assert_rows_equal
from tests.faults import dying_in_overwrite, inject_failure, expect_injected_failure

DDL = "value string, month int"


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "table"), DDL, ["month"])


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, DDL).coalesce(1)


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(
    table, rows, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.replace(rows(("old", 1), ("old", 2)))
    table.replace(rows(("new", 2)))
    assert_rows_equal(table.read(), [("new", 2)])


def test_replace_partitions_supports_self_overwrite_and_empty_partitions(table, rows):
    table.replace(rows(("a", 1), ("b", 1), ("b", 2), ("b", 3), ("b", None)))
    partitions = [(1,), (2,), (None,), (9,)]
    table.replace_partitions(
        table.read_partitions(partitions).filter("value = 'a'"), partitions
    )
    assert_rows_equal(table.read(), [("a", 1), ("b", 3)])


def test_append_once_is_idempotent_across_retries(table, rows):
    table.append_once(rows(("first", 1)), "one")
    second_load_df = rows(("second", 1), ("second", 2))
    with expect_injected_failure():
        table.append_once(inject_failure(second_load_df, "value"), "two")
    assert_rows_equal(table.read(), [("first", 1)])

    for _ in range(2):
        table.append_once(second_load_df, "two")
    assert_rows_equal(table.read(), [("first", 1), ("second", 1), ("second", 2)])
    assert_rows_equal(table.read().filter(is_from_load("one")), [("first", 1)])


def test_retry_completes_partially_committed_load(table, rows):
    table.append_once(rows(("a", 1)), "earlier")
    table.append_once(rows(("a", 1)), "one")
    Path(table.path, "_loads/done/one").unlink()
    # Simulate output from a task that finished before the application was killed.
    orphaned_task_dir = f"{table.path}/_temporary/0/task_202011120000_0001_m_000000"
    rows(("b", 2)).write.parquet(orphaned_task_dir, partitionBy="month")

    table.append_once(rows(("a", 1), ("a", 1), ("b", 2)), "one")
    assert_rows_equal(table.read(), [("a", 1)] * 3 + [("b", 2)])


def test_append_py4j_calls_do_not_grow_with_file_count(spark, table, monkeypatch):
    client_cls = type(spark.sparkContext._gateway._gateway_client)
    calls, original_send = [], client_cls.send_command

    def send_command_spy(self, command, *args, **kwargs):
        calls.append(command.startswith("c"))
        return original_send(self, command, *args, **kwargs)

    def count_append_calls(n_files):
        load_df = spark.range(n_files).selectExpr("'a' AS value", "id AS month")
        calls.clear()
        table.append_once(load_df, f"files-{n_files}")
        return sum(calls)

    monkeypatch.setattr(client_cls, "send_command", send_command_spy)
    assert count_append_calls(1) >= count_append_calls(40)


@pytest.mark.parametrize("partition_by", [[], ["month"]])
def test_rewrite_recovers_from_failure_after_old_rows_are_deleted(
    spark, tmp_path, rows, monkeypatch, partition_by
):
    table = ParquetTable(spark, str(tmp_path / "table"), DDL, partition_by)
    table.replace(rows(("a", 1), ("b", 1), ("b", None)))
    with dying_in_overwrite(monkeypatch, "table"):
        table.rewrite(
            table.read().filter("value = 'a'"), table.partitions_of(table.read())
        )
    table.finish_rewrite()
    assert_rows_equal(table.read(), [("a", 1)])
    assert not table.is_half_rewritten()


def test_replace_discards_pending_rewrite(table, rows, monkeypatch):
    table.replace(rows(("old", 1)))
    with dying_in_overwrite(monkeypatch, "table"):
        table.rewrite(table.read(), [(1,)])
    table.replace(rows(("new", 1)))
    table.finish_rewrite()
    assert_rows_equal(table.read(), [("new", 1)])


@pytest.mark.parametrize("name", ["", "..", "a/b", "*"])
def test_append_once_rejects_path_unsafe_load_names(table, rows, name):
    with pytest.raises(ValueError):
        table.append_once(rows(("a", 1)), name)


@pytest.mark.parametrize("by", [None, "key"])
def test_keyed_table_matches_dict_semantics_across_compactions(spark, tmp_path, by):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", ["key"], by, fold_every=3
    )
    rng, states = random.Random(0), [{}]
    for version in range(8):
        changes = [
            (key, version, rng.random() < 0.3)
            for key in rng.sample([None, *range(6)], 4)
        ]
        changes_df = spark.createDataFrame(changes, "key int, value int, gone boolean")
        table.upsert(changes_df, version, deleted="gone")
        state = states[-1] | {
            key: None if deleted else value for key, value, deleted in changes
        }
        states.append({key: value for key, value in state.items() if value is not None})
        assert_rows_equal(table.read(), states[-1].items())
        assert_rows_equal(table.read(before=version), states[-2].items())
    assert table.next_version() == 8
    assert len(list(tmp_path.glob("changes/*"))) == 3


def test_next_upsert_completes_interrupted_compaction(
    spark, tmp_path, rows, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), DDL, ["month"], fold_every=1)
    for version in range(2):
        table.upsert(rows(("old", version)), version)
    with dying_in_overwrite(monkeypatch, "base"):
        table.upsert(rows(("new", 1)), 2)
    with pytest.raises(OSError, match="being rewritten"):
        table.read()
    table.upsert(rows(("new", 1)), 2)
    assert_rows_equal(table.read(), [("old", 0), ("new", 1)])


def test_rolling_work_tables_retain_only_latest_iterations(spark):
    work_tables = RollingWorkTables("a-step", keep=2)
    df = spark.range(1)
    for _ in range(4):
        df = work_tables.materialize(df.selectExpr("id + 1 AS id"))
    assert_rows_equal(df, [(4,)])
    assert len(list(Path(get_shared_folder(spark)).glob("*/a-step-*"))) == 2


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), DDL, ["month"])
    table.upsert(rows(("old", 1)), 0)
    with expect_injected_failure():
        table.upsert(inject_failure(rows(("new", 1)), "value"), 1)
    assert_rows_equal(table.read(), [("old", 1)])
    assert table.next_version() == 1


def test_cleanup_drops_only_work_tables_from_shared_folder(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unrelated_dir = shared_dir / "somebody-elses"
    unrelated_dir.mkdir()
    assert materialize(spark.range(3), "kept-for-now").count() == 3
    with pytest.raises(KeyError), staged(spark.range(3), "short-lived"):
        assert list(shared_dir.glob("*/short-lived-*"))
        raise KeyError
    assert not list(shared_dir.glob("*/short-lived-*"))
    assert list(shared_dir.glob("*/kept-for-now-*"))

    drop_work_tables(spark)
    assert not list(shared_dir.glob("*/kept-for-now-*"))
    assert unrelated_dir.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_steps_before_raising(spark, table, rows):
    with expect_injected_failure():
        run_concurrently(
            spark,
            inject_failure(spark.range(1), "id").collect,
            lambda: table.replace(rows(("a", 1)).withColumn("value", F.upper("value"))),
        )
    assert_rows_equal(table.read(), [("A", 1)])
