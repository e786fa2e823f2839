"""Test FinelyPartitionedTable, which writes, publishes, lists and reads partitions in tasks."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from playlake.storage import fine
from playlake.storage.fine import FinelyPartitionedTable
from playlake.storage.folder import Folder, mount
from playlake.storage.table import ParquetTable
from tests.compare import assert_rows_equal
from tests.datasets import get_parquet_mtimes
from tests.faults import fail, inject_failure, expect_injected_failure

DDL = "value double, year int, name string"
PARTITION_COLUMNS = ("year", "name")
NAMES = [
    None,
    "007",
    "a/b=c",
    "a%41",
    " ",
    "..",
    "_x",
    "é\U0001f3b5",
    "\t\"#'*:?\\{}[]^+",
]
ROWS = [
    (value, year, name)
    for value in (1.5, None)
    for year in (-1, None)
    for name in NAMES
]


@pytest.fixture
def table(spark, tmp_path):
    return FinelyPartitionedTable(spark, str(tmp_path / "fine"), DDL, PARTITION_COLUMNS)


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, DDL).repartition(2, "name")


def test_partition_layout_matches_native_spark_writer(spark, tmp_path, table, rows):
    native_table = ParquetTable(spark, str(tmp_path / "plain"), DDL, PARTITION_COLUMNS)
    native_table.replace(rows)
    table.replace(rows)
    actual_dirs, expected_dirs = (
        sorted(Path(f).parent for f in get_parquet_mtimes(t.path))
        for t in (table, native_table)
    )
    assert actual_dirs == expected_dirs
    assert_rows_equal(
        ParquetTable(spark, table.path, DDL, PARTITION_COLUMNS).read(), ROWS
    )
    assert_rows_equal(
        FinelyPartitionedTable(spark, native_table.path, DDL, PARTITION_COLUMNS).read(),
        ROWS,
    )


@pytest.mark.parametrize("mounted", [True, False])
def test_interrupted_load_recovers_under_another_uri_scheme(
    spark, tmp_path, rows, monkeypatch, mounted
):
    if not mounted:
        monkeypatch.setattr(Folder, "mounted_path", lambda _: None)
    root = mount(spark, lake=str(tmp_path))
    table = FinelyPartitionedTable(spark, f"{root}/lake/fine", DDL, PARTITION_COLUMNS)
    table.replace(rows)
    table.append_once(rows.filter("value > 0"), "more")
    (tmp_path / "fine/_loads/done/more").unlink()
    table.append_once(rows, "more")
    assert_rows_equal(table.read(), ROWS * 2)


def test_multi_batch_partition_is_written_as_one_file(spark, table):
    table.replace(
        spark.range(0, 25_000, 1, 1).selectExpr("id value", "1 year", "'a' name")
    )
    counts_df = table.read_with_origin().agg(
        F.count_distinct("value"), F.count_if("opens_file")
    )
    assert_rows_equal(counts_df, [(25_000, 1)])


def test_failed_write_publishes_nothing(table, rows):
    with expect_injected_failure():
        table.replace(rows.union(inject_failure(rows, "value")))
    assert table.read().isEmpty()
    assert not table.folder.has("_SUCCESS")


def test_files_from_failed_task_attempt_are_not_published(table, rows, monkeypatch):
    original_runs = fine._runs

    def fail_first_attempt(*args):
        yield from original_runs(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failure made up for the test")

    monkeypatch.setattr(fine, "_runs", fail_first_attempt)
    table.replace(rows)
    assert_rows_equal(table.read(), ROWS)
    assert len(get_parquet_mtimes(table.path)) == 2 * len(NAMES)


def test_corrupt_file_fails_checksum_verification(spark, table):
    table.replace(spark.createDataFrame([(1.5, 1, "a")], DDL))
    (file,) = Path(table.path).rglob("*.parquet")
    # Simulate corruption by flipping one bit of the stored 1.5.
    file.write_bytes(file.read_bytes().replace(b"\xf8\x3f", b"\xf9\x3f", 1))
    with pytest.raises(Exception, match="checksum"):
        table.read().collect()


def test_catalog_rows_are_counted_without_decoding(spark, lake, monkeypatch):
    def count_songs():
        return lake.row_counts().filter("table_name = 'songs_dim'").first().n_rows

    monkeypatch.setattr(fine, "_read_files", fail)
    song_rows = [(None, None, name, year, value) for value, year, name in ROWS]
    songs_df = spark.createDataFrame(song_rows, lake.songs_dim.schema)
    assert count_songs() == 0
    lake.songs_dim.replace(songs_df.limit(0))
    assert count_songs() == 0
    lake.songs_dim.replace(songs_df)
    lake.songs_dim.append_once(songs_df, "more")
    assert count_songs() == 2 * len(ROWS)


def test_only_large_files_use_dictionary_encoding_and_statistics(
    spark, table, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    name_expr = "if(id < 60, 'few', 'many') name"
    table.replace(spark.range(0, 500, 1, 1).selectExpr("id value", "1 year", name_expr))
    flags_by_partition = {}
    for file in Path(table.path).rglob("*.parquet"):
        column = pq.read_metadata(file).row_group(0).column(0)
        flags_by_partition[file.parent.name] = (
            column.has_dictionary_page,
            column.is_stats_set,
        )
    assert flags_by_partition == {"name=few": (False, False), "name=many": (True, True)}
    native_read_df = (
        ParquetTable(spark, table.path, DDL, PARTITION_COLUMNS)
        .read()
        .filter("value IN (59, 60)")
    )
    assert_rows_equal(native_read_df, [(59.0, 1, "few"), (60.0, 1, "many")])


def test_files_with_same_schema_are_cast_to_target_schema_together(
    tmp_path, monkeypatch
):
    contents = [{"value": [n + 0.5]} for n in range(20)] + [
        {"value": [7]},
        {"unknown": ["x"]},
    ]
    file_names = [f"{index}.parquet" for index in range(len(contents))]
    for name, columns in zip(file_names, contents):
        pq.write_table(pa.table(columns), tmp_path / name)
    row_counts, original_concat = [], pa.concat_tables

    def concat_spy(tables, **options):
        row_counts.extend(table.num_rows for table in tables if table.num_rows)
        return original_concat(tables, **options)

    monkeypatch.setattr(pa, "concat_tables", concat_spy)
    schema = pa.schema(
        {"value": pa.float64(), "file_name": pa.string(), "opens_file": pa.bool_()}
    )
    (batch,) = fine._read_files(
        str(tmp_path), schema, [], [pa.record_batch({"path": file_names})]
    )
    assert row_counts == [20, 1, 1]
    assert batch["value"].to_pylist() == [*(n + 0.5 for n in range(20)), 7.0, None]
    assert batch["file_name"].to_pylist() == file_names
