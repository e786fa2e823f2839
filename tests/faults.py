"""Fault injection helpers that simulate mid-job failures."""

import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.storage.table import ParquetTable

_FAILURE_MESSAGE = "failure made up for the test"


def inject_failure(df: DataFrame, column: str) -> DataFrame:
    """Wrap `column` so that a task fails when it evaluates a non-null value."""
    failing_col = F.when(
        F.isnotnull(column), F.raise_error(_FAILURE_MESSAGE)
    ).otherwise(F.col(column))
    return df.withColumn(column, failing_col)


def inject_transient_failure(df: DataFrame, column: str) -> DataFrame:
    """Wrap the string `column` so that every task evaluating it fails on its first attempt."""

    @F.udf("string")
    def fail_first_attempt(value):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError(_FAILURE_MESSAGE)
        return value

    return df.withColumn(column, fail_first_attempt(column))


def fail(*_: object) -> None:
    """Raise the injected error. Use as a stub for a step that should fail."""
    raise OSError(_FAILURE_MESSAGE)


def expect_injected_failure():
    """Return a context manager that asserts an injected failure is raised."""
    return pytest.raises(Exception, match=_FAILURE_MESSAGE)


@contextmanager
def dying_in_overwrite(monkeypatch: pytest.MonkeyPatch, name: str) -> Iterator[None]:
    """Inject and expect a failure after an overwrite of table `name` deletes the old files."""
    original_overwrite = ParquetTable._overwrite

    def failing_overwrite(table: ParquetTable, df: DataFrame, mode: str) -> None:
        if table.name != name:
            return original_overwrite(table, df, mode)
        for partition in table.partitions_of(df):
            shutil.rmtree(f"{table.path}/{table._folder_name(partition)}")
        fail()

    with monkeypatch.context() as patch, expect_injected_failure():
        patch.setattr(ParquetTable, "_overwrite", failing_overwrite)
        yield


@contextmanager
def dying_in_append(monkeypatch: pytest.MonkeyPatch, name: str) -> Iterator[None]:
    """Inject and expect a failure after an append to table `name` publishes only one row."""
    original_append = ParquetTable.append_once

    def failing_append(
        table: ParquetTable, df: DataFrame, load_id: str, *layout_args
    ) -> None:
        if table.name != name:
            return original_append(table, df, load_id, *layout_args)
        original_append(table, df.limit(1), load_id, *layout_args)
        Path(table.path, "_loads/done", load_id).unlink()
        fail()

    with monkeypatch.context() as patch, expect_injected_failure():
        patch.setattr(ParquetTable, "append_once", failing_append)
        yield
