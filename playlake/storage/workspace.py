"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table cuts the lineage, outlives lost executors and tells the planner its true size.
Each run keeps its tables in a new subfolder, and removes nothing outside it.
"""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from playlake.storage.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_RUN_ID = f"playlake-{uuid.uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Local mode defaults to a temporary directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is created on first use and deleted when Python exits."""
    return tempfile.TemporaryDirectory(prefix="playlake-", ignore_cleanup_errors=True)


class _WorkFolder(Folder):
    """This run's subfolder or, given a label, a new folder inside it."""

    def __init__(self, spark: SparkSession, label: str | None = None) -> None:
        subpath = [f"{label}-{uuid.uuid4().hex}"] if label else []
        super().__init__(
            spark, posixpath.join(get_shared_folder(spark), _RUN_ID, *subpath)
        )

    def remove(self) -> None:
        self._fs.delete(self._handle, True)


def new_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return _WorkFolder(spark, label).path


def drop_work_tables(spark: SparkSession) -> None:
    """Delete this run's work tables. DataFrames that still read from them become unusable."""
    _WorkFolder(spark).remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a work table and read it back. Valid until `drop_work_tables` is called."""
    return _write_and_read(rows, new_work_path(rows.sparkSession, label))


class RollingWorkTables:
    """Work tables for an iterative job. Only the latest `keep` tables are retained."""

    def __init__(self, label: str, keep: int = 1) -> None:
        self._label, self._keep = label, keep
        self._folders: list[_WorkFolder] = []

    def materialize(self, rows: DataFrame) -> DataFrame:
        self._folders.append(_WorkFolder(rows.sparkSession, self._label))
        materialized_df = _write_and_read(rows, self._folders[-1].path)
        if len(self._folders) > self._keep:
            self._folders.pop(0).remove()
        return materialized_df


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize `rows` in a work table that is deleted when the `with` block exits."""
    folder = _WorkFolder(rows.sparkSession, label)
    try:
        yield _write_and_read(rows, folder.path)
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost cache blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    with _enable_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup, unless the session already configures it.

    Shuffle files are not read once a table is written, so they need not wait for garbage collection.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
