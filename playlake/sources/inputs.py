"""Standard input datasets under one data directory, in the layout the named queries expect."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from playlake.operators.stack import union_all
from playlake.sources.arrivals import read_parquet_stream
from playlake.sources.delivery import PackedDelivery
from playlake.sources.schemas import (
    ACCOUNTS_DDL,
    ARCHIVED_LOG_DDL,
    REJECTED_DDL,
    SONG_DDL,
)
from playlake.storage.table import ParquetTable


@dataclass(frozen=True)
class Inputs:
    """Access to the typed archive, legacy warehouse users and a packed delivery of newer JSON.

    Each archive table consists of an immutable base file or directory and a sibling directory for
    incremental deliveries. If `additions_dir` is set, new deliveries are written there instead, so
    `data_dir` can be read-only.
    """

    spark: SparkSession
    data_dir: str
    additions_dir: str | None = None

    @property
    def added_songs(self) -> ParquetTable:
        return self._parts("song_records", SONG_DDL)[-1]

    @property
    def added_events(self) -> ParquetTable:
        return self._parts("log_events", ARCHIVED_LOG_DDL)[-1]

    @property
    def added_rejects(self) -> ParquetTable:
        return self._parts("rejected_lines", REJECTED_DDL)[-1]

    def song_records(self, file_filter: Column | None = None) -> DataFrame:
        """Read archived song records, optionally only from files matching `file_filter`."""
        return self._read("song_records", SONG_DDL, file_filter)

    def log_events(self, file_filter: Column | None = None) -> DataFrame:
        return self._read("log_events", ARCHIVED_LOG_DDL, file_filter)

    def rejected_lines(self, file_filter: Column | None = None) -> DataFrame:
        return self._read("rejected_lines", REJECTED_DDL, file_filter)

    def log_event_stream(self) -> DataFrame:
        return read_parquet_stream(self.spark, self._path("log_events{,_added}"))

    def warehouse_users(self) -> DataFrame:
        return ParquetTable(
            self.spark, self._path("warehouse_users"), ACCOUNTS_DDL
        ).read()

    def song_delivery(self) -> PackedDelivery:
        return PackedDelivery(self.spark, self._path("song_files"), "body")

    def log_delivery(self) -> PackedDelivery:
        return PackedDelivery(self.spark, self._path("log_lines"), "line")

    def _read(self, name: str, ddl: str, file_filter: Column | None) -> DataFrame:
        parts = self._parts(name, ddl)
        # If no part exists, read the base table anyway so the error names the missing path.
        dfs = [part.read() for part in parts if part.folder.exists()] or [
            parts[0].read()
        ]
        return union_all(
            dfs if file_filter is None else (df.filter(file_filter) for df in dfs)
        )

    def _parts(self, name: str, ddl: str) -> list[ParquetTable]:
        roots = dict.fromkeys([self.data_dir, self.additions_dir or self.data_dir])
        incremental_paths = (
            posixpath.join(root, f"{name}_added.parquet") for root in roots
        )
        return [
            ParquetTable(self.spark, path, ddl)
            for path in (self._path(name), *incremental_paths)
        ]

    def _path(self, table: str) -> str:
        return posixpath.join(self.data_dir, f"{table}.parquet")
