"""A merge-on-read table with one row per key that supports upserts and deletes.

An upsert writes only the changed rows, as a delta in the next of a fixed set of rotating folders.
Before a folder is reused, the deltas are compacted into the affected partitions of the base table.
This keeps read and write costs from growing with table history, and old versions do not accumulate.
"""

import posixpath
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlake.functions.columns import all_of
from playlake.storage.folder import Folder
from playlake.storage.table import ParquetTable, create_empty_df, cast_to_schema

_VERSION_PREFIX = "_VERSION_"
_COMPACTED_PREFIX = "_FOLDED_"


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table with null-safe keys. `partition_key` must be an integer key column.

    Version numbers are consecutive, and the write of the latest version may be retried.
    """

    spark: SparkSession
    path: str
    ddl: str
    keys: Sequence[str]
    partition_key: str | None = None
    fold_every: int = 20

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def next_version(self) -> int:
        compacted = self._marked("changes/*/", _COMPACTED_PREFIX)
        return (
            max([-1, *self._first_version(), *compacted, *self._changed_versions()]) + 1
        )

    def read(
        self,
        before: int | None = None,
        partitions: Collection[int | None] | None = None,
    ) -> DataFrame:
        """Return the current rows, optionally filtered to the given `partition_key` values.

        A writer passes its version as `before` to exclude earlier attempts at that version.
        """
        if before is not None:
            self._get_ready(before)
        elif self._base.is_half_rewritten():
            raise OSError(
                f"{self.path} is being rewritten, or must be written again first"
            )
        if not self._first_version(before):
            return create_empty_df(self.spark, self.schema)
        if partitions is None:
            df, predicate = self._base.read(), F.lit(True)
        else:
            df = self._base.read_partitions((value,) for value in partitions)
            is_listed = F.col(self.partition_key).isin(
                [p for p in partitions if p is not None]
            )
            predicate = is_listed | (
                F.isnull(self.partition_key) & F.lit(None in partitions)
            )
        versions = self._changed_versions(before)
        return (
            self._apply(self._changes(versions).filter(predicate), df)
            if versions
            else df
        )

    def upsert(self, df: DataFrame, version: int, deleted: str | None = None) -> None:
        """Upsert `df` (one row per key) as `version`. `deleted` names the delete flag column."""
        self._get_ready(version)
        is_deleted = F.col(deleted) if deleted else F.lit(False)
        if not self._first_version(version):
            self._base.replace(self._laid_out(df.filter(~is_deleted)))
            self._folder.mark(f"{_VERSION_PREFIX}{version}")
            return
        delta = self._slot(version)
        delta.replace(
            df.withColumns({"_deleted": is_deleted, "_version": F.lit(version)})
        )
        delta.folder.mark(f"{_VERSION_PREFIX}{version}")

    def _get_ready(self, version: int) -> None:
        """Finish any pending rewrite and compact if due, before the writer reads any files."""
        self._base.finish_rewrite()
        if len(uncompacted := self._changed_versions(version)) >= self.fold_every:
            self._fold(uncompacted)

    def _fold(self, versions: Sequence[int]) -> None:
        """Compact the given versions into the base table.

        Versions are marked as compacted oldest first, because reapplying later changes is safe.
        """
        changes_df = self._changes(versions)
        affected = self._base.partitions_of(changes_df)
        base_df = (
            self._base.read_partitions(affected)
            if self.partition_key
            else self._base.read()
        )
        self._base.rewrite(self._laid_out(self._apply(changes_df, base_df)), affected)
        for version in versions:
            self._slot(version).folder.change_mark(
                f"{_VERSION_PREFIX}{version}", f"{_COMPACTED_PREFIX}{version}"
            )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.select(*cast_to_schema(self.schema)).hint(
            "rebalance", *self._base.partition_by
        )

    def _apply(self, changes_df: DataFrame, base_df: DataFrame) -> DataFrame:
        same_key = all_of(
            F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in self.keys
        )
        unchanged_df = base_df.alias("old").join(
            changes_df.alias("new"), same_key, "left_anti"
        )
        return unchanged_df.unionByName(
            changes_df.filter(~F.col("_deleted")).drop("_deleted")
        )

    def _changes(self, versions: Sequence[int]) -> DataFrame:
        """Return the latest change for each key across the given versions."""
        deltas = list(map(self._slot, versions))
        changes_df = self.spark.read.schema(deltas[0].schema).parquet(
            *(d.path for d in deltas)
        )
        value_columns = [name for name in self.schema.names if name not in self.keys]
        latest = F.max_by(F.struct(*value_columns, "_deleted"), "_version").alias(
            "latest"
        )
        return changes_df.groupBy(*self.keys).agg(latest).select(*self.keys, "latest.*")

    def _first_version(self, before: int | None = None) -> list[int]:
        """Return the version that created the base table, if any, as a list."""
        return self._marked("", _VERSION_PREFIX, before)

    def _changed_versions(self, before: int | None = None) -> list[int]:
        """Return the committed versions not yet compacted into the base table, oldest first."""
        return self._marked("changes/*/", _VERSION_PREFIX, before)

    def _marked(
        self, folder_glob: str, prefix: str, before: int | None = None
    ) -> list[int]:
        names = self._folder.matching(f"{folder_glob}{prefix}*")
        versions = (int(name.removeprefix(prefix)) for name in names)
        return sorted(
            version for version in versions if before is None or version < before
        )

    def _slot(self, version: int) -> ParquetTable:
        path = posixpath.join(self.path, "changes", str(version % self.fold_every))
        return ParquetTable(
            self.spark, path, f"{self.ddl}, _deleted boolean, _version bigint"
        )

    @cached_property
    def _base(self) -> ParquetTable:
        partition_by = [self.partition_key] if self.partition_key else []
        return ParquetTable(
            self.spark, posixpath.join(self.path, "base"), self.ddl, partition_by
        )

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)
