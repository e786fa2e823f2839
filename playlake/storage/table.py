"""A Parquet table with a declared schema that supports overwrites and idempotent appends."""

import hashlib
import posixpath
import re
import secrets
from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlake.session import preferring
from playlake.storage.folder import Folder

# The values of a table's integer partition columns, such as (2020, 11).
Partition = Sequence[int | None]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STARTED_LOADS_DIR = "_loads/begun"
_COMPLETED_LOADS_DIR = "_loads/done"
_PENDING = "_PENDING"
_SETTLED = "_SETTLED"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


def cast_to_schema(schema: StructType) -> list[Column]:
    return [F.col(field.name).cast(field.dataType) for field in schema]


def validate_file_name(name: str) -> str:
    """Validate that a caller-supplied build or load ID is safe to use as a file name."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
        raise ValueError(f"{name!r} may hold only letters, digits, '_', '.' and '-'")
    return name


def is_from_load(load_id: str) -> Column:
    """Return a file-level predicate matching the rows that `append_once` wrote for `load_id`."""
    return F.col("_metadata.file_name").startswith(_file_prefix(load_id))


def _use_concurrent_writers(df: DataFrame) -> AbstractContextManager:
    """Enable concurrent file writers so that tasks need not buffer and sort rows by partition."""
    return preferring(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "8")


def _file_prefix(load_id: str) -> str:
    return f"part-{hashlib.sha256(load_id.encode()).hexdigest()[:16]}"


@dataclass(frozen=True)
class ParquetTable:
    """A folder of Parquet files that supports one writer at a time.

    Reads use the declared schema, so partition values keep their type: the artist ID `007` is not
    inferred as the integer 7. Callers control how rows are distributed across tasks and files.
    """

    spark: SparkSession
    path: str
    ddl: str
    partition_by: Sequence[str] = ()

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def read(self) -> DataFrame:
        return self._scan().select(*self.schema.names)

    def read_with_origin(self) -> DataFrame:
        """Read the table with `file_name` and an `opens_file` flag for each file's first row."""
        is_first_row = (F.col("_metadata.row_index") == 0).alias("opens_file")
        return self._scan().select(
            *self.schema.names, "_metadata.file_name", is_first_row
        )

    def read_or_empty(self) -> DataFrame:
        return (
            self.read()
            if self.folder.exists()
            else create_empty_df(self.spark, self.schema)
        )

    def row_count(self) -> DataFrame:
        """Return a single row with the row count as `n_rows`, 0 if the table does not exist."""
        return self.read_or_empty().agg(F.count("*").alias("n_rows"))

    def read_partitions(
        self, partitions: Iterable[Partition], file_filter: Column | bool = True
    ) -> DataFrame:
        """Read the files matching `file_filter` in these partitions, without listing any others."""
        names = [
            name for name in map(self._folder_name, partitions) if self.folder.has(name)
        ]
        if not names:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        paths = (posixpath.join(self.path, name) for name in names)
        return (
            reader.parquet(*paths).filter(F.lit(file_filter)).select(*self.schema.names)
        )

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partitions of `df`. Intended for low-cardinality date partitions."""
        return [
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        ]

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table, including partitions that have no rows in `df`."""
        if self.is_half_rewritten():
            self._spare.folder.change_mark(_PENDING, _SETTLED)
        self._overwrite(df, "static")

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[Partition]
    ) -> None:
        """Overwrite the given partitions with `df`, which may be derived from them.

        Dynamic partition overwrite commits after all files are written, and replaces only the
        partitions that have new rows. Any given partition that it skips is truncated afterwards.
        """
        folders = [
            self.folder.child(self._folder_name(partition)) for partition in partitions
        ]
        stale_marker = f"_OUTDATED_{secrets.token_hex(8)}"
        for folder in filter(Folder.exists, folders):
            folder.mark(stale_marker)
        self._overwrite(df, "dynamic")
        for folder in folders:
            if folder.has(stale_marker):
                self._write_nothing(folder)

    def rewrite(self, df: DataFrame, partitions: Iterable[Partition] = ()) -> None:
        """Overwrite the given partitions, or an unpartitioned table, through a staging table.

        Use for data that has no other copy. After a crash, `finish_rewrite` recovers it from staging.
        """
        self._spare.replace(df)
        for partition in filter(None, partitions):
            self._spare.folder.mark(f"_partitions/{','.join(map(str, partition))}")
        self._spare.folder.mark(_PENDING)
        self.finish_rewrite()
        self._write_nothing(self._spare.folder)

    def is_half_rewritten(self) -> bool:
        return self._spare.folder.has(_PENDING)

    def finish_rewrite(self) -> None:
        """Commit the staged rows of a pending `rewrite`, if there is one.

        Staged data from an interrupted run is retained until the next rewrite overwrites it.
        """
        if not self.is_half_rewritten():
            return
        if self.partition_by:
            specs = (
                name.split(",")
                for name in self._spare.folder.child("_partitions").names()
            )
            partitions = [
                [None if v == "None" else int(v) for v in spec] for spec in specs
            ]
            self.replace_partitions(self._spare.read(), partitions)
        else:
            self._overwrite(self._spare.read(), "static")
        self._spare.folder.change_mark(_PENDING, _SETTLED)

    def append_once(
        self,
        df: DataFrame,
        load_id: str,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append `df` idempotently, using `load_id` as the idempotency key.

        Files are written to their final location with a per-load prefix, and a marker commits the
        load. A retry after a crash appends only the missing rows. `transform` is applied just before
        writing, and may add columns that differ between attempts, such as surrogate keys.
        """
        if self.has_load(load_id):
            return
        if not self.folder.mark(f"{_STARTED_LOADS_DIR}/{load_id}"):
            df = df.select(*(name for name in self.schema.names if name in df.columns))
            df = df.exceptAll(
                self._rows_in_files(_file_prefix(load_id)).select(*df.columns)
            )
        self._append(transform(df) if transform else df, _file_prefix(load_id))
        self.folder.mark(f"{_COMPLETED_LOADS_DIR}/{load_id}")

    def has_load(self, load_id: str) -> bool:
        return self.folder.has(f"{_COMPLETED_LOADS_DIR}/{validate_file_name(load_id)}")

    def loads(self) -> list[str]:
        """Return the IDs of the loads started since the table was last replaced."""
        return self.folder.child(_STARTED_LOADS_DIR).names()

    def reserve_write_no(self, at_least: int) -> int:
        """Reserve a write number that has not been used since the table was last replaced."""
        while not self.folder.mark(f"_writes/{at_least}"):
            at_least += 1
        return at_least

    @cached_property
    def _spare(self) -> "ParquetTable":
        path = posixpath.join(posixpath.dirname(self.path), f"_spare_{self.name}")
        return ParquetTable(self.spark, path, self.ddl, self.partition_by)

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def _rows_in_files(self, prefix: str) -> DataFrame:
        return self.read_with_origin().filter(F.col("file_name").startswith(prefix))

    def _append(self, df: DataFrame, prefix: str) -> None:
        options = {
            "mapreduce.output.basename": prefix,
            # A fresh ID stops the committer from publishing task output left by a killed attempt.
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
        }
        with _use_concurrent_writers(df):
            self._writer(df).options(**options).parquet(self.path, mode="append")

    def _write_nothing(self, folder: Folder) -> None:
        empty_df = create_empty_df(self.spark, self.schema).drop(*self.partition_by)
        empty_df.write.mode("overwrite").parquet(folder.path)

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", mode)
        with _use_concurrent_writers(df):
            writer.parquet(self.path, mode="overwrite")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.select(*cast_to_schema(self.schema)).write.partitionBy(
            *self.partition_by
        )

    def _folder_name(self, partition: Partition) -> str:
        values = (
            NULL_PARTITION if value is None else int(value) for value in partition
        )
        return "/".join(
            f"{c}={v}" for c, v in zip(self.partition_by, values, strict=True)
        )
