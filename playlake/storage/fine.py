"""A Parquet table with too many partitions to commit or list on the driver.

Spark's built-in writer commits partition directories in a single thread, and its reader keeps an
entry for every file in driver memory. On a mounted file system, Hadoop may also spawn a process per
file and directory. This module writes, commits, lists and reads partitions in executor tasks, using
Arrow for file I/O. The layout matches Spark's, so each can read the other's output.
"""

import os
import re
import shutil
import sys
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice
from operator import attrgetter, itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlake.functions.columns import total
from playlake.storage.table import (
    NULL_PARTITION,
    ParquetTable,
    create_empty_df,
    cast_to_schema,
)
from playlake.storage.workspace import materialize

# Pickle this module's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_FILE_OPTIONS = {
    "compression": "snappy",
    "store_schema": False,
    "write_page_checksum": True,
}
# For very small files, the overhead of dictionary encoding and statistics outweighs the benefit.
_TINY_FILE_OPTIONS = _FILE_OPTIONS | {
    "use_dictionary": False,
    "write_statistics": False,
}
_TINY_FILE_ROWS = 64
_BATCH_ROWS = 4096


class FinelyPartitionedTable(ParquetTable):
    """A table partitioned by a string or integer column whose cardinality grows with the data.

    Falls back to `ParquetTable` reads and writes on file systems only accessible through Hadoop.
    """

    def read(self) -> DataFrame:
        return self.read_with_origin().select(*self.schema.names)

    def read_with_origin(self) -> DataFrame:
        root = self.folder.mounted_path()
        if root is None:
            return super().read_with_origin()
        schema = StructType.fromDDL(f"{self.ddl}, file_name string, opens_file boolean")
        read = partial(_read_files, root, to_arrow_schema(schema), self.partition_by)
        return self.spark.createDataFrame(self._files(root), "string").mapInArrow(
            read, schema
        )

    def row_count(self) -> DataFrame:
        root = self.folder.mounted_path()
        if root is None:
            return super().row_count()
        partial_counts = self._files(root).mapPartitions(partial(_count_rows, root))
        return self.spark.createDataFrame(partial_counts, "bigint").agg(
            total("value").alias("n_rows")
        )

    def _files(self, root: str) -> RDD[str]:
        """List data files under `root` in parallel and distribute the paths evenly across tasks."""
        parallelism = self.spark.sparkContext.defaultParallelism
        top_prefix, *nested_prefixes = (f"{name}=" for name in self.partition_by)
        partition_dirs = _list_entries(root, top_prefix, "")
        # An RDD has no size statistics, so the planner cannot mistake listing size for data size.
        paths = self.spark.sparkContext.parallelize(
            partition_dirs, min(len(partition_dirs), parallelism) or 1
        )
        for prefix in (*nested_prefixes, ""):
            child_paths = paths.flatMap(partial(_list_entries, root, prefix))
            paths = (
                child_paths.map(lambda path: (path, None))
                .partitionBy(parallelism)
                .keys()
            )
        return paths

    def _rows_in_files(self, prefix: str) -> DataFrame:
        # Materialize now: partitions are listed lazily and may gain more matching files later.
        return materialize(super()._rows_in_files(prefix), "appended")

    def _append(self, df: DataFrame, prefix: str) -> None:
        if root := self.folder.mounted_path():
            self._add_files(df, root, prefix)
        else:
            super()._append(df, prefix)

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        self.folder.create()
        root = self.folder.mounted_path()
        if root is None or mode != "static":
            super()._overwrite(df, mode)
            return
        empty_writer = self._writer(create_empty_df(self.spark, df.schema))
        empty_writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        empty_writer.option("partitionOverwriteMode", mode).parquet(
            self.path, mode="overwrite"
        )
        self._add_files(df, root, "part")
        self.folder.mark("_SUCCESS")

    def _add_files(self, df: DataFrame, root: str, prefix: str) -> None:
        """Stage each task attempt in a hidden directory, then commit the successful attempts."""
        sorted_df = df.select(*cast_to_schema(self.schema)).sortWithinPartitions(
            *self.partition_by
        )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="_new-", dir=root, ignore_cleanup_errors=True
        )
        with temp_dir as staging:
            shutil.copymode(root, staging)
            write = partial(_write_partition_files, staging, prefix, self.partition_by)
            attempt_dirs = [
                row.path for row in sorted_df.mapInArrow(write, "path string").collect()
            ]
            attempt_dirs_rdd = self.spark.sparkContext.parallelize(
                attempt_dirs, len(attempt_dirs) or 1
            )
            attempt_dirs_rdd.foreach(partial(_publish, root))


def _write_partition_files(
    staging: str,
    prefix: str,
    partition_by: Sequence[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write sorted rows to a new attempt directory, one file per partition.

    Yield the directory's path if any rows were written.
    """
    attempt_id = uuid.uuid4().hex
    attempt_dir = os.path.join(staging, attempt_id)
    for index, (partition_dir, runs) in enumerate(
        groupby(_runs(batches, partition_by), itemgetter(0))
    ):
        os.makedirs(os.path.join(attempt_dir, partition_dir), exist_ok=True)
        path = os.path.join(
            attempt_dir,
            partition_dir,
            f"{prefix}-{index:05}-{attempt_id}.snappy.parquet",
        )
        partition_batches = map(itemgetter(1), runs)
        # Peek at two slices, since the first may be small only because it ends at a batch boundary.
        head = list(islice(partition_batches, 2))
        options = (
            _TINY_FILE_OPTIONS
            if sum(map(len, head)) <= _TINY_FILE_ROWS
            else _FILE_OPTIONS
        )
        with (
            pa.output_stream(path, compression=None, buffer_size=1 << 16) as file,
            pq.ParquetWriter(file, head[0].schema, **options) as writer,
        ):
            for batch in chain(head, partition_batches):
                writer.write_batch(batch)
    if os.path.isdir(attempt_dir):
        yield pa.record_batch({"path": [attempt_dir]})


def _runs(
    batches: Iterable[pa.RecordBatch], partition_by: Sequence[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield a (partition path, batch slice) pair for each run of rows in the same partition.

    Partition columns are dropped because their values are encoded in the path.
    """
    for batch in batches:
        data = batch.drop_columns(list(partition_by))
        start = 0
        for values, run in groupby(
            zip(*(batch[name].to_pylist() for name in partition_by))
        ):
            length = sum(1 for _ in run)
            yield "/".join(
                map(_format_partition_name, partition_by, values)
            ), data.slice(start, length)
            start += length


def _format_partition_name(column: str, value: str | int | None) -> str:
    escaped = (
        ""
        if value is None
        else _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", str(value))
    )
    return f"{column}={escaped or NULL_PARTITION}"


def _parse_partition_value(name: str) -> str | None:
    escaped = name.partition("=")[2]
    return None if escaped == NULL_PARTITION else unquote(escaped, "latin-1")


def _publish(target: str, source: str) -> None:
    """Rename each entry of `source` into `target`, recursively merging existing directories."""
    for name in os.listdir(source):
        source_path = os.path.join(source, name)
        target_path = os.path.join(target, name)
        try:
            os.rename(source_path, target_path)
        except OSError:
            if not os.path.isdir(target_path):
                raise
            _publish(target_path, source_path)


def _list_entries(root: str, prefix: str, folder: str) -> list[str]:
    """List entries of `folder` whose names start with `prefix`, as paths relative to `root`.

    Hidden entries and marker files are skipped.
    """
    names = (
        name for name in os.listdir(os.path.join(root, folder)) if name[0] not in "_."
    )
    return [os.path.join(folder, name) for name in names if name.startswith(prefix)]


def _count_rows(root: str, paths: Iterable[str]) -> Iterator[int]:
    """Yield the total row count of the given files, read from their Parquet footers."""
    n_rows = 0
    for path in paths:
        with pa.OSFile(os.path.join(root, path)) as file:
            n_rows += pq.ParquetFile(file).metadata.num_rows
    yield n_rows


def _read_files(
    root: str,
    schema: pa.Schema,
    partition_by: Sequence[str],
    listing: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Read the listed files, coalescing rows from small files into larger batches."""
    batches, batch_metadata, n_rows = [], [], 0
    for path in (path for paths in listing for path in paths[0].to_pylist()):
        *partition_dirs, name = path.split("/")
        file_metadata = dict(
            zip(partition_by, map(_parse_partition_value, partition_dirs), strict=True),
            file_name=name,
        )
        with pa.OSFile(os.path.join(root, path)) as file:
            parquet_file = pq.ParquetFile(file, page_checksum_verification=True)
            for index, batch in enumerate(
                parquet_file.iter_batches(_BATCH_ROWS, use_threads=False)
            ):
                batches.append(batch)
                batch_metadata.append(file_metadata | {"opens_file": index == 0})
                n_rows += batch.num_rows
                if n_rows >= _BATCH_ROWS:
                    yield from _concat_with_partition_values(
                        batches, batch_metadata, schema
                    )
                    batches, batch_metadata, n_rows = [], [], 0
    if batches:
        yield from _concat_with_partition_values(batches, batch_metadata, schema)


def _concat_with_partition_values(
    batches: list[pa.RecordBatch], batch_metadata: list[dict], schema: pa.Schema
) -> list[pa.RecordBatch]:
    """Concatenate batches, add their partition values and file metadata, and cast to `schema`."""
    batch_indices = np.repeat(
        np.arange(len(batches)), [batch.num_rows for batch in batches]
    )
    metadata = pa.Table.from_pylist(batch_metadata).take(batch_indices)
    empty_table = schema.empty_table().drop_columns(metadata.column_names)
    # Most files share a schema, so group consecutive matching batches and promote each group once.
    tables = (
        pa.Table.from_batches(run) for _, run in groupby(batches, attrgetter("schema"))
    )
    data = pa.concat_tables([empty_table, *tables], promote_options="permissive")
    columns = {
        c: (metadata if c in metadata.column_names else data)[c] for c in schema.names
    }
    columns["opens_file"] = pc.and_(
        metadata["opens_file"], np.diff(batch_indices, prepend=-1) > 0
    )
    return pa.table(columns).combine_chunks().cast(schema).to_batches()
