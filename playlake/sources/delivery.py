"""Readers for raw JSON delivered as a directory tree or packed into a Parquet table.

Both return one row per line with the file's relative `path` and the raw `text`, so jobs can use
them interchangeably.
"""

import posixpath
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.text import matches_glob
from playlake.operators.windows import PrecedingSum, apply_blocked_window
from playlake.sources.arrivals import create_file_stream_reader, read_parquet_stream
from playlake.storage.folder import Folder


class Delivery(Protocol):
    def read(self, *patterns: str) -> DataFrame:
        """Read lines from files matching any of the glob patterns."""

    def all_lines(self, dataset_dir: str) -> DataFrame:
        """Read all lines of a dataset, each with its 1-based `line_no` within the file."""

    def all_files(self, dataset_dir: str) -> DataFrame:
        """Return one row per dataset file with its full text, including empty files."""

    def stream(self, pattern: str) -> DataFrame:
        """Stream lines from files matching the glob pattern as they arrive."""


@dataclass(frozen=True)
class FolderDelivery:
    """JSON Lines files under `root`, on any file system that Spark can read."""

    spark: SparkSession
    root: str

    def read(self, *patterns: str) -> DataFrame:
        # Spark expands a glob one directory and one file at a time. A recursive listing runs in
        # parallel, and the path filter prunes files before any are opened.
        base_dir = posixpath.commonpath(
            [posixpath.dirname(p.split("*")[0]) for p in patterns]
        )
        lines = self._with_paths(self._scan(base_dir)).filter(
            matches_glob("path", *patterns)
        )
        if lines.isEmpty():
            raise FileNotFoundError(
                f"no data in {self.root} matches {' or '.join(patterns)}"
            )
        return lines

    def all_lines(self, dataset_dir: str) -> DataFrame:
        # A large file is split into blocks, whose lines are numbered by different tasks.
        block_start = F.col("_metadata.file_block_start").alias("block")
        lines = self._with_paths(self._scan(dataset_dir), block_start)
        lines_with_id = lines.withColumn("place", F.monotonically_increasing_id())
        numbered_lines = apply_blocked_window(
            lines_with_id,
            ["path"],
            ["block", "place"],
            F.col("block"),
            n_before=PrecedingSum(F.lit(1)),
        )
        return numbered_lines.select(
            "path", (F.col("n_before") + 1).alias("line_no"), "text"
        )

    def all_files(self, dataset_dir: str) -> DataFrame:
        # Spark lists empty files but returns no rows for them. The listing is kept in the JVM.
        scan = self._scan(dataset_dir, wholetext=True)
        jvm = self.spark._jvm
        uris = self.spark._jsparkSession.createDataset(
            jvm.scala.Predef.genericWrapArray(scan._jdf.inputFiles()).toSeq(),
            jvm.org.apache.spark.sql.Encoders.STRING(),
        )
        file_paths = DataFrame(uris.toDF(), self.spark).select(
            self._path(F.col("value"))
        )
        return file_paths.join(self._with_paths(scan), "path", "left").fillna(
            {"text": ""}
        )

    def stream(self, pattern: str) -> DataFrame:
        lines = create_file_stream_reader(self.spark).text(
            posixpath.join(self.root, pattern)
        )
        return self._with_paths(lines)

    def _scan(self, dataset_dir: str, wholetext: bool = False) -> DataFrame:
        path = posixpath.join(self.root, dataset_dir)
        return self.spark.read.text(path, wholetext, recursiveFileLookup=True)

    def _with_paths(self, lines: DataFrame, *extra_columns: Column) -> DataFrame:
        path = self._path(F.col("_metadata.file_path"))
        return lines.select(path, F.col("value").alias("text"), *extra_columns)

    def _path(self, uri: Column) -> Column:
        depth = Folder(self.spark, self.root).depth()
        relative_path = F.regexp_replace(
            uri, rf"\A[^:]+:(?://[^/]*)?+(?:/[^/]+){{{depth}}}/", ""
        )
        return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
            "path"
        )


@dataclass(frozen=True)
class PackedDelivery:
    """One dataset's files packed into Parquet: a `path` column and a column of raw text.

    The table is read in place because unpacking it would produce millions of small files.
    Additional columns, such as a line number, are passed through.
    """

    spark: SparkSession
    location: str
    text_column: str

    def read(self, *patterns: str) -> DataFrame:
        return self._lines(self.spark.read.parquet(self.location), *patterns)

    def all_lines(self, dataset_dir: str) -> DataFrame:
        return self.read()

    def all_files(self, dataset_dir: str) -> DataFrame:
        return self.read()

    def stream(self, pattern: str) -> DataFrame:
        return self._lines(read_parquet_stream(self.spark, self.location), pattern)

    def _lines(self, packed_df: DataFrame, *patterns: str) -> DataFrame:
        lines = packed_df.withColumnRenamed(self.text_column, "text")
        return lines.filter(matches_glob("path", *patterns)) if patterns else lines
